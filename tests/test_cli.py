"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from marquee.__main__ import jobs, main


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "density")
    assert main(["run", "matrix_density", sf0001, out]) == 0
    row = spark.read.parquet(out).first()
    assert row["rows"] > 0 and row["density_pct"] > 0
    assert main(["run", "no_such_job", sf0001, out]) == 2
