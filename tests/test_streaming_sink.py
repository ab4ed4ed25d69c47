"""The micro-batch sink: a replayed batch overwrites itself; readers see the
latest value per key."""

from __future__ import annotations

from marquee.streaming.ratings import current_latest, run_latest
from marquee.streaming.sinks import batch_writer, read_current


def test_replayed_batch_is_written_once(spark, tmp_path):
    path = str(tmp_path / "state")
    write = batch_writer(path)
    first = spark.createDataFrame([(1, 5), (2, 7)], "user_id long, n long")
    second = spark.createDataFrame([(1, 6)], "user_id long, n long")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # the same batch again, as after a restart
    current = {r["user_id"]: r["n"] for r in read_current(spark, path, "user_id long, n long",
                                                          ["user_id"]).collect()}
    assert current == {1: 6, 2: 7}
    assert spark.read.parquet(path).count() == 3


def test_empty_state_reads_as_empty(spark, tmp_path):
    df = read_current(spark, str(tmp_path / "none"), "user_id long, n long", ["user_id"])
    assert df.count() == 0 and df.columns == ["user_id", "n"]


def test_state_is_kept_on_disk_across_restarts(spark, tmp_path):
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    before = dict(spark.conf.getAll)
    for rating, day in ((2.0, "2020-01-02"), (5.0, "2020-01-01")):
        row = spark.sql(f"select 1L as user_id, 7L as movie_id, float({rating}) as rating, timestamp'{day}' as rated_at")
        row.write.mode("append").parquet(landing)
        run_latest(spark, landing, out, progress)
    assert [r.rating for r in current_latest(spark, out).collect()] == [2.0]
    # RocksDB saves its files as archives; the default store writes deltas of what it holds in memory.
    saved = {p.suffix for p in (tmp_path / "progress" / "state").rglob("*") if p.is_file() and not p.name.startswith(".")}
    assert ".zip" in saved and ".delta" not in saved
    assert dict(spark.conf.getAll) == before
