"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("ratings", "rating_files", "movies", "genome_scores", "genome_tags")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT
                               else x) for x in rec))
    return sorted(out, key=_key)


def _key(row):
    return repr(tuple(float(f"{x:.6g}") if isinstance(x, float) else x for x in row))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _from_spark(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return calendar.timegm(v.utctimetuple()) * 1_000_000_000 + v.microsecond * 1000
    if isinstance(v, dt.date):  # DuckDB's frames hold dates as timestamps
        return calendar.timegm(v.timetuple()) * 1_000_000_000
    if isinstance(v, (list, tuple)):
        return tuple(_from_spark(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    return v


def spark_rows(df) -> list[tuple]:
    """Rows collected from Spark (session time zone UTC), normalised like DuckDB's."""
    return sorted((tuple(_from_spark(x) for x in r) for r in df.collect()), key=_key)


def assert_same(spark_df, folder: str, sql: str) -> None:
    got = spark_rows(spark_df)
    want = rows(duck(folder, sql))
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
