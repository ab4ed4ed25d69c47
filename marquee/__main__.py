"""Run a job from the command line and write its result as Parquet.

    python -m marquee list
    python -m marquee run NAME FOLDER OUT

Run under spark-submit (or any environment with a Spark session). FOLDER holds
the stored tables; OUT receives the job's result, overwritten if present.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from marquee import workspace
from marquee.plans import (
    content,
    evaluation,
    features,
    genome,
    ingest,
    nightly,
    profiles,
    ranking,
    retrieval,
    serving,
)

MODULES = (evaluation, features, profiles, genome, content, ingest, retrieval, ranking, nightly, serving)


def jobs() -> dict:
    """Every public (spark, folder) job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str]) -> int:
    available = jobs()
    if len(argv) == 1 and argv[0] == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if len(argv) == 4 and argv[0] == "run" and argv[1] in available:
        spark = SparkSession.builder.appName(f"marquee-{argv[1]}").getOrCreate()
        available[argv[1]](spark, argv[2]).write.mode("overwrite").parquet(argv[3])
        workspace.cleanup(spark)
        return 0
    print(__doc__, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
