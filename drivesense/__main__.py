"""Run one job and write its result as Parquet.

    python -m drivesense current_scores /data/tables /data/out/current_scores

Side outputs of a job go under ``spark.checkpoint.dir``, which must be set
(``--conf spark.checkpoint.dir=...`` with spark-submit).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from drivesense import jobs
from drivesense.session import configure


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name != "run_dir")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="drivesense", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result (Parquet, overwritten)")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"drivesense {args.job}").getOrCreate())
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
