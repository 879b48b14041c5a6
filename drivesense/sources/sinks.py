"""Sinks: appends, idempotent per-run folders and snapshots.

Every writer that can be re-run takes a run or batch key and overwrites that
key's folder, so a replay rewrites the same rows instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def append(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table."""
    df.write.mode("append").parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a Parquet table or folder with ``df``."""
    df.write.mode("overwrite").parquet(path)


def run_together(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run ``steps``, whose jobs need nothing of each other, side by side.

    Small jobs then don't wait for each other. An error in one is raised after
    the others have ended.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        # Each step has its own copy of the thread's settings, as Spark notes the running query there.
        for job in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]:
            job.result()


def write_together(frames: Mapping[str, DataFrame]) -> None:
    """Replace several Parquet tables, path by path, with jobs that run side by side."""
    if frames:
        run_together(next(iter(frames.values())).sparkSession,
                     *(partial(overwrite, frame, path) for path, frame in frames.items()))


def overwrite_run(df: DataFrame, path: str, run_column: str, run_value) -> None:
    """Write ``df`` as the ``run_column=run_value`` partition of ``path``.

    Uses dynamic partition overwrite, so only that partition is replaced and a
    repeated run of the same key leaves exactly one copy.
    """
    from pyspark.sql import functions as F

    (df.withColumn(run_column, F.lit(run_value))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(run_column)
       .parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` if it is absent."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
