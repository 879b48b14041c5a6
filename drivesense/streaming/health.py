"""What each batch of the telemetry file stream took in, how long it took, and which batches failed.

Both tables lie beside the stream's other outputs, so they outlive the session
that ran it and can be read while it runs.
"""

from __future__ import annotations

import datetime
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from drivesense.sources.sinks import append, overwrite_run, read_or_empty
from drivesense.streaming.scoring import ScoringStore

HEALTH = ("n_files long, n_lines long, n_rejected long, oldest_file timestamp, newest_file timestamp, "
          "duration_s double, batch_id long")
FAILURES = "batch_id long, failed_at timestamp, error string"


def watched(process: Callable[[DataFrame, int], None], store: ScoringStore, lines: Column) -> Callable[[DataFrame, int], None]:
    """``process`` for batches of whole files, which also records how each batch went.

    ``lines`` is the array of a file's lines. A batch repeated after a restart
    replaces its own row. An error is recorded and raised again, so the stream ends
    and takes the same batch once more when it is started anew.
    """
    def run(files: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        try:
            process(files, batch_id)
        except Exception as error:
            failure = (batch_id, datetime.datetime.now(datetime.timezone.utc), f"{type(error).__name__}: {error}")
            append(files.sparkSession.createDataFrame([failure], FAILURES), store.path("failures"))
            raise
        seconds = time.monotonic() - began
        rejected = read_or_empty(store.spark, store.path("rejects"), "batch_id long").where(F.col("batch_id") == batch_id).count()
        taken = files.agg(F.count("*").alias("n_files"), F.sum(F.size(lines)).cast("long").alias("n_lines"),
                          F.lit(rejected).cast("long").alias("n_rejected"), F.min("file_time").alias("oldest_file"),
                          F.max("file_time").alias("newest_file"), F.lit(seconds).alias("duration_s"))
        overwrite_run(taken.where("n_files > 0"), store.path("health"), "batch_id", batch_id)
    return run


def batch_health(store: ScoringStore) -> DataFrame:
    """One row per finished batch: files, lines and rejected lines, the files' times and the seconds it took."""
    return read_or_empty(store.spark, store.path("health"), HEALTH).select(
        "batch_id", "n_files", "n_lines", "n_rejected", "oldest_file", "newest_file", "duration_s")


def failed_batches(store: ScoringStore) -> DataFrame:
    """One row per failed attempt at a batch, with its error; batches cut off by a stop count too."""
    return read_or_empty(store.spark, store.path("failures"), FAILURES)
