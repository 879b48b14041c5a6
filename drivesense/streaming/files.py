"""File-landing streams: telemetry CSV files and stored OCR replies.

Telemetry files are read whole (``wholetext``) so each line keeps its
position; the file's modification time is the readings' event time. Lines go
through the same validation as the batch parser, rejects are quarantined and
the readings are scored incrementally by :mod:`drivesense.streaming.scoring`
(repeated readings are not removed: a file landed again counts again).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from drivesense.config import DEFAULT_CONFIG, ScoringConfig
from drivesense.plans import plates as plate_plan
from drivesense.schemas import OCR_RESPONSES
from drivesense.sources import telemetry
from drivesense.sources.sinks import overwrite_run, run_together
from drivesense.streaming.health import watched
from drivesense.streaming.scoring import MAX_FILE_AGE, ScoringStore, fit_to_batches, score_batch


#: Bytes of telemetry files scored at a time. Each batch costs seconds whatever its size and
#: the files hold a few KB, so a limit on their number would make a backlog take hours.
BATCH_BYTES = 256 << 20


def lines_of_file() -> Column:
    """The lines of a whole file in column ``value``, as an array."""
    parts = F.split(F.col("value"), "\n", -1)
    # A final line feed ends the last line; it does not open another one.
    return F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def file_lines(files: DataFrame) -> DataFrame:
    """(file_name, file_time, value) rows of whole files -> one row per line."""
    return files.select("file_name", "file_time", F.posexplode(lines_of_file()).alias("line_no", "line"))


def read_landed_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of whole telemetry files with their path below ``folder`` and modification time.

    A batch takes files of ``BATCH_BYTES`` together, or ``max_files_per_trigger`` files if given.
    """
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {"maxBytesPerTrigger": BATCH_BYTES}
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    at = F.locate(root, path)
    return (spark.readStream.format("text").option("wholetext", True).options(**limit)
            .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE).load(folder)
            .select(F.when(at > 0, F.substring(path, at + len(root), F.length(path))).otherwise(path).alias("file_name"),
                    F.col("_metadata.file_modification_time").alias("file_time"), "value"))


def score_file_batch(files: DataFrame, batch_id: int, store: ScoringStore, drivers: DataFrame,
                     cfg: ScoringConfig = DEFAULT_CONFIG) -> None:
    """Parse, quarantine and score one micro-batch of landed telemetry files."""
    lines = file_lines(files).withColumn("line_no", F.col("line_no").cast("int"))
    # Stored, as a filter on the status would parse each line once for every field it reads.
    parsed = store.keep(telemetry.parse_lines(lines), "lines", batch_id)
    rejects = parsed.filter(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
    readings = (parsed.filter(F.col("status") == "accepted")
                .select("file_name", "line_no", *telemetry.FIELDS,
                        F.col("file_time").alias("event_time")))
    run_together(files.sparkSession,
                 partial(overwrite_run, rejects, store.path("rejects"), "batch_id", batch_id),
                 partial(score_batch, readings, batch_id, store, drivers, cfg, dedupe=False,
                         key=["file_name", "line_no"]))


def start_file_stream(spark: SparkSession, folder: str, drivers: DataFrame, out_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      cfg: ScoringConfig = DEFAULT_CONFIG, until_stopped: bool = False,
                      health: bool = False) -> StreamingQuery:
    """Watch ``folder`` for landed CSV files and score them per 5-second window.

    The stream ends when it has read what is there, or with ``until_stopped`` waits
    for further files. With ``health`` it records how each batch went (see
    :mod:`drivesense.streaming.health`).
    """
    def score(files: DataFrame, batch_id: int) -> None:
        score_file_batch(files, batch_id, ScoringStore(files.sparkSession, out_dir), drivers, cfg)

    process = watched(score, ScoringStore(spark, out_dir), lines_of_file()) if health else score

    def run(files: DataFrame, batch_id: int) -> None:
        fit_to_batches(files.sparkSession)
        process(files, batch_id)

    return (read_landed_files(spark, folder, max_files_per_trigger).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**_trigger(until_stopped)).start())


def _trigger(until_stopped: bool) -> dict:
    return {"processingTime": "5 seconds"} if until_stopped else {"availableNow": True}


def capture_batch(replies: DataFrame, table_path: str) -> None:
    """Append the batch's new plate reports; ids already in the table are skipped."""
    plate_plan.append_new_reports(plate_plan.plate_reports(replies), table_path)


def start_plate_stream(spark: SparkSession, folder: str, table_path: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1, until_stopped: bool = False) -> StreamingQuery:
    """Capture plates from landing files of stored OCR replies, those there now or ``until_stopped``."""
    stream = (spark.readStream.schema(OCR_RESPONSES)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE).parquet(folder))
    return (stream.writeStream.foreachBatch(lambda df, b: capture_batch(df, table_path))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**_trigger(until_stopped)).start())
