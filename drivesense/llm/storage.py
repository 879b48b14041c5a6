"""Intermediate tables in the shared work folder.

A written table cuts the lineage: a lost executor costs the re-run of single
tasks, never of earlier stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from drivesense.session import share_package, work_dir

#: Bytes of column data handed to a Python worker at once.
BATCH_BYTES = 4 << 20

#: For tables whose single rows hold megabytes. Parquet's writer looks at sizes only every
#: 100 rows, and its reader holds a whole row group of such rows.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}


def start_run(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; makes the session ready for Arrow functions."""
    share_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return work_dir(spark, job, uuid.uuid4().hex)


def stored(frame: DataFrame, folder: str, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``frame`` below the run folder and read it back; with ``large_rows`` in row groups of few rows."""
    path = f"{folder}/{name}"
    frame.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spare_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name (case aside)."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
