"""Upkeep of stored tables: compacted logs and the erasure of a person's data.

Both write new copies and leave the old tables as they are, so readers can go on
until the new ones are complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from drivesense.functions.time import utc_date
from drivesense.sources.sinks import overwrite


def compact_log(log: DataFrame, path: str) -> DataFrame:
    """Write ``log`` by UTC day of ``ts`` without repeated rows; returns rows before and after per day.

    Rows are dealt by day, and large days are split, so a day has few files
    however many appends it came from.
    """
    dated = log.withColumn("day", utc_date(F.col("ts")))
    (dated.distinct().hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path))
    after = log.sparkSession.read.schema(dated.schema).parquet(path).groupBy("day").agg(F.count("*").alias("n_after"))
    return dated.groupBy("day").agg(F.count("*").alias("n_before")).join(after, "day")


def compact_logs(logs: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Compact every log into its own folder of ``out_dir``."""
    reports = [compact_log(log, f"{out_dir}/{name}").select(F.lit(name).alias("log"), "day", "n_before", "n_after")
               for name, log in logs.items()]
    return reduce(DataFrame.unionAll, reports)


def line_driver(line: Column) -> Column:
    """The whole driver number that a telemetry line starts with, as plain digits, or an empty string."""
    first = F.regexp_replace(F.substring_index(line, ",", 1), r"^[ \t\r]+|[ \t\r]+$", "")
    number = r"^([+-]?)0*([0-9]+)(\.0+)?$"
    digits = F.regexp_extract(first, number, 2)
    negative = (F.regexp_extract(first, number, 1) == "-") & (digits != "0")
    return F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), digits)


def erase_drivers(tables: Mapping[str, DataFrame], driver_ids: Iterable[int], out_dir: str) -> DataFrame:
    """Write every table without the rows of ``driver_ids``; returns rows removed and kept per table.

    Tables with a ``driver_id`` column go by it, tables of telemetry lines by the
    first field of ``line``. Pass stored outputs of earlier jobs along with the
    input tables to clean them too. Other rows stay as they are, null ids included.
    """
    ids = sorted({int(i) for i in driver_ids})
    reports = []
    for name, table in tables.items():
        if "driver_id" in table.columns:
            theirs = F.col("driver_id").isin(ids)
        else:
            theirs = line_driver(F.col("line")).isin([str(i) for i in ids])
        theirs = F.coalesce(theirs, F.lit(False))
        overwrite(table.where(~theirs), f"{out_dir}/{name}")
        reports.append(table.agg(F.count_if(theirs).alias("n_removed"), F.count_if(~theirs).alias("n_kept"))
                       .select(F.lit(name).alias("table_name"), "n_removed", "n_kept"))
    return reduce(DataFrame.unionAll, reports)


def export_drivers(tables: Mapping[str, DataFrame], driver_ids: Iterable[int], path: str) -> DataFrame:
    """Write every row that belongs to ``driver_ids`` as a JSON record, in one folder per driver.

    Rows belong to drivers as in :func:`erase_drivers`; pass stored outputs of
    earlier jobs along to export them too. Records keep null columns, and times
    are written in UTC.
    """
    ids, parts = sorted({int(i) for i in driver_ids}), []
    form = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timeZone": "UTC"}
    for name, table in tables.items():
        record = F.to_json(F.struct(*(F.col(f"`{c}`") for c in table.columns)), form)
        if "driver_id" in table.columns:
            theirs = table.where(F.col("driver_id").isin(ids)).select("driver_id", record.alias("record"))
        else:
            owner = line_driver(F.col("line"))
            theirs = table.where(owner.isin([str(i) for i in ids])).select(owner.cast("long").alias("driver_id"), record.alias("record"))
        parts.append(theirs.select("driver_id", F.lit(name).alias("table_name"), "record"))
    found = reduce(DataFrame.unionAll, parts)
    found.write.mode("overwrite").partitionBy("driver_id").parquet(path)
    return found.sparkSession.read.schema(found.schema).parquet(path).select(found.columns)
