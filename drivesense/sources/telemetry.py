"""Landed telemetry lines -> typed readings, rejects with a reason, file report.

Line format: ``driver_id,lat,lng,acc_x,acc_y,pitch,roll`` with no header.
Fields after the seventh are ignored. Surrounding spaces, tabs and carriage
returns of each field are ignored. The id must be an optional sign and ASCII
digits within 64-bit range; the six numbers must be finite decimals. A file's
readings are timed by the file's arrival (``file_time``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FIELDS = ["driver_id", "lat", "lng", "acc_x", "acc_y", "pitch", "roll"]
NUMBERS = FIELDS[1:]

ID_PATTERN = r"^[+-]?[0-9]+$"
BLANK_PATTERN = r"^\s*$"


# A decimal number: optional sign, digits, optional point and fraction, optional exponent.
_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# The six trimmed number fields joined by commas, checked with one pattern.
SIX_NUMBERS_PATTERN = rf"^{_NUMBER}(,{_NUMBER}){{5}}$"


def _field(parts: Column, i: int) -> Column:
    return F.btrim(F.get(parts, i), F.lit(" \t\r"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: adds ``status`` ('blank', 'accepted', 'rejected'),
    ``reason`` and the typed fields of accepted lines."""
    parts = F.split(F.col("line"), ",", -1)
    parsed = lines.select(
        "*", F.size(parts).alias("_n"),
        *[_field(parts, i).alias(f"_{n}") for i, n in enumerate(FIELDS)])
    driver_id = F.col("_driver_id").try_cast("bigint")
    id_ok = F.col("_driver_id").rlike(ID_PATTERN) & driver_id.isNotNull()
    numbers_ok = F.concat_ws(",", *[F.col(f"_{n}") for n in NUMBERS]).rlike(SIX_NUMBERS_PATTERN)
    numbers = {n: F.col(f"_{n}").try_cast("double") for n in NUMBERS}
    finite = F.lit(True)
    for n in NUMBERS:
        finite = finite & (F.abs(numbers[n]) != F.lit(float("inf")))
    status_reason = (
        F.when(F.col("line").rlike(BLANK_PATTERN), F.struct(F.lit("blank"), F.lit(None).cast("string")))
         .when(F.col("_n") < 7, F.struct(F.lit("rejected"), F.lit("too few fields")))
         .when(~F.coalesce(id_ok, F.lit(False)), F.struct(F.lit("rejected"), F.lit("bad id")))
         .when(~F.coalesce(numbers_ok, F.lit(False)), F.struct(F.lit("rejected"), F.lit("bad number")))
         .when(~F.coalesce(finite, F.lit(False)), F.struct(F.lit("rejected"), F.lit("non-finite number")))
         .otherwise(F.struct(F.lit("accepted"), F.lit(None).cast("string"))))
    return parsed.select(
        *lines.columns,
        status_reason.getField("col1").alias("status"),
        status_reason.getField("col2").alias("reason"),
        driver_id.alias("driver_id"),
        *[numbers[n].alias(n) for n in NUMBERS])


def csv_readings(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed readings with ``event_time = file_time``."""
    return (parse_lines(lines).filter(F.col("status") == "accepted")
            .select("file_name", "line_no", *FIELDS, F.col("file_time").alias("event_time")))


def reading_rejects(lines: DataFrame) -> DataFrame:
    """Non-blank lines that fail validation, unchanged, with the first failed check."""
    return (parse_lines(lines).filter(F.col("status") == "rejected")
            .select("file_name", "line_no", "line", "reason"))


def ingest_file_report(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank, accepted and rejected counts (partial aggregation)."""
    p = parse_lines(lines)
    return p.groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == "blank").alias("n_blank"),
        F.count_if(F.col("status") == "accepted").alias("n_accepted"),
        F.count_if(F.col("status") == "rejected").alias("n_rejected"))
