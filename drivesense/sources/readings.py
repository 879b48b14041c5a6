"""Typed sensor readings: validation, quarantine and removal of re-sent copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

MOTION = ["lat", "lng", "acc_x", "acc_y", "pitch", "roll"]
READING_KEY = ["driver_id", "event_time", *MOTION]


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def reject_reason(df: DataFrame) -> Column:
    """Why a reading is invalid, or null when it is valid."""
    nulls = [F.col(c).isNull() for c in READING_KEY]
    any_null = nulls[0]
    for n in nulls[1:]:
        any_null = any_null | n
    non_finite = ~_finite(F.col(MOTION[0]))
    for c in MOTION[1:]:
        non_finite = non_finite | ~_finite(F.col(c))
    return (F.when(any_null, F.lit("null value"))
             .when(non_finite, F.lit("non-finite value")))


def valid_rows(readings: DataFrame) -> DataFrame:
    """Readings with every field present and all six doubles finite."""
    cond = F.lit(True)
    for c in READING_KEY:
        cond = cond & F.col(c).isNotNull()
    for c in MOTION:
        cond = cond & _finite(F.col(c))
    return readings.filter(cond)


def valid_readings(readings: DataFrame) -> DataFrame:
    """Clean readings: valid rows, one copy of each re-sent reading.

    Rows equal in everything except ``arrival_time`` are one reading. The
    de-duplication shuffles on the whole reading, so a hot driver spreads over
    all partitions.
    """
    return valid_rows(readings).select(*READING_KEY).dropDuplicates(READING_KEY)


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """Readings rejected by :func:`valid_rows`, with the reason."""
    return (readings.withColumn("reason", reject_reason(readings))
                    .filter(F.col("reason").isNotNull()))
