"""Time bucketing expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def window_start(ts: Column, seconds: int) -> Column:
    """``ts`` floored to a multiple of ``seconds`` counted from the epoch (UTC)."""
    width = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) in UTC."""
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return F.floor(micros / F.lit(3_600_000_000)).cast("int")


def utc_minute(ts: Column) -> Column:
    """Minute of the hour (0-59) in UTC."""
    micros = F.pmod(F.unix_micros(ts), F.lit(3_600_000_000))
    return F.floor(micros / F.lit(60_000_000)).cast("int")
