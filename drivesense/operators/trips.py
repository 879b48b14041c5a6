"""Trips of drivers, inferred from pauses between their readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from drivesense.config import DEFAULT_CONFIG, FLAG_COLUMNS, ScoringConfig
from drivesense.functions.time import window_start
from drivesense.operators.windows import window_aggregates, with_flags
from drivesense.sources.readings import READING_KEY, valid_rows

EARTH_RADIUS_KM = 6371.0

#: Readings that one task cuts into trips, about. It sorts and compares them in memory, some 900 bytes
#: each, so the number of tasks follows the table rather than ``spark.sql.shuffle.partitions``.
TASK_ROWS = 100_000


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two positions (structs with ``lat`` and ``lng`` in degrees), null if one is."""
    half = lambda name: F.sin(F.radians(b[name] - a[name]) / 2)
    chord = (half("lat") * half("lat")
             + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * half("lng") * half("lng"))
    # Rounding can lift it over 1. ``least`` would turn a missing position into the farthest.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def driver_session_report(readings: DataFrame, pause_seconds: int = 600,
                          cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per trip: duration, distance and manoeuvres per hour.

    ``readings`` are raw readings; invalid rows and re-sent copies are dropped.
    A pause of more than ``pause_seconds`` ends a trip. Readings at 0.0, 0.0 have
    no GPS fix and don't count for the distance.

    Raw readings are shuffled once, on driver and hour, and cut into the hour's
    stretches of driving. Only these are then put together over the full hours, so a
    driver's whole history never meets in one task except as a few rows an hour.
    """
    pause = pause_seconds * 1_000_000
    hour = ["driver_id", "hour"]
    rows = (valid_rows(readings).select(*READING_KEY)
            .withColumn("window_start", window_start(F.col("event_time"), cfg.window_seconds))
            .withColumn("hour", window_start(F.col("window_start"), 3600))  # never cuts a window
            .repartition(readings.count() // TASK_ROWS + 1, *hour).dropDuplicates([*hour, *READING_KEY[1:]]))
    in_time = Window.partitionBy(*hour).orderBy("event_time")
    since = F.unix_micros("event_time") - F.lag(F.unix_micros("event_time")).over(in_time)
    rows = (rows.withColumn("starts", F.coalesce(since > pause, F.lit(False)).cast("int"))
            .withColumn("stretch", F.sum("starts").over(in_time)))

    fix = F.when((F.col("lat") != 0) | (F.col("lng") != 0), F.struct("event_time", "lat", "lng"))
    earlier = (Window.partitionBy(*hour, "stretch").orderBy("event_time", "lat", "lng")
               .rowsBetween(Window.unboundedPreceding, -1))
    rows = (rows.withColumn("fix", fix).withColumn("last_fix", F.last("fix", ignorenulls=True).over(earlier))
            .withColumn("km", distance_km(F.col("last_fix"), F.col("fix"))))

    ends = [F.min("start").alias("start"), F.max("end").alias("end"), F.sum("km").alias("km")]
    fixes = [F.min("first_fix").alias("first_fix"), F.max("last_fix").alias("last_fix")]
    windows = rows.groupBy(*hour, "stretch", "window_start").agg(
        *window_aggregates(), F.min("event_time").alias("start"), F.max("event_time").alias("end"),
        F.sum("km").alias("km"), F.min("fix").alias("first_fix"), F.max("fix").alias("last_fix"))
    n_flags = sum((F.col(f).cast("long") for f in FLAG_COLUMNS), F.lit(0))
    stretches = with_flags(windows, cfg).groupBy(*hour, "stretch").agg(
        *ends, *fixes, F.sum(n_flags).alias("n_manoeuvres"))

    by_start = Window.partitionBy("driver_id").orderBy("start")
    since = F.unix_micros("start") - F.unix_micros(F.lag("end").over(by_start))
    before = (Window.partitionBy("driver_id", "trip").orderBy("start")
              .rowsBetween(Window.unboundedPreceding, -1))
    joined = (stretches.withColumn("starts", F.coalesce(since > pause, F.lit(False)).cast("int"))
              .withColumn("trip", F.sum("starts").over(by_start))
              .withColumn("before", F.last("last_fix", ignorenulls=True).over(before))
              .withColumn("km", F.coalesce("km", F.lit(0.0))
                          + F.coalesce(distance_km(F.col("before"), F.col("first_fix")), F.lit(0.0))))
    seconds = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1_000_000.0)
    return (joined.groupBy("driver_id", "trip").agg(*ends, F.sum("n_manoeuvres").alias("n_manoeuvres"))
            .select("driver_id", F.col("start").alias("trip_start"), F.col("end").alias("trip_end"),
                    seconds.alias("duration_s"), F.col("km").alias("distance_km"), "n_manoeuvres",
                    F.when(seconds > 0, F.col("n_manoeuvres") / (seconds / 3600)).alias("manoeuvres_per_hour")))
