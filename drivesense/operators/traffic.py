"""What the readings of all drivers say about roads and about driver ids used twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from drivesense.config import COUNTER_COLUMNS, DEFAULT_CONFIG, FLAG_COLUMNS, ScoringConfig
from drivesense.functions.time import utc_date, utc_hour, window_start
from drivesense.operators.scoring import score_column
from drivesense.operators.trips import EARTH_RADIUS_KM, distance_km
from drivesense.operators.windows import window_aggregates, with_flags
from drivesense.sources.readings import READING_KEY, valid_readings, valid_rows

#: Successive readings further apart in time aren't joined; faster hops are errors of position.
HOP_SECONDS, FASTEST_KMH = 10, 250


def traffic_cells(readings: DataFrame) -> DataFrame:
    """Vehicles, and kilometres and hours driven, per map cell of 0.01 degree and hour of day.

    Only readings of the last seconds of a day are needed to join hops over
    midnight. They are copied into the next day, and each driver-day is handled
    by itself.
    """
    rows = valid_readings(readings).where("lat != 0 OR lng != 0").select("driver_id", "event_time", "lat", "lng")
    day = utc_date(F.col("event_time"))
    following = utc_date(F.col("event_time") + F.expr(f"INTERVAL {HOP_SECONDS} SECONDS"))
    rows = rows.withColumn("own_day", day).withColumn("day", F.explode(F.array_distinct(F.array(day, following))))
    before = Window.partitionBy("driver_id", "day").orderBy("event_time", "lat", "lng")
    place = F.struct("lat", "lng")
    hops = (rows.withColumn("seconds", (F.unix_micros("event_time") - F.lag(F.unix_micros("event_time")).over(before)) / F.lit(1e6))
            .withColumn("km", distance_km(F.lag(place).over(before), place)).where("day = own_day"))
    counts = (F.col("seconds") > 0) & (F.col("seconds") <= HOP_SECONDS) & (F.col("km") * 3600 <= F.col("seconds") * FASTEST_KMH)
    cell = ["cell_lat", "cell_lng", "hour"]
    per_vehicle = (hops.withColumns({"cell_lat": F.floor(F.col("lat") * 100), "cell_lng": F.floor(F.col("lng") * 100), "hour": utc_hour(F.col("event_time"))})
                   .groupBy(*cell, "driver_id", "day").agg(F.sum(F.when(counts, F.col("km"))).alias("km"), F.sum(F.when(counts, F.col("seconds"))).alias("seconds")))
    return per_vehicle.groupBy(*cell).agg(F.count("*").alias("n_vehicles"), F.sum("km").alias("km"), (F.sum("seconds") / 3600).alias("hours"))


def traffic_conditions(cells: DataFrame) -> DataFrame:
    """Speed and density from stored :func:`traffic_cells`; the most crowded cell and hour has density 10."""
    most = cells.agg(F.max("n_vehicles")).first()[0] or 1
    return cells.select("cell_lat", "cell_lng", "hour", "n_vehicles", F.floor(10 * F.col("n_vehicles") / F.lit(most) + 0.5).cast("int").alias("density_score"),
                        (F.col("km") / F.col("hours")).alias("speed_kmh"))


def shared_driver_ids(readings: DataFrame, apart_km: float = 1.0, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per driver id, windows in which its readings lie too far apart for one vehicle, and the score without them.

    Positions of a window are compared one by one only if their extent leaves it open.
    """
    place = F.when((F.col("lat") != 0) | (F.col("lng") != 0), F.struct("lat", "lng"))
    rows = (valid_rows(readings).select(*READING_KEY).withColumn("window_start", window_start(F.col("event_time"), cfg.window_seconds))
            .repartition("driver_id", "window_start").dropDuplicates(["driver_id", "window_start", *READING_KEY[1:]]))
    stats = rows.withColumn("place", place).groupBy("driver_id", "window_start").agg(
        *window_aggregates(), F.collect_set("place").alias("places"), F.min("place.lat").alias("south"), F.max("place.lat").alias("north"))
    far_north = F.radians(F.col("north") - F.col("south")) * EARTH_RADIUS_KM > apart_km * 1.001
    any_far = F.exists("places", lambda a: F.exists("places", lambda b: distance_km(a, b) > apart_km))
    mixed = F.when(F.size("places") < 2, False).when(far_north, True).otherwise(any_far)
    flagged = with_flags(stats, cfg).withColumn("mixed", F.coalesce(mixed, F.lit(False)))
    at = F.when(F.col("mixed"), F.col("window_start"))
    flags = [F.sum(F.col(flag).cast("long")).alias(count) for flag, count in zip(FLAG_COLUMNS, COUNTER_COLUMNS)]
    totals = flagged.groupBy("driver_id", "mixed").agg(*flags, F.count("*").alias("total"), F.min(at).alias("first_mixed"), F.max(at).alias("last_mixed"))
    clean = totals.where("NOT mixed").select("driver_id", score_column().alias("clean_score"))
    counted = [*COUNTER_COLUMNS, "total"]
    whole = totals.groupBy("driver_id").agg(*(F.sum(c).alias(c) for c in counted), F.sum(F.when(F.col("mixed"), F.col("total")).otherwise(0)).alias("n_mixed"),
                                            F.max("first_mixed").alias("first_mixed"), F.max("last_mixed").alias("last_mixed"))
    return (whole.withColumn("score", score_column()).join(clean, "driver_id", "left")
            .select("driver_id", F.col("total").alias("n_windows"), "n_mixed", "first_mixed", "last_mixed", "score", "clean_score"))
