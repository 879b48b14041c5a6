"""Fleet-level summaries over scored windows and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from drivesense.config import FLAG_COLUMNS
from drivesense.functions.time import utc_date


def _day(df: DataFrame) -> DataFrame:
    return df if "day" in df.columns else df.withColumn("day", utc_date(F.col("window_start")))


def fleet_daily_summary(scored: DataFrame) -> DataFrame:
    """Per UTC day: active drivers, windows, manoeuvres by type, rash windows, mean score."""
    return _day(scored).groupBy("day").agg(
        F.countDistinct("driver_id").alias("active_drivers"),
        F.count(F.lit(1)).alias("n_windows"),
        *[F.count_if(F.col(f)).alias("n_" + f[3:]) for f in FLAG_COLUMNS],
        F.count_if(F.col("is_rash")).alias("n_rash"),
        F.avg("score").alias("avg_score"))


def driver_daily_summary(scored: DataFrame) -> DataFrame:
    """Per driver and UTC day: windows, manoeuvres, rash windows, worst and closing score."""
    n_flags = sum((F.col(f).cast("long") for f in FLAG_COLUMNS[1:]),
                  F.col(FLAG_COLUMNS[0]).cast("long"))
    return _day(scored).groupBy("driver_id", "day").agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.sum(n_flags).alias("n_incidents"),
        F.count_if(F.col("is_rash")).alias("n_rash"),
        F.min("score").alias("min_score"),
        F.max_by("score", "window_start").alias("last_score"))


def riskiest_drivers(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` drivers with the lowest current score.

    Scores that differ only by rounding in the last digits are ties, which go by
    driver id.

    ``orderBy().limit()`` plans a per-partition top-k and merges ``k`` rows
    per partition, so no full sort happens.
    """
    level = F.round("score", 8)
    top = current.orderBy(level.asc(), F.col("driver_id").asc()).limit(k)
    # At most k rows reach this window.
    order = Window.orderBy(level.asc(), F.col("driver_id").asc())
    return top.select(F.row_number().over(order).alias("rank"), "driver_id", "score", "total")


def score_band_histogram(current: DataFrame, width: int = 50,
                         rash_below: float = 950.0) -> DataFrame:
    """Drivers per ``width``-point band of current score, and how many are rash."""
    band = (F.floor(F.col("score") / F.lit(float(width))) * F.lit(width)).cast("int")
    return current.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_drivers"),
        F.count_if(F.col("score") < F.lit(rash_below)).alias("n_rash"))


def alert_hotspots(alerts: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Alerts per map cell (south-west corner in 1/cells_per_degree degrees)."""
    k = F.lit(float(cells_per_degree))
    return alerts.groupBy(
        F.floor(F.col("lat") * k).cast("bigint").alias("cell_lat"),
        F.floor(F.col("lng") * k).cast("bigint").alias("cell_lng")).agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.countDistinct("driver_id").alias("n_drivers"),
        F.min("score").alias("min_score"))


def score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: window count and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable summary per partition, with rank
    error about n / accuracy.
    """
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return _day(scored).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_windows"), q.alias("q")).select(
        "day", "n_windows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"))


def active_drivers_approx(valid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day of event_time: readings and an HLL estimate of distinct drivers.

    The HLL sketch is mergeable across partitions and days; small sets are
    kept as exact coupon lists, so tiny counts come out exact.
    """
    return valid.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("driver_id", lg_config_k)).alias("approx_drivers"))


def unknown_drivers(readings: DataFrame, drivers: DataFrame, window_seconds: int = 5) -> DataFrame:
    """Drivers seen on the road but missing from the driver dimension.

    ``readings`` are raw readings. They are validated, de-duplicated and reduced
    to one row per (driver, window) in the single shuffle that windowing needs,
    so the anti-join with the dimension carries windows, not readings.
    """
    from drivesense.functions.time import window_start
    from drivesense.sources.readings import READING_KEY, valid_rows

    per_window = (valid_rows(readings).select(*READING_KEY)
                  .withColumn("window_start", window_start(F.col("event_time"), window_seconds))
                  .repartition("driver_id", "window_start")
                  .dropDuplicates(["driver_id", "window_start", *READING_KEY[1:]])
                  .groupBy("driver_id", "window_start")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"),
                       F.max("event_time").alias("last")))
    per_driver = per_window.groupBy("driver_id").agg(
        F.sum("n").alias("n_readings"),
        F.count(F.lit(1)).alias("n_windows"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"))
    return per_driver.join(drivers.select("driver_id"), "driver_id", "left_anti")


def arrival_lag_report(readings: DataFrame, late_after_seconds: int = 600,
                       accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of event_time: how late readings land (arrival - event time).

    Approximate lag percentiles in seconds, the greatest lag, and the share of
    readings landing more than ``late_after_seconds`` late -- the figures that
    size a stream's lateness allowance and state retention.
    """
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (readings.filter(F.col("event_time").isNotNull() & F.col("arrival_time").isNotNull())
            .groupBy(utc_date(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_readings"), q.alias("q"), F.max(lag).alias("max_lag_s"),
                 F.avg((lag > F.lit(float(late_after_seconds))).cast("double")).alias("late_share"))
            .select("day", "n_readings", F.col("q")[0].alias("p50_lag_s"),
                    F.col("q")[1].alias("p90_lag_s"), F.col("q")[2].alias("p99_lag_s"),
                    "max_lag_s", "late_share"))
