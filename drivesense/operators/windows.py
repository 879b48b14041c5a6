"""Five-second window statistics and the manoeuvre flags read from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from drivesense.config import DEFAULT_CONFIG, ScoringConfig
from drivesense.functions import rules
from drivesense.functions.time import window_start
from drivesense.sources.readings import READING_KEY, valid_rows

STAT_COLUMNS = ["avg_pitch", "avg_roll", "avg_acc_y", "avg_acc_x", "max_roll",
                "min_roll", "max_acc_x", "min_acc_x", "lat", "lng", "n_readings"]


def window_aggregates() -> list:
    """Means, extremes, position and reading count of one window's readings."""
    return [
        F.avg("pitch").alias("avg_pitch"),
        F.avg("roll").alias("avg_roll"),
        F.avg("acc_y").alias("avg_acc_y"),
        F.avg("acc_x").alias("avg_acc_x"),
        F.max("roll").alias("max_roll"),
        F.min("roll").alias("min_roll"),
        F.max("acc_x").alias("max_acc_x"),
        F.min("acc_x").alias("min_acc_x"),
        F.max("lat").alias("lat"),
        F.max("lng").alias("lng"),
        F.count(F.lit(1)).alias("n_readings"),
    ]


def window_stats_from_readings(readings: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG,
                               dedupe: bool = True) -> DataFrame:
    """Per driver and window: means, extremes, position and reading count.

    ``readings`` are raw readings; invalid rows are dropped here. With
    ``dedupe`` re-sent copies count once. The rows are hash-partitioned once on
    ``(driver_id, window_start)``; both the de-duplication and the window
    aggregate reuse that partitioning, so raw readings cross the network once
    and a hot driver spreads over its many windows.
    """
    rows = (valid_rows(readings).select(*READING_KEY)
            .withColumn("window_start", window_start(F.col("event_time"), cfg.window_seconds))
            .repartition("driver_id", "window_start"))
    if dedupe:
        rows = rows.dropDuplicates(["driver_id", "window_start", *READING_KEY[1:]])
    return rows.groupBy("driver_id", "window_start").agg(*window_aggregates())


def window_stats_from_valid(valid: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Window statistics of readings that are already validated."""
    return (valid.withColumn("window_start", window_start(F.col("event_time"), cfg.window_seconds))
                 .groupBy("driver_id", "window_start").agg(*window_aggregates()))


def with_flags(stats: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the five manoeuvre flags to window statistics."""
    c = F.col
    return stats.select(
        "*",
        rules.hard_acceleration(c("avg_pitch"), c("avg_acc_y"), cfg).alias("is_ha"),
        rules.hard_deceleration(c("avg_pitch"), c("avg_acc_y"), cfg).alias("is_hd"),
        rules.sharp_left_turn(c("avg_roll"), c("avg_acc_x"), cfg).alias("is_slt"),
        rules.sharp_right_turn(c("avg_roll"), c("avg_acc_x"), cfg).alias("is_srt"),
        rules.sharp_lane_change(c("max_roll"), c("min_roll"), c("max_acc_x"),
                                c("min_acc_x"), cfg).alias("is_slc"),
    )


def window_flags(stats: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per driver window: position and the five flags."""
    return with_flags(stats, cfg).select(
        "driver_id", "window_start", "lat", "lng",
        "is_ha", "is_hd", "is_slt", "is_srt", "is_slc")


def hard_acceleration_windows(stats: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with hard acceleration and their two means."""
    return (stats.filter(rules.hard_acceleration(F.col("avg_pitch"), F.col("avg_acc_y"), cfg))
                 .select("driver_id", "window_start", "avg_pitch", "avg_acc_y"))


def hard_deceleration_windows(stats: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with hard braking and their two means."""
    return (stats.filter(rules.hard_deceleration(F.col("avg_pitch"), F.col("avg_acc_y"), cfg))
                 .select("driver_id", "window_start", "avg_pitch", "avg_acc_y"))


def sharp_left_turn_windows(stats: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with a sharp left turn and their two means."""
    return (stats.filter(rules.sharp_left_turn(F.col("avg_roll"), F.col("avg_acc_x"), cfg))
                 .select("driver_id", "window_start", "avg_roll", "avg_acc_x"))


def sharp_right_turn_windows(stats: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with a sharp right turn and their two means."""
    return (stats.filter(rules.sharp_right_turn(F.col("avg_roll"), F.col("avg_acc_x"), cfg))
                 .select("driver_id", "window_start", "avg_roll", "avg_acc_x"))


def sharp_lane_change_windows(stats: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Windows with a sharp lane change and their two ranges."""
    c = F.col
    return (stats.filter(rules.sharp_lane_change(c("max_roll"), c("min_roll"), c("max_acc_x"),
                                                 c("min_acc_x"), cfg))
                 .select("driver_id", "window_start",
                         rules.roll_range(c("max_roll"), c("min_roll")).alias("roll_range"),
                         rules.acc_x_range(c("max_acc_x"), c("min_acc_x")).alias("acc_x_range")))


def sql_flags(spark, stats: DataFrame, view: str = "window_stats_view") -> DataFrame:
    """The five flags computed in SQL through the registered rule functions."""
    stats.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT driver_id, window_start,
               is_hard_acceleration(avg_pitch, avg_acc_y, false) AS is_ha,
               is_hard_acceleration(avg_pitch, avg_acc_y, true) AS is_hd,
               is_sharp_turn(avg_roll, avg_acc_x, 'left') AS is_slt,
               is_sharp_turn(avg_roll, avg_acc_x, 'right') AS is_srt,
               is_sharp_lane_change(max_roll, min_roll, max_acc_x, min_acc_x) AS is_slc
        FROM {view}""")
