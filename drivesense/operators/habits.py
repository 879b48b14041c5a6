"""How drivers drive from week to week, and which places are risky whoever passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from drivesense.config import FLAG_COLUMNS
from drivesense.functions.time import utc_date
from drivesense.operators.scoring import state_snapshot


def weekly_driver_scores(flags: DataFrame) -> DataFrame:
    """Per driver and week (from Monday, UTC): the score of that week's windows alone.

    ``previous_score`` is the score of the driver's latest earlier week with
    windows, null in the first.
    """
    day = utc_date(F.col("window_start"))
    weekly = state_snapshot(flags.withColumn("week", F.date_sub(day, F.weekday(day))), by=["driver_id", "week"])
    earlier = Window.partitionBy("driver_id").orderBy("week")
    return weekly.select("driver_id", "week", F.col("total").alias("n_windows"), F.col("score").alias("week_score"),
                         F.lag("score").over(earlier).alias("previous_score"))


def cell_visits(flags: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Windows and manoeuvres per driver and map cell."""
    k = F.lit(float(cells_per_degree))
    n_flags = sum((F.col(f).cast("long") for f in FLAG_COLUMNS), F.lit(0))
    return flags.groupBy("driver_id", F.floor(F.col("lat") * k).cast("bigint").alias("cell_lat"),
                         F.floor(F.col("lng") * k).cast("bigint").alias("cell_lng")).agg(
        F.count(F.lit(1)).alias("n_windows"), F.sum(n_flags).alias("n_manoeuvres"))


def road_risk_map(visits: DataFrame) -> DataFrame:
    """Per map cell: manoeuvres, and how many its drivers' habits explain.

    ``visits`` comes from :func:`cell_visits`; it is read twice, so pass a written
    table. ``expected`` adds up, over the cell's windows, the manoeuvres per
    window that the window's driver makes anywhere.
    """
    habits = visits.groupBy("driver_id").agg((F.sum("n_manoeuvres") / F.sum("n_windows")).alias("rate"))
    cells = visits.join(habits, "driver_id").groupBy("cell_lat", "cell_lng").agg(
        F.sum("n_windows").alias("n_windows"), F.count(F.lit(1)).alias("n_drivers"),
        F.sum("n_manoeuvres").alias("n_manoeuvres"), F.sum(F.col("n_windows") * F.col("rate")).alias("expected"))
    return cells.withColumn("risk_ratio", F.when(F.col("expected") > 0, F.col("n_manoeuvres") / F.col("expected")))
