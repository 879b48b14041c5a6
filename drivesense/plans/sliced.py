"""Day-by-day backfill with carried state and resume.

Each UTC day of windows is scored starting from the counters and ratings left
by the previous day. The state after every day is written under
``<out_dir>/state/day=YYYY-MM-DD``; a rerun skips days whose state is already
complete and continues from the last one. The result equals a single run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from drivesense.config import COUNTER_COLUMNS, DEFAULT_CONFIG, ScoringConfig
from drivesense.functions.time import utc_date
from drivesense.operators import rating, scoring, windows
from drivesense.operators.scoring import score_column
from drivesense.sources.sinks import overwrite, path_exists

STATE_COLUMNS = ["driver_id", *COUNTER_COLUMNS, "total", "score", "average_rating"]


def _done(spark: SparkSession, path: str) -> bool:
    """Whether a slice's output was committed (Spark writes _SUCCESS last)."""
    return path_exists(spark, path + "/_SUCCESS")


def _slice_state(flags_day: DataFrame, prior: DataFrame | None, drivers: DataFrame,
                 scored: DataFrame) -> DataFrame:
    counters = prior.select("driver_id", *COUNTER_COLUMNS, "total") if prior is not None else None
    start = rating.rating_start(drivers)
    if prior is not None:
        carried = prior.select("driver_id", F.col("average_rating").alias("carried"),
                               F.lit(True).alias("seen"))
        start = start.join(carried, "driver_id", "left").select(
            "driver_id", F.when(F.col("seen"), F.col("carried")).otherwise(F.col("r0")).alias("r0"))
    new_ratings = rating.one_day_rating(scored, start).select("driver_id", "average_rating")
    state = scoring.state_snapshot(flags_day, counters).drop("score")
    state = state.join(new_ratings.withColumnRenamed("average_rating", "new_rating"),
                       "driver_id", "left")
    if prior is not None:
        state = state.join(prior.select("driver_id", F.col("average_rating").alias("old_rating")),
                           "driver_id", "left")
        rated = F.coalesce(F.col("new_rating"), F.col("old_rating"))
    else:
        rated = F.col("new_rating")
    known = drivers.select("driver_id", F.lit(True).alias("known"))
    return (state.join(known, "driver_id", "left")
            .select("driver_id", *COUNTER_COLUMNS, "total", score_column().alias("score"),
                    F.when(F.col("known"), rated).cast("float").alias("average_rating")))


def sliced_score_backfill(readings: DataFrame, drivers: DataFrame, out_dir: str,
                          cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score readings one UTC day at a time, carrying counters and ratings.

    Writes the state after every day and skips days already written, so a
    rerun resumes after the last completed day. Returns each driver's final
    counters, score and rating.
    """
    spark = readings.sparkSession
    flags_path = f"{out_dir}/flags"
    if not _done(spark, flags_path):
        stats = windows.window_stats_from_readings(readings, cfg)
        (windows.window_flags(stats, cfg).withColumn("day", utc_date(F.col("window_start")))
         .write.mode("overwrite").partitionBy("day").parquet(flags_path))
    flags = spark.read.parquet(flags_path)
    # One row per active day: the slice schedule.
    days = sorted(r["day"] for r in flags.select("day").distinct().collect())
    prior = None
    for day in days:
        path = f"{out_dir}/state/day={day.isoformat()}"
        if not _done(spark, path):
            flags_day = flags.filter(F.col("day") == F.lit(day)).drop("day")
            counters = (prior.select("driver_id", *COUNTER_COLUMNS, "total")
                        if prior is not None else None)
            # The day's scored windows feed both the rating and the state; keep
            # them for the duration of this slice's write.
            scored = scoring.scored_windows(flags_day, counters, one_day=True).persist()
            overwrite(_slice_state(flags_day, prior, drivers, scored), path)
            scored.unpersist()
        prior = spark.read.parquet(path)
    if prior is None:
        return spark.createDataFrame([], "driver_id long, cnt_ha long, cnt_hd long, "
                                     "cnt_slt long, cnt_srt long, cnt_slc long, total long, "
                                     "score double, average_rating float")
    return prior.select(*STATE_COLUMNS)


