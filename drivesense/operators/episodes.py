"""Spells of rash driving: from the window in which a score falls below the limit to its recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from drivesense.sources.tableset import TableSet

MESSAGES = "driver_id long, event string, at timestamp, value string"


def alert_episodes(scored: DataFrame) -> DataFrame:
    """One row per longest run of a driver's rash windows.

    ``scored`` holds scored windows with ``day`` and position. Runs are cut within
    each driver-day first; only these few rows per day are put together over
    midnight, so a long history never meets in one task window by window.
    """
    in_day = Window.partitionBy("driver_id", "day").orderBy("window_start")
    turns = F.coalesce(F.lag("is_rash").over(in_day) != F.col("is_rash"), F.lit(True)).cast("int")
    rows = scored.withColumn("turns", turns).withColumn("run", F.sum("turns").over(in_day))
    position = F.struct("lat", "lng")
    runs = rows.groupBy("driver_id", "day", "run").agg(
        F.min("window_start").alias("started_at"), F.first("is_rash").alias("is_rash"), F.count("*").alias("n_alerts"),
        F.min("score").alias("lowest_score"), F.min_by(position, "window_start").alias("first"))
    by_start = Window.partitionBy("driver_id").orderBy("started_at")
    turns = F.coalesce(F.lag("is_rash").over(by_start) != F.col("is_rash"), F.lit(True)).cast("int")
    whole = (runs.withColumn("turns", turns).withColumn("run", F.sum("turns").over(by_start)).groupBy("driver_id", "run").agg(
        F.min("started_at").alias("started_at"), F.first("is_rash").alias("is_rash"), F.sum("n_alerts").alias("n_alerts"),
        F.min("lowest_score").alias("lowest_score"), F.min_by("first", "started_at").alias("first")))
    return (whole.withColumn("ended_at", F.lead("started_at").over(by_start)).where("is_rash")
            .select("driver_id", "started_at", "ended_at", "n_alerts", "lowest_score", "first.lat", "first.lng"))


def publish_episodes(tables: TableSet, run_id: str, episodes: DataFrame) -> bool:
    """Append a message for every begin and end that wasn't published yet; all of a run's messages or none."""
    begin, end = (F.struct(F.lit(event).alias("event"), F.col(at).alias("at")) for event, at in (("begin", "started_at"), ("end", "ended_at")))
    found = (episodes.withColumn("x", F.explode(F.array(begin, end))).where("x.at IS NOT NULL")
             .select("driver_id", "x.event", "x.at", F.to_json(F.struct(F.col("driver_id").alias("driverId"), "x.event", "lat", "lng", "lowest_score")).alias("value")))
    known = tables.read("episode_messages", MESSAGES).select("driver_id", "event", "at")
    return tables.write(run_id, append={"episode_messages": found.join(known, ["driver_id", "event", "at"], "left_anti")})
