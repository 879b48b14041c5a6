"""Batch scoring: readings -> windows, flags, running scores, logs, alerts,
new ratings and driver state.

The scored windows are written once and read back, which cuts the lineage:
every side output reads the compact window table instead of re-scanning and
re-shuffling the raw readings. Outputs are overwritten, so a rerun on the same
input rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from drivesense.config import DEFAULT_CONFIG, FLAG_COLUMNS, ScoringConfig
from drivesense.operators import rating, scoring, windows
from drivesense.sources import readings as rd
from drivesense.sources.sinks import overwrite, write_together

SCORED_COLUMNS = ["driver_id", "window_start", *FLAG_COLUMNS, "cnt_ha", "cnt_hd", "cnt_slt",
                  "cnt_srt", "cnt_slc", "total", "score", "is_rash"]


def score_windows(readings: DataFrame, prior: DataFrame | None = None,
                  cfg: ScoringConfig = DEFAULT_CONFIG, dedupe: bool = True) -> DataFrame:
    """Scored windows (flags, counters, score, position) of raw readings."""
    stats = windows.window_stats_from_readings(readings, cfg, dedupe=dedupe)
    return scoring.scored_windows(windows.window_flags(stats, cfg), prior, cfg)


def write_side_outputs(scored: DataFrame, drivers: DataFrame, out_dir: str,
                       prior: DataFrame | None = None,
                       cfg: ScoringConfig = DEFAULT_CONFIG) -> dict[str, str]:
    """Incident log, score log, alert feed, driver snapshot and driver state."""
    paths = {name: f"{out_dir}/{name}" for name in
             ("incident_log", "score_log", "alerts", "drivers", "driver_state")}
    new_ratings = rating.driver_rating(scored, rating.rating_start(drivers))
    write_together({
        paths["drivers"]: rating.rating_snapshot(drivers, new_ratings),
        paths["incident_log"]: scoring.incident_rows(scored),
        paths["score_log"]: scoring.rash_scores(scored),
        paths["alerts"]: scoring.alert_messages(scored, cfg),
        paths["driver_state"]: scoring.state_snapshot(scored, prior)})
    return paths


def score_backfill(readings: DataFrame, drivers: DataFrame, out_dir: str,
                   cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whole batch scoring job over ``readings``; returns the scored windows."""
    spark = readings.sparkSession
    overwrite(rd.reading_quarantine(readings), f"{out_dir}/quarantine")
    scored_path = f"{out_dir}/windows"
    overwrite(score_windows(readings, cfg=cfg), scored_path)
    scored = spark.read.parquet(scored_path)
    write_side_outputs(scored, drivers, out_dir, cfg=cfg)
    return scored.select(*SCORED_COLUMNS)
