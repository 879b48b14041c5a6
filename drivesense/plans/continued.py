"""Scoring runs that go on from what earlier runs stored.

Counters, ratings, both logs and the alert feed form one
:class:`~drivesense.sources.tableset.TableSet`, so every run adds to all of them
or to none, and a run repeated under its id adds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F, types as T

from drivesense.config import COUNTER_COLUMNS, DEFAULT_CONFIG, ScoringConfig
from drivesense.operators import rating, scoring
from drivesense.operators.reports import driver_ids
from drivesense.operators.scoring import score_column
from drivesense.plans.scoring import score_windows
from drivesense.schemas import ALERTS, DRIVER_COUNTERS, DRIVERS, INCIDENT_LOG, SCORE_LOG
from drivesense.sources.sinks import overwrite
from drivesense.sources.tableset import TableSet

SCHEMAS: dict[str, T.StructType] = {"drivers": DRIVERS, "driver_counters": DRIVER_COUNTERS, "incident_log": INCIDENT_LOG,
                                    "score_log": SCORE_LOG, "alerts": ALERTS}


def adopt_tables(tables: TableSet, folders: Mapping[str, str]) -> None:
    """Start a set from existing Parquet tables, which are read where they lie and never changed."""
    before = tables.latest()
    if not before["number"]:
        tables.commit(before, "adopted", {}, {name: [folder] for name, folder in folders.items()})


def continue_scoring(tables: TableSet, run_id: str, readings: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> bool:
    """Score new readings on top of the stored counters and ratings, and extend the logs and the alert feed.

    Readings must be new: a window that an earlier run has counted is counted
    again. Cut the readings of runs between windows. Returns False, and does
    nothing, if ``run_id`` was finished before.
    """
    if run_id in tables.latest()["runs"]:
        return False
    stored = {name: tables.read(name, schema) for name, schema in SCHEMAS.items()}
    path = f"{tables.root}/windows/{run_id}"
    overwrite(score_windows(readings, stored["driver_counters"], cfg), path)
    scored = readings.sparkSession.read.parquet(path)
    ratings = rating.driver_rating(scored, rating.rating_start(stored["drivers"]))
    return tables.write(
        run_id,
        append={"incident_log": scoring.incident_rows(scored), "score_log": scoring.rash_scores(scored),
                "alerts": scoring.alert_messages(scored, cfg)},
        replace={"drivers": rating.rating_snapshot(stored["drivers"], ratings),
                 "driver_counters": scoring.state_snapshot(scored, stored["driver_counters"]).drop("score")})


def driver_standings(tables: TableSet) -> DataFrame:
    """Every driver's windows, score and rating so far, and their number of rows in both logs."""
    drivers, counters, incidents, scores = (tables.read(name, SCHEMAS[name]) for name in ("drivers", "driver_counters", "incident_log", "score_log"))
    count = lambda log, name: log.groupBy("driver_id").agg(F.count("*").alias(name))
    state = counters.select("driver_id", *COUNTER_COLUMNS, "total").withColumn("score", score_column()).select("driver_id", "total", "score")
    zero = F.lit(0).cast("long")
    return (driver_ids(drivers, counters, incidents, scores).join(state, "driver_id", "left")
            .join(drivers.select("driver_id", "average_rating"), "driver_id", "left")
            .join(count(incidents, "n_incidents"), "driver_id", "left").join(count(scores, "n_scores"), "driver_id", "left")
            .select("driver_id", F.coalesce("total", zero).alias("total"), "score", "average_rating",
                    F.coalesce("n_incidents", zero).alias("n_incidents"), F.coalesce("n_scores", zero).alias("n_scores")))
