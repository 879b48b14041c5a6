"""Stored driver reports that are brought up to date from new log rows alone.

Next to the reports a :class:`~drivesense.sources.tableset.TableSet` keeps both
logs and, for every day, sums from which the reports are added up. New rows
replace the sums of their own days only, worked out from all rows of these days,
so repeated rows still count once. Then the reports of the drivers concerned are
added up again; all others are carried over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from drivesense.functions.time import utc_date, utc_hour, utc_minute
from drivesense.operators import reports
from drivesense.sources.tableset import TableSet

LOGS = {"incident_log": "driver_id long, incident_type string, ts timestamp, day date",
        "score_log": "driver_id long, score float, ts timestamp, day date"}
SUMS = {"incident_sums": "driver_id long, day date, incident_type string, minute int, n long, version int",
        "score_sums": "driver_id long, day date, hour int, minute int, n long, best float, version int"}
SUMMED_DAYS = "day date, version int"
REPORTS = {"incident_counts": "driver_id long, incident_type string, n_incidents long",
           "hourly_best_score": "driver_id long, hour int, best_score float",
           "incident_timeline": "driver_id long, minute int, hour int, incident_count long, score int, n_incidents long"}
#: The column that tells a driver's entries apart and the one that is watched for changes.
ENTRIES = {"incident_counts": ("incident_type", "n_incidents"), "hourly_best_score": ("hour", "best_score"),
           "incident_timeline": ("minute", "incident_count")}
CHANGES = "report string, driver_id long, item string, old_value double, new_value double"


def _clustered(log: DataFrame) -> DataFrame:
    """Rows laid out by day and driver, so that a query for some of them skips most of the files."""
    return log.repartitionByRange("day", "driver_id").sortWithinPartitions("day", "driver_id")


def incident_sums(incidents: DataFrame) -> DataFrame:
    """Distinct incidents per driver, day, type and minute of the hour."""
    return incidents.distinct().groupBy("driver_id", "day", "incident_type", utc_minute(F.col("ts")).alias("minute")).agg(F.count("*").alias("n"))


def score_sums(scores: DataFrame) -> DataFrame:
    """Distinct logged scores and the best one per driver, day, hour and minute of the hour."""
    return (scores.distinct().groupBy("driver_id", "day", utc_hour(F.col("ts")).alias("hour"), utc_minute(F.col("ts")).alias("minute"))
            .agg(F.count("*").alias("n"), F.max("score").alias("best")))


def added_up(incidents: DataFrame, scores: DataFrame) -> dict[str, DataFrame]:
    """The three reports from the sums of all days."""
    by_minute = incidents.groupBy("driver_id", "minute").agg(F.sum("n").alias("n_incidents"))
    scored = scores.groupBy("driver_id", "minute").agg(F.sum("n").alias("n_scores"), F.max("best").alias("best"))
    return {"incident_counts": incidents.groupBy("driver_id", "incident_type").agg(F.sum("n").alias("n_incidents")),
            "hourly_best_score": scores.groupBy("driver_id", "hour").agg(F.max("best").alias("best_score")),
            "incident_timeline": reports.timeline_of_minutes(by_minute, scored)}


def changed_entries(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Report entries that were added, altered or removed, with their values before and after."""
    parts = []
    for name, (item, value) in ENTRIES.items():
        before, after = (r[name].select("driver_id", F.col(item).cast("string").alias("item"), F.col(value).cast("double").alias(alias))
                         for r, alias in ((old, "old_value"), (new, "new_value")))
        both = before.join(after, ["driver_id", "item"], "full").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        parts.append(both.select(F.lit(name).alias("report"), "driver_id", "item", "old_value", "new_value"))
    return reduce(DataFrame.unionAll, parts)


def refresh_reports(tables: TableSet, run_id: str, incidents: DataFrame, scores: DataFrame) -> DataFrame:
    """Add new log rows to the stored reports; returns the entries that changed.

    The old reports stay readable until all new ones are written. Rows that the
    logs already hold change nothing, and neither does a run repeated under its id.
    """
    spark, before = incidents.sparkSession, tables.latest()
    if run_id in before["runs"]:
        return spark.createDataFrame([], CHANGES)
    version = before["number"] + 1
    fresh = {"incident_log": incidents, "score_log": scores}
    fresh = {name: log.withColumn("day", utc_date(F.col("ts"))) for name, log in fresh.items()}
    # One value per calendar day with new rows.
    days = [r.day for r in fresh["incident_log"].select("day").union(fresh["score_log"].select("day")).distinct().collect()]
    concerned = reports.driver_ids(*fresh.values())
    whole = {name: tables.read(name, LOGS[name]).where(F.col("day").isin(days)).unionByName(log) for name, log in fresh.items()}
    new_sums = {"incident_sums": incident_sums(whole["incident_log"]), "score_sums": score_sums(whole["score_log"])}
    valid = (tables.read("summed_days", SUMMED_DAYS).where(~F.col("day").isin(days)).groupBy("day").agg(F.max("version").alias("version")))
    sums = {name: tables.read(name, SUMS[name]).join(valid, ["day", "version"], "left_semi").drop("version").unionByName(frame)
            .join(concerned, "driver_id", "left_semi") for name, frame in new_sums.items()}
    old = {name: tables.read(name, schema) for name, schema in REPORTS.items()}
    theirs = added_up(sums["incident_sums"], sums["score_sums"])
    columns = {name: frame.columns for name, frame in old.items()}
    tables.write(
        run_id,
        append={**{name: _clustered(log) for name, log in fresh.items()},
                **{name: frame.withColumn("version", F.lit(version)) for name, frame in new_sums.items()},
                "summed_days": spark.createDataFrame([(day, version) for day in days], SUMMED_DAYS)},
        replace={name: frame.join(concerned, "driver_id", "left_anti").select(columns[name]).union(theirs[name].select(columns[name]))
                 for name, frame in old.items()})
    return changed_entries(old, {name: tables.read(name, schema) for name, schema in REPORTS.items()})
