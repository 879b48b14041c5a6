"""Driver reports over the incident and score logs, and their JSON export.

Every report covers all drivers at once; a caller filters by ``driver_id``
when it wants one driver, and the filter is pushed to the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from drivesense.functions.time import utc_hour, utc_minute

TIMELINE_CAP = 25


def for_drivers(report: DataFrame, ids: list[int] | None) -> DataFrame:
    """Restrict a report to some drivers; ``None`` keeps all of them.

    The filter is pushed down to the table scans by the optimizer.
    """
    return report if ids is None else report.filter(F.col("driver_id").isin(list(ids)))


def driver_ids(*frames: DataFrame) -> DataFrame:
    """Distinct non-null ``driver_id`` over several frames."""
    ids = None
    for f in frames:
        part = f.select("driver_id").filter(F.col("driver_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct()


def driver_profile(ids: DataFrame, drivers: DataFrame) -> DataFrame:
    """Name, phone and rating for each id; 'n/a', 'n/a', 0.0 for unknown ids."""
    d = drivers.select("driver_id", "name", "phone_number", "average_rating",
                       F.lit(True).alias("_known"))
    j = ids.join(d, "driver_id", "left")
    known = F.col("_known").isNotNull()
    return j.select(
        "driver_id",
        F.when(known, F.col("name")).otherwise(F.lit("n/a")).alias("driver_name"),
        F.when(known, F.col("phone_number")).otherwise(F.lit("n/a")).alias("driver_phone"),
        F.when(known, F.coalesce(F.col("average_rating").cast("double"), F.lit(0.0)))
         .otherwise(F.lit(0.0)).alias("driver_score"))


def incident_counts(incidents: DataFrame) -> DataFrame:
    """Distinct incident rows counted per driver and type (types as stored)."""
    return (incidents.distinct().groupBy("driver_id", "incident_type")
            .agg(F.count(F.lit(1)).alias("n_incidents")))


def incident_mix(counts: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per driver, floor of each type's percentage share, and 'other' for the loss.

    ``counts`` comes from :func:`incident_counts`. Drivers of ``drivers``
    without incidents get ('other', 100).
    """
    per_driver = Window.partitionBy("driver_id")  # at most one row per type
    shares = counts.select(
        "driver_id", F.col("incident_type").alias("name"),
        F.floor(F.lit(100.0) * F.col("n_incidents")
                / F.sum("n_incidents").over(per_driver)).cast("double").alias("value"))
    loss = (shares.groupBy("driver_id").agg(F.sum("value").alias("s"))
            .filter(F.col("s") < 100)
            .select("driver_id", F.lit("other").alias("name"),
                    (F.lit(100.0) - F.col("s")).alias("value")))
    empty = (drivers.select("driver_id").distinct()
             .join(counts.select("driver_id"), "driver_id", "left_anti")
             .select("driver_id", F.lit("other").alias("name"), F.lit(100.0).alias("value")))
    return shares.unionByName(loss).unionByName(empty)


def incident_timeline(incidents: DataFrame, scores: DataFrame, cap: int = TIMELINE_CAP) -> DataFrame:
    """Incidents paired with logged scores by minute of the hour.

    Each side is aggregated per ``(driver_id, minute)`` before the join, so the
    pair count is a product of counts rather than a multiplied join.
    """
    inc = (incidents.distinct()
           .groupBy("driver_id", utc_minute(F.col("ts")).alias("minute"))
           .agg(F.count(F.lit(1)).alias("n_incidents")))
    sc = (scores.distinct()
          .groupBy("driver_id", utc_minute(F.col("ts")).alias("minute"))
          .agg(F.count(F.lit(1)).alias("n_scores"), F.max("score").alias("best")))
    return timeline_of_minutes(inc, sc, cap)


def timeline_of_minutes(incidents: DataFrame, scores: DataFrame, cap: int = TIMELINE_CAP) -> DataFrame:
    """The timeline from ``n_incidents``, ``n_scores`` and the ``best`` score per driver and minute."""
    joined = incidents.join(scores, ["driver_id", "minute"], "inner")
    ranked = joined.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("driver_id").orderBy("minute")))
    return ranked.filter(F.col("_rn") <= cap).select(
        "driver_id", "minute",
        (F.col("minute") % 24 + 1).alias("hour"),
        (F.col("n_incidents") * F.col("n_scores")).alias("incident_count"),
        F.floor(F.col("best")).cast("int").alias("score"),
        "n_incidents")


def hourly_best_score(scores: DataFrame) -> DataFrame:
    """Greatest logged score per driver and hour of day, across all days."""
    return (scores.groupBy("driver_id", utc_hour(F.col("ts")).alias("hour"))
            .agg(F.max("score").alias("best_score")))


def report_json(profile: DataFrame, timeline: DataFrame, mix: DataFrame) -> DataFrame:
    """Profile, incident timeline and incident mix of every driver as JSON text."""
    tl = (timeline.groupBy("driver_id").agg(F.array_sort(F.collect_list(F.struct(
        "minute", F.col("hour").alias("hour"), F.col("incident_count").alias("incidentCount"),
        F.col("score").alias("score")))).alias("t"))
        .select("driver_id", F.to_json(F.transform(
            "t", lambda x: F.struct(x["hour"].alias("hour"),
                                    x["incidentCount"].alias("incidentCount"),
                                    x["score"].alias("score")))).alias("incidents")))
    mx = (mix.groupBy("driver_id").agg(F.array_sort(F.collect_list(F.struct(
        (F.col("name") == "other").alias("last"), "name", "value"))).alias("m"))
        .select("driver_id", F.to_json(F.transform(
            "m", lambda x: F.struct(x["name"].alias("name"), x["value"].alias("value"))))
            .alias("incident_types")))
    prof = profile.select("driver_id", F.to_json(F.struct(
        F.col("driver_id").alias("driverId"), F.col("driver_name").alias("driverName"),
        F.col("driver_score").alias("driverScore"), F.col("driver_phone").alias("driverPhone")),
        {"ignoreNullFields": "false"}).alias("profile"))
    return (prof.join(tl, "driver_id", "left").join(mx, "driver_id", "left")
            .select("driver_id", "profile",
                    F.coalesce("incidents", F.lit("[]")).alias("incidents"),
                    F.coalesce("incident_types", F.lit("[]")).alias("incident_types")))


def fleet_incident_mix(incidents: DataFrame) -> DataFrame:
    """Per incident type: incidents, distinct drivers and share of all incidents."""
    per_type = (incidents.distinct().groupBy("incident_type")
                .agg(F.count(F.lit(1)).alias("n_incidents"),
                     F.countDistinct("driver_id").alias("n_drivers")))
    # One row per incident type reaches this window, so the single partition is small.
    everything = Window.partitionBy()
    return per_type.withColumn(
        "share_pct", F.lit(100.0) * F.col("n_incidents") / F.sum("n_incidents").over(everything))


def hourly_incident_profile(incidents: DataFrame) -> DataFrame:
    """Incidents and distinct drivers by hour of day and incident type."""
    return (incidents.distinct()
            .groupBy(utc_hour(F.col("ts")).alias("hour"), "incident_type")
            .agg(F.count(F.lit(1)).alias("n_incidents"),
                 F.countDistinct("driver_id").alias("n_drivers")))
