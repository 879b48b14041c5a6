"""Dashboard documents of single drivers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from drivesense.operators import forecast as fc, reports
from drivesense.plans import forecast as forecast_plan
from drivesense.sources.tableset import TableSet


def driver_dashboard(driver_ids: Iterable[int], drivers: DataFrame, incidents: DataFrame, scores: DataFrame,
                     models: TableSet) -> DataFrame:
    """Profile, incident timeline, incident mix and forecast of some drivers, as JSON.

    One row per distinct id, known or not. Only the requested drivers' rows leave
    the scans. Forecasts come from the newest published model; one is trained only
    if there is none.
    """
    ids = sorted({int(i) for i in driver_ids})
    wanted = drivers.sparkSession.createDataFrame([(i,) for i in ids], "driver_id long")
    own_drivers, own_incidents, own_scores = (reports.for_drivers(table, ids) for table in (drivers, incidents, scores))
    # Drivers whom no table knows are shown like registered ones without incidents.
    unseen = wanted.join(reports.driver_ids(own_incidents, own_scores), "driver_id", "left_anti")
    mix = reports.incident_mix(reports.incident_counts(own_incidents), own_drivers.select("driver_id").union(unseen))
    documents = reports.report_json(reports.driver_profile(wanted, own_drivers), reports.incident_timeline(own_incidents, own_scores), mix)
    forecasts = fc.forecast_report(forecast_plan.forecast(own_scores, models, history=scores))
    return documents.join(forecasts, "driver_id", "left").withColumn("forecast", F.coalesce("forecast", F.lit("[]")))
