"""Stored reports and models that are brought up to date from new rows alone."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from drivesense.operators import forecast as fc, reports
from drivesense.plans import refit, report_tables
from drivesense.plans.forecast import newest_model
from drivesense.sources.tables import read_table
from drivesense.sources.tableset import TableSet
from tests.frames import assert_same_rows


def _full_reports(incidents, scores):
    return {"incident_counts": reports.incident_counts(incidents), "hourly_best_score": reports.hourly_best_score(scores),
            "incident_timeline": reports.incident_timeline(incidents, scores).select("driver_id", "minute", "hour", "incident_count", "score", "n_incidents")}


def test_reports_equal_full_ones_after_each_append(spark, data_dir, scratch):
    logs = [read_table(spark, os.path.join(data_dir, "sf0.001"), name) for name in ("incident_log", "score_log")]
    tables = TableSet(spark, f"{scratch}/set")
    parts = ["ts < timestamp'2026-03-10'", "ts >= timestamp'2026-03-09'", "ts < timestamp'2026-03-05'"]  # the last two repeat rows
    seen = "false"
    for number, part in enumerate(parts):
        seen = f"{seen} OR {part}"
        changed = report_tables.refresh_reports(tables, f"run-{number}", *(log.where(part) for log in logs))
        assert (changed.count() > 0) == (number < 2)
        for name, full in _full_reports(*(log.where(seen) for log in logs)).items():
            assert_same_rows(tables.read(name, report_tables.REPORTS[name]).toPandas(), full.toPandas())
    assert report_tables.refresh_reports(tables, "run-1", *logs).count() == 0


def test_an_entry_pushed_out_of_the_timeline_is_reported(spark, scratch):
    stamp = lambda minute: F.expr(f"timestamp'2026-03-02 10:00:00' + make_interval(0, 0, 0, 0, 0, {minute}, 0)")
    minutes = spark.range(1, 27).select(F.lit(1).cast("long").alias("driver_id"), stamp("id").alias("ts"))
    incidents, scores = (minutes.withColumn("incident_type", F.lit("Hard Acceleration")).select("driver_id", "incident_type", "ts"),
                         minutes.withColumn("score", F.lit(900).cast("float")).select("driver_id", "score", "ts"))
    tables = TableSet(spark, f"{scratch}/set")
    report_tables.refresh_reports(tables, "old", incidents, scores)
    first = stamp("0").alias("ts")
    changed = report_tables.refresh_reports(tables, "new", incidents.limit(1).select("driver_id", "incident_type", first), scores.limit(1).select("driver_id", "score", first))
    found = {(r.report, r.item, r.old_value, r.new_value) for r in changed.collect()}
    assert found == {("incident_counts", "Hard Acceleration", 26.0, 27.0), ("incident_timeline", "0", None, 1.0), ("incident_timeline", "25", 1.0, None)}


def test_daily_refits_equal_a_fit_on_all_rows(spark, data_dir, scratch):
    scores = read_table(spark, os.path.join(data_dir, "sf0.01"), "score_log")
    tables, models = TableSet(spark, f"{scratch}/sums"), TableSet(spark, f"{scratch}/models")
    cut = "ts < timestamp'2026-03-20'"
    half = refit.refit_daily(tables, models, "first", scores.where(cut)).count()
    days = refit.refit_daily(tables, models, "second", scores.where(f"NOT {cut}")).orderBy("day").collect()
    assert half < len(days) and len(models.latest()["runs"]) == 2
    assert refit.refit_daily(tables, models, "second", scores).count() == len(days)
    rows = fc.training_rows(scores)
    data = rows.toPandas()
    assert days[-1].n_scores == len(data) and [r.n_scores for r in days] == sorted(r.n_scores for r in days)
    full = fc.cubic_pipeline().fit(rows).transform(rows).orderBy("driver_id", "ts", "label").toPandas()
    refitted = newest_model(models).transform(rows).orderBy("driver_id", "ts", "label").toPandas()
    assert np.abs(full.prediction - refitted.prediction).max() < 1e-3
    assert days[-1].model_mse == pytest.approx(((full.label - full.prediction) ** 2).mean(), rel=1e-6)
    assert days[-1].baseline_mse == pytest.approx(data.label.var(ddof=0))


def test_refit_of_few_rows_and_of_none(spark, scratch):
    tables, models = TableSet(spark, f"{scratch}/sums"), TableSet(spark, f"{scratch}/models")
    scores = spark.createDataFrame([(5, 900.0)], "driver_id long, score float").withColumn("ts", F.expr("timestamp'2026-03-02 10:07:00'"))
    assert refit.refit_daily(tables, models, "none", scores.limit(0)).count() == 0 and newest_model(models) is None
    day = refit.refit_daily(tables, models, "one", scores).collect()[0]
    assert (day.n_scores, round(day.model_mse, 6), round(day.baseline_mse, 6)) == (1, 0.0, 0.0)
    grid = spark.createDataFrame([(5.0, 7.0)], "d double, hour double")
    assert newest_model(models).transform(grid).first().prediction == pytest.approx(900.0)
