"""Runs that build on stored tables: scoring, ratings, models and dashboards."""

import json
import os

import pytest

from drivesense import jobs
from drivesense.operators import rating
from drivesense.plans import continued, dashboard, forecast as forecast_plan, scoring as scoring_plan
from drivesense.schemas import SCORE_LOG
from drivesense.sources.tables import read_table, table_path
from drivesense.sources.tableset import TableSet
from tests import builders
from tests.frames import assert_same_rows

NAMES = ("drivers", "driver_counters", "incident_log", "score_log")


def _adopted(spark, scratch, folder, name="set"):
    tables = TableSet(spark, f"{scratch}/{name}")
    continued.adopt_tables(tables, {n: table_path(folder, n) for n in NAMES})
    return tables


def _standings(tables):
    return continued.driver_standings(tables).toPandas()


def test_two_runs_equal_one_and_a_repeated_run_adds_nothing(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    readings = read_table(spark, folder, "sensor_readings")
    cut = "event_time < timestamp'2026-03-10 00:00:00'"
    parts = _adopted(spark, scratch, folder, "parts")
    assert continued.continue_scoring(parts, "first", readings.where(cut))
    half = _standings(parts)
    assert not continued.continue_scoring(parts, "first", readings)
    assert_same_rows(_standings(parts), half)
    assert continued.continue_scoring(parts, "second", readings.where(f"NOT {cut} OR event_time IS NULL"))
    whole = _adopted(spark, scratch, folder, "whole")
    continued.continue_scoring(whole, "all", readings)
    assert_same_rows(_standings(parts), _standings(whole))
    assert parts.read("alerts", continued.SCHEMAS["alerts"]).count() == whole.read("alerts", continued.SCHEMAS["alerts"]).count()


def test_a_crash_between_two_tables_leaves_the_old_state(spark, scratch, monkeypatch):
    tables = TableSet(spark, f"{scratch}/set")
    one = spark.createDataFrame([(1,)], "x long")
    assert tables.write("a", append={"log": one}, replace={"state": one})
    broken = one.selectExpr("IF(x = 1, raise_error('lost'), x) AS x")
    with pytest.raises(Exception, match="lost"):
        tables.write("b", append={"log": one}, replace={"state": broken})
    assert [tables.read(name, "x long").count() for name in ("log", "state", "other")] == [1, 1, 0]
    assert tables.write("b", append={"log": one}, replace={"state": one.limit(0)}) and not tables.write("b", append={"log": one})
    assert [tables.read(name, "x long").count() for name in ("log", "state")] == [2, 0]
    before = {**tables.latest(), "number": 1}
    with pytest.raises(RuntimeError, match="another run"):
        tables.commit(before, "c", {}, {})


def test_infinite_and_missing_ratings_stay(spark, scratch):
    rows = [(d, s, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0) for d in (1, 2, 3, 4) for s in (0, 5, 90_000)]
    scored = scoring_plan.score_windows(builders.readings(spark, rows))
    start = rating.rating_start(builders.drivers(spark, [(1, "a", None, float("inf")), (2, "b", None, None), (3, "c", None, float("nan")), (4, "d", None, 999.0)]))
    final = {r.driver_id: (str(r.average_rating), r.n_windows) for r in rating.driver_rating(scored, start).collect()}
    assert final == {1: ("inf", 3), 2: ("None", 3), 3: ("nan", 3), 4: ("999.0", 3)}
    assert rating.rating_trail(scored, start).where("driver_id = 1 AND average_rating = double('Infinity')").count() == 3
    one_day = scored.where("window_start < timestamp'2026-03-03'")
    assert {r.driver_id for r in rating.one_day_rating(one_day, start).collect()} == {1, 2, 3, 4}


def test_backfill_repeated_under_its_id_rewrites_the_same_folder(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first = jobs.score_backfill(spark, folder, run_id="march").toPandas()
    again = jobs.score_backfill(spark, folder, run_id="march")
    assert_same_rows(again.toPandas(), first)
    log = spark.read.parquet(os.path.join(jobs.run_dir(spark, "score_backfill", "march"), "incident_log"))
    assert log.count() == jobs.incident_rows(spark, folder).count()


def test_dashboard_equals_the_full_reports_and_uses_the_saved_model(spark, data_dir, scratch, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    drivers, incidents, scores = (read_table(spark, folder, n) for n in ("drivers", "incident_log", "score_log"))
    models = TableSet(spark, f"{scratch}/models")
    known = [r.driver_id for r in scores.select("driver_id").distinct().orderBy("driver_id").limit(3).collect()]
    first = dashboard.driver_dashboard([*known, *known, -5], drivers, incidents, scores, models).toPandas().set_index("driver_id")
    assert sorted(first.index) == sorted([*known, -5]) and len(models.latest()["runs"]) == 1
    monkeypatch.setattr(forecast_plan, "train", None)  # a second request must not train
    alone = dashboard.driver_dashboard(known[:1], drivers, incidents, scores, models).collect()[0]
    full = jobs.report_json(spark, folder).where(f"driver_id = {known[0]}").collect()[0]
    assert [json.loads(alone[c]) for c in ("profile", "incidents")] == [json.loads(full[c]) for c in ("profile", "incidents")]
    assert json.loads(alone.incident_types)[-1] == json.loads(full.incident_types)[-1]
    assert alone.forecast == first.loc[known[0]].forecast
    nobody = first.loc[-5]
    assert json.loads(nobody.profile) == {"driverId": -5, "driverName": "n/a", "driverPhone": "n/a", "driverScore": 0.0}
    assert [json.loads(nobody[c]) for c in ("incidents", "incident_types", "forecast")] == [[], [{"name": "other", "value": 100.0}], []]


def test_no_scores_need_no_model(spark, scratch):
    models = TableSet(spark, f"{scratch}/models")
    assert forecast_plan.forecast(spark.createDataFrame([], SCORE_LOG), models).count() == 0
