"""Compacted logs, erased drivers, the hourly backtest and trips over midnight, on small made-up rows."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from drivesense.operators.forecast import forecast_backtest
from drivesense.operators.trips import driver_session_report
from drivesense.plans.upkeep import compact_log, erase_drivers, line_driver

START = datetime(2026, 3, 2, 23, 50, tzinfo=timezone.utc)


def test_compacting_twice_removes_nothing_more(spark, scratch):
    rows = [(1, 900.5, START)] * 3 + [(1, 900.5, START + timedelta(hours=1)), (None, 800.0, START)]
    log = spark.createDataFrame(rows, "driver_id long, score float, ts timestamp").repartition(5)
    counts = {(r.n_before, r.n_after) for r in compact_log(log, f"{scratch}/one").collect()}
    assert counts == {(4, 2), (1, 1)}
    again = compact_log(spark.read.parquet(f"{scratch}/one").select(*log.columns), f"{scratch}/two")
    assert all(r.n_before == r.n_after for r in again.collect())


@pytest.mark.parametrize("line, driver", [
    ("100042,1,2", "100042"), (" 100042.0\r", "100042"), ("+00100042.00,x", "100042"), ("1000421,1", "1000421"),
    ("-5,", "-5"), ("-0,", "0"), ("100042.5,1", ""), ("x,100042", ""), ("", "")])
def test_driver_of_a_telemetry_line(spark, line, driver):
    assert spark.range(1).select(line_driver(F.lit(line))).first()[0] == driver


def test_erasing_keeps_rows_without_driver(spark, scratch):
    tables = {"people": spark.createDataFrame([(7, "a"), (None, "b"), (8, "c"), (8, "c")], "driver_id long, name string"),
              "telemetry_lines": spark.createDataFrame([("7,1",), (None,), ("77,1",)], "line string")}
    found = {r.table_name: (r.n_removed, r.n_kept) for r in erase_drivers(tables, [7], scratch).collect()}
    assert found == {"people": (1, 3), "telemetry_lines": (1, 2)}
    assert spark.read.parquet(f"{scratch}/people").where("driver_id = 7").isEmpty()


def test_backtest_splits_off_the_last_week(spark, scratch):
    rows = [(d % 5, 800.0 + d % 5 + (h - 12) / 2, START.replace(hour=h, minute=0) + timedelta(days=d)) for d in range(20) for h in range(0, 24, 3)]
    scores = spark.createDataFrame(rows + rows[:9], "driver_id long, score float, ts timestamp")
    found = {r.subset: r for r in forecast_backtest(scores, f"{scratch}/model").collect()}
    assert (found["train"].n_scores, found["test"].n_scores) == (13 * 8, 7 * 8)
    assert found["train"].model_mse < 0.1 < found["train"].baseline_mse
    recent = scores.where(F.col("ts") > F.lit(START + timedelta(days=14)))
    assert forecast_backtest(recent, f"{scratch}/none").count() == 0
    assert forecast_backtest(scores.limit(0), f"{scratch}/none").count() == 0


def test_trips_go_on_over_midnight_and_gaps_in_the_fix(spark):
    def reading(minute, lat, lng):
        return 1, START + timedelta(minutes=minute), lat, lng, 0.0, 0.0, 0.0, 0.0
    rows = [reading(0, 10.0, 20.0), reading(9, 0.0, 0.0), reading(19, 10.0, 21.0), reading(29, 10.0, 22.0)]
    frame = spark.createDataFrame(rows + rows[:1], "driver_id long, event_time timestamp, lat double, lng double, "
                                  "acc_x double, acc_y double, pitch double, roll double")
    [trip] = driver_session_report(frame).collect()
    assert trip.duration_s == 29 * 60
    assert trip.distance_km == pytest.approx(2 * 109.5, rel=1e-3)
