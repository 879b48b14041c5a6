"""Physical-plan properties that matter at scale."""

import os

import pytest

from drivesense import jobs
from drivesense.operators import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", [
    "window_stats", "window_flags", "running_counters", "safety_score", "current_scores",
    "incremental_counters", "fleet_daily_summary", "driver_daily_summary", "alert_hotspots",
    "incident_counts", "incident_mix", "incident_timeline", "hourly_best_score",
    "driver_profile", "fleet_incident_mix", "unknown_drivers", "csv_readings",
])
def test_no_python_and_no_pair_explosion(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_raw_readings_shuffled_once_for_windows(spark, folder):
    plan = _plan(jobs.window_stats(spark, folder))
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_COL" in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, folder):
    plan = _plan(reports.for_drivers(jobs.hourly_best_score(spark, folder), [200001]))
    assert "PushedFilters: [IsNotNull(driver_id), EqualTo(driver_id,200001)]" in plan
    assert "ReadSchema: struct<driver_id:bigint,score:float,ts:timestamp>" in plan
