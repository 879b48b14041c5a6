"""What workers and Spark's driver hold at once stays bounded as tables grow."""

import pandas as pd

from drivesense.operators import imaging, trips
from drivesense.schemas import SENSOR_READINGS
from drivesense.streaming import scoring
from tests import builders


def test_glyphs_are_handed_on_in_small_pieces():
    plates = pd.DataFrame({"image_id": [str(k) for k in range(1000)], "min_row": 0, "min_col": 0, "max_row": 8, "max_col": 8,
                           "crop": [b"\x00" * 8] * 1000})
    pieces = list(imaging._characters(iter([plates])))
    assert max(map(len, pieces)) <= imaging.PIECE_ROWS
    assert pd.concat(pieces).image_id.tolist() == plates.image_id.tolist()


def test_stream_limits_broadcasts_in_its_own_session_only(spark, scratch, monkeypatch):
    key, seen = "spark.sql.autoBroadcastJoinThreshold", []
    before = spark.conf.get(key)
    monkeypatch.setattr(scoring, "score_batch", lambda batch, *_, **__: seen.append(batch.sparkSession.conf.get(key)))
    builders.readings(spark, [(1, 0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0)]).coalesce(1).write.parquet(f"{scratch}/landing")
    scoring.start_readings_stream(spark, f"{scratch}/landing", builders.drivers(spark, []), f"{scratch}/out",
                                  f"{scratch}/checkpoint", SENSOR_READINGS).awaitTermination()
    assert seen == [scoring.BROADCAST_LIMIT] and spark.conf.get(key) == before


def test_batches_copy_only_the_touched_drivers_to_all_tasks(spark, scratch, monkeypatch):
    plans = {}

    def noted(write):
        def run(df, path, *rest):
            plans[path.removeprefix(f"{scratch}/out/").split("/batch_id")[0]] = df._jdf.queryExecution().executedPlan().toString()
            write(df, path, *rest)
        return run

    for name in ("overwrite", "overwrite_run", "write_version"):
        monkeypatch.setattr(scoring, name, noted(getattr(scoring, name)))
    for day in range(2):
        rows = [(driver, 86400.0 * day, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0) for driver in range(60)]
        builders.readings(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing/{day}")
    drivers = builders.drivers(spark, [(driver, "a", None, 900.0) for driver in range(60)])
    scoring.start_readings_stream(spark, f"{scratch}/landing", drivers, f"{scratch}/out", f"{scratch}/checkpoint", SENSOR_READINGS).awaitTermination()
    assert {"steps/recent_state", "steps/start_ratings", "first_days", "versions/day_state"} < plans.keys()
    assert [name for name, plan in plans.items() if "BroadcastExchange" in plan] == ["versions/windows"]


def test_many_touched_drivers_are_not_copied(spark, scratch, monkeypatch):
    monkeypatch.setattr(scoring, "COPIED_DRIVERS", 1)
    plans, write = [], scoring.write_version
    monkeypatch.setattr(scoring, "write_version", lambda df, *rest: (plans.append(df._jdf.queryExecution().executedPlan().toString()), write(df, *rest)))
    builders.readings(spark, [(driver, 0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0) for driver in range(3)]).coalesce(1).write.parquet(f"{scratch}/landing")
    scoring.start_readings_stream(spark, f"{scratch}/landing", builders.drivers(spark, []), f"{scratch}/out",
                                  f"{scratch}/checkpoint", SENSOR_READINGS).awaitTermination()
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert scoring.current_scored(scoring.ScoringStore(spark, f"{scratch}/out")).count() == 3


def test_reading_current_rows_copies_no_table_to_all_tasks(spark, scratch):
    store, drivers = scoring.ScoringStore(spark, f"{scratch}/out"), builders.drivers(spark, [])
    for batch, seconds in enumerate([(0, 86400), (86400, 86405)]):
        rows = [(driver, second, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0) for driver in range(3) for second in seconds]
        scoring.score_batch(builders.readings(spark, rows), batch, store, drivers)
    for output, count in (("windows", 9), ("day_state", 6)):
        current = store.current(output)
        assert "BroadcastExchange" not in current._jdf.queryExecution().executedPlan().toString()
        assert current.count() == count


def test_batches_aggregate_their_readings_once(spark, scratch, monkeypatch):
    plans, write = {}, scoring.write_version

    def noted(df, path, batch_id):
        plans[path.removeprefix(f"{scratch}/out/")] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, batch_id)

    monkeypatch.setattr(scoring, "write_version", noted)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    rows = [(1, 5.0 * k, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0) for k in range(3)]
    scoring.score_batch(builders.readings(spark, rows), 0, scoring.ScoringStore(spark, f"{scratch}/out"), builders.drivers(spark, []))
    # The windows and their day totals both come from the kept windows, which are released afterwards.
    assert plans["versions/windows"].count("InMemoryTableScan") == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_batches_write_as_many_files_as_their_rows_need(spark, scratch):
    rows = [(driver, 86400.0 * day, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0) for driver in range(60) for day in range(2)]
    builders.readings(spark, rows).coalesce(1).write.parquet(f"{scratch}/landing")
    drivers = builders.drivers(spark, [(driver, "a", None, 900.0) for driver in range(60)])
    scoring.start_readings_stream(spark, f"{scratch}/landing", drivers, f"{scratch}/out", f"{scratch}/checkpoint", SENSOR_READINGS).awaitTermination()
    store = scoring.ScoringStore(spark, f"{scratch}/out")
    assert store.current("day_state").count() == 120
    written = {name: len(spark.read.parquet(store.path(*name.split("/"))).inputFiles()) for name in ("first_days", "versions/day_state")}
    assert written == {"first_days": 1, "versions/day_state": 2}


def test_more_readings_are_cut_into_trips_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(trips, "TASK_ROWS", 10)
    rows = [(1, 300.0 * k, 1.0, 1.0 + k, 0.0, 0.0, 0.0, 0.0) for k in range(95)]
    report = trips.driver_session_report(builders.readings(spark, rows))
    assert "hour#" in (plan := report._jdf.queryExecution().executedPlan().toString()) and ", 10), REPARTITION_BY_NUM" in plan
    assert [(r.duration_s, round(r.distance_km)) for r in report.collect()] == [(94 * 300.0, round(94 * 111.178))]
