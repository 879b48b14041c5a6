"""Messages of alert episodes and the export of a driver's data."""

import json

from drivesense.operators import episodes
from drivesense.plans import upkeep
from drivesense.sources.tableset import TableSet
from tests import builders


def test_each_begin_and_end_is_published_once(spark, scratch):
    schema = "driver_id long, started_at timestamp, ended_at timestamp, n_alerts long, lowest_score double, lat double, lng double"
    row = lambda start, end: (1, builders.at(start), end and builders.at(end), 3, 900.0, 1.0, 2.0)
    tables = TableSet(spark, f"{scratch}/set")
    read = lambda: sorted((r.event, r.at) for r in tables.read("episode_messages", episodes.MESSAGES).collect())
    open_one = spark.createDataFrame([row(0, 50), row(100, None)], schema)
    assert episodes.publish_episodes(tables, "monday", open_one) and len(read()) == 3
    closed = spark.createDataFrame([row(0, 50), row(100, 150)], schema)
    assert episodes.publish_episodes(tables, "tuesday", closed) and not episodes.publish_episodes(tables, "tuesday", closed)
    messages = read()
    assert len(messages) == 4 == len(set(messages)) and [event for event, _ in messages] == ["begin", "begin", "end", "end"]


def test_export_keeps_every_value_and_matches_the_erased_rows(spark, scratch):
    readings = builders.readings(spark, [(7, 1, float("nan"), None, float("-inf"), 0.1, 1e-30, 2.0), (8, 1, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0)])
    lines = spark.createDataFrame([(" +7.0 ,1,\t\"x\" é",), ("71,1",), ("",)], "line string")
    tables = {"readings": readings.union(readings), "lines": lines}
    found = upkeep.export_drivers(tables, [7, 7, 99], f"{scratch}/records").collect()
    records = {r.table_name: json.loads(r.record) for r in found}
    assert {r.driver_id for r in found} == {7} and records["lines"] == {"line": " +7.0 ,1,\t\"x\" é"}
    assert records["readings"] == {"driver_id": 7, "event_time": "2026-03-02T00:00:01.000000Z", "arrival_time": "2026-03-02T00:00:02.000000Z",
                                   "lat": "NaN", "lng": None, "acc_x": "-Infinity", "acc_y": 0.1, "pitch": 1e-30, "roll": 2.0}
    erased = {r.table_name: r.n_removed for r in upkeep.erase_drivers(tables, [7], f"{scratch}/kept").collect()}
    assert erased == {name: sum(r.table_name == name for r in found) for name in tables} == {"readings": 2, "lines": 1}


def test_no_readings_give_zero_counts(spark, scratch):
    from drivesense.operators import traffic, what_if, windows

    stats = windows.window_stats_from_readings(builders.readings(spark, []))
    assert [tuple(r) for r in what_if.threshold_what_if(stats, [1, 1.0]).collect()] == [(1.0, 0, 0, 0, 0, 0, 0, 0)]
    assert traffic.traffic_conditions(traffic.traffic_cells(builders.readings(spark, []))).count() == 0


def test_hops_over_midnight_count_once(spark):
    from drivesense.operators import traffic

    rows = [(1, s, 10.001, 20.0 + k * 1e-4, 0.0, 0.0, 0.0, 0.0) for k, s in enumerate((86_395, 86_399, 86_402))]
    cells = traffic.traffic_cells(builders.readings(spark, rows)).collect()
    assert sorted((r.hour, r.n_vehicles, round((r.hours or 0) * 3600, 6)) for r in cells) == [(0, 1, 3.0), (23, 1, 4.0)]
