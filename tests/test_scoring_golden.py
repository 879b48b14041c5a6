"""Golden cases of window statistics, rules, scores and ratings."""

import math

import pytest
from pyspark.sql import functions as F

from drivesense.functions import rating as rule
from drivesense.functions import rules
from drivesense.operators import rating, scoring, windows
from tests.builders import drivers, readings


def _scored(spark, rows):
    stats = windows.window_stats_from_readings(readings(spark, rows))
    return scoring.scored_windows(windows.with_flags(stats))


def test_sample_window(spark):
    # Made-up readings of three drivers in one window: a swerve, calm driving, sideways force without roll.
    rows = [
        (1, 0, 48.25, 11.5, 2.0, 0.1, 0.3, 0.2),
        (1, 1, 48.5, 11.25, -1.0, 0.1, 0.6, -0.5),
        (2, 0, 48.0, 11.0, 0.25, 0.1, 0.0, 0.05),
        (2, 1, 48.125, 11.125, 0.75, 0.1, 0.5, 0.1),
        (3, 0, 48.0, 11.0, 2.5, 0.1, 0.0, 0.1),
        (3, 1, 48.0, 11.0, 0.5, 0.1, 0.0, 0.1),
    ]
    got = {r["driver_id"]: r for r in _scored(spark, rows).collect()}
    assert round(got[1]["avg_pitch"], 4) == 0.45 and round(got[1]["avg_roll"], 4) == -0.15
    assert (got[1]["lat"], got[1]["lng"]) == (48.5, 11.5)
    assert got[1]["is_slc"] and not any(got[1][f] for f in ("is_ha", "is_hd", "is_slt", "is_srt"))
    assert got[1]["score"] == 900.0 and got[1]["is_rash"]
    assert got[2]["score"] == 1000.0 and not got[2]["is_rash"]
    assert round(got[3]["avg_acc_x"], 4) == 1.5 and got[3]["score"] == 1000.0


@pytest.mark.parametrize("flag,fires,quiet,cols", [
    ("is_ha", (-0.15, 0.39), [(-0.14, 0.39), (-0.15, 0.38)], ("pitch", "acc_y")),
    ("is_hd", (0.26, -1.01), [(0.25, -1.01), (0.26, -1.0)], ("pitch", "acc_y")),
    ("is_slt", (0.31, -1.51), [(0.3, -1.51), (0.31, -1.5)], ("roll", "acc_x")),
    ("is_srt", (-0.31, 1.51), [(-0.3, 1.51), (-0.31, 1.5)], ("roll", "acc_x")),
])
def test_thresholds_are_strict(spark, flag, fires, quiet, cols):
    def row(i, a, b):
        v = {"acc_x": 0.0, "acc_y": 0.0, "pitch": 0.0, "roll": 0.0, cols[0]: a, cols[1]: b}
        return (i, 0, 1.0, 1.0, v["acc_x"], v["acc_y"], v["pitch"], v["roll"])
    rows = [row(1, *fires)] + [row(2 + i, *q) for i, q in enumerate(quiet)]
    got = {r["driver_id"]: r[flag] for r in windows.window_flags(
        windows.window_stats_from_readings(readings(spark, rows))).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_lane_change_needs_two_readings(spark):
    rows = [(1, 0, 1.0, 1.0, 1.51, 0.0, 0.0, 0.31), (1, 1, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0),
            (2, 0, 1.0, 1.0, 1.51, 0.0, 0.0, 0.30), (2, 1, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0),
            (3, 0, 1.0, 1.0, 1.51, 0.0, 0.0, 0.31)]
    got = {r["driver_id"]: r["is_slc"] for r in windows.window_flags(
        windows.window_stats_from_readings(readings(spark, rows))).collect()}
    assert got == {1: True, 2: False, 3: False}


def _five_windows(spark):
    z = (1.0, 1.0)
    rows = [
        (7, 0, *z, 0.0, 0.0, 0.0, 0.0),                 # none
        (7, 5, *z, 0.0, 0.39, -0.15, 0.0),              # HA
        (7, 10, *z, 1.51, 0.0, 0.0, 0.31),              # SLC, with the next reading
        (7, 11, *z, 0.0, 0.0, 0.0, 0.0),
        (7, 15, *z, -1.51, -1.01, 0.26, 0.31),          # HD and SLT
        (7, 20, *z, 0.0, 0.0, 0.0, 0.0),                # none
    ]
    return _scored(spark, rows)


def test_scores_and_ratings_in_order(spark):
    scored = _five_windows(spark)
    got = scored.orderBy("window_start").select("score", "is_rash").collect()
    assert [round(r["score"], 2) for r in got] == [1000.0, 950.0, 933.33, 900.0, 920.0]
    assert [r["is_rash"] for r in got] == [False, False, True, True, True]
    start = drivers(spark, [(7, "A", "555", 1000.0)])
    trail = (rating.rating_trail(scored, rating.rating_start(start))
             .orderBy("window_start").collect())
    assert [r["average_rating"] for r in trail] == [1000.0, 975.0, 954.0, 927.0, 923.0]
    final = rating.driver_rating(scored, rating.rating_start(start)).collect()
    assert [(r["average_rating"], r["n_windows"]) for r in final] == [(923.0, 5)]
    assert scoring.rash_scores(scored).count() == 3


def test_null_rating_stays_null(spark):
    scored = _five_windows(spark)
    start = drivers(spark, [(7, "A", None, None)])
    assert [r["average_rating"] for r in rating.driver_rating(
        scored, rating.rating_start(start)).collect()] == [None]


def test_rating_rule_laws():
    assert rule.step(999.0, 1000.0) == 999.0
    day = [933.3333, 900.0, 1000.0] * 70
    summary = rule.day_summary(day)
    assert summary[1] == len(day) - rule.HEAD_WINDOWS
    for r in range(324, 1048, 7):
        assert rule.advance(float(r), *summary) == rule.fold(float(r), day)[-1]


def test_counters_cross_days(spark):
    day = 86400
    rows = [(1, 0, 1.0, 1.0, 0.0, 0.39, -0.15, 0.0), (1, day, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0),
            (1, 2 * day + 5, 1.0, 1.0, 0.0, 0.39, -0.15, 0.0)]
    got = _scored(spark, rows).orderBy("window_start").select("cnt_ha", "total").collect()
    assert [(r["cnt_ha"], r["total"]) for r in got] == [(1, 1), (1, 2), (2, 3)]


def test_sql_functions(spark):
    rules.register_sql_functions(spark)
    got = spark.sql("SELECT is_hard_acceleration(-0.15D, 0.39D, false) a, "
                    "is_hard_acceleration(0.26D, -1.01D, true) b, "
                    "is_sharp_turn(0.31D, -1.51D, 'left') c, is_sharp_turn(NULL, 1D, 'x') d, "
                    "is_sharp_lane_change(0.31D, 0D, 1.51D, 0D) e").first()
    assert (got.a, got.b, got.c, got.d, got.e) == (True, True, True, None, True)
    with pytest.raises(Exception):
        spark.sql("SELECT is_sharp_turn(0.31D, -1.51D, 'Left')").collect()


def test_incident_rows_labels(spark):
    rows = scoring.incident_rows(_five_windows(spark)).orderBy("ts", "incident_type").collect()
    assert [r["incident_type"] for r in rows] == [
        "Hard Acceleration", "Sharp Lane Change", "Hard Deceleration", "Sharp Left Turn"]


def test_repartitioning_changes_nothing(spark):
    rows = [(d, s, 1.0 + d, 2.0, math.sin(s + d), math.cos(s), (s % 7) / 10 - 0.3, (d % 5) / 10)
            for d in range(1, 6) for s in range(0, 200, 2)]
    df = readings(spark, rows)
    a = scoring.scored_windows(windows.window_flags(windows.window_stats_from_readings(df)))
    b = scoring.scored_windows(windows.window_flags(
        windows.window_stats_from_readings(df.repartition(7).orderBy(F.rand(3)))))
    cols = ["driver_id", "window_start", "total", "score"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())
