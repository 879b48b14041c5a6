"""The feed of rating changes with late readings and replayed batches."""

import random

from drivesense.operators import rating
from drivesense.plans.scoring import score_windows
from drivesense.streaming.rating_feed import changed_rows, current_rating_changes, rating_events
from drivesense.streaming.scoring import ScoringStore, score_batch
from tests import builders
from tests.frames import assert_same_rows


def test_events_turn_one_version_into_the_other(spark):
    schema = "driver_id long, window_start timestamp, score double, old_rating float, new_rating float"
    row = lambda driver, second, new: (driver, builders.at(second), 900.0, 950.0, new)
    before = spark.createDataFrame([row(1, 0, 925.0), row(1, 5, 920.0), row(2, 0, 925.0)], schema)
    after = spark.createDataFrame([row(1, 0, 925.0), row(1, 5, 910.0), row(3, 0, 925.0)], schema)
    found = {(r.driver_id, r.event, r.new_rating) for r in changed_rows(before, after).collect()}
    assert found == {(1, "corrected", 910.0), (2, "withdrawn", 925.0), (3, "added", 925.0)}


def test_feed_ends_as_a_batch_run_with_late_and_replayed_readings(spark, scratch):
    dice = random.Random(1)
    rows = [(d, s, 1.0, 1.0, dice.choice([0.0, 2.0]), dice.choice([0.0, 0.5]), dice.choice([0.0, -0.5]), dice.choice([0.0, -0.5]))
            for d in (1, 2, 3) for s in range(0, 200_000, 9_000)]
    late = rows[2::7]
    batches = [[r for r in rows if r not in late and r[1] < 100_000], [r for r in rows if r not in late and r[1] >= 100_000], late]
    drivers = builders.drivers(spark, [(1, "a", None, 900.0), (2, "b", None, None)])
    store = ScoringStore(spark, f"{scratch}/out")
    for number, own in enumerate(batches):
        for _ in range(1 + (number == 2)):  # the last batch is replayed
            score_batch(builders.readings(spark, own), number, store, drivers, rating_feed=True)
    expected = rating.rating_changes(score_windows(builders.readings(spark, rows)), rating.rating_start(drivers)).drop("day")
    assert expected.count() > 5
    assert_same_rows(current_rating_changes(store).toPandas(), expected.toPandas())
    events = {r.event for r in rating_events(store).where("batch_id = 2").collect()}
    assert "corrected" in events and "added" in events
    newest = current_rating_changes(store).toPandas().sort_values("window_start")
    assert (newest.old_rating.iloc[1:].to_numpy() == newest.new_rating.iloc[:-1].to_numpy()).all()
