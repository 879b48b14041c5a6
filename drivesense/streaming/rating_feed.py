"""Continuous feed of rating changes that also takes back what late readings undo.

A late reading alters all later windows of its driver, and with them ratings that
were already published. So every batch compares the rating changes of the
driver-days that it rescored with those published before, and appends only the
difference: changes added, corrected or withdrawn. Whoever applies these events
in order ends with the changes that a batch run over all readings gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from drivesense.sources.sinks import overwrite_run, read_or_empty
from drivesense.streaming.scoring import RATING_UPDATE, ScoringStore, write_version

KEY = ["driver_id", "window_start"]
VALUES = ["score", "old_rating", "new_rating"]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The events that turn ``before`` into ``after``: rows with ``event`` added, corrected or withdrawn.

    Withdrawn rows carry their last values. Equal rows give no event.
    """
    old, new = (frame.select(*KEY, F.struct(*VALUES).alias(name)) for frame, name in ((before, "old"), (after, "new")))
    event = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").otherwise("corrected")
    return (old.join(new, KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*KEY, F.coalesce("new", "old").alias("row"), event.alias("event")).select(*KEY, "row.*", "event"))


def publish_rating_changes(store: ScoringStore, batch_id: int, changes: DataFrame, touched: DataFrame, earliest) -> None:
    """Append to the feed how ``changes`` differ from what was published for the rescored driver-days.

    ``touched`` names each rescored driver's first rescored day, ``earliest`` is the
    least of them. A replayed batch compares with the state before it and rewrites
    its own events.
    """
    write_version(changes, store.path("versions", "rating_updates"), batch_id)
    after = store.read_days("versions/rating_updates", earliest).where(F.col("batch_id") == batch_id)
    published = store.current("rating_updates", earliest, before_batch=batch_id).join(touched, "driver_id").where("day >= from_day")
    overwrite_run(changed_rows(published, after), store.path("rating_feed"), "batch_id", batch_id)


def rating_events(store: ScoringStore) -> DataFrame:
    """All events of the feed with the batch that published them."""
    return read_or_empty(store.spark, store.path("rating_feed"), f"{RATING_UPDATE}, event string, batch_id int")


def current_rating_changes(store: ScoringStore) -> DataFrame:
    """The rating changes that stand after all events: one row per window whose rating changed."""
    last = rating_events(store).groupBy(*KEY).agg(F.max_by(F.struct(*VALUES, "event"), "batch_id").alias("last"))
    return last.where("last.event != 'withdrawn'").select(*KEY, *(f"last.{c}" for c in VALUES))
