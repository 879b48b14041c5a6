"""Running counters, penalties, safety scores and the per-window side outputs.

Running counters are a per-driver prefix sum ordered by window. A single
driver may own a large share of all windows, so the prefix is computed in two
levels that never put one driver's whole history in one task:

1. per ``(driver_id, day)`` totals (partial aggregation) and an exclusive
   prefix over days per driver -- a driver has one row per active day;
2. a running sum inside each ``(driver_id, day)``, which holds at most
   86400 / window_seconds windows, joined to the day offsets.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from drivesense.config import (COUNTER_COLUMNS, DEFAULT_CONFIG, FLAG_COLUMNS,
                               INCIDENT_LABELS, ScoringConfig)
from drivesense.functions.time import utc_date

EPOCH_DATE = datetime.date(1970, 1, 1)

_PAIRS = list(zip(FLAG_COLUMNS, COUNTER_COLUMNS))


def penalty_columns() -> list[Column]:
    """Acceleration, deceleration and turn penalties from the counters."""
    total = F.col("total").cast("double")
    return [
        (F.lit(100.0) * (F.col("cnt_ha") / total)).alias("acc_penalty"),
        (F.lit(100.0) * (F.col("cnt_hd") / total)).alias("dec_penalty"),
        (F.lit(100.0) * ((F.col("cnt_slt") + F.col("cnt_srt") + F.col("cnt_slc")) / total))
        .alias("turn_penalty"),
    ]


def score_column() -> Column:
    """1000 - (acc + dec + turn), null when no window was counted."""
    total = F.col("total").cast("double")
    acc = F.lit(100.0) * (F.col("cnt_ha") / total)
    dec = F.lit(100.0) * (F.col("cnt_hd") / total)
    turn = F.lit(100.0) * ((F.col("cnt_slt") + F.col("cnt_srt") + F.col("cnt_slc")) / total)
    return F.when(F.col("total") > 0, F.lit(1000.0) - (acc + dec + turn))


def running_counters(flags: DataFrame, prior: DataFrame | None = None,
                     one_day: bool = False) -> DataFrame:
    """Lifetime counters of each driver after each of its windows.

    ``flags`` has ``driver_id, window_start`` and the five flags (other columns
    are kept). ``prior`` optionally holds counters carried over per driver
    (``driver_id`` and the six counter columns); absent drivers start at zero.
    With ``one_day`` the windows are known to fall in one UTC day, so the
    carried counters are the only offsets and the day prefix is skipped.
    Adds ``day``, the five ``cnt_*`` columns and ``total``.
    """
    # ``day`` is made non-nullable so the optimizer infers no extra filter on
    # one side of the self-join below; both sides then share one exchange.
    f = flags.withColumn("day", F.coalesce(utc_date(F.col("window_start")),
                                           F.lit(EPOCH_DATE)))
    upto = (Window.partitionBy("driver_id", "day").orderBy("window_start")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = f.select(
        "*",
        *[F.sum(F.col(flag).cast("long")).over(upto).alias(f"run_{cnt}") for flag, cnt in _PAIRS],
        F.count(F.lit(1)).over(upto).alias("run_total"))
    if one_day:
        return _add_prior(within, prior, list(f.columns))
    # Day totals come from the frame already clustered by (driver_id, day), so
    # both branches share one exchange of the window rows.
    daily = within.groupBy("driver_id", "day").agg(
        *[F.max(f"run_{c}").alias(c) for c in [*COUNTER_COLUMNS, "total"]])
    before = (Window.partitionBy("driver_id").orderBy("day")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = daily.select(
        "driver_id", "day",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"base_{c}")
          for c in [*COUNTER_COLUMNS, "total"]])
    if prior is not None:
        p = prior.select("driver_id", *[F.col(c).alias(f"prior_{c}")
                                        for c in [*COUNTER_COLUMNS, "total"]])
        offsets = offsets.join(p, "driver_id", "left").select(
            "driver_id", "day",
            *[(F.col(f"base_{c}") + F.coalesce(F.col(f"prior_{c}"), F.lit(0))).alias(f"base_{c}")
              for c in [*COUNTER_COLUMNS, "total"]])
    joined = within.join(offsets, ["driver_id", "day"], "inner")
    counters = [(F.col(f"base_{c}") + F.col(f"run_{c}")).alias(c)
                for c in [*COUNTER_COLUMNS, "total"]]
    keep = [c for c in f.columns]
    return joined.select(*keep, *counters)


def _add_prior(within: DataFrame, prior: DataFrame | None, keep: list[str]) -> DataFrame:
    cols = [*COUNTER_COLUMNS, "total"]
    if prior is None:
        return within.select(*keep, *[F.col(f"run_{c}").alias(c) for c in cols])
    p = prior.select("driver_id", *[F.col(c).alias(f"prior_{c}") for c in cols])
    return within.join(p, "driver_id", "left").select(
        *keep, *[(F.coalesce(F.col(f"prior_{c}"), F.lit(0)) + F.col(f"run_{c}")).alias(c)
                 for c in cols])


def scored_windows(flags: DataFrame, prior: DataFrame | None = None,
                   cfg: ScoringConfig = DEFAULT_CONFIG, one_day: bool = False) -> DataFrame:
    """Running counters plus ``score`` and ``is_rash`` for every window."""
    rc = running_counters(flags, prior, one_day)
    return rc.withColumn("score", score_column()).withColumn(
        "is_rash", F.col("score") < F.lit(float(cfg.rash_below)))


def current_scores(scored: DataFrame) -> DataFrame:
    """Each driver's score at its latest window (partial aggregation per driver)."""
    return scored.groupBy("driver_id").agg(
        F.max("window_start").alias("last_window"),
        F.max_by("score", "window_start").alias("score"),
        F.max("total").alias("total"),
        F.max_by("is_rash", "window_start").alias("is_rash"))


def rash_scores(scored: DataFrame) -> DataFrame:
    """Score-log rows: windows with ``is_rash``, score narrowed to FLOAT."""
    return scored.filter(F.col("is_rash")).select(
        "driver_id", F.col("score").cast("float").alias("score"),
        F.col("window_start").alias("ts"))


def alert_messages(scored: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """One map alert per rash window; ``scored`` must carry ``lat`` and ``lng``."""
    payload = F.to_json(F.struct(
        F.col("driver_id").alias("driverId"), F.col("lat").alias("lat"),
        F.col("lng").alias("lng"), F.col("score").alias("score")))
    return scored.filter(F.col("is_rash")).select(
        "driver_id", "window_start",
        F.lit(cfg.alert_topic).alias("topic"),
        F.col("driver_id").cast("string").alias("key"),
        "lat", "lng", "score", payload.alias("value"))


def incident_rows(flags: DataFrame) -> DataFrame:
    """One incident-log row per true flag of a window (zero to three per window)."""
    labels = F.array(*[F.when(F.col(flag), F.lit(label))
                       for flag, label in INCIDENT_LABELS.items()])
    return (flags.select("driver_id", F.col("window_start").alias("ts"),
                         F.explode(F.array_compact(labels)).alias("incident_type"))
                 .select("driver_id", "incident_type", "ts"))


def state_snapshot(flags: DataFrame, prior: DataFrame | None = None,
                   by: Sequence[str] = ("driver_id",)) -> DataFrame:
    """Per driver: prior counters plus flag counts and windows of ``flags``.

    Drivers only in ``prior`` keep their counters; the score follows from the
    resulting counters. Without ``prior``, ``by`` may name finer groups.
    """
    new = flags.groupBy(*by).agg(
        *[F.sum(F.col(flag).cast("long")).alias(cnt) for flag, cnt in _PAIRS],
        F.count(F.lit(1)).alias("total"))
    if prior is not None:
        p = prior.select("driver_id", *[F.col(c).alias(f"p_{c}")
                                        for c in [*COUNTER_COLUMNS, "total"]])
        new = new.join(p, "driver_id", "full_outer").select(
            "driver_id",
            *[(F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"p_{c}"), F.lit(0))).alias(c)
              for c in [*COUNTER_COLUMNS, "total"]])
    return new.withColumn("score", score_column())
