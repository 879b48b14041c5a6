"""What other thresholds would have given over the whole history."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from drivesense.config import DEFAULT_CONFIG, FLAG_COLUMNS, ScoringConfig
from drivesense.operators.scoring import scored_windows
from drivesense.operators.windows import window_flags

THRESHOLDS = ("ha_pitch", "ha_acc_y", "hd_pitch", "hd_acc_y", "turn_roll", "turn_acc_x")


def threshold_what_if(stats: DataFrame, factors: Iterable[float], cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per factor: windows with each manoeuvre, alerts, and drivers who end below the alert limit.

    ``stats`` are stored window statistics; every factor flags and scores them again
    with all thresholds multiplied by it.
    """
    results = []
    for factor in sorted({float(f) for f in factors}):
        scaled = replace(cfg, **{name: getattr(cfg, name) * factor for name in THRESHOLDS})
        scored = scored_windows(window_flags(stats, scaled), cfg=scaled)
        drivers = scored.groupBy("driver_id").agg(*(F.count_if(flag).alias(flag) for flag in [*FLAG_COLUMNS, "is_rash"]),
                                                  F.max_by("is_rash", "window_start").alias("ends_rash"))
        totals = [F.coalesce(F.sum(flag), F.lit(0)).alias(f"n_{flag.removeprefix('is_')}") for flag in FLAG_COLUMNS]
        results.append(drivers.agg(*totals, F.coalesce(F.sum("is_rash"), F.lit(0)).alias("n_alerts"), F.count_if("ends_rash").alias("n_rash_drivers"))
                       .select(F.lit(factor).alias("factor"), "*"))
    return reduce(DataFrame.unionAll, results)
