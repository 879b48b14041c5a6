"""Smoothed driver ratings: fold every window's score, in window order.

The fold is sequential and not associative, and one driver may own a large
share of all windows. It is computed in three passes whose groups are bounded
by one driver-day (at most 86400 / window_seconds windows) or by one driver's
number of active days, never by a driver's whole history:

A. per ``(driver_id, day)``: summarise the day (its first scores, and the rest
   as a closed-form step function of the incoming rating,
   :func:`drivesense.functions.rating.day_summary`);
B. per driver: chain the day summaries in day order, giving each day's
   incoming rating;
C. per ``(driver_id, day)``, only when every intermediate rating is wanted:
   replay the day from its incoming rating.

Grouping and ordering run in the JVM (``collect_list`` + ``array_sort``); the
per-group arithmetic runs in Arrow-batched pandas UDFs, many groups per call.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from drivesense.functions import rating as rule
from drivesense.functions.time import utc_date
from drivesense.session import share_package


_SUMMARY_TYPE = T.StructType([
    T.StructField("head", T.ArrayType(T.DoubleType())),
    T.StructField("n_rest", T.LongType()),
    T.StructField("base", T.DoubleType()),
    T.StructField("thresholds", T.ArrayType(T.LongType())),
])


@F.pandas_udf(_SUMMARY_TYPE)
def _summary_udf(scores: pd.Series) -> pd.DataFrame:
    rows = [rule.day_summary(np.asarray(s, dtype=np.float64)) for s in scores]
    return pd.DataFrame({"head": [r[0] for r in rows], "n_rest": [r[1] for r in rows],
                         "base": [r[2] for r in rows], "thresholds": [r[3] for r in rows]})


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _chain_udf(r0: pd.Series, heads: pd.Series, n_rests: pd.Series, bases: pd.Series,
               thresholds: pd.Series) -> pd.Series:
    """Incoming rating of each day of a driver, plus the final rating last."""
    result = []
    for r, head, n_rest, base, thr in zip(r0, heads, n_rests, bases, thresholds):
        r = float(r)
        seen = [r]
        for h, n, b, t in zip(head, n_rest, base, thr):
            r = rule.advance(r, h, int(n), float(b), t)
            seen.append(r)
        result.append(seen)
    return pd.Series(result)


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _replay_udf(r_in: pd.Series, scores: pd.Series) -> pd.Series:
    return pd.Series([np.asarray(rule.replay(float(r), np.asarray(s, dtype=np.float64)),
                                 dtype=np.float32)
                      for r, s in zip(r_in, scores)])


def _is_usable() -> Column:
    """Whether the starting rating ``r0`` is present and finite, so that scores can change it."""
    return F.coalesce(~F.isnan("r0") & (F.abs("r0") < float("inf")), F.lit(False))


def _usable(start: DataFrame) -> DataFrame:
    return start.filter(_is_usable()).select("driver_id", F.col("r0").cast("double").alias("r0"))


def kept_ratings(start: DataFrame) -> DataFrame:
    """Starting ratings that no score changes: null, NaN and infinite ones."""
    return start.filter(~_is_usable())


def _day_groups(scored: DataFrame, start: DataFrame) -> DataFrame:
    """One row per (driver_id, day) with its windows in time order and ``r0``.

    Windows are grouped before the join with the starting ratings, so the
    join carries one row per driver-day, not one per window.
    """
    day = F.col("day") if "day" in scored.columns else utc_date(F.col("window_start"))
    grouped = (scored.select("driver_id", "window_start", "score", day.alias("day"))
               .groupBy("driver_id", "day")
               .agg(F.array_sort(F.collect_list(F.struct("window_start", "score"))).alias("w")))
    return grouped.join(_usable(start), "driver_id", "inner").select(
        "driver_id", "day", "r0",
        F.transform("w", lambda x: x["window_start"]).alias("starts"),
        F.transform("w", lambda x: x["score"]).alias("scores"))


def day_chain(scored: DataFrame, start: DataFrame) -> DataFrame:
    """Per driver and day: number of windows and the rating before and after."""
    share_package(scored.sparkSession)
    days = _day_groups(scored, start)
    summaries = days.select("driver_id", "day", "r0", F.size("scores").alias("n"),
                            _summary_udf(F.col("scores")).alias("t"))
    per_driver = (summaries.groupBy("driver_id")
                  .agg(F.first("r0").alias("r0"),
                       F.array_sort(F.collect_list(F.struct(
                           "day", "n", F.col("t.head").alias("head"),
                           F.col("t.n_rest").alias("n_rest"), F.col("t.base").alias("base"),
                           F.col("t.thresholds").alias("thresholds")))).alias("d")))
    chained = per_driver.select(
        "driver_id", "d",
        _chain_udf(F.col("r0"), F.transform("d", lambda x: x["head"]),
                   F.transform("d", lambda x: x["n_rest"]),
                   F.transform("d", lambda x: x["base"]),
                   F.transform("d", lambda x: x["thresholds"])).alias("r"))
    return (chained.select("driver_id", "r", F.posexplode("d").alias("i", "x"))
            .select("driver_id", F.col("x.day").alias("day"), F.col("x.n").alias("n"),
                    F.col("r")[F.col("i")].alias("r_in"),
                    F.col("r")[F.col("i") + 1].alias("r_out")))


@F.pandas_udf(T.DoubleType())
def _final_udf(r0: pd.Series, scores: pd.Series) -> pd.Series:
    return pd.Series([rule.replay(float(r), np.asarray(s, dtype=np.float64))[-1]
                      for r, s in zip(r0, scores)])


def one_day_rating(scored: DataFrame, start: DataFrame) -> DataFrame:
    """Like :func:`driver_rating` when all windows fall in one UTC day.

    The day is the driver's whole run, so one pass replays it from the
    starting rating.
    """
    share_package(scored.sparkSession)
    days = _day_groups(scored, start)
    folded = days.select("driver_id", _final_udf(F.col("r0"), F.col("scores"))
                         .cast("float").alias("average_rating"),
                         F.size("scores").cast("long").alias("n_windows"))
    unchanged = (scored.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n_windows"))
                 .join(kept_ratings(start), "driver_id", "inner")
                 .select("driver_id", F.col("r0").cast("float").alias("average_rating"),
                         "n_windows"))
    return folded.unionByName(unchanged)


def driver_rating(scored: DataFrame, start: DataFrame) -> DataFrame:
    """Final rating per driver of ``start`` (``driver_id, r0``) with windows.

    Drivers whose starting rating is null, NaN or infinite keep it unchanged.
    """
    chain = day_chain(scored, start)
    folded = chain.groupBy("driver_id").agg(
        F.max_by("r_out", "day").cast("float").alias("average_rating"),
        F.sum("n").alias("n_windows"))
    unchanged = (scored.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n_windows"))
                 .join(kept_ratings(start), "driver_id", "inner")
                 .select("driver_id", F.col("r0").cast("float").alias("average_rating"),
                         "n_windows"))
    return folded.unionByName(unchanged)


def rating_trail(scored: DataFrame, start: DataFrame) -> DataFrame:
    """Rating right after every window of every driver of ``start``."""
    chain = day_chain(scored, start).select("driver_id", "day", "r_in")
    days = _day_groups(scored, start).join(chain, ["driver_id", "day"], "inner")
    replayed = days.select(
        "driver_id",
        F.arrays_zip("starts", "scores",
                     _replay_udf(F.col("r_in"), F.col("scores")).alias("ratings")).alias("z"))
    trail = replayed.select("driver_id", F.explode("z").alias("x")).select(
        "driver_id", F.col("x.starts").alias("window_start"),
        F.col("x.scores").alias("score"), F.col("x.ratings").alias("average_rating"))
    nulls = (scored.select("driver_id", "window_start", "score")
             .join(kept_ratings(start), "driver_id", "inner")
             .select("driver_id", "window_start", "score",
                     F.col("r0").cast("float").alias("average_rating")))
    return trail.unionByName(nulls)


def rating_changes(scored: DataFrame, start: DataFrame, chain: DataFrame | None = None) -> DataFrame:
    """Every window after which a driver's rating differs from the one before, with both ratings and ``day``.

    Drivers whose starting rating is missing or not finite have none. ``chain`` is the
    :func:`day_chain` of the same windows, if it is at hand.
    """
    chain = (day_chain(scored, start) if chain is None else chain).select("driver_id", "day", "r_in")
    days = _day_groups(scored, start).join(chain, ["driver_id", "day"], "inner")
    after = days.select("driver_id", "day", "starts", "scores", "r_in", _replay_udf(F.col("r_in"), F.col("scores")).alias("after"))
    before = F.concat(F.array(F.col("r_in").cast("float")), F.slice("after", 1, F.size("after") - 1))
    return (after.select("driver_id", "day", F.explode(F.arrays_zip("starts", "scores", before.alias("before"), "after")).alias("x"))
            .where("x.before != x.after")
            .select("driver_id", "day", F.col("x.starts").alias("window_start"), F.col("x.scores").alias("score"),
                    F.col("x.before").alias("old_rating"), F.col("x.after").alias("new_rating")))


def rating_start(drivers: DataFrame) -> DataFrame:
    """Starting ratings ``(driver_id, r0)`` from the driver dimension."""
    return drivers.select("driver_id", F.col("average_rating").alias("r0"))


def rating_snapshot(drivers: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """The driver dimension with ratings replaced where a new rating exists."""
    n = new_ratings.select("driver_id", F.col("average_rating").alias("new_rating"),
                           F.lit(True).alias("has_new"))
    return drivers.join(n, "driver_id", "left").select(
        "driver_id", "name", "phone_number",
        F.when(F.col("has_new"), F.col("new_rating"))
         .otherwise(F.col("average_rating")).cast("float").alias("average_rating"))
