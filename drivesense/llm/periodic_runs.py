"""Stretches of text that repeat one passage over and over.

A run is a stretch of words in which every word equals the one ``period`` places
on, with at least four periods and six words, as long as it can be, and with no
smaller period. Such stretches come from crawler traps, templates and language
models caught in a loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from drivesense.llm.storage import spare_name, start_run
from drivesense.llm.textcodes import SPACED, find_words, span_codes, text_bytes

#: Least number of periods and of words in a run.
LEAST_PERIODS, LEAST_WORDS = 4, 6


def frequent_stretches(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may belong to runs, and the number of each one's segment.

    Every word of a run occurs there at least LEAST_PERIODS times. So a word that
    is rarer in its segment splits it, and the parts, where counts have dropped,
    are split again until all their words are frequent. A round that drops less
    than one in 64 of the words also ends the splitting, so that no text takes
    more than a fixed number of rounds; the scan is exact on any segments.
    """
    place, segment = np.arange(len(codes)), owner
    while len(place):
        order = np.lexsort((codes[place], segment))
        sorted_codes, sorted_segments = codes[place[order]], segment[order]
        new = np.append(True, (sorted_codes[1:] != sorted_codes[:-1]) | (sorted_segments[1:] != sorted_segments[:-1]))
        counts = np.diff(np.append(np.flatnonzero(new), len(place)))
        frequent = np.empty(len(place), dtype=bool)
        frequent[order] = np.repeat(counts >= LEAST_PERIODS, counts)
        before = len(place)
        place, segment = place[frequent], segment[frequent]
        if not len(place):
            break
        starts = np.append(True, (np.diff(place) > 1) | (np.diff(segment) > 0))
        sizes = np.diff(np.append(np.flatnonzero(starts), len(place)))
        long = np.repeat(sizes >= LEAST_WORDS, sizes)
        place, segment = place[long], np.cumsum(starts)[long]
        if before - len(place) <= before // 64:
            break
    return place, segment


def find_runs(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run in a row of word codes, ordered by start, then period.

    ``owner`` numbers the text of each word; no run crosses texts.

    The surviving segments are scanned for one band of lags after another: up to
    1, 2, 4 and so on. For lags above half of ``gram`` and up to it, stretches of
    ``gram`` words are numbered, and a run shows as neighbouring stretches whose
    next copies all lie the same lag ahead. That lag is the smallest period,
    since a stretch at least as long as the period can't recur sooner. Work grows
    with n log(n) per band.
    """
    place, segment = frequent_stretches(codes, owner)
    found = [np.zeros((0, 3), dtype=np.int64)]
    _, names = np.unique(codes[place], return_inverse=True)
    here = np.arange(len(place))
    ends = np.searchsorted(segment, segment, side="right")
    gram = 1
    while len(here):
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        now, then = here[order[:-1]][same], here[order[1:]][same]
        near = (segment[now] == segment[then]) & (then - now <= gram) & (2 * (then - now) > gram)
        now, lag = now[near], (then - now)[near]
        order = np.argsort(now)
        now, lag = now[order], lag[order]
        first = np.flatnonzero(np.append(True, (np.diff(now) > 1) | (np.diff(lag) != 0))[:len(now)])
        period = lag[first]
        length = np.diff(np.append(first, len(now))) + period + gram - 1
        good = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([place[now[first[good]]], length[good], period[good]], axis=1))
        # Twice as long: a stretch and the one right behind it, where both fit and occur more than once.
        repeated = np.bincount(names)[names] > 1
        number = np.full(len(place) + gram, -1, dtype=np.int64)
        number[here[repeated]] = names[repeated]
        room = (here + 2 * gram <= ends[here]) & (ends[here] - np.searchsorted(segment, segment[here]) > LEAST_PERIODS * gram)
        here = here[repeated & room]
        behind = number[here + gram]
        here, behind = here[behind >= 0], behind[behind >= 0]
        _, names = np.unique(number[here] * (len(place) + 1) + behind, return_inverse=True)
        gram *= 2
    runs = np.concatenate(found)
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


_RESULT = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _collapsed(data: np.ndarray, limits: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    starts, ends = starts[kept], ends[kept]
    later = np.ones(len(starts), dtype=bool)  # all but each text's first kept word follow a space
    numbers = np.concatenate([[0], np.cumsum(kept)])[first]
    later[numbers[:-1][np.diff(numbers) > 0]] = False
    edges = np.zeros(len(data) + 1, dtype=np.int8)
    edges[starts] = 1
    edges[ends] -= 1
    shown = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    data = data.copy()
    data[starts[later] - 1] = 0x20
    shown[starts[later] - 1] = True
    offsets = np.concatenate([[0], np.cumsum(shown)])[limits]
    return pa.Array.from_buffers(pa.large_string(), len(limits) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[shown])]).cast(pa.string())


def _scan(column: pa.Array) -> pa.Array:
    data, limits = text_bytes(column)
    starts, ends, first = find_words(data, limits, SPACED)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    at, length, period = find_runs(span_codes(data, starts, ends, fold=False), owner)
    change = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(change, at + period, 1)
    np.add.at(change, at + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    offsets = np.searchsorted(at, first).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(at - first[owner[at]]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), runs), _collapsed(data, limits, starts, ends, first, kept)],
        ["n_words", "runs", "collapsed"])


def find_periodic_runs(documents: DataFrame) -> DataFrame:
    """Add the runs of every whole text (column ``text``) and the text without their repeats.

    New columns: ``n_words``; ``runs``, an array of (start, length, period) in
    words counted from 0, by start, then period; and ``collapsed``, the words left
    when only the first period of each run stays, joined by single spaces. Words
    are separated by spaces, tabs and line ends, and compared as they are. A text
    that is null or has no word gets 0, no runs and an empty string. Existing
    columns of these names are kept and the new ones get an underscore.
    """
    start_run(documents.sparkSession, "periodic_runs")
    names = {c: spare_name(documents.columns, c) for c in ("found", "n_words", "runs", "collapsed")}
    found = documents.withColumn(names["found"], F.arrow_udf(_scan, _RESULT)(F.col("text").cast("string")))
    return found.withColumns({names[c]: F.col(names["found"])[c] for c in ("n_words", "runs", "collapsed")}).drop(names["found"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with each text that holds runs replaced by its collapsed form; columns stay as they are."""
    found = find_periodic_runs(documents)
    runs, collapsed = found.columns[-2:]
    text = F.when(F.size(runs) > 0, F.col(collapsed)).otherwise(F.col("text"))
    return found.withColumn("text", text).select(documents.columns)


def run_digests(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the one with the most periods, and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(documents.select("doc_id", "text"))
    # Most periods first, then the smallest start, then the smallest period.
    top = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("rank"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))), 1)
    told = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("top", F.when(F.size("runs") > 0, top))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), F.col("top.length").alias("length"),
                    F.col("top.period").alias("period"), F.expr("1000 * top.length div top.period").alias("exponent_milli"),
                    F.sha2(told, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
