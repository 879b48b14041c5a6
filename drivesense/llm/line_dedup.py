"""Deletion of passages that an earlier document already has, by aligning words."""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from drivesense.llm.storage import spare_name, start_run, stored
from drivesense.llm.textcodes import SPACED, find_words, powers_of_base, scramble, span_codes, text_bytes

RUNS = "code long, anchor long, doc_id long, place long, line int"
BLOCK = "array<struct<line:int,n_lines:int,other_id:long,other_line:int,word:int,n_words:int,other_word:int>>"
WHITE = " \t\n\r\x0b\x0c"
WORD = re.compile(f"[^{WHITE}]+")
#: Windows in one run at most; their number takes 6 bits of a place.
MOST_WINDOWS = 64
SECOND_HASH = (1 << 26) - 1


class _Words:
    """The words of a batch of texts, with codes for any run of them."""

    def __init__(self, texts: pa.Array):
        data, limits = text_bytes(texts)
        self.starts, ends, self.first = find_words(data, limits, SPACED)
        n = len(self.starts)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        powers, self.inverse = powers_of_base(1 << max(19, int(n).bit_length()))
        words = span_codes(data, self.starts, ends, fold=False)
        self.sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[:n], dtype=np.uint64)])
                     for codes in (words, scramble(~words))]
        # Lines are counted by those that have words.
        breaks = np.searchsorted(np.flatnonzero(data == 0x0A), self.starts)
        opens = np.ones(n, bool)
        opens[1:] = (breaks[1:] != breaks[:-1]) | (self.owner[1:] != self.owner[:-1])
        lines = np.cumsum(opens)
        self.line = lines - lines[self.first[self.owner]]

    def codes(self, low: np.ndarray, high: np.ndarray, which: int = 0) -> np.ndarray:
        return scramble((self.sums[which][high] - self.sums[which][low]) * self.inverse[low])

    def rows(self, ids: pa.Array, low: np.ndarray, n_windows: np.ndarray, least_words: int, anchors: np.ndarray) -> pa.RecordBatch:
        """Runs from word ``low`` on. A ``place`` holds the run's first word in its upper 32 bits,
        then 6 bits for its number of windows less one and 26 bits of a second hash."""
        high = low + n_windows + (least_words - 1)
        second = (self.codes(low, high, 1) >> np.uint64(38)).astype(np.int64)
        place = ((low - self.first[self.owner[low]]) << 32) | ((n_windows - 1) << 26) | second
        return pa.RecordBatch.from_arrays(
            [pa.array(self.codes(low, high).view(np.int64)), pa.array(anchors.view(np.int64)), ids.take(pa.array(self.owner[low])),
             pa.array(place), pa.array(self.line[low].astype(np.int32))], ["code", "anchor", "doc_id", "place", "line"])


def _runs(least_words: int):
    """Cut each text's windows of ``least_words`` words into runs of neighbours with the same anchor.

    A window's anchor is the lowest code among its phrases of a third of its
    length. It depends on nothing but the window's words, so equal windows have
    equal anchors wherever they stand.
    """
    phrase = max(1, least_words // 3)

    def runs(batches):
        for batch in batches:
            words = _Words(batch.column(1))
            n = len(words.starts)
            begins = np.arange(max(0, n - phrase + 1))
            lowest, width, wanted = words.codes(begins, begins + phrase), 1, least_words - phrase + 1
            while width < wanted:
                step = min(width, wanted - width)
                lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
                width += step
            window = np.arange(len(lowest))
            window = window[window + least_words <= words.first[words.owner[window] + 1]]
            anchors = lowest[window]
            new = np.ones(len(window), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(window) != 1)
            since = window - window[np.flatnonzero(new)][np.cumsum(new) - 1]
            at = np.flatnonzero(since % MOST_WINDOWS == 0)
            yield words.rows(batch.column(0), window[at], np.diff(np.append(at, len(window))), least_words, anchors[at])
    return runs


def _single_windows(least_words: int):
    """Every window of the given runs (doc_id, text, places) as a run of its own."""
    def windows(batches):
        for batch in batches:
            words, places = _Words(batch.column(1)), batch.column(2)
            place = places.flatten().to_numpy(zero_copy_only=False)
            counts = places.value_lengths().to_numpy(zero_copy_only=False)
            low = (place >> 32) + np.repeat(words.first[:-1], counts)
            n = (place >> 26 & (MOST_WINDOWS - 1)) + 1
            low = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            # Rows of one doc_id can differ in length.
            low = low[low + least_words <= np.repeat(np.repeat(words.first[1:], counts), n)]
            yield words.rows(batch.column(0), low, np.ones(len(low), np.int64), least_words, np.zeros(len(low), np.uint64))
    return windows


def patience_blocks(anchors: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Align two documents on common runs (word, other word, words): blocks in the same order in both.

    Patience diff on anchors that are unique on either side: the longest chain
    that rises in both documents, with runs on the same diagonal joined.
    """
    by_other: dict[int, int] = {}
    for _, other, _ in anchors:
        by_other[other] = by_other.get(other, 0) + 1
    unique = [a for a in anchors if by_other[a[1]] == 1] or anchors[:1]
    tails: list[int] = []
    chain: list[tuple[int, int]] = []  # anchor, index of its predecessor in the chain list
    heads: list[int] = []
    for k, (_, other, _) in enumerate(unique):
        depth = bisect_left(tails, other)
        chain.append((k, heads[depth - 1] if depth else -1))
        if depth == len(tails):
            tails.append(other)
            heads.append(k)
        else:
            tails[depth], heads[depth] = other, k
    at, rising = heads[-1], []
    while at >= 0:
        rising.append(unique[at])
        at = chain[at][1]
    blocks: list[tuple[int, int, int]] = []
    for line, other, n in reversed(rising):
        if blocks and line - other == blocks[-1][0] - blocks[-1][1] and line <= blocks[-1][0] + blocks[-1][2]:
            blocks[-1] = (*blocks[-1][:2], max(blocks[-1][2], line + n - blocks[-1][0]))
        else:
            blocks.append((line, other, n))
    return blocks


def _common_blocks(runs: list[tuple[int, int, int, int]], least_words: int) -> list[dict]:
    """The blocks a document shares with earlier ones, from runs (place, other_id, other_place, other_line).

    Passages that stand in another order are aligned in later passes.
    """
    passages: dict[tuple[int, int], list[list[int]]] = {}
    line_of = {}
    for place, other_id, other_place, other_line in sorted(runs):
        word, other, n = place >> 32, other_place >> 32, (place >> 26 & (MOST_WINDOWS - 1)) + least_words
        same_shift = passages.setdefault((other_id, other - word), [])
        if same_shift and word <= same_shift[-1][0] + same_shift[-1][2]:
            same_shift[-1][2] = max(same_shift[-1][2], word + n - same_shift[-1][0])
        else:
            same_shift.append([word, other, n])
            line_of[other_id, other] = other_line
    by_other: dict[int, list[tuple[int, int, int]]] = {}
    for (other_id, _), found in passages.items():
        by_other.setdefault(other_id, []).extend(map(tuple, found))
    blocks = []
    for other_id, left in by_other.items():
        left.sort()
        while left:
            found = patience_blocks(left)
            blocks += [{"other_id": other_id, "other_line": line_of[other_id, b], "word": a, "n_words": n, "other_word": b}
                       for a, b, n in found]
            covered = {x for a, _, n in found for x in range(a, a + n)}
            left = [x for x in left if not covered.issuperset(range(x[0], x[0] + x[2]))]
    return sorted(blocks, key=lambda block: (block["word"], block["other_id"]))


def _delete(text: str, blocks: list[dict]) -> str:
    """``text`` without the words of ``blocks``, whose lines are filled in."""
    lines = text.split("\n")
    counts = [len(WORD.findall(line)) for line in lines]
    line_of = [k for k, n in enumerate(n for n in counts if n) for _ in range(n)]
    gone = bytearray(len(line_of))
    for block in blocks:
        low, high = block["word"], block["word"] + block["n_words"]
        gone[low:high] = b"\1" * (high - low)
        block["line"] = line_of[low]
        block["n_lines"] = line_of[high - 1] - line_of[low] + 1
    kept, k = [], 0
    for line, n in zip(lines, counts, strict=True):
        hits = gone.count(1, k, k + n)
        if 0 < hits < n:
            starts = [word.start() for word in WORD.finditer(line)] + [len(line)]
            line = line[:starts[0]] + "".join(line[starts[i]:starts[i + 1]] for i in range(n) if not gone[k + i])
            if gone[k + n - 1]:
                line = line.rstrip(WHITE)
        if not n or hits < n:
            kept.append(line)
        k += n
    return "\n".join(kept) if any(line.strip(WHITE) for line in kept) else ""


def _stand_in(texts: pa.Array, places: pa.Array, least_words: int) -> np.ndarray:
    """Whether each run is in its row's text: another row of the same doc_id may have brought it."""
    words = _Words(texts)
    place = places.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(texts)), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    low = (place >> 32) + words.first[row]
    high = low + (place >> 26 & (MOST_WINDOWS - 1)) + least_words
    there = high <= words.first[row + 1]
    there[there] = words.codes(low[there], high[there], 1) >> np.uint64(38) == (place[there] & SECOND_HASH).astype(np.uint64)
    return there


def _align_and_delete(least_words: int):
    block = pa.struct([(name, pa.int64() if name == "other_id" else pa.int32()) for name in
                       ("line", "n_lines", "other_id", "other_line", "word", "n_words", "other_word")])

    def align(texts: pa.Array, places: pa.Array, others: pa.Array, other_places: pa.Array, other_lines: pa.Array) -> pa.Array:
        out, own = [], iter(_stand_in(texts, places, least_words).tolist())
        for text, *runs in zip(*(c.to_pylist() for c in (texts, places, others, other_places, other_lines)), strict=True):
            if text is None or runs[0] is None:
                out.append(None)
            else:
                blocks = _common_blocks([run for run in zip(*runs, strict=True) if next(own)], least_words)
                out.append({"text": _delete(text, blocks), "removed": blocks})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(block))]))
    return align


def _repeats(runs: DataFrame, folder: str, name: str) -> DataFrame:
    """The runs that an earlier document has, with their place in the first one that has them."""
    shared = (runs.groupBy("code").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last"))
              .where("other_id < last").drop("last"))
    shared = stored(runs.drop("anchor").join(shared, "code"), folder, f"shared-{name}")
    firsts = (shared.where("doc_id = other_id").groupBy("code")
              .agg(F.min("place").alias("other_place"), F.min("line").alias("other_line")))
    firsts = stored(firsts, folder, f"firsts-{name}")
    return (shared.where("doc_id > other_id").join(firsts, "code")
            .where(F.col("place").bitwiseAND(F.lit(SECOND_HASH)) == F.col("other_place").bitwiseAND(F.lit(SECOND_HASH)))
            .select("doc_id", "place", "other_id", "other_place", "other_line"))


def delete_repeated_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Delete from every document the passages that an earlier one (smaller doc_id) has.

    ``documents`` has ``doc_id`` (whole numbers) and ``text``. A passage is
    ``least_words`` or more neighbouring words, equal in both documents; it may
    start and end inside a line, and white space doesn't count. Every such passage
    is found: texts are cut into runs of windows of that length, at places that
    depend on the words alone. Equal runs meet directly; runs that only share
    their anchor are compared window by window. Each is compared with the first
    document that has it, never with all. The pair's common runs are aligned by
    patience diff, and the aligned blocks go from the later document. So of every
    repeated passage the first copy stays, and short common lines stay everywhere.

    Returns all columns, with the shortened ``text`` and one more column
    ``removed``: the deleted blocks as (line, n_lines, other_id, other_line, word,
    n_words, other_word), with lines counted by those that have words. A line that
    loses all its words goes as a whole. Of a document that is wholly repeated an
    empty text remains. Null and empty texts and rows with a null doc_id stay as
    they are, with ``removed`` empty. Repetitions inside a document, and between
    rows of one doc_id, stay. An existing column ``removed`` is kept and the new
    one gets an underscore. No documents give no rows.
    """
    folder = start_run(documents.sparkSession, "line_dedup")
    key = F.col("doc_id").cast("long")
    texts = documents.select(key.alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    runs = stored(texts.mapInArrow(_runs(least_words), RUNS), folder, "runs")
    # Runs with the same anchor that aren't equal may still share windows; of equal runs the first stands for all.
    unlike = (runs.groupBy("anchor").agg(F.min("code").alias("low"), F.max("code").alias("high"))
              .where("low < high").select("anchor"))
    partly = (runs.join(unlike, "anchor", "left_semi").groupBy("code").agg(F.min(F.struct("doc_id", "place")).alias("first"))
              .groupBy("first.doc_id").agg(F.collect_list("first.place").alias("places")))
    windows = stored(texts.join(partly, "doc_id").mapInArrow(_single_windows(least_words), RUNS), folder, "windows")
    common = (_repeats(runs, folder, "runs").union(_repeats(windows, folder, "windows"))
              .groupBy("doc_id").agg(F.collect_list(F.struct("place", "other_id", "other_place", "other_line")).alias("runs")))
    common = stored(common, folder, "common")

    removed, runs_name = spare_name(documents.columns, "removed"), spare_name(documents.columns, "runs")
    joined = documents.join(common.select(F.col("doc_id").alias(runs_name + "_of"), F.col("runs").alias(runs_name)),
                            key == F.col(runs_name + "_of"), "left")
    found = F.col(runs_name)
    # Only texts with something to delete pass through Python.
    # Otherwise Spark would run it once for each condition and column that reads its result.
    align = F.arrow_udf(_align_and_delete(least_words), f"struct<text:string,removed:{BLOCK}>").asNondeterministic()
    joined = joined.withColumn(runs_name, align(
        F.when(found.isNotNull(), F.col("text")), found["place"], found["other_id"], found["other_place"], found["other_line"]))
    text = F.coalesce(found["text"], F.col("text")).alias("text")
    return joined.select(*(text if c == "text" else F.col(f"`{c}`") for c in documents.columns),
                         F.coalesce(found["removed"], F.array().cast(BLOCK)).alias(removed))
