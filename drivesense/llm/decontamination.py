"""Benchmark decontamination with a positional inverted index of the documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from drivesense.llm.storage import start_run, stored
from drivesense.llm.textcodes import LETTERS_DIGITS, find_words, run_codes, span_codes, text_bytes

#: Free positions between two documents of a shard, so that no match spans both.
GAP = 64
#: Words indexed in one shard, unless a single document has more.
SHARD_WORDS = 1 << 20
#: Characters of test items searched for at a time; this bounds what is sent to every task.
BLOCK_CHARS = 8_000_000
#: Postings followed at a time, unless a single word of a shard has more.
SLICE_POSTINGS = 1 << 19

INDEX = "shard long, doc_ids array<long>, n_words array<int>, terms binary, ends binary, positions binary"
FOUND = ("shard long, row int, doc_id long, n_words long, hits array<int>, "
         "item_ids array<string>, near_item_ids array<string>")


def _index_shards(batches):
    """One row per shard: its documents, its terms in order and each term's sorted positions."""
    for batch in batches:
        data, limits = text_bytes(batch.column(1))
        starts, ends, first = find_words(data, limits, LETTERS_DIGITS)
        codes = span_codes(data, starts, ends)
        low = 0
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(first, first[low] + SHARD_WORDS, "right")) - 1)
            high = min(high, len(batch))
            counts = np.diff(first[low:high + 1])
            own = codes[first[low]:first[high]]
            places = np.arange(len(own), dtype=np.uint32) + np.repeat(np.arange(high - low, dtype=np.uint32) * GAP, counts)
            order = np.argsort(own, kind="stable")
            own = own[order]
            last = np.flatnonzero(np.append(own[1:] != own[:-1], True)) if len(own) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int.from_bytes(np.random.bytes(7), "little")], pa.int64()),
                 pa.array([batch.column(0)[low:high].to_pylist()], pa.list_(pa.int64())),
                 pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                 pa.array([own[last].tobytes()], pa.binary()),
                 pa.array([(last + 1).astype(np.uint32).tobytes()], pa.binary()),
                 pa.array([places[order].tobytes()], pa.binary())],
                ["shard", "doc_ids", "n_words", "terms", "ends", "positions"])
            low = high


def build_index(documents: DataFrame, folder: str) -> DataFrame:
    """Store the postings of every word of ``documents`` (doc_id, text) and return them as a table.

    The index is split by document: each row is a shard with the postings of
    some neighbouring documents, so building it moves no word between machines
    and a very common word is spread over all shards.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(texts.mapInArrow(_index_shards, INDEX), folder, "index", large_rows=True)


class Phrases:
    """The different windows of a block of test items, as codes of their words, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        column = pa.array([text for _, text in items], pa.string())
        data, limits = text_bytes(column)
        starts, ends, first = find_words(data, limits, LETTERS_DIGITS)
        codes = span_codes(data, starts, ends)
        self.terms, self.words = np.unique(codes, return_inverse=True)
        self.names = [name for name, _ in items]
        none = np.zeros(0, np.int64)
        keys, begins, owners, lengths = [none.view(np.uint64)], [none], [none], [none]
        for k, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist(), strict=True)):
            n = min(window, high - low)
            if n:
                keys.append(run_codes(codes[low:high], n))
                begins.append(np.arange(low, high - n + 1))
                owners.append(np.full(high - low - n + 1, k))
                lengths.append(np.full(high - low - n + 1, n))
        _, one, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        self.begins, self.lengths = np.concatenate(begins)[one], np.concatenate(lengths)[one]
        holders = np.unique(which * len(items) + np.concatenate(owners))
        self.owners = holders % max(1, len(items))
        self.owner_limits = np.searchsorted(holders, np.arange(len(one) + 1) * len(items))

    def items_with(self, window: int) -> list[str]:
        """The ids of the items that hold a window; items without an id are left out."""
        owners = self.owners[self.owner_limits[window]:self.owner_limits[window + 1]].tolist()
        return [self.names[k] for k in owners if self.names[k] is not None]


def _matches(phrases: Phrases, terms, ends, positions, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool, int]]:
    """Windows found in a shard: (windows, start positions, whether in exact order, window length)."""
    if not len(terms):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    counts = np.where(terms[at] == phrases.terms, ends[at].astype(np.int64) - starts[at], 0)
    postings = (np.repeat(np.arange(len(terms), dtype=np.uint64), np.diff(ends.astype(np.int64), prepend=0)) << np.uint64(32)) | positions

    def within(left, term, low, high):
        """Of the candidates ``left``, those with a posting of ``term`` from ``low`` to ``high``."""
        term = at[term].astype(np.uint64) << np.uint64(32)
        low, high = (term | np.maximum(x, 0).astype(np.uint64) for x in (low, high))
        place = np.minimum(np.searchsorted(postings, low), len(postings) - 1)
        return left[(postings[place] >= low) & (postings[place] <= high)]

    for length in np.unique(phrases.lengths).tolist():
        windows = np.flatnonzero(phrases.lengths == length)
        least = counts[phrases.words[phrases.begins[windows]]]
        for k in range(1, length):
            np.minimum(least, counts[phrases.words[phrases.begins[windows] + k]], out=least)
        windows, least = windows[least > 0], least[least > 0]
        cuts = np.flatnonzero(np.diff(np.cumsum(least + length) // SLICE_POSTINGS)) + 1
        for part, n in zip(np.split(windows, cuts), np.split(least, cuts), strict=True):
            begins = phrases.begins[part]
            rarest_first = np.argsort(np.stack([counts[phrases.words[begins + k]] for k in range(length)]), axis=0, kind="stable")
            lead = rarest_first[0]
            which = np.repeat(np.arange(len(part)), n)
            posting = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + starts[at[phrases.words[begins + lead]]][which]
            anchor = positions[posting].astype(np.int64)
            near = everywhere = np.arange(len(which))
            for k in range(1, length):
                term = phrases.words[begins[which[near]] + rarest_first[k][which[near]]]
                near = within(near, term, anchor[near] - reach, anchor[near] + reach)
            # Words in exact order are also near each other, unless the reach is shorter than the window.
            exact = near if reach >= length - 1 else everywhere
            exact = exact[anchor[exact] >= lead[which[exact]]]  # none starts before the shard
            for k in range(1, length):
                offset = rarest_first[k][which[exact]]
                place = anchor[exact] + offset - lead[which[exact]]
                exact = within(exact, phrases.words[begins[which[exact]] + offset], place, place)
            yield part[which[exact]], anchor[exact] - lead[which[exact]], True, length
            yield part[which[near]], anchor[near], False, length


def _search(phrases: Phrases, reach: int):
    def search(shards):
        for batch in shards:
            for shard in batch.to_pylist():
                counts = np.array(shard["n_words"], dtype=np.int64)
                limits = np.concatenate([[0], np.cumsum(counts + GAP)])
                covered = np.zeros(int(limits[-1]) + 1, dtype=np.int32)
                items = {True: {}, False: {}}
                found = _matches(phrases, np.frombuffer(shard["terms"], np.uint64), np.frombuffer(shard["ends"], np.uint32),
                                 np.frombuffer(shard["positions"], np.uint32), reach)
                for windows, starts, exact, length in found:
                    if exact:
                        np.add.at(covered, starts, 1)
                        np.add.at(covered, starts + length, -1)
                    rows = np.searchsorted(limits, starts, "right") - 1
                    for place in np.unique(rows * len(phrases.begins) + windows).tolist():
                        row, window = divmod(place, len(phrases.begins))
                        items[exact].setdefault(row, set()).update(phrases.items_with(window))
                places = np.flatnonzero(np.cumsum(covered) > 0)
                limit = np.searchsorted(places, limits)
                n = len(counts)
                hits = [places[limit[k]:limit[k + 1]] - limits[k] if limit[k] < limit[k + 1] else [] for k in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["shard"]] * n, pa.int64()), pa.array(range(n), pa.int32()),
                     pa.array(shard["doc_ids"], pa.int64()), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                     *(pa.array([sorted(items[kind].get(k, ())) for k in range(n)], pa.list_(pa.string())) for kind in (True, False))],
                    ["shard", "row", "doc_id", "n_words", "hits", "item_ids", "near_item_ids"])
    return search


def find_test_items(documents: DataFrame, items: DataFrame, window: int = 10, reach: int = 10) -> DataFrame:
    """Where passages of test items occur in training documents.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters, digits
    and characters beyond ASCII, with A-Z lower-cased. Every ``window``
    neighbouring words of an item are looked up; an item with fewer words is one
    window. The posting lists of a window's words are intersected from the
    rarest on, shifted by their place in the window.

    Returns one row per document: ``doc_id``, ``n_words``, ``hits`` (indexes of
    the words inside an occurring window), ``item_ids`` (items with such a
    window, as strings) and ``near_item_ids`` (items with a window whose words
    all occur within ``reach`` words of its rarest one, in any order). Null and
    empty texts have no words and match nothing. Repeated documents are all
    returned; repeated items count once; matches of an item with a null item_id
    count as hits and name no item. No documents give no rows.

    Items are searched for in blocks of bounded size against the stored index,
    so neither the driver nor a task holds more than one block of them.
    """
    folder = start_run(documents.sparkSession, "decontamination")
    index = build_index(documents, folder)
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct()
        phrases = Phrases([tuple(row) for row in block.collect()], window)
        part = index.mapInArrow(_search(phrases, reach), FOUND)
        found = part if found is None else found.union(part)
    if blocks > 1:
        merged = [F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "item_ids", "near_item_ids")]
        found = found.groupBy("shard", "row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), *merged)
    return found.drop("shard", "row")


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` without those that hold a passage of a test item; columns stay as they are.

    Rows that share a doc_id go together. Rows with a null doc_id stay. The ids
    found are written first, so the planner knows their size: while they are few,
    they go to the documents, and no text is shuffled.
    """
    hit = find_test_items(documents, items, window).where("size(hits) > 0").select("doc_id").distinct()
    hit = stored(hit, start_run(documents.sparkSession, "decontamination"), "hit")
    return documents.join(hit, "doc_id", "left_anti").select(documents.columns)
