"""Near-duplicate documents: MinHash with banding, checked on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from drivesense.llm.components import connected_components
from drivesense.llm.storage import start_run, stored
from drivesense.llm.textcodes import SPACED, find_words, run_codes, scramble, span_codes, text_bytes

#: Two sets of similarity 0.8 share no band with probability (1 - 0.8 ** 5) ** 30, about 7 in a million.
BANDS, BAND_ROWS = 30, 5
#: Two sets of similarity 0.8 agree in fewer than 3 of 5 minima with probability below 1e-8.
LEAST_AGREEMENT = 0.6

SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, minima binary"


def _hash_family() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.Generator(np.random.PCG64(80))
    factors, shifts = random.integers(0, 1 << 63, (2, BANDS * BAND_ROWS), dtype=np.uint64)
    return factors | np.uint64(1), shifts


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of every text of a batch."""
    data, limits = text_bytes(column)
    starts, ends, first = find_words(data, limits, SPACED)
    codes = span_codes(data, starts, ends)
    runs = run_codes(codes, words)
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if high - low >= words:
            yield np.unique(runs[low:high - words + 1])
        elif high > low:
            yield run_codes(codes[low:high], high - low)
        else:
            yield codes[:0]


def _signatures(words: int):
    def sign(batches):
        factors, shifts = _hash_family()
        ids = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            rows = {"n": [], "a": [], "b": [], "bands": [], "minima": []}
            for codes in shingle_sets(batch.column(1), words):
                rows["n"].append(len(codes))
                rows["a"].append(int(codes.sum(dtype=np.uint64).astype(np.int64)))
                rows["b"].append(int(scramble(codes ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64).astype(np.int64)))
                if not len(codes):
                    rows["bands"].append(None)
                    rows["minima"].append(None)
                    continue
                least = np.full(len(factors), np.uint64(0xFFFFFFFFFFFFFFFF))
                for at in range(0, len(codes), 256):  # keeps the products in the cache
                    part = np.multiply.outer(factors, codes[at:at + 256])
                    part += shifts[:, None]
                    np.minimum(least, part.min(axis=1), out=least)
                band = ids.copy()
                for k in range(BAND_ROWS):
                    band = scramble(band + least[k::BAND_ROWS])
                rows["bands"].append(band.view(np.int64))
                rows["minima"].append((least >> np.uint64(48)).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(rows["n"], pa.int64()), pa.array(rows["a"], pa.int64()),
                 pa.array(rows["b"], pa.int64()), pa.array(rows["bands"], pa.list_(pa.int64())),
                 pa.array(rows["minima"], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "minima"])
    return sign


def _whole_sets(words: int):
    def collect(batches):
        for batch in batches:
            sets = [codes.tobytes() for codes in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sets, pa.binary())],
                                             ["doc_id", "minima", "codes"])
    return collect


def _alike(similarity: int):
    """Pairs whose minima agree often enough, or whose whole sets are alike."""
    def by_minima(batches):
        for batch in batches:
            keep = [np.count_nonzero(np.frombuffer(a, np.uint16) == np.frombuffer(b, np.uint16)) >= least
                    for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    least = LEAST_AGREEMENT * BANDS * BAND_ROWS * similarity / 80

    def by_sets(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= similarity * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return by_minima, by_sets


def _confirmed(pairs: DataFrame, members: DataFrame, similarity: int, folder: str, name: str) -> DataFrame:
    """Of the candidate ``pairs`` (a, b), those whose full shingle sets are alike."""
    by_minima, by_sets = _alike(similarity)

    def both(pairs, value):
        return (pairs.join(members.select(F.col("doc_id").alias("b"), F.col(value).alias("of_b")), "b")
                .join(members.select(F.col("doc_id").alias("a"), F.col(value).alias("of_a")), "a")
                .select("a", "b", "of_a", "of_b"))

    likely = stored(both(pairs, "minima").mapInArrow(by_minima, "a long, b long"), folder, f"{name}-likely")
    return stored(both(likely, "codes").mapInArrow(by_sets, "a long, b long").distinct(), folder, f"{name}-links")


def near_duplicate_groups(documents: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """Group near-duplicate documents and choose the one of each group that stays.

    ``documents`` has ``doc_id`` (whole numbers) and ``text``; other columns are
    ignored. Texts count as sets of distinct shingles of ``words`` neighbouring
    words, split at white space with A-Z lower-cased; a shorter text is one
    shingle. Two documents are linked when their sets share at least
    ``similarity`` percent of their union, which every link is checked for on
    the full sets, and groups are the connected components of the links.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id of the group) and ``kept``. A null or empty text has no
    shingles and stands alone. Rows with a null doc_id stand alone too, with a
    null component_id, and are kept. Repeated rows of one doc_id get the same
    decision. An empty table gives no rows.

    Documents with equal sets are first reduced to one. The others are compared
    only where they meet in a band's bucket, and there first with one hub, the
    most central document, so thousands of near copies cost one comparison each.
    Documents that are still in different groups after that are compared only if
    they differ from their hub in the same rare shingles, which every link between
    them implies (see :func:`_possible_links`).
    """
    spark = documents.sparkSession
    folder = start_run(spark, "near_duplicates")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signatures = stored(texts.mapInArrow(_signatures(words), SIGNATURES), folder, "signatures")
    filled = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")

    classes = stored(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), folder, "classes")
    copies = (filled.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"])
              .where("doc_id != first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    single = (filled.join(classes.withColumnRenamed("first_id", "doc_id"), ["set_a", "set_b", "doc_id"])
              .dropDuplicates(["set_a", "set_b", "doc_id"]))

    rows = single.select("doc_id", F.explode("bands").alias("bucket"))
    full = stored(rows.groupBy("bucket").count().where("count > 1"), folder, "full")
    buckets = stored(rows.join(full, "bucket"), folder, "buckets")
    # The original of many copies shares more buckets with them than they do with each other.
    central = buckets.groupBy("doc_id").agg(F.sum("count").alias("weight"))
    minima = filled.select("doc_id", "minima").join(central.select("doc_id"), "doc_id")
    members = stored(texts.join(minima, "doc_id")
                     .mapInArrow(_whole_sets(words), "doc_id long, minima binary, codes binary"), folder, "members")
    hubs = stored(buckets.join(central, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).alias("top"))
                  .select("bucket", F.col("top.doc_id").alias("hub")), folder, "hubs")
    groups = connected_components(copies.union(_confirmed(_with_hubs(buckets, hubs), members, similarity, folder, "central")),
                                  folder, "central")

    apart = _apart(buckets, hubs, groups, folder)
    if not apart.isEmpty():
        links = _confirmed(_possible_links(apart, members, similarity, folder), members, similarity, folder, "apart")
        if not links.isEmpty():
            groups = connected_components(groups.union(links), folder, "apart")

    component = F.coalesce("root", "doc_id")
    return (signatures.select("doc_id", "n_shingles")
            .join(groups.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def _with_hubs(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs of each row's document with the hub of its bucket."""
    return (rows.join(hubs, "bucket").where("doc_id != hub")
            .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())


def _apart(buckets: DataFrame, hubs: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """Documents of buckets in which several groups meet, each with the hubs of these buckets."""
    placed = (buckets.join(groups.select(F.col("node").alias("doc_id"), "root"), "doc_id", "left")
              .select("bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return stored(placed.join(mixed.select("bucket").join(hubs, "bucket"), "bucket").select("hub", "doc_id", "root").distinct(),
                  folder, "apart")


def _differences(similarity: int):
    """The shingles that only a document or only its hub has, and how many of the rarest must be looked up."""
    def differ(batches):
        near, far = 100 - similarity, 100 + similarity
        for batch in batches:
            codes, sizes = [], []
            for own, central in zip(batch.column(3), batch.column(4), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (own, central))
                other = np.setxor1d(x, y, assume_unique=True)
                n, n_hub, m = len(x), len(y), len(other)
                # Least overlap of differences with a partner that isn't linked with the hub, and with any partner.
                with_unlinked = max(1, -(-(far * m + near * (n_hub - n)) // (2 * far)))
                with_any = max(1, -(-(far * m - near * (n + n_hub)) // (2 * far)))
                linked = far * m <= near * (n + n_hub)
                codes.append(other.view(np.int64))
                sizes.append((n, m, m - with_unlinked + 1, 0 if linked else m - with_any + 1))
            counts = [len(c) for c in codes]
            columns = [np.repeat(batch.column(k).to_numpy(), counts) for k in range(3)]
            columns += [np.concatenate(codes), *np.repeat(np.array(sizes, np.int32), counts, axis=0).T]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                             ["hub", "doc_id", "root", "code", "n", "m", "short", "long"])
    return differ


def _possible_links(apart: DataFrame, members: DataFrame, similarity: int, folder: str) -> DataFrame:
    """Every pair of documents that share a hub, lie in different groups and can be alike.

    A document is described by its difference from the hub: the shingles that only
    one of the two has. Two documents are alike when the differences of their
    differences are few. At least one of the two isn't linked with the hub, so its
    difference is large, and a link needs about half of the other's difference to be
    the same. So they share one of the rarest shingles of their differences, and a
    join on those finds all such pairs. Changes that a copy has alone meet nothing.
    """
    sets = members.select("doc_id", "codes")
    both = (apart.join(sets, "doc_id").join(sets.select(F.col("doc_id").alias("hub"), F.col("codes").alias("of_hub")), "hub")
            .select("hub", "doc_id", "root", "codes", "of_hub"))
    each = stored(both.mapInArrow(_differences(similarity), "hub long, doc_id long, root long, code long, n int, m int, short int, long int"),
                  folder, "differences")
    # Shingles that a single group has come first in the order; no link between groups holds one.
    seen = (each.groupBy("hub", "code").agg(F.count("*").alias("seen"), F.min("root").alias("low"), F.max("root").alias("high"))
            .where("low != high").drop("low", "high"))
    document = Window.partitionBy("hub", "doc_id")
    place = F.col("m") - F.count("*").over(document) + F.row_number().over(document.orderBy("seen", "code")) - 1
    rare = stored(each.join(seen, ["hub", "code"]).withColumn("place", place).where("place < greatest(short, long)").drop("seen"),
                  folder, "rare")
    one = rare.where("place < long").select("hub", "code", *(F.col(c).alias(f"one_{c}") for c in ("doc_id", "root", "n", "m", "place", "short")))
    once = (F.col("long") == 0) | ((F.col("one_place") < F.col("one_short")) & (F.col("one_doc_id") < F.col("doc_id")))
    most = F.least(F.col("m") - F.col("place"), F.col("one_m") - F.col("one_place"))
    possible = (100 + similarity) * (F.col("m") + F.col("one_m") - 2 * most) <= (100 - similarity) * (F.col("n") + F.col("one_n"))
    return (one.join(rare.where("place < short"), ["hub", "code"]).where((F.col("root") != F.col("one_root")) & once & possible)
            .select(F.least("one_doc_id", "doc_id").alias("a"), F.greatest("one_doc_id", "doc_id").alias("b")).distinct())


def keep_one_of_each_group(documents: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """``documents`` without the near duplicates of an earlier document.

    Columns stay as they are. Of rows that share a doc_id one stays; rows
    with a null doc_id all stay. See :func:`near_duplicate_groups`.
    """
    groups = near_duplicate_groups(documents, words, similarity)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    named = documents.join(dropped, "doc_id", "left_anti")
    return (named.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
            .union(named.where("doc_id IS NULL")))
