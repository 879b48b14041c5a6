"""Mixing sources to target weights by pivotal rounding of copy numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from drivesense.llm.storage import spare_name, start_run, stored

#: Fractional documents rounded in one task at a time.
GROUP_ROWS = 2_000
#: Documents of each group that stay fractional for the end.
RESERVE = 32
WORD = "[^\\x20\\x09-\\x0D]+"
ROUNDED = "source string, doc_id long, size long, draw long, copies long, part double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """The words to take from each source: shares by weight, at most ``most_copies`` times what it has.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources in
    code-point order, null last, weigh ``weights`` in turn and share the sum of
    all sizes. What a source can't give is shared by the others by weight, until
    none is above its limit: each gets its weight times one common level, or its
    limit if that is less. Adds ``target``.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("fill_level", F.col("limit") / F.col("weight")))
    # With the sources up to this one at their limits, the level that the rest would share.
    by_level = Window.orderBy("fill_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    common = F.max(F.when(F.col("level") <= F.col("fill_level"), F.col("level"))).over(Window.partitionBy())
    return (ranked.withColumn("level", level)
            .withColumn("target", F.coalesce(F.least("limit", F.col("weight") * common), F.col("limit")))
            .select("source", "source_size", "target"))


def _settle(group: pd.DataFrame) -> pd.DataFrame:
    """Make the fractional copies of a group whole, but for a few that go up the tree.

    Two documents trade words: one gains what the other loses, until either has
    no fraction left. Which way it goes is drawn so that every document keeps
    its expected number of copies. The draws depend on the documents only. One
    document is left over, and RESERVE of all sizes were kept out: in the last
    group of a source these are rounded from the largest on, each so that the
    words taken come closest to those expected.
    """
    last = group["n_groups"].iloc[0] == 1
    group = group.sort_values(["draw", "doc_id", "size"], ignore_index=True)
    parts, sizes = group["part"].tolist(), group["size"].tolist()
    chances = ((group["draw"].to_numpy() & (1 << 52) - 1) / (1 << 52)).tolist()
    fractional = sorted((k for k, part in enumerate(parts) if part), key=lambda k: -sizes[k])
    reserve = {fractional[int(k)] for k in np.linspace(0, len(fractional) - 1, RESERVE)} if fractional else set()
    held = None
    for k, part in enumerate(parts):
        if part == 0 or k in reserve:
            continue
        if held is None:
            held = k
            continue
        a, b = held, k
        to_a = min((1 - parts[a]) * sizes[a], part * sizes[b])
        to_b = min(parts[a] * sizes[a], (1 - part) * sizes[b])
        moved = to_a if chances[k] * (to_a + to_b) < to_b else -to_b
        parts[a], parts[b] = (_snapped(x) for x in (parts[a] + moved / sizes[a], part - moved / sizes[b]))
        held = next((x for x in (a, b) if 0 < parts[x] < 1), None)
    if last:
        missing = 0.0
        for k in fractional:
            if 0 < parts[k] < 1:
                missing += parts[k] * sizes[k]
                parts[k] = float(2 * missing >= sizes[k])
                missing -= parts[k] * sizes[k]
    whole = np.floor(parts).astype(np.int64)
    group["copies"] += whole
    group["part"] = np.array(parts) - whole
    return group.drop(columns=["bucket", "n_groups"])


def _snapped(part: float) -> float:
    return float(round(part)) if abs(part - round(part)) < 1e-9 else part


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """How often to take each document so that its source meets its target.

    ``documents`` has ``doc_id``, ``text`` and ``source``. A document's size is
    its number of words split at white space; see :func:`source_targets` for the
    targets. All documents of a source start with the same expected number of
    copies, target / size of the source, and pivotal rounding makes it whole:
    documents trade fractions, in words, within small groups; what is left of
    each group is traded in groups of the next level, and so on up a tree, at
    whose root the last few are rounded so that the words taken come as near to
    the target as they can.

    Returns one row per row of ``documents``: ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to ``most_copies``). Null and
    empty texts have size 0 and change no target. A null source is a source.
    Repeated rows are separate documents. Reruns on the same rows agree.
    No documents give no rows.
    """
    folder = start_run(documents.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    size.alias("size")), folder, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(source_targets(sources, weights, most_copies), folder, "targets")
    goal = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    ratios = targets.select(F.col("source").alias("of"), goal.alias("ratio"))

    open_rows = (sized.join(ratios, F.col("source").eqNullSafe(F.col("of")))
                 .select("source", "doc_id", "size", F.xxhash64("doc_id", "size", "source").alias("draw"),
                         F.floor("ratio").alias("copies"),
                         F.when(F.col("size") > 0, F.col("ratio") - F.floor("ratio")).otherwise(0.0).alias("part")))
    settled, level = None, 0
    while True:
        counts = open_rows.groupBy("source").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("n_groups"))
        counts = stored(counts.withColumnRenamed("source", "of"), folder, f"groups-{level}")
        group = F.pmod(F.xxhash64("draw", F.lit(level)), F.col("n_groups")).alias("bucket")
        dealt = open_rows.join(counts, F.col("source").eqNullSafe(F.col("of"))).select(*open_rows.columns, group, "n_groups")
        rounded = stored(dealt.groupBy("source", "bucket").applyInPandas(_settle, ROUNDED), folder, f"level-{level}")
        done = rounded.where("part = 0")
        settled = done if settled is None else settled.union(done)
        open_rows, level = rounded.where("part > 0"), level + 1
        if counts.where("n_groups > 1").isEmpty():
            break
    return (settled.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def take_mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3) -> DataFrame:
    """The documents of the mix, each once, with a column ``copies`` that says how often it is taken.

    Documents with no copies go. An existing column ``copies`` is kept and the
    new one gets an underscore. See :func:`plan_mix`.
    """
    copies, nth, key = (spare_name(documents.columns, c) for c in ("copies", "nth", "key_of"))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("string")

    def told(size):
        """One string for doc_id, size and source. Rows are numbered and joined by it alone, so texts are shuffled once."""
        return F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.lit(" "), size, F.coalesce(F.concat(F.lit(" "), F.col("source").cast("string")), F.lit("")))

    plan = (plan_mix(documents, weights, most_copies).groupBy(told(F.col("size").cast("string")).alias("plan_key"))
            .agg(F.array_sort(F.collect_list("copies")).alias("plan_copies")).where("array_max(plan_copies) > 0"))
    rows = documents.withColumn(key, told(words))
    rows = rows.withColumn(nth, F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64("text"))))
    taken = rows.join(plan, F.col(key) == F.col("plan_key")).withColumn("plan_copies", F.get("plan_copies", F.col(nth) - 1))
    return taken.where("plan_copies > 0").select(*(F.col(f"`{c}`") for c in documents.columns), F.col("plan_copies").alias(copies))
