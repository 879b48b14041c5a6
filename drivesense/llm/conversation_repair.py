"""Repairs the order of speakers in conversations with the fewest changes.

Turns are put in order once and numbered. Each conversation is then handled in
chunks of at most CHUNK turns, so one that holds a large share of all turns
spreads over many tasks: every chunk is first summarised for all ways in which it
may be entered and left, the summaries are chained per conversation, and the
chunks are edited independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from drivesense.llm import repair_tables as rt
from drivesense.llm.storage import start_run, stored

#: Most turns of one conversation that are edited together (a power of two).
CHUNK = 4096
_EDIT = "struct<at:bigint,end:int,state:int,last:boolean>"


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])


def _summarise(chunks: pa.Array) -> pa.Array:
    """For every vector behind a chunk the one before it, and for each of them and each first state the last state."""
    values, limits = _lists(chunks)
    ways = range(len(rt.tables()[0]))
    found: dict[bytes, list[int]] = {}
    out = []
    for low, high in zip(limits[:-1], limits[1:]):
        turns = values[low:high]
        key = turns.tobytes()
        if key not in found:
            blocks = rt.to_blocks(turns)
            found[key] = [rt.vectors_behind(blocks, v)[1] for v in ways]
            found[key] += [rt.edit_turns(blocks, v, state)[1] for v in ways for state in range(4)]
        out.append(found[key])
    return pa.array(out, pa.list_(pa.int32()))


def _chain(places: pa.Array, summaries: pa.Array) -> pa.Array:
    """How each chunk of a conversation is entered and left, from the summaries of all in order."""
    n, out = len(rt.tables()[0]), []
    for at, chunks in zip(places.to_pylist(), summaries.to_pylist()):
        behind = [0]
        for chunk in reversed(chunks[1:]):
            behind.append(chunk[behind[-1]])
        state, found = 0, []
        for k, (chunk, vector) in enumerate(zip(chunks, reversed(behind))):
            found.append({"at": at[k], "end": vector, "state": state, "last": k == len(chunks) - 1})
            state = chunk[n + 4 * vector + state]
        out.append(found)
    return pa.array(out, pa.list_(pa.struct([("at", pa.int64()), ("end", pa.int32()), ("state", pa.int32()), ("last", pa.bool_())])))


def _edit(chunks: pa.Array, entered: pa.Array) -> pa.Array:
    """The letters of every turn's edits."""
    values, limits = _lists(chunks)
    out = []
    for low, high, way in zip(limits[:-1], limits[1:], entered.to_pylist()):
        edits, state = rt.edit_turns(rt.to_blocks(values[low:high]), way["end"], way["state"])
        if way["last"]:
            edits[-1] += rt.closing(state)
        out.append(edits)
    return pa.array(out, pa.list_(pa.string()))


def _turn_number(role: Column, text: Column, repeated: Column) -> Column:
    """A turn as :mod:`repair_tables` numbers it."""
    kind = F.coalesce(F.instr(F.lit(rt.CLASSES), F.when(role != "", F.substring(role, 1, 1))), F.lit(0))
    blank = ~F.coalesce(text, F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    fault = (F.when(blank | repeated, rt.MUST_GO).when(text.rlike("[.!?][\\x20\\x09-\\x0D]*\\z"), 0).otherwise(rt.TRUNCATED))
    return (3 * F.when(kind > 0, kind - 1).otherwise(len(rt.CLASSES)) + fault).cast("int")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Make every conversation an optional system turn and then pairs of user and assistant turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's
    turns go by ``turn``, those without one first, then by role and text. Blank
    turns and those whose role and text came before are deleted. Of all ways to
    delete turns (3), change their role to user or assistant (2) or insert empty
    ones (2), where a turn that stays without ending in ``.``, ``!`` or ``?`` adds
    1, the cheapest is taken; among equals, the one whose edits come first by
    their names' initials, D, I, K, R. Roles go by their first letter.

    Returns one row per edit, ordered by ``at`` and ``step`` within a
    conversation: ``conv_id``, ``at``, ``step``, ``turn``, ``edit`` (Keep, Rerole,
    Delete or Insert), ``fault`` (blank, duplicate, truncated or null), ``old_role``,
    ``role`` and ``text``. The repaired conversation is all rows but the deleted
    ones. Inserted rows have neither turn, fault nor old role. Null roles and texts
    count as blank ones. Rows with a null conv_id form one conversation; no rows
    give no rows, and other columns are ignored.
    """
    folder = start_run(turns.sparkSession, "conversation_repair")
    keys = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *(F.col(c).cast("string").alias(c) for c in ("role", "text")))
    ordered = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), folder, "ordered")
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    repeated = F.col("first").isNull()
    numbered = stored(ordered.join(first, "at", "left").select(
        "conv_id", "at", _turn_number(F.col("role"), F.col("text"), repeated).alias("number"), repeated.alias("repeated")), folder, "numbered")
    chunks = (numbered.groupBy("conv_id", F.floor(F.col("at") / CHUNK).alias("chunk"))
              .agg(F.array_sort(F.collect_list(F.struct("at", "number"))).alias("turns"))
              .select("conv_id", F.col("turns.at").alias("places"), F.col("turns.number").alias("numbers")))
    chunks = stored(chunks.withColumn("at", F.col("places")[0]), folder, "chunks")
    summaries = chunks.select("conv_id", "at", F.arrow_udf(_summarise, "array<int>")("numbers").alias("summary"))
    chained = (summaries.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "summary"))).alias("c"))
               .select(F.explode(F.arrow_udf(_chain, f"array<{_EDIT}>")("c.at", "c.summary")).alias("way")).select("way.at", "way"))
    edited = (chunks.join(chained, "at").withColumn("letters", F.arrow_udf(_edit, "array<string>")("numbers", "way"))
              .select(F.explode(F.arrays_zip("places", "letters")).alias("x")).select(F.col("x.places").alias("at"), "x.letters"))
    every = ordered.join(edited, "at").join(numbered.drop("conv_id"), "at")
    steps = every.select("*", F.posexplode(F.split("letters", "")).alias("step", "letter"))
    letter, added = F.col("letter"), F.col("letter").isin("U", "A")
    edit = F.when(added, "Insert").when(letter == "D", "Delete").when(letter == "K", "Keep").otherwise("Rerole")
    role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    fault = (F.when(F.col("number") % 3 == rt.TRUNCATED, "truncated")
             .when(F.col("number") % 3 == rt.MUST_GO, F.when(F.coalesce("text", F.lit("")).rlike("[^\\x20\\x09-\\x0D]"), "duplicate").otherwise("blank")))
    return steps.select("conv_id", "at", "step", F.when(~added, F.col("turn")).alias("turn"), edit.alias("edit"), F.when(~added, fault).alias("fault"),
                        F.when(~added, F.col("role")).alias("old_role"), role.alias("role"), F.when(added, "").otherwise(F.col("text")).alias("text"))


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``: faults, missing turn numbers, and what the repair of ``turns`` did.

    The digest covers the whole repaired conversation, so its text comes together
    in one row. Conversations without turns get zeros and empty texts.
    """
    edits = repair_conversations(turns).withColumn("line", F.struct("at", "step", "turn", "edit", "fault", "old_role", "role", "text"))
    whole = edits.groupBy("conv_id").agg(F.array_sort(F.collect_list("line")).alias("lines"))
    given = F.filter("lines", lambda x: x["edit"] != "Insert")
    numbers = F.array_compact(F.transform("given", lambda x: x["turn"]))
    gaps = F.when(F.size("numbers") > 0, F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers"))).otherwise(0)
    initials = F.transform("given", lambda x: F.substring(F.coalesce(x["old_role"], F.lit("")), 1, 1))
    pairs = F.zip_with(F.slice("initials", 1, F.size("initials") - 1), F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    count = lambda name: F.size(F.filter("given", lambda x: x["fault"] == name)).cast("long").alias(name)
    price = lambda x: (F.when(x["edit"] == "Delete", rt.DELETE).when(x["edit"] == "Insert", rt.INSERT).otherwise(
        F.when(x["edit"] == "Rerole", rt.CHANGE).otherwise(0) + F.when(x["fault"] == "truncated", rt.UNENDED).otherwise(0)))
    cost = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + price(x))
    audit = F.array_join(F.transform("lines", lambda x: F.substring(x["edit"], 1, 1)), "")
    kept = F.filter("lines", lambda x: x["edit"] != "Delete")
    told = F.array_join(F.transform(kept, lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    report = (whole.withColumn("given", given).withColumn("numbers", numbers).withColumn("initials", initials)
              .select("conv_id", gaps.cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated"),
                      F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
                      cost.alias("cost"), audit.alias("audit"), F.sha2(told, 256).alias("repaired_sha256")))
    numbers_of = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(report, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in numbers_of), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
