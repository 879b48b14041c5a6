"""Cheapest repairs against a search over all edits, on made-up conversations."""

import random

import pytest

from drivesense.llm import conversation_repair, repair_tables

INITIALS = "suax"


def cheapest(turns):
    """Cost and letters of the best edits of turns given as (initial, fault), trying all of them."""
    def extend(ways):
        for _ in range(3):
            for last, (cost, letters) in list(ways.items()):
                new = "a" if last == "u" else "u"
                ways[new] = min(ways.get(new, (99999, "")), (cost + 2, letters + "I"))
        return ways

    ways = extend({"": (0, "")})
    for initial, fault in turns:
        after = {}
        for last, (cost, letters) in ways.items():
            found = [(last, 3, "D")]
            wanted = "a" if last == "u" else "u"
            if fault < 2:
                found += [(wanted, 2 + fault, "R")]
                found += [(initial, fault, "K")] if initial == wanted or (initial, last) == ("s", "") else []
            for new, price, letter in found:
                after[new] = min(after.get(new, (99999, "")), (cost + price, letters + letter))
        ways = extend(after)
    return min(way for last, way in ways.items() if last in ("", "a"))


def test_blocks_give_the_first_of_the_cheapest_repairs():
    dice = random.Random(1)
    for _ in range(2000):
        turns = [(dice.choice(INITIALS), dice.choice([0, 0, 0, 1, 2])) for _ in range(dice.randint(1, 14))]
        numbers = [3 * INITIALS.index(initial) + fault for initial, fault in turns]
        edits, state = repair_tables.edit_turns(repair_tables.to_blocks(numbers), 0, 0)
        edits[-1] += repair_tables.closing(state)
        letters = "".join(edits).translate(str.maketrans("UAua", "IIRR"))
        cost = sum({"D": 3, "I": 2, "R": 2, "K": 0}[x] for x in letters)
        kept = [x.strip("UA") for x in edits]
        cost += sum(fault == 1 and own != "D" for own, (_, fault) in zip(kept, turns, strict=True))
        assert (cost, letters) == cheapest(turns)


@pytest.mark.parametrize("chunk", [4, 4096])
def test_long_conversations_are_repaired_in_chunks(spark, monkeypatch, chunk):
    monkeypatch.setattr(conversation_repair, "CHUNK", chunk)
    dice = random.Random(2)
    roles, rows = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}, []
    for conv in range(12):
        rows += [(conv, turn, dice.choice("suuaaax"), f"t{turn}" + dice.choice([".", ".", ""])) for turn in range(dice.choice([1, 5, 60]))]
    frame = spark.createDataFrame([(c, t, roles[r], x, "old") for c, t, r, x in rows], "conv_id long, turn long, role string, text string, EDIT string")
    found = conversation_repair.repair_conversations(frame).orderBy("conv_id", "at", "step").collect()
    for conv in range(12):
        own = [r for r in found if r.conv_id == conv]
        turns = [(r, int(not x.endswith("."))) for c, _, r, x in rows if c == conv]
        assert "".join(r.edit[0] for r in own) == cheapest(turns)[1]
        left = "".join(r.role[0] for r in own if r.edit != "Delete")
        assert left.removeprefix("s") == "ua" * (len(left) // 2)


def test_faults_of_odd_turns(spark):
    rows = [(1, None, None, "Hi."), (1, 0, "user", "A?\n"), (1, 2, "user", "A?\n"), (1, 2, "user", None), (1, 5, "assistant", "B"), (1, 6, "", " "),
            (2, None, "user", ""), (None, 1, "user", "x."), (None, 2, "assistant", "y.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id long")
    report = {r.conv_id: r for r in conversation_repair.repair_report(frame, ids).collect()}
    assert [tuple(report[1])[1:8]] == [(3, 2, 1, 1, 4, 13, "DKDDKD")]
    assert [tuple(report[k])[1:8] for k in (2, 3, None)] == [(0, 1, 0, 0, 0, 3, "D"), (0, 0, 0, 0, 0, 0, ""), (0, 0, 0, 0, 0, 0, "KK")]
    assert report[2].repaired_sha256 == report[3].repaired_sha256
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0
