"""Cheapest edits of a row of turns, by tables over whole blocks of turns.

A turn is a number below PAD: three times the class of its role's initial (s, u, a
or any other) plus its fault (none, TRUNCATED, or MUST_GO for blank and repeated
turns). The repaired roles must read (s?(ua)+)?, which takes four states: nothing
yet, after the system turn, after a user and after an assistant. A cost vector
says what each state still costs from some place to the end. Less their smallest
value, only a few vectors exist, so one table gives, for each of them and each
block of BLOCK turns, the vector before the block and the cost added.
"""

from __future__ import annotations

import functools

import numpy as np

BLOCK, PAD = 4, 12
CLASSES, TRUNCATED, MUST_GO = "sua", 1, 2
DELETE, CHANGE, INSERT, UNENDED = 3, 2, 2, 1
#: The state after a turn is added or changed to the role that a state waits for: 2 is user, 3 assistant.
WANTED = (2, 2, 3, 2)
#: Costs of the four states when no turn is left.
END = (0, 4, 2, 0)


def _kept(turn: int, state: int) -> int | None:
    """The state after keeping a turn, or None if its role can't stand there."""
    kind = turn // 3
    if kind == 0:
        return 1 if state == 0 else None
    return kind + 1 if kind < 3 and WANTED[state] == kind + 1 else None


def _edits(turn: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """What can be done with a turn, as (letter, whole cost from here, next state), by letter."""
    found, fault = [("D", DELETE + after[state], state)], turn % 3
    if fault != MUST_GO:
        kept, extra = _kept(turn, state), UNENDED * (fault == TRUNCATED)
        if kept is not None:
            found.append(("K", extra + after[kept], kept))
        found.append(("R", CHANGE + extra + after[WANTED[state]], WANTED[state]))
    return found


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The cost vector before a turn, given the one after it."""
    costs = [min(cost for _, cost, _ in _edits(turn, state, after)) for state in range(4)]
    for _ in range(2):  # at most two turns are ever worth inserting in one place
        costs = [min(costs[x], INSERT + costs[WANTED[x]]) for x in range(4)]
    return tuple(costs)


@functools.lru_cache(maxsize=1)
def tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors (END is the first), and for each vector and block the vector before it and the added cost."""
    vectors, single = [END], {}
    for vector in vectors:  # grows while it runs
        for turn in range(PAD):
            costs = _before(turn, vector)
            least = min(costs)
            smaller = tuple(c - least for c in costs)
            if smaller not in vectors:
                vectors.append(smaller)
            single[len(single)] = (vectors.index(smaller), least)
        single[len(single)] = (vectors.index(vector), 0)  # padding changes nothing
    step, cost = (np.array([x[k] for x in single.values()]).reshape(len(vectors), PAD + 1) for k in (0, 1))
    blocks = np.arange((PAD + 1) ** BLOCK)
    before, added = np.repeat(np.arange(len(vectors))[:, None], len(blocks), axis=1), np.zeros((len(vectors), len(blocks)), dtype=np.int64)
    for k in range(BLOCK):  # the last turn of a block comes first
        turn = blocks // (PAD + 1) ** k % (PAD + 1)
        added += cost[before, turn]
        before = step[before, turn]
    return vectors, before, added


@functools.lru_cache(maxsize=1 << 16)
def expand(block: int, vector: int, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of each turn of a block that starts in ``state``, and the state behind it.

    ``vector`` is the one after the block. The block's own vectors are worked out
    from its end backwards; then every turn takes, of the edits that stay on a
    cheapest way, the one with the smallest letter. A turn's edits are letters:
    U or A for a user or assistant inserted before it, then D (delete), K (keep),
    or u or a (made a user or assistant).
    """
    turns = [block // (PAD + 1) ** k % (PAD + 1) for k in reversed(range(BLOCK))]
    turns = [t for t in turns if t != PAD]
    costs = [tables()[0][vector]]
    for turn in reversed(turns):
        costs.append(_before(turn, costs[-1]))
    costs.reverse()
    found = []
    for turn, here, after in zip(turns, costs, costs[1:]):
        letters = ""
        while True:
            ways = [way for way in _edits(turn, state, after) if way[1] == here[state]]
            if ways and ways[0][0] == "D" or INSERT + here[WANTED[state]] != here[state]:
                letter, _, state = ways[0]
                found.append(letters + (" ua"[state - 1] if letter == "R" else letter))
                break
            state = WANTED[state]
            letters += " UA"[state - 1]
    return tuple(found), state


def to_blocks(turns: np.ndarray) -> list[int]:
    """Turns as block numbers, the last one padded."""
    padded = np.full(-(-len(turns) // BLOCK) * BLOCK, PAD, dtype=np.int64)
    padded[:len(turns)] = turns
    return (padded.reshape(-1, BLOCK) @ (PAD + 1) ** np.arange(BLOCK)[::-1]).tolist()


def vectors_behind(blocks: list[int], vector: int) -> tuple[list[int], int]:
    """The vector behind each block when ``vector`` follows the last, and the one before the first."""
    before, behind = tables()[1], []
    for block in reversed(blocks):
        behind.append(vector)
        vector = int(before[vector, block])
    return behind[::-1], vector


def edit_turns(blocks: list[int], vector: int, state: int) -> tuple[list[str], int]:
    """The edits of all turns from ``state`` on when ``vector`` follows them, and the last state."""
    edits: list[str] = []
    for block, behind in zip(blocks, vectors_behind(blocks, vector)[0]):
        own, state = expand(block, behind, state)
        edits += own
    return edits, state


def closing(state: int) -> str:
    """The turns inserted behind the last one."""
    return ("", "UA", "A", "")[state]
