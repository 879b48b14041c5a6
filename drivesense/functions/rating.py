"""The rating smoothing rule, r = floor(round_half_up(r + s) / 2).

The sum is taken in single precision, as the rating and the logged score are
FLOATs. The rule is monotone in ``r``, and within one float32 binade it is
linear before the floor, which lets a run of windows be summarised in closed
form as a step function of the incoming rating (see
:mod:`drivesense.operators.rating`).
"""

from __future__ import annotations

import math
from bisect import bisect_right

import numpy as np


def step(r: float, s: float) -> float:
    """One smoothing step for a scalar rating ``r`` and score ``s``."""
    x = float(np.float32(r) + np.float32(s))
    return float(math.floor(math.floor(x + 0.5) / 2.0))


def fold(r: float, scores) -> list[float]:
    """Ratings after each score, starting from ``r``."""
    out = []
    for s in scores:
        r = step(r, s)
        out.append(r)
    return out


# For integer ratings in [LINEAR_LO, LINEAR_HI] and scores in [700, 1000], r + s
# lies in the float32 binade [1024, 2048), where rounding does not depend on r.
# One step is then exactly r -> (r + c) >> 1 with an integer c from the score
# alone, and n steps compose to r -> (r + sum(c_j * 2^(j-1))) >> n.
LINEAR_LO, LINEAR_HI = 324, 1047


def increments(scores) -> np.ndarray:
    """Integer c per score: round_half_up(fl32(1024 + s)) - 1024."""
    s32 = np.asarray(scores, dtype=np.float64).astype(np.float32)
    x = (np.float32(1024.0) + s32).astype(np.float64)
    return (np.floor(x + 0.5) - 1024.0).astype(np.int64)


def composed_offset(c: np.ndarray) -> int:
    """sum(c_j * 2^(j-1)) as an exact integer, built from bit planes."""
    total = 0
    for b in range(12):
        bits = ((c >> b) & 1).astype(np.uint8)
        if bits.any():
            total += int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little") << b
    return total


def _linear(r: float) -> bool:
    return float(r).is_integer() and LINEAR_LO <= r <= LINEAR_HI


# Any single-precision rating reaches [LINEAR_LO, LINEAR_HI] within this many
# steps (each step halves its distance to the score range) and then stays there.
HEAD_WINDOWS = 160


def day_summary(scores) -> tuple[list[float], int, float, list[int]]:
    """Summarise one day's scores for chaining days without replaying them.

    Returns ``(head, n_rest, base, thresholds)``: the first HEAD_WINDOWS scores,
    and for the remaining ``n_rest`` scores their composed step in closed form
    on the linear range: after them a rating ``r`` in that range becomes
    ``base + #{t in thresholds : t <= r}``.
    """
    scores = np.asarray(scores, dtype=np.float64)
    head, rest = scores[:HEAD_WINDOWS], scores[HEAD_WINDOWS:]
    if rest.size == 0:
        return head.tolist(), 0, 0.0, []
    c = increments(rest)
    n = int(c.size)
    big = composed_offset(c)
    m = 1 << n
    base = (LINEAR_LO + big) >> n
    k = (LINEAR_LO + big) % m
    first = LINEAR_LO + (m - k if k else m)
    thresholds = list(range(first, LINEAR_HI + 1, m)) if first <= LINEAR_HI else []
    return head.tolist(), n, float(base), thresholds


def advance(r: float, head, n_rest: int, base: float, thresholds) -> float:
    """The rating after a day summarised by :func:`day_summary`, from ``r``."""
    if len(head):
        r = replay(r, head)[-1]
    if n_rest:
        r = apply_transfer(r, base, thresholds)
    return r


def replay(r: float, scores) -> list[float]:
    """Ratings after each score, starting from ``r`` (same as :func:`fold`)."""
    if not _linear(r):
        return fold(r, scores)
    out = []
    x = int(r)
    for inc in increments(scores).tolist():
        x = (x + inc) >> 1
        out.append(float(x))
    return out


def apply_transfer(r: float, base: float, thresholds) -> float:
    """Evaluate a composed step ``base + #{t <= r}`` at an integer rating ``r``."""
    return float(base + bisect_right(list(thresholds), r))
