"""The quality classifier on held-out made-up texts."""

import random

import numpy as np
import pyarrow as pa

from drivesense.llm import quality


def _text(dice, good):
    words = ["".join(dice.choices("abcdefg", k=3)) for _ in range(dice.randint(5, 60))]
    if good:
        return " ".join(words)
    return " ".join(f"{w}$$" for w in words) if dice.random() < 0.5 else " ".join(w for w in words[:9] for _ in range(9))


def test_held_out_texts_are_told_apart(spark):
    dice = random.Random(1)
    rows = [(_text(dice, k % 4 > 0), int(k % 4 > 0)) for k in range(600)] + [(None, 1), ("abc", None)]
    weights = quality.learn_quality(spark.createDataFrame(rows, "text string, label int"))
    held = [(k, _text(dice, k % 2 > 0), "old") for k in range(100)]
    scored = quality.score_quality(spark.createDataFrame(held, "id long, text string, SCORE string"), weights).collect()
    assert sum((r.score_ >= 0.5) == (r.id % 2 > 0) for r in scored) >= 97
    again = quality.learn_quality(spark.createDataFrame(rows[::-1], "text string, label int").repartition(3))
    assert np.array_equal(weights, again)


def test_odd_texts_get_the_constant_and_no_rows_give_even_odds(spark):
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("one " * 50_000,)], "text string")
    nothing = quality.learn_quality(spark.createDataFrame([], "text string, label int"))
    assert [r.score for r in quality.score_quality(odd, nothing).collect()] == [0.5] * 4
    weights = nothing.copy()
    weights[-1] = 2
    scores = [r.score for r in quality.score_quality(odd, weights).collect()]
    assert len(set(scores)) == 1 and 0.88 < scores[0] < 0.89


def test_weights_equal_updates_written_out_one_by_one():
    dice = random.Random(2)
    examples = [(np.array(sorted(dice.sample(range(9), 3)) + [quality.PLACES]), np.array([dice.random() for _ in range(3)] + [1.0]), dice.randint(0, 1)) for _ in range(40)]
    z, n = {}, {}

    def weight(i):
        lean = z.get(i, 0.0)
        if abs(lean) <= quality.L1:
            return 0.0
        return -(lean - np.sign(lean) * quality.L1) / ((quality.BETA + n[i] ** 0.5) / quality.ALPHA + quality.L2)

    for places, shares, label in examples:
        own = [weight(i) for i in places.tolist()]
        p = 1 / (1 + np.exp(-sum(w * x for w, x in zip(own, shares.tolist()))))
        for i, x, w in zip(places.tolist(), shares.tolist(), own):
            g, before = (p - label) * x, n.get(i, 0.0)
            n[i] = before + g * g
            z[i] = z.get(i, 0.0) + g - (n[i] ** 0.5 - before ** 0.5) / quality.ALPHA * w
    found = quality.follow_leader(examples, passes=1)
    assert all(abs(found[i] - weight(i)) < 1e-5 for i in [*range(9), quality.PLACES])


def test_a_repeated_word_counts_as_one_fixed_word():
    places, first = quality.ngrams(pa.array(["ha ha ha", "no no no", None, "ha no"]))
    own = [places[a:b].tolist() for a, b in zip(first, first[1:])]
    assert [len(x) for x in own] == [5, 5, 0, 3]
    assert len(set(own[0]) & set(own[1])) == 2 and own[3][0] == own[0][0]
