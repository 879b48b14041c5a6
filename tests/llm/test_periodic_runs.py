"""Runs against a scan of every lag, on made-up words."""

import random

import numpy as np

from drivesense.llm import periodic_runs


def every_lag(words):
    """All runs as (start, length, period), found by comparing the words at every distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        k = 0
        while k + q < len(words):
            end = k
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[k:end + q]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if end > k and len(run) >= max(6, 4 * q) and not smaller:
                found.append((k, len(run), q))
            k = max(k, end) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(dice, least):
    words = []
    while len(words) < least:
        passage = [dice.choice("abcdefgh"[:dice.choice([2, 3, 8])]) for _ in range(dice.randint(1, 12))]
        words += (passage * 9)[:dice.randint(1, 9 * len(passage))]
        words += [f"w{dice.randrange(50)}" for _ in range(dice.randint(0, 6))]
    return words


def test_runs_equal_a_scan_of_every_lag():
    dice = random.Random(1)
    for _ in range(300):
        texts = [repetitive_words(dice, dice.randint(0, 120)) for _ in range(3)]
        names = {w: k for k, w in enumerate(sorted({w for t in texts for w in t}))}
        codes = np.array([names[w] for t in texts for w in t], dtype=np.uint64)
        starts = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.find_runs(codes, np.repeat(np.arange(3), [len(t) for t in texts]))
        expected = [(at + start, length, q) for t, at in zip(texts, starts.tolist()) for start, length, q in every_lag(t)]
        assert list(zip(*(x.tolist() for x in found))) == expected


def test_splitting_ends_early_on_texts_that_lose_one_word_a_round():
    n = 50_000
    codes = np.repeat(np.arange(n), 4) + np.tile([1, 0, 0, 0], n)
    assert len(periodic_runs.find_runs(codes.astype(np.uint64), np.zeros(4 * n, dtype=np.int64))[0]) == 0


def test_collapsed_texts_with_odd_rows_and_clashing_columns(spark):
    dice = random.Random(2)
    texts = [None, "", " \t\n", "one", "a " * 5, "a " * 6, "  say it\tsay it say\nit say it now ", "É é " * 4] + [" ".join(repetitive_words(dice, 80)) for _ in range(20)]
    frame = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "doc_id long, text string, RUNS string")
    found = periodic_runs.find_periodic_runs(frame)
    assert found.columns == ["doc_id", "text", "RUNS", "n_words", "runs_", "collapsed"]
    for row, text in zip(found.orderBy("doc_id").collect(), texts, strict=True):
        words = (text or "").split()
        runs = every_lag(words)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs_]) == (len(words), runs)
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    collapsed = {r.doc_id: r.text for r in periodic_runs.collapse_runs(frame).collect()}
    assert (collapsed[0], collapsed[3], collapsed[5], collapsed[6]) == (None, "one", "a", "say it now")
    assert collapsed[4] == texts[4] and periodic_runs.collapse_runs(frame.limit(0)).count() == 0
