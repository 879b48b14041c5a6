"""Text quality from hashed word n-grams by logistic regression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from drivesense.llm.storage import spare_name, start_run
from drivesense.llm.textcodes import LETTERS_DIGITS, SPACED, find_words, scramble, span_codes, text_bytes

#: Number of weights; n-grams that share a place share a weight.
PLACES = 1 << 18
#: Most labelled texts that one model is fitted on.
TRAINING_ROWS = 10_000
#: Step size, its damping, and the pulls towards zero by size and by square.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.05, 0.1
#: Passes over the training texts.
PASSES = 2
#: Weights times shares of n-grams are small numbers; this brings them to the scale of log odds.
SCALE = 8.0
AGAIN = np.uint64(0x5EED)


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words and word pairs of the texts, and for each text where its own begin (n + 1).

    Words are runs of letters and digits, or of other signs, without regard to
    the case of A-Z. A word that repeats the one before counts as one fixed word.
    """
    data, limits = text_bytes(column)
    pieces = [find_words(data, limits, kind)[:2] for kind in (LETTERS_DIGITS, SPACED & ~LETTERS_DIGITS)]
    starts, ends = (np.concatenate(x) for x in zip(*pieces))
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    first = np.searchsorted(starts, limits)
    codes = span_codes(data, starts, ends)
    owner = np.repeat(np.arange(len(column)), np.diff(first))
    follows = owner[1:] == owner[:-1]
    codes[1:][follows & (codes[1:] == codes[:-1])] = AGAIN
    pairs = scramble(codes[:-1] * np.uint64(3) + codes[1:])[follows]
    places = np.concatenate([scramble(codes), pairs]) & np.uint64(PLACES - 1)
    owner = np.concatenate([owner, owner[1:][follows]])
    order = np.argsort(owner, kind="stable")
    return places[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(column) + 1))


def follow_leader(examples, passes: int = PASSES) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates; the last one is the constant term.

    ``examples`` is a list of (places, shares, label). Every update takes the
    weights that minimise the sum of all linearised losses so far plus the
    penalties, which has a closed form for each weight.
    """
    leaning, squares = np.zeros(PLACES + 1), np.zeros(PLACES + 1)

    def weights(at):
        z, n = leaning[at], squares[at]
        return np.where(np.abs(z) <= L1, 0.0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(passes):
        for places, shares, label in examples:
            own = weights(places)
            gradient = (1 / (1 + np.exp(-np.clip(own @ shares, -30, 30))) - label) * shares
            grown = squares[places] + gradient ** 2
            leaning[places] += gradient - (np.sqrt(grown) - np.sqrt(squares[places])) / ALPHA * own
            squares[places] = grown
    return weights(np.arange(PLACES + 1)).astype(np.float32)


def _fit(batches):
    examples = []
    for batch in batches:
        places, first = ngrams(batch.column(0))
        for k, label in enumerate(batch.column(1).to_pylist()):
            own, counts = np.unique(places[first[k]:first[k + 1]], return_counts=True)
            shares = np.append(SCALE * counts / max(1, counts.sum()), 1.0)
            examples.append((np.append(own, PLACES).astype(np.int32), shares.astype(np.float32), label))
    yield pa.RecordBatch.from_arrays([pa.array([follow_leader(examples).tobytes()])], ["weights"])


def learn_quality(labelled: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the classifier on texts labelled 1 (good) or 0 (columns ``text``, ``label``).

    At most ``rows`` of them are used, those with the smallest hash of their
    text, in that order, so the model doesn't depend on how rows are stored. Rows
    without a text or label are left out. Updates follow one another, so the
    sample is fitted in one task, which holds its n-gram counts. Without rows all
    weights are zero.
    """
    start_run(labelled.sparkSession, "quality")
    sample = (labelled.where("text IS NOT NULL AND label IS NOT NULL")
              .select(F.col("text").cast("string").alias("text"), F.col("label").cast("double").alias("label"))
              .orderBy(F.xxhash64("text"), "label").limit(rows))
    fitted = sample.mapInArrow(_fit, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros(PLACES + 1, np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that a whole text (column ``text``) is good.

    The score is the logistic function of the sum, over the text's n-grams, of
    their shares times their weights, plus the constant. Null texts count as
    empty and get the score of the constant alone. An existing column of that
    name is kept and the new one gets an underscore.
    """
    start_run(documents.sparkSession, "quality")

    def score(column: pa.Array) -> pa.Array:
        places, first = ngrams(column)
        sums = np.concatenate([[0.0], np.cumsum(weights[places], dtype=np.float64)])[first]
        odds = weights[PLACES] + SCALE * np.diff(sums) / np.maximum(1, np.diff(first))
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return documents.withColumn(spare_name(documents.columns, "score"), F.arrow_udf(score, "double")(F.col("text").cast("string")))
