"""Language identification with hyperdimensional letter-trigram profiles."""

from __future__ import annotations

import functools
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from drivesense.llm.storage import spare_name, start_run
from drivesense.llm.textcodes import scramble

#: Length of all vectors. Two unrelated ones have a cosine of 0 plus or minus 1 / sqrt(DIMENSIONS).
DIMENSIONS = 2048
UNDETERMINED = "und"
#: Unrelated texts have cosines of up to 0.05, labelled ones of this many characters 0.2 and more.
LEAST_SCORE, LEAST_CHARS = 0.1, 50
#: Trigrams whose vectors are held at once.
GRAMS = 1024


@functools.lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """For each code point whether it is a letter (2), a combining mark (1) or neither (0)."""
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LM":
            kinds[point] = 2 if kind == "L" else 1
    return kinds


def letter_vectors(points: np.ndarray) -> np.ndarray:
    """The random vector of +1 and -1 that stands for each letter; 0 is the space between words."""
    bits = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    words = scramble(scramble(points.astype(np.uint64) + np.uint64(77))[:, None] + bits)
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def encode(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One profile vector per text, and whether the text has a letter.

    A trigram's vector is the product of its letters' vectors, the first rolled
    by two places and the second by one; a profile is the sum over the text's
    trigrams, with words lower-cased and set apart by single spaces.
    """
    lowered = [" " + text.lower() + " " if text else " " for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    kinds = _symbols()[points]
    lettered = np.bincount(owner[kinds == 2], minlength=len(texts)) > 0
    points = np.where(kinds > 0, points, 0)
    keep = np.append(True, (points[1:] > 0) | (points[:-1] > 0) | (owner[1:] != owner[:-1]))
    points, owner = points[keep], owner[keep]
    seen = np.zeros(0x110000, dtype=bool)
    seen[points] = True
    alphabet = np.flatnonzero(seen)
    place = np.zeros(0x110000, dtype=np.int64)
    place[alphabet] = np.arange(len(alphabet))
    letters, n = place[points], len(alphabet)
    grams = (letters[:-2] * n + letters[1:-1]) * n + letters[2:]
    # A lone space between texts belongs to neither; single-letter pieces around it are no trigrams.
    whole = (owner[:-2] == owner[2:]) & (points[1:-1] > 0)
    grams, owner = grams[whole], owner[:-2][whole]
    if n ** 3 <= 1 << 22:
        there = np.zeros(n ** 3, dtype=bool)
        there[grams] = True
        kinds_of_gram = np.flatnonzero(there)
        column = np.zeros(n ** 3, dtype=np.int32)
        column[kinds_of_gram] = np.arange(len(kinds_of_gram))
        grams = column[grams]
    else:
        kinds_of_gram, grams = np.unique(grams, return_inverse=True)
    vectors = letter_vectors(alphabet)
    profiles = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    order = np.argsort(grams, kind="stable") if len(kinds_of_gram) > GRAMS else None
    for low in range(0, len(kinds_of_gram), GRAMS):
        part = kinds_of_gram[low:low + GRAMS]
        bound = (np.roll(vectors, 2, axis=1)[part // n ** 2] * np.roll(vectors, 1, axis=1)[part // n % n] * vectors[part % n])
        if order is None:
            own, who = grams, owner
        else:
            chosen = order[slice(*np.searchsorted(grams, [low, low + len(part)], sorter=order))]
            own, who = grams[chosen] - low, owner[chosen]
        counts = np.bincount(who * len(part) + own, minlength=len(texts) * len(part)).reshape(len(texts), len(part))
        profiles += counts.astype(np.float32) @ bound.astype(np.float32)
    return profiles, lettered


def _pieces(batch: pa.RecordBatch, rows: int = 256, chars: int = 1 << 19):
    """Slices of a batch with bounded numbers of texts and of characters, unless one text has more."""
    sizes = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
    low = total = 0
    for k, size in enumerate(sizes.tolist()):
        if k > low and (k - low == rows or total + size > chars):
            yield batch.slice(low, k - low)
            low, total = k, 0
        total += size
    if low < len(batch):
        yield batch.slice(low)


def _unit(profiles: np.ndarray) -> np.ndarray:
    return profiles / np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1e-9)


def _bundle(batches):
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for piece in _pieces(batch):
            profiles = _unit(encode(piece.column(0).to_pylist())[0])
            langs, which = np.unique(piece.column(1).to_pylist(), return_inverse=True)
            for k, lang in enumerate(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + profiles[which == k].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                     ["lang", "profile"])


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """One prototype per language: the sum of the profiles of all its texts (columns ``text``, ``lang``).

    Rows with a null text or lang are left out. Every partition is summed before
    the shuffle, and the result has one vector per language.
    """
    # Imported here, as it loads pandas, which every Python worker of this module would hold.
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    start_run(labelled.sparkSession, "language_id")
    parts = (labelled.where("text IS NOT NULL AND lang IS NOT NULL")
             .select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
             .mapInArrow(_bundle, "lang string, profile array<double>"))
    sums = parts.groupBy("lang").agg(Summarizer.sum(array_to_vector("profile")).alias("profile"))
    rows = sums.select("lang", vector_to_array("profile").alias("profile")).orderBy("lang").collect()
    return {row.lang: np.array(row.profile) for row in rows if any(row.profile)}


def predict_language(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents`` (column ``text``).

    The language whose prototype has the greatest cosine with the text's
    profile, the first by name in a tie, and that cosine (0 if negative). A text
    that is null or has no letter, and any text if no language was learned, gets
    ``und`` and 0. Existing columns of these names are kept and the new ones get
    an underscore.
    """
    start_run(documents.sparkSession, "language_id")
    names = sorted(profiles)
    prototypes = _unit(np.stack([profiles[x] for x in names])).astype(np.float32).T if names else None

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        langs: list[str] = []
        scores: list[float] = []
        for piece in _pieces(pa.RecordBatch.from_arrays([column], ["text"])):
            found, lettered = encode(piece.column(0).to_pylist())
            cosines = _unit(found) @ prototypes if names else np.zeros((len(found), 1))
            best = cosines.argmax(axis=1)
            known = lettered if names else np.zeros(len(found), dtype=bool)
            langs += [names[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), known.tolist(), strict=True)]
            scores += np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Otherwise Spark would run it once for each condition and column that reads its result.
    predict = predict.asNondeterministic()
    found, lang, score = (spare_name(documents.columns, c) for c in ("found", "lang_pred", "score"))
    return (documents.withColumn(found, predict(F.col("text").cast("string")))
            .withColumns({lang: F.col(found)["lang_pred"], score: F.col(found)["score"]}).drop(found))


def keep_known_languages(documents: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` without those that are in none of the learned languages.

    Texts without a letter go, and so do texts of LEAST_CHARS or more characters
    whose cosine with the nearest language is below LEAST_SCORE. Shorter ones have
    too few trigrams to tell. Columns stay as they are, but a null ``lang`` is
    filled with the language found.
    """
    found = predict_language(documents, profiles)
    lang, score = (F.col(c) for c in found.columns[-2:])
    known = (lang != UNDETERMINED) & ((score >= LEAST_SCORE) | (F.length("text") < LEAST_CHARS))
    return found.where(known).select(*(F.coalesce(F.col("lang"), lang).alias("lang") if c == "lang" else F.col(f"`{c}`") for c in documents.columns))
