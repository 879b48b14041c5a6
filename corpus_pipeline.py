"""Corpus preparation from raw documents to the training mix.

Every stage takes all documents that the one before kept, written as Parquet
and read again, so a lost executor never reruns an earlier stage. All stages but
the last return the columns of ``documents``; the last adds ``copies``, how often
the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from drivesense.llm import decontamination, language_id, line_dedup, mixing, near_dedup
from drivesense.llm.storage import start_run, stored
from drivesense.sources.tables import table_path


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told; the labelled ones teach the profiles."""
    return language_id.keep_known_languages(docs, language_id.learn_profiles(docs))


def first_copies_of_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents of which nothing is left."""
    columns = docs.columns
    found = line_dedup.delete_repeated_passages(docs)
    removed = found.columns[-1]
    kept = found.where((F.size(removed) == 0) | (F.col("text") != ""))
    return kept.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.keep_one_of_each_group(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks."""
    return mixing.take_mix(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", first_copies_of_passages),
    ("near-duplicate removal", one_of_near_duplicates),
    ("benchmark decontamination", without_test_items),
    ("source mixing", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    folder = start_run(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for k, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{k}")
    return docs
