"""Runnable corpus jobs: each takes a SparkSession and the folder holding the
input tables ``documents``, ``pages``, ``embeddings``, ``benchmark`` and
``conversations`` as ``<table>.parquet``, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from drivesense.llm import decontamination, language_id, line_dedup, main_text, mixing, near_dedup, private_data, quality, vector_search, warc
from drivesense.llm.private_patterns import KINDS
from drivesense.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document, on shingles of two words."""
    return near_dedup.near_duplicate_groups(_table(spark, base, "documents"), words=2)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, base, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    profiles = language_id.learn_profiles(documents.where(~held_out))
    predicted = language_id.predict_language(documents.select("doc_id", "text", held_out.alias("held_out")), profiles)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    # The labels to learn from are few, so only the texts they name are taken from the documents.
    chosen = labels.where(~held_out & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "label").limit(quality.TRAINING_ROWS)
    weights = quality.learn_quality(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    scored = quality.score_quality(documents.select("doc_id", "text", held_out.alias("held_out")), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def deduplicated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 50 or more words that an earlier one has, and how many lines lost words."""
    found = line_dedup.delete_repeated_passages(_table(spark, base, "documents"))
    lines = F.size(F.array_distinct(F.flatten(F.transform(
        "removed", lambda block: F.sequence(block["line"], block["line"] + block["n_lines"] - 1)))))
    return found.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"), lines.alias("n_removed_lines"), "removed")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.plan_mix(_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontamination.find_test_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    n_hit = F.size("hits").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"), F.size("near_item_ids").cast("long").alias("n_near_items"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """The archive record of every web page after writing and reading WARC files."""
    return warc.archive_report(_table(spark, base, "pages"))


def similar_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest_vectors(_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)


def page_main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extract_main_text(_table(spark, base, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def private_data_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """The e-mail and IP addresses, card and phone numbers in every document."""
    found = private_data.find_private_data(_table(spark, base, "documents").select("doc_id", "text"))
    plain = F.filter("spans", lambda s: s["by_pattern"])
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).__eq__)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(told(plain), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
