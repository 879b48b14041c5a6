"""Parquet table readers with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivesense.schemas import TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))
