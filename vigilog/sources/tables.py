"""Reading landed tables (one Parquet dataset per table) from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch-read table ``name`` from ``folder``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def table_schema(spark: SparkSession, folder: str, name: str):
    """The declared schema of table ``name``, for streaming reads that need one up front."""
    return spark.read.parquet(table_path(folder, name)).schema
