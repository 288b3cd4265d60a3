"""File sinks: UTF-8 line files, daily ``year=/month=/day=`` folders, hourly ``bucket=`` folders, console.

Batch writes go through Spark's commit protocol and streaming writes through the file sink's commit log, so
readers only ever see committed files; committed files are never renamed or deleted. Part files are
bounded by ``maxRecordsPerFile`` (size) and, when streaming, closed at the end of every micro-batch (age and
idleness), see :mod:`vigilog.streaming.runner`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vigilog.functions import text as T

# Default part-file size bound and the mean line size used to turn it into a record count.
MAX_FILE_BYTES = 128 * 1024 * 1024
MEAN_LINE_BYTES = 2048


def records_per_file(max_bytes: int = MAX_FILE_BYTES, mean_line_bytes: int = MEAN_LINE_BYTES) -> int:
    """``maxRecordsPerFile`` that keeps part files near ``max_bytes`` for lines of ``mean_line_bytes``."""
    return max(1, max_bytes // max(1, mean_line_bytes))


def with_daily_folders(df: DataFrame, now: Column) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` (zero-padded UTC date of ``now``), ignoring record content."""
    return df.withColumns(T.utc_date_parts(now))


def with_hourly_bucket(df: DataFrame, now: Column) -> DataFrame:
    """Add ``bucket`` (``yyyy-MM-dd--HH`` of ``now`` in UTC), ignoring record content."""
    return df.withColumn("bucket", T.utc_hour_bucket(now))


def write_lines(df: DataFrame, folder: str, line: str = "line", partition_by: list[str] | None = None,
                mode: str = "append", max_records_per_file: int | None = None) -> None:
    """Batch-write ``line`` as UTF-8 text lines (one per row) under ``folder``, optionally partitioned."""
    cols = [F.col(line).alias("value"), *[F.col(c) for c in (partition_by or [])]]
    writer = df.select(*cols).write.mode(mode).option("lineSep", "\n")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(folder)


def read_lines(spark: SparkSession, folder: str, partition_cols: list[str] | None = None) -> DataFrame:
    """Read line files back as ``line``, with partition folder values as text (never inferred as numbers)."""
    fields = [StructField("value", StringType())] + [StructField(c, StringType()) for c in (partition_cols or [])]
    df = spark.read.schema(StructType(fields)).text(folder)
    return df.withColumnRenamed("value", "line")


def console_text(value: Column, label: str | None = None) -> Column:
    """The text a console sink prints for a record: ``label> value`` with a label, else the value."""
    return value if not label else F.concat(F.lit(label + "> "), value)
