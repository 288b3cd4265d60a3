"""External tables over JDBC: a parallel scan in id ranges with a declared schema, and a preview.

Spark splits the partition column's ``[lower, upper)`` range into ``num_partitions`` strides; the first and
last stride are open-ended (and the first also takes NULL ids), so rows outside the bounds are still read,
exactly once. Credentials come from ``properties`` (user, password...) supplied by the caller's settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DECLARED_SCHEMA = "id BIGINT, data STRING"


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def id_bounds(spark: SparkSession, url: str, table: str, column: str = "id",
              properties: dict[str, str] | None = None) -> tuple[int, int]:
    """``(min, max)`` of the partition column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = _reader(spark, url, properties).option("dbtable", q).load().first()
    return int(row[0] or 0), int(row[1] or 0)  # an empty table has no bounds


def jdbc_scan(spark: SparkSession, url: str, table: str, column: str = "id", lower: int | None = None,
              upper: int | None = None, num_partitions: int = 8, properties: dict[str, str] | None = None,
              schema: str = DECLARED_SCHEMA) -> DataFrame:
    """Read the whole table in ``num_partitions`` parallel id ranges, columns typed by ``schema``."""
    if lower is None or upper is None:
        lower, upper = id_bounds(spark, url, table, column, properties)
    reader = (_reader(spark, url, properties).option("dbtable", table).option("customSchema", schema)
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(max(upper, lower + 1))).option("numPartitions", str(num_partitions)))
    return reader.load().select(*[F.col(f.split()[0]) for f in schema.split(",")])


def jdbc_preview(spark: SparkSession, url: str, table: str, n: int = 5,
                 properties: dict[str, str] | None = None) -> tuple[DataFrame | None, str]:
    """Connect to a table and take any ``n`` rows of it (no order), with a status: connected, or why that failed."""
    try:
        return _reader(spark, url, properties).option("dbtable", table).load().limit(n), "connected"
    except Exception as exc:
        return None, f"connection failed: {exc}"
