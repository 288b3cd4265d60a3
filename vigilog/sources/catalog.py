"""Catalog access: read a table from the first usable database, and list every table with proof of access.

Catalog metadata (databases, tables, types, locations) is small and lives in the metastore, so listing it is
driver-side by nature; reading the tables is not: per-table row counts are computed by Spark jobs of up to
100 tables each (one aggregation per table, combined with ``unionByName``), and only the counts come back.

Catalogs that mirror an external metastore often keep the external type and location as table properties;
the ``catalog.table_type`` and ``catalog.location`` properties, when present, take precedence over Spark's
own values (an empty ``catalog.location`` means the location is unknown).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

SPARK_TYPES = {"MANAGED": "MANAGED_TABLE", "EXTERNAL": "EXTERNAL_TABLE", "VIEW": "VIEW"}
UNKNOWN_LOCATION = "N/A"
TYPE_PROPERTY = "catalog.table_type"
LOCATION_PROPERTY = "catalog.location"

INVENTORY_SCHEMA = StructType([
    StructField("database_name", StringType()),
    StructField("ordinal", IntegerType()),
    StructField("table_name", StringType()),
    StructField("table_type", StringType()),
    StructField("location", StringType()),
    StructField("row_count", LongType()),
])


def read_first_available(spark: SparkSession, table: str, databases: list[str]) -> DataFrame:
    """Read ``table`` from the first database in ``databases`` that has it and can be read.

    A missing database, a missing table or a read failure moves on to the next candidate; when none works
    the last error is raised.
    """
    last_error: Exception | None = None
    for db in databases:
        try:
            if not spark.catalog.databaseExists(db) or not spark.catalog.tableExists(f"`{db}`.`{table}`"):
                last_error = LookupError(f"{db}.{table} not found")
                continue
            df = spark.table(f"`{db}`.`{table}`")
            df.take(1)  # a table whose files cannot be read fails here, not later
            return df.withColumn("source_database", F.lit(db))
        except Exception as exc:
            last_error = exc
    raise last_error or LookupError(f"{table} not found in {databases}")


@dataclass
class TableEntry:
    database: str
    name: str
    table_type: str
    location: str


def _properties(spark: SparkSession, db: str, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES `{db}`.`{name}`").collect()
    return {r["key"]: r["value"] for r in rows}


def _spark_location(spark: SparkSession, db: str, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def list_entries(spark: SparkSession, databases: list[str] | None = None) -> tuple[list[TableEntry], list[str]]:
    """Every non-temporary table of every database (or of ``databases``), and the databases that failed."""
    names = databases or [d.name for d in spark.catalog.listDatabases()]
    entries, failed = [], []
    for db in names:
        try:
            tables = [t for t in spark.catalog.listTables(db) if not t.isTemporary]
        except Exception:
            failed.append(db)
            continue
        for t in tables:
            props = _properties(spark, db, t.name)
            kind = props.get(TYPE_PROPERTY) or SPARK_TYPES.get(t.tableType, t.tableType)
            if LOCATION_PROPERTY in props:
                location = props[LOCATION_PROPERTY] or None
            elif t.tableType == "VIEW":
                location = None
            else:
                location = _spark_location(spark, db, t.name)
            entries.append(TableEntry(db.lower(), t.name.lower(), kind, location or UNKNOWN_LOCATION))
    return entries, failed


def catalog_inventory(spark: SparkSession, databases: list[str] | None = None) -> DataFrame:
    """One row per table: database, 1-based ordinal by name within it, name, type, location and row count.

    Every table is read to prove access; tables that cannot be read get a NULL row count, and databases that
    cannot be listed are reported by :func:`list_entries` instead of failing the listing.
    """
    entries, failed = list_entries(spark, databases)
    for db in failed:
        logging.getLogger(__name__).warning("database %s could not be listed", db)
    entries.sort(key=lambda e: (e.database, e.name))
    ordinals: dict[str, int] = {}
    meta = []
    for e in entries:
        ordinals[e.database] = ordinals.get(e.database, 0) + 1
        meta.append((e.database, ordinals[e.database], e.name, e.table_type, e.location))
    if not meta:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    counts = []
    for start in range(0, len(meta), COUNT_BATCH):
        counts.extend(_row_counts(spark, [(db, name) for db, _o, name, _k, _l in meta[start:start + COUNT_BATCH]]))
    rows = [(db, o, name, k, loc, counts[i]) for i, (db, o, name, k, loc) in enumerate(meta)]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


# Tables counted per Spark job, which keeps each job's plan small for catalogs of many tables.
COUNT_BATCH = 100


def _row_counts(spark: SparkSession, tables: list[tuple[str, str]]) -> list[int | None]:
    """Row counts of ``tables`` in one job (NULL for a table that cannot be read)."""
    parts = []
    for i, (db, name) in enumerate(tables):
        try:
            one = spark.table(f"`{db}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count"))
        except Exception:
            one = spark.range(1).select(F.lit(None).cast("bigint").alias("row_count"))
        parts.append(one.select(F.lit(i).alias("i"), "row_count"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    try:
        found = {r["i"]: r["row_count"] for r in union.collect()}
    except Exception:  # one of the tables cannot be read: find it
        return [None] if len(tables) == 1 else [n for table in tables for n in _row_counts(spark, [table])]
    return [found.get(i) for i in range(len(tables))]
