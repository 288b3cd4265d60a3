"""A typed table of scored auth events for SQL readers, partitioned by event day, with a quarantine for bad records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilog import session
from vigilog.functions import json as J
from vigilog.operators import records as R
from vigilog.operators import risk
from vigilog.operators import summaries as S
from vigilog.plans.stream_jobs import landed_stream
from vigilog.sources import streams as SRC
from vigilog.streaming import runner

KEYS = ["shard_id", "seq_no"]
EVENTS = ("seq_no BIGINT, shard_id STRING, event_time TIMESTAMP, event_day DATE, user_id STRING, event_type STRING, ip_address STRING, "
          "country STRING, amount DOUBLE, auth_status STRING, isFailedAuth BOOLEAN, suspiciousReasons STRING, riskScore INT, riskLevel STRING")
QUARANTINE = "seq_no BIGINT, shard_id STRING, value STRING"


def typed_events(raw: DataFrame) -> DataFrame:
    """Every non-blank record once, as ``bad`` (whether it is no JSON object), ``value`` if so, and the columns of ``EVENTS``."""
    parsed = R.with_lenient_parse(R.drop_blank(raw.select(*KEYS, "value").dropDuplicates(KEYS)))
    bad = ~J.is_object(F.col("value"), F.col(R.PARSED))
    scored = risk.score(risk.extract_auth_fields(parsed.withColumn("bad", bad)))
    read = scored.withColumns({"event_time": S.event_time(F.col(R.PARSED)), "user_id": S.user_id_text(F.col(R.PARSED))})
    columns = [name.split()[0] for name in EVENTS.split(", ")]
    return read.withColumn("event_day", F.to_date("event_time")).select("bad", F.when(F.col("bad"), F.col("value")).alias("value"), *columns)


def create_tables(spark: SparkSession, table: str, quarantine: str, out: str) -> None:
    """Create both catalog tables over folders below ``out``, unless they exist."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({EVENTS}) USING parquet PARTITIONED BY (event_day) LOCATION '{out}/events'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine} ({QUARANTINE}) USING parquet LOCATION '{out}/quarantine'")


def add_records(raw: DataFrame, table: str, quarantine: str) -> None:
    """Append the records of ``raw`` that neither table holds yet; copies of a record never change it.

    A record's day follows from its text, so its copies can only be in the partitions of the days in ``raw``; of these,
    only the keys are read. A run that was cut off is made good by adding the same records again.
    """
    spark, rows = raw.sparkSession, typed_events(raw).persist()
    try:
        days = [r[0] for r in rows.where("NOT bad").select("event_day").distinct().collect()]
        here = F.col("event_day").isin([d for d in days if d is not None]) | (F.col("event_day").isNull() & F.lit(None in days))
        for name, new, held in ((table, rows.where("NOT bad").drop("bad", "value"), spark.table(table).where(here)),
                                (quarantine, rows.where("bad").select("seq_no", "shard_id", "value"), spark.table(quarantine))):
            missing = new.join(held.select(*KEYS), KEYS, "left_anti").select(*spark.table(name).columns)
            missing.write.mode("append").insertInto(name)
            spark.catalog.refreshTable(name)
    finally:
        rows.unpersist()


def start_event_table(stream: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start adding an auth record stream to both tables (see :func:`create_tables`)."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: add_records(batch, table, quarantine))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": runner.CHECKPOINT_INTERVAL})).start()


def auth_event_table_job(spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Keep scored auth events in a catalog table by event day, each record once; bad records go to a quarantine table.

    Without names, new tables are made (``auth_events_...`` and ``auth_quarantine_...``).
    """
    out, run = out or session.run_dir(spark, "event-table"), uuid.uuid4().hex
    table, quarantine = table or f"auth_events_{run}", quarantine or f"auth_quarantine_{run}"
    create_tables(spark, table, quarantine, out)
    stream = landed_stream(spark, folder, "auth_stream", SRC.EARLIEST)
    runner.run_until_done(start_event_table(stream, table, quarantine, out + "/_checkpoints/events", runner.AVAILABLE_NOW))
    return spark.table(table).select(*[name.split()[0] for name in EVENTS.split(", ")])
