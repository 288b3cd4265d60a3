"""Event-time watermarks of a running stream: each row's mark, as :mod:`vigilog.streaming.watermark` gives it for a table.

The largest event time so far is carried from one micro-batch to the next. A micro-batch writes its rows to a folder of
their own and is committed by one small file, so one that was cut off and runs again counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilog.streaming import runner
from vigilog.streaming import watermark as W

COMMITS = "batch INT, location STRING, high TIMESTAMP"


def _committed(spark: SparkSession, folder: str) -> DataFrame:
    runner.ensure_folder(spark, folder)
    return spark.read.schema(COMMITS).parquet(folder)


def start_marks(rows: DataFrame, out: str, delay_seconds: float = W.DEFAULT_DELAY_SECONDS, trigger: dict | None = None,
                aside: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> StreamingQuery:
    """Start marking a stream of ``seq_no, event_time`` and other columns, whose micro-batches arrive in order of ``seq_no``.

    ``aside`` names tables to derive from the marked rows of each micro-batch (see :func:`read_batches`).
    """
    def mark(batch: DataFrame, number: int) -> None:
        spark, location = batch.sparkSession, f"{out}/marks/{number}-{uuid.uuid4().hex}"
        before = _committed(spark, f"{out}/commits/batch={number - 1}").agg(F.max("high")).head()[0] if number else None
        batch.write.parquet(location + "/rows")
        held = spark.read.schema(batch.schema).parquet(location + "/rows")
        earlier = F.lit(before).cast("timestamp") - F.make_dt_interval(secs=F.lit(delay_seconds))
        marked = W.with_watermark_before(held, delay_seconds=delay_seconds).withColumn(
            "watermark_before", F.greatest("watermark_before", earlier))
        late = F.coalesce(F.col("event_time") < F.col("watermark_before"), F.lit(False))
        marked.withColumn("is_late", late).write.parquet(location + "/marked")
        for name, derive in (aside or {}).items():
            derive(spark.read.parquet(location + "/marked")).write.parquet(f"{location}/{name}")
        high = held.agg(F.greatest(F.max("event_time"), F.lit(before).cast("timestamp")).alias("high"))
        high.select(F.lit(location).alias("location"), "high").write.mode("append").parquet(f"{out}/commits/batch={number}")

    writer = rows.writeStream.foreachBatch(mark).option("checkpointLocation", out + "/_checkpoints/marks")
    return writer.trigger(**(trigger or {"processingTime": runner.CHECKPOINT_INTERVAL})).start()


def read_batches(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """The rows of all committed micro-batches in the table ``name``."""
    batches = _committed(spark, out + "/commits").groupBy("batch").agg(F.min("location").alias("location")).collect()
    folders = [f"{row['location']}/{name}" for row in batches]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_marks(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All rows with their columns in ``schema`` and ``watermark_before, is_late``."""
    return read_batches(spark, out, "marked", f"{schema}, watermark_before TIMESTAMP, is_late BOOLEAN")
