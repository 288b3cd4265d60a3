"""Publishing again what never reached its stream, according to the delivery receipts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog import session
from vigilog.operators import builders as B
from vigilog.plans import producer_jobs
from vigilog.sources.tables import read_table

ACTIVITY_STREAM = "activity-input-stream"


def undelivered(receipts: DataFrame) -> DataFrame:
    """Records that no receipt of their stream reports as sent: ``stream_name, record_no, tries, first_tried, last_tried``."""
    records = receipts.groupBy("stream_name", "record_no").agg(
        F.count(F.lit(1)).alias("tries"), F.min("sent_at").alias("first_tried"), F.max("sent_at").alias("last_tried"),
        F.max(F.coalesce("ok", F.lit(False))).alias("sent"))
    return records.where("NOT sent").drop("sent")


def publish_retry_job(spark: SparkSession, folder: str, make_sender: Callable[[str], object] | None = None, batch_size: int = 25,
                      now: Column | None = None, out: str | None = None) -> DataFrame:
    """Find log records that never reached their stream, rebuild them and publish each once more.

    ``make_sender`` gets the name of a stream and returns its sender; without it, messages go to files. Below ``out`` lie the
    offered ``records``, ``messages`` and ``receipts`` for each stream, and ``orphans``: undelivered numbers without a login
    attempt, which can't be rebuilt.
    """
    session.configure(spark)
    out = out or session.run_dir(spark, "publish-retry")
    now = F.lit(dt.datetime.now(dt.timezone.utc)) if now is None else now
    attempts, codes = read_table(spark, folder, "login_attempts"), read_table(spark, folder, "error_codes")
    lost = undelivered(read_table(spark, folder, "delivery_receipts")).withColumnRenamed("record_no", "attempt_id")
    lost.join(attempts, "attempt_id", "left_anti").write.parquet(out + "/orphans")
    activity = F.col("stream_name") == ACTIVITY_STREAM
    rebuilt = [(activity, B.activity_log_records), (~activity, partial(B.auth_log_records, codes=codes, now=now))]
    parts = [lost.where(which).join(build(attempts.join(lost.where(which), "attempt_id", "left_semi")), "attempt_id") for which, build in rebuilt]
    columns = ["stream_name", "attempt_id", "tries", "first_tried", "last_tried", "partition_key", "record"]
    parts[0].unionByName(parts[1]).select(columns).write.parquet(out + "/records")
    records = spark.read.parquet(out + "/records")
    # There are as many publishing runs as streams, a handful.
    for number, (name,) in enumerate(records.select("stream_name").distinct().orderBy("stream_name").collect()):
        own = records.where(F.col("stream_name").eqNullSafe(F.lit(name))).select("attempt_id", "partition_key", "record")
        producer_jobs.publish(own, make_sender and partial(make_sender, name), name, f"{out}/streams/{number}", batch_size)
    return records
