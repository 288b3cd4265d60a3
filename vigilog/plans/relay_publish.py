"""Publishing a stream of records so that refusals, failed micro-batches and restarts neither lose nor repeat one.

Every micro-batch keeps a ledger of what became of each record. Refused records are offered again, accepted ones are not,
also when the micro-batch runs again after a failure. Sends whose outcome never reached the ledger are repeated under the
same batch ids, by which a target can tell them (see :mod:`vigilog.sinks.publish`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilog.plans.feed_jobs import relay_line
from vigilog.sinks import publish as P
from vigilog.sources import feed
from vigilog.streaming import runner

MAX_OFFERS = 10
LEDGER = P.STATUS_SCHEMA + ", round INT"


def publish_batch(records: DataFrame, make_sender: Callable[[], object], ledger: str, name: str, batch_size: int = 25,
                  max_offers: int = MAX_OFFERS) -> None:
    """Offer ``record_no, partition_key, record`` until all are accepted; ``RuntimeError`` after ``max_offers`` rounds."""
    spark = records.sparkSession
    runner.ensure_folder(spark, ledger)
    for _ in range(max_offers):
        offered = spark.read.schema(LEDGER).parquet(ledger)
        pending = records.join(offered.where("ok").select("record_no"), "record_no", "left_anti")
        if pending.isEmpty():
            return
        done = offered.agg(F.coalesce(F.max("round") + 1, F.lit(0))).head()[0]
        statuses = P.keyed_publish(pending, make_sender, batch_size, run=f"{name}-{done}-")
        statuses.withColumn("round", F.lit(done)).write.mode("append").parquet(ledger)
    if not records.join(spark.read.schema(LEDGER).parquet(ledger).where("ok"), "record_no", "left_anti").isEmpty():
        raise RuntimeError(f"records of {name} were refused {max_offers} times")


def start_relay_publish(stream: DataFrame, make_sender: Callable[[], object], out: str, now: Column | None = None,
                        trigger: dict | None = None, batch_size: int = 25) -> StreamingQuery:
    """Start publishing a stream of feed lines (``seq_no, value``) as relay records, keyed by their ``seq_no``.

    The ledger lies below ``out/ledger``; a stream started again on ``out`` goes on where it stood.
    """
    processed = F.date_trunc("millisecond", F.current_timestamp() if now is None else now)
    records = feed.stream_table(stream, keep=["seq_no"]).select(
        F.col("seq_no").alias("record_no"), F.col("seq_no").cast("string").alias("partition_key"),
        relay_line(F.col("message"), processed).alias("record"))
    writer = records.writeStream.foreachBatch(
        lambda batch, number: publish_batch(batch, make_sender, f"{out}/ledger/batch={number}", str(number), batch_size))
    return writer.option("checkpointLocation", out + "/_checkpoints/publish").trigger(
        **(trigger or {"processingTime": runner.CHECKPOINT_INTERVAL})).start()


def offers(spark: SparkSession, out: str) -> DataFrame:
    """How often each accepted record was offered: ``record_no, offers``."""
    ledger = spark.read.schema(LEDGER).parquet(out + "/ledger")
    return ledger.groupBy("record_no").agg(F.count(F.lit(1)).alias("offers"), F.max("ok").alias("sent")).where("sent").drop("sent")
