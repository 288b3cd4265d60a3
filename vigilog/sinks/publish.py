"""Keyed publishing of a table to a broker or record stream, with one delivery status per record.

Kafka is written by Spark's own sink (:func:`kafka_write`). Other targets (record streams, HTTP ingest...)
are reached through a *sender*: a picklable factory returning an object with
``send(keys: list[str | None], values: list[bytes | None]) -> list[str | None]`` (one error code per record,
``None`` when sent). :func:`keyed_publish` runs senders inside the tasks with ``mapInPandas``: each task sends its own
rows in batches, so publishing scales with the number of tasks and nothing passes through the driver.

A batch whose ``send`` raises counts as wholly failed; nothing is retried. Each batch has a stable id
(task partition and batch number); a sender whose ``send`` accepts ``batch_id`` gets it, so a Spark task
that is retried after losing its executor re-sends the same batches under the same ids and an idempotent
target keeps one copy. Persist the statuses (see
:func:`publish_and_record`) before summarising them, so they are not recomputed.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BATCH = 500

STATUS_SCHEMA = (
    "record_no BIGINT, partition_key STRING, batch_no BIGINT, ok BOOLEAN, error_code STRING, "
    "shard_id STRING, sent_at TIMESTAMP"
)


def _batches(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Regroup Arrow batches into publish batches of ``size`` rows (the last may be shorter)."""
    pending: list[pd.DataFrame] = []
    count = 0
    for frame in frames:
        start = 0
        while start < len(frame):
            take = min(size - count, len(frame) - start)
            pending.append(frame.iloc[start:start + take])
            count += take
            start += take
            if count == size:
                yield pd.concat(pending, ignore_index=True)
                pending, count = [], 0
    if count:
        yield pd.concat(pending, ignore_index=True)


def _check_batch_size(batch_size: int) -> None:
    if not 1 <= batch_size <= MAX_BATCH:
        raise ValueError(f"batch_size must be between 1 and {MAX_BATCH}")


def keyed_publish(
    df: DataFrame,
    make_sender: Callable[[], object],
    batch_size: int = 25,
    key: str = "partition_key",
    value: str = "record",
    record_no: str = "record_no",
    run: str = "",
) -> DataFrame:
    """Send ``value`` (text, sent as UTF-8) keyed by ``key`` through a sender; one status row per record.

    ``batch_size`` 1 sends singly; at most 500. Batches never span tasks. ``run`` begins the ids of batches, to tell
    apart several runs that publish to one target. The result has
    ``record_no, partition_key, batch_no, ok, error_code, shard_id, sent_at``.
    """
    _check_batch_size(batch_size)

    def publish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        task_part = ctx.partitionId() if ctx is not None else 0
        sender = make_sender()
        takes_id = "batch_id" in inspect.signature(sender.send).parameters
        for i, batch in enumerate(_batches(frames, batch_size)):
            keys = [None if pd.isna(k) else str(k) for k in batch[key]]
            try:
                values = [None if v is None else v.encode("utf-8") for v in batch[value]]
                if takes_id:
                    errors = list(sender.send(keys, values, batch_id=f"{run}{task_part:05d}-{i:08d}"))
                else:
                    errors = list(sender.send(keys, values))
                if len(errors) != len(keys):
                    raise RuntimeError("sender returned a wrong number of statuses")
            except Exception as exc:
                errors = [type(exc).__name__] * len(keys)
            shard = getattr(sender, "shard_id", None)
            yield pd.DataFrame({
                "record_no": batch[record_no].astype("int64"),
                "partition_key": keys,
                "batch_no": (task_part << 32) + i,
                "ok": [e is None for e in errors],
                "error_code": errors,
                "shard_id": [shard if e is None else None for e in errors],
                "sent_at": pd.Timestamp.now(tz="UTC"),
            })

    from vigilog import session

    session.ship_package(df.sparkSession)
    return df.select(F.col(record_no), F.col(key), F.col(value)).mapInPandas(publish, STATUS_SCHEMA)


def publish_and_record(statuses: DataFrame, stream_name: str, folder: str) -> DataFrame:
    """Run the publish once, writing its statuses as delivery receipts to ``folder``; return them read back.

    Reading the receipts back (instead of reusing ``statuses``) guarantees the records are not sent again
    when the receipts are used later.
    """
    receipts = statuses.withColumn("stream_name", F.lit(stream_name))
    receipts = receipts.withColumn("receipt_id", F.monotonically_increasing_id())
    receipts.write.mode("errorifexists").parquet(folder)
    spark = statuses.sparkSession
    return spark.read.parquet(folder)


def kafka_write(df: DataFrame, topic: str, bootstrap_servers: str, options: dict[str, str] | None = None) -> None:
    """Publish ``key`` and ``value`` columns to a Kafka topic with Spark's Kafka sink (needs its connector)."""
    writer = df.select(F.col("key").cast("string"), F.col("value").cast("string")).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for name, val in (options or {}).items():
        writer = writer.option(name, val)
    writer.save()


MESSAGE_SCHEMA = "record_no BIGINT, partition_key STRING, data STRING, batch_no BIGINT, sent_at TIMESTAMP"


def publish_to_folder(
    df: DataFrame,
    folder: str,
    batch_size: int = 25,
    key: str = "partition_key",
    value: str = "record",
    record_no: str = "record_no",
) -> DataFrame:
    """Write keyed messages to a new ``folder`` on any file system with Spark's own writer.

    Returns the statuses of :func:`keyed_publish`, one for every message that the write committed; the messages
    themselves are read with :func:`read_messages`. A failed write raises and commits nothing.
    """
    _check_batch_size(batch_size)
    # The id's upper bits count the tasks, its lower 33 bits the rows of a task.
    place = F.monotonically_increasing_id()
    row = place.bitwiseAND(F.lit((1 << 33) - 1))
    batch = F.shiftleft(F.shiftright(place, 33), 32) + F.floor(row / batch_size)
    df.select(F.col(record_no).cast("bigint").alias("record_no"), F.col(key).alias("partition_key"), F.col(value).alias("data"),
              batch.alias("batch_no"), F.current_timestamp().alias("sent_at")).write.parquet(folder)
    return read_messages(df.sparkSession, folder).select(
        "record_no", "partition_key", "batch_no", F.lit(True).alias("ok"), F.lit(None).cast("string").alias("error_code"),
        F.lit("folder").alias("shard_id"), "sent_at")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that :func:`publish_to_folder` wrote."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
