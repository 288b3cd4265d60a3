"""Record-stream and broker-topic sources, with explicit start positions.

Three kinds of source give the same shape of rows:

* a sharded record stream read through a connector (``fmt="kinesis"`` or another; options are passed on);
* a Kafka topic (``fmt="kafka"``), value bytes decoded as UTF-8;
* records already landed as files (``fmt="parquet"`` etc.), read as a file stream: new files are picked up
  as they land, and the checkpoint remembers which were processed.

A start position is always explicit: ``"earliest"``, ``"latest"`` or a UTC time; no reader has a default.
The jobs' own defaults are the constants below (the enrichment jobs and the stream table start at the
latest record, the archive job at the earliest). For file streams, ``latest`` skips files that existed when
the query was first started (their modification time is before the recorded start), and a time keeps
records whose arrival time is at or after it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilog.functions import text as T

EARLIEST = "earliest"
LATEST = "latest"

# Default start positions of the jobs.
ENRICHMENT_JOB_START = LATEST
STREAM_TABLE_START = LATEST
ARCHIVE_JOB_START = EARLIEST

# Bytes of landed files that one micro-batch takes, so a long backlog is worked off in restartable steps.
MAX_BATCH_BYTES = 256 << 30

STREAM_COLUMNS = ["seq_no", "shard_id", "partition_key", "arrival_ts", "value"]
BROKER_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def _start_time(start) -> dt.datetime | None:
    if isinstance(start, dt.datetime):
        return start if start.tzinfo else start.replace(tzinfo=dt.timezone.utc)
    if isinstance(start, str) and start not in (EARLIEST, LATEST):
        return dt.datetime.fromisoformat(start.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    return None


def resolve_latest(spark: SparkSession, checkpoint: str | None) -> dt.datetime:
    """The wall-clock time ``latest`` means for a file stream: recorded in the checkpoint folder on first start
    and read back on restarts, so a restart does not skip what arrived while the job was down."""
    now = dt.datetime.now(dt.timezone.utc)
    if not checkpoint:
        return now
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    marker = path(checkpoint.rstrip("/") + "/start_position.txt")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        return dt.datetime.fromisoformat(spark.read.text(marker.toString()).first()[0])
    # Renamed when complete, so a start that is cut short leaves no half marker.
    written = path(marker.toString() + "." + uuid.uuid4().hex)
    out = fs.create(written)
    out.writeBytes(now.isoformat())
    out.close()
    fs.rename(written, marker)
    return now


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    start,
    fmt: str = "parquet",
    time_column: str = "arrival_ts",
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream records landed as files at ``path`` from the given start position.

    A micro-batch takes files of up to ``max_bytes_per_trigger`` (at least one file), or a number of files
    when ``max_files_per_trigger`` is given.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    df = reader.load(path)
    if start == LATEST:
        since = resolve_latest(spark, checkpoint)
        df = df.where(F.col("_metadata.file_modification_time") >= F.lit(since))
    elif start != EARLIEST:
        df = df.where(F.col(time_column) >= F.lit(_start_time(start)))
    return df


def read_record_stream(
    spark: SparkSession,
    stream_name: str,
    region: str,
    start,
    fmt: str = "kinesis",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream a sharded record stream through its connector; values decoded as UTF-8 text.

    Settings (stream name, region, start position and any connector options) are parameters; credentials
    come from the environment or ``options``, never from defaults here.
    """
    positions = {EARLIEST: "TRIM_HORIZON", LATEST: "LATEST"}
    reader = spark.readStream.format(fmt).option("streamName", stream_name).option("region", region)
    when = _start_time(start)
    if when is None:
        reader = reader.option("initialPosition", positions[start])
    else:
        reader = reader.option("initialPosition", json.dumps({"at_timestamp": when.isoformat()}))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("sequenceNumber").alias("seq_no"), F.col("shardId").alias("shard_id"),
        F.col("partitionKey").alias("partition_key"), F.col("approximateArrivalTimestamp").alias("arrival_ts"),
        T.decode_utf8(F.col("data")).alias("value"))


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    group_id: str | None = None,
    start=ARCHIVE_JOB_START,
    security: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic, a consumer group, a start position and TLS settings.

    ``security`` takes JVM-style client settings (``security.protocol``, ``ssl.truststore.location``...);
    they are passed with the ``kafka.`` prefix. Host-name verification stays on.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if group_id:
        opts["kafka.group.id"] = group_id
    when = _start_time(start)
    if when is None:
        opts["startingOffsets"] = start
    else:
        opts["startingTimestamp"] = str(int(when.timestamp() * 1000))
    for k, v in (security or {}).items():
        opts[k if k.startswith("kafka.") else "kafka." + k] = v
    return opts


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a Kafka topic (needs Spark's Kafka connector) in the broker message shape."""
    return spark.readStream.format("kafka").options(**options).load().select(*BROKER_COLUMNS)


def topic_values(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of exactly ``topic`` with ``value`` decoded as UTF-8 (invalid bytes become U+FFFD).

    Works on any broker-shaped DataFrame (Kafka source, or messages landed as files), batch or streaming.
    """
    return messages.where(F.col("topic") == topic).select(
        "topic", "partition", "offset", T.decode_utf8(F.col("value")).alias("value"))
