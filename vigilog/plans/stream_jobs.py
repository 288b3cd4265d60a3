"""Streaming jobs: raw reads, start positions, replay removal, the risk and activity enrichment jobs, the
topic archive and tap jobs, and the batch backfill of the risk job.

Each job is a streaming DataFrame chain ending in one or more file sinks, one query per sink with its own
checkpoint (``_checkpoints/<sink>`` below the job folder). The functions here run the job over what has
arrived (``availableNow``) and return its committed output read back, so a run is a complete, restartable
pass over the landed input. A long-running deployment passes ``trigger={"processingTime": "60 seconds"}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilog import session
from vigilog.functions import text as T
from vigilog.operators import activity as A
from vigilog.operators import risk
from vigilog.sinks import files as K
from vigilog.sources import streams as SRC
from vigilog.sources.tables import table_path, table_schema
from vigilog.streaming import runner

DAY_COLS = ["year", "month", "day"]
RISK_COLUMNS = ["seq_no", "shard_id", "processing_error", "auth_status", "isFailedAuth", "isSuspicious",
                "suspiciousReasons", "riskScore", "riskLevel", "line"]
ACTIVITY_SCHEMA = ("seq_no BIGINT, shard_id STRING, envelope BOOLEAN, is_failed_auth BOOLEAN, is_successful BOOLEAN, "
                   "is_suspicious BOOLEAN, event_date STRING, line STRING, audit STRING, alert STRING, bucket STRING")
ACTIVITY_COLUMNS = ["seq_no", "shard_id", "envelope", "is_failed_auth", "is_successful", "is_suspicious",
                    "event_date", "line", "audit", "alert"]


def landed_stream(spark: SparkSession, folder: str, table: str, start=SRC.EARLIEST, checkpoint: str | None = None,
                  time_column: str = "arrival_ts") -> DataFrame:
    """A landed table as a stream."""
    session.configure(spark)
    # A glob picks up the table whether it is one file or a folder of part files.
    return SRC.read_file_stream(spark, table_path(folder, table) + "*", table_schema(spark, folder, table),
                                start=start, checkpoint=checkpoint, time_column=time_column)


def _out(spark: SparkSession, name: str, out: str | None) -> str:
    return out or session.run_dir(spark, name)


def raw_stream_read(spark: SparkSession, folder: str, table: str = "auth_stream", out: str | None = None) -> DataFrame:
    """Read a landed record stream from its earliest record, unchanged (blank values included)."""
    out = _out(spark, "raw-read", out)
    stream = landed_stream(spark, folder, table).select(*SRC.STREAM_COLUMNS)
    runner.run_until_done(runner.start_file_sink(stream, out + "/data", out + "/_checkpoints/data",
                                                 trigger=runner.AVAILABLE_NOW))
    return spark.read.parquet(out + "/data")


def start_position_read(spark: SparkSession, folder: str, start=SRC.EARLIEST, out: str | None = None) -> DataFrame:
    """Read the auth record stream from ``start``: ``earliest``, ``latest`` or a UTC arrival time."""
    out = _out(spark, "start-read", out)
    stream = landed_stream(spark, folder, "auth_stream", start=start, checkpoint=out + "/_checkpoints/data")
    stream = stream.select("seq_no", "shard_id", "arrival_ts")
    runner.run_until_done(runner.start_file_sink(stream, out + "/data", out + "/_checkpoints/data",
                                                 trigger=runner.AVAILABLE_NOW))
    return spark.read.schema("seq_no BIGINT, shard_id STRING, arrival_ts TIMESTAMP").parquet(out + "/data")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), unless a provider is already chosen.

    The seen-key state of replay removal grows with the number of distinct records; RocksDB keeps it off
    the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def replay_dedup(spark: SparkSession, folder: str, out: str | None = None, watermark: str | None = None) -> DataFrame:
    """Stream auth records keeping one row per (shard_id, seq_no), however far apart the copies arrive.

    Exact replays share every column, so the first copy is kept. Without ``watermark`` the seen keys are kept
    in the state store (RocksDB, see :func:`use_rocksdb_state`) for the life of the query; with a
    watermark on ``arrival_ts`` (copies carry the same arrival time) state older than the watermark is
    dropped, and replays later than that are no longer recognised.
    """
    out = _out(spark, "replay-dedup", out)
    use_rocksdb_state(spark)
    stream = landed_stream(spark, folder, "auth_stream").select(*SRC.STREAM_COLUMNS)
    if watermark:
        deduped = stream.withWatermark("arrival_ts", watermark).dropDuplicates(["shard_id", "seq_no", "arrival_ts"])
    else:
        deduped = stream.dropDuplicates(["shard_id", "seq_no"])
    runner.run_until_done(runner.start_file_sink(deduped, out + "/data", out + "/_checkpoints/data",
                                                 trigger=runner.AVAILABLE_NOW))
    return spark.read.parquet(out + "/data")


def risk_stream(stream: DataFrame, now: Column | None = None, host: str = "spark") -> DataFrame:
    """The risk enrichment of a record stream with its day folders (``year``, ``month``, ``day`` of now)."""
    now = F.current_timestamp() if now is None else now
    enriched = risk.enrich(stream.select("seq_no", "shard_id", "value"), now=now, host=host)
    return K.with_daily_folders(enriched.select(*RISK_COLUMNS), now)


RISK_SCHEMA = ("seq_no BIGINT, shard_id STRING, processing_error BOOLEAN, auth_status STRING, isFailedAuth BOOLEAN, "
               "isSuspicious BOOLEAN, suspiciousReasons STRING, riskScore INT, riskLevel STRING, line STRING, "
               "year STRING, month STRING, day STRING")


def start_risk_job(spark: SparkSession, stream: DataFrame, out: str, now: Column | None = None,
                   host: str = "spark", trigger: dict | None = None,
                   max_bytes: int = K.MAX_FILE_BYTES) -> StreamingQuery:
    """Start the risk enrichment job: typed records (with their JSON line) under ``out/records/year=/month=/day=``.

    The JSON-lines folder is derived from the committed records by :func:`start_line_files`, so each value is
    parsed and scored once however many outputs are written.
    """
    rows = risk_stream(stream, now, host)
    return runner.start_file_sink(rows, out + "/records", out + "/_checkpoints/records", partition_by=DAY_COLS,
                                  trigger=trigger, max_records_per_file=K.records_per_file(max_bytes))


def start_line_files(spark: SparkSession, records: str, schema: str, lines: str, checkpoint: str,
                     partition_by: list[str], column: str = "line", trigger: dict | None = None,
                     max_bytes: int = K.MAX_FILE_BYTES) -> StreamingQuery:
    """Stream the committed rows of a records folder into UTF-8 line files (one ``column`` value per line).

    Reading a file sink's folder as a stream sees only committed files (through the sink's log), so the two
    outputs agree and both restart exactly once from their checkpoints. Start it once the records job has
    committed its first micro-batch (``runner.await_sink_log``): before that the folder has no log to follow.
    """
    runner.ensure_folder(spark, records)
    source = spark.readStream.schema(schema).parquet(records)
    return runner.start_file_sink(source.select(column, *partition_by), lines, checkpoint, fmt="text",
                                  partition_by=partition_by, trigger=trigger,
                                  max_records_per_file=K.records_per_file(max_bytes))


def read_risk_records(spark: SparkSession, out: str) -> DataFrame:
    """The typed output of the risk job, day folder values as text."""
    return spark.read.schema(RISK_SCHEMA).parquet(out + "/records")


def risk_enrichment_job(spark: SparkSession, folder: str, now: Column | None = None, host: str = "spark",
                        out: str | None = None, start=SRC.ENRICHMENT_JOB_START) -> DataFrame:
    """Stream auth records, drop blanks, score objects, wrap bad records, write JSON lines per day."""
    out = _out(spark, "risk-job", out)
    stream = landed_stream(spark, folder, "auth_stream", start=start, checkpoint=out + "/_checkpoints/records")
    runner.run_until_done(start_risk_job(spark, stream, out, now, host, runner.AVAILABLE_NOW))
    runner.run_until_done(start_line_files(spark, out + "/records", RISK_SCHEMA, out + "/lines",
                                           out + "/_checkpoints/lines", DAY_COLS, trigger=runner.AVAILABLE_NOW))
    return read_risk_records(spark, out)


def risk_backfill_job(spark: SparkSession, folder: str, now: Column | None = None, host: str = "spark",
                      window: tuple | None = None, out: str | None = None) -> DataFrame:
    """Re-run the risk enrichment in batch over landed auth records for one processing day.

    Rows are those with ``arrival_ts`` in ``[from, to)`` when ``window`` is given. The day folder of ``now``
    is replaced, also by an empty result; other day folders are untouched, so reruns never duplicate.
    """
    session.configure(spark)
    out = _out(spark, "risk-backfill", out)
    # One processing time for the run, so the folder written and the folder read back are the same day.
    now = F.current_timestamp() if now is None else now
    now = F.timestamp_micros(F.lit(spark.range(1).select(F.unix_micros(now.cast("timestamp"))).first()[0]))
    day = spark.range(1).select(*[c.alias(k) for k, c in T.utc_date_parts(now).items()]).first()
    day_folder = "/".join(f"{k}={day[k]}" for k in DAY_COLS)
    landed = spark.read.parquet(table_path(folder, "auth_stream"))
    if window is not None:
        low, high = window
        landed = landed.where((F.col("arrival_ts") >= F.lit(low)) & (F.col("arrival_ts") < F.lit(high)))
    rows = risk_stream(landed, now, host)
    per_file = K.records_per_file()
    (rows.drop(*DAY_COLS).write.mode("overwrite").option("maxRecordsPerFile", per_file)
     .parquet(f"{out}/records/{day_folder}"))
    written = read_risk_records(spark, out).where(" AND ".join(f"{k} = '{day[k]}'" for k in DAY_COLS))
    # The lines come from the written records, so each value is parsed once.
    (written.select(F.col("line").alias("value")).write.mode("overwrite").option("maxRecordsPerFile", per_file)
     .text(f"{out}/lines/{day_folder}"))
    return written


def activity_stream_rows(stream: DataFrame, now: Column | None = None) -> DataFrame:
    """The activity enrichment of a record stream with its hourly ``bucket`` of now."""
    now = F.current_timestamp() if now is None else now
    enriched = A.enrich(stream.select("seq_no", "shard_id", "value"), now=now)
    return K.with_hourly_bucket(enriched.select(*ACTIVITY_COLUMNS), now)


def start_activity_job(spark: SparkSession, stream: DataFrame, out: str, now: Column | None = None,
                       trigger: dict | None = None, max_bytes: int = K.MAX_FILE_BYTES) -> StreamingQuery:
    """Start the activity enrichment job: typed records (flags, JSON line, audit and alert lines) under
    ``out/records/bucket=``. The line, log and alert folders come from :func:`start_activity_outputs`."""
    rows = activity_stream_rows(stream, now)
    return runner.start_file_sink(rows, out + "/records", out + "/_checkpoints/records", partition_by=["bucket"],
                                  trigger=trigger, max_records_per_file=K.records_per_file(max_bytes))


def start_activity_outputs(spark: SparkSession, out: str, trigger: dict | None = None,
                           max_bytes: int = K.MAX_FILE_BYTES) -> list[StreamingQuery]:
    """Stream the committed activity records into JSON lines (``out/lines``), audit and warning log lines
    (``out/logs``) and the alert side output (``out/alerts``), all under ``bucket=`` folders. Start them once
    the records job has committed its first micro-batch (see :func:`start_line_files`)."""
    runner.ensure_folder(spark, out + "/records")
    per_file = K.records_per_file(max_bytes)
    records = spark.readStream.schema(ACTIVITY_SCHEMA).parquet(out + "/records")
    logs = records.select(F.explode(F.array_compact(F.array(
        F.col("audit"),
        F.when(F.col("is_suspicious"), F.concat(F.lit(A.WARNING_PREFIX), F.col("audit")))))).alias("log"), "bucket")
    alerts = records.where(F.col("alert").isNotNull()).select("alert", "bucket")
    return [
        start_line_files(spark, out + "/records", ACTIVITY_SCHEMA, out + "/lines", out + "/_checkpoints/lines",
                         ["bucket"], trigger=trigger, max_bytes=max_bytes),
        runner.start_file_sink(logs, out + "/logs", out + "/_checkpoints/logs", fmt="text",
                               partition_by=["bucket"], trigger=trigger, max_records_per_file=per_file),
        runner.start_file_sink(alerts, out + "/alerts", out + "/_checkpoints/alerts", fmt="text",
                               partition_by=["bucket"], trigger=trigger, max_records_per_file=per_file),
    ]


def activity_enrichment_job(spark: SparkSession, folder: str, now: Column | None = None, out: str | None = None,
                            start=SRC.ENRICHMENT_JOB_START) -> DataFrame:
    """Stream activity records, drop invalid JSON, flag, log and alert, write JSON lines per hour bucket.

    The typed records (flags, JSON line, audit and alert lines) go to ``out/records/bucket=``; the JSON lines
    (``out/lines/bucket=``), the audit and warning log lines (``out/logs/bucket=``) and the alert side output
    (``out/alerts/bucket=``) are derived from the committed records, so each value is parsed once.
    """
    out = _out(spark, "activity-job", out)
    stream = landed_stream(spark, folder, "activity_stream", start=start, checkpoint=out + "/_checkpoints/records")
    runner.run_until_done(start_activity_job(spark, stream, out, now, runner.AVAILABLE_NOW))
    runner.run_until_done(*start_activity_outputs(spark, out, runner.AVAILABLE_NOW))
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(out + "/records").drop("audit", "alert")


def start_topic_archive(messages: DataFrame, out: str, topic: str, now: Column | None = None, echo: bool = True,
                        trigger: dict | None = None, max_bytes: int = K.MAX_FILE_BYTES) -> list[StreamingQuery]:
    """Start archiving one topic of a broker stream (:func:`vigilog.sources.streams.read_kafka` or landed messages).

    Text files go to ``out/lines/bucket=``, typed records to ``out/records/bucket=``; values that are NULL are
    skipped. With ``echo``, executors also print each line.
    """
    now = F.current_timestamp() if now is None else now
    rows = SRC.topic_values(messages, topic).where(F.col("value").isNotNull())
    rows = K.with_hourly_bucket(rows.withColumnRenamed("value", "line"), now)
    per_file = K.records_per_file(max_bytes)
    queries = [
        runner.start_file_sink(rows.select("line", "bucket"), out + "/lines", out + "/_checkpoints/lines", fmt="text",
                               partition_by=["bucket"], trigger=trigger, max_records_per_file=per_file),
        runner.start_file_sink(rows, out + "/records", out + "/_checkpoints/records", partition_by=["bucket"],
                               trigger=trigger, max_records_per_file=per_file),
    ]
    if echo:
        queries.append(runner.start_console_sink(rows, out + "/_checkpoints/console", "line", trigger))
    return queries


def topic_archive_job(spark: SparkSession, folder: str, topic: str = "olb.activity.logs", now: Column | None = None,
                      out: str | None = None, echo: bool = True) -> DataFrame:
    """Archive one topic's messages untouched into hourly bucket folders of text files, echoing them.

    Reads the landed broker messages as a stream from the earliest offset; see :func:`start_topic_archive`.
    """
    out = _out(spark, "topic-archive", out)
    messages = landed_stream(spark, folder, "broker_messages", time_column="timestamp")
    runner.run_until_done(*start_topic_archive(messages, out, topic, now, echo, runner.AVAILABLE_NOW))
    schema = "topic STRING, partition INT, offset BIGINT, line STRING, bucket STRING"
    return spark.read.schema(schema).parquet(out + "/records")


def start_topic_tap(messages: DataFrame, out: str, topic: str, prefix: str = "Processed: ", label: str | None = None,
                    echo: bool = True, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start tapping one topic of a broker stream: executors print each prefixed value, ``out/records`` keeps it."""
    rows = SRC.topic_values(messages, topic).where(F.col("value").isNotNull())
    rows = rows.select("topic", "partition", "offset", F.concat(F.lit(prefix), F.col("value")).alias("line"))
    rows = rows.withColumn("console", K.console_text(F.col("line"), label))
    queries = [runner.start_file_sink(rows, out + "/records", out + "/_checkpoints/records", trigger=trigger)]
    if echo:
        queries.append(runner.start_console_sink(rows, out + "/_checkpoints/console", trigger=trigger))
    return queries


def topic_tap_job(spark: SparkSession, folder: str, topic: str = "olb.activity.logs", prefix: str = "Processed: ",
                  label: str | None = None, out: str | None = None, echo: bool = True) -> DataFrame:
    """Tap a topic: prefix each message value and print it (``label> `` first when a label is given)."""
    out = _out(spark, "topic-tap", out)
    messages = landed_stream(spark, folder, "broker_messages", time_column="timestamp")
    runner.run_until_done(*start_topic_tap(messages, out, topic, prefix, label, echo, runner.AVAILABLE_NOW))
    return spark.read.schema("topic STRING, partition INT, offset BIGINT, line STRING, console STRING").parquet(
        out + "/records")


def topic_value_read(spark: SparkSession, folder: str, topic: str = "olb.activity.logs", out: str | None = None) -> DataFrame:
    """Read one topic's messages as a stream from the earliest offset, values decoded as UTF-8."""
    out = _out(spark, "topic-read", out)
    messages = landed_stream(spark, folder, "broker_messages", time_column="timestamp")
    rows = SRC.topic_values(messages, topic)
    runner.run_until_done(runner.start_file_sink(rows, out + "/data", out + "/_checkpoints/data",
                                                 trigger=runner.AVAILABLE_NOW))
    return spark.read.schema("topic STRING, partition INT, offset BIGINT, value STRING").parquet(out + "/data")


# Reference SQL (DuckDB): reading the landed stream from the earliest record gives the table itself, and
# removing replays leaves one row per (shard_id, seq_no), replays being identical rows.
RAW_STREAM_READ_SQL = "SELECT seq_no, shard_id, partition_key, arrival_ts, value FROM auth_stream"
START_POSITION_READ_SQL = "SELECT seq_no, shard_id, arrival_ts FROM auth_stream"
REPLAY_DEDUP_SQL = "SELECT DISTINCT seq_no, shard_id, partition_key, arrival_ts, value FROM auth_stream"
