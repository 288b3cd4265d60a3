"""Jobs over the JSON feed behind the typed stream table (``feed_messages``): the table itself, the
continuous ``SELECT *``, the relay to an output stream, and event-time lateness reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vigilog import session
from vigilog.functions import text as T
from vigilog.sources import feed
from vigilog.sources import streams as SRC
from vigilog.sources.tables import read_table, table_path, table_schema
from vigilog.streaming import runner
from vigilog.streaming import watermark as W

FEED_TABLE = "feed_messages"
TABLE_SCHEMA = "seq_no BIGINT, message STRING, event_time TIMESTAMP"
WATERMARK_DELAY = "5 seconds"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, folder, FEED_TABLE)


def _feed_stream(spark: SparkSession, folder: str, start=SRC.EARLIEST, checkpoint: str | None = None) -> DataFrame:
    session.configure(spark)
    return SRC.read_file_stream(spark, table_path(folder, FEED_TABLE) + "*", table_schema(spark, folder, FEED_TABLE),
                                start=start, checkpoint=checkpoint)


def json_stream_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table ``(message, event_time)`` of the feed, keyed by ``seq_no``; bad rows set aside."""
    return feed.register_stream_table(spark, _feed(spark, folder), keep=["seq_no"])


def stream_table_select_all(spark: SparkSession, folder: str, start=SRC.STREAM_TABLE_START, out: str | None = None) -> DataFrame:
    """The continuous ``SELECT * FROM input_table`` over the feed stream, in append mode; late rows kept."""
    out = out or session.run_dir(spark, "select-all")
    stream = _feed_stream(spark, folder, start, out + "/_checkpoints/data")
    feed.register_stream_table(spark, stream, keep=["seq_no"])
    query = spark.sql(f"SELECT * FROM {feed.TABLE_NAME}")
    runner.run_until_done(runner.start_file_sink(query, out + "/data", out + "/_checkpoints/data",
                                                 trigger=runner.AVAILABLE_NOW))
    return spark.read.schema(TABLE_SCHEMA).parquet(out + "/data")


def relay_line(message: Column, processed_time: Column) -> Column:
    """The output stream record ``{"message": ..., "processed_time": "yyyy-MM-dd HH:mm:ss[.fff]"}``."""
    return F.to_json(F.struct(message.alias("message"), T.utc_millis_text(processed_time).alias("processed_time")),
                     {"ignoreNullFields": "false"})


def start_feed_relay(stream: DataFrame, out: str, now: Column | None = None,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Start relaying a stream of JSON lines (``seq_no, value``) to JSON records under a 5-second watermark.

    The watermark is declared on ``event_time``; no operator consumes it, so late rows and rows without an
    event time are relayed too. Rows that fail to parse go to ``out/rejected`` unchanged.
    """
    now = F.current_timestamp() if now is None else now
    table = feed.stream_table(stream, keep=["seq_no"]).withWatermark("event_time", WATERMARK_DELAY)
    processed = F.date_trunc("millisecond", now)
    relayed = table.select("seq_no", "message", "event_time", processed.alias("processed_time"),
                           relay_line(F.col("message"), processed).alias("line"))
    return [
        runner.start_file_sink(relayed, out + "/relay", out + "/_checkpoints/relay", trigger=trigger),
        runner.start_file_sink(feed.rejected_rows(stream), out + "/rejected", out + "/_checkpoints/rejected",
                               trigger=trigger),
    ]


def feed_relay_job(spark: SparkSession, folder: str, now: Column | None = None, start=SRC.EARLIEST,
                   out: str | None = None) -> DataFrame:
    """Relay the landed feed to an output stream of JSON records; see :func:`start_feed_relay`."""
    out = out or session.run_dir(spark, "feed-relay")
    stream = _feed_stream(spark, folder, start, out + "/_checkpoints/relay")
    runner.run_until_done(*start_feed_relay(stream, out, now, runner.AVAILABLE_NOW))
    return spark.read.schema("seq_no BIGINT, message STRING, processed_time TIMESTAMP, line STRING").parquet(
        out + "/relay")


def _marked(spark: SparkSession, folder: str, delay_seconds: float) -> DataFrame:
    # Marks take several passes over the rows, so these are parsed once and stored.
    parsed = session.run_dir(spark, "feed-rows")
    feed.stream_table(_feed(spark, folder), keep=["seq_no", "arrival_ts"]).drop("message").write.parquet(parsed)
    table = spark.read.parquet(parsed)
    return W.with_watermark_before(table, "seq_no", "event_time", delay_seconds)


def event_time_watermark(spark: SparkSession, folder: str, delay_seconds: float = W.DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Each stream-table row with the watermark it met on arrival and whether it was late; none dropped."""
    return _marked(spark, folder, delay_seconds).select("seq_no", "event_time", "watermark_before", "is_late")


def feed_late_rows(spark: SparkSession, folder: str, delay_seconds: float = W.DEFAULT_DELAY_SECONDS) -> DataFrame:
    """Per arrival hour: how many feed rows arrived behind the watermark, and by how much at most."""
    return W.late_rows_by_hour(_marked(spark, folder, delay_seconds))
