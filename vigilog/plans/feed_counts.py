"""Counting feed messages per minute of their event time, with late messages set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog import session
from vigilog.plans.stream_jobs import landed_stream
from vigilog.sources import feed
from vigilog.sources import streams as SRC
from vigilog.streaming import lateness, runner
from vigilog.streaming import watermark as W

MARKED = "seq_no BIGINT, message STRING, event_time TIMESTAMP"
MINUTE = 60_000_000


def with_minute(marked: DataFrame) -> DataFrame:
    """Add ``minute`` (of the event time) and ``closed``: whether the watermark had passed its end when the row arrived."""
    minute = F.date_trunc("minute", "event_time")
    ended = F.unix_micros("watermark_before") >= F.unix_micros(minute) + MINUTE
    return marked.withColumns({"minute": minute, "closed": F.coalesce(ended, F.lit(False))})


def minute_counts(marked: DataFrame, delay_seconds: float = W.DEFAULT_DELAY_SECONDS) -> DataFrame:
    """``minute, messages, late, closed_by`` of rows from :func:`vigilog.streaming.lateness.read_marks`.

    ``closed_by`` is the ``seq_no`` of the first row that moves the watermark to the minute's end or beyond. Rows without an
    event time form one group that never closes.
    """
    counts = with_minute(marked).groupBy("minute").agg(
        F.count_if(~F.col("closed")).alias("messages"), F.count_if("closed").alias("late"))
    # Minutes and the first row that reaches each are few, so they are put in order in one place.
    at = F.floor(F.unix_micros("minute") / MINUTE)
    reached = F.floor((F.unix_micros("event_time") - int(delay_seconds * 1_000_000)) / MINUTE)
    first = marked.where("event_time IS NOT NULL").groupBy(reached.alias("at")).agg(F.min("seq_no").alias("first"))
    later = Window.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    timed = counts.where("minute IS NOT NULL").withColumn("at", at).unionByName(first, allowMissingColumns=True)
    closed = timed.withColumn("closed_by", F.min("first").over(later)).where("minute IS NOT NULL")
    untimed = counts.where("minute IS NULL").withColumn("closed_by", F.lit(None).cast("bigint"))
    return closed.select("minute", "messages", "late", "closed_by").unionByName(untimed)


def feed_minute_counts_job(spark: SparkSession, folder: str, delay_seconds: float = W.DEFAULT_DELAY_SECONDS,
                           out: str | None = None) -> DataFrame:
    """Count feed messages per event minute, closing each minute at the watermark (see also :func:`late_messages`)."""
    out = out or session.run_dir(spark, "feed-minutes")
    rows = feed.stream_table(landed_stream(spark, folder, "feed_messages", SRC.EARLIEST), keep=["seq_no"])

    def late(marked: DataFrame) -> DataFrame:
        return with_minute(marked).where("closed").select("seq_no", "message", "event_time", "minute")

    runner.run_until_done(lateness.start_marks(rows, out, delay_seconds, runner.AVAILABLE_NOW, aside={"late": late}))
    return minute_counts(lateness.read_marks(spark, out, MARKED), delay_seconds)


def late_messages(spark: SparkSession, out: str) -> DataFrame:
    """The messages that arrived after their minute had closed."""
    return lateness.read_batches(spark, out, "late", MARKED + ", minute TIMESTAMP")
