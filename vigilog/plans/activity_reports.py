"""Activity reports over the landed activity log table (``activity_stream``), each a function of
(session, tables folder): kept values, failure envelopes, flags, date fallback, log lines and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog import session
from vigilog.functions import json as J
from vigilog.functions import text as T
from vigilog.operators import activity as A
from vigilog.operators import records as R
from vigilog.sources.tables import read_table

ACTIVITY_TABLE = "activity_stream"
ID_COLS = ["seq_no", "shard_id"]


def _activity(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    session.configure(spark)
    return read_table(spark, folder, ACTIVITY_TABLE).select(*[*ID_COLS, "value", *(extra or [])])


def activity_valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Activity log rows whose value is non-blank and strictly one JSON value; value unchanged."""
    return R.valid_json(_activity(spark, folder)).select(*ID_COLS, "value")


def activity_error_envelopes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The failure envelope of every kept activity value the enrichment cannot handle."""
    now = F.current_timestamp() if now is None else now
    failing = R.filter_parsed(A.kept(_activity(spark, folder)), F.col("_fails"))
    return failing.select(
        *ID_COLS,
        F.lit("record could not be enriched: unsupported value types").alias("processing_error"),
        F.substring("value", 1, A.RAW_RECORD_WIDTH).alias("raw_record"),
        T.utc_isoformat_z(now).alias("processing_timestamp"),
        F.lit(A.FAILED_STATUS_TEXT).alias("status"),
    )


def activity_auth_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Status and the failed, successful and suspicious flags of every enriched activity object."""
    return A.enriched(_activity(spark, folder)).select(
        *ID_COLS, "status", "is_failed_auth", "is_successful", "is_suspicious")


def activity_event_date_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Each enriched object's event date: its own, else cut from its first timestamp field, else 'unknown'."""
    return A.enriched(_activity(spark, folder)).select(*ID_COLS, "event_date", "event_date_added")


def activity_task_metadata(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """Processing time and worker index stamped on each enriched object."""
    now = F.current_timestamp() if now is None else now
    return A.enriched(_activity(spark, folder)).select(
        *ID_COLS, T.utc_isoformat_z(now).alias("processing_timestamp"),
        F.spark_partition_id().alias("flink_subtask_id"))


def _audit() -> Column:
    return A.audit_line(F.col("status"), F.col("is_failed_auth"), F.col("is_suspicious"))


def activity_audit_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One PROCESSED audit line per enriched activity object."""
    e = A.with_printed_fields(A.enriched(_activity(spark, folder)))
    return e.select(*ID_COLS, _audit().alias("line"))


def activity_suspicious_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """A warning line (prefix plus audit line) for each suspicious activity object."""
    e = A.with_printed_fields(R.filter_parsed(A.enriched(_activity(spark, folder)), F.col("is_suspicious")))
    return e.select(*ID_COLS, F.concat(F.lit(A.WARNING_PREFIX), _audit()).alias("line"))


def activity_suspicious_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert side output: one alert line per suspicious activity object."""
    e = A.with_printed_fields(R.filter_parsed(A.enriched(_activity(spark, folder)), F.col("is_suspicious")))
    return e.select(*ID_COLS, A.alert_line().alias("alert"))


def activity_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row counting kept, failed-to-enrich, failed, successful, suspicious, date-filled and dropped rows.

    One global aggregation over the whole table: rows are flagged, not filtered, so the counts come from a
    single scan with partial aggregation in every task.
    """
    raw = _activity(spark, folder)
    visible = T.has_visible_char_unicode(F.col("value"))
    parsed = R.with_strict_parse(raw)
    parsed = parsed.withColumn(R.PARSED, F.when(visible, F.col(R.PARSED)))
    a = A.analyse(parsed)
    keep = F.col(R.PARSED).isNotNull()
    ok = keep & ~F.col("_fails")

    def n(cond):
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    return a.agg(
        n(keep).alias("records"),
        n(keep & F.col("_fails")).alias("envelopes"),
        n(ok & F.col("is_failed_auth")).alias("failed"),
        n(ok & F.col("is_successful")).alias("successful"),
        n(ok & F.col("is_suspicious")).alias("suspicious"),
        n(ok & F.col("event_date_added")).alias("dates_filled"),
        n(~keep).alias("dropped"),
    )


def account_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: records, failed, successful and suspicious counts, distinct addresses, first and last arrival."""
    e = A.enriched(_activity(spark, folder, ["arrival_ts"]))

    def string_field(key: str):
        v = J.field(F.col(R.PARSED), key)
        return F.when(J.kind(v) == "string", F.try_variant_get(v, "$", "string"))

    def n(c: str):
        return F.count_if(F.col(c)).cast("bigint")

    return e.groupBy(string_field("account_number").alias("account")).agg(
        F.count(F.lit(1)).alias("records"),
        n("is_failed_auth").alias("failed"),
        n("is_successful").alias("successful"),
        n("is_suspicious").alias("suspicious"),
        F.count_distinct(string_field("client_ip")).alias("distinct_ips"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )
