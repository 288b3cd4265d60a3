"""Producer-side jobs over typed login attempts (``login_attempts``) and delivery receipts
(``delivery_receipts``): record shaping, message keys, publishing and delivery summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog import session
from vigilog.operators import builders as B
from vigilog.operators import summaries as S
from vigilog.sinks import publish as P
from vigilog.sources.tables import read_table


def _attempts(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, folder, "login_attempts")


def log_line_format(spark: SparkSession, folder: str, label: str = B.DEFAULT_LABEL) -> DataFrame:
    """The raw auth log line and the three timestamp texts of each login attempt."""
    shaped = B.log_line_format(_attempts(spark, folder), label)
    return shaped.select("attempt_id", "display_ts", "iso_ts", "event_date", "message")


def error_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempt's error code with its description from the code table."""
    codes = read_table(spark, folder, "error_codes")
    described = B.attach_descriptions(_attempts(spark, folder).select("attempt_id", "error_msg_id"), codes)
    return described.select("attempt_id", "error_msg_id", "description")


def weighted_status_assign(spark: SparkSession, folder: str, weights=B.STATUS_WEIGHTS) -> DataFrame:
    """A status per attempt by cumulative weights over the draw ``attempt_id`` mod the weight total."""
    draw, category = B.weighted_status(F.col("attempt_id"), weights)
    return _attempts(spark, folder).select("attempt_id", draw.alias("draw"), category.alias("category"))


def partition_key_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each attempt's auth-log and activity-log message keys."""
    return _attempts(spark, folder).select(
        "attempt_id",
        B.auth_partition_key(F.col("attempt_id")).alias("auth_key"),
        B.activity_partition_key(F.col("account_number")).alias("activity_key"),
    )


def auth_log_records(spark: SparkSession, folder: str, now: Column | None = None,
                     source: str = B.DEFAULT_SOURCE, subscription_filter: str = B.DEFAULT_FILTER) -> DataFrame:
    """The nested auth log JSON record and message key of each login attempt."""
    codes = read_table(spark, folder, "error_codes")
    return B.auth_log_records(_attempts(spark, folder), codes, now, source, subscription_filter)


def activity_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """The flat activity log JSON record and message key of each login attempt."""
    return B.activity_log_records(_attempts(spark, folder))


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Attempted, sent and failed publishes per target stream, from the delivery receipts."""
    session.configure(spark)
    return S.delivery_summary(read_table(spark, folder, "delivery_receipts"))


def publish(records: DataFrame, make_sender, stream_name: str, folder: str, batch_size: int = 25) -> DataFrame:
    """Publish ``records`` (``attempt_id``, ``partition_key``, ``record``) once; return the delivery receipts.

    The receipts are written to ``folder/receipts``. Without a sender, the messages go to ``folder/messages``.
    """
    numbered = records.withColumnRenamed("attempt_id", "record_no")
    if make_sender is None:
        statuses = P.publish_to_folder(numbered, folder + "/messages", batch_size)
    else:
        statuses = P.keyed_publish(numbered, make_sender, batch_size)
    return P.publish_and_record(statuses, stream_name, folder + "/receipts")


def auth_log_publish_job(spark: SparkSession, folder: str, make_sender=None, stream_name: str = "auth-log-stream",
                         batch_size: int = 25, now: Column | None = None, out: str | None = None) -> DataFrame:
    """Build auth log records, publish them in batches with their keys, record delivery statuses.

    Records are sent exactly once per call; the call returns the published messages (rebuilding them does
    not send again). Receipts, and without a sender the messages too, are written below ``out`` (a new folder
    in the shared one by default); :func:`vigilog.operators.summaries.delivery_summary` sums the receipts up.
    """
    # One send time for the whole run, so the returned messages are the ones that were sent.
    now = F.lit(dt.datetime.now(dt.timezone.utc)) if now is None else now
    records = auth_log_records(spark, folder, now)
    publish(records, make_sender, stream_name, out or session.run_dir(spark, "auth-publish"), batch_size)
    return records


def activity_log_publish_job(spark: SparkSession, folder: str, make_sender=None, stream_name: str = "activity-log-stream",
                             batch_size: int = 1, out: str | None = None) -> DataFrame:
    """Build activity log records keyed by account, publish them and record delivery statuses."""
    records = activity_log_records(spark, folder)
    publish(records, make_sender, stream_name, out or session.run_dir(spark, "activity-publish"), batch_size)
    return records


def keyed_publish(spark: SparkSession, folder: str, make_sender=None, batch_size: int = 25, out: str | None = None) -> DataFrame:
    """Publish the activity records of the login attempts as keyed messages; one delivery receipt per record."""
    records = activity_log_records(spark, folder)
    return publish(records, make_sender, "activity-log-stream", out or session.run_dir(spark, "keyed-publish"), batch_size)


# Reference SQL (DuckDB) for the reports whose result SQL states exactly.
PARTITION_KEY_ASSIGN_SQL = """
SELECT attempt_id, CAST(((attempt_id % 100) + 100) % 100 AS VARCHAR) AS auth_key,
       coalesce(account_number, 'default-partition') AS activity_key
FROM login_attempts
"""

WEIGHTED_STATUS_ASSIGN_SQL = """
SELECT attempt_id, CAST(((attempt_id % 100) + 100) % 100 AS INTEGER) AS draw,
       CASE WHEN ((attempt_id % 100) + 100) % 100 < 55 THEN 'SUCCESS'
            WHEN ((attempt_id % 100) + 100) % 100 < 80 THEN 'FAILED'
            WHEN ((attempt_id % 100) + 100) % 100 < 88 THEN 'TIMEOUT'
            WHEN ((attempt_id % 100) + 100) % 100 < 95 THEN 'LOCKED'
            ELSE 'UNKNOWN' END AS category
FROM login_attempts
"""

ERROR_CODE_LOOKUP_SQL = """
SELECT a.attempt_id, a.error_msg_id, c.description
FROM login_attempts a
LEFT JOIN error_codes c ON a.error_msg_id = c.code AND a.error_msg_id <> 0
"""
