"""Record builders: shape typed login attempts into the auth and activity log records producers publish.

Everything is deterministic: values the producers draw at random (slot names, request ids, tokens, record
ids) are derived here from hashes of the attempt id, so a rebuild gives the same records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Auth statuses and their weights for the producers' weighted draw, in draw order.
STATUS_WEIGHTS = (("SUCCESS", 55), ("FAILED", 25), ("TIMEOUT", 8), ("LOCKED", 7), ("UNKNOWN", 5))

# Statuses a producer marks with is_failed_auth.
PRODUCER_FAILED_STATUSES = ("FAILED", "LOCKED", "TIMEOUT")

DEFAULT_LABEL = "AUTH"
DEFAULT_FILTER = "auth-log"
DEFAULT_SOURCE = "vigilog-producer"
AUTH_KEY_MODULUS = 100
DEFAULT_PARTITION_KEY = "default-partition"

DISPLAY_FORMAT = "dd-MM-yyyy HH:mm:ss.SSS"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
DATE_FORMAT = "yyyy-MM-dd"


def _hash_digits(seed: Column, salt: int, n: int) -> Column:
    """``n`` decimal digits derived from ``seed`` (deterministic)."""
    parts = []
    for i in range(0, n, 9):
        width = min(9, n - i)
        part = F.pmod(F.xxhash64(seed, F.lit(salt * 1000 + i)), F.lit(10 ** width))
        parts.append(F.lpad(part.cast("string"), width, "0"))
    return F.concat(*parts)


def _hash_hex(seed: Column, salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), seed.cast("string")), 256)


def slot_name(attempt_id: Column) -> Column:
    """A session slot label ``<12 hex>-SLOT<1..8>``."""
    return F.concat(F.substring(_hash_hex(attempt_id, "slot"), 1, 12), F.lit("-SLOT"),
                    (F.pmod(F.xxhash64(attempt_id, F.lit(7)), F.lit(8)) + 1).cast("string"))


def rolb_id(attempt_id: Column) -> Column:
    """A request id ``ROLB-<14 digits>-<7 digits>``."""
    return F.concat(F.lit("ROLB-"), _hash_digits(attempt_id, 1, 14), F.lit("-"), _hash_digits(attempt_id, 2, 7))


def token(attempt_id: Column) -> Column:
    """A UUID-shaped token."""
    h = _hash_hex(attempt_id, "token")
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _java(c: Column) -> Column:
    """A value as Java's string formatting prints it: NULL as ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def log_line_format(df: DataFrame, label: str = DEFAULT_LABEL) -> DataFrame:
    """Add ``display_ts``, ``iso_ts``, ``event_date`` and the raw auth log line ``message`` of each attempt."""
    c = F.col
    ts = c("attempt_ts")
    display = F.date_format(ts, DISPLAY_FORMAT)
    sessions = F.coalesce(F.array_join(c("session_ids"), ";", "null"), F.lit("null"))
    message = F.concat(
        _java(display), F.lit(" "), slot_name(c("attempt_id")), F.lit("  "), _java(c("event_type")),
        F.lit("\\t"), _java(c("jvm_id")), F.lit("\t N/A\t"), _java(c("user_id")),
        F.lit(" ["), F.lit(label), F.lit("] ["), _java(F.lower(c("auth_status"))),
        F.lit("] ["), _java(c("ip_address")), F.lit("] ["), rolb_id(c("attempt_id")),
        F.lit("] ["), token(c("attempt_id")), F.lit("] "),
        _java(c("country")), F.lit(";"), _java(c("auth_status")), F.lit(";"), _java(c("user_id")), F.lit(";"),
        sessions, F.lit(";"), _java(c("ip_address")), F.lit(";"), _java(c("app_url")),
    )
    return df.withColumns({
        "display_ts": display,
        "iso_ts": F.date_format(ts, ISO_FORMAT),
        "event_date": F.date_format(ts, DATE_FORMAT),
        "message": message,
    })


def weighted_status(key: Column, weights=STATUS_WEIGHTS) -> tuple[Column, Column]:
    """``(draw, category)``: ``draw`` is ``key`` modulo the weight total (non-negative) and ``category`` the
    first option whose running weight sum exceeds it."""
    total = sum(w for _, w in weights)
    draw = F.pmod(key, F.lit(total)).cast("int")
    category = None
    running = 0
    for option, weight in weights:
        running += weight
        cond = draw < running
        category = F.when(cond, F.lit(option)) if category is None else category.when(cond, F.lit(option))
    return draw, category.otherwise(F.lit(weights[-1][0]))


def auth_partition_key(record_no: Column) -> Column:
    """Auth log message key: record number modulo 100 as decimal text."""
    return F.pmod(record_no, F.lit(AUTH_KEY_MODULUS)).cast("string")


def activity_partition_key(account_number: Column) -> Column:
    """Activity log message key: the account number as stored, ``default-partition`` when missing."""
    return F.coalesce(account_number, F.lit(DEFAULT_PARTITION_KEY))


def attach_descriptions(attempts: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``description`` of each attempt's ``error_msg_id`` from a code table (``code``, ``description``).

    The code table is reduced to one row per code. Codes 0 and NULL get no description.
    """
    lookup = codes.select("code", "description").dropDuplicates(["code"])
    usable = F.col("error_msg_id").isNotNull() & (F.col("error_msg_id") != 0)
    return attempts.join(lookup, usable & (F.col("error_msg_id") == F.col("code")), "left").drop("code")


def auth_log_record(
    now: Column,
    source: str = DEFAULT_SOURCE,
    subscription_filter: str = DEFAULT_FILTER,
    label: str = DEFAULT_LABEL,
) -> Column:
    """JSON text of the nested auth log record of an attempt row (after :func:`log_line_format` and
    :func:`attach_descriptions`). Nulls are written as JSON null; ``amount`` appears only when set."""
    c = F.col
    fields = [
        c("message").alias("message"),
        c("iso_ts").alias("@timestamp"),
        F.lit("DATA_MESSAGE").alias("messageType"),
        F.array(F.lit(subscription_filter)).alias("subscriptionFilters"),
        _hash_digits(c("attempt_id"), 3, 39).alias("id"),
        F.struct(c("hostname").alias("hostname")).alias("logstash"),
        c("jvm_id").alias("jvmId"),
        c("display_ts").alias("Timestamp"),
        F.lit("app").alias("ifetype"),
        c("display_ts").alias("time_interval"),
        c("event_date").alias("event_date"),
        c("error_msg_id").alias("ErrorMsgId"),
        c("description").alias("error_detail"),
        c("event_type").alias("event_type"),
        c("auth_status").alias("auth_status"),
        c("user_id").alias("user_id"),
        c("ip_address").alias("ip_address"),
        c("country").alias("country"),
        c("app_url").alias("app_url"),
        rolb_id(c("attempt_id")).alias("rolb_id"),
        token(c("attempt_id")).alias("ibf_token"),
        c("session_ids").alias("session_ids"),
        F.coalesce(c("auth_status").isin(*PRODUCER_FAILED_STATUSES), F.lit(False)).alias("is_failed_auth"),
        c("failed_attempts").alias("failed_attempts"),
        F.struct(F.date_format(now, ISO_FORMAT).alias("sent_at"), c("attempt_id").alias("record_no"),
                 F.lit(source).alias("source")).alias("producer_meta"),
    ]
    keep_nulls = {"ignoreNullFields": "false"}
    with_amount = F.to_json(F.struct(*fields, c("amount").alias("amount")), keep_nulls)
    return F.when(c("amount").isNull(), F.to_json(F.struct(*fields), keep_nulls)).otherwise(with_amount)


# Values for the activity record fields that the consumers never read.
ACTIVITY_TYPES = ("sign_in", "page_view", "payment", "sign_out")
ACTIVITY_FILTER = "activity-log"


def activity_log_record(label: str = DEFAULT_LABEL) -> Column:
    """JSON text of the flat activity log record of an attempt row (after :func:`log_line_format`)."""
    c = F.col
    aid = c("attempt_id")
    activity_type = F.element_at(F.array(*[F.lit(t) for t in ACTIVITY_TYPES]),
                                 (F.pmod(F.xxhash64(aid, F.lit(11)), F.lit(len(ACTIVITY_TYPES))) + 1).cast("int"))
    session_id = slot_name(aid)
    correlation = token(aid)
    message = F.format_string("%s by account %s from %s on %s: %s", activity_type, _java(c("account_number")),
                              _java(c("ip_address")), _java(c("app_url")), _java(c("auth_status")))
    error_code = F.coalesce(F.col("error_msg_id"), F.lit(0)).cast("string")
    return F.to_json(F.struct(
        message.alias("message"),
        c("iso_ts").alias("@timestamp"),
        F.lit("DATA_MESSAGE").alias("messageType"),
        F.array(F.lit(ACTIVITY_FILTER)).alias("subscriptionFilters"),
        _hash_digits(aid, 4, 38).alias("id"),
        F.struct(c("hostname").alias("hostname")).alias("logstash"),
        c("jvm_id").alias("jvmId"),
        c("display_ts").alias("Timestamp"),
        F.lit("app").alias("ifetype"),
        c("account_number").alias("account_number"),
        c("ip_address").alias("client_ip"),
        c("auth_status").alias("auth_status"),
        activity_type.alias("activity_type"),
        c("app_url").alias("url_path"),
        session_id.alias("session_id"),
        correlation.alias("correlation_id"),
        c("event_date").alias("event_date"),
        error_code.alias("error_code"),
    ), {"ignoreNullFields": "false"})


def auth_log_records(attempts: DataFrame, codes: DataFrame, now: Column | None = None,
                     source: str = DEFAULT_SOURCE, subscription_filter: str = DEFAULT_FILTER) -> DataFrame:
    """``attempt_id``, ``partition_key`` and ``record`` (auth log JSON) per login attempt."""
    now = F.current_timestamp() if now is None else now
    shaped = attach_descriptions(log_line_format(attempts), codes)
    return shaped.select(
        "attempt_id",
        auth_partition_key(F.col("attempt_id")).alias("partition_key"),
        auth_log_record(now, source, subscription_filter).alias("record"),
    )


def activity_log_records(attempts: DataFrame) -> DataFrame:
    """``attempt_id``, ``partition_key`` and ``record`` (activity log JSON) per login attempt."""
    shaped = log_line_format(attempts)
    return shaped.select(
        "attempt_id",
        activity_partition_key(F.col("account_number")).alias("partition_key"),
        activity_log_record().alias("record"),
    )
