"""Risk reports over the landed auth log table (``auth_stream``), each a function of (session, tables folder).

These are the batch views of the risk enrichment: which values are blank, objects or malformed, how each
object's fields read, which rules fire, and the per-level, per-rule, per-day and per-user summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog import session
from vigilog.functions import json as J
from vigilog.functions import text as T
from vigilog.operators import records as R
from vigilog.operators import risk
from vigilog.operators import summaries as S
from vigilog.sources.tables import read_table

AUTH_TABLE = "auth_stream"
ID_COLS = ["seq_no", "shard_id"]


def _auth(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, folder, AUTH_TABLE)


def _fields(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    session.configure(spark)
    base = read_table(spark, folder, AUTH_TABLE).select(*[*ID_COLS, "value", *(extra or [])])
    return risk.extract_auth_fields(R.auth_objects(base))


def _scored(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return risk.score(_fields(spark, folder, extra))


def drop_blank_records(spark: SparkSession, folder: str) -> DataFrame:
    """Auth log rows whose value has a non-white-space character; columns unchanged."""
    return R.drop_blank(_auth(spark, folder).select(*ID_COLS, "value"))


def classify_json_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-blank auth log value as ``object``, ``non_object`` or ``malformed``."""
    session.configure(spark)
    return R.classify_json(read_table(spark, folder, AUTH_TABLE).select(*[*ID_COLS, "value"])).select(*ID_COLS, "kind")


def extract_auth_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The rule fields of each auth log object, read leniently into typed columns."""
    return _fields(spark, folder).select(
        *ID_COLS, "auth_status", "country", "ip_address", "event_type", "failed_attempts", "error_msg_id", "amount")


def normalize_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's normalised status (upper case, UNKNOWN when missing) and whether the key held a value."""
    return _fields(spark, folder).select(
        *ID_COLS, "auth_status", risk.status_was_present(F.col(R.PARSED)).alias("was_present"))


def failed_auth_flag(spark: SparkSession, folder: str) -> DataFrame:
    """``isFailedAuth`` of each object by status, attempt count or authentication error code."""
    return _scored(spark, folder).select(*ID_COLS, "isFailedAuth")


def internal_ip_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each object's address text starts with a private-range prefix."""
    return _fields(spark, folder).select(
        *ID_COLS, "ip_address", risk.is_internal_ip(F.col("ip_address")).alias("is_internal"))


def _rule(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rules = [r for r in risk.default_rules() if r.name == name]
    return risk.rule_hits(_fields(spark, folder), rules).select(*ID_COLS, "points", "reason")


def rule_high_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Objects with an amount of at least 10000: 30 points, reason with the amount."""
    return _rule(spark, folder, "HIGH_TRANSACTION_AMOUNT")


def rule_restricted_country(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose upper-cased country is a non-empty substring of the restricted list: 40 points."""
    return _rule(spark, folder, "RESTRICTED_COUNTRY")


def rule_repeated_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Objects reporting three or more failed attempts: 5 points per attempt up to ten."""
    return _rule(spark, folder, "REPEATED_FAILED_AUTH")


def rule_internal_ip_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction objects from an internal address prefix: 10 points."""
    return _rule(spark, folder, "INTERNAL_IP_ON_TXN")


def rule_failed_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Failed transactions (event type containing TXN, status FAILED): 20 points."""
    return _rule(spark, folder, "FAILED_TRANSACTION")


def rule_txn_error_code(spark: SparkSession, folder: str) -> DataFrame:
    """Objects with an error code of 1200 or more: 15 points."""
    return _rule(spark, folder, "TRANSACTION_ERROR_CODE")


def rule_account_locked(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose normalised status is LOCKED: 25 points."""
    return _rule(spark, folder, "ACCOUNT_LOCKED")


def risk_scored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every auth log object scored by the seven ordered rules."""
    return _scored(spark, folder).select(
        *ID_COLS, "auth_status", "isFailedAuth", "isSuspicious", "suspiciousReasons", "riskScore", "riskLevel")


def risk_error_envelopes(spark: SparkSession, folder: str, now=None) -> DataFrame:
    """The error envelope of every non-blank auth log value that is not a JSON object."""
    session.configure(spark)
    now = F.current_timestamp() if now is None else now
    parsed = R.with_lenient_parse(R.drop_blank(read_table(spark, folder, AUTH_TABLE).select(*[*ID_COLS, "value"])))
    bad = R.filter_parsed(parsed, ~J.is_object(F.col("value"), F.col(R.PARSED)))
    return bad.select(
        *ID_COLS,
        F.lit(True).alias("processingError"),
        F.when(F.col(R.PARSED).isNotNull(), F.lit("not a JSON object"))
        .otherwise(F.lit("malformed JSON: parse failed")).alias("errorMessage"),
        F.col("value").alias("rawPayload"),
        T.utc_seconds_text(now).alias("processingTimestamp"),
    )


def risk_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Objects per risk level, with score total and failed-authentication count."""
    return S.risk_level_counts(_scored(spark, folder))


def risk_rule_fire_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each of the seven rules fires over all objects, with the points it awards."""
    return S.rule_fire_counts(_fields(spark, folder))


def daily_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scored objects per event day and risk level, for dashboards."""
    return S.daily_risk_summary(_scored(spark, folder))


def user_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scored auth activity per user id."""
    return S.user_risk_summary(_scored(spark, folder, ["arrival_ts"]))


def failed_flag_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Objects whose producer flag ``is_failed_auth`` (a JSON boolean) disagrees with ``isFailedAuth``."""
    scored = _scored(spark, folder)
    flag = J.field(F.col(R.PARSED), "is_failed_auth")
    producer = F.when(J.kind(flag) == "boolean", F.try_variant_get(flag, "$", "boolean"))
    out = scored.select(*ID_COLS, "auth_status", producer.alias("producer_flag"), "isFailedAuth")
    return R.filter_parsed(out, F.col("producer_flag").isNotNull() & (F.col("producer_flag") != F.col("isFailedAuth")))


def merge_json_fields(spark: SparkSession, folder: str, now=None, host: str = "spark") -> DataFrame:
    """Each object re-serialised with the enrichment keys set, and how many of them it lacked."""
    base = read_table(spark, folder, AUTH_TABLE).select(*[*ID_COLS, "value"])
    enriched = risk.enrich_parsed(R.auth_objects(base), now=now, host=host)
    lacked = R.missing_keys(F.col(R.PARSED), list(risk.ENRICHMENT_KEYS))
    return enriched.select(*ID_COLS, "line", lacked.alias("added_keys"))


def address_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Scored auth activity per source address text, with the internal-prefix flag."""
    return S.address_risk_summary(_scored(spark, folder))


def arrival_lag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour, how late auth log objects reach the stream compared with their event time."""
    base = read_table(spark, folder, AUTH_TABLE).select(*[*ID_COLS, "value", "arrival_ts"])
    return S.arrival_lag_summary(R.auth_objects(base))


def stream_intake_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard and arrival hour: auth records received, blank, malformed, objects, other JSON, replays."""
    session.configure(spark)
    base = read_table(spark, folder, AUTH_TABLE).select(*["seq_no", "shard_id", "arrival_ts", "value"])
    visible = T.has_visible_char(F.col("value"))
    parsed = base.withColumn(R.PARSED, F.when(visible, J.parse_lenient(F.col("value"))))
    return S.intake_summary(parsed)


# Reference SQL (DuckDB): non-blank values, with the white-space class of vigilog.functions.text.
DROP_BLANK_RECORDS_SQL = """
SELECT seq_no, shard_id, value FROM auth_stream
WHERE value IS NOT NULL AND regexp_matches(value,
  '[^ \\t\\n\\x0b\\x0c\\r\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]')
"""
