"""Aggregated reports over scored auth objects, activity objects and delivery receipts.

Every report is one ``groupBy().agg()`` (or one global ``agg``): Spark aggregates partially inside each task
before the shuffle, so a hot user, account or stream costs one partial row per task, not a skewed partition.
Distinct counts are planned by Spark as a two-level aggregation keyed on (group, value), which spreads a hot
group over many tasks as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog.functions import json as J
from vigilog.functions import text as T
from vigilog.operators import records as R
from vigilog.operators.risk import Rule, default_rules, is_internal_ip

ISO_MILLIS_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z$"


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def risk_level_counts(scored: DataFrame) -> DataFrame:
    """Per risk level that occurs: records, score total and failed-authentication count."""
    return scored.groupBy("riskLevel").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("riskScore").cast("bigint").alias("score_sum"),
        _count_if(F.col("isFailedAuth")).alias("failed_auth"),
    )


def rule_fire_counts(fields: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """How often each rule fires and the points it awards, one row per rule even when it never fires.

    One global aggregation computes all rules' counters side by side; the single result row is then turned
    into one row per rule.
    """
    rules = default_rules() if rules is None else rules
    aggs = []
    for i, rule in enumerate(rules):
        hit = F.coalesce(rule.condition(), F.lit(False))
        aggs.append(F.count_if(hit).cast("bigint").alias(f"records_{i}"))
        aggs.append(F.coalesce(F.sum(F.when(hit, rule.points())), F.lit(0)).cast("bigint").alias(f"points_{i}"))
    totals = fields.agg(*aggs)
    per_rule = F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.lit(i + 1).alias("rule_order"),
                 F.col(f"records_{i}").alias("records"), F.col(f"points_{i}").alias("points"))
        for i, rule in enumerate(rules)
    ])
    return totals.select(F.inline(per_rule))


def event_time(parsed) -> F.Column:
    """The object's ``@timestamp`` when it is text of the form yyyy-MM-ddTHH:mm:ss.SSSZ that names a real UTC time."""
    ts = J.field(parsed, "@timestamp")
    text = F.when(J.kind(ts) == "string", F.try_variant_get(ts, "$", "string"))
    well_formed = F.when(text.rlike(ISO_MILLIS_PATTERN), text)
    return F.try_to_timestamp(well_formed, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))


def event_day(parsed) -> F.Column:
    """UTC date of the object's :func:`event_time`."""
    return F.to_date(event_time(parsed))


def user_id_text(parsed) -> F.Column:
    """The object's ``user_id`` as read by the enrichment ('' when absent, null, array or object)."""
    return J.java_text(J.field(parsed, "user_id"), "")


def daily_risk_summary(scored: DataFrame) -> DataFrame:
    """Per (event day, risk level): records, suspicious records, score total and distinct non-empty users."""
    uid = user_id_text(F.col(R.PARSED))
    return scored.groupBy(event_day(F.col(R.PARSED)).alias("event_day"), "riskLevel").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("isSuspicious")).alias("suspicious"),
        F.sum("riskScore").cast("bigint").alias("score_sum"),
        F.count_distinct(F.when(uid != "", uid)).alias("users"),
    )


def user_risk_summary(scored: DataFrame) -> DataFrame:
    """Per user id text: records, failures, suspicious records, worst and total score, first and last arrival."""
    return scored.groupBy(user_id_text(F.col(R.PARSED)).alias("user_id")).agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("isFailedAuth")).alias("failed_auth"),
        _count_if(F.col("isSuspicious")).alias("suspicious"),
        F.max("riskScore").alias("max_score"),
        F.sum("riskScore").cast("bigint").alias("score_sum"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def delivery_summary(receipts: DataFrame) -> DataFrame:
    """Per target stream: attempted, sent and failed publishes, batches, wholly failed batches, records.

    Batches are first reduced to one row each (with whether any receipt was ok), so the per-stream step
    counts batches without a distinct over all receipts.
    """
    per_batch = receipts.groupBy("stream_name", "batch_no").agg(
        F.count(F.lit(1)).alias("attempted"),
        _count_if(F.col("ok")).alias("sent"),
        _count_if(~F.col("ok")).alias("failed"),
    )
    batches = per_batch.groupBy("stream_name").agg(
        F.sum("attempted").cast("bigint").alias("attempted"),
        F.sum("sent").cast("bigint").alias("sent"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.count(F.lit(1)).alias("batches"),
        _count_if(F.col("sent") == 0).alias("failed_batches"),
    )
    records = receipts.groupBy("stream_name").agg(F.count_distinct("record_no").alias("records"))
    return batches.join(records, "stream_name").select(
        "stream_name", "attempted", "sent", "failed", "batches", "failed_batches", "records")


DELIVERY_SUMMARY_SQL = """
SELECT stream_name,
       CAST(count(*) AS BIGINT) AS attempted,
       CAST(count_if(ok) AS BIGINT) AS sent,
       CAST(count_if(NOT ok) AS BIGINT) AS failed,
       CAST(count(DISTINCT batch_no) AS BIGINT) AS batches,
       CAST((SELECT count(*) FROM (SELECT batch_no FROM delivery_receipts d2
                                   WHERE d2.stream_name = d.stream_name
                                   GROUP BY batch_no HAVING count_if(ok) = 0)) AS BIGINT) AS failed_batches,
       CAST(count(DISTINCT record_no) AS BIGINT) AS records
FROM delivery_receipts d
GROUP BY stream_name
"""


def address_risk_summary(scored: DataFrame) -> DataFrame:
    """Per source address text: records, failed logins, suspicious records, distinct users, worst score and
    whether the address counts as internal, for blocking and allow-listing decisions."""
    uid = user_id_text(F.col(R.PARSED))
    return scored.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("isFailedAuth")).alias("failed_auth"),
        _count_if(F.col("isSuspicious")).alias("suspicious"),
        F.count_distinct(F.when(uid != "", uid)).alias("users"),
        F.max("riskScore").alias("max_score"),
    ).withColumn("is_internal", is_internal_ip(F.col("ip_address")))


def arrival_lag_summary(objects: DataFrame) -> DataFrame:
    """Per arrival hour: how far behind their event time (``@timestamp``) records reach the stream.

    ``lag_s`` is arrival minus event time in seconds; records without a well-formed event time count in
    ``untimed``. ``late`` counts lags over ten minutes, ``ahead`` negative lags; the median and 99th
    percentile are approximate (``percentile_approx``), the maximum exact.
    """
    event = F.try_to_timestamp(F.when(
        J.kind(J.field(F.col(R.PARSED), "@timestamp")) == "string",
        F.try_variant_get(J.field(F.col(R.PARSED), "@timestamp"), "$", "string"),
    ), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"))
    lag = (F.unix_micros(F.col("arrival_ts")) - F.unix_micros(event)) / 1_000_000.0
    timed = objects.select(F.date_trunc("hour", "arrival_ts").alias("arrival_hour"), lag.alias("lag_s"))
    return timed.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("lag_s").isNull()).alias("untimed"),
        _count_if(F.col("lag_s") > 600).alias("late"),
        _count_if(F.col("lag_s") < 0).alias("ahead"),
        F.percentile_approx("lag_s", 0.5).alias("median_lag_s"),
        F.percentile_approx("lag_s", 0.99).alias("p99_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )


def intake_summary(parsed: DataFrame) -> DataFrame:
    """Per (shard, arrival hour): rows received, blank, malformed, objects, other JSON, and replayed rows.

    ``parsed`` holds raw rows with their lenient parse in ``_parsed`` (NULL for blank rows). Replays are rows
    beyond the first of each (shard, sequence number) within the hour; the distinct count is a two-level
    aggregation, so a much-replayed record does not gather in one task.
    """
    value = F.col("value")
    blank = ~T.has_visible_char(value)
    obj = J.is_object(value, F.col(R.PARSED))
    return parsed.groupBy("shard_id", F.date_trunc("hour", "arrival_ts").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(blank).alias("blank"),
        _count_if(~blank & F.col(R.PARSED).isNull()).alias("malformed"),
        _count_if(obj).alias("objects"),
        _count_if(~blank & F.col(R.PARSED).isNotNull() & ~obj).alias("other_json"),
        (F.count(F.lit(1)) - F.count_distinct("seq_no")).alias("replayed"),
    )
