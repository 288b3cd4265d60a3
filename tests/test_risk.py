"""Risk enrichment against the plain-Python model, golden cases and its plan."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from vigilog import session
from vigilog.operators import risk
from vigilog.plans import risk_reports

FIELDS = ["auth_status", "country", "ip_address", "event_type", "failed_attempts", "error_msg_id", "amount"]
SCORES = ["isFailedAuth", "isSuspicious", "suspiciousReasons", "riskScore", "riskLevel"]


def _rows(spark, values):
    return spark.createDataFrame([(i, "s", v) for i, v in enumerate(values)], "seq_no BIGINT, shard_id STRING, value STRING")


def _score_values(spark, values):
    session.configure(spark)
    return {r.seq_no: r.asDict() for r in risk.scored_objects(_rows(spark, values)).collect()}


# Golden cases: (input object, isFailedAuth, riskScore, riskLevel, suspiciousReasons).
GOLDEN = [
    ('{}', False, 0, "NONE", ""),
    ('{"auth_status":"FAILED","failed_attempts":3,"ErrorMsgId":1101,"country":"IN"}', True, 15, "LOW",
     "REPEATED_FAILED_AUTH:3"),
    ('{"auth_status":"locked"}', True, 25, "MEDIUM", "ACCOUNT_LOCKED"),
    ('{"auth_status":"TIMEOUT","failed_attempts":2}', False, 0, "NONE", ""),
    ('{"auth_status":null,"ErrorMsgId":1104}', True, 0, "NONE", ""),
    ('{"ErrorMsgId":1199}', False, 0, "NONE", ""),
    ('{"ErrorMsgId":9999}', False, 15, "LOW", "TRANSACTION_ERROR_CODE:9999"),
    ('{"amount":9999.99}', False, 0, "NONE", ""),
    ('{"amount":10000}', False, 30, "MEDIUM", "HIGH_TRANSACTION_AMOUNT:10000.0"),
    ('{"amount":"1e7"}', False, 30, "MEDIUM", "HIGH_TRANSACTION_AMOUNT:1.0E7"),
    ('{"country":"ir"}', False, 40, "HIGH", "RESTRICTED_COUNTRY:IR"),
    ('{"country":"K,I"}', False, 40, "HIGH", "RESTRICTED_COUNTRY:K,I"),
    ('{"failed_attempts":12}', True, 50, "HIGH", "REPEATED_FAILED_AUTH:12"),
    ('{"failed_attempts":"3.9"}', True, 15, "LOW", "REPEATED_FAILED_AUTH:3"),
    ('{"failed_attempts":"abc"}', False, 0, "NONE", ""),
    ('{"event_type":"APP-TXN","ip_address":"172.200.0.1"}', False, 10, "LOW", "INTERNAL_IP_ON_TXN:172.200.0.1"),
    ('{"event_type":"APP-TXN","ip_address":"172.32.0.1","auth_status":"FAILED"}', True, 20, "MEDIUM",
     "FAILED_TRANSACTION"),
    ('{"event_type":"app-txn","ip_address":"10.0.0.1","auth_status":"FAILED"}', True, 0, "NONE", ""),
    ('{"event_type":["TXN"],"auth_status":"FAILED"}', True, 0, "NONE", ""),
    ('{"amount":10000,"country":"CU"}', False, 70, "CRITICAL", "HIGH_TRANSACTION_AMOUNT:10000.0; RESTRICTED_COUNTRY:CU"),
    ('{"amount":10000,"country":"NK","failed_attempts":10,"event_type":"TXN","ip_address":"10.0.0.1",'
     '"ErrorMsgId":1200,"auth_status":"LOCKED"}', True, 170, "CRITICAL",
     "HIGH_TRANSACTION_AMOUNT:10000.0; RESTRICTED_COUNTRY:NK; REPEATED_FAILED_AUTH:10; INTERNAL_IP_ON_TXN:10.0.0.1; "
     "TRANSACTION_ERROR_CODE:1200; ACCOUNT_LOCKED"),
]


def test_golden_cases(spark):
    got = _score_values(spark, [g[0] for g in GOLDEN])
    for i, (_value, failed, score, level, reasons) in enumerate(GOLDEN):
        row = got[i]
        assert (row["isFailedAuth"], row["riskScore"], row["riskLevel"], row["suspiciousReasons"]) == (
            failed, score, level, reasons), GOLDEN[i][0]


# Odd values made up for the test: wrong types, repeated keys, trailing text, big numbers, Unicode.
ODD = [
    '{"auth_status": 5}', '{"auth_status": true}', '{"auth_status": " failed"}', '{"auth_status": "ß"}',
    '{"auth_status": {"a": 1}}', '{"failed_attempts": 4294967299}', '{"failed_attempts": -3.7}',
    '{"failed_attempts": "+7"}', '{"failed_attempts": " 12 "}', '{"failed_attempts": "99999999999"}',
    '{"failed_attempts": true}', '{"ErrorMsgId": "1200"}', '{"ErrorMsgId": 1.2e3}', '{"amount": ""}',
    '{"amount": "12,500.00"}', '{"amount": true}', '{"amount": null}', '{"amount": 12345.67}',
    '{"amount": 1e8}', '{"country": ""}', '{"country": "IR,CU"}', '{"country": " IR"}', '{"country": 1}',
    '{"ip_address": " 10.0.0.1", "event_type": "TXN"}', '{"ip_address": "172.2.9.9", "event_type": "xTXNx"}',
    '{"a": 1, "a": 2, "auth_status": "ok", "auth_status": "LOCKED"}', '{"auth_status": "LOCKED"} trailing',
    '{"event_type": 2.5, "country": false}', '{"amount": "NaN"}', '{"amount": "Infinity"}', '{"amount": " 2e4 "}',
    '{"failed_attempts": "+"}', '{"failed_attempts": "-"}', '{"ErrorMsgId": 12345678901234567890}',
]


def test_rule_fire_counts_cover_every_rule(spark, odd_dir):
    counts = {r.rule: (r.rule_order, r.records, r.points) for r in risk_reports.risk_rule_fire_counts(spark, odd_dir).collect()}
    assert [name for name, _ in sorted(counts.items(), key=lambda kv: kv[1][0])] == [
        r.name for r in risk.default_rules()]
    scored = risk_reports.risk_scored_records(spark, odd_dir)
    assert sum(p for _, _, p in counts.values()) == scored.agg(F.sum("riskScore")).first()[0]


def test_level_counts_sum_to_objects(spark, small_dir):
    levels = risk_reports.risk_level_counts(spark, small_dir).collect()
    kinds = risk_reports.classify_json_records(spark, small_dir)
    assert sum(r.records for r in levels) == kinds.where("kind = 'object'").count()


def test_envelopes_and_merge(spark):
    session.configure(spark)
    values = ['{"a": {"b": [1, null]}, "auth_status": "failed", "riskScore": 99, "n": null}', "42", "{bad", "  ",
              '"x"']
    now = F.lit("2025-01-08 02:06:19").cast("timestamp")
    out = {r.seq_no: r for r in risk.enrich(_rows(spark, values), now=now, host="h").collect()}
    assert set(out) == {0, 1, 2, 4}
    line = json.loads(out[0].line)
    assert line["a"] == {"b": [1, None]} and line["n"] is None and line["auth_status"] == "FAILED"
    assert line["riskScore"] == 0 and line["processingTimestamp"] == "2025-01-08T02:06:19Z"
    assert line["processingHost"] == "h" and line["appVersion"] == "1.0.0"
    for i in (1, 4):
        env = json.loads(out[i].line)
        assert env == {"processingError": True, "errorMessage": "not a JSON object", "rawPayload": values[i],
                       "processingTimestamp": "2025-01-08T02:06:19Z"}
    assert json.loads(out[2].line)["errorMessage"] and out[2].processing_error


def test_enrichment_plan_has_no_shuffle_or_python(spark, small_dir):
    session.configure(spark)
    df = risk.enrich(spark.read.parquet(f"{small_dir}/auth_stream.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("parseJson") == 1
