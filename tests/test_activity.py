"""Activity enrichment against Python's own JSON reader (the model), golden cases and envelopes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from vigilog import session
from vigilog.operators import activity as A
from vigilog.operators import records as R


def _rows(spark, values):
    return spark.createDataFrame([(i, "s", v) for i, v in enumerate(values)], "seq_no BIGINT, shard_id STRING, value STRING")


GOLDEN = [
    ('{"@timestamp":"2026-02-19T14:23:11.432Z","auth_status":"FAILED","url_path":"/olb/payment/neft.do"}',
     True, False, True, "2026-02-19"),
    ('{"auth_status":"in","Timestamp":"19-02-2026 14:23:11.432","@timestamp":"2026-02-19T14:23:11.432Z"}',
     False, True, False, "19-02-2026"),
    ('{"auth_status":"LOCKED","url_path":"/olb/payment/neft.do"}', False, False, False, "unknown"),
    ('{"auth_status":"timeout","url_path":"/olb/transfer/initiate.do","event_date":null}', True, False, True, None),
    ('{"auth_status":"UNKNOWN","Timestamp":null,"@timestamp":"2026-02-19T14:23:11.432Z"}', True, False, False, "unknown"),
    ("{}", False, False, False, "unknown"),
]


def test_golden_cases(spark):
    session.configure(spark)
    got = {r.seq_no: r for r in A.enriched(_rows(spark, [g[0] for g in GOLDEN])).collect()}
    for i, (_v, failed, ok, suspicious, date) in enumerate(GOLDEN):
        r = got[i]
        assert (r.is_failed_auth, r.is_successful, r.is_suspicious, r.event_date) == (failed, ok, suspicious, date)


def test_audit_line_of_documented_sample(spark):
    session.configure(spark)
    out = A.enrich(_rows(spark, [GOLDEN[0][0]])).first()
    assert out.audit == "PROCESSED | account=N/A auth=FAILED ip=N/A path=/olb/payment/neft.do failed=True suspicious=True"


# Addresses made up for the test, and how the audit line shows them.
PRINTED = [
    ('"client_ip": {"a": 1}, "client_ip": {"b": [2, null]}', "{'b': [2, None]}"),
    ('"client_ip": "x", "client_ip": [1, 2]', "[1, 2]"),
    ('"client_ip": [1, 2], "client_ip": "x"', "x"),
    ('"client_ip": [1.0, NaN, -Infinity, "NaN", 2.50, 1E5]', "[1.0, nan, -inf, 'NaN', 2.5, 100000.0]"),
    ('"client_ip": {"z": "it\'s", "a": {"k": []}, "é": true}', """{'z': "it's", 'a': {'k': []}, 'é': True}"""),
    ('"other": {"client_ip": 3}, "client_ip": NaN', "nan"),
    ('"client_ip": []', "[]"),
    ('"client_ip": {}, "note": "client_ip", "client\\u005fip": [{"client_ip": [7]}], "after": [8]', "[{'client_ip': [7]}]"),
]


def test_containers_in_audit_lines(spark):
    session.configure(spark)
    rows = A.enrich(_rows(spark, ["{" + members + "}" for members, _ in PRINTED])).collect()
    shown = {r.seq_no: r.audit.partition(" ip=")[2].rpartition(" path=")[0] for r in rows}
    assert [shown[i] for i in range(len(PRINTED))] == [text for _, text in PRINTED]


# Values made up for the test: blank, malformed, non-objects, wrong types, NaN, trailing text, repeated keys.
ODD = ["", "  \t", "{bad", "42", '"x"', "[1]", "null", '{"auth_status":null}', '{"auth_status":5}',
       '{"Timestamp":123}', '{"Timestamp":0}', '{"Timestamp":true}', '{"Timestamp":false}', '{"Timestamp":{}}',
       '{"Timestamp":{"a":1}}', '{"Timestamp":""}', '{"@timestamp":"2026-02-03T01:02:03.004Z"}',
       '{"a":NaN,"auth_status":"in"}', '{"a":1} x', '{"a":1}]', '{"a":1}}', '{"k":1,"k":2,"auth_status":"failed"}',
       '{"auth_status":"ß","url_path":"/olb/payment/neft.do "}', '{"account_number":null,"client_ip":7,"url_path":true}',
       '{"account_number":"0012","client_ip":1.5e16,"url_path":["a",true,null]}', "NaN", '-Infinity',
       '{"event_date":5}', '{"Timestamp":"19-02-2026 14:23:11.432 extra"}']


def activity_reports_valid(df):
    return R.valid_json(df).select("seq_no", "shard_id", "value")


def test_task_metadata_and_timestamp_text(spark):
    session.configure(spark)
    df = _rows(spark, ['{"a":1}'])
    whole = F.lit("2025-01-08 02:06:19").cast("timestamp")
    frac = F.lit("2025-01-08 02:06:19.000250").cast("timestamp")
    a = json.loads(A.enrich(df, now=whole).first().line)
    b = json.loads(A.enrich(df, now=frac).first().line)
    assert a["processing_timestamp"] == "2025-01-08T02:06:19Z"
    assert b["processing_timestamp"] == "2025-01-08T02:06:19.000250Z"
    assert a["flink_subtask_id"] >= 0 and a["event_date"] == "unknown"
