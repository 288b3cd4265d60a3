"""Record builders, keyed publishing with a fake sender, and delivery summaries."""

from __future__ import annotations

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from vigilog import session
from vigilog.operators import builders as B
from vigilog.operators import summaries as S
from vigilog.plans import producer_jobs
from vigilog.sinks import publish as P


# The fake sender below runs in the Python workers, which cannot import this test module by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flaky_sender():
    """A fake target whose second batch raises (defined in a function so it is shipped by value)."""

    class FlakySender:
        shard_id = "fake-shard"

        def __init__(self):
            self.calls = 0

        def send(self, keys, values):
            self.calls += 1
            if self.calls == 2:
                raise ConnectionError("made-up failure for the test")
            return [None] * len(keys)

    return FlakySender()


def test_batches_of_25_with_a_failed_batch(spark):
    session.configure(spark)
    rows = spark.createDataFrame([(i, str(i % 100), f"r{i}") for i in range(60)],
                                 "record_no BIGINT, partition_key STRING, record STRING").coalesce(1)
    statuses = P.keyed_publish(rows, flaky_sender, batch_size=25).collect()
    sizes = {}
    for s in statuses:
        sizes[s.batch_no] = sizes.get(s.batch_no, 0) + 1
    assert sorted(sizes.values(), reverse=True) == [25, 25, 10]
    assert sum(s.ok for s in statuses) == 35 and sum(not s.ok for s in statuses) == 25
    failed = [s for s in statuses if not s.ok]
    assert {s.error_code for s in failed} == {"ConnectionError"} and all(s.shard_id is None for s in failed)
    receipts = spark.createDataFrame(statuses).withColumn("stream_name", F.lit("s"))
    summary = S.delivery_summary(receipts).first()
    assert (summary.attempted, summary.sent, summary.failed, summary.batches, summary.failed_batches,
            summary.records) == (60, 35, 25, 3, 1, 60)


def test_batch_size_is_bounded(spark):
    rows = spark.createDataFrame([(1, "k", "v")], "record_no BIGINT, partition_key STRING, record STRING")
    with pytest.raises(ValueError):
        P.keyed_publish(rows, flaky_sender, batch_size=501)


def test_delivery_summary_matches_brute_force(spark, small_dir):
    receipts = spark.read.parquet(f"{small_dir}/delivery_receipts.parquet").collect()
    want = {}
    for r in receipts:
        w = want.setdefault(r.stream_name, {"attempted": 0, "sent": 0, "failed": 0, "batches": {}, "records": set()})
        w["attempted"] += 1
        w["sent"] += r.ok
        w["failed"] += not r.ok
        w["batches"].setdefault(r.batch_no, []).append(r.ok)
        w["records"].add(r.record_no)
    got = {r.stream_name: r for r in producer_jobs.delivery_summary(spark, small_dir).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        assert (g.attempted, g.sent, g.failed, g.batches, g.failed_batches, g.records) == (
            w["attempted"], w["sent"], w["failed"], len(w["batches"]),
            sum(1 for oks in w["batches"].values() if not any(oks)), len(w["records"]))
        assert g.attempted == g.sent + g.failed


def test_weighted_status_and_keys(spark, small_dir):
    rows = producer_jobs.weighted_status_assign(spark, small_dir).collect()
    bounds = [("SUCCESS", 55), ("FAILED", 80), ("TIMEOUT", 88), ("LOCKED", 95), ("UNKNOWN", 100)]
    for r in rows:
        assert r.draw == r.attempt_id % 100
        assert r.category == next(name for name, upper in bounds if r.draw < upper)
    attempts = {r.attempt_id: r for r in spark.read.parquet(f"{small_dir}/login_attempts.parquet").collect()}
    for r in producer_jobs.partition_key_assign(spark, small_dir).collect():
        assert r.auth_key == str(r.attempt_id % 100)
        assert r.activity_key == (attempts[r.attempt_id].account_number or "default-partition")


def test_error_code_lookup(spark, small_dir):
    codes = {r.code: r.description for r in spark.read.parquet(f"{small_dir}/error_codes.parquet").collect()}
    attempts = spark.read.parquet(f"{small_dir}/login_attempts.parquet").count()
    rows = producer_jobs.error_code_lookup(spark, small_dir).collect()
    assert len(rows) == attempts == len({r.attempt_id for r in rows})
    for r in rows:
        assert r.description == (codes.get(r.error_msg_id) if r.error_msg_id not in (None, 0) else None)


def test_log_line_and_records(spark, small_dir):
    session.configure(spark)
    # A made-up attempt with nulls, to check the 'null' spellings.
    schema = spark.read.parquet(f"{small_dir}/login_attempts.parquet").schema
    row = {f.name: None for f in schema.fields}
    row.update(attempt_id=7, attempt_ts=dt.datetime(2025, 1, 8, 2, 6, 19, 243000), user_id="123456789012",
               event_type="APP-TXN", auth_status="Failed", ip_address="10.0.0.1", country="IN",
               app_url="/x", hostname="h", jvm_id="123456", session_ids=["1", "-2"], amount=12.5)
    df = spark.createDataFrame([row], schema)
    shaped = B.log_line_format(df, label="LBL").first()
    assert shaped.display_ts == "08-01-2025 02:06:19.243"
    assert shaped.iso_ts == "2025-01-08T02:06:19.243Z" and shaped.event_date == "2025-01-08"
    m = shaped.message
    assert m.startswith("08-01-2025 02:06:19.243 ") and "-SLOT" in m
    assert "  APP-TXN\\t123456\t N/A\t123456789012 [LBL] [failed] [10.0.0.1] [ROLB-" in m
    assert m.endswith("] IN;Failed;123456789012;1;-2;10.0.0.1;/x")
    codes = spark.createDataFrame([(1101, "d")], "code INT, description STRING")
    rec = json.loads(B.auth_log_records(df, codes, now=F.lit("2025-01-08 02:06:19").cast("timestamp")).first().record)
    assert rec["ErrorMsgId"] is None and rec["error_detail"] is None and rec["amount"] == 12.5
    assert rec["is_failed_auth"] is False and rec["producer_meta"]["record_no"] == 7
    assert len(rec["id"]) == 39 and rec["time_interval"] == rec["Timestamp"]
    act = json.loads(B.activity_log_records(df).first().record)
    assert len(act) == 18 and act["url_path"] == "/x" and act["account_number"] is None and len(act["id"]) == 38
    assert B.activity_log_records(df).first().partition_key == "default-partition"


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_published_messages_are_read_back(spark, tiny_dir, tmp_path, scheme):
    out = f"{scheme}{tmp_path}/run"
    records = producer_jobs.auth_log_publish_job(spark, tiny_dir, out=out)
    sent = P.read_messages(spark, out + "/messages")
    assert sorted((r.record_no, r.partition_key, r.data) for r in sent.collect()) == sorted(map(tuple, records.collect()))
    receipts = spark.read.parquet(out + "/receipts")
    assert receipts.where("ok").count() == records.count() == spark.read.parquet(f"{tiny_dir}/login_attempts.parquet").count()
    assert receipts.groupBy("batch_no").count().agg(F.max("count")).first()[0] == 25


def test_null_keys_and_values_are_sent_as_such(spark):
    def sender():
        class Sender:
            def send(self, keys, values):
                return [f"{k}/{v}" for k, v in zip(keys, values)]
        return Sender()

    rows = spark.createDataFrame([(1, None, "v"), (2, "k", None)], "record_no BIGINT, partition_key STRING, record STRING")
    found = {r.record_no: (r.partition_key, r.error_code) for r in P.keyed_publish(rows, sender).collect()}
    assert found == {1: (None, "None/b'v'"), 2: ("k", "k/None")}
