"""Undelivered records are rebuilt and offered to their own stream once."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import functions as F

from vigilog.operators import builders as B
from vigilog.plans import publish_retry
from vigilog.sources.tables import read_table


def folder_sender(folder: str):
    """A maker of senders that write what they are offered to one file for each batch."""
    class FolderSender:
        def __init__(self, stream: str):
            self.path = f"{folder}/{stream}"

        def send(self, keys, values, batch_id):
            with open(f"{self.path}-{batch_id}", "x") as out:
                out.writelines(json.dumps([k, v.decode()]) + "\n" for k, v in zip(keys, values))
            return [None] * len(keys)

    return FolderSender


def test_every_lost_record_is_offered_once(spark, odd_dir, tmp_path):
    now, offered, out = F.lit("2026-02-09 12:00:00").cast("timestamp"), str(tmp_path), str(tmp_path / "out")
    found = publish_retry.publish_retry_job(spark, odd_dir, folder_sender(offered), now=now, out=out).collect()
    attempts = read_table(spark, odd_dir, "login_attempts")
    built = {True: B.activity_log_records(attempts), False: B.auth_log_records(attempts, read_table(spark, odd_dir, "error_codes"), now)}
    built = {kind: {r.attempt_id: (r.partition_key, r.record) for r in frame.collect()} for kind, frame in built.items()}
    receipts = defaultdict(list)
    for r in read_table(spark, odd_dir, "delivery_receipts").collect():
        receipts[r.stream_name, r.record_no].append(r)
    lost = {k: v for k, v in receipts.items() if not any(r.ok for r in v)}
    want = {(stream, no, len(v), min(r.sent_at for r in v), max(r.sent_at for r in v), *built[stream == publish_retry.ACTIVITY_STREAM][no])
            for (stream, no), v in lost.items() if no in built[True]}
    assert len(found) == len(want) > 0 and set(map(tuple, found)) == want
    sent = [tuple(json.loads(line)) for at in tmp_path.iterdir() if at.is_file() for line in at.open()]
    assert sorted(map(str, sent)) == sorted(str((r.partition_key, r.record)) for r in found)
    orphans = {(r.stream_name, r.attempt_id) for r in spark.read.parquet(out + "/orphans").collect()}
    assert orphans == {k for k in lost if k[1] not in built[True]}
    statuses = spark.read.parquet(*[str(p) for p in (tmp_path / "out" / "streams").glob("*/receipts")])
    assert statuses.count() == len(found) and statuses.where("ok").count() == len(found)
