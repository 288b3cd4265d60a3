"""The table of auth events: the same rows in any order of arrival, after repeats and after runs that were cut off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigilog.operators import records as R
from vigilog.operators import risk
from vigilog.plans import event_table
from vigilog.sources.tables import read_table


def listed(frame):
    return sorted(map(str, map(tuple, frame.select(*sorted(frame.columns)).collect())))


def test_one_row_for_every_record(spark, odd_dir):
    found = event_table.auth_event_table_job(spark, odd_dir, quarantine="odd_quarantine")
    raw = read_table(spark, odd_dir, "auth_stream").dropDuplicates(["shard_id", "seq_no"])
    scored = risk.scored_objects(raw)
    columns = ["seq_no", "shard_id", "event_type", "ip_address", "country", "amount", "auth_status", "isFailedAuth", "suspiciousReasons",
               "riskScore", "riskLevel"]
    assert listed(found.select(*columns)) == listed(scored.select(*columns)) != []
    assert found.where("NOT (event_day <=> CAST(event_time AS DATE))").isEmpty()
    bad = R.classify_json(raw).where("kind <> 'object'").select("seq_no", "shard_id", "value")
    assert listed(spark.table("odd_quarantine")) == listed(bad) != []


def test_repeats_and_later_records_change_nothing(spark, odd_dir, tmp_path):
    raw, out = read_table(spark, odd_dir, "auth_stream"), str(tmp_path)
    want = listed(event_table.auth_event_table_job(spark, odd_dir))
    event_table.create_tables(spark, "kept_events", "kept_quarantine", out)
    for part in (raw.where("seq_no % 3 = 0"), raw.where("seq_no % 3 > 0"), raw.orderBy(F.rand(1))):
        event_table.add_records(part, "kept_events", "kept_quarantine")
    assert listed(spark.table("kept_events")) == want


def test_records_without_a_time_are_kept_once(spark, tmp_path):
    # Made up for the test: no time, an impossible one, and a blank value.
    values = ['{"user_id": "u"}', '{"@timestamp": "2026-02-30T00:00:00.000Z"}', " "]
    raw = spark.createDataFrame([(i, "s", v) for i, v in enumerate(values)], "seq_no BIGINT, shard_id STRING, value STRING")
    event_table.create_tables(spark, "untimed_events", "untimed_quarantine", str(tmp_path))
    for _ in range(2):
        event_table.add_records(raw, "untimed_events", "untimed_quarantine")
    assert [(r.seq_no, r.event_day) for r in spark.table("untimed_events").orderBy("seq_no").collect()] == [(0, None), (1, None)]
    assert spark.table("untimed_quarantine").isEmpty()


def test_a_run_cut_off_between_its_tables_recovers(spark, odd_dir, tmp_path, monkeypatch):
    want = listed(event_table.auth_event_table_job(spark, odd_dir))
    names = {"table": "cut_events", "quarantine": "cut_quarantine", "out": str(tmp_path)}
    event_table.create_tables(spark, "cut_events", "cut_quarantine", str(tmp_path))
    whole, read_table_of = event_table.typed_events, type(spark).table

    def broken(self, name):
        if name == "cut_quarantine":
            raise RuntimeError("cut off")
        return read_table_of(self, name)

    # Half of the records reach the first table, then the run ends.
    monkeypatch.setattr(event_table, "typed_events", lambda raw: whole(raw.where("seq_no % 2 = 0")))
    event_table.add_records(read_table(spark, odd_dir, "auth_stream"), "cut_events", "cut_quarantine")
    monkeypatch.setattr(event_table, "typed_events", whole)
    monkeypatch.setattr(type(spark), "table", broken)
    with pytest.raises(Exception):
        event_table.auth_event_table_job(spark, odd_dir, **names)
    monkeypatch.undo()
    assert listed(event_table.auth_event_table_job(spark, odd_dir, **names)) == want
    assert spark.table("cut_quarantine").groupBy("shard_id", "seq_no").count().where("count > 1").isEmpty()
