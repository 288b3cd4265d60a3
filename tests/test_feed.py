"""The typed JSON stream table, its continuous SELECT, the relay, and the arrival-order watermark."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from vigilog import session
from vigilog.plans import feed_jobs
from vigilog.sources import feed
from vigilog.streaming import watermark as W

# Feed lines made up for the test: accepted and set-aside shapes.
LINES = [
    ('{"message": "a", "event_time": "2026-02-03 10:11:12.345"}', True, "a", dt.datetime(2026, 2, 3, 10, 11, 12, 345000)),
    ('{"message": "b", "event_time": "2026-02-03 10:11:12"}', True, "b", dt.datetime(2026, 2, 3, 10, 11, 12)),
    ('{"message": "c", "event_time": "2026-02-03 10:11:12.123456789"}', True, "c", dt.datetime(2026, 2, 3, 10, 11, 12, 123000)),
    ('{"message": 5, "event_time": null}', True, "5", None),
    ('{"message": {"x": [1]}}', True, '{"x":[1]}', None),
    ('{"message": null, "event_time": "2026-02-03 10:11:12.5", "extra": 1}', True, None, dt.datetime(2026, 2, 3, 10, 11, 12, 500000)),
    ('{"event_time": "2026-02-03T10:11:12Z"}', False, None, None),
    ('{"event_time": "2026-02-30 10:11:12"}', False, None, None),
    ('{"event_time": 5}', False, None, None),
    ("not json", False, None, None),
    ("[1]", False, None, None),
    ("   ", False, None, None),
    ('{"message": "t"} trailing', True, "t", None),
]


def test_stream_table_rows(spark):
    session.configure(spark)
    df = spark.createDataFrame([(i, v) for i, (v, *_rest) in enumerate(LINES)], "seq_no BIGINT, value STRING")
    got = {r.seq_no: (r.message, r.event_time) for r in feed.stream_table(df, keep=["seq_no"]).collect()}
    want = {i: (m, t) for i, (_v, ok, m, t) in enumerate(LINES) if ok}
    assert got == want
    rejected = {r.seq_no for r in feed.rejected_rows(df).collect()}
    assert rejected == {i for i, (_v, ok, *_r) in enumerate(LINES) if not ok}


def _brute_force_watermark(rows, delay):
    out, best = {}, None
    for seq, t in sorted(rows):
        wm = best - dt.timedelta(seconds=delay) if best is not None else None
        out[seq] = (wm, t is not None and wm is not None and t < wm)
        if t is not None and (best is None or t > best):
            best = t
    return out


def test_watermark_matches_sequential_scan(spark, small_dir):
    session.configure(spark)
    table = feed_jobs.json_stream_table(spark, small_dir)
    rows = [(r.seq_no, r.event_time) for r in table.collect()]
    want = _brute_force_watermark(rows, 5)
    got = {r.seq_no: (r.watermark_before, r.is_late)
           for r in W.with_watermark_before(table, blocks=7).collect()}
    assert got == want
    ordered = sorted(got.items())
    marks = [wm for _, (wm, _) in ordered if wm is not None]
    assert marks == sorted(marks)


def test_late_rows_by_hour(spark, small_dir):
    report = {r.arrival_hour: r for r in feed_jobs.feed_late_rows(spark, small_dir).collect()}
    marked = feed_jobs._marked(spark, small_dir, 5.0).collect()
    assert sum(r.rows for r in report.values()) == len(marked)
    assert sum(r.late for r in report.values()) == sum(1 for r in marked if r.is_late)
    for r in report.values():
        assert (r.max_lateness_s is None) == (r.late == 0)


def test_select_all_and_relay(spark, tiny_dir):
    table = feed_jobs.json_stream_table(spark, tiny_dir)
    selected = feed_jobs.stream_table_select_all(spark, tiny_dir, start="earliest")
    assert sorted(map(tuple, selected.collect())) == sorted(map(tuple, table.collect()))
    now = F.lit("2025-01-08 02:06:19.120").cast("timestamp")
    relayed = feed_jobs.feed_relay_job(spark, tiny_dir, now=now).collect()
    assert len(relayed) == table.count()
    for r in relayed:
        line = json.loads(r.line)
        assert set(line) == {"message", "processed_time"} and line["processed_time"] == "2025-01-08 02:06:19.12"
        assert line["message"] == r.message


def test_stream_table_is_a_named_view(spark, tiny_dir):
    table = feed_jobs.json_stream_table(spark, tiny_dir)
    assert spark.table(feed.TABLE_NAME).count() == table.count()


def test_watermark_of_one_block_and_of_no_rows(spark):
    times = [dt.datetime(2026, 2, 3, 10, 0, s) for s in (9, 1, 30)]
    rows = spark.createDataFrame(list(enumerate(times)), "seq_no BIGINT, event_time TIMESTAMP")
    marked = W.with_watermark_before(rows, blocks=1).orderBy("seq_no").collect()
    assert [r.is_late for r in marked] == [False, True, False]
    assert W.with_watermark_before(rows.limit(0)).count() == 0
