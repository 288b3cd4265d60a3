"""Watermarks, minute counts and publishing of a running stream don't depend on how it is cut into micro-batches."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from vigilog import session
from vigilog.plans import feed_counts, feed_jobs, relay_publish
from vigilog.sources import feed
from vigilog.sources import streams as SRC
from vigilog.sources.tables import read_table
from vigilog.streaming import lateness, runner

START = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def cut_feed(spark, table, folder: str, parts: int):
    """The feed landed as files in order of ``seq_no``, one for each micro-batch."""
    bounds = table.approxQuantile("seq_no", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    for low, high in zip([-1, *bounds], [*bounds, 1 << 62]):
        table.where((F.col("seq_no") > low) & (F.col("seq_no") <= high)).coalesce(1).write.mode("append").parquet(folder)
    return SRC.read_file_stream(spark, folder, table.schema, start=SRC.EARLIEST, max_files_per_trigger=1)


def counts_by_hand(rows, delay=5):
    """``minute: (messages, late, closed_by)`` for rows of ``(seq_no, seconds or None)``."""
    out = {}
    for minute in {None if t is None else t // 60 for _, t in rows}:
        own = [n for n, t in rows if (None if t is None else t // 60) == minute]
        closers = [] if minute is None else [n for n, t in rows if t is not None and t - delay >= minute * 60 + 60]
        closed_by = min(closers, default=None)
        early = sum(closed_by is None or n < closed_by for n in own)
        out[minute] = (early, len(own) - early, closed_by)
    return out


@pytest.mark.parametrize("parts", [1, 4])
def test_marks_and_counts_of_any_cut(spark, odd_dir, tmp_path, parts):
    session.configure(spark)
    stream = cut_feed(spark, read_table(spark, odd_dir, "feed_messages"), str(tmp_path / "landing"), parts)
    out, rows = str(tmp_path / "out"), feed.stream_table(stream, keep=["seq_no"])
    runner.run_until_done(lateness.start_marks(rows, out, trigger=runner.AVAILABLE_NOW))
    marked = lateness.read_marks(spark, out, feed_counts.MARKED)
    want = feed_jobs.event_time_watermark(spark, odd_dir)
    assert sorted(map(str, marked.select(want.columns).collect())) == sorted(map(str, want.collect()))
    times = [(r.seq_no, None if r.event_time is None else (r.event_time.astimezone(dt.timezone.utc) - START).total_seconds()) for r in want.collect()]
    found = {None if r.minute is None else (r.minute.astimezone(dt.timezone.utc) - START).total_seconds() // 60: (r.messages, r.late, r.closed_by)
             for r in feed_counts.minute_counts(marked).collect()}
    assert found == counts_by_hand(times) and any(late for _, late, _ in found.values())


def test_counts_job_sets_late_messages_aside(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    counts = feed_counts.feed_minute_counts_job(spark, odd_dir, out=out)
    late = feed_counts.late_messages(spark, out)
    assert late.count() == counts.agg(F.sum("late")).head()[0] > 0
    again = feed_counts.feed_minute_counts_job(spark, odd_dir, out=out)
    assert sorted(map(str, again.collect())) == sorted(map(str, counts.collect()))


def flaky_sender(folder: str):
    """A maker of senders that refuse every third record once, and break down once in the middle of the feed."""
    class Sender:
        def send(self, keys, values):
            errors = []
            for key, value in zip(keys, values):
                first = not os.path.exists(f"{folder}/{key}.seen")
                open(f"{folder}/{key}.seen", "a").close()
                errors.append("Refused" if first and int(key) % 3 == 0 else None)
                if errors[-1] is None:
                    with open(f"{folder}/{key}.held", "a") as out:
                        out.write(value.decode() + "\n")
            return errors

    return Sender


def test_published_once_after_refusals_and_a_failed_batch(spark, odd_dir, tmp_path, monkeypatch):
    session.configure(spark)
    target, out, now = str(tmp_path / "target"), str(tmp_path / "out"), F.lit("2026-02-09 12:00:00").cast("timestamp")
    os.makedirs(target)
    stream = cut_feed(spark, read_table(spark, odd_dir, "feed_messages"), str(tmp_path / "landing"), 2)
    publish = lambda: runner.run_until_done(
        relay_publish.start_relay_publish(stream, flaky_sender(target), out, now, runner.AVAILABLE_NOW))
    with monkeypatch.context() as broken:  # the first round's refusals stay open and end the run
        broken.setattr(relay_publish.publish_batch, "__defaults__", (25, 1))
        with pytest.raises(Exception):
            publish()
    publish()
    rows = feed_jobs.json_stream_table(spark, odd_dir).collect()
    for r in rows:
        lines = open(f"{target}/{r.seq_no}.held").read().splitlines()
        assert [json.loads(line)["message"] for line in lines] == [r.message]
    found = {r.record_no: r.offers for r in relay_publish.offers(spark, out).collect()}
    assert found == {r.seq_no: 2 if r.seq_no % 3 == 0 else 1 for r in rows}
