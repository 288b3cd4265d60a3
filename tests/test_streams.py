"""Streaming jobs: batch/stream parity, restarts, start positions, replay removal and sinks."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from vigilog import session
from vigilog.operators import risk
from vigilog.plans import feed_jobs, file_writes, stream_jobs
from vigilog.sinks import files as K
from vigilog.sources import streams as SRC
from vigilog.streaming import runner

def now():
    return F.lit("2025-01-08 02:06:19").cast("timestamp")


def _run_dir(spark, name):
    return session.run_dir(spark, name)


def test_risk_job_matches_batch_enrichment(spark, tiny_dir):
    out = stream_jobs.risk_enrichment_job(spark, tiny_dir, now=now(), host="h", start=SRC.EARLIEST)
    got = sorted((r.seq_no, r.shard_id, r.processing_error, r.riskScore, r.line, r.year, r.month, r.day)
                 for r in out.collect())
    session.configure(spark)
    batch = risk.enrich(spark.read.parquet(f"{tiny_dir}/auth_stream.parquet"), now=now(), host="h")
    want = sorted((r.seq_no, r.shard_id, r.processing_error, r.riskScore, r.line, "2025", "01", "08")
                  for r in batch.collect())
    assert got == want


def test_risk_job_restarts_without_loss_or_repeats(spark, tiny_dir, tmp_path):
    session.configure(spark)
    table = spark.read.parquet(f"{tiny_dir}/auth_stream.parquet")
    landing, out = str(tmp_path / "landing"), _run_dir(spark, "restart-test")
    first, second = table.where("seq_no % 2 = 0"), table.where("seq_no % 2 = 1")

    def run(trigger):
        stream = SRC.read_file_stream(spark, landing, table.schema, start=SRC.EARLIEST)
        return stream_jobs.start_risk_job(spark, stream, out, now=now(), trigger=trigger)

    first.write.parquet(landing, mode="append")
    runner.run_until_done(run(runner.AVAILABLE_NOW))
    runner.run_until_done(run(runner.AVAILABLE_NOW))  # restart with nothing new
    second.write.parquet(landing, mode="append")
    query = run({"processingTime": "1 second"})
    query.stop()  # stopped at an arbitrary point
    runner.run_until_done(run(runner.AVAILABLE_NOW))
    records = stream_jobs.read_risk_records(spark, out)
    assert records.count() == risk.enrich(table).count()
    assert records.groupBy("seq_no", "shard_id", "line").count().where("count > 1").count() == \
        risk.enrich(table).groupBy("seq_no", "shard_id", "line").count().where("count > 1").count()


def test_start_positions(spark, tiny_dir):
    everything = stream_jobs.start_position_read(spark, tiny_dir, start="earliest")
    assert everything.count() == spark.read.parquet(f"{tiny_dir}/auth_stream.parquet").count()
    assert stream_jobs.start_position_read(spark, tiny_dir, start="latest").count() == 0
    cut = "2026-02-05T00:00:00Z"
    later = stream_jobs.start_position_read(spark, tiny_dir, start=cut)
    want = spark.read.parquet(f"{tiny_dir}/auth_stream.parquet").where(
        F.col("arrival_ts") >= F.lit("2026-02-05 00:00:00").cast("timestamp")).count()
    assert later.count() == want


def test_enrichment_jobs_start_at_the_latest_record(spark, tiny_dir):
    for job in (stream_jobs.risk_enrichment_job, stream_jobs.activity_enrichment_job, feed_jobs.stream_table_select_all):
        assert job(spark, tiny_dir).isEmpty()


def test_replay_dedup_keeps_one_row_per_key(spark, odd_dir):
    out = stream_jobs.replay_dedup(spark, odd_dir)
    table = spark.read.parquet(f"{odd_dir}/auth_stream.parquet")
    assert out.count() == table.select("shard_id", "seq_no").distinct().count()
    assert out.groupBy("shard_id", "seq_no").count().where("count > 1").count() == 0
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, table.dropDuplicates().collect()))


def test_daily_and_hourly_folders(spark, tiny_dir):
    daily = file_writes.daily_partition_write(spark, tiny_dir, now=now())
    days = {(r.year, r.month, r.day) for r in daily.select("year", "month", "day").distinct().collect()}
    assert days == {("2025", "01", "08")}
    hourly = file_writes.hourly_bucket_write(spark, tiny_dir, now=now())
    assert {r.bucket for r in hourly.select("bucket").distinct().collect()} == {"2025-01-08--02"}


def test_line_files_split_at_line_breaks(spark, tmp_path):
    # Values made up for the test, one holding each kind of line break.
    values = ["a", "b\nc", "d\r\ne", "f\rg", "  h  "]
    df = spark.createDataFrame([(v,) for v in values], "line STRING")
    out = str(tmp_path / "lines")
    K.write_lines(df, out)
    got = sorted(r.line for r in K.read_lines(spark, out).collect())
    assert got == sorted(["a", "b", "c", "d", "e", "f", "g", "  h  "])


@pytest.mark.parametrize("streaming", [False, True])
def test_rolling_files_respect_the_size_bound(spark, tiny_dir, streaming):
    report = file_writes.rolling_file_write(spark, tiny_dir, max_bytes=20_000, streaming=streaming)
    rows = report.collect()
    longest = spark.read.parquet(f"{tiny_dir}/activity_stream.parquet").agg(
        F.max(F.octet_length("value") + 1)).first()[0]
    assert len(rows) > 1 and all(r.lines > 0 for r in rows)
    assert all(r.bytes <= 20_000 + longest for r in rows)
    assert len(rows) <= sum(r.bytes for r in rows) / 20_000 + 4  # full on average, but for each task's last file
    values = file_writes._values(spark, tiny_dir, "activity_stream")
    assert sum(r.lines for r in rows) >= values.count()


def test_topic_jobs_decode_and_prefix(spark, odd_dir):
    archive = stream_jobs.topic_archive_job(spark, odd_dir, topic="olb.auth.logs", now=now(), echo=False)
    table = spark.read.parquet(f"{odd_dir}/broker_messages.parquet").where("topic = 'olb.auth.logs'")
    assert archive.count() == table.where("value IS NOT NULL").count()
    assert {r.bucket for r in archive.select("bucket").distinct().collect()} == {"2025-01-08--02"}
    tap = stream_jobs.topic_tap_job(spark, odd_dir, topic="olb.auth.logs", label="tap", echo=False)
    row = tap.first()
    assert row.line.startswith("Processed: ") and row.console == "tap> " + row.line
    read = stream_jobs.topic_value_read(spark, odd_dir, topic="olb.auth.logs")
    assert read.count() == table.count()
    assert read.where("value IS NULL").count() == table.where("value IS NULL").count()


def test_activity_job_writes_lines_logs_and_records(spark, tiny_dir):
    out = session.run_dir(spark, "activity-test")
    records = stream_jobs.activity_enrichment_job(spark, tiny_dir, start=SRC.EARLIEST, now=now(), out=out)
    lines = K.read_lines(spark, out + "/lines", ["bucket"])
    assert lines.count() == records.count()
    assert {r.bucket for r in records.select("bucket").distinct().collect()} == {"2025-01-08--02"}
    logs = K.read_lines(spark, out + "/logs", ["bucket"])
    suspicious = records.where("is_suspicious").count()
    enriched = records.where("NOT envelope").count()
    assert logs.count() == enriched + suspicious
    assert K.read_lines(spark, out + "/alerts", ["bucket"]).count() == suspicious
    for r in records.where("NOT envelope").limit(20).collect():
        line = json.loads(r.line)
        assert line["is_suspicious"] == r.is_suspicious and "processing_timestamp" in line
    assert os.path.isdir(out + "/_checkpoints/records")


def test_backfill_replaces_only_its_day(spark, tiny_dir):
    out = session.run_dir(spark, "backfill-test")
    other = now().cast("timestamp") - F.expr("INTERVAL 1 DAY")
    first = stream_jobs.risk_backfill_job(spark, tiny_dir, now=other, out=out)
    n_other = first.count()
    again = stream_jobs.risk_backfill_job(spark, tiny_dir, now=now(), out=out)
    assert again.columns == stream_jobs.RISK_COLUMNS + ["year", "month", "day"]
    n_again = again.count()
    twice = stream_jobs.risk_backfill_job(spark, tiny_dir, now=now(), out=out)
    assert twice.count() == n_again == n_other
    lines = K.read_lines(spark, out + "/lines", ["year", "month", "day"])
    per_day = {(r.year, r.month, r.day): r["count"] for r in lines.groupBy("year", "month", "day").count().collect()}
    assert per_day == {("2025", "01", "07"): n_other, ("2025", "01", "08"): n_other}


def test_activity_job_matches_batch_enrichment(spark, tiny_dir):
    records = stream_jobs.activity_enrichment_job(spark, tiny_dir, start=SRC.EARLIEST, now=now())
    got = sorted((r.seq_no, r.envelope, r.is_failed_auth, r.is_suspicious, r.event_date) for r in records.collect())
    session.configure(spark)
    from vigilog.operators import activity as A
    batch = A.enrich(spark.read.parquet(f"{tiny_dir}/activity_stream.parquet"), now=now())
    want = sorted((r.seq_no, r.envelope, r.is_failed_auth, r.is_suspicious, r.event_date) for r in batch.collect())
    assert got == want


def test_backfill_without_rows_empties_the_day(spark, tiny_dir):
    out = session.run_dir(spark, "backfill-test")
    assert stream_jobs.risk_backfill_job(spark, tiny_dir, now=now(), out=out).count() > 0
    never = ("1990-01-01 00:00:00", "1990-01-02 00:00:00")
    assert stream_jobs.risk_backfill_job(spark, tiny_dir, now=now(), window=never, out=out).count() == 0
    assert K.read_lines(spark, out + "/lines", ["year", "month", "day"]).count() == 0


def test_latest_keeps_its_meaning_over_restarts(spark, tmp_path):
    for checkpoint in (str(tmp_path / "a"), f"file://{tmp_path}/b"):
        assert SRC.resolve_latest(spark, checkpoint) == SRC.resolve_latest(spark, checkpoint)


def test_a_backlog_takes_several_micro_batches(spark, tiny_dir, tmp_path):
    table = spark.read.parquet(f"{tiny_dir}/auth_stream.parquet")
    landing, out = str(tmp_path / "landing"), _run_dir(spark, "backlog-test")
    table.repartition(3).write.parquet(landing)
    stream = SRC.read_file_stream(spark, landing, table.schema, start=SRC.EARLIEST, max_bytes_per_trigger=1)
    query = stream_jobs.start_risk_job(spark, stream, out, now=now(), trigger=runner.AVAILABLE_NOW)
    runner.run_until_done(query)
    assert sum(name.isdigit() for name in os.listdir(out + "/_checkpoints/records/commits")) == 3
    assert stream_jobs.read_risk_records(spark, out).count() == risk.enrich(table).count()
