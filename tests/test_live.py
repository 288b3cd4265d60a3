"""Live jobs from the command line: stopped by a signal, they go on where they stood."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import time

import pytest

from vigilog import live
from vigilog.sources import feed


def relay(package: str, landing: str, out: str) -> subprocess.Popen:
    environment = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    return subprocess.Popen([sys.executable, "-m", "vigilog", "relay", "--follow", landing, "--out", out, "--set", "start=latest",
                             "--set", "interval=1 second"], cwd=package, env=environment, stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)


def wait_for(condition, seconds: float = 120) -> None:
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end
        time.sleep(0.5)


def test_relay_goes_on_after_a_stop(spark, odd_dir, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{odd_dir}/feed_messages.parquet")
    package = os.path.dirname(os.path.dirname(os.path.abspath(live.__file__)))

    def land(part: int) -> None:
        rows.where(f"seq_no % 4 = {part}").write.mode("append").parquet(landing)

    def relayed():
        return spark.read.schema("seq_no BIGINT, message STRING, event_time TIMESTAMP").parquet(out + "/relay")

    table = feed.stream_table(rows, keep=["seq_no"])
    land(0)  # there before the first start, so never relayed
    for part, parts in ((1, "1"), (3, "1, 2, 3")):
        process = relay(package, landing, out)
        wait_for(lambda: os.path.exists(out + "/_checkpoints/start_position.txt"))
        land(part)
        wait_for(lambda: os.path.isdir(out + "/relay/_spark_metadata") and relayed().count() == table.where(f"seq_no % 4 IN ({parts})").count())
        process.send_signal(signal.SIGTERM)
        assert process.wait(60) == 0
        if part == 1:
            land(2)  # lands while the job is stopped
    found = relayed().collect()
    assert sorted(map(str, found)) == sorted(map(str, table.where("seq_no % 4 > 0").collect()))


def test_archive_and_tap_need_a_topic(spark, tmp_path):
    for job in ("archive", "tap"):
        with pytest.raises(ValueError):
            live.start(spark, job, str(tmp_path), str(tmp_path / "out"))


def test_archive_follows_landed_messages(spark, odd_dir, tmp_path):
    source, out = str(tmp_path / "landing"), str(tmp_path / "out")
    messages = spark.read.parquet(f"{odd_dir}/broker_messages.parquet")
    messages.write.parquet(source)
    queries = live.start(spark, "archive", source, out, start="earliest", topic="olb.auth.logs", interval="1 second")
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert spark.read.parquet(out + "/records").count() == messages.where("topic = 'olb.auth.logs' AND value IS NOT NULL").count()
