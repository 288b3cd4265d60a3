"""The command-line runner finds every job and report and runs one."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from vigilog import __main__ as cli


def test_lists_jobs_and_reports():
    names = cli.jobs()
    for expected in ("risk_level_counts", "activity_enrichment_job", "feed_relay_job", "delivery_summary",
                     "rolling_file_write", "resent_payloads"):
        assert expected in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_report_to_a_folder(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "levels")
    assert cli.main(["risk_level_counts", "--tables", tiny_dir, "--out", out]) == 0
    assert os.path.isdir(out)
    assert spark.read.parquet(out).count() >= 1


def test_settings_reach_the_job(spark, odd_dir, tmp_path):
    out = str(tmp_path / "archive")
    assert cli.main(["topic_archive_job", "--tables", odd_dir, "--out", str(tmp_path / "rows"), "--set", f"out={out}",
                     "--set", "topic=olb.auth.logs", "--set", "echo=false", "--set", "now=2025-01-08 02:06:19"]) == 0
    assert {r.topic for r in spark.read.parquet(out + "/records").select("topic").distinct().collect()} == {"olb.auth.logs"}
    assert os.path.isdir(out + "/lines/bucket=2025-01-08--02") and not os.path.isdir(out + "/_checkpoints/console")
    with pytest.raises(SystemExit):
        cli.main(["topic_archive_job", "--tables", odd_dir, "--set", "colour=red"])


def test_tap_prints_plain_lines_on_executors(spark, odd_dir):
    package = os.path.dirname(os.path.dirname(os.path.abspath(cli.__file__)))
    environment = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false "
                                "--conf spark.ui.showConsoleProgress=false pyspark-shell"}
    ran = subprocess.run([sys.executable, "-m", "vigilog", "topic_tap_job", "--tables", odd_dir, "--set", "label=tap",
                          "--set", "topic=olb.auth.logs"], cwd=package, env=environment, capture_output=True, timeout=300)
    assert ran.returncode == 0
    printed = (ran.stdout + ran.stderr).decode(errors="replace").split("\n")
    messages = spark.read.parquet(f"{odd_dir}/broker_messages.parquet").where("topic = 'olb.auth.logs'")
    assert sum(line.startswith("tap> Processed: ") for line in printed) == messages.where(F.col("value").isNotNull()).count()
