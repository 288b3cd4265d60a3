"""Summaries against brute-force Python over the same rows (hot keys and replays included)."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from vigilog.plans import  topic_reports

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")


def _event_day(obj):
    ts = obj.get("@timestamp")
    if isinstance(ts, str) and ISO.match(ts):
        try:
            return dt.datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S.%fZ").date()
        except ValueError:
            return None
    return None


def test_topic_preview(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/broker_messages.parquet").where("topic = 'olb.activity.logs'").collect()
    first = sorted(rows, key=lambda r: (r.partition, r.offset))[:5]
    got = topic_reports.topic_message_preview(spark, odd_dir).collect()
    assert [(r.partition, r.offset) for r in got] == [(r.partition, r.offset) for r in first]
    for g, r in zip(got, first):
        want = None if r.value is None else bytes(r.value).decode("utf-8", errors="replace")[:300]
        assert g.value_text == want
