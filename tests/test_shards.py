"""Reading shards live: start positions, restarts and shards that appear later, over a log made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from vigilog.sources import shards
from vigilog.streaming import runner

START = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def made_up_log(ends: dict[str, int]):
    """A maker of clients for shards with one record each second."""
    class Log:
        def ends(self):
            return ends

        def position_at(self, shard, time):
            return min(ends[shard], max(0, int((time - START).total_seconds())))

        def read(self, shard, start, end):
            for i in range(start, end):
                yield i * 10, "k", START + dt.timedelta(seconds=i), f"{shard}{i}"

    return Log


@pytest.mark.parametrize("position, first", [("earliest", 0), ("latest", 5), (START + dt.timedelta(seconds=3), 3)])
def test_every_shard_goes_on_where_it_stood(spark, tmp_path, position, first):
    out = str(tmp_path)
    for ends in ({"a": 5, "b": 5}, {"a": 9, "b": 5}, {"a": 9, "b": 8, "late": 2}, {"a": 9, "b": 8, "late": 2}):
        stream = shards.read_shards(spark, made_up_log(ends), position)
        runner.run_until_done(runner.start_file_sink(stream, out + "/read", out + "/checkpoint", trigger=runner.AVAILABLE_NOW))
    found = spark.read.schema(shards.RECORDS).parquet(out + "/read").collect()
    want = {"a": range(first, 9), "b": range(first, 8), "late": range(2)}
    assert sorted((r.shard_id, r.place, r.seq_no, r.value) for r in found) == [
        (s, i + 1, i * 10, f"{s}{i}") for s, places in want.items() for i in places]
