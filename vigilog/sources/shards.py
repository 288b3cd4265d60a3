"""Reading a sharded record stream live, with one position for each shard.

Spark reads every shard in a task of its own and keeps all positions in the query's checkpoint, so a restart goes on in
each shard where it stood, and shards that appear later are read from their first record. The stream's own client is
passed in: a picklable factory of objects with the methods of :class:`ShardLog`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from vigilog import session
from vigilog.sources.streams import EARLIEST, LATEST

RECORDS = "shard_id STRING, place BIGINT, seq_no BIGINT, partition_key STRING, arrival_ts TIMESTAMP, value STRING"


class ShardLog(Protocol):
    """What a client of a record stream must offer; a position is the number of records before it."""

    def ends(self) -> dict[str, int]:
        """Every shard with the position after its last record."""

    def position_at(self, shard: str, time: dt.datetime) -> int:
        """The position of the shard's first record that arrived at ``time`` or later."""

    def read(self, shard: str, start: int, end: int) -> Iterator[tuple]:
        """``seq_no, partition_key, arrival_ts, value`` of the records from ``start`` up to ``end``, in order."""


class ShardRange(InputPartition):
    """The records of one shard that a micro-batch takes."""

    def __init__(self, shard: str, start: int, end: int):
        self.shard, self.start, self.end = shard, start, end


class ShardReader(DataSourceStreamReader):
    """One task for each shard with new records; offsets are dictionaries of positions."""

    def __init__(self, make_log: Callable[[], ShardLog], start):
        self.make_log, self.start = make_log, start

    def initialOffset(self) -> dict:
        log = self.make_log()
        if self.start == EARLIEST:
            return {shard: 0 for shard in log.ends()}
        return log.ends() if self.start == LATEST else {shard: log.position_at(shard, self.start) for shard in log.ends()}

    def latestOffset(self) -> dict:
        return self.make_log().ends()

    def partitions(self, start: dict, end: dict) -> list[ShardRange]:
        ranges = [ShardRange(shard, start.get(shard, 0), last) for shard, last in sorted(end.items())]
        return [r for r in ranges if r.start < r.end]

    def read(self, partition: ShardRange) -> Iterator[tuple]:
        for place, record in enumerate(self.make_log().read(partition.shard, partition.start, partition.end), partition.start + 1):
            yield (partition.shard, place, *record)


def read_shards(spark: SparkSession, make_log: Callable[[], ShardLog], start=LATEST) -> DataFrame:
    """Stream all shards of a log as ``RECORDS``, where ``place`` counts a shard's records from 1.

    ``start`` (``earliest``, ``latest`` or a time) holds for the first start only; later ones follow the checkpoint.
    """
    session.ship_package(spark)
    first = start if start in (EARLIEST, LATEST) or isinstance(start, dt.datetime) else dt.datetime.fromisoformat(start)

    class ShardSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return RECORDS

        def streamReader(self, schema) -> ShardReader:
            return ShardReader(make_log, first)

    name = f"shards_{uuid.uuid4().hex}"
    spark.dataSource.register(ShardSource)
    return spark.readStream.format(name).load()
