"""Following a live source until told to stop: the relay, archive and tap jobs started from settings.

A job started again on the same output folder goes on where it stood: from its checkpoint, never from a new latest
position.
"""

from __future__ import annotations

import signal
import threading

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vigilog import session
from vigilog.functions import text as T
from vigilog.plans import feed_jobs, stream_jobs
from vigilog.sources import streams as SRC
from vigilog.streaming import runner

JOBS = ("relay", "archive", "tap")
FEED_SCHEMA = "seq_no BIGINT, arrival_ts TIMESTAMP, value STRING"
MESSAGE_SCHEMA = "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY, timestamp TIMESTAMP"


def start(spark: SparkSession, job: str, source: str, out: str, start=SRC.LATEST, topic: str | None = None,
          options: dict[str, str] | None = None, interval: str = "10 seconds") -> list[StreamingQuery]:
    """Start ``job`` (one of ``JOBS``) on ``source`` and write below ``out``.

    ``source`` is ``kafka://host:port,host:port`` (with Spark's Kafka connector; ``options`` go to its client) or a folder
    where Parquet files of messages land (feed lines for the relay). ``topic`` is needed for all but landed feed lines.
    """
    if job not in JOBS:
        raise ValueError(f"{job!r} is none of {', '.join(JOBS)}")
    kafka = source.startswith("kafka://")
    if topic is None and (kafka or job != "relay"):
        raise ValueError(f"the {job} job needs a topic")
    session.configure(spark)
    if kafka:
        servers = source.removeprefix("kafka://")
        stream = SRC.read_kafka(spark, SRC.kafka_options(servers, topic, start=start, security=options))
        if job == "relay":
            stream = stream.select(F.col("offset").alias("seq_no"), T.decode_utf8(F.col("value")).alias("value"))
    else:
        relay = job == "relay"
        schema = StructType.fromDDL(FEED_SCHEMA if relay else MESSAGE_SCHEMA)
        runner.ensure_folder(spark, source)
        stream = SRC.read_file_stream(spark, source, schema, start=start, checkpoint=f"{out}/_checkpoints",
                                      time_column="arrival_ts" if relay else "timestamp")
    trigger = {"processingTime": interval}
    if job == "relay":
        return feed_jobs.start_feed_relay(stream, out, trigger=trigger)
    starter = stream_jobs.start_topic_archive if job == "archive" else stream_jobs.start_topic_tap
    return starter(stream, out, topic, trigger=trigger)


def follow(queries: list[StreamingQuery], stop: threading.Event | None = None) -> None:
    """Keep ``queries`` running until ``stop`` is set, by default by an interrupt or a request to terminate.

    A query that fails ends the others too and its error is raised.
    """
    if stop is None:
        stop = threading.Event()
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stop.set())
    while not stop.wait(0.5) and all(q.isActive for q in queries):
        pass
    failed = [q.exception() for q in queries if not q.isActive and q.exception()]
    for q in queries:
        q.stop()
    if failed:
        raise failed[0]
