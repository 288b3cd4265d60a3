"""Running restartable streaming queries.

Each query has its own checkpoint folder: offsets and the file sink's commit log live there, so a query
stopped at any point (cleanly or killed) and started again on the same checkpoint neither loses nor repeats
output. ``trigger`` decides how often micro-batches run: every micro-batch is a checkpoint, and file sinks
close their part files at the end of each micro-batch, which bounds part-file age and idleness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Checkpoint (micro-batch) intervals of the enrichment and archive jobs.
CHECKPOINT_INTERVAL = "60 seconds"


def start_file_sink(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    trigger: dict | None = None,
    max_records_per_file: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start an append-mode file sink (exactly once through its commit log).

    ``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"processingTime": "60 seconds"}`` for a running
    job (the default) or ``{"availableNow": True}`` to process what has arrived and stop.
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if fmt == "text":
        writer = writer.option("lineSep", "\n")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL}))
    return writer.start(folder)


def start_console_sink(stream: DataFrame, checkpoint: str, column: str = "console",
                       trigger: dict | None = None) -> StreamingQuery:
    """Print ``column`` of every row as a plain line, in the output of the executor that handles the row.

    No row passes through the driver. Rows without a text print nothing; after a lost task its lines are
    printed again.
    """
    def print_lines(batches):
        for batch in batches:
            lines = batch.column(0).drop_null()
            if len(lines):
                print("\n".join(lines.to_pylist()), flush=True)
            yield batch.slice(0, 0)

    printed = stream.select(column).mapInArrow(print_lines, f"`{column}` STRING")
    writer = printed.writeStream.format("noop").outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": CHECKPOINT_INTERVAL})).start()


def ensure_folder(spark, path: str) -> None:
    """Create ``path`` (on any Hadoop file system) so a stream can start reading a sink folder before its
    first commit."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def await_sink_log(spark, folder: str, timeout_s: float = 600.0, poll_s: float = 2.0) -> bool:
    """Wait until the file sink writing ``folder`` has committed a first micro-batch (its log exists)."""
    import time

    jvm = spark.sparkContext._jvm
    log = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/_spark_metadata")
    fs = log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    deadline = time.monotonic() + timeout_s
    while time.monotonic() < deadline:
        if fs.exists(log):
            return True
        time.sleep(poll_s)
    return False


def run_until_done(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


AVAILABLE_NOW = {"availableNow": True}
