"""Line-file writes of raw log values: plain folders, daily folders, hourly buckets and size-bounded part files.

Each function writes to ``out`` (a new folder below the shared folder by default) and returns what a reader
of that folder sees, read back as text, so the round trip is part of the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog import session
from vigilog.operators import records as R
from vigilog.sinks import files as K
from vigilog.sources import streams as SRC
from vigilog.sources.tables import read_table, table_path, table_schema
from vigilog.streaming import runner

DAY_COLS = ["year", "month", "day"]


def _values(spark: SparkSession, folder: str, table: str) -> DataFrame:
    session.configure(spark)
    return R.drop_blank(read_table(spark, folder, table).select("value"))


def line_file_write(spark: SparkSession, folder: str, out: str | None = None, streaming: bool = False) -> DataFrame:
    """Append each non-blank auth log value as one UTF-8 line under ``out``; return the lines read back.

    ``streaming`` runs the same write as a checkpointed file-sink query over the landed stream.
    """
    out = out or session.run_dir(spark, "lines")
    if streaming:
        session.configure(spark)
        stream = SRC.read_file_stream(spark, table_path(folder, "auth_stream") + "*",
                                      table_schema(spark, folder, "auth_stream"), start=SRC.EARLIEST)
        rows = R.drop_blank(stream.select("value")).select(F.col("value").alias("line"))
        runner.run_until_done(runner.start_file_sink(rows, out + "/data", out + "/_checkpoints/data", fmt="text",
                                                     trigger=runner.AVAILABLE_NOW))
    else:
        K.write_lines(_values(spark, folder, "auth_stream"), out + "/data", line="value",
                      max_records_per_file=K.records_per_file())
    return K.read_lines(spark, out + "/data")


def daily_partition_write(spark: SparkSession, folder: str, now: Column | None = None,
                          out: str | None = None) -> DataFrame:
    """Write non-blank auth log values under ``year=/month=/day=`` of ``now``'s UTC date, whatever the records
    hold; read back with the folder values as zero-padded text."""
    out = out or session.run_dir(spark, "daily")
    now = F.current_timestamp() if now is None else now
    rows = K.with_daily_folders(_values(spark, folder, "auth_stream"), now)
    K.write_lines(rows, out, line="value", partition_by=DAY_COLS, max_records_per_file=K.records_per_file())
    return K.read_lines(spark, out, DAY_COLS)


def hourly_bucket_write(spark: SparkSession, folder: str, now: Column | None = None,
                        out: str | None = None) -> DataFrame:
    """Write non-blank activity log values under ``bucket=yyyy-MM-dd--HH`` of ``now``'s UTC hour."""
    out = out or session.run_dir(spark, "hourly")
    now = F.current_timestamp() if now is None else now
    rows = K.with_hourly_bucket(_values(spark, folder, "activity_stream"), now)
    K.write_lines(rows, out, line="value", partition_by=["bucket"], max_records_per_file=K.records_per_file())
    return K.read_lines(spark, out, ["bucket"])


def with_part_number(lines: DataFrame, max_bytes: int) -> DataFrame:
    """``line, part`` of ``(line)``: the part of each task's output, in steps of ``max_bytes``, where a line begins.

    A part exceeds ``max_bytes`` by less than one line, its newline included.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(0)).to_numpy(zero_copy_only=False).astype("int64") + 1
            ends = written + sizes.cumsum()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((ends - sizes) // max_bytes)], ["line", "part"])
            written = int(ends[-1]) if len(ends) else written

    return lines.select("line").mapInArrow(number, "line STRING, part BIGINT")


def part_file_report(spark: SparkSession, out: str) -> DataFrame:
    """One row per committed part file under ``out``: file name, lines and bytes (UTF-8, newlines included)."""
    lines = spark.read.text(out).select(F.input_file_name().alias("file_name"), F.col("value"))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("value") + 1).cast("bigint").alias("bytes"),
    )


def rolling_file_write(spark: SparkSession, folder: str, max_bytes: int = K.MAX_FILE_BYTES,
                       max_age: str = "5 minutes", idle: str = "1 minute", out: str | None = None,
                       streaming: bool = False, trigger: dict | None = None) -> DataFrame:
    """Write non-blank activity log values as line files bounded by ``max_bytes``; report each part file.

    Size: parts are numbered by :func:`with_part_number` and written to a folder for each number. Age and idleness: a streaming run closes its
    part files at the end of every micro-batch, so with ``trigger=roll_trigger(max_age, idle)`` no file stays
    open longer than either (the default runs over what has arrived and stops). Committed files are never
    renamed or deleted.
    """
    out = out or session.run_dir(spark, "rolling")
    if streaming:
        session.configure(spark)
        stream = SRC.read_file_stream(spark, table_path(folder, "activity_stream") + "*",
                                      table_schema(spark, folder, "activity_stream"), start=SRC.EARLIEST)
        rows = R.drop_blank(stream.select("value")).select(F.col("value").alias("line"))
        q = runner.start_file_sink(with_part_number(rows, max_bytes), out + "/data", out + "/_checkpoints/data", fmt="text",
                                   partition_by=["part"], trigger=trigger or runner.AVAILABLE_NOW)
        runner.run_until_done(q)
    else:
        values = _values(spark, folder, "activity_stream").select(F.col("value").alias("line"))
        K.write_lines(with_part_number(values, max_bytes), out + "/data", partition_by=["part"])
    return part_file_report(spark, out + "/data")


def roll_trigger(max_age: str = "5 minutes", idle: str = "1 minute") -> dict:
    """The processing-time trigger that closes part files before they are ``max_age`` old or ``idle`` idle."""
    return {"processingTime": min([max_age, idle], key=_seconds)}


def _seconds(interval: str) -> float:
    amount, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]
    return float(amount) * scale
