"""The typed JSON stream table ``(message STRING, event_time TIMESTAMP)`` over JSON lines.

Each line is read as one JSON object (text after it is ignored). ``event_time`` must be absent, null or a
``yyyy-MM-dd HH:mm:ss`` text with an optional fraction of 1 to 9 digits, read as a UTC wall time cut to
milliseconds; rows that do not fit (blank, not JSON, not an object, other time layouts, impossible dates) are
set aside instead of failing the job. ``message`` is the text of a string, the text of a number or boolean,
the JSON text of an object or array, and NULL when absent or null. Other keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilog.functions import json as J
from vigilog.operators import records as R

TIME_LAYOUT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?$"
TABLE_NAME = "input_table"


def _message(f: J.Field, k: Column) -> Column:
    return (
        F.when(k.isin("absent", "null"), F.lit(None).cast("string"))
        .when(k.isin("object", "array"), f.s)
        .otherwise(J.java_text(f, "", k))
    )


def _event_time(f: J.Field, k: Column) -> Column:
    text = F.when(k == "string", f.s)
    padded = F.when(text.contains("."), F.rpad(text, 29, "0")).otherwise(F.concat(text, F.lit(".000000000")))
    ts = F.try_to_timestamp(padded, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSSSS"))
    return F.date_trunc("millisecond", F.when(text.rlike(TIME_LAYOUT), ts))


def parse_feed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``message``, ``event_time`` and ``accepted`` (whether the row belongs to the stream table)."""
    parsed = R.with_lenient_parse(df, value)
    read = J.read_fields(parsed, F.col(R.PARSED), {
        "message": ("message", _message),
        "event_time": ("event_time", _event_time),
        "_time_kind": ("event_time", lambda f, k: k),
    })
    is_obj = J.is_object(F.col(value), F.col(R.PARSED))
    time_ok = F.col("_time_kind").isin("absent", "null") | F.col("event_time").isNotNull()
    return read.withColumn("accepted", is_obj & F.coalesce(time_ok, F.lit(False))).drop("_time_kind", R.PARSED)


def stream_table(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The accepted rows as the typed table (``keep`` columns first, then ``message``, ``event_time``)."""
    parsed = parse_feed(df)
    return R.filter_parsed(parsed, F.col("accepted")).select(*(keep or []), "message", "event_time")


def rejected_rows(df: DataFrame) -> DataFrame:
    """The rows set aside by the stream table, unchanged."""
    parsed = parse_feed(df)
    return R.filter_parsed(parsed, ~F.col("accepted")).select(*df.columns)


def register_stream_table(spark: SparkSession, df: DataFrame, name: str = TABLE_NAME,
                          keep: list[str] | None = None) -> DataFrame:
    """Register the typed table of ``df`` (batch or streaming) as a temporary view named ``name``."""
    table = stream_table(df, keep)
    table.createOrReplaceTempView(name)
    return table
