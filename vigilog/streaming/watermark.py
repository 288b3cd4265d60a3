"""Event-time watermark analysis over rows in arrival order.

The watermark a row meets on arrival is the largest event time among the rows that arrived before it, minus
the allowed delay; a row whose event time is behind it is late. Nothing is dropped: this measures lateness.

The running maximum is computed without putting all rows in one task. Rows are cut into contiguous blocks of
the arrival order (quantile bounds of the order column), each block computes its own running maximum in one
task, and the maximum of all earlier blocks comes from a table with one row per block, small by
construction and broadcast to the blocks.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DELAY_SECONDS = 5.0


# Rows that one task orders, about.
BLOCK_ROWS = 1_000_000


def _blocks(df: DataFrame, order_col: str, blocks: int) -> DataFrame:
    """Add ``_block``: contiguous ranges of ``order_col`` holding about the same number of rows."""
    probabilities = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(df.approxQuantile(order_col, probabilities, 0.001))) if blocks > 1 else []
    if not bounds:
        return df.withColumn("_block", F.lit(0))
    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    keyed = df.withColumn("_order_d", F.col(order_col).cast("double"))
    # Casting to double keeps the order (ties stay in one block), so blocks remain contiguous.
    bucketed = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_block", handleInvalid="keep").transform(keyed)
    return bucketed.drop("_order_d").withColumn("_block", F.col("_block").cast("int"))


def with_watermark_before(
    df: DataFrame,
    order_col: str = "seq_no",
    time_col: str = "event_time",
    delay_seconds: float = DEFAULT_DELAY_SECONDS,
    blocks: int | None = None,
) -> DataFrame:
    """Add ``watermark_before`` and ``is_late`` to every row (rows with NULL event times included)."""
    blocks = blocks or max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // BLOCK_ROWS))
    blocked = _blocks(df, order_col, blocks)
    earlier = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_prev_local", F.max(time_col).over(earlier))
    per_block = blocked.groupBy("_block").agg(F.max(time_col).alias("_block_max"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_block", F.max("_block_max").over(before).alias("_prev_blocks"))
    joined = local.join(F.broadcast(prefix), "_block", "left")
    prev = F.greatest(F.col("_prev_local"), F.col("_prev_blocks"))
    delay_us = int(round(delay_seconds * 1_000_000))
    watermark = F.timestamp_micros(F.unix_micros(prev) - F.lit(delay_us))
    out = joined.withColumn("watermark_before", watermark)
    out = out.withColumn("is_late", F.coalesce(F.col(time_col) < F.col("watermark_before"), F.lit(False)))
    return out.drop("_block", "_prev_local", "_prev_blocks")


def late_rows_by_hour(marked: DataFrame, arrival_col: str = "arrival_ts", time_col: str = "event_time") -> DataFrame:
    """Per arrival hour: rows, rows with an event time, late rows and the largest lateness in seconds."""
    lateness = (F.unix_micros(F.col("watermark_before")) - F.unix_micros(F.col(time_col))) / 1_000_000.0
    return marked.groupBy(F.date_trunc("hour", F.col(arrival_col)).alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(time_col).alias("timed"),
        F.count_if(F.col("is_late")).cast("bigint").alias("late"),
        F.max(F.when(F.col("is_late"), lateness)).cast("double").alias("max_lateness_s"),
    )
