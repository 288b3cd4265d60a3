"""Numbering rows in a total order without bringing them together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog.llm import storage

# monotonically_increasing_id counts the rows of a task in its lower bits; the task's number stands above them.
TASK_BITS = 33


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``position``, each row's place in ``order`` from 0.

    Ranges of the order are sorted apart from each other and stored; only their sizes are added up in one place.
    Rows alike in ``order`` are numbered in any order, but stay as numbered.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = storage.save(ranged.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")), "ordered")
    sizes = stored.groupBy(F.shiftright("at", TASK_BITS).alias("task")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.shiftleft("task", TASK_BITS)).alias("shift"))
    placed = stored.join(F.broadcast(starts), F.shiftright("at", TASK_BITS) == F.col("task"))
    return placed.select("row.*", (F.col("at") + F.col("shift")).alias("position"))
