"""Counting the tokens of every document in flat token files that have no index.

A flat file is one stream of 16-bit ids in which an end-of-document id follows each document. Files are read in
blocks, in parallel: each block finds its separators with one vectorised comparison. A document may start in an
earlier block, so a running scan over the blocks' summaries (separators so far, place of the last one) says where
the first document of each block began and which number it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import storage

BLOCK_IDS = 4 << 20


def count_tokens(files: DataFrame, end_id: int, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document of the flat files listed in ``files`` (``location``, ``ids``: how many it holds).

    Returns ``location, document`` (its number in the file, from 0), ``start`` (its first id's place),
    ``n_tokens`` (without the separator) and ``ended`` (false for ids after the last separator, which are a
    document cut short). Two separators in a row enclose a document of 0 tokens; an empty file has no documents.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = storage.file_system(row["location"])
                first = row["block"] * block_ids
                count = min(block_ids, row["ids"] - first)
                with fs.open_input_file(path) as file:
                    file.seek(2 * first)
                    ids = np.frombuffer(file.read(2 * count), "<u2")
                ends = np.flatnonzero(ids == end_id) + first
                cut = first + count == row["ids"] and ids[-1] != end_id
                places = np.append(ends, row["ids"]) if cut else ends
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["location"]]), pa.array([row["block"]], pa.int64()), pa.array([bool(cut)]),
                     pa.array([places.tolist()], pa.list_(pa.int64()))], ["location", "block", "cut", "ends"])

    session.ship_package(files.sparkSession)
    last = F.expr(f"CAST((ids - 1) DIV {block_ids} AS BIGINT)")
    blocks = files.where("ids > 0").select("location", "ids", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("block"))
    tasks = max(1, blocks.count())
    found = storage.save(blocks.repartition(tasks).mapInArrow(
        scan, "location STRING, block BIGINT, cut BOOLEAN, ends ARRAY<BIGINT>"), "separators")
    before = Window.partitionBy("location").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.select("location", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    scanned = summary.select("location", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                             F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"))
    ends = found.where(F.size("ends") > 0).join(scanned, ["location", "block"])
    starts = F.expr("transform(ends, (e, i) -> IF(i = 0, previous, ends[i - 1]) + 1)")
    each = ends.select("location", "earlier", "cut", F.size("ends").alias("n"),
                       F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "at"))
    return each.select("location", (F.col("earlier") + F.col("i")).alias("document"), F.col("at.start").alias("start"),
                       (F.col("at.end") - F.col("at.start")).alias("n_tokens"),
                       (~(F.col("cut") & (F.col("i") == F.col("n") - 1))).alias("ended"))
