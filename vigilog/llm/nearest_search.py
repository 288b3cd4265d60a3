"""Nearest neighbours of many query vectors among all vectors, by one-bit codes and exact reranking.

Vectors are dealt into blocks that every block of queries visits. In a visit, codes
(:mod:`vigilog.llm.binary_codes`) bound each distance from both sides: a vector whose lower bound lies above the
k-th smallest upper bound can't be among the k nearest, and only the others are measured exactly. A visit reports
k rows per query at most, so the last step merges short lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm.binary_codes import Codes, usable

BLOCK_VECTORS, BLOCK_QUERIES = 8192, 1024
BOUND = 4.0


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``(vec_id, embedding)`` for which ``queries`` is true.

    Returns ``query_id, rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller
    vec_id, and with fewer candidates all are returned. Vectors that are null, zero or hold null or non-finite
    components take no part; vectors are compared with those of equal length. Of query rows that share a vec_id one
    is used, and rows with the query's vec_id are no candidates.
    """
    def search(group: pa.Table) -> pa.Table:
        asked = group.column("asked").to_numpy()
        ids = group.column("vec_id").to_numpy()
        raw = pa.concat_arrays([c.flatten() for c in group.column("embedding").chunks]).to_numpy().reshape(len(ids), -1)
        base, base_ids, out = raw[~asked], ids[~asked], []
        if len(base) and asked.any():
            norms, wanted = np.linalg.norm(base, axis=1), np.linalg.norm(raw[asked], axis=1)
            codes = Codes(base / norms[:, None])
            cosines = codes.estimate(raw[asked] / wanted[:, None])
            for query, query_id, norm, cosine in zip(raw[asked], ids[asked], wanted, cosines):
                middle, slack = norm ** 2 + norms ** 2 - 2 * norm * norms * cosine, 2 * BOUND * norm * norms * codes.deviation
                other = base_ids != query_id
                upper = np.where(other, middle + slack, np.inf)
                limit = np.partition(upper, k - 1)[k - 1] if len(upper) > k else np.inf
                near = np.flatnonzero(other & (middle - slack <= limit))
                score = np.sqrt(((base[near] - query) ** 2).sum(axis=1))
                best = np.lexsort((base_ids[near], score))[:k]
                out.append((np.full(len(best), query_id), base_ids[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    session.ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.transform("embedding", lambda x: x.cast("double")).alias("embedding"),
                          F.coalesce(queries, F.lit(False)).alias("asked"))
    rows = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).withColumn("dim", F.size("embedding"))
    count = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    blocks, visits = max(1, -(-count[0] // BLOCK_VECTORS)), max(1, -(-count[1] // BLOCK_QUERIES))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # Vectors of a block go to all visits, queries of a visit to all blocks.
    spot = F.xxhash64("vec_id", "embedding")
    base = rows.withColumns({"asked": F.lit(False), "block": F.pmod(spot, F.lit(blocks)).cast("int")}).withColumn("visit", every(visits))
    asking = rows.where("asked").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).select(
        "vec_id", "embedding", F.lit(True).alias("asked"), F.size("embedding").alias("dim"), every(blocks).alias("block"),
        F.pmod(F.xxhash64("vec_id"), F.lit(visits)).cast("int").alias("visit"))
    found = base.unionByName(asking).groupBy("dim", "block", "visit").applyInArrow(
        search, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
