"""Near-duplicate embeddings: pairs with the same label whose cosine reaches a threshold.

Equal vectors count once, with their number. The others meet in blocks by label and by keys of random hyperplane
signs; the number of signs in a key follows from the number of vectors, so that comparing and moving them takes
the least work, and the number of keys makes a link at the threshold miss all of them with a probability below
``MISS``. For small labels, one block holds the whole label. In a block, one-bit codes estimate every cosine
(:mod:`vigilog.llm.binary_codes`); only pairs whose upper bound reaches the threshold are computed exactly.

Blocks are split into chunks of ``CHUNK`` vectors that meet pairwise, so a task's size is bounded. A block reports
the number of links and one neighbour of each vector, never its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import storage
from vigilog.llm.binary_codes import Codes, usable
from vigilog.llm.components import components

MISS = 1e-5
CHUNK = 2048
# Moving a vector to another block costs about as much as estimating so many cosines.
MOVE_COST = 2000
# How many standard deviations an estimate may be off.
BOUND = 5.0
PAIRS_AT_ONCE = 1 << 16


def key_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """How many signs a key has and how many keys there are, for labels of up to so many vectors."""
    same = 1 - math.acos(cosine) / math.pi

    def keys(signs: int) -> int:
        return math.ceil(math.log(MISS) / math.log(1 - same ** signs)) if signs else 1

    signs = min(range(33), key=lambda s: keys(s) * (vectors / 2 ** s + MOVE_COST))
    return signs, keys(signs)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _with_keys(vectors: DataFrame, signs: int, keys: int) -> DataFrame:
    """Add ``keys``: numbers made of the signs of the vector's products with random directions."""
    def add(batches):
        for batch in batches:
            embeddings = batch.column("embedding")
            flat, size = embeddings.flatten().to_numpy(zero_copy_only=False), np.diff(embeddings.offsets.to_numpy())
            out = np.zeros((len(size), keys), np.int64)
            for dim in np.unique(size) if signs else []:
                rows = np.flatnonzero(size == dim)
                part = flat[np.repeat(size == dim, size)].reshape(len(rows), dim)
                planes = np.random.default_rng(17).standard_normal((dim, keys * signs))
                out[rows] = (part @ planes > 0).reshape(len(rows), keys, signs) @ (1 << np.arange(signs))
            ends = pa.array(np.arange(len(size) + 1, dtype=np.int32) * keys)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(out.ravel()))],
                                             [*batch.schema.names, "keys"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(add, f"{schema}, keys ARRAY<BIGINT>")


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` with equal labels and a cosine of at least ``cosine``.

    Returns one row per vector: ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id that links lead to) and ``kept`` (whether that is its own). Vectors that are null, zero or hold null or
    non-finite components, and those without a label, link with nothing; so do vectors of different lengths. Rows
    that share a vec_id are separate vectors. An empty table gives an empty result.
    """
    def compare(group: pa.Table) -> pa.Table:
        first = group.column("table")[0].as_py()
        ids, copies = group.column("vector").to_numpy(), group.column("copies").to_numpy()
        chunk, keys, raw = group.column("chunk").to_numpy(), _matrix(group.column("keys")), _matrix(group.column("embedding"))
        norms = np.linalg.norm(raw, axis=1)
        units = raw / norms[:, None]
        order = np.argsort(chunk, kind="stable")
        cut = int((chunk == chunk.min()).sum()) if group.column("part")[0] != group.column("other")[0] else len(ids)
        left, right = order[:cut], order[cut:] if cut < len(ids) else order
        if cut == len(ids) and group.column("part")[0] != group.column("other")[0]:
            right = order[:0]  # the other chunk turned out empty
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        if len(left) and len(right):
            codes = Codes(units[right])
            slack = (BOUND * codes.deviation).astype(np.float32)
            for begin in range(0, len(left), 256):
                rows = left[begin:begin + 256]
                a, b = np.nonzero(codes.estimate(units[rows]) + slack >= cosine)
                a, b = rows[a], right[b]
                if right is order:
                    a, b = a[a < b], b[a < b]
                for at in range(0, len(a), PAIRS_AT_ONCE):
                    i, j = a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE]
                    near = np.einsum("ij,ij->i", raw[i], raw[j]) / (norms[i] * norms[j]) >= cosine
                    i, j = i[near], j[near]
                    new = ~(keys[i, :first] == keys[j, :first]).any(axis=1)  # else an earlier key counted it
                    np.add.at(links, i[new], copies[j[new]])
                    np.add.at(links, j[new], copies[i[new]])
                    for x, y in zip(i.tolist(), j.tolist()):
                        while root[x] != x:
                            root[x] = x = root[root[x]]
                        while root[y] != y:
                            root[y] = y = root[root[y]]
                        root[max(x, y)] = min(x, y)
        while (root != root[root]).any():
            root = root[root]
        some = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"vector": ids[some], "near": ids[root[some]], "links": links[some]})

    session.ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label",
                          F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding"))
    taking_part = usable(F.col("embedding")) & F.col("label").isNotNull()
    rows = rows.withColumn("vector", F.when(taking_part, F.xxhash64("label", "embedding")))
    classes = rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"),
        F.first("label").alias("label"), F.first("embedding").alias("embedding"))
    classes = storage.save(classes, "vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    keyed = _with_keys(classes.select("vector", "copies", "label", "embedding"), *key_shape(largest, cosine))
    each = keyed.select("*", F.size("embedding").alias("dim"), F.posexplode("keys").alias("table", "key"))
    block = ["label", "dim", "table", "key"]
    sizes = each.groupBy(block).count().select(*block, F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("vector", F.lit(1)), F.col("chunks")).cast("int")
    dealt = each.join(sizes, block).withColumn("chunk", chunk).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.withColumns({"part": F.least("chunk", "with"), "other": F.greatest("chunk", "with")})
    found = dealt.groupBy(*block, "part", "other").applyInArrow(compare, "vector BIGINT, near BIGINT, links BIGINT")
    found = storage.save(found, "near-vectors")
    links = found.groupBy("vector").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("vector").alias("a"), F.col("near").alias("b")))
    rooted = classes.select("vector", "least").join(roots, F.col("vector") == F.col("node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root").select("vector", "component")
    facts = classes.select("vector", "copies", "least").join(links, "vector", "left").join(named, "vector", "left")
    out = rows.select("vec_id", "vector").join(facts, "vector", "left")
    component = F.coalesce("component", "least", "vec_id")
    count = F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("bigint")
    return out.select("vec_id", count.alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
