"""A Merkle tree over the rows of a dataset, with a proof for each row.

Rows are grouped into parts (such as languages), each with a tree of its own; the parts' roots are the leaves of one
more tree, whose root stands for the whole dataset. Every node is the SHA-256 of up to ``FAN`` nodes below it.

Only every ``KEPT_LEVELS``-th level is stored. A proof needs the levels between too: going down from the root, each
aligned subtree is built again from its stored descendants, hands every one of them the siblings on its way up, and is
forgotten. A task holds one subtree of ``FAN ** KEPT_LEVELS`` nodes, whatever the size of the dataset.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilog import session
from vigilog.llm import storage
from vigilog.llm.ordering import numbered

FAN, KEPT_LEVELS = 8, 3
SUBTREE = FAN ** KEPT_LEVELS
NODE = "tree BIGINT, place BIGINT, size BIGINT, digest STRING"
# A step of a proof: what stands before and after a node in the run that is hashed with it.
PATH = "path ARRAY<STRUCT<before: STRING, after: STRING>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels(digests: list[str], size: int) -> list[list[str]]:
    """The levels of one subtree, its stored nodes first; ``size`` is the number of such nodes in the whole tree."""
    found = [digests]
    while size > 1 and len(found) <= KEPT_LEVELS:
        below, size = found[-1], -(-size // FAN)
        found.append([hashlib.sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return found


def _subtrees(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.expr(f"place DIV {SUBTREE}"))


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (``tree, place, size, digest``) and the stored levels above them, up to one node for each tree."""
    def top(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size = table.column("size")[0].as_py()
        root = levels(table.column("digest").to_pylist(), size)[-1]
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // SUBTREE)], "digest": root})

    found = [nodes]
    while not found[-1].where("size > 1").isEmpty():
        above = _subtrees(found[-1].select("tree", "place", "size", "digest")).groupBy("tree", "subtree").applyInArrow(top, NODE)
        found.append(storage.save(above, "tree-level"))
    return found


def proofs(stored: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest of the ``stored`` levels with the ``path`` of every node.

    ``roots`` has the path of each tree's root (``tree, place, path``), which the paths below it go on with. Its other
    columns are handed down too.
    """
    handed = [f for f in roots.schema if f.name not in ("tree", "place")]

    def descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place").drop_columns("subtree")
        rising = levels(nodes.column("digest").to_pylist(), nodes.column("size")[0].as_py())[:-1] if len(nodes) else []
        paths = above.column("path").to_pylist()[:len(nodes)]
        for level in reversed(rising):
            steps = []
            for at in range(len(level)):
                run = at - at % FAN
                steps.append([{"before": "".join(level[run:at]), "after": "".join(level[at + 1:run + FAN])}, *paths[at // FAN]])
            paths = steps
        for field in handed:
            kind = above.schema.field(field.name).type
            same = pa.array(above.column(field.name).to_pylist()[:1] * len(nodes), kind)
            nodes = nodes.append_column(field.name, pa.array(paths, kind) if field.name == "path" else same)
        return nodes

    kept = stored[:-1] or stored
    for nodes in reversed(kept):
        below = nodes if nodes is kept[0] else nodes.select("tree", "place", "size", "digest")
        schema = StructType([*below.schema, *handed])
        roots = _subtrees(below).groupBy("tree", "subtree").cogroup(roots.groupBy("tree", "place")).applyInArrow(descend, schema)
        roots = roots if nodes is kept[0] else roots.drop("size", "digest")
    return roots


def fold(digest: Column, path: Column) -> Column:
    """The root that ``digest`` leads to with the siblings of ``path``."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a proof, from the row up to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def build_manifest(rows: DataFrame) -> DataFrame:
    """Prove every row of ``(doc_id, part, leaf)``; further columns stay.

    Adds ``subroot`` (root of the part's tree), ``root`` (of all parts) and ``path``. The rows of a part stand in the
    order of their doc_id (equal ones by their leaf, nulls first), the parts in byte order with null first. A tree of one
    row is that row. An empty table gives an empty result.
    """
    session.ship_package(rows.sparkSession)
    part, leaf = F.col("row.part"), F.col("row.leaf")
    placed = numbered(rows.select(F.struct("*").alias("row")), part.asc_nulls_first(), F.col("row.doc_id").asc_nulls_first(), leaf)
    # A part's tree is named by the place of its first row, so trees stand in the order of their parts.
    parts = storage.save(placed.groupBy(part.alias("part")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")), "parts")
    leaves = placed.join(parts, part.eqNullSafe(parts["part"])).select(
        "row", "tree", (F.col("position") - F.col("tree")).alias("place"), "size", leaf.alias("digest"))
    trees = stored_levels(storage.save(leaves, "leaves"))
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    crown = numbered(subroots, F.col("tree")).select(
        F.lit(0).cast("bigint").alias("tree"), F.col("position").alias("place"), F.lit(parts.count()).cast("bigint").alias("size"),
        F.col("subroot").alias("digest"), F.col("tree").alias("part_tree"))
    top = crown.sparkSession.createDataFrame([(0, 0, [])], f"tree BIGINT, place BIGINT, {PATH}")
    roots = proofs(stored_levels(storage.save(crown, "crown")), top).select(
        F.col("part_tree").alias("tree"), F.lit(0).cast("bigint").alias("place"), F.col("digest").alias("subroot"),
        fold(F.col("digest"), F.col("path")).alias("root"), "path")
    return proofs(trees, storage.save(roots, "roots")).select("row.*", "subroot", "root", "path")
