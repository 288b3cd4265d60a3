"""The dataset manifest against trees built in plain Python, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from vigilog.llm import merkle_manifest
from vigilog.llm.ordering import numbered


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        below = found[-1]
        found.append([sha(*below[i:i + 8]) for i in range(0, len(below), 8)])
    return found


def plain_siblings(levels: list[list[str]], at: int) -> list[str]:
    out = []
    for level in levels[:-1]:
        run = at - at % 8
        out += [d for i, d in enumerate(level[run:run + 8], run) if i != at]
        at //= 8
    return out


def plain_manifest(rows: list[tuple]) -> dict:
    """``doc_id`` to ``(subroot, root, digest of the siblings)`` for rows of ``(doc_id, part, leaf)``."""
    parts: dict = {}
    for doc_id, part, leaf in sorted(rows, key=lambda r: r[0]):
        parts.setdefault(part, []).append((doc_id, leaf))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: plain_levels([leaf for _, leaf in parts[p]]) for p in order}
    crown = plain_levels([trees[p][-1][0] for p in order])
    return {doc_id: (trees[p][-1][0], crown[-1][0], sha(*plain_siblings(trees[p], i), *plain_siblings(crown, k)))
            for k, p in enumerate(order) for i, (doc_id, _) in enumerate(parts[p])}


# Sizes at, below and above those of whole runs (8) and whole stored subtrees (512), and more parts than one run holds.
@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 1, "ü": 8, "b": 513, "B": 512}, {f"p{i}": i for i in range(1, 12)}])
def test_proofs_match_plain_trees(spark, sizes):
    parts = [part for part, n in sizes.items() for _ in range(n)]
    rows = [((i * 7919) % 100_003, part, sha(str(i))) for i, part in enumerate(parts)]
    frame = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id BIGINT, part STRING, leaf STRING, place STRING").repartition(5)
    found = merkle_manifest.build_manifest(frame).withColumns({
        "proof": merkle_manifest.path_digest(F.col("path")), "folded": merkle_manifest.fold(F.col("leaf"), F.col("path")),
        "changed": merkle_manifest.fold(F.lit(sha("x")), F.col("path"))}).collect()
    assert {r.doc_id: (r.subroot, r.root, r.proof) for r in found} == plain_manifest(rows)
    assert len(found) == len(rows)
    assert all(r.folded == r.root != r.changed and r.place == "kept" for r in found)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id BIGINT, part STRING, leaf STRING"
    rows = [(None, "a", sha("n")), (5, "a", sha("5")), (5, "a", sha("5")), (5, "a", sha("6"))]
    found = merkle_manifest.build_manifest(spark.createDataFrame(rows, schema))
    verified = found.select("root", merkle_manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(verified) == 4 and all(r.root == r.folded for r in verified)
    assert merkle_manifest.build_manifest(spark.createDataFrame([], schema)).collect() == []


def test_row_digest_tells_nulls_from_texts(spark):
    row = spark.createDataFrame([(7, None, "é-")], "a BIGINT, b STRING, c STRING")
    assert row.select(merkle_manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).head()[0] == sha("1:7-3:é-")


def test_numbering_follows_the_order(spark):
    rows = [(i % 10, i) for i in range(500)]
    found = numbered(spark.createDataFrame(rows, "k INT, v INT").repartition(7), F.col("k").desc(), F.col("v")).collect()
    assert [(r.k, r.v) for r in sorted(found, key=lambda r: r.position)] == sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted(r.position for r in found) == list(range(500))
