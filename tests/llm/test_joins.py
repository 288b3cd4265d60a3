"""Similarity joins and nearest neighbours against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigilog.llm import embedding_dedup, jaccard_join, nearest_search, text_hash

WORDS = [a + b + c for a in "bdkmprst" for b in "aeiou" for c in ("n", "r", "sh", "ck", "m")]


def shingles(text: str | None, size: int) -> frozenset:
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x20\x09-\x0D]+", lower)
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def smallest_reachable(ids: list, links: list[tuple[int, int]]) -> list:
    """For each row the smallest id of its component."""
    root = list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[find(a)] = find(b)
    least: dict = {}
    for i, value in enumerate(ids):
        least[find(i)] = min(value, least.get(find(i), value))
    return [least[find(i)] for i in range(len(ids))]


def linked_texts(rows: list[tuple[int, str | None]], size: int, percent: int) -> list[tuple]:
    sets = [shingles(t, size) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    ids = [i for i, _ in rows]
    return sorted(zip(ids, map(len, sets), smallest_reachable(ids, links)))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Groups of edited copies, some large, between unrelated texts and odd ones."""
    rng, rows = np.random.default_rng(1), []
    for group in range(40):
        base = list(rng.choice(WORDS, rng.integers(5, 150)))
        for _ in range(40 if group == 0 else rng.integers(1, 5)):
            words = list(base)
            for _ in range(rng.integers(0, 4)):
                words[rng.integers(len(words))] = str(rng.choice(WORDS))
            rows.append((int(rng.integers(10_000)), " ".join(words)))
    rows += [(-3, None), (-2, ""), (-1, " \t\n"), (20_000, "One"), (20_001, "one"), (20_002, "one two"),
             (20_003, "é ü x 日本"), (20_004, "É ü x 日本"), (20_005, " ".join(WORDS * 300)), rows[0], rows[0]]
    return rows


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_linked_documents_match_brute_force(spark, texts, size, percent):
    # Further columns with the names used inside the join must not matter.
    docs = spark.createDataFrame([(*r, "x", None) for r in texts], "doc_id BIGINT, text STRING, keys STRING, digest STRING")
    found = jaccard_join.similar_documents(docs, size, percent)
    assert sorted(map(tuple, found.collect())) == linked_texts(texts, size, percent)


def test_large_blocks_are_split_without_losing_links(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 7)
    docs = spark.createDataFrame(texts, "doc_id BIGINT, text STRING")
    assert sorted(map(tuple, jaccard_join.similar_documents(docs, 4, 85).collect())) == linked_texts(texts, 4, 85)


def test_shingles_with_nearly_equal_hashes_count_apart():
    # The hashes of these two words agree in their upper 44 bits.
    data = np.frombuffer(b"12825220 13337472", np.uint8)
    sets, begins = text_hash.shingle_sets(data, np.array([0, len(data)]), 1)
    assert len(sets) == 2 and begins.tolist() == [0, 2]


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(n, t) for n, (_, t) in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id BIGINT, text STRING, key STRING")
    kept = jaccard_join.one_of_each(docs).collect()
    groups = {i: component for i, _, component in linked_texts(rows, 5, 80)}
    assert sorted(groups[r.doc_id] for r in kept) == sorted(set(groups.values()))


def test_joins_of_empty_tables(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], "doc_id BIGINT, text STRING")).count() == 0
    vectors = spark.createDataFrame([], "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    assert embedding_dedup.near_duplicates(vectors).count() == 0
    assert nearest_search.nearest(vectors, F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    rng, rows = np.random.default_rng(2), []
    for group in range(120):
        base = rng.standard_normal(32)
        for _ in range(60 if group == 0 else rng.integers(1, 5)):
            vector = (base + rng.standard_normal(32) * rng.choice([0, 0.1, 0.25, 0.5])).astype(np.float32)
            rows.append((len(rows), vector.tolist(), [0, 1, None][min(2, int(rng.integers(12)) // 5)]))
    n = len(rows)
    return rows + [(n, None, 1), (n + 1, [0.0] * 32, 1), (n + 2, [math.nan] + [1.0] * 31, 1), (n + 3, [None] + [1.0] * 31, 1),
                   (n + 4, [math.inf] * 32, 0), (n + 5, [1.0, 2.0], 0), (n + 6, [], 0), (n + 7, rows[5][1], rows[5][2])]


def ready(vector) -> np.ndarray | None:
    if not vector or None in vector or not np.isfinite(vector).all() or not np.any(vector):
        return None
    return np.array(vector, np.float64)


def test_near_embeddings_match_brute_force(spark, vectors):
    found = embedding_dedup.near_duplicates(spark.createDataFrame(vectors, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"), 0.93)
    raw, links = [ready(v) for _, v, _ in vectors], []
    for i, a in enumerate(raw):
        for j, b in enumerate(raw[:i]):
            if a is not None and b is not None and len(a) == len(b) and vectors[i][2] == vectors[j][2] is not None:
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.93:
                    links.append((i, j))
    count = np.bincount(np.array(links).ravel(), minlength=len(vectors)).tolist()
    component = smallest_reachable(list(range(len(vectors))), links)
    want = [(i, count[i], component[i], component[i] == i) for i in range(len(vectors))]
    assert sorted(map(tuple, found.collect())) == want


def test_near_embeddings_that_meet_by_keys_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MOVE_COST", 1)  # keys have signs, as for large labels
    assert embedding_dedup.key_shape(len(vectors) // 3, 0.93)[0] > 0
    test_near_embeddings_match_brute_force(spark, vectors)


def test_nearest_vectors_match_brute_force(spark, vectors, monkeypatch):
    monkeypatch.setattr(nearest_search, "BLOCK_VECTORS", 100)  # several blocks, as in a large table
    monkeypatch.setattr(nearest_search, "BLOCK_QUERIES", 10)
    table = spark.createDataFrame(vectors, "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT")
    found: dict = {}
    for r in sorted(nearest_search.nearest(table, F.col("vec_id") % 10 == 0, k=10).collect()):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    raw, hits, total = {i: ready(v) for i, v, _ in vectors}, 0, 0
    queries = [i for i in raw if i % 10 == 0 and raw[i] is not None]
    assert sorted(found) == queries
    for i in queries:
        near = sorted((float(np.sqrt(((raw[j] - raw[i]) ** 2).sum())), j) for j in raw
                      if j != i and raw[j] is not None and len(raw[j]) == len(raw[i]))[:10]
        assert [rank for rank, _, _ in found[i]] == list(range(1, len(near) + 1))
        for _, j, score in found[i]:
            assert score == pytest.approx(np.linalg.norm(raw[j] - raw[i]), abs=1e-12)
        hits, total = hits + len({j for _, j in near} & {j for _, j, _ in found[i]}), total + len(near)
    assert hits >= 0.99 * total
