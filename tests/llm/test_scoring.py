"""The Bloom-filter language model against exact counts, on texts made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from vigilog.llm import bloom_scoring

TEXTS = [None, "", " \t", "The cat sat on THE mat", "the cat sat on the dog", "É é nul\x00 日本語 テキスト", "a " * 5000, "odd" * 2000]
UNSEEN = ["the cat sat on the mat", "mat the on sat cat the", "new words only"]


def tokens(text: str | None) -> list[str]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low) + ["</s> "]


@pytest.mark.parametrize("common, block", [(1 << 20, 1 << 24), (3, 2000), (0, 200)])
def test_counts_and_base_scores_are_exact(spark, monkeypatch, common, block):
    monkeypatch.setattr(bloom_scoring, "COMMON_WORDS", common)
    monkeypatch.setattr(bloom_scoring, "BLOCK_TEXT_BYTES", block)
    train = spark.createDataFrame([(t, 0) for t in TEXTS * 3], "text STRING, n INT").repartition(3)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + UNSEEN)], "doc_id INT, text STRING, known STRING")
    found = {r.doc_id: r for r in bloom_scoring.score_texts(docs, train).collect()}
    held = Counter(t for text in TEXTS * 3 for t in tokens(text))
    total, size = sum(held.values()), sum(held.values()) + len(held) + 1
    for i, text in enumerate(TEXTS + UNSEEN):
        own = tokens(text)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(held[t] > 0 for t in own), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((held[t] + 1) / size) for t in own), rel=1e-9)
        assert found[i].score < 0
    n = len(TEXTS)
    assert found[n].score > found[n + 1].score > found[n + 2].score * 3  # the order of words matters


def test_filter_gives_back_levels_of_counts():
    rng = np.random.default_rng(1)
    grams = np.unique(rng.integers(0, 1 << 63, 60_000, dtype=np.uint64))
    counts = rng.geometric(0.02, len(grams) // 2)
    packed = bloom_scoring.build_filter(grams[::2][:len(counts)], counts)
    found = bloom_scoring.counts_in(packed, grams[::2][:len(counts)])
    level = np.floor(np.log2(counts)) + 1
    exact = 0.75 * 2 ** level - 0.5
    assert (found >= exact).all() and (found == exact).mean() > 0.95
    assert (bloom_scoring.counts_in(packed, grams[1::2]) == 0).mean() > 0.95


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id BIGINT, text STRING")
    assert bloom_scoring.score_texts(docs.limit(0), docs).collect() == []
    row = bloom_scoring.score_texts(docs, docs.limit(0)).head()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
