"""Importance resampling against a plain version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from tokenizers import Regex, pre_tokenizers

from vigilog.llm import importance_resampling

TEXTS = [None, "", "...", "ONE two\tthree-Four 5", "É é İ ß Straße 日本語 テキスト\x00nul", "a" * 3000, "the cat sat on the mat " * 6,
         "The Dog, the dog!", "the cat sat on the mat " * 6, "x y " * 40_000]
TARGET = ["the cat sat", None, "on the mat the end", "straße"]


def plain(rows, target, share, size, buckets, least, seed):
    """The result for rows of ``(doc_id, text)``, written down step by step."""
    def windows(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(importance_resampling.WORD, low)
        found = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
        return len(words), [crc32(w.encode()) % buckets for w in found]

    docs = {i: windows(t) for i, t in rows}
    source, wanted = (Counter(b for _, found in x for b in found) for x in (docs.values(), map(windows, target)))
    s, t = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in source}
    out = {}
    for i, (_, found) in docs.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, (n, _) in docs.items() if n >= least), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:math.floor(share * len(able))], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


@pytest.mark.parametrize("size", [1, 2, 3])
def test_matches_a_plain_version(spark, size):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(60)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id BIGINT, text STRING, words INT").repartition(4)
    target = spark.createDataFrame([(t,) for t in TARGET], "text STRING")
    found = importance_resampling.resample(docs, target, share=0.4, size=size, buckets=97, min_words=5, seed=7)
    want = plain(rows, TARGET, 0.4, size, 97, 5, 7)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found.collect()} == want
    assert sum(v[3] is not None for v in want.values()) > 5


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(importance_resampling, "SLICE_CHARACTERS", 10)
    splitter = pre_tokenizers.Split(Regex(importance_resampling.WORD), behavior="removed", invert=True)
    text = "one, two three " + "x" * 40 + " É-four five..."
    parts = list(importance_resampling.word_slices(text, splitter))
    assert sum(parts, []) == ["one", "two", "three", "x" * 40, "É", "four", "five"] and len(parts) > 2


def test_rows_without_an_id_and_empty_tables(spark):
    target = spark.createDataFrame([("a b",)], "text STRING")
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id BIGINT, text STRING")
    found = importance_resampling.resample(docs, target, share=1.0, min_words=1).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (1, 1), (1, 2)]
    assert importance_resampling.resample(docs.limit(0), target.limit(0), share=1.0).collect() == []
