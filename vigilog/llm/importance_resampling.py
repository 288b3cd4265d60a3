"""Drawing documents that resemble a target collection, by importance weights of hashed n-grams.

A text's words and their offsets come from a pre-tokenizer that needs no training: one pattern splits the text with A-Z
in lower case. Windows of ``size`` neighbouring words are counted in ``buckets`` by the CRC of their text. The counts of
all documents and of the target give every bucket a gain; a document's weight is the sum of its windows' gains. Adding
Gumbel noise and taking the highest scores draws documents without replacement, in proportion to their importance.

Texts are read once: each document's buckets are stored, and both the counts and the weights come from them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import storage
from vigilog.llm.ordering import numbered

# Words are runs of ASCII digits and letters (lower-cased before) and all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SLICE_CHARACTERS = 1 << 20
REMEMBERED_WINDOWS = 1 << 20


class _Buckets(dict):
    """The bucket of every window's text; remembered, since most windows come again."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, window: str) -> int:
        if len(self) >= REMEMBERED_WINDOWS:
            self.clear()
        self[window] = bucket = crc32(window.encode()) % self.count
        return bucket


def word_slices(text: str, splitter) -> Iterator[list[str]]:
    """The words of a text, some at a time; long texts are cut between words."""
    text, first = text.encode().lower().decode(), 0  # bytes.lower changes A-Z only
    gap = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")
    while first < len(text):
        cut = gap.search(text, first + SLICE_CHARACTERS)
        last = cut.start() if cut else len(text)
        part = text[first:last]
        yield [part[a:b] for _, (a, b) in splitter.pre_tokenize_str(part)]
        first = last


def window_buckets(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """``doc_id, words`` (their number) and ``found`` (the buckets of all windows) of ``(doc_id, text)``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex, pre_tokenizers

        splitter = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)
        bucket_of = _Buckets(buckets)
        for batch in batches:
            words, found = [], []
            for text in batch.column("text"):
                count, own, before = 0, [], []
                for part in word_slices(text.as_py() or "", splitter):
                    count += len(part)
                    part = before + part
                    windows = part if size == 1 else map(" ".join, zip(*(part[k:] for k in range(size))))
                    own.append(np.fromiter(map(bucket_of.__getitem__, windows), np.int32))
                    before = part[len(part) - size + 1:] if len(part) >= size else part
                words.append(count)
                found.append(np.concatenate(own) if own else np.zeros(0, np.int32))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            listed = pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), listed], ["doc_id", "words", "found"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id BIGINT, words BIGINT, found ARRAY<INT>")


def _histogram(found: DataFrame, buckets: int) -> list[int]:
    """How many windows each bucket holds; one row for each bucket reaches the driver."""
    counts = found.select(F.explode("found").alias("bucket")).groupBy("bucket").count().collect()
    held = dict(map(tuple, counts))
    return [held.get(b, 0) for b in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down; counts are raised by one."""
    s, t = sum(source) + len(source), sum(target) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source, target)], np.int64)


def _weighted(found: DataFrame, gains: np.ndarray) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("found")
            ends = listed.offsets.to_numpy() - listed.offsets[0].as_py()
            sums = np.concatenate(([0], np.cumsum(gains[listed.flatten().to_numpy()])))[ends]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("words"), pa.array(np.diff(ends).astype(np.int64)),
                                              pa.array(np.diff(sums))], ["doc_id", "words", "n_features", "weight"])

    return found.mapInArrow(add, "doc_id BIGINT, words BIGINT, n_features BIGINT, weight BIGINT")


def noise(seed: int) -> Column:
    """Gumbel noise of a document, in thousandths: the same for the same seed and doc_id."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, share: float, size: int = 1, buckets: int = 10_000,
             min_words: int = 20, seed: int = 0) -> DataFrame:
    """Draw a ``share`` of the documents that resemble ``target``; both have a ``text``, ``docs`` also a ``doc_id``.

    Returns every document's ``doc_id, n_features`` (windows), ``weight, score`` and ``rank`` (from 1 by falling score, ties
    by smaller doc_id; null if not drawn). Only documents of ``min_words`` or more count towards the share and are drawn.
    A null text has no words. A row without a doc_id has no score and is never drawn. Repeated rows count and are drawn
    each. An empty table gives an empty result.
    """
    session.ship_package(docs.sparkSession)
    found = storage.save(window_buckets(docs, size, buckets), "windows")
    wanted = window_buckets(target.select(F.lit(0).alias("doc_id"), "text"), size, buckets)
    gains = bucket_gains(_histogram(found, buckets), _histogram(wanted, buckets))
    eligible = (F.col("words") >= min_words) & F.col("doc_id").isNotNull()
    draws = math.floor(share * found.where(eligible).count())
    scored = _weighted(found, gains).withColumn("score", F.col("weight") + noise(seed))
    placed = numbered(scored, eligible.desc(), F.col("score").desc(), F.col("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(eligible & (F.col("position") < draws), F.col("position") + 1).alias("rank"))
