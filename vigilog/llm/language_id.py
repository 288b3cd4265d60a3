"""Language identification with a convolutional network over bytes, trained here on labelled texts.

Texts are cut into windows of ``WINDOW`` bytes. Filters of several widths slide over each window, the largest
response of each filter is kept, and a softmax layer turns them into probabilities, which are averaged over all
windows of a text. A filter over one-hot bytes is a table of 256 rows for each of its places, so a convolution is
a sum of table rows; pairs of places are summed once into a table of byte pairs before texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import encoding
from vigilog.llm.training import Adam, labelled_sample

WINDOW = 128
WIDTHS = (2, 4, 6)
FILTERS = 12
# Texts of each language used for training, at most twice as many.
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"
LETTERS = "_has_letter"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts, the last of a text filled up with zeros, and how many each text has."""
    sizes = np.diff(offsets)
    count = -(-sizes // WINDOW)
    out = np.zeros((int(count.sum()), WINDOW), np.uint8)
    first = np.cumsum(count) - count
    out.reshape(-1)[encoding.spread(first * WINDOW, sizes)] = data
    return out, count


class ByteNetwork:
    """The network: ``WIDTHS`` x ``FILTERS`` filters, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.values = {f"filter{w}": (rng.standard_normal((w, 256, FILTERS)) * 0.3).astype(np.float32) for w in WIDTHS}
        self.values["weight"] = (rng.standard_normal((len(WIDTHS) * FILTERS, len(languages))) * 0.1).astype(np.float32)
        self.values["bias"] = np.zeros(len(languages), np.float32)

    def _pairs(self) -> dict[int, np.ndarray]:
        """Each filter's tables for byte pairs: second byte high, first byte low."""
        return {w: (t[1::2, :, None] + t[::2, None, :]).reshape(w // 2, 1 << 16, FILTERS)
                for w in WIDTHS for t in [self.values[f"filter{w}"]]}

    def _responses(self, batch: np.ndarray, tables: dict[int, np.ndarray]) -> Iterator[np.ndarray]:
        pair = batch[:, :-1].astype(np.uint16) | batch[:, 1:].astype(np.uint16) << np.uint16(8)
        for w in WIDTHS:
            size = WINDOW - w + 1
            total = tables[w][0].take(pair[:, :size], axis=0)
            for k in range(1, w // 2):
                total += tables[w][k].take(pair[:, 2 * k:2 * k + size], axis=0)
            yield total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.values["weight"] + self.values["bias"]
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def scorer(self):
        """A function from windows to probabilities."""
        tables = self._pairs()

        def score(batch: np.ndarray) -> np.ndarray:
            parts = [self._softmax(np.concatenate([r.max(axis=1) for r in self._responses(batch[i:i + 256], tables)], axis=1))
                     for i in range(0, len(batch), 256)]
            return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)
        return score

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray]], rate: float = 0.01) -> None:
        """Fit to batches of windows and language numbers."""
        adam = Adam(self.values, rate)
        for batch, truth in batches:
            rows = np.arange(len(batch))
            responses = list(self._responses(batch, self._pairs()))
            places = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
            slope = self._softmax(pooled)
            slope[rows, truth] -= 1
            slope /= len(batch)
            back = (slope @ self.values["weight"].T) * (pooled > 0)
            gradients = {"weight": np.maximum(pooled, 0).T @ slope, "bias": slope.sum(axis=0)}
            for i, (w, place) in enumerate(zip(WIDTHS, places)):
                own, gradient = back[:, i * FILTERS:(i + 1) * FILTERS], np.zeros((w, 256, FILTERS), np.float32)
                for k in range(w):
                    np.add.at(gradient[k], (batch[rows[:, None], place + k], np.arange(FILTERS)), own)
                gradients[f"filter{w}"] = gradient
            adam.step(gradients)


def train_network(docs: DataFrame, labels: DataFrame, each: int = TEXTS_PER_LANGUAGE, steps: int = 500, seed: int = 3) -> ByteNetwork | None:
    """Train on the texts of ``docs`` whose language ``labels`` names (``doc_id, label``); None if there are none."""
    sample = [(t.encode(), y) for t, y in labelled_sample(docs, labels, each)]
    if not sample:
        return None
    languages = sorted({y for _, y in sample})
    texts = [[np.frombuffer(t, np.uint8) for t, y in sample if y == name] for name in languages]
    rng = np.random.default_rng(seed)

    def batches():
        for _ in range(steps):
            truth = rng.integers(0, len(languages), 128)
            batch = np.zeros((len(truth), WINDOW), np.uint8)
            for row, y in zip(batch, truth):
                text = texts[y][rng.integers(len(texts[y]))]
                size = WINDOW if rng.random() < 0.7 else rng.integers(12, WINDOW)  # short texts occur too
                at = rng.integers(max(1, len(text) - size + 1))
                part = text[at:at + size]
                row[:len(part)] = part
            yield batch, truth

    network = ByteNetwork(languages, seed)
    network.train(batches())
    return network


def _predict(network: ByteNetwork, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's language (one more than the last for none) and its mean probability."""
    score, found = network.scorer(), []
    offsets, data = encoding.text_buffers(batch.column("text"))
    for a, b in encoding.slices(offsets, 1 << 20):
        cut, count = windows(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        sums = np.zeros((len(cut) + 1, len(network.languages)))
        np.cumsum(score(cut), axis=0, out=sums[1:])
        ends = np.cumsum(count)
        found.append((sums[ends] - sums[ends - count]) / np.maximum(count, 1)[:, None])
    mean = np.concatenate(found) if found else np.zeros((0, len(network.languages)))
    known = batch.column(LETTERS).to_numpy(zero_copy_only=False).astype(bool)
    return np.where(known, mean.argmax(axis=1), len(network.languages)), np.where(known, np.clip(mean.max(axis=1), 0, 1), 0.0)


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every ``(doc_id, text)``, from all windows of the whole text.

    ``score`` is the mean probability of the predicted language. A text that is null or has no letter is ``und`` with
    score 0, and so is every text when there is no network.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*network.languages, UNKNOWN])
        for batch in batches:
            language, score = _predict(network, batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names.take(pa.array(language)), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    if network is None:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    session.ship_package(docs.sparkSession)
    return rows.withColumn(LETTERS, has_letter(F.col("text"))).mapInArrow(scan, "doc_id BIGINT, lang_pred STRING, score DOUBLE")


def keep_identified(docs: DataFrame, network: ByteNetwork | None, least: float = 0.35) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text is in a language with a score of ``least`` or more."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language, score = _predict(network, batch)
            keep = (language < len(network.languages)) & (score >= least)
            yield pa.RecordBatch.from_struct_array(batch.column("row").filter(pa.array(keep)))

    rows = docs.where(has_letter(F.col("text")))
    if network is None:
        return rows
    session.ship_package(docs.sparkSession)
    return rows.select("text", F.lit(True).alias(LETTERS), F.struct("*").alias("row")).mapInArrow(scan, docs.schema)


def has_letter(text: Column) -> Column:
    """True for a text with a letter of any script."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
