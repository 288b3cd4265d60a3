"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, trained here.

A word's input is a vector of its own plus the vectors of its character n-grams, so forms of a word that never
occurred in training still count. The network reads windows of ``WINDOW`` words that overlap by half; attention
weighs its states, and a text scores as its most toxic window. Labels belong to whole texts, so training first takes
all windows of a toxic text as toxic and then, round after round, those that the network finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import encoding, text_hash
from vigilog.llm.training import Adam, labelled_sample

WINDOW, STRIDE = 24, 12
STATE, INPUT = 8, 12
ROWS = 1 << 15
GRAM = 5
# Texts of each label used for training, at most twice as many.
TEXTS_PER_LABEL = 2000
THRESHOLD = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


# Text bytes handled at a time, which bounds the working arrays.
SLICE_BYTES = 1 << 18


class Words:
    """Table rows of all words of a slice of texts, and of their character n-grams."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lower = np.where((data >= 65) & (data < 91), data + 32, data).astype(np.uint8)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (lower >= 97) & (lower < 123) | (lower >= 0x80)  # letters; marks and digits end a word
        begins, stops = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edge = offsets[1:-1]
        touching = edge[inside[edge] & inside[edge + 1]]
        begins[touching] = stops[touching] = True
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        self.bounds = np.searchsorted(starts, offsets)
        hashes = text_hash.RangeHashes(lower)
        self.row = (hashes.of(starts, ends) >> np.uint64(64 - 15)).astype(np.int32)
        self.grams = np.maximum(ends - starts - GRAM + 1, 1)  # a short word is one n-gram
        at = encoding.spread(starts, self.grams)
        self.gram_row = (hashes.of(at, np.minimum(at + GRAM, np.repeat(ends, self.grams))) >> np.uint64(64 - 15)).astype(np.int32)
        self.first = np.cumsum(self.grams) - self.grams

    @classmethod
    def joined(cls, parts: list[Words]) -> Words:
        """The words of several slices as one."""
        whole = cls.__new__(cls)
        whole.row, whole.grams, whole.gram_row = (np.concatenate([getattr(p, n) for p in parts]) for n in ("row", "grams", "gram_row"))
        before = np.cumsum([0] + [len(p.row) for p in parts])
        whole.bounds = np.concatenate([p.bounds[:-1] + n for p, n in zip(parts, before)] + [before[-1:]])
        whole.first = np.cumsum(whole.grams) - whole.grams
        return whole

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word and number of words of every window, and how many windows each text has."""
        size = np.diff(self.bounds)
        count = np.where(size > 0, 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE)), 0)
        start = encoding.spread(np.zeros(len(count), np.int64), count) * STRIDE + np.repeat(self.bounds[:-1], count)
        return start, np.minimum(WINDOW, np.repeat(self.bounds[1:], count) - start), count


class RecurrentNetwork:
    """The network; ``values`` holds its parameters."""

    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)

        def init(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.values = {"word": np.zeros((ROWS, INPUT), np.float32), "gram": init(ROWS, INPUT, scale=0.05),
                       "attention": init(2 * STATE, scale=0.3), "weight": init(2 * STATE, scale=0.3), "bias": np.full(1, -1, np.float32)}
        for side in "fb":
            self.values |= {f"in_{side}": init(INPUT, 3 * STATE, scale=0.5), f"own_{side}": init(STATE, 3 * STATE, scale=0.3),
                            f"shift_{side}": np.zeros(3 * STATE, np.float32)}

    def inputs(self, words: Words) -> np.ndarray:
        """The input vector of every word."""
        if not len(words.row):
            return np.zeros((0, INPUT), np.float32)
        return self.values["word"][words.row] + np.add.reduceat(self.values["gram"][words.gram_row], words.first)

    def _read(self, projected: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States after each word of ``projected`` (word, window, gates)."""
        own, h = self.values[f"own_{side}"], np.zeros((projected.shape[1], STATE), np.float32)
        states = np.empty((*projected.shape[:2], STATE), np.float32)
        for t in range(len(projected)) if side == "f" else range(len(projected) - 1, -1, -1):
            x, y = projected[t], h @ own
            gates = _sigmoid(x[:, :2 * STATE] + y[:, :2 * STATE])
            reset, stay = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE:] + reset * y[:, 2 * STATE:])
            if keep is not None:
                keep.append((t, h, reset, stay, new, y[:, 2 * STATE:]))
            h = new + stay * (h - new)
            states[t] = h
        return states

    def _pool(self, states: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scores = states @ self.values["attention"]
        scores[np.arange(WINDOW)[:, None] >= sizes] = -1e9
        weights = np.exp(scores - scores.max(axis=0))
        weights /= weights.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weights, states)
        return weights, pooled, pooled @ self.values["weight"] + self.values["bias"]

    def logits(self, inputs: np.ndarray, start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The logit of every window."""
        projected = {s: np.concatenate((inputs @ self.values[f"in_{s}"], np.zeros((1, 3 * STATE), np.float32)))
                     + self.values[f"shift_{s}"] for s in "fb"}
        out = np.zeros(len(start), np.float32)
        for i in range(0, len(start), 1024):
            part = slice(i, i + 1024)
            place = self._places(start[part], sizes[part], len(inputs))
            states = np.concatenate([self._read(projected[s][place], s) for s in "fb"], axis=2)
            out[part] = self._pool(states, sizes[part])[2]
        return out

    @staticmethod
    def _places(start: np.ndarray, sizes: np.ndarray, blank: int) -> np.ndarray:
        """Word numbers by place and window; ``blank`` beyond a window's end."""
        t = np.arange(WINDOW)[:, None]
        return np.where(t < sizes, start + t, blank)

    def gradients(self, words: Words, start: np.ndarray, sizes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over some windows."""
        v, n = self.values, len(words.row)
        place = self._places(start, sizes, n)
        used = np.unique(place[place < n])
        grams = encoding.spread(words.first[used], words.grams[used])
        gram_ends = np.cumsum(words.grams[used])
        vectors = np.zeros((len(used) + 1, INPUT), np.float32)
        vectors[:-1] = v["word"][words.row[used]] + np.add.reduceat(v["gram"][words.gram_row[grams]], gram_ends - words.grams[used])
        spot = np.where(place < n, np.searchsorted(used, place), len(used))
        x, kept = vectors[spot], {"f": [], "b": []}
        states = np.concatenate([self._read(x @ v[f"in_{s}"] + v[f"shift_{s}"], s, kept[s]) for s in "fb"], axis=2)
        weights, pooled, logits = self._pool(states, sizes)
        slope = ((_sigmoid(logits) - truth) / len(truth)).astype(np.float32)
        out = {"weight": pooled.T @ slope, "bias": slope.sum(keepdims=True)}
        back = slope[:, None] * v["weight"]
        towards = np.einsum("tbh,bh->tb", states, back)
        score = weights * (towards - (weights * towards).sum(axis=0))
        out["attention"] = np.einsum("tb,tbh->h", score, states)
        state = weights[:, :, None] * back + score[:, :, None] * v["attention"]
        to_x = np.zeros_like(x)
        for k, side in enumerate("fb"):
            own, into = v[f"own_{side}"], v[f"in_{side}"]
            out |= {f"own_{side}": np.zeros_like(own), f"in_{side}": np.zeros_like(into), f"shift_{side}": np.zeros(3 * STATE, np.float32)}
            later = np.zeros((len(start), STATE), np.float32)
            for t, before, reset, stay, new, remembered in reversed(kept[side]):
                d = later + state[t, :, k * STATE:(k + 1) * STATE]
                d_new = d * (1 - stay) * (1 - new * new)
                d_stay = d * (before - new) * stay * (1 - stay)
                d_reset = d_new * remembered * reset * (1 - reset)
                d_x = np.concatenate((d_reset, d_stay, d_new), axis=1)
                d_own = np.concatenate((d_reset, d_stay, d_new * reset), axis=1)
                out[f"own_{side}"] += before.T @ d_own
                out[f"in_{side}"] += x[t].T @ d_x
                out[f"shift_{side}"] += d_x.sum(axis=0)
                to_x[t] += d_x @ into.T
                later = d * stay + d_own @ own.T
        to_vector = np.zeros_like(vectors)
        np.add.at(to_vector, spot, to_x)
        out |= {"word": np.zeros_like(v["word"]), "gram": np.zeros_like(v["gram"])}
        np.add.at(out["word"], words.row[used], to_vector[:-1])
        np.add.at(out["gram"], words.gram_row[grams], np.repeat(to_vector[:-1], words.grams[used], axis=0))
        return out


def text_logits(network: RecurrentNetwork, words: Words) -> np.ndarray:
    """The largest logit of each text's windows; minus 20 for a text without words."""
    start, sizes, count = words.windows()
    out = np.full(len(count), -20, np.float32)
    if len(start):
        out[count > 0] = np.maximum.reduceat(network.logits(network.inputs(words), start, sizes), (np.cumsum(count) - count)[count > 0])
    return out


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 7, seed: int = 9) -> RecurrentNetwork:
    """Train on texts with labels 0 and 1; every fifth text only sets the level of the scores."""
    raw = [(t or "").encode() for t in texts]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in raw])))
    data = np.frombuffer(b"".join(raw), np.uint8)
    parts = [Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in encoding.slices(offsets, SLICE_BYTES)]
    words = Words.joined(parts)
    start, sizes, count = words.windows()
    owner = np.repeat(np.arange(len(texts)), count)
    training = np.arange(len(texts)) % 5 != 4
    network, rng = RecurrentNetwork(seed), np.random.default_rng(seed)
    adam = Adam(network.values, 0.01)
    for turn in range(rounds):
        # Scored by slices, since the inputs of all words together would take far more memory than the texts.
        score = np.concatenate([network.logits(network.inputs(p), *p.windows()[:2]) for p in parts]) if turn else rng.random(len(start))
        order = np.lexsort((-score, owner))
        rank = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count)
        # The windows that look most toxic, and random ones of clean texts.
        chosen = order[(rank < (4 if turn < 2 else 2)) & training[owner[order]]]
        more = np.flatnonzero((rng.random(len(start)) < 2 * len(texts) / max(1, len(start))) & (toxic[owner] == 0) & training[owner])
        chosen = rng.permutation(np.concatenate((chosen, more)))
        for i in range(0, len(chosen), 128):
            part = chosen[i:i + 128]
            adam.step(network.gradients(words, start[part], sizes[part], toxic[owner[part]].astype(np.float32)))
    _set_level(network, np.concatenate([text_logits(network, p) for p in parts]), toxic, training)
    return network


def _set_level(network: RecurrentNetwork, logits: np.ndarray, toxic: np.ndarray, training: np.ndarray) -> None:
    """Shift the output so that a score of THRESHOLD separates the labels best on texts kept from training."""
    own = ~training if len(set(toxic[~training])) == 2 else np.ones(len(toxic), bool)
    order = np.argsort(logits[own])
    level, truth = logits[own][order], toxic[own][order]
    if len(level) < 2:
        return
    hits = truth.sum() - np.cumsum(truth)[:-1]  # toxic texts above a cut behind each text
    quality = 2 * hits / (np.arange(len(truth) - 1, 0, -1) + truth.sum())
    best = np.flatnonzero(quality == quality.max())
    cut = (level[best[0]] + level[best[-1] + 1]) / 2
    network.values["bias"] += np.float32(np.log(THRESHOLD / (1 - THRESHOLD)) - cut)


def train_network(docs: DataFrame, labels: DataFrame, each: int = TEXTS_PER_LABEL) -> RecurrentNetwork:
    """Train on the texts of ``docs`` with labels 0 and 1 (``doc_id, label``); without any, nothing is learned."""
    sample = labelled_sample(docs, labels.where("label IN (0, 1)"), each)
    if not sample:
        return RecurrentNetwork()
    order = np.random.default_rng(2).permutation(len(sample))
    return fit([sample[i][0] for i in order], np.array([sample[i][1] for i in order]))


def score_texts(docs: DataFrame, network: RecurrentNetwork) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every ``(doc_id, text)``; null and empty texts score near 0."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = encoding.text_buffers(batch.column("text"))
            for a, b in encoding.slices(offsets, SLICE_BYTES):
                logits = text_logits(network, Words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(_sigmoid(logits.astype(float)))],
                                                 ["doc_id", "score"])

    session.ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id BIGINT, score DOUBLE")
