"""Scoring texts by a language model whose n-gram counts lie in log-frequency Bloom filters.

The model counts tokens (words, and one end for each text) and pairs of neighbours. Counts are quantised to powers of
two: an n-gram of level q is put into the filter q times, with the numbers 1 to q. Asking for level 1, 2, 3 ... until the
filter denies one gives the level back; it's never too low, and rarely too high. Word and pair counts are then smoothed
into a probability for each token.

The filter is made of blocks by ranges of the n-grams' hashes, each built by one task from counts that were summed up
before the shuffle. Spark sends the blocks to every executor as files. Tasks map them and look up the sorted n-grams of
many texts at once, so each block is passed through in order and memory stays bounded, however many blocks there are.

A baseline without pairs and rounding needs exact word counts. The most frequent words (``COMMON_WORDS`` at most) are sent
to all tasks; the others are joined by their hash, which is safe from skew because none of them is frequent.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import encoding, storage, text_hash

SLICE_BYTES = 1 << 21
BLOCK_TEXT_BYTES = 8 << 20
MOST_TASKS = 20_000
PROBES, BITS_PER_ENTRY = 5, 8
COMMON_WORDS = 1 << 20
# How many sightings of a word's successors weigh as much as the word counts alone.
PRIOR = 500.0

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(1)  # the lowest bit tells pairs from words
_STEP = np.uint64(0x9E3779B97F4A7C15)


def token_stream(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens after a first end, of the pairs that end with each later token, and where each text stops."""
    words, bounds = text_hash.words(data, offsets)
    stops = np.cumsum(np.diff(bounds) + 1)
    stream = np.full(stops[-1] + 1, _END)
    inside = np.ones(len(stream), bool)
    inside[0] = inside[stops] = False
    stream[inside] = words
    pairs = text_hash.mixed(stream[:-1] * _STEP + stream[1:])
    return stream & ~_PAIR, pairs | _PAIR, stops


def block_edges(grams: np.ndarray, blocks: int) -> np.ndarray:
    """Where each block begins in sorted hashes."""
    return np.searchsorted(grams, np.array([-(-(b << 64) // blocks) for b in range(blocks)], np.uint64)).tolist() + [len(grams)]


def _places(grams: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    first = text_hash.mixed(grams + np.uint64(level * int(_STEP) % (1 << 64)))
    second = text_hash.mixed(first) | np.uint64(1)
    for k in range(PROBES):
        yield ((first + np.uint64(k) * second) % np.uint64(bits)).astype(np.int64)


def build_filter(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits, packed into bytes, of a filter of distinct n-grams and their counts."""
    levels = np.frexp(counts.astype(np.float64))[1]
    bits = np.zeros(8 * max(8, int(levels.sum()) * BITS_PER_ENTRY // 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _places(grams[levels >= level], level, len(bits)):
            bits[at] = True
    return np.packbits(bits)


def counts_in(packed: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The counts that a filter gives for n-grams: the middle of their level, 0 if it denies the first."""
    levels, left, level = np.zeros(len(grams)), np.arange(len(grams)), 0
    while len(left):
        level += 1
        held = np.ones(len(left), bool)
        for at in _places(grams[left], level, 8 * len(packed)):
            held &= (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0
        left = left[held]
        levels[left] = level
    return np.where(levels > 0, 0.75 * 2.0 ** levels - 0.5, 0.0)


def token_logs(words: np.ndarray, pairs: np.ndarray, total: float) -> np.ndarray:
    """The log10 probability of every token after the first, given the counts of all tokens and of their pairs."""
    before, alone = words[:-1], (words[1:] + 1) / total
    return np.log10((np.minimum(pairs, before) + PRIOR * alone) / (before + PRIOR))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Train on ``text``: one row per block with its filter's ``location``, and its ``words`` and their exact ``counts``."""
    size = docs.select(F.sum(F.octet_length("text"))).head()[0] or 0
    blocks, folder = 1 + size // BLOCK_TEXT_BYTES, storage.shared_folder(docs.sparkSession, "ngram-filter")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = encoding.text_buffers(batch.column("text"))
            for a, b in encoding.slices(offsets, SLICE_BYTES):
                stream, pairs, _ = token_stream(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                grams, counts = np.unique(np.concatenate((stream[1:], pairs)), return_counts=True)
                edges = pa.array(block_edges(grams, blocks), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(blocks)), pa.ListArray.from_arrays(edges, grams.view(np.int64)),
                    pa.ListArray.from_arrays(edges, counts)], ["block", "grams", "counts"])

    def build(key: tuple, table: pa.Table) -> pa.Table:
        grams = np.concatenate([c.flatten().to_numpy() for c in table.column("grams").chunks]).view(np.uint64)
        counts = np.concatenate([c.flatten().to_numpy() for c in table.column("counts").chunks])
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))[:len(grams)])
        grams, counts = grams[first], np.add.reduceat(counts[order], first) if len(first) else counts
        location = f"{folder}/{uuid.uuid4().hex}"
        fs, path = storage.file_system(location)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with fs.open_output_stream(path) as out:
            out.write(build_filter(grams, counts).tobytes())
        words = grams & _PAIR == 0
        return pa.table({"block": [key[0].as_py()], "location": [location], "words": pa.array([grams[words].view(np.int64)]),
                         "counts": pa.array([counts[words]])})

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(count, "block BIGINT, grams ARRAY<BIGINT>, counts ARRAY<BIGINT>")
    schema = "block BIGINT, location STRING, words ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    # There are as many tasks as blocks, up to a bound, so that each stays small as the corpus grows.
    spread = counted.repartition(min(blocks, MOST_TASKS), "block")
    return storage.save(spread.groupBy("block").applyInArrow(build, schema), "ngram-counts")


def _common(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent of ``(word, n)``, sorted by their hash: all from a power of two on, ``COMMON_WORDS`` at most."""
    sizes = dict(words.groupBy(F.floor(F.log2("n")).alias("level")).count().collect())
    least = next(k for k in range(65) if sum(n for level, n in sizes.items() if level >= k) <= COMMON_WORDS)
    table = words.where(F.floor(F.log2("n")) >= least).toArrow().sort_by("word")
    return table.column("word").to_numpy(), table.column("n").to_numpy()


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``(doc_id, text)`` by a model of the texts in ``training``.

    Returns ``doc_id, n_tokens`` (words and an end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by exact word counts, each raised by one) and ``score`` (by the model). A null text is empty, and
    an empty text has its end only. Rows alike are scored alike. An empty table gives an empty result; without training
    texts every token is unknown.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    counts = count_ngrams(training)
    files = [row["location"] for row in counts.select("location", "block").orderBy("block").collect()]
    for location in files:
        spark.sparkContext.addFile(location)
    names = [location.rsplit("/", 1)[1] for location in files]
    words = counts.select(F.explode(F.arrays_zip("words", "counts")).alias("w")).select("w.words", "w.counts").toDF("word", "n")
    distinct, total = words.select(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).head()
    size = float(total + distinct + 1)
    common, common_counts = _common(words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = [np.memmap(SparkFiles.get(name), np.uint8, "r") for name in names]
        for batch in batches:
            offsets, data = encoding.text_buffers(batch.column("text"))
            for a, b in encoding.slices(offsets, SLICE_BYTES):
                stream, pairs, stops = token_stream(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                grams, which = np.unique(np.concatenate((stream, pairs)), return_inverse=True)
                edges = block_edges(grams, max(1, len(filters)))
                held = [counts_in(f, grams[i:j]) for f, i, j in zip(filters, edges, edges[1:])]
                held = np.concatenate(held)[which] if held else np.zeros(len(which))
                logs = token_logs(held[:len(stream)], held[len(stream):], size)
                tokens = stream[1:].view(np.int64)
                at = np.minimum(np.searchsorted(common, tokens), max(0, len(common) - 1))
                known = common[at] == tokens if len(common) else np.zeros(len(tokens), bool)
                base = np.where(known, np.log10(common_counts[at] + 1.0), 0.0) if len(common) else np.zeros(len(tokens))
                first = np.concatenate(([0], stops[:-1]))
                rare = np.concatenate(([0], np.cumsum(~known)))[np.append(first, len(tokens))]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "n_tokens": pa.array(stops - first),
                    "known": pa.array(np.add.reduceat(known.astype(np.int64), first)), "base": pa.array(np.add.reduceat(base, first)),
                    "score": pa.array(np.add.reduceat(logs, first)),
                    "rare": pa.ListArray.from_arrays(rare.astype(np.int32), tokens[~known])})

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInArrow(score, "doc_id BIGINT, n_tokens BIGINT, known BIGINT, base DOUBLE, score DOUBLE, rare ARRAY<BIGINT>")
    scored = storage.save(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    none = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", none)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", none) - F.col("n_tokens") * float(np.log10(size))).alias("base_score"), "score")
