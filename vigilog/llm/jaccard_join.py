"""Joining documents whose word shingles overlap, with a token-group matrix.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Equal sets count once.
Sets that may be similar are brought together by min-hash keys, in blocks around the most typical set of each
key. A block's task partitions its sets into groups of similar ones and stores each group's union of tokens: a
matrix of tokens by groups. The overlap of a set with a group's union bounds its similarity to every member,
so only groups whose bound reaches the threshold are opened and compared exactly.

A block above ``BLOCK_SETS`` sets or ``BLOCK_TOKENS`` tokens is split into chunks that meet pairwise, so a task's
size is bounded however many near copies there are. Links leave a block as a spanning tree, never as all pairs.
A link at the threshold shares no min-hash key with a probability below ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import encoding, storage, text_hash
from vigilog.llm.components import components

KEY_ROWS = 4
MISS = 1e-6
BLOCK_SETS, BLOCK_TOKENS = 4096, 4 << 20
SLICE_BYTES = 1 << 20


def key_count(percent: int) -> int:
    """How many min-hash keys a set needs so that a link at the threshold is missed less often than MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** KEY_ROWS))


def minhash_keys(sets: np.ndarray, begins: np.ndarray, keys: int) -> np.ndarray:
    """One row of ``keys`` numbers for each set that isn't empty; similar sets share some of them."""
    rng = np.random.default_rng(7)
    low = sets.astype(np.uint32)
    starts = begins[:-1][np.diff(begins) > 0]
    out = np.zeros((len(starts), keys), np.uint64)
    for k in range(keys):
        key = np.full(len(starts), k + 1, np.uint64)
        for factor in rng.integers(0, 1 << 31, KEY_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1):
            key = text_hash.mixed(key * np.uint64(31) + np.minimum.reduceat(low * factor, starts))
        out[:, k] = key
    return out


def set_digests(sets: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal numbers, and empty ones have 0."""
    sums = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(text_hash.mixed(sets + np.uint64(1)), out=sums[1:])
    return text_hash.mixed(sums[begins[1:]] - sums[begins[:-1]]).view(np.int64)


def shingle_keys(docs: DataFrame, size: int, keys: int) -> DataFrame:
    """``doc_id, n_shingles, digest, keys`` of every document; a set without shingles has no keys."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = encoding.text_buffers(batch.column("text"))
            for a, b in encoding.slices(offsets, SLICE_BYTES):
                sets, begins = text_hash.shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], size)
                count = np.diff(begins)
                flat = minhash_keys(sets, begins, keys).view(np.int64).ravel() if len(sets) else np.zeros(0, np.int64)
                ends = np.concatenate(([0], np.cumsum((count > 0) * keys))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(count, pa.int64()),
                     pa.array(set_digests(sets, begins)), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))],
                    ["doc_id", "n_shingles", "digest", "keys"])

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BIGINT, keys ARRAY<BIGINT>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, schema)


class Block:
    """The sets of one block, their links and the groups they fall into."""

    def __init__(self, sets: np.ndarray, begins: np.ndarray, percent: int):
        self.percent, self.sizes = percent, np.diff(begins)
        tokens, self.tokens, seen = np.unique(sets, return_inverse=True, return_counts=True)
        self.vocabulary, self.begins = len(tokens), begins
        self.typical = np.add.reduceat(seen[self.tokens], begins[:-1]) / self.sizes
        self.root = np.arange(len(self.sizes))
        self.links: list[tuple[int, int]] = []

    def _tokens(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[members]
        return self.tokens[encoding.spread(self.begins[members], sizes)], np.cumsum(sizes) - sizes

    def _overlaps(self, marked: np.ndarray, members: np.ndarray) -> np.ndarray:
        """How many tokens of each member are among the marked ones."""
        tokens, starts = self._tokens(members)
        mark = np.zeros(self.vocabulary, np.int32)
        mark[marked] = 1
        return np.add.reduceat(mark[tokens], starts)

    def _similar(self, one: int, members: np.ndarray) -> np.ndarray:
        shared = self._overlaps(self._tokens(np.array([one]))[0], members)
        return 100 * shared >= self.percent * (self.sizes[members] + self.sizes[one] - shared)

    def _link(self, a: int, b: int) -> None:
        if self.root[a] != self.root[b]:
            self.links.append((a, b))
            self.root[self.root == self.root[b]] = self.root[a]

    def groups(self) -> list[np.ndarray]:
        """Partition the sets: the most typical one takes all that are similar to it, then the next."""
        found, rest = [], np.argsort(-self.typical, kind="stable")
        while len(rest):
            similar = self._similar(rest[0], rest)
            found.append(rest[similar])
            for member in rest[similar][1:]:
                self._link(int(rest[0]), int(member))
            rest = rest[~similar]
        return found

    def join(self) -> list[tuple[int, int]]:
        """A spanning tree of the links between all sets of the block."""
        groups = self.groups()
        if len(groups) == 1:
            return self.links
        everything = np.arange(len(self.sizes))
        for group in groups:
            # Row of the matrix: the group's union. A member shares at most what the union does.
            bound = self._overlaps(self._tokens(group)[0], everything)
            smallest = np.maximum(bound, self.sizes[group].min())
            may = 100 * bound >= self.percent * (self.sizes + smallest - bound)
            for one in everything[may & (self.root != self.root[group[0]])]:
                if self.root[one] != self.root[group[0]]:
                    hits = group[self._similar(int(one), group)]
                    if len(hits):
                        self._link(int(hits[0]), int(one))
        return self.links


def blocks(classes: DataFrame) -> DataFrame:
    """``block, part, other, doc_id``: which representatives meet where, from ``digest, doc_id, n_shingles, keys``."""
    each = classes.select("digest", "doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = each.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = storage.save(each.join(shared, "key"), "shared-keys")
    score = met.groupBy("digest").agg(F.sum("n").alias("score"))
    centre = met.join(score, "digest").groupBy("key").agg(F.max(F.struct("score", "digest"))["digest"].alias("block"))
    members = storage.save(met.join(centre, "key").select("block", "digest", "doc_id", "n_shingles").distinct(), "blocks")
    chunks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_TOKENS)).cast("int")
    sizes = members.groupBy("block").agg(chunks.alias("chunks"), F.count(F.lit(1)).alias("n")).where("n > 1")
    chunk = F.pmod(F.xxhash64("digest"), F.col("chunks")).cast("int")
    dealt = members.join(sizes, "block").select("block", "doc_id", chunk.alias("chunk"), F.explode(
        F.sequence(F.lit(0), F.col("chunks") - 1)).alias("with"))
    return dealt.select("block", F.least("chunk", "with").alias("part"), F.greatest("chunk", "with").alias("other"), "doc_id")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Link ``(doc_id, text)`` whose shingles of ``size`` words have a similarity of ``percent`` or more.

    Returns one row per document: ``doc_id, n_shingles`` (size of its set) and ``component_id`` (the smallest
    doc_id that links lead to, itself included). Texts that are null or have no words have an empty set and link
    with nothing. Rows that share a doc_id are separate documents. An empty table gives an empty result.
    """
    def link(table: pa.Table) -> pa.Table:
        offsets, data = encoding.text_buffers(table.column("text"))
        sets, begins = text_hash.shingle_sets(data, offsets, size)
        digests = set_digests(sets, begins)
        _, first = np.unique(digests, return_index=True)
        first = np.sort(first[np.diff(begins)[first] > 0])
        sizes = np.diff(begins)[first]
        own = sets[encoding.spread(begins[first], sizes)]
        pairs = Block(own, np.concatenate(([0], np.cumsum(sizes))), percent).join() if len(first) > 1 else []
        ends = digests[first][np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    session.ship_package(docs.sparkSession)
    found = storage.save(shingle_keys(docs, size, key_count(percent)), "shingle-keys")
    classes = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                          F.first("keys").alias("keys")).where("n_shingles > 0")
    meeting = blocks(classes)
    # The members grow with the corpus, so they are never broadcast.
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").join(meeting.hint("merge"), "doc_id")
    links = texts.groupBy("block", "part", "other").applyInArrow(link, "a BIGINT, b BIGINT")
    roots = components(links)
    rooted = classes.select("digest", "doc_id").join(roots, F.col("digest") == F.col("node"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("digest", "component_id")
    copies = found.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("least"))
    labels = copies.join(named, "digest", "left").select("digest", F.coalesce("component_id", "least").alias("component_id"))
    return found.join(labels, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document left of each group that links connect; all columns stay.

    Documents without words link with nothing and stay. Of rows alike in doc_id and text one stays.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    groups = similar_documents(keyed.select(F.col("key").alias("doc_id"), "row.text"), size, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(kept.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
