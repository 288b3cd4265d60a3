"""Packing tokenised documents into sequences of a fixed length by best-fit decreasing.

Documents longer than a sequence are cut into full pieces and a rest; nothing else is cut. Pieces are dealt
evenly into groups of up to ``GROUP_PIECES``, and each task packs one group: longest piece first, into the open
sequence with the least room that still holds it. A segment tree over the room left finds that sequence in
logarithmic time. A group leaves about one sequence unfilled, so large groups lose next to nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import encoding, storage

SEQUENCE_LENGTH = 2048
GROUP_PIECES = 250_000

PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``(doc_id, text)`` and cut each document's ids, with ``end_id`` at the end, into pieces.

    Returns one row per piece: ``doc_id, piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids_crc32`` of its ids as little-endian 32-bit numbers. A null or empty text is one piece of length 1;
    repeated rows are separate documents.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, ends in encoding.encoded(batches, tokenizer, end_id):
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // capacity)
            piece = encoding.spread(np.zeros(len(pieces), np.int64), pieces)
            start = piece * capacity
            length = np.minimum(capacity, np.repeat(sizes, pieces) - start)
            first = np.repeat(ends - sizes, pieces) + start
            raw = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            owners = doc_ids.take(pa.array(np.repeat(np.arange(len(sizes)), pieces)))
            yield pa.RecordBatch.from_arrays(
                [owners.cast(pa.int64()), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.array(sums, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    session.ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(cut, PIECE_SCHEMA)


class OpenSequences:
    """Open sequences by the room they have left, in a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)  # how many open sequences lie below each node
        self.having: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        """Remember that ``sequence`` has ``room`` tokens left."""
        if room:
            self.having[room].append(sequence)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) of the least room that holds ``length``; None if none does."""
        tree, node = self.tree, length + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: what follows lies right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.having[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the place in it for each length, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    opened, free = 0, OpenSequences(capacity)
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        found = free.take(length) if length < capacity else None
        if found is None:
            room, target = capacity, opened
            opened += 1
        else:
            room, target = found
        sequence[item], offset[item] = target, capacity - room
        free.put(room - length, target)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The pieces are read twice, so pass a stored table (see :func:`vigilog.llm.storage.save`). An empty table
    gives an empty result.
    """
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def pack_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        sequence += TaskContext.get().partitionId() << 32
        out = table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from out.to_batches(max_chunksize=50_000)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    session.ship_package(pieces.sparkSession)
    return pieces.repartition(groups).mapInArrow(pack_group, f"{schema}, sequence_id BIGINT, offset BIGINT")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode, cut and pack ``(doc_id, text)``: :func:`token_pieces` with ``sequence_id`` and ``offset``."""
    return pack(storage.save(token_pieces(docs, tokenizer, end_id, capacity), "pieces"), capacity)
