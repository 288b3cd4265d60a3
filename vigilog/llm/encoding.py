"""Encoding whole texts with a public tokenizer, fast enough for a corpus.

Byte-pair encoding treats every pre-token on its own, so a text can be cut wherever a pre-token surely ends
and the pieces encoded once each. :class:`CorpusEncoder` cuts a batch of texts at such places, encodes every
distinct piece once and puts the ids of each text together with array operations. The ids are exactly those
of encoding the whole text at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from vigilog.llm.text_hash import RangeHashes

# Distinct pieces remembered between batches of a task; beyond it the memory starts afresh (speed only).
REMEMBERED_PIECES = 1_000_000
TABLE_BITS = 21
# Pieces encoded by one call; what the tokenizer returns for each takes far more memory than its ids.
PIECES_AT_ONCE = 4096
# Text bytes handled at a time, which bounds the working arrays.
SLICE_BYTES = 1 << 18


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text or binary column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if len(column) == 0:
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0]:offsets[-1]]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding at most ``limit`` bytes each (a longer text has a range of its own)."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def _byte_class(members) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_ASCII_SPACE = _byte_class([0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)])
# A character that starts with one of these bytes is surely not white space.
_VISIBLE_START = ~_ASCII_SPACE & _byte_class([*range(0x21, 0x7F), *range(0xC3, 0xE0)])
_LETTER = _byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B)])
_MARK = _byte_class(b".,")


def cut_places(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte places where pieces start: text starts and places between two pre-tokens.

    Inside a text these are: a single space between visible characters (it belongs to the next word), a single
    line feed between visible characters and the character after it, and a full stop or comma between a letter
    and white space.
    """
    n = len(data)
    cut = np.zeros(n + 1, bool)
    if n > 2:
        lead = np.concatenate(([False], (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)))
        seen = (data > 0x20) & (data < 0x7F) | (data >= 0x80) & (data < 0xC0) & lead  # last byte of a visible one
        follows = _VISIBLE_START[data]
        alone = seen[:-2] & follows[2:]
        space, line = data[1:-1] == 0x20, data[1:-1] == 0x0A
        cut[1:n - 1] |= alone & (space | line)
        cut[2:n] |= alone & line
        cut[1:n - 1] |= _LETTER[data[:-2]] & _MARK[data[1:-1]] & _ASCII_SPACE[data[2:]]
    cut[starts] = True
    cut[n] = False
    return np.flatnonzero(cut)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class CorpusEncoder:
    """Encodes batches of texts with the tokenizer file at ``path`` (no special tokens are added).

    Known pieces are found by their 64-bit hash in a table of fixed size, where a new piece may replace an old one.
    """

    def __init__(self, path: str):
        # Spark runs a task on every core; threads of the tokenizer's own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(1 << TABLE_BITS, np.uint64)
        self.places = np.zeros(1 << TABLE_BITS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(1 << 18, np.int64)  # ends[i + 1] is the end of piece i
        self.pieces = 0

    def _learn(self, pieces: list[str]) -> None:
        first, last = self.pieces, self.pieces + len(pieces)
        while len(self.ends) <= last:
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        for i in range(0, len(pieces), PIECES_AT_ONCE):
            part = pieces[i:i + PIECES_AT_ONCE]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            at = first + i
            ends = self.ends[at] + np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            while len(self.ids) < ends[-1]:
                self.ids = np.concatenate((self.ids, np.zeros_like(self.ids)))
            self.ids[self.ends[at]:ends[-1]] = np.fromiter(chain.from_iterable(found), np.uint32)
            self.ends[at + 1:at + 1 + len(part)] = ends
        self.pieces = last

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many ids each text has."""
        starts = offsets[:-1][offsets[:-1] < offsets[1:]]
        if len(starts) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if self.pieces > REMEMBERED_PIECES:
            self._forget()
        cuts = cut_places(data, starts)
        stops = np.append(cuts[1:], len(data))
        hashes = RangeHashes(data).of(cuts, stops)
        slots = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
        known = self.places[slots].astype(np.int64)
        missing = np.flatnonzero(self.hashes[slots] != hashes)
        if len(missing):
            new, first, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
            spots, raw = missing[first], data.tobytes()
            numbers = self.pieces + np.arange(len(new))
            self._learn([raw[a:b].decode() for a, b in zip(cuts[spots].tolist(), stops[spots].tolist())])
            known[missing] = numbers[which]
            self.hashes[slots[spots]], self.places[slots[spots]] = new, numbers
        sizes = self.ends[known + 1] - self.ends[known]
        ids = self.ids[spread(self.ends[known], sizes)]
        totals = np.concatenate(([0], np.cumsum(sizes)))
        return ids, np.diff(totals[np.searchsorted(cuts, offsets)])


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int, plain_specials: bool = False
            ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode batches of ``(doc_id, text)``: for each slice the doc_ids, all ids and where each document ends.

    Every document's ids are followed by ``end_id``. With ``plain_specials``, the texts of special tokens
    inside a document are ordinary text.
    """
    encoder = CorpusEncoder(path)
    encoder.tokenizer.encode_special_tokens = plain_specials
    for batch in batches:
        offsets, data = text_buffers(batch.column("text"))
        for first, last in slices(offsets):
            ids, counts = encoder.encode(offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
            ends = np.cumsum(counts + 1)
            whole = np.full(ends[-1], end_id, np.uint32)
            inside = np.ones(len(whole), bool)
            inside[ends - 1] = False
            whole[inside] = ids
            yield batch.column("doc_id").slice(first, last - first), whole, ends
