"""Token ids in Arrow stream files: equal-length sequences and masks with zero-copy random access.

A file holds record batches of ``BATCH_SEQUENCES`` rows with two fixed-size lists of ``SEQUENCE_LENGTH``:
``ids`` (16-bit numbers) and ``mask`` (false on the padding of the last sequence). Since every row has the same
width, sequence k is a slice of a mapped buffer. A second file with the ending ``.documents`` beside it says
where each document starts and how many ids it has. Files hold whole documents, in ascending order of doc_id
over all files; a new file starts after ``FILE_IDS`` ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import encoding, storage

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 512
FILE_IDS = 16 << 20

FILE_SCHEMA = "task INT, part INT, location STRING, documents BIGINT, ids BIGINT"
SEQUENCES = pa.schema([("ids", pa.list_(pa.uint16(), SEQUENCE_LENGTH)), ("mask", pa.list_(pa.bool_(), SEQUENCE_LENGTH))])
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class _Writer:
    """One pair of files."""

    def __init__(self, location: str):
        fs, path = storage.file_system(location)
        fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.location, self.count, self.documents = location, 0, 0
        self.outs = [fs.open_output_stream(path), fs.open_output_stream(path + ".documents")]
        self.sequences, self.index = pa.ipc.new_file(self.outs[0], SEQUENCES), pa.ipc.new_file(self.outs[1], DOCUMENTS)
        self.rest = np.zeros(0, np.uint16)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> None:
        sizes = np.diff(ends, prepend=0)
        self.index.write_batch(pa.RecordBatch.from_arrays(
            [doc_ids.cast(pa.int64()), pa.array(self.count + ends - sizes), pa.array(sizes)], schema=DOCUMENTS))
        self.count, self.documents = self.count + int(ends[-1]), self.documents + len(ends)
        waiting, step = np.concatenate((self.rest, ids.astype(np.uint16))), BATCH_SEQUENCES * SEQUENCE_LENGTH
        whole = len(waiting) // step * step
        for first in range(0, whole, step):
            self._write(waiting[first:first + step], step)
        self.rest = waiting[whole:]

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        self.sequences.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(ids), SEQUENCE_LENGTH),
             pa.FixedSizeListArray.from_arrays(mask, SEQUENCE_LENGTH)], schema=SEQUENCES))

    def close(self) -> None:
        if used := len(self.rest):
            self._write(np.pad(self.rest, (0, -used % SEQUENCE_LENGTH)), used)
        for out in (self.sequences, self.index, *self.outs):
            out.close()


class SequenceFile:
    """Random access to one file; local files are memory-mapped, so nothing is copied."""

    def __init__(self, location: str):
        self.fs, self.path = storage.file_system(location)
        self.reader = self._open(self.path)

    def _open(self, path: str) -> pa.ipc.RecordBatchFileReader:
        from pyarrow import fs

        local = isinstance(self.fs, fs.LocalFileSystem)
        return pa.ipc.open_file(pa.memory_map(path) if local else self.fs.open_input_file(path))

    def sequence(self, k: int) -> tuple[np.ndarray, pa.Array]:
        """The ids and the mask of sequence ``k``."""
        batch = self.reader.get_batch(k // BATCH_SEQUENCES)
        row = k % BATCH_SEQUENCES
        return batch.column("ids")[row].values.to_numpy(), batch.column("mask")[row].values

    def stream(self) -> Iterator[np.ndarray]:
        """All ids without padding, a batch at a time."""
        for i in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(i)
            ids, mask = batch.column("ids").flatten(), batch.column("mask").flatten()
            yield ids.to_numpy()[:mask.true_count]

    def documents(self) -> pa.Table:
        """Where each document starts in this file, and its number of ids."""
        return self._open(self.path + ".documents").read_all()


def check_ids(tokenizer: str, end_id: int) -> None:
    """Raise ``ValueError`` if an id of the tokenizer file doesn't fit the files' 16-bit numbers."""
    from tokenizers import Tokenizer

    largest = max(end_id, *Tokenizer.from_file(tokenizer).get_vocab(with_added_tokens=True).values())
    if largest > np.iinfo(np.uint16).max:
        raise ValueError(f"{tokenizer} has ids up to {largest}; sequence files hold 16-bit ids")


def write_sequences(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Encode ``(doc_id, text)`` into sequence files below ``folder``; return the list of files.

    A null text is empty and still has its ``end_id``; rows that share a doc_id are ordered by their text's
    hash; a null doc_id comes first. Files of failed task attempts stay unlisted. The list has one row per file:
    ``task, part`` (their order is the order of the documents), ``location, documents, ids``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, part, writer, done = TaskContext.get().partitionId(), 0, None, []

        def finish() -> None:
            writer.close()
            done.append((task, part, writer.location, writer.documents, writer.count))

        for doc_ids, ids, ends in encoding.encoded(batches, tokenizer, end_id):
            writer = writer or _Writer(f"{folder}/{task:06d}-{part:04d}-{uuid.uuid4().hex}.arrow")
            writer.add(doc_ids, ids, ends)
            if writer.count >= FILE_IDS:
                finish()
                part, writer = part + 1, None
        if writer:
            finish()
        if done:
            names = ["task", "part", "location", "documents", "ids"]
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

    check_ids(tokenizer, end_id)
    session.ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    return storage.save(ordered.mapInArrow(write, FILE_SCHEMA), "sequence-files")


def read_documents(files: DataFrame) -> DataFrame:
    """Read listed files back: ``doc_id, start`` (ids of all documents before), ``n_tokens, ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for location, before in zip(batch.column("location").to_pylist(), batch.column("before").to_pylist()):
                file = SequenceFile(location)
                table = file.documents().combine_chunks()
                ids = np.concatenate(list(file.stream()))
                start, size = table.column("start").to_numpy(), table.column("n_tokens").to_numpy()
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(start.tolist(), (start + size).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [table.column("doc_id").combine_chunks(), pa.array(start + before), pa.array(size),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    session.ship_package(files.sparkSession)
    # One row per file, so the running total over them is small.
    earlier = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("location", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    spread = placed.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
