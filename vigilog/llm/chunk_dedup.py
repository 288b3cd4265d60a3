"""Finding and removing passages that repeat across documents, to the byte, by content-defined chunks.

A gear hash rolls over the bytes of every text. Each window of ``min_passage`` bytes belongs to the place in it where the
hash is smallest, and neighbouring windows of one place form a chunk. So chunks vary in length, text inserted elsewhere
doesn't move their ends, and they overlap by less than a window, which no passage of that length can slip through.

Chunks are deduplicated by digest. Where chunks of one place's hash differ, as at the ends of a passage, the first chunk
of each digest is cut again into smaller ones, whose places are chosen by longer ranges, and at last into single windows.
Only the few bytes of these chunks are carried on.

The first place of a window keeps it, later ones repeat it. A phrase said over and over is one place, not many, if it is
shorter than a window. Counts are summed up in each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilog import session
from vigilog.llm import encoding, storage, text_hash

MIN_PASSAGE = 80
SLICE_BYTES = 1 << 18
GEAR = np.random.default_rng(80).integers(1, 1 << 63, 256, dtype=np.uint64)
# A chunk with its place: ``back`` bytes before ``start`` a phrase said again began, ``head`` and ``tail`` bytes belong to
# characters that the chunk cuts, ``at`` is where the text it was cut from starts in the document.
CHUNK = "key BIGINT, digest BIGINT, doc_id BIGINT, start INT, length INT, back INT, head INT, tail INT, at INT"


def gear_hashes(data: np.ndarray, reach: int) -> np.ndarray:
    """The gear hash of every ``reach`` bytes in a row (a power of two, at most 64), by the place of the first one."""
    hashes, done, shift = GEAR[data], 1, 64 // reach
    while done < reach:
        hashes = (hashes[:-done] << np.uint64(shift * done)) + hashes[done:]
        done *= 2
    return hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each value and the ``width - 1`` after it."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def chunks(ranges: np.ndarray, reach: int, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and end of every chunk: neighbouring windows of ``size`` bytes with the same smallest range hash.

    ``ranges`` holds the hash of every ``reach`` bytes in a row. Texts shorter than a window have no chunk.
    """
    windows = encoding.spread(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
    if len(windows) == 0:
        return np.zeros(0, np.uint64), windows, windows
    keys = _smallest(ranges, size - reach + 1)[windows]
    first = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (np.diff(windows) > 1))))
    return keys[first], windows[first], windows[np.append(first[1:], len(windows)) - 1] + size


def _origins(hashes: text_hash.RangeHashes, keys: np.ndarray, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Where the phrase that a chunk says again began; mostly the chunk's own start."""
    order = np.argsort(keys, kind="stable")
    a, b = order[:-1], order[1:]
    heads, tails = hashes.of(starts, starts + size), hashes.of(ends - size, ends)
    again = (text[a] == text[b]) & ((heads[a] == heads[b]) & (starts[b] - starts[a] < size) | (tails[a] == tails[b]) & (ends[b] - ends[a] < size))
    begun = np.maximum.accumulate(np.where(np.concatenate(([False], again)), 0, np.arange(len(order))))
    out = np.empty_like(starts)
    out[order] = starts[order[begun]]
    return out


def _cut_characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """How many bytes at the ``head`` and ``tail`` of byte ranges belong to characters that the range cuts."""
    head, tail = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
    if len(data) and data.max() >= 0x80:
        for back in (1, 2, 3):
            head += (data[starts + head] & 0xC0) == 0x80
            lead = data[ends - back]
            needs = np.where(lead >= 0xC0, 2 + (lead >= 0xE0) + (lead >= 0xF0), 0)
            tail[needs > back] = back
    return {"head": head, "tail": tail}


def _chunked(texts: DataFrame, size: int, reach: int, only_keys: bool) -> DataFrame:
    """Every chunk of ``texts`` as described by CHUNK, or just its key.

    The first cut is made by gear hashes. Chunks that are cut again keep where their phrase began.
    """
    again = "digest" in texts.columns

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = encoding.text_buffers(batch.column("text"))
            for a, b in encoding.slices(offsets, SLICE_BYTES):
                own, part = offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]]
                if len(part) < size:
                    continue
                hashes = text_hash.RangeHashes(part) if again or not only_keys else None
                begins = np.arange(len(part) - reach + 1) if again else None
                keys, starts, ends = chunks(hashes.of(begins, begins + reach) if again else gear_hashes(part, reach), reach, own, size)
                columns = {"key": keys.view(np.int64)}
                if not only_keys:
                    text = np.searchsorted(own, starts, side="right") - 1
                    given = {c: batch.column(c).slice(a, b - a).to_numpy(zero_copy_only=False)[text] for c in batch.schema.names if c != "text"}
                    at = given["at"] if again else np.zeros(len(text), np.int32)
                    start = (starts - own[text] + at).astype(np.int32)
                    origin = given["origin"] if again else start - (starts - _origins(hashes, keys, text, starts, ends, size))
                    # Neighbours with equal windows, as in one letter over and over, are alike however many there are.
                    digest = keys if reach == size else hashes.of(starts, ends)
                    columns |= {"digest": digest.view(np.int64), "doc_id": given["doc_id"], "start": start,
                                "length": (ends - starts).astype(np.int32), "back": (start - origin).astype(np.int32),
                                **_cut_characters(part, starts, ends), "at": at}
                yield pa.RecordBatch.from_pydict({name: pa.array(values) for name, values in columns.items()})

    return texts.mapInArrow(scan, "key BIGINT" if only_keys else CHUNK)


def _held(places: DataFrame) -> DataFrame:
    """Chunks with the ``first`` place of their digest, whether it has ``several``, and whether chunks of their key ``differ``."""
    place = F.struct("doc_id", (F.col("start") - F.col("back")).alias("origin"))
    digests = places.groupBy("digest").agg(F.min(place).alias("first"), F.min("key").alias("key"),
                                           (F.min(place) != F.max(place)).alias("several"))
    differing = places.groupBy("key").agg((F.min("digest") != F.max("digest")).alias("differ"))
    found = digests.join(differing, "key").drop("key")
    return places.drop("key").join(found, "digest").withColumn("repeated", place != F.col("first"))


def _cut_out(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The bytes of the chunks ``places``, to be cut again."""
    wanted = places.select("doc_id", "at", "digest", "start", "length", (F.col("start") - F.col("back")).alias("origin")).distinct()
    source = texts.select("doc_id", F.col("at") if "at" in texts.columns else F.lit(0).alias("at"), F.col("text").cast("binary").alias("whole"))
    piece = F.substring("whole", F.col("start") - F.col("at") + 1, F.col("length"))
    return source.join(wanted.hint("merge"), ["doc_id", "at"]).select("doc_id", F.col("start").alias("at"), "digest", "origin", piece.alias("text"))


def repeated_passages(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """Passages of ``(doc_id, text)`` that more than one place in the corpus holds.

    Returns ``doc_id, start, length`` (UTF-8 bytes, whole characters), ``repeated`` (false for the place that keeps
    the passage: the smallest doc_id and start) and ``first_doc_id`` (who keeps its beginning). Bytes that also belong
    to a repeated passage aren't kept, and fewer than ``min_passage`` (at least 8) left beside one aren't listed as kept.
    Rows without an id or text take no part; rows alike in both count as one. An empty table gives an empty result.
    """
    session.ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    gear_reach = min(64, 1 << (min_passage * 2 // 5).bit_length() - 1)
    found = None
    for reach in (gear_reach, min_passage * 4 // 5, min_passage):
        shared = _chunked(texts, min_passage, reach, only_keys=True).groupBy("key").count().where("count > 1")
        places = storage.save(_chunked(texts, min_passage, reach, only_keys=False).join(shared, "key", "left_semi"), "chunks")
        held = storage.save(_held(places), "held-chunks")
        settled = held.where("repeated OR several").select(
            "doc_id", (F.col("start") + F.col("head")).alias("start"), (F.col("start") + F.col("length") - F.col("tail")).alias("stop"),
            F.when(F.col("repeated"), F.col("first.doc_id")).alias("first_doc_id"))
        found = settled if found is None else found.unionByName(settled)
        if reach < min_passage:
            texts = storage.save(_cut_out(texts, held.where("differ AND NOT repeated")), "differing-chunks")
    # Going through a document, a passage opens or closes where the ranges around a byte change their kind.
    # All of a document's ranges meet first, so that nothing is shuffled again.
    again = F.col("repeated")
    ends = found.repartition("doc_id").select("doc_id", F.col("first_doc_id").isNotNull().alias("repeated"), F.inline(F.array(
        F.struct("start", F.lit(1).alias("step"), "first_doc_id"),
        F.struct(F.col("stop").alias("start"), F.lit(-1).alias("step"), F.lit(None).cast("bigint").alias("first_doc_id")))))
    steps = ends.groupBy("doc_id", "start").agg(F.sum(F.when(again, F.col("step")).otherwise(0)).alias("repeating"),
                                                F.sum("step").alias("all"), F.min("first_doc_id").alias("first_doc_id"))
    order = Window.partitionBy("doc_id").orderBy("start")
    kinds = steps.withColumn("repeated", F.when(F.sum("repeating").over(order) > 0, True).when(F.sum("all").over(order) > 0, False))
    changes = kinds.withColumn("before", F.lag("repeated").over(order)).where(~again.eqNullSafe(F.col("before")))
    passages = changes.withColumn("length", F.lead("start").over(order) - F.col("start"))
    return passages.where(again | ~again & (F.col("length") >= min_passage)).select(
        "doc_id", "start", "length", "repeated", F.when(again, F.col("first_doc_id")).otherwise(F.col("doc_id")).alias("first_doc_id"))


def without_repeats(docs: DataFrame, min_passage: int = MIN_PASSAGE) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text`` except in one document that keeps it.

    Other columns stay as they are. Documents of which only white space is left go; texts that repeat nothing, null
    ones included, stay unchanged. Rows alike in doc_id and text count as one document.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("text").alias("whole"),
                        F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"))
    found = repeated_passages(keyed.select(F.col("key").alias("doc_id"), F.col("whole").alias("text")), min_passage).where("repeated")
    cuts = found.groupBy(F.col("doc_id").alias("key")).agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("cuts"))
    # The bytes between two cuts, before the first and after the last one.
    left = F.expr("""decode(aggregate(transform(sequence(0, size(cuts)), i ->
        substring(CAST(whole AS BINARY), IF(i = 0, 0, cuts[i - 1].start + cuts[i - 1].length) + 1,
                  IF(i = size(cuts), octet_length(whole), cuts[i].start) - IF(i = 0, 0, cuts[i - 1].start + cuts[i - 1].length))),
        CAST('' AS BINARY), (all, part) -> concat(all, part)), 'UTF-8')""")
    uncut = F.col("cuts").isNull()
    joined = keyed.join(cuts.hint("merge"), "key", "left").withColumn("whole", F.when(uncut, F.col("whole")).otherwise(left))
    columns = [F.col("whole").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return joined.where(uncut | F.col("whole").rlike(r"\S")).select(*columns)
