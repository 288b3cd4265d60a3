"""Token files, token counts and packing: exact round trips on small texts made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from vigilog.llm import best_fit, separator_scan, sequence_files

# Odd texts: nulls, white space of all kinds, marks, several scripts, special tokens, and a very long one.
TEXTS = [None, "", " ", "a", "Hello, world. It's  2024!\r\n\tNew line\n\nand more .", "naïve café — “quoted”… 日本語テキスト 😀😀",
         "<|endoftext|> inside", "a.b,c d e f　g", "x" * 5000, "The quick brown fox, and the lazy dog.\n" * 900, "a"]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encoded(name: str, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [end_id] for t in TEXTS]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, ids STRING").repartition(3)


def test_sequence_files_round_trip(docs, tmp_path):
    files = sequence_files.write_sequences(docs, tokenizer_file("byte_bpe_50k.json"), str(tmp_path))
    want, start = [], 0
    for i, ids in enumerate(encoded("byte_bpe_50k.json", 2)):
        want.append((i * 3, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, sequence_files.read_documents(files).collect())) == want
    listed = sorted(files.collect())
    stream = np.concatenate([part for f in listed for part in sequence_files.SequenceFile(f.location).stream()])
    assert stream.tolist() == sum(encoded("byte_bpe_50k.json", 2), [])
    last = sequence_files.SequenceFile(listed[-1].location)
    ids, mask = last.sequence((listed[-1].ids - 1) // sequence_files.SEQUENCE_LENGTH)
    assert len(ids) == len(mask) == sequence_files.SEQUENCE_LENGTH
    assert mask.true_count == (listed[-1].ids - 1) % sequence_files.SEQUENCE_LENGTH + 1


def test_pieces_and_their_places(docs):
    rows = best_fit.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).collect()
    by_doc: dict = {}
    for r in sorted(rows):
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, ids in enumerate(encoded("word_bpe_49k.json", 0)):
        pieces = [ids[a:a + 2048] for a in range(0, len(ids), 2048)]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i * 3]] == [
            (k, 2048 * k, len(p), crc(p)) for k, p in enumerate(pieces)]
    places: dict = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048


def test_best_fit_takes_the_tightest_open_sequence():
    rng = np.random.default_rng(4)
    for capacity in (1, 7, 64, 100):
        lengths = rng.integers(1, capacity + 1, 300)
        sequence, offset = best_fit.best_fit(lengths, capacity)
        used: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [u for u in used if u + lengths[i] <= capacity]
            assert offset[i] == max(fits, default=0)
            used.append(max(fits, default=0) + lengths[i])
            if fits:
                used.remove(max(fits))
        assert len(used) == len(set(sequence.tolist()))


def test_token_counts_of_flat_files(spark, tmp_path):
    rng, files, want = np.random.default_rng(5), [], []
    sizes = [[3, 0, 0, 25, 1], [40], [], [0], [5, 5, 4]]
    for n, documents in enumerate(sizes):
        location, ids, start = str(tmp_path / f"{n}.bin"), [], 0
        for k, size in enumerate(documents):
            ids += rng.integers(10, 60_000, size).tolist() + [9]
            want.append((location, k, start, size, True))
            start += size + 1
        if n == 4:  # ids after the last separator are a document cut short
            ids += [11, 12]
            want.append((location, 3, start, 2, False))
        np.array(ids, "<u2").tofile(location)
        files.append((location, len(ids)))
    table = spark.createDataFrame(files, "location STRING, ids BIGINT")
    for block in (1, 5, 7, 1000):
        assert sorted(map(tuple, separator_scan.count_tokens(table, 9, block_ids=block).collect())) == want


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    assert best_fit.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    files = sequence_files.write_sequences(none, tokenizer_file("byte_bpe_50k.json"), str(tmp_path))
    assert sequence_files.read_documents(files).count() == 0
    assert separator_scan.count_tokens(spark.createDataFrame([], "location STRING, ids BIGINT"), 9).count() == 0


def test_ids_beyond_the_format_are_refused(tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"a": 0, "b": 70_000}, unk_token="a"))
    tokenizer.save(str(tmp_path / "wide.json"))
    with pytest.raises(ValueError):
        sequence_files.check_ids(str(tmp_path / "wide.json"), 2)
    with pytest.raises(ValueError):
        sequence_files.check_ids(tokenizer_file("byte_bpe_50k.json"), 65_536)
