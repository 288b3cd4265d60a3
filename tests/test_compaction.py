"""Merged archives keep every line, stay within the size bound and survive runs that were cut off."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from vigilog.plans import archive_compaction as C
from vigilog.sinks import files as K


@pytest.fixture
def archive(spark, tmp_path):
    """Lines made up for the test in three buckets, one of them far larger than the others."""
    draw = random.Random(5)
    rows = [("2026-02-02--0" + draw.choice("1112"), draw.choice(["", "é", "x"]) * draw.randrange(120)) for _ in range(3000)]
    rows += [("2026-02-02--03", "y" * 5000), ("2026-02-02--03", "")]
    frame = spark.createDataFrame(rows, "bucket STRING, line STRING").repartition(9)
    K.write_lines(frame, str(tmp_path / "small"), partition_by=["bucket"])
    return str(tmp_path / "small"), Counter(rows)


def data_files(folder: str) -> dict[str, list[str]]:
    return {at: [os.path.join(at, f) for f in names if f.startswith("part-")] for at, _, names in os.walk(folder) if "bucket=" in at}


@pytest.mark.parametrize("max_bytes", [2000, 1 << 27])
def test_laws_of_the_merged_archive(spark, archive, tmp_path, max_bytes):
    source, lines = archive
    before, target = sorted(os.walk(source)), str(tmp_path / "merged")
    report = {r.bucket: (r.lines, r.files) for r in C.compact_archive(spark, source, target, max_bytes).collect()}
    assert Counter((r.bucket, r.line) for r in C.archive_lines(spark, target).collect()) == lines
    assert sorted(os.walk(source)) == before
    for folder, files in data_files(target).items():
        sizes = [os.path.getsize(f) for f in files]
        bucket = folder.partition("bucket=")[2]
        longest = max(len(line.encode()) + 1 for b, line in lines if b == bucket)
        assert min(sizes) > 0 and max(sizes) <= max_bytes + longest
        assert len(files) == 1 if sum(sizes) <= max_bytes else len(files) <= sum(sizes) / max_bytes + 1
        assert report[bucket] == (sum(n for (b, _), n in lines.items() if b == bucket), len(files))


def test_runs_again_and_after_a_cut(spark, archive, tmp_path, monkeypatch):
    source, lines = archive
    target = str(tmp_path / "merged")
    with monkeypatch.context() as broken:
        broken.setattr(C, "archive_report", lambda *_: 1 / 0)  # ends after writing, before the new archive is in place
        with pytest.raises(ZeroDivisionError):
            C.compact_archive(spark, source, target)
    assert not os.path.exists(target)
    for _ in range(2):
        C.compact_archive(spark, source, target)
        assert Counter((r.bucket, r.line) for r in C.archive_lines(spark, target).collect()) == lines
    K.write_lines(spark.createDataFrame([("2026-02-02--01", "more")], "bucket STRING, line STRING"), source, partition_by=["bucket"])
    with pytest.raises(RuntimeError):
        C.compact_archive(spark, source, target)
