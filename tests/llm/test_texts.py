"""Classifiers, passages, source mixing and the whole pipeline, on texts made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigilog.llm import chunk_dedup, jaccard_join, language_id, source_mix, toxicity

# Three invented languages that differ in their letters and endings.
LANGUAGES = {"aa": ("klmt", "aeo", ("ka", "lo", "t")), "bb": ("ñbdz", "iué", ("ción", "é", "uz")), "cc": ("wsgh", "äöu", ("sch", "ng", "ö"))}


def invented_text(rng, language: str, words: int) -> str:
    first, middle, ends = LANGUAGES[language]
    return " ".join(str(rng.choice(list(first))) + str(rng.choice(list(middle))) + str(rng.choice(list(first))) + str(rng.choice(ends))
                    for _ in range(words))


def test_language_of_texts_kept_from_training(spark):
    rng = np.random.default_rng(6)
    rows = [(i, invented_text(rng, name, int(rng.integers(5, 80))), name) for i, name in enumerate(sorted(LANGUAGES) * 120)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING")
    network = language_id.train_network(docs, docs.where("doc_id % 4 != 0").select("doc_id", F.col("lang").alias("label")), steps=120)
    odd = spark.createDataFrame([(-1, None, "aa"), (-2, "", None), (-3, "12 + 3!", "bb")], docs.schema)
    found = {r.doc_id: r for r in language_id.identify(docs.union(odd), network).collect()}
    held_out = [found[i].lang_pred == name for i, _, name in rows if i % 4 == 0]
    assert np.mean(held_out) > 0.95 and all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3
    kept = language_id.keep_identified(docs.union(odd), network, least=0)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == rows


def test_columns_of_any_name_survive_every_stage(spark):
    names = ["key", "row", "cuts", "whole", "times", "_row", "_has_letter", "doc", "size"]
    texts = [invented_text(np.random.default_rng(i), "aa", 60) for i in range(12)]
    docs = spark.createDataFrame([(i, t, *names) for i, t in enumerate(texts + texts[:2])],
                                 "doc_id BIGINT, text STRING, " + ", ".join(f"{n} STRING" for n in names))
    network = language_id.train_network(docs, docs.select("doc_id", F.lit("aa").alias("label")), steps=5)
    mixed = docs.select(source_mix.row_key().alias("doc_id"), F.lit(60).alias("size"), F.lit(60).alias("taken"))
    for kept, n in ((language_id.keep_identified(docs, network, least=0), 14), (jaccard_join.one_of_each(docs), 12),
                    (chunk_dedup.without_repeats(docs), 12), (source_mix.repeat_taken(docs, mixed), 14)):
        rows = kept.collect()
        assert kept.schema.names == docs.columns and len(rows) == n and {tuple(r)[2:] for r in rows} == {tuple(names)}


def test_toxicity_of_texts_kept_from_training(spark):
    # Invented insults stand for toxic words; some only occur in texts kept from training with another ending.
    rng, insults = np.random.default_rng(7), ["gorblax", "snivvish", "drunkelt", "vilmorg"]
    rows, labels = [], []
    for i in range(600):
        words = invented_text(rng, "aa", int(rng.integers(10, 120))).split()
        toxic = i % 3 == 0
        for _ in range(4 if toxic else 0):
            words[rng.integers(len(words))] = str(rng.choice(insults)) + ("s" if i % 4 == 0 else "")
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows + [(-1, None), (-2, ""), (-3, "?!")], "doc_id BIGINT, text STRING")
    marked = spark.createDataFrame(labels, "doc_id BIGINT, label INT")
    network = toxicity.train_network(docs, marked.where("doc_id % 4 != 0"))
    score = {r.doc_id: r.score for r in toxicity.score_texts(docs, network).collect()}
    assert len(score) == 603 and all(0 <= s <= 1 for s in score.values())
    assert np.mean([(score[i] >= toxicity.THRESHOLD) == bool(y) for i, y in labels if i % 4 == 0]) > 0.9
    assert max(score[i] for i in (-1, -2, -3)) < 0.01


def test_repeated_passages_are_found_and_cut(spark):
    rng = np.random.default_rng(8)
    shared = invented_text(rng, "bb", 60)
    rows = [(i, invented_text(rng, "cc", 50)) for i in range(30)]
    for i in range(0, 30, 3):  # the passage stands at another place in every tenth document
        words = rows[i][1].split()
        rows[i] = (i, " ".join([*words[:i], shared, *words[i:]]))
    rows += [(40, None), (41, ""), (42, "short"), (43, "short")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id BIGINT, text STRING, key STRING")
    found = chunk_dedup.repeated_passages(docs).collect()
    assert {r.doc_id for r in found if r.repeated} == set(range(3, 30, 3)) and {r.doc_id for r in found if not r.repeated} == {0}
    text = dict(rows)
    for r in found:
        part = text[r.doc_id].encode()[r.start:r.start + r.length].decode()
        assert part in f" {shared} " or shared[40:-40] in part
    left = {r.doc_id: r.text for r in chunk_dedup.without_repeats(docs).collect()}
    assert sorted(left) == [i for i, _ in rows]
    holders = {i for i, t in rows if t and shared in t}
    assert all(left[i] == t for i, t in rows if i not in holders)
    keepers = [i for i in holders if left[i] == text[i]]  # one of them, whichever it is
    assert len(holders) == 10 and len(keepers) == 1
    for i in holders.difference(keepers):
        assert shared[100:200] not in left[i] and len(left[i]) < len(text[i]) - len(shared) / 2
    assert chunk_dedup.repeated_passages(docs.limit(0)).count() == 0


def repeated_bytes(rows: list[tuple[int, str]], size: int) -> dict[int, set[int]]:
    """By brute force: the bytes of each text in windows that an earlier text holds too."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = text.encode()
        windows = [data[a:a + size] for a in range(len(data) - size + 1)]
        out[i] = {b for a, w in enumerate(windows) if w in seen for b in range(a, a + size)}
        out[i] = {b for b in out[i] if whole_character(data, b) <= out[i]}
        seen.update(windows)
    return out


def whole_character(data: bytes, at: int) -> set[int]:
    first, last = at, at + 1
    while data[first] & 0xC0 == 0x80:
        first -= 1
    while last < len(data) and data[last] & 0xC0 == 0x80:
        last += 1
    return set(range(first, last))


def test_repeated_passages_match_brute_force_to_the_byte(spark):
    rng, rows = np.random.default_rng(12), []
    passages = [invented_text(rng, "bb", int(rng.integers(14, 60))) for _ in range(40)]
    passages += ["kalo " * 50, "one phrase said over and over, longer than others are, " * 6, "日本語" * 30, "x" * 300]
    for i in range(240):  # parts of passages too, so that the first holder of a part may not hold the whole
        whole = passages[i % len(passages)]
        a = int(rng.integers(0, 40)) if i % 3 == 0 else 0
        rows.append((i, f"{invented_text(rng, 'cc', 20)} {i}<{whole[a:]}>{i} {invented_text(rng, 'aa', 20)}"))
    found = chunk_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    cut = {i: set() for i, _ in rows}
    for r in found:
        if r.repeated:
            cut[r.doc_id].update(range(r.start, r.start + r.length))
    assert cut == repeated_bytes(rows, chunk_dedup.MIN_PASSAGE)
    assert all(r.first_doc_id < r.doc_id if r.repeated else r.first_doc_id == r.doc_id for r in found)


def test_mix_reaches_the_targets_of_overlapping_sources(spark):
    rng = np.random.default_rng(9)
    rows = [(i, [["a"], ["b"], ["a", "b"], [None]][i % 4], int(rng.integers(0, 50))) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, sources ARRAY<STRING>, size BIGINT")
    targets = {"a": 40_000, "b": 5_000, None: 10_000}
    mixed = source_mix.mix_sources(docs, targets).collect()
    assert len(mixed) == 4000 and all(r.taken in (0, r.size, 2 * r.size) for r in mixed)
    assert sum(r.taken for r in mixed) == pytest.approx(55_000, abs=300)
    assert sum(r.taken for r in mixed if r.sources == [None]) == pytest.approx(10_000, abs=100)
    assert sorted(mixed) == sorted(source_mix.mix_sources(docs.repartition(5), targets).collect())
    assert source_mix.mix_sources(docs.limit(0), targets).count() == 0


def test_large_documents_leave_room_for_small_ones(spark):
    # Sizes made up for the test: in every source a few documents are as large as its whole target.
    rng = np.random.default_rng(10)
    rows = [(i, [f"s{i % 7}"], int(rng.choice([9000, 4000, 300, 40, 3], p=[.02, .03, .15, .4, .4]))) for i in range(2800)]
    targets = {f"s{i}": 5000 + 1000 * i for i in range(7)}
    docs = spark.createDataFrame(rows, "doc_id BIGINT, sources ARRAY<STRING>, size BIGINT")
    sums = dict(source_mix.mix_sources(docs, targets).groupBy(F.col("sources")[0]).agg(F.sum("taken")).collect())
    assert all(sums[s] == pytest.approx(t, rel=0.01) for s, t in targets.items())


def test_flow_reaches_the_cheapest_enumerated_mix():
    sizes, targets, repeats = {("a",): 2, ("b",): 3, ("a", "b"): 2}, {"a": 5, "b": 4}, 2
    cost = lambda taken: sum(max(0, taken[p] - n) for p, n in sizes.items())
    amounts = source_mix.pattern_amounts(sizes, targets, repeats)
    options = []  # words of each pattern, and how many of the shared ones go to the first source
    for a, b, both in itertools.product(*[range(n * repeats + 1) for n in sizes.values()]):
        if any(a + x <= targets["a"] and b + both - x <= targets["b"] for x in range(both + 1)):
            options.append({("a",): a, ("b",): b, ("a", "b"): both})
    most = max(sum(o.values()) for o in options)
    assert sum(amounts.values()) == most and cost(amounts) == min(cost(o) for o in options if sum(o.values()) == most)


def test_repeats_cost_more_than_first_uses():
    # All of both patterns is used once before anything is repeated.
    amounts = source_mix.pattern_amounts({("a",): 100, ("a", "b"): 100}, {"a": 150, "b": 60}, repeats=2)
    assert sum(amounts.values()) == 210 and min(amounts.values()) >= 100


def test_targets_share_what_full_sources_leave():
    assert source_mix.capped_targets({"a": 10, "b": 1000, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 320, 2) == {"a": 20, "b": 200, "c": 100}


@pytest.mark.parametrize("table_dir", ["odd_dir"])
def test_pipeline_keeps_columns_and_clean_documents(spark, request, table_dir):
    folder = request.getfixturevalue(table_dir)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = corpus_pipeline.known_language(spark, docs, folder)
    second = corpus_pipeline.near_duplicates(spark, first, folder)
    third = corpus_pipeline.repeated_passages(spark, second, folder)
    fourth = corpus_pipeline.source_mixture(spark, third, folder)
    assert [d.columns for d in (first, second, third, fourth)] == [docs.columns] * 4
    wordy = docs.where(F.regexp_count("text", F.lit(r"\w+")) >= 20).count()
    assert first.count() >= 0.95 * wordy and second.count() >= 0.8 * first.dropDuplicates(["text"]).count()
    placed = corpus_pipeline.packed_sequences(spark, fourth, folder)
    assert placed.select("doc_id").distinct().count() == fourth.select("doc_id").distinct().count()


def test_pipeline_of_an_empty_table(spark, tmp_path, odd_dir):
    spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
