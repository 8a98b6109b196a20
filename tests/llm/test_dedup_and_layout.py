"""Line, passage and exact deduplication, mixing and sharding against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random
import uuid
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartrank.llm import chunk_dedup, digest_index, histogram_shards, line_dedup, mixing
from chartrank.operators.components import components
from chartrank.llm.perfect_hash import HashedCounts

DOCS = "doc_id long, text string, shard string, source string"


def some_docs(spark, n=300):
    rng = random.Random(7)
    lines = ["Menu", " menu\t", "", "Terms of use", *(f"line {i}" for i in range(200))]
    rows = [(i, "\n".join(rng.choice(lines[:4] if rng.random() < 0.3 else lines) for _ in range(rng.randrange(12))), "x", rng.choice(["a", "b", None, "ß"])) for i in range(n)]
    rows += [(n, None, None, None), (None, "Menu\nown", None, "a"), (0, rows[0][1], "x", rows[0][3]), (2**60 + 1, "menu\nlast", None, "a")]
    return spark.createDataFrame(rows, DOCS), rows


def test_perfect_hash_is_minimal_and_exact():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**64, 20_000, dtype=np.uint64))
    table = HashedCounts.from_bytes(HashedCounts.build(keys[::2], np.arange(len(keys[::2])) + 1).to_bytes())
    assert sorted(table.slots(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert table.lookup(keys[::2]).tolist() == list(range(1, len(keys[::2]) + 1)) and not table.lookup(keys[1::2]).any()
    alike = (keys[:50, None] ^ np.arange(40, dtype=np.uint64)).ravel()  # Keys that share all but their last bits.
    assert not HashedCounts.build(alike[::2], np.ones(1000)).lookup(alike[1::2]).any()
    assert HashedCounts.build(keys[:0], keys[:0]).lookup(keys[:3]).tolist() == [0, 0, 0]


@pytest.mark.parametrize("shard_lines", [1 << 20, 8])
def test_frequent_lines_go_everywhere(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "_SHARD_LINES", shard_lines)
    docs, rows = some_docs(spark)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    n = Counter(k for _, text, *_ in rows for k in {key(x) for x in (text or "").split("\n")} if k)
    expected = sorted((doc or -1, "\n".join(x for x in (text or "").split("\n") if n[key(x)] < 10)) for doc, text, *_ in rows)
    found = line_dedup.drop_frequent_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted((r.doc_id or -1, r.text) for r in found.collect()) == expected
    assert line_dedup.drop_frequent_lines(docs.limit(0)).count() == 0


def test_repeated_passage_goes_from_later_documents(spark):
    rng = random.Random(9)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n))
    shared, own = words(80), [words(rng.randrange(30, 300)) for _ in range(20)]
    rows = [(i, f"{x} {shared} {words(40)}" if i % 2 else x, None, None) for i, x in enumerate(own)] + [(50, None, None, None), (None, shared, None, None)]
    found = {r.doc_id: r for r in chunk_dedup.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text, *_ in rows:
        if i in (None, 50) or i % 2 == 0 or i == 1:
            assert found[i].text == text and not found[i].passages
        else:
            assert len(found[i].passages) == 1 and found[i].passages[0].words > 30 and found[i].text.startswith(own[i][:100])


def test_no_repeated_passage_of_over_fifty_words_stays(spark):
    rng = random.Random(10)
    words = lambda n: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    shared = [words(51 + i % 10) for i in range(2000)]
    rows = [(i + k * len(shared), f"{words(30)} {x} {words(30)}", None, None) for k in range(2) for i, x in enumerate(shared)]
    found = chunk_dedup.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).select("doc_id", F.size("passages").alias("n")).collect()
    assert all(r.n == (r.doc_id >= len(shared)) for r in found)


def test_only_what_one_earlier_document_holds_is_removed(spark):
    rng = random.Random(12)
    phrases = [[f"{rng.choice('abcdefg')}{rng.randrange(10**6)}" for _ in range(rng.randrange(5, 45))] for _ in range(60)]
    texts = [[w for _ in range(12) for w in rng.choice(phrases)] for _ in range(60)]
    found = chunk_dedup.drop_repeated_passages(spark.createDataFrame([(i, " ".join(x), None, None) for i, x in enumerate(texts)], DOCS)).collect()
    removed = 0
    for r in found:
        earlier = {tuple(x[i:i + 20]) for x in texts[:r.doc_id] for i in range(len(x) - 19)}
        own = texts[r.doc_id]
        held = {i + k for i in range(len(own) - 19) if tuple(own[i:i + 20]) in earlier for k in range(20)}
        raw = " ".join(own).encode()
        for passage in r.passages:
            first = len(raw[:passage.begin].split())
            assert set(range(first, first + passage.words)) <= held and passage.first_doc_id < r.doc_id
            removed += passage.words
        assert len(r.text.split()) >= len(own) - sum(p.words for p in r.passages)
    assert removed > 1000


def test_repeated_passages_without_blanks_go(spark):
    rng = random.Random(13)
    text = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n))
    shared = text(120)
    docs = spark.createDataFrame([(i, text(40) + shared + text(40), None, None) for i in range(2)], DOCS)
    assert [len(r.passages) for r in chunk_dedup.drop_repeated_passages(docs).orderBy("doc_id").collect()] == [0, 1]


def test_exact_duplicates_over_two_deliveries(spark, scratch):
    rows = [(1, "a b"), (2, "A b"), (3, None), (50, ""), (90, "a B"), (99, "c"), (100, "c "), (7, "only")]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'' lang", "'' source", "0L n_chars").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in digest_index.exact_duplicates(spark, scratch).collect()}
    assert found == {1: (90, 3, False), 2: (90, 3, False), 90: (90, 3, True), 3: (50, 2, False), 50: (50, 2, True),
                     99: (99, 1, True), 100: (100, 1, True), 7: (7, 1, True)}


def test_digest_index_knows_earlier_deliveries(spark, scratch):
    index = f"digests_{uuid.uuid4().hex}"
    first = spark.createDataFrame([(1, "Ab"), (2, "aB"), (2, "ab"), (3, None), (4, ""), (5, "É")], "doc_id long, text string")
    later = spark.createDataFrame([(9, "AB"), (10, "é"), (11, "é")], "doc_id long, text string")
    kept = lambda docs: [(r.doc_id, r.keep_id, r.group_size) for r in digest_index.deduplicate(docs, index, f"{scratch}/index").where("kept").orderBy("doc_id").collect()]
    assert kept(first) == [(2, 2, 3), (4, 4, 2), (5, 5, 1)]
    assert kept(later) == [(11, 11, 2)]
    assert kept(first) == [(2, 2, 3), (4, 4, 2), (5, 5, 1)]
    assert spark.table(index).count() == 4


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 9), None, s) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 90)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.with_copies(docs, mixing.plan_mix(docs, (3, 1, 2), 1.5, 2)).withColumn("size", mixing.word_count(F.col("text"))).collect()
    taken, total = defaultdict(int), sum(r.size for r in mixed)
    for r in mixed:
        taken[r.source] += r.size * r.copies
        assert r.copies <= 2
    assert abs(sum(taken.values()) - 1.5 * total) <= 20
    for r in mixed:
        assert abs(taken[r.source] - r.target) <= 20 and r.target <= 2 * r.source_size
    assert len(mixing.mix_sources(docs).collect()) == sum(r.copies for r in mixed)
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    clashing = docs.withColumns({"target": F.lit("own"), "source_size": F.col("doc_id"), "Copies": F.lit(7)})
    found = mixing.mix_sources(clashing)
    assert found.columns == clashing.columns and found.where("target = 'own' and source_size = doc_id and Copies = 7").count() == found.count() > 0


@pytest.mark.parametrize("part_rows", [1 << 18, 7])
def test_shards_are_even_and_gapless(spark, monkeypatch, part_rows):
    monkeypatch.setattr(histogram_shards, "_PART_ROWS", part_rows)
    rng = random.Random(11)
    rows = [(i, "same text" if i % 3 == 0 else "x" * rng.randrange(400), "old", None) for i in range(3000)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = histogram_shards.shard_by_bytes(docs, 8, histogram_shards.document_bytes(F.col("text")), F.col("text"), F.col("doc_id"))
    assert found.columns == ["doc_id", "text", "source", "shard", "slot"]
    shards = defaultdict(list)
    for r in found.collect():
        shards[r.shard].append((r.slot, len(r.text or "") + 16))
    sizes = [sum(n for _, n in x) for x in shards.values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) < 0.05 * np.mean(sizes)
    assert all(sorted(s for s, _ in x) == list(range(len(x))) for x in shards.values())
    assert histogram_shards.shard_by_bytes(docs.limit(0), 8, F.lit(1), F.col("text"), F.col("doc_id")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}
