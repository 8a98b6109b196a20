from __future__ import annotations

import random

import numpy as np
import xxhash

from chartrank.llm import simhash

TEXT = "doc_id long, text string"


def brute_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    for i in prints:
        for j in prints:
            if i < j and bin((prints[i] ^ prints[j]) & (2**64 - 1)).count("1") <= max_bits:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return root


def test_fingerprint_counts_bits_of_all_shingles():
    words = "One two\tthree  four\x0bfive one two three four".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint("One two\tthree  four\x0bfive one two three four", 4) % 2**64 == expected
    assert simhash.fingerprint("Only two", 4) % 2**64 == xxhash.xxh64_intdigest("only two", 42)
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n ", 4) == 0


def test_trie_join_finds_the_links_of_all_pairs():
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(30)]
    prints = sorted({b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) & (2**64 - 1) for b in base for _ in range(12)})
    keys = np.array(prints, dtype=np.uint64)
    found = simhash.join_subtrees(keys, 1, 4)
    halves = [{i: p for i, p in enumerate(prints) if p >> 63 == side} for side in (0, 1)]
    expected = brute_components(halves[0], 4) | brute_components(halves[1], 4)
    assert dict(enumerate(found.tolist())) == expected


def test_large_subtrees_are_divided(spark, monkeypatch):
    """Many variants of one template, with few enough bits changed to share subtrees and enough to be different groups."""
    rng = random.Random(8)
    template = rng.getrandbits(64)
    change = lambda p, most: p ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(most + 1)))
    centres = [change(template, 10) for _ in range(60)]
    prints = np.array(sorted({change(c, 3) for c in centres for _ in range(4)} | {0, 2**64 - 1}), np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    levels, written = [], simhash.materialize
    monkeypatch.setattr(simhash, "materialize", lambda df: levels.append(df.columns) or written(df))
    links = simhash.link_fingerprints(table, 4, subtree_size=15).collect()
    assert levels.count(["top", "fingerprint"]) > 1
    assert all(((a ^ b) % 2**64).bit_count() for a, b in links)
    root = {p: p for p in prints}
    for a, b in links:
        old, new = root[a], root[b]
        root = {p: new if r == old else r for p, r in root.items()}
    groups = lambda of: {frozenset(p for p in of if of[p] == r) for r in set(of.values())}
    expected = brute_components(dict(enumerate(prints)), 4)
    assert groups(root) == groups({prints[i]: r for i, r in expected.items()})
    assert 1 < len(groups(root)) < len(prints)


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(rng.randrange(60))) for _ in range(25)]
    rows = [(i, t) for i, t in enumerate(texts * 3)]
    rows += [(100 + i, t + " end") for i, t in enumerate(texts)] + [(200, None), (201, ""), (202, "  ")]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, TEXT)).collect()}
    expected = brute_components({i: simhash.fingerprint(t, 4) for i, t in rows}, 4)
    assert {i: r.component_id for i, r in found.items()} == expected


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e", "x"), (1, "A b c d e", "y"), (2, "other words stand here now", None), (None, "a b c d e", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
