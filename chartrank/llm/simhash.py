"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

A fingerprint has 64 bits; two documents are linked when theirs differ in few
of them. The fingerprints form a binary trie, which is joined with itself: pairs
of nodes are descended together, the bits in which their paths differ add up,
and a pair is dropped as soon as it exceeds the budget.

To spread the join over a cluster, the 64 bits are cut into two blocks more
than the budget. Two linked fingerprints then agree in at least two blocks, so
for each choice of two blocks there is a trie with these bits on top, whose
subtrees below them are joined independently. A subtree with too many
fingerprints for one task, such as the variants of one template, is divided in
the same way again by its remaining bits. Equal fingerprints are one leaf,
so copies cost nothing, however many there are. Within a subtree the budget
rises step by step, and pairs of nodes that already belong together are
skipped, so a dense group of variants is linked without comparing all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.operators.common import materialize
from chartrank.operators.components import components
from chartrank.sources.tables import read_table

#: Node pairs, keys and shingles worked on at once.
_AT_ONCE = 1 << 20

#: Fingerprints that one subtree may hold before it is divided.
SUBTREE_SIZE = 1 << 17


def fingerprint(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of a text's lower-cased word shingles; 0 for a text without words.

    A text with fewer words than a shingle is one shingle. A bit is set when it
    is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.append(0, end[:-1] + 1)
    n = max(1, len(words) - shingle_words + 1)
    last = end[-n:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, _AT_ONCE):
        spans = zip(start[at:min(n, at + _AT_ONCE)].tolist(), last[at:at + _AT_ONCE].tolist())
        h = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 4, to: str = "fingerprint") -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return docs.withColumn(to, of("text"))


def deeper_tops(top: int, max_bits: int) -> list[int]:
    """Masks of the bits on top of the tries that a trie with the bits ``top`` on top is divided into.

    The other bits are cut into two blocks more than ``max_bits``; each choice of two
    blocks joins the top. Too few bits to fill the blocks are not divided further.
    """
    free = [bit for bit in range(64) if not top >> bit & 1]
    if len(free) < 2 * (max_bits + 2):
        return []
    blocks = [sum(1 << int(bit) for bit in block) for block in np.array_split(free, max_bits + 2)]
    return [top | x | y for x, y in combinations(blocks, 2)]


def _arranged(prints: np.ndarray, top: int) -> np.ndarray:
    """The fingerprints with the bits of the mask ``top`` moved to the top, the others below."""
    out, bits = np.zeros(len(prints), dtype=np.uint64), sorted(range(64), key=lambda bit: not top >> bit & 1)
    at = 0
    while at < 64:
        width = next((w for w in range(1, 64 - at) if bits[at + w] != bits[at] + w), 64 - at)
        if width == 64:
            return prints
        run = (prints >> np.uint64(bits[at])) & np.uint64((1 << width) - 1)
        out, at = (out << np.uint64(width)) | run, at + width
    return out


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Joins the groups of a and b, pair by pair; ``root`` holds each key's smallest companion."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        parent = np.arange(len(root))
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        root = parent[root]
    return root


def join_subtrees(keys: np.ndarray, top: int, max_bits: int) -> np.ndarray:
    """Groups sorted distinct keys that agree in their ``top`` bits and are linked; returns each key's smallest companion."""
    root = np.arange(len(keys))
    cut = np.flatnonzero(np.append(True, (keys[1:] ^ keys[:-1]) >> np.uint64(64 - top) != 0))
    end = np.append(cut[1:], len(keys))
    many = end - cut > 1
    cut, end = cut[many], end[many]
    for budget in range(1, max_bits + 1):
        stack = [(top, np.stack([cut, end, cut, end, np.zeros_like(cut)]))]
        while stack:
            depth, pairs = stack.pop()
            changes = np.append(0, np.cumsum(root[1:] != root[:-1]))
            a0, a1, b0, b1, _ = pairs
            together = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (root[a0] == root[b0])
            pairs = pairs[:, ~together]
            leaves = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
            a, b = pairs[0, leaves], pairs[2, leaves]
            near = np.bitwise_count(keys[a] ^ keys[b]) <= budget
            root = _unite(root, a[near], b[near])
            pairs = pairs[:, ~leaves]
            if not pairs.shape[1]:
                continue
            if pairs.shape[1] > _AT_ONCE:
                half = pairs.shape[1] // 2
                stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
                continue
            a0, a1, b0, b1, errors = pairs
            bit = np.uint64(63 - depth)
            middle = lambda lo, hi: np.clip(np.searchsorted(keys, (((keys[lo] >> bit) | np.uint64(1)) << bit)), lo, hi)
            am, bm = middle(a0, a1), middle(b0, b1)
            twins = a0 == b0
            below = np.concatenate([
                np.stack([a0, am, b0, bm, errors]),
                np.stack([am, a1, bm, b1, errors]),
                np.stack([a0, am, bm, b1, errors + 1]),
                np.stack([am, a1, b0, bm, errors + 1])[:, ~twins],
            ], axis=1)
            some = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
            stack.append((depth + 1, below[:, some]))
    return root


def link_fingerprints(prints: DataFrame, max_bits: int = 4, subtree_size: int = SUBTREE_SIZE) -> DataFrame:
    """Links (a, b) that join every two of the distinct fingerprints within ``max_bits`` differing bits.

    Each subtree returns at most one link for each of its fingerprints; pairs
    that these links already join are not repeated. Subtrees with more than
    ``subtree_size`` fingerprints are divided until they have fewer, or so few bits
    are left that they can't have many.
    """
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for top, rows in batch.groupby("top"):
                for mask in deeper_tops(int(top) % 2**64, max_bits):
                    mask = np.array([mask], np.uint64).view(np.int64)[0]
                    yield pd.DataFrame({"top": mask, "path": rows["fingerprint"] & mask, "fingerprint": rows["fingerprint"]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for subtrees in _whole_subtrees(batches):
            for top, rows in subtrees.groupby("top"):
                top, own = int(top) % 2**64, np.unique(rows["fingerprint"].to_numpy())
                keys = _arranged(own.view(np.uint64), top)
                order = np.argsort(keys)
                root = join_subtrees(keys[order], top.bit_count(), max_bits)
                moved = np.flatnonzero(root != np.arange(len(root)))
                if len(moved):
                    yield pd.DataFrame({"a": own[order[moved]], "b": own[order[root[moved]]]})

    subtree, links = ["top", "path"], []
    whole = materialize(prints.select(F.lit(0).cast("long").alias("top"), "fingerprint"))
    while True:
        placed = whole.mapInPandas(spread, "top long, path long, fingerprint long")
        large = None
        if whole.count() > subtree_size:
            divisible = F.bit_count("top") <= 64 - 2 * (max_bits + 2)
            counts = placed.where(divisible).groupBy(*subtree).agg(F.count("*").alias("n"))
            large = materialize(counts.where(F.col("n") > subtree_size).select(*subtree))
            large = None if large.isEmpty() else large
        small = placed if large is None else placed.join(large, subtree, "left_anti")
        links.append(small.repartition(*subtree).sortWithinPartitions(*subtree).mapInPandas(join, "a long, b long"))
        if large is None:
            return reduce(DataFrame.union, links)
        whole = materialize(placed.join(large, subtree, "left_semi").select("top", "fingerprint"))


def _whole_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames of about _AT_ONCE rows that end where a subtree ends."""
    held, n = [], 0
    for batch in batches:
        held, n = [*held, batch], n + len(batch)
        if n >= _AT_ONCE:
            rows = pd.concat(held, ignore_index=True)
            before = np.flatnonzero((rows["top"] != rows["top"].iat[-1]) | (rows["path"] != rows["path"].iat[-1]))
            cut = before[-1] + 1 if len(before) else 0
            if cut:
                yield rows[:cut]
            held, n = [rows[cut:]], len(rows) - cut
    if n:
        yield pd.concat(held, ignore_index=True)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each document; the component is its smallest doc_id.

    Null and empty texts share the fingerprint 0. A row without doc_id counts
    for its text but has no say in the component's name. No documents give no rows.
    """
    printed = with_fingerprint(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint").checkpoint()
    groups = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    linked = components(link_fingerprints(printed.select("fingerprint").distinct(), max_bits))
    placed = groups.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    alone = placed.where("root is null and n > 1").select("fingerprint", F.col("first").alias("component_id"))
    members = placed.where("root is not null").select("fingerprint", "root", "first")
    named = members.groupBy("root").agg(F.min("first").alias("component_id"))
    named = members.join(named, "root").select("fingerprint", "component_id").union(alone)
    found = printed.join(named, "fingerprint", "left")
    return found.select("doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keeps one document of each component, the one with the smallest doc_id.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_components(spark, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
