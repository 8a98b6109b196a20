"""Finds benchmark items in training documents by BM25 search and exact overlap.

The items form an inverted index: for each word, the items that hold it with
their BM25 weight, in blocks of items that know their largest weight. Weights
are shares of what an item scores against its own text, so one threshold suits
all items. Every passage of every document is a query, answered by block-max
WAND for many passages at once: the largest weights of a passage's words are
added up for each block, and blocks that cannot reach the threshold are skipped.
An item's most widespread words, up to half the threshold, cannot make it a hit
by themselves, so these bounds leave them out. What remains is scored in full.
All items at the threshold or above are retrieved, and one counts as found when
the passage also holds its question and its answer nearly word for word: most of
their shingles, or all but a few changed, added or missing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.llm.tokens import Words, mix, pieces
from chartrank.operators.common import materialize
from chartrank.sources.tables import read_table

_K1, _B = 1.2, 0.75
_BLOCK = 16
#: Texts searched at once.
_TEXTS = 500
#: Items indexed at once; a larger benchmark is searched in several passes over the documents, with the same results.
_INDEX_BYTES = 4 << 20
_SHINGLE = 5


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each word, whatever its case and the marks around it."""
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for data, owner in pieces([(x or "").lower() for x in texts]):
        words = Words(data, owner, fold_case=False)
        owners.append(words.owner[words.is_word])
        hashes.append(words.hashes()[words.is_word])
    return np.concatenate(owners), np.concatenate(hashes)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` words in a row."""
    out = words[:max(0, len(words) - n + 1)].copy()
    for i in range(1, n):
        out = mix(out * np.uint64(3) + words[i:len(out) + i])
    return out


def fewest_edits(part: np.ndarray, passage: np.ndarray) -> int:
    """How many words to change, add or leave out until ``part`` stands somewhere in the passage."""
    at = np.arange(len(passage) + 1)
    cost = np.zeros(len(at), dtype=np.int64)
    for word in part:
        after = cost + 1
        after[1:] = np.minimum(after[1:], cost[:-1] + (passage != word))
        cost = np.minimum.accumulate(after - at) + at
    return int(cost.min())


def share_held(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of shingles that the passage holds, or of words in their place if that is more."""
    n = min(_SHINGLE, len(part))
    share = float(np.isin(shingles(part, n), shingles(passage, n)).mean())
    if np.isin(part, passage).mean() > share:
        share = max(share, (len(part) - fewest_edits(part, passage)) / len(part))
    return share


@dataclass
class BenchmarkCounts:
    """How many items a benchmark has, their mean length, and how many items hold each of some (sorted) words."""

    items: int
    mean_length: float
    words: np.ndarray
    n_items: np.ndarray


def _words_by_part(items: DataFrame) -> DataFrame:
    """(part, word, n_items, length): how many items of each part hold a word; a row without word sums up their lengths."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, own in batch.groupby("part"):
                texts = own["question"].tolist() + own["answer"].tolist()
                owner, words = words_of(texts)
                pairs = np.unique(np.stack([(owner % len(own)).astype(np.uint64), words]), axis=1)
                word, n = np.unique(pairs[1], return_counts=True)
                yield pd.DataFrame({"part": part, "word": pd.array([*word.view(np.int64), None], dtype="Int64"), "n_items": [*n, len(own)], "length": [*([0] * len(n)), len(words)]})

    counted = items.mapInPandas(count, "part long, word long, n_items long, length long")
    return materialize(counted.groupBy("part", "word").agg(F.sum("n_items").alias("n_items"), F.sum("length").alias("length")))


def _counts_of(part: int, by_part: DataFrame) -> BenchmarkCounts:
    """The whole benchmark's figures for the words of one part."""
    own = by_part.where((F.col("part") == part) & F.col("word").isNotNull()).select("word")
    known = by_part.join(F.broadcast(own), "word", "left_semi").groupBy("word").agg(F.sum("n_items").alias("n")).toPandas()
    items, length = by_part.where("word is null").agg(F.sum("n_items"), F.sum("length")).first()
    words = known["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return BenchmarkCounts(items, length / items, words[order], known["n"].to_numpy()[order])


class ItemIndex:
    """Inverted index of benchmark items; ``items`` has item_id, question and answer.

    With ``one_text``, the parts were split from one text, which may also be held as a whole.
    ``counts`` has the figures of the whole benchmark of which ``items`` are a part.
    """

    def __init__(self, items: pd.DataFrame, threshold: float, one_text: bool = False, counts: BenchmarkCounts | None = None):
        self.one_text = one_text
        self.threshold = threshold - 1e-9
        parts = zip(*[self._split(items[c].tolist()) for c in ("question", "answer")])
        self.ids, self.parts = self._alike_together(items["item_id"].tolist(), list(parts))
        whole = [np.concatenate(p) for p in self.parts]
        self.longest = max([len(x) for x in whole], default=0)
        length = np.array([len(x) for x in whole], dtype=float)
        item = np.repeat(np.arange(len(whole)), length.astype(int))
        self.terms, term = np.unique(np.concatenate(whole) if whole else np.zeros(0, np.uint64), return_inverse=True)
        pair, tf = np.unique(term.astype(np.int64) * max(1, len(whole)) + item, return_counts=True)
        term, self.item = pair // max(1, len(whole)), pair % max(1, len(whole))
        df = np.bincount(term, minlength=len(self.terms))
        n, mean = len(whole), max(length.mean(), 1) if len(length) else 1
        if counts:
            df, n, mean = counts.n_items[np.searchsorted(counts.words, self.terms)], counts.items, max(counts.mean_length, 1)
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (_K1 + 1) / (tf + _K1 * (1 - _B + _B * length[self.item] / mean))
        self.weight = weight / np.bincount(self.item, weight, minlength=len(whole))[self.item]
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.blocks = max(0, len(whole) - 1) // _BLOCK + 1
        # The postings that bounds are made of: all but each item's most widespread words.
        order = np.lexsort((term, -df[term], self.item))
        sums = np.cumsum(self.weight[order])
        first = np.searchsorted(self.item[order], self.item[order])
        telling = np.sort(order[sums - sums[first] + self.weight[order][first] > threshold / 2]) if len(order) else order
        telling_term, block = term[telling], self.item[telling] // _BLOCK
        edge = np.flatnonzero(np.append(True, (telling_term[1:] != telling_term[:-1]) | (block[1:] != block[:-1]))) if len(telling) else telling
        self.block, self.block_most = block[edge], np.maximum.reduceat(self.weight[telling], edge) if len(edge) else np.zeros(0)
        self.block_start = np.searchsorted(telling_term[edge], np.arange(len(self.terms) + 1))
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[(self.terms[np.unique(telling_term)] >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _alike_together(ids: list, parts: list) -> tuple[list, list]:
        """Orders items by their most widespread word and their length, which puts like items in a block."""
        own = [np.unique(np.concatenate(p)) for p in parts]
        words, n = np.unique(np.concatenate(own), return_counts=True) if own else ([], [])
        widespread = [int(words[(at := np.searchsorted(words, x))[np.argmax(n[at])]]) if len(x) else 0 for x in own]
        order = sorted(range(len(ids)), key=lambda i: (widespread[i], len(own[i])))
        return [ids[i] for i in order], [parts[i] for i in order]

    @staticmethod
    def _split(texts: list[str]) -> list[np.ndarray]:
        owner, words = words_of(texts)
        return np.split(words, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []

    def bounded(self, passage: np.ndarray, term: np.ndarray) -> dict[int, np.ndarray]:
        """For each passage that may hold an item, which blocks may; from its distinct telling words."""
        row, posting = self._postings(passage, term, self.block_start)
        pair, which = np.unique(row * self.blocks + self.block[posting], return_inverse=True)
        pair = pair[np.bincount(which, self.block_most[posting], minlength=len(pair)) >= self.threshold / 2 - 1e-9]
        alive, first = np.unique(pair // self.blocks, return_index=True)
        return dict(zip(alive.tolist(), np.split(pair % self.blocks, first[1:]))) if len(pair) else {}

    def search(self, words: np.ndarray, blocks: np.ndarray) -> list[int]:
        """All items of these blocks whose weights for a passage's words sum to the threshold or more."""
        own = np.unique(words)
        at = np.minimum(np.searchsorted(self.terms, own), len(self.terms) - 1)
        _, posting = self._postings(at, at[self.terms[at] == own], self.start)
        posting = posting[np.isin(self.item[posting] // _BLOCK, blocks)]
        return np.flatnonzero(np.bincount(self.item[posting], self.weight[posting]) >= self.threshold).tolist()

    @staticmethod
    def _postings(row: np.ndarray, terms: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, number of the posting) for all postings of each row's term."""
        n = start[terms + 1] - start[terms]
        row = row[:len(n)]
        return np.repeat(row, n), np.arange(n.sum()) + np.repeat(start[terms] - np.append(0, np.cumsum(n)[:-1]), n) if len(n) else np.zeros(0, np.int64)

    def overlap(self, item: int, passage: np.ndarray) -> float:
        """The smaller share of the question and the answer that the passage holds, or the share of one text."""
        parts = [part for part in self.parts[item] if len(part)]
        share = min((share_held(part, passage) for part in parts), default=0.0)
        return max(share, share_held(np.concatenate(parts), passage)) if self.one_text and share < 1 and parts else share


def _hits(texts: list[str], index: ItemIndex, overlap: float) -> Iterator[tuple[int, int, float]]:
    """(text number, item number, overlap) for each item found in a text."""
    step = max(64, index.longest * 5 // 4)
    owner, words = words_of(texts)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    known = np.flatnonzero(index.likely[(words >> np.uint64(44)).astype(np.int64)])
    term = np.minimum(np.searchsorted(index.terms, words[known]), len(index.terms) - 1)
    known, term = known[(same := index.terms[term] == words[known])], term[same]
    # A passage is two steps long and starts at every step, so any item lies whole in one of them, also with some words added.
    base = np.append(0, np.cumsum((first[1:] - first[:-1]) // step + 2))
    place = base[owner[known]] + (known - first[owner[known]]) // step + 1
    key = np.unique(np.concatenate([place, place - 1]) * len(index.terms) + np.tile(term, 2))
    best: dict[tuple[int, int], float] = {}
    for p, blocks in index.bounded(key // len(index.terms), key % len(index.terms)).items():
        text = int(np.searchsorted(base, p, side="right")) - 1
        at = p - int(base[text]) - 1
        own = words[int(first[text]) + max(0, at * step):min(int(first[text + 1]), int(first[text]) + (at + 2) * step)]
        for item in index.search(own, blocks):
            best[text, item] = max(best.get((text, item), 0.0), index.overlap(item, own))
    for (text, item), share in best.items():
        if share >= overlap:
            yield text, item, share


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8, one_text: bool = False) -> DataFrame:
    """(doc_id, item_id, overlap) for every benchmark item that a document holds.

    ``items`` has the columns item_id, question and answer; a null part is
    empty and counts as present, and items without any word are never found.
    ``one_text`` tells that the answers were only split off the items' texts:
    then an item is also found where its whole text nearly stands.
    Null and empty texts hold nothing. Texts are searched whole.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")])
    held = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    rounds = held // _INDEX_BYTES + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "question"), F.lit(rounds)))
    by_part = _words_by_part(items) if rounds > 1 else None
    found = spark.createDataFrame([], "doc_id long, item_id long, overlap double")
    for k in range(rounds):
        part = items.where(F.col("part") == k).toPandas()
        part["item_id"] = pd.array([None if pd.isna(x) else int(x) for x in part["item_id"]], dtype="Int64")
        index = ItemIndex(part, threshold, one_text, _counts_of(k, by_part) if rounds > 1 and len(part) else None)
        if not len(index.terms):
            continue

        def search(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), _TEXTS):
                    part = batch.iloc[at:at + _TEXTS]
                    hits = list(_hits(part["text"].tolist(), index, overlap))
                    at_rows = np.array([x[0] for x in hits], dtype=np.int64)
                    own = pd.arrays.IntegerArray(part["doc_id"].to_numpy()[at_rows], part["unnamed"].to_numpy()[at_rows])
                    items_found = pd.array([index.ids[x[1]] for x in hits], dtype="Int64")
                    yield pd.DataFrame({"doc_id": own, "item_id": items_found, "overlap": np.array([x[2] for x in hits], dtype=float)})

        # A null would turn its whole batch of ids into floats, which round long ones.
        named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "text")
        found = found.union(named.mapInPandas(search, "doc_id long, item_id long, overlap double"))
    return found


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Splits each item's text: its last sentence or line is the answer, what stands before it the question."""
    last = r"(?s)^(.*[.?!\n])\s*([^.?!\n]+[.?!\s]*)$"
    split = F.regexp_extract("text", last, 1)
    return benchmark.select("item_id", F.when(split == "", F.col("text")).otherwise(split).alias("question"), F.regexp_extract("text", last, 2).alias("answer"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without doc_id stay."""
    found = find_items(docs, question_and_answer(benchmark), one_text=True).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its words that the document repeats."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_items(read_table(spark, data_dir, "documents"), question_and_answer(benchmark), one_text=True)
