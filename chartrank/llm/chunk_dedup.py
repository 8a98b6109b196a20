"""Removes passages that an earlier document already holds, by content-defined chunks.

A gear hash rolls over each text's bytes, and a chunk ends at a word's end where
the hash is the lowest of some few words in a row. Where chunks end depends only
on the words close by, so a passage falls into the same chunks wherever it
stands, and text inserted before it shifts nothing. No chunk is longer than those
few words, so what a passage loses at its two ends is bounded. From each chunk on, just as many chunks are
taken together as make enough words, and such runs are compared by digest
across all documents; the document with the smallest id keeps a repeated one.
So whatever is removed stands, with enough words in a row, in one earlier
document, and common phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.llm.tokens import mix
from chartrank.sources.tables import read_table

#: A random number for each byte, and the bytes that the rolling hash looks back on.
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)
_WINDOW = 16
_SLICE = 1 << 20
#: Texts cut at once.
_TEXTS = 500
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Rolling hash at each byte: h = 2h + gear, modulo 2**16, which forgets bytes after 16 steps."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8):
        h[step:] += h[:-step] << np.uint16(step)
    return h


def chunk_ends(data: np.ndarray, window: int) -> np.ndarray:
    """Where chunks end: after the lowest hash of any ``window`` words, or long characters where words aren't spaced."""
    ends, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint16)]
    for at in range(0, len(data), _SLICE):
        back = min(at, _WINDOW)
        part = data[at - back:at + _SLICE]
        able = _BLANK[part]
        able[1:] &= ~_BLANK[part[:-1]]
        able[2:] |= (part[:-2] >= 0xE0) & (part[:-2] < 0xF0)
        found = np.flatnonzero(able)
        found = found[found >= back]
        ends.append(found + at - back + 1)
        hashes.append(gear_hash(part)[found])
    end, h = np.concatenate(ends), np.concatenate(hashes)
    if len(h) < window:
        return np.array([len(data)] if len(data) else [], dtype=np.int64)
    lowest = np.pad(np.minimum.reduce([h[k:len(h) - window + 1 + k] for k in range(window)]), window - 1)
    chosen = h == np.maximum.reduce([lowest[k:k + len(h)] for k in range(window)])
    return np.unique(np.append(end[chosen], len(data)))


def words_begun(raw: bytes) -> np.ndarray:
    """How many words begin before each byte, and before the end; where words aren't spaced, characters count."""
    data = np.frombuffer(raw, dtype=np.uint8)
    blank = _BLANK[data]
    begins = ~blank & np.append(True, blank[:-1])[:len(blank)]
    # First bytes of Thai, Chinese, Japanese, Korean and the like; 0xE2 begins dashes and quotation marks.
    return np.append(0, np.cumsum(begins | (data >= 0xE0) & (data < 0xEE) & (data != 0xE2)))


def cut_text(text: str | None, window: int, min_words: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of whole chunks with at least ``min_words`` words, one from each chunk on that has as many.

    Returns the text's bytes, the words begun before each, and for each run where
    it begins and ends and its digest.
    """
    raw = (text or "").encode("utf-8", "replace")
    begun = words_begun(raw)
    edge = np.append(0, chunk_ends(np.frombuffer(raw, dtype=np.uint8), window))
    end = np.searchsorted(begun[edge], begun[edge] + min_words)
    at = np.flatnonzero(end < len(edge))
    begin, end = edge[at], edge[end[at]]
    digests = np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(begin.tolist(), end.tolist())], dtype=np.uint64)
    return raw, begun, begin, end, digests.view(np.int64)


def chunk_runs(docs: DataFrame, window: int, min_words: int) -> DataFrame:
    """(doc_id, digest) for every run of chunks of every text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.iloc[at:at + _TEXTS]
                digests = [cut_text(text, window, min_words)[-1] for text in part["text"]]
                yield pd.DataFrame({"doc_id": np.repeat(part["doc_id"].to_numpy(), [len(x) for x in digests]), "digest": np.concatenate([np.zeros(0, np.int64), *digests])})

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, "doc_id long, digest long")


def repeated_runs(cut: DataFrame) -> DataFrame:
    """The runs that a document with a smaller id holds too, with that document as ``first``."""
    known = cut.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("digest", "first")
    return cut.join(known, "digest").where("doc_id > first").select("doc_id", "digest", "first")


def drop_repeated_passages(docs: DataFrame, window: int = 7, min_words: int = 20) -> DataFrame:
    """Removes passages of at least ``min_words`` words that an earlier document holds.

    A passage may keep up to two windows of words at each end, so every one of
    ``min_words`` and four windows and a few words goes. Passages that touch are
    removed together; each of their words stands among ``min_words`` in a row
    that one earlier document holds.

    Adds ``passages``: where each one stood (bytes from and to), its words and
    the earliest document that holds its beginning. Null texts stay null; rows
    without doc_id stay as they are; rows that share one are not compared.
    """
    found = repeated_runs(chunk_runs(docs, window, min_words)).groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list(F.struct("digest", "first")).alias("__found"))
    passage = "passages array<struct<begin:long,end:long,words:long,first_doc_id:long>>"

    @F.pandas_udf(f"text string, {passage}")
    def keep(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, repeated):
            runs: list[list[int]] = []
            if spans is not None and len(spans):
                held = {x["digest"]: x["first"] for x in spans}
                raw, begun, begins, ends, digests = cut_text(text, window, min_words)
                for begin, end, digest in zip(begins.tolist(), ends.tolist(), digests.tolist()):
                    if digest in held:
                        if runs and runs[-1][1] >= begin:
                            runs[-1][1] = end
                        else:
                            runs.append([begin, end, 0, held[digest]])
                for run in runs:
                    run[2] = int(begun[run[1]] - begun[run[0]])
                text = b"".join(raw[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(raw)])).decode("utf-8", "replace")
            out.append((text, [dict(zip(("begin", "end", "words", "first_doc_id"), r)) for r in runs]))
        return pd.DataFrame(out, columns=["text", "passages"])

    kept = [c for c in docs.columns if c.lower() != "passages"]
    joined = docs.select(*kept).join(found, F.col("doc_id") == F.col("__doc"), "left").withColumn("__kept", keep("text", "__found"))
    return joined.select(*[F.col("__kept.text").alias("text") if c == "text" else F.col(c) for c in kept], "__kept.passages")


def documents_without_repeated_passages(spark, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and where they stood."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    repeated = F.aggregate("passages", F.lit(0).cast("long"), lambda n, x: n + x["words"])
    return kept.select("doc_id", repeated.alias("repeated_words"), "passages", "text")
