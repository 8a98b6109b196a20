"""Drops lines that many documents share, such as menus, notices and licences.

The hashes of frequent lines, with the number of documents that hold them, are
kept in shards; each shard is a minimal perfect hash over compact arrays of
fingerprints and counts. Documents do not join lines: they send the hashes of
their lines to the shards, packed by shard, and a task probes them against the
one shard that it holds at a time. So memory is bounded by a shard whatever the
number of lines, and each shard is served by many tasks, so a line that every
document has is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartrank.llm.perfect_hash import HashedCounts
from chartrank.sources.tables import read_table

_BLANKS = " \t\n\x0b\x0c\r"
#: Lines in a shard (about 14 bytes each), and how many copies of a shard serve documents at least.
_SHARD_LINES = 1 << 20
_SERVERS = 48


def line_hashes(text: str | None, min_chars: int) -> np.ndarray:
    """A hash for each line, from the line without blanks at its ends and with A-Z lower-cased; 0 for shorter lines than ``min_chars``."""
    keys = [line.strip(_BLANKS) for line in (text or "").split("\n")]
    digest = xxhash.xxh3_64_intdigest
    return np.array([digest(k.encode("utf-8", "replace").lower()) or 1 if len(k) >= min_chars else 0 for k in keys], dtype=np.uint64)


def frequent_lines(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """(line, n) for the hash of each line found in at least ``min_documents`` documents."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [np.unique(line_hashes(x, min_chars)) for x in batch["text"]]
            line, n = np.unique(np.concatenate([x[x > 0] for x in own]), return_counts=True)
            yield pd.DataFrame({"line": line.view(np.int64), "n": n})

    return docs.select("text").mapInPandas(lines, "line long, n long").groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)


def build_shards(lines: DataFrame, bits: int) -> DataFrame:
    """(shard, table): the lines whose hashes begin with the same ``bits`` bits, as one table each."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = HashedCounts.build(rows["line"].to_numpy().view(np.uint64), rows["n"].to_numpy())
        return pd.DataFrame({"shard": [key[0]], "table": [table.to_bytes()]})

    shard = F.shiftrightunsigned("line", 64 - bits).cast("int") if bits else F.lit(0)
    return lines.withColumn("shard", shard).groupBy("shard").applyInPandas(build, "shard int, table binary")


def _owner() -> Column:
    """What a document's lines are sent back under: its id, or a hash of its text so that rows without one stay apart."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("doc_id")


def probe(docs: DataFrame, shards: DataFrame, bits: int, min_documents: int, min_chars: int) -> DataFrame:
    """(doc_id, lines): the packed hashes of each document's frequent lines, one row for each shard that holds some.

    Each shard is copied as often as it takes for all shuffle tasks to have work.
    """
    servers = max(_SERVERS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) >> bits)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, (doc, text) in enumerate(zip(batch["doc_id"], batch["text"])):
                own = np.unique(line_hashes(text, min_chars))
                own = own[own > 0]
                shard = (own >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(own), np.int64)
                cut = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])) if len(own) else []
                rows += [(int(shard[a]), xxhash.xxh32_intdigest(str((doc, i))) % servers, doc, part.tobytes()) for a, part in zip(cut, np.split(own, cut[1:]))]
            yield pd.DataFrame(rows, columns=["shard", "server", "doc_id", "lines"]).astype({"doc_id": "int64"})

    def serve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, table = None, None
        for batch in batches:
            docs_found, found = [], []
            for shard, doc, lines, stored in zip(batch["shard"], batch["doc_id"], batch["lines"], batch["table"]):
                if stored is not None:
                    if held != shard:
                        held, table = shard, HashedCounts.from_bytes(stored)
                elif held == shard:
                    own = np.frombuffer(lines, dtype=np.uint64)
                    own = own[table.lookup(own) >= min_documents]
                    if len(own):
                        docs_found.append(doc)
                        found.append(own.tobytes())
            yield pd.DataFrame({"doc_id": np.array(docs_found, dtype=np.int64), "lines": found})

    sent = docs.select(_owner(), "text").mapInPandas(send, "shard int, server int, doc_id long, lines binary").withColumn("table", F.lit(None).cast("binary"))
    tables = shards.select("shard", F.explode(F.sequence(F.lit(0), F.lit(servers - 1))).alias("server"), F.lit(0).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("lines"), "table")
    together = tables.union(sent).repartition("shard", "server").sortWithinPartitions("shard", F.col("table").isNull())
    return together.mapInPandas(serve, "doc_id long, lines binary")


def drop_frequent_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Removes every line found in at least ``min_documents`` documents from each text.

    Lines are compared without blanks at their ends and without the case of
    A-Z; lines with fewer than ``min_chars`` characters left stay. Adds n_lines
    (before) and n_dropped. A null text is one empty line and becomes empty.
    """
    lines = frequent_lines(docs, min_documents, min_chars).checkpoint()
    bits = max(0, int(lines.count()) // _SHARD_LINES).bit_length()
    found = probe(docs, build_shards(lines, bits), bits, min_documents, min_chars)
    found = found.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("lines").alias("__lines"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def keep(texts: pd.Series, frequent: pd.Series) -> pd.DataFrame:
        out = []
        for text, packed in zip(texts, frequent):
            lines = (text or "").split("\n")
            stay = lines
            if packed is not None and len(packed):
                drop = np.isin(line_hashes(text, min_chars), np.frombuffer(b"".join(packed), dtype=np.uint64))
                stay = [x for x, gone in zip(lines, drop.tolist()) if not gone]
            out.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    kept = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    joined = docs.select(*kept).join(found, _owner() == F.col("__doc"), "left").withColumn("__kept", keep("text", "__lines"))
    return joined.select(*[F.col("__kept.text").alias("text") if c == "text" else F.col(c) for c in kept], "__kept.n_lines", "__kept.n_dropped")


def documents_without_frequent_lines(spark, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten documents or more share."""
    kept = drop_frequent_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
