"""Shards of nearly equal bytes by histogram sort.

Every row has a key: some bits of its group's hash, then some of its own, so
equal texts lie side by side. The boundaries between shards are found by
counting: each round counts the exact bytes below a few candidate keys in every
partition, and narrows each boundary to the gap that holds its target, until
the bytes below it are close enough. Only then are the rows exchanged, once.

A boundary falls between groups where that is close enough, so equal texts
share a shard; a group too large for that is split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartrank.sources.tables import read_table

_ROW_BITS = 24
_TOP = (1 << 63) - 1
#: Candidates tried for each boundary in a round, and the most rows that are numbered together.
_PROBES = 32
_PART_ROWS = 1 << 18


def sort_key(group: Column, row: Column) -> Column:
    """63 bits: 39 of the group's hash, then 24 of the row's."""
    return F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 25), _ROW_BITS).bitwiseOR(F.xxhash64(row).bitwiseAND((1 << _ROW_BITS) - 1))


def count_below(keyed: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key is below each probe, then those of all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            gap = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(sizes, gap, batch["size"].to_numpy())
            rows += np.bincount(gap, minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pd.DataFrame({"gap": some, "size": sizes[some], "n": rows[some]})

    found = keyed.mapInPandas(count, "gap int, size long, n long").groupBy("gap").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas()
    sizes, rows = np.zeros(len(probes) + 1, dtype=np.int64), np.zeros(len(probes) + 1, dtype=np.int64)
    sizes[found["gap"]], rows[found["gap"]] = found["size"], found["n"]
    return np.cumsum(sizes), np.cumsum(rows)


def _candidates(low: int, high: int) -> list[int]:
    """Keys spread over a gap; edges of groups as long as the gap holds several groups."""
    grain = 1 << _ROW_BITS if high - low > 1 << _ROW_BITS else 1
    return sorted({x for i in range(1, _PROBES + 1) if low < (x := (low + (high - low) * i // (_PROBES + 1)) // grain * grain) < high})


def find_splitters(keyed: DataFrame, shards: int, tolerance: float) -> np.ndarray:
    """The keys at which the shards 1, 2, ... begin, each within ``tolerance`` of a shard's mean size.

    Where one row straddles the target, the boundary is the nearer of its sides.
    """
    sizes, rows = count_below(keyed, np.zeros(0, dtype=np.int64))
    goals = [int(sizes[-1]) * i / shards for i in range(1, shards)]
    slack = tolerance * int(sizes[-1]) / shards
    gaps = [((0, 0, 0), (_TOP, int(sizes[-1]), int(rows[-1]))) for _ in goals]
    found: dict[int, int] = {}
    while len(found) < len(goals):
        tried: dict[int, list[int]] = {}
        for i, goal in enumerate(goals):
            if i not in found:
                low, high = gaps[i]
                nearer = min(low, high, key=lambda x: abs(x[1] - goal))
                tried[i] = _candidates(low[0], high[0])
                if abs(nearer[1] - goal) <= slack or high[2] - low[2] <= 1 or not tried[i]:
                    found[i] = nearer[0]
        probes = np.unique(np.array([x for i, keys in tried.items() if i not in found for x in keys], dtype=np.int64))
        if len(probes):
            sizes, rows = count_below(keyed, probes)
            known = list(zip(probes.tolist(), sizes.tolist(), rows.tolist()))
            for i, goal in enumerate(goals):
                if i not in found:
                    at = int(np.searchsorted(sizes[:-1], goal, side="right"))
                    low, high = gaps[i]
                    gaps[i] = (max([low, *known[max(0, at - 1):at]]), min([high, *known[at:at + 1]]))
    return np.maximum.accumulate(np.array([found[i] for i in range(len(goals))], dtype=np.int64)) if goals else np.zeros(0, dtype=np.int64)


def cut_parts(keyed: DataFrame, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts shards into parts of at most ``_PART_ROWS`` rows: the keys between parts, and the rows before each part.

    A part with more rows is cut evenly by key and counted again, which also
    splits groups of equal texts. Only rows with the same key stay together.
    """
    edges = np.unique(splitters)
    while True:
        _, below = count_below(keyed, edges)
        first = np.append(0, below[:-1])
        ends = [0, *edges.tolist(), _TOP]
        finer = [a + (b - a) * j // pieces for a, b, n in zip(ends[:-1], ends[1:], (below - first).tolist())
                 if (pieces := 2 * -(-n // _PART_ROWS)) > 2 for j in range(1, pieces)]
        more = np.union1d(edges, np.array(finer, dtype=np.int64))
        if len(more) == len(edges):
            return edges, first
        edges = more


def shard_by_bytes(rows: DataFrame, shards: int, size: Column, group: Column, row: Column, tolerance: float = 0.02) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot``, a row's place in its shard (from 0, without gaps).

    Shards follow the order of the keys and differ in size by little more than
    ``tolerance``, or by a row where rows are larger than that. Null sizes
    count nothing. Columns named shard or slot are replaced.
    """
    keyed = rows.select(sort_key(group, row).alias("key"), F.coalesce(size.cast("long"), F.lit(0)).alias("size")).checkpoint()
    splitters = find_splitters(keyed, shards, tolerance)
    edges, first = cut_parts(keyed, splitters)
    shard_of = np.searchsorted(splitters, np.append(0, edges), side="right")
    offset = first - first[np.searchsorted(shard_of, shard_of)]

    @F.pandas_udf("int")
    def part(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(), side="right").astype(np.int32))

    @F.pandas_udf("shard int, first long")
    def place(parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"shard": shard_of[parts].astype(np.int32), "first": offset[parts]})

    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    placed = rows.withColumn("__key", sort_key(group, row)).withColumn("__part", part("__key")).withColumn("__place", place("__part"))
    order = F.row_number().over(Window.partitionBy("__part").orderBy("__key"))
    return placed.withColumn("__slot", F.col("__place.first") + order - 1).select(
        *kept, F.col("__place.shard").alias("shard"), F.col("__slot").cast("long").alias("slot"))


def document_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) and 16 more for its record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16


def document_shards(spark, data_dir: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, by nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", document_bytes(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same"))
    placed = shard_by_bytes(docs, shards, F.col("size"), F.col("same"), F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
