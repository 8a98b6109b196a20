"""Hard negatives for contrastive training, found by exact scores of every anchor with every row.

A score is the inner product of two vectors of whole numbers. Instead of
multiplying, each anchor's components are taken in groups of eight, and the sums
of all 256 subsets of a group are worked out once. A row's components are kept
as bit planes, so that one byte holds one bit of eight components: it picks the
subset sum of its group, and shifting and adding over the planes gives the
full score ("four Russians" multiplication).

Rows and anchors are dealt over a grid of cells, each with a bounded number of
both, so the work spreads over all tasks whatever the labels or copies are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartrank.llm.vectors import scaled, usable
from chartrank.operators.common import materialize, top_k_per_group

#: Most rows and most anchors in a cell of the grid, on average.
CELL_ROWS, CELL_ANCHORS = 1 << 16, 1 << 13
#: Anchors and rows scored at once, so that tables and sums stay in the processor's cache.
_ANCHORS, _ROWS = 64, 2048


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """(row, plane, group) bytes: bit i of a byte is the plane's bit of the group's component i, in two's complement."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def from_bit_planes(packed: np.ndarray) -> np.ndarray:
    """The values that ``bit_planes`` packed, filled up with zeros to whole groups."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weight = 1 << np.arange(packed.shape[1], dtype=np.int64)
    weight[-1] *= -1
    return np.einsum("npd,p->nd", bits, weight)


def subset_sums(anchors: np.ndarray, kind: type) -> np.ndarray:
    """(group, subset, anchor): the sum of each subset of each group of eight components."""
    parts = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0).astype(kind)
    sums = np.zeros((parts.shape[0], 256, len(anchors)), dtype=kind)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + parts[:, i:i + 1]
    return sums


def table_scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """(row, anchor): the inner product of every row with every anchor, by look-ups, shifts and additions."""
    scores = np.zeros((len(packed), sums.shape[2]), dtype=sums.dtype)
    for at in range(0, len(packed), _ROWS):
        some, total = packed[at:at + _ROWS], scores[at:at + _ROWS]
        for plane in reversed(range(packed.shape[1])):
            total <<= 1
            for group in range(packed.shape[2]):
                total += sums[group].take(some[:, plane, group], axis=0)
            if plane == packed.shape[1] - 1:
                np.negative(total, out=total)
    return scores


def _score_type(planes: int, groups: int) -> type:
    return np.int32 if groups * 8 << 2 * planes - 1 < 1 << 31 else np.int64


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the k highest scores stand, best first; of equal ones, the earlier."""
    at = np.arange(len(scores))
    if k < len(scores):
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return at[np.argsort(-scores[at], kind="stable")][:k]


class _Cell:
    """The rows and anchors of a cell, as arrays."""

    def __init__(self, rows: pd.DataFrame, anchors: pd.DataFrame, planes: int, groups: int):
        rows = rows.sort_values("vec_id", kind="stable")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.packed, of_anchors = (np.frombuffer(b"".join(x["packed"]), np.uint8).reshape(-1, planes, groups) for x in (rows, anchors))
        self.anchors, self.anchor_labels = anchors, anchors["label"].to_numpy()
        self.values, self.kind = from_bit_planes(of_anchors), _score_type(planes, groups)

    def scores(self, of: np.ndarray, rows: np.ndarray | slice) -> Iterator[tuple[int, np.ndarray]]:
        """(number of an anchor, its scores with the rows) for each anchor in ``of``."""
        packed = self.packed[rows]
        for at in range(0, len(of), _ANCHORS):
            some = of[at:at + _ANCHORS]
            yield from zip(some, np.ascontiguousarray(table_scores(subset_sums(self.values[some], self.kind), packed).T))


def _positives(cell: _Cell, k: int) -> Iterator[tuple]:
    """The best k rows of an anchor's own label in the cell, without the anchor."""
    for label in np.unique(cell.anchor_labels):
        rows = np.flatnonzero(cell.labels == label)
        ids = cell.ids[rows]
        for i, scores in cell.scores(np.flatnonzero(cell.anchor_labels == label), rows):
            anchor = cell.anchors["vec_id"].iat[i]
            own = np.searchsorted(ids, anchor, "right") - np.searchsorted(ids, anchor)
            best = _first(scores, k + own)
            best = best[ids[best] != anchor][:k]
            yield from zip([anchor] * len(best), ids[best], scores[best])


def _negatives(cell: _Cell, k: int, low: int, high: int) -> Iterator[tuple]:
    """For each positive of an anchor, the best k rows of other labels whose score is low to high percent of its score."""
    for i, scores in cell.scores(np.arange(len(cell.anchors)), slice(None)):
        anchor, positives = cell.anchors["vec_id"].iat[i], cell.anchors["positives"].iat[i]
        bounds = [(-(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
        near = np.flatnonzero((scores >= min(x for x, _ in bounds)) & (scores <= max(x for _, x in bounds)) & (cell.labels != cell.anchor_labels[i]))
        near = near[np.argsort(-scores[near], kind="stable")]
        falling = -scores[near].astype(np.int64)
        for positive, (least, most) in zip(positives, bounds):
            start, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")
            for j in near[start:min(end, start + k)]:
                yield anchor, positive["vec_id"], positive["score"], cell.ids[j], scores[j]


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``vectors``.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` says which rows
    are anchors. Scores are inner products of floor(scale * component). An
    anchor's positives are the best other rows of its label; for each of them,
    the negatives are the best rows of other labels whose score is within
    ``percent`` of the positive's score. Ties go to the smaller vec_id.

    Rows without an id, a label or a usable vector take no part. Of vectors of
    different length, the shorter ones are filled up with zeros. A repeated row
    counts as often as it stands, but is one anchor. Without anchors, positives
    or negatives there are no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"), scale))
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    n, anchors_n, size, most = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding")), F.max(largest)).first()
    groups, planes = max(1, -(-(size or 0) // 8)), int((most or 0) * scale + 1).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = bit_planes(scaled(batch["embedding"], scale, groups * 8), planes).reshape(len(batch), planes * groups)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["is_anchor"], pa.array([x.tobytes() for x in packed], pa.binary())], ["vec_id", "label", "is_anchor", "packed"])

    rows = materialize(rows.mapInArrow(pack, "vec_id long, label long, is_anchor boolean, packed binary"))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "packed")).alias("row")).select("vec_id", "row.*")
    # Several cells for each task even out the tasks; rows are dealt in turn, so that no key decides on a cell's size.
    across = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // CELL_ROWS))
    down = max(1, -(-anchors_n // CELL_ANCHORS))
    dealt = rows.select("vec_id", "label", "packed", (F.monotonically_increasing_id() % across).cast("int").alias("x"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("y"))

    def on_grid(anchors: DataFrame, find: Callable[[_Cell], Iterator[tuple]], schema: str) -> DataFrame:
        names = [x.split()[0] for x in schema.split(", ")]

        def work(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            found = list(find(_Cell(rows, anchors, planes, groups))) if len(rows) and len(anchors) else []
            return pd.DataFrame(found, columns=names).astype("int64")

        spread = anchors.withColumn("y", F.pmod(F.xxhash64("vec_id"), F.lit(down)).cast("int")).withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
        return dealt.groupBy("x", "y").cogroup(spread.groupBy("x", "y")).applyInPandas(work, schema)

    found = on_grid(anchors, lambda cell: _positives(cell, positives), "anchor_id long, vec_id long, score long")
    best = top_k_per_group(found, ["anchor_id"], [F.desc("score"), F.asc("vec_id")], positives)
    best = best.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    anchors = materialize(anchors.join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    low, high = percent
    found = on_grid(anchors, lambda cell: _negatives(cell, negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = top_k_per_group(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
