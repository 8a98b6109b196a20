"""Labelled documents: the fold that is held out, and the bounded sample that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled texts, drawn by a hash of the id, as (text, label) in one partition.

    Rows without an id or a label are left out. The bound makes it safe to fit
    a model in one task, and to send the labels to where the texts are; only the
    sample's texts are moved. They come in the order of their ids, so that a
    model learns the same each time.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    drawn = texts.join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("doc_id", "label", F.xxhash64("text"))
    return drawn.select("text", "label")
