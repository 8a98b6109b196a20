"""Turns crawled documents into shards of training text.

Each stage takes the documents that the one before kept; its result is written
as Parquet and read again. All stages but the last return the columns of
``documents``; the last adds each row's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.llm.decontamination import drop_contaminated
from chartrank.llm.histogram_shards import document_bytes, shard_by_bytes
from chartrank.llm.mixing import mix_sources
from chartrank.llm.simhash import drop_near_duplicates
from chartrank.llm.toxicity import fit_toxicity, score_toxicity
from chartrank.session import fresh_dir
from chartrank.sources.tables import read_table

TOXIC = 0.7
SHARDS = 40


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with a toxicity score of 0.7 or more."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, "__toxicity").where(F.col("__toxicity") < TOXIC).select(docs.columns)


def reject_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach their target weights."""
    return mix_sources(docs, weights=(3, 1, 2), budget=1.5, passes=2)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents into shards of nearly equal bytes."""
    return shard_by_bytes(docs, SHARDS, document_bytes(F.col("text")), F.col("text"), F.col("doc_id"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", reject_near_duplicates),
    ("benchmark decontamination", reject_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
