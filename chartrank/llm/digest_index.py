"""Exact deduplication of deliveries against a persistent index of text digests.

The index is a table of the digests of all texts delivered so far, bucketed
and sorted by digest. A delivery is reduced to one row per digest, which a
sort-merge anti-join compares with the index without moving the index; what is
new is appended. All of it is DataFrame operations.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartrank.operators.common import materialize
from chartrank.session import fresh_dir
from chartrank.sources.tables import read_table


def text_digest(text: Column) -> Column:
    """SHA-256 in hexadecimal of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


def _buckets(spark, index: str, rows: int) -> int:
    """How many buckets the index has; a new one gets a power of two, with about two million digests in each."""
    if spark.catalog.tableExists(index):
        return int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    return 8 << max(0, (rows >> 24).bit_length())


def deduplicate(docs: DataFrame, index: str, path: str) -> DataFrame:
    """Decides which documents of a delivery stay, and adds their digests to the table ``index``.

    Returns, for every row, doc_id, text_sha256, group_size (equal texts in
    this delivery), keep_id (the document that stays for this text) and kept.
    A text that the index knows stays with the document of its earlier
    delivery; of equal new texts, the row with the largest doc_id stays, and of
    rows that also share the id, one. Delivering the same documents again gives
    the same answer. ``path`` is where the index keeps its files when it is new.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
    new = groups.select("digest", F.col("last.doc_id").alias("keep_id"))
    if spark.catalog.tableExists(index):
        new = new.hint("merge").join(spark.table(index), "digest", "left_anti")
    new.write.mode("append").option("path", path).bucketBy(_buckets(spark, index, rows.count()), "digest").sortBy("digest").saveAsTable(index)
    decided = groups.join(spark.table(index).hint("merge"), "digest")
    return rows.join(decided, "digest").select(
        "doc_id", F.col("digest").alias("text_sha256"), "group_size", "keep_id",
        ((F.col("row") == F.col("last.row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"))


def exact_duplicates(spark, data_dir: str) -> DataFrame:
    """Which document stays for each text, with all documents delivered to a new index in two parts.

    The half with the larger ids comes first, so that the largest id of a text
    stays whichever part it is in. Rows without an id come last.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    index, path = f"text_digests_{uuid.uuid4().hex}", fresh_dir(spark, "text-digests")
    middle = docs.agg(F.floor((F.min("doc_id") + F.max("doc_id")) / 2)).first()[0]
    larger = F.coalesce(F.col("doc_id") > (middle or 0), F.lit(False))
    found = materialize(deduplicate(docs.where(larger), index, path))
    found = found.unionByName(materialize(deduplicate(docs.where(~larger), index, path)))
    sizes = found.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
    return found.drop("group_size").join(sizes, "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
