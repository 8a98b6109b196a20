"""Beginnings of words, for search as you type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_beginnings(rows: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the words in the array ``words``, as ``prefix``; other columns stay.

    Beginnings are made one at a time, so a very long word needs no more memory
    than its own length. One that an earlier word of the row has too is left out.
    """
    others = [c for c in rows.columns if c != "words"]
    each = rows.select(*others, "words", F.posexplode("words").alias("at", "word"))
    each = each.select("*", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("n"))
    each = each.withColumn("prefix", F.left("word", F.col("n")))
    repeated = F.exists(F.slice("words", 1, F.col("at")), lambda earlier: earlier.startswith(F.col("prefix")))
    return each.filter(~repeated).select(*others, "prefix")
