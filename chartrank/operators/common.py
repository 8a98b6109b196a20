"""Small helpers shared by the operators: one-row totals, ordering, top-k, stored intermediate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Puts the columns of a one-row aggregate on every row (a scalar subquery), or of one row for each ``per``."""
    return df.join(F.broadcast(totals), list(per)) if per else df.crossJoin(F.broadcast(totals))


def score_order(score: str = "ranking", ties: Sequence[str] = ("artist", "song")) -> list[Column]:
    """Score descending with NULLs last, then the tie-break columns ascending."""
    return [F.col(score).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ties]]


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1.

    Spark plans this as a per-partition group limit before the shuffle, so a
    large group sends at most ``k`` rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k) \
        .withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole frame, numbered from 1 (one small final sort)."""
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` as Parquet under the working folder and returns a frame over the written copy.

    For an aggregate that several branches of one plan read (for example the
    rows and the normalising totals): Catalyst prunes each branch differently, so
    without this each branch would scan and shuffle the chart again. The copy
    cuts the lineage, so a lost executor recomputes from it, not from the raw
    chart, and its file sizes give the planner real statistics.
    """
    from chartrank.session import fresh_dir
    spark = df.sparkSession
    path = fresh_dir(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
