"""Reports on songs' chart histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.operators.histories import similar_sets, steady_phases
from chartrank.sources.tables import market_chart

# Stands for the day of rows without a date: long before any chart.
NO_DAY = -200_000


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_chart(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())


def similar_chart_histories(spark: SparkSession, data_dir: str, least: float = 0.5) -> DataFrame:
    """Pairs of songs that charted in much the same markets on the same days, to suggest similar songs.

    Similarity is the share of market-days that both charted on among those of
    either. It is exact; about one pair in 200 of those at ``least`` may be missed.
    """
    chart = _named(spark, data_dir)
    # A number for each market-day, from the list of markets; it is hashed by its name, which new markets don't change.
    regions = sorted((r.region for r in chart.select("region").distinct().collect()), key=lambda r: r or "")
    numbers = F.broadcast(spark.createDataFrame(list(enumerate(regions)), "place int, market string"))
    names, n = F.lit([r or "" for r in regions]).cast("array<string>"), F.lit(max(len(regions), 1))
    song = F.struct("artist", F.col("track_name").alias("song"))
    day = F.coalesce(F.unix_date("date"), F.lit(NO_DAY))
    market_days = chart.join(numbers, F.col("region").eqNullSafe(F.col("market"))).select(song.alias("id"), (day * n + F.col("place")).alias("member"))

    def named(member: Column) -> Column:
        number = F.floor(member / n).cast("int")
        return F.concat_ws(" ", F.when(number != NO_DAY, F.date_from_unix_date(number).cast("string")), F.nullif(F.get(names, F.pmod(member, n)), F.lit("")))

    found = similar_sets(market_days, least, named)
    return found.select(F.col("a.artist").alias("artist_a"), F.col("a.song").alias("song_a"),
                        F.col("b.artist").alias("artist_b"), F.col("b.song").alias("song_b"), "n_common", "similarity")


def song_stream_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song's chart life in phases of steady daily streams, to date its breakthroughs and declines."""
    daily = (_named(spark, data_dir).groupBy("artist", "track_name", "date").agg(F.sum("streams").alias("value"))
             .filter(F.col("value") > 0))
    return steady_phases(daily, ["artist", "track_name"]).withColumnRenamed("mean", "mean_streams")
