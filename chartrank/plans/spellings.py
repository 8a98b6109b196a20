"""Songs published under several spellings, which split their chart history and their ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.scalars import fold_case, trim_control
from chartrank.operators.common import materialize
from chartrank.operators.components import components
from chartrank.sources.tables import market_chart


def _links(spellings: DataFrame, *keys: str) -> DataFrame:
    """(a, b): each spelling linked to the smallest one with the same ``keys``, so a group of n costs n links."""
    first = spellings.groupBy(*keys).agg(F.min("song").alias("b"))
    return spellings.join(first, list(keys)).select(F.col("song").alias("a"), "b")


def song_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling (artist, track_name) with the most charted spelling of its song and their number.

    Spellings belong together when they share a track link, or an artist and a
    title that differs only in case and outer blanks; chains of any length join.
    """
    chart = market_chart(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    found = materialize(chart.groupBy(F.struct("artist", "track_name").alias("song"), "url")
                        .agg(F.count(F.lit(1)).alias("n_rows")))
    spellings = found.groupBy("song").agg(F.sum("n_rows").alias("n_rows"))
    titles = spellings.select("song", F.col("song.artist").alias("artist"),
                              trim_control(fold_case(F.col("song.track_name"))).alias("title"))
    links = _links(found.filter(F.col("url") != ""), "url").unionByName(_links(titles, "artist", "title"))
    roots = components(links).select(F.col("node").alias("song"), "root")
    grouped = materialize(spellings.join(roots, "song", "left").withColumn("root", F.coalesce("root", "song")))
    mains = grouped.groupBy("root").agg(
        F.min(F.struct((-F.col("n_rows")).alias("n"), "song")).alias("main"), F.count(F.lit(1)).alias("n_spellings"))
    return grouped.join(mains, "root").select("song.artist", "song.track_name",
                                              F.col("main.song.artist").alias("main_artist"),
                                              F.col("main.song.track_name").alias("main_track_name"), "n_spellings")
