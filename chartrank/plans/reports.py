"""Reports over the chart: profiles, per-song and per-market statistics, data checks.

Distinct counts over the raw chart are taken after a first grouping at a finer
grain, so that the shuffle carries partial aggregates rather than rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.functions.scalars import GLOBAL_REGION
from chartrank.operators import chart as CH
from chartrank.operators.common import materialize, top_k_per_group
from chartrank.session import job_dir
from chartrank.sources.tables import chart_rows, market_chart, read_table
from chartrank.sources.text import write_tsv


def _profile_parts(chart: DataFrame) -> DataFrame:
    """(artist, track_name, region) with row count, date range and stream total."""
    return chart.groupBy("artist", "track_name", "region").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("streams").alias("streams"))


def chart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, markets, artists, songs, date range and total streams of the cleaned chart."""
    parts = _profile_parts(market_chart(spark, data_dir))
    song = F.when(F.col("artist").isNotNull() & F.col("track_name").isNotNull(), F.struct("artist", "track_name"))
    return parts.agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count_distinct("region").alias("n_regions"),
        F.count_distinct("artist").alias("n_artists"),
        F.count_distinct(song).alias("n_songs"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("streams").cast("long").alias("total_streams"))


def song_chart_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per song: rows, mean position and streams, markets, days, first and last chart day."""
    return CH.song_chart_stats(market_chart(spark, data_dir))


def unique_songs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct (artist, title) pairs, case-sensitive: the song list; stored as TSV."""
    out = materialize(CH.unique_songs(market_chart(spark, data_dir)))
    write_tsv(out, out_dir or job_dir(spark, "songs"))
    return out


def daily_region_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and day: total streams, rows and distinct songs."""
    chart = market_chart(spark, data_dir)
    song = F.when(F.col("artist").isNotNull() & F.col("track_name").isNotNull(), F.struct("artist", "track_name"))
    return chart.groupBy("region", "date").agg(
        F.sum("streams").alias("total_streams"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(song).alias("n_songs"))


def url_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs published under two or more track links."""
    chart = market_chart(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    return (chart.groupBy("artist", "track_name")
            .agg(F.count_distinct("url").alias("n_urls"), F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_urls") >= 2))


def global_vs_region_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and song on the worldwide chart: its streams against the sum over the markets."""
    chart = chart_rows(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    is_global = F.col("region") == GLOBAL_REGION
    out = chart.groupBy("date", "artist", "track_name").agg(
        F.count_if(is_global).alias("n_global_rows"),
        F.sum(F.when(is_global, F.col("streams"))).alias("global_streams"),
        F.coalesce(F.sum(F.when(~is_global, F.col("streams"))), F.lit(0)).alias("region_streams"),
        F.count_distinct(F.when(~is_global, F.col("region"))).alias("n_regions"))
    return (out.filter(F.col("n_global_rows") > 0)
            .select("date", "artist", "track_name", "global_streams", "region_streams", "n_regions",
                    (F.col("global_streams") - F.col("region_streams")).alias("diff")))


def charted_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region value of the loaded chart, worldwide included, with its row count."""
    return chart_rows(spark, data_dir).groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))


def count_charted_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct region values of the loaded chart."""
    return chart_rows(spark, data_dir).agg(F.count_distinct("region").alias("n_regions"))


def region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each charted market with its country name, centroid and row count: the table behind a coverage map."""
    per_region = market_chart(spark, data_dir).groupBy("region").agg(F.count(F.lit(1)).alias("n_rows"))
    countries = read_table(spark, data_dir, "countries").select("code", "name")
    markets = read_table(spark, data_dir, "markets").select("region", "lat", "lon")
    out = (per_region.join(countries, F.upper(per_region.region) == countries.code, "left")
           .join(markets, "region", "left"))
    return out.select("region", "name", "lat", "lon", "n_rows")


def local_music_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: the share of its chart rows taken by songs that charted in no other market."""
    chart = market_chart(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    parts = materialize(chart.groupBy("artist", "track_name", "region").agg(F.count(F.lit(1)).alias("n")))
    songs = parts.groupBy("artist", "track_name").agg(
        F.min("region").alias("r_min"), F.max("region").alias("r_max"), F.sum("n").alias("n"))
    local = (songs.filter(F.col("r_min") == F.col("r_max"))
             .groupBy(F.col("r_min").alias("region")).agg(F.sum("n").alias("n_local_rows")))
    per_region = parts.groupBy("region").agg(F.sum("n").alias("n_rows"))
    out = per_region.join(local, "region", "left").withColumn(
        "n_local_rows", F.coalesce(F.col("n_local_rows"), F.lit(0)).cast("long"))
    return out.select("region", "n_rows", "n_local_rows",
                      (F.col("n_local_rows") / F.col("n_rows")).alias("local_share"))


def song_momentum(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per market and chart day, the ``k`` songs that climbed most since the market's previous chart day.

    A song's place on a day is its best (smallest) non-NULL position among that
    day's rows in the market; only songs charted on both days count. Rising
    songs are what the mean-based signals hide: a song climbing fast from the
    bottom has a poor mean position. The previous chart day comes from the
    short list of each market's days (a lag over at most one row per day), and
    the earlier places are then found by an equi-join, so the chart itself is
    never sorted per market.
    """
    chart = (market_chart(spark, data_dir)
             .filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull() & F.col("position").isNotNull()))
    places = materialize(chart.groupBy("region", "date", "artist", "track_name")
                         .agg(F.min("position").alias("position")))
    days = places.select("region", "date").distinct()
    prev = days.withColumn("previous_date", F.lag("date").over(Window.partitionBy("region").orderBy("date")))
    before = places.select("region", "artist", "track_name", F.col("date").alias("previous_date"),
                           F.col("position").alias("previous_position"))
    moves = (places.join(prev, ["region", "date"]).join(before, ["region", "previous_date", "artist", "track_name"])
             .withColumn("gain", F.col("previous_position") - F.col("position")))
    order = [F.col("gain").desc(), F.col("position").asc(), F.col("artist").asc(), F.col("track_name").asc()]
    top = top_k_per_group(moves, ["region", "date"], order, k)
    return top.select("region", "date", "previous_date", "rank", "artist", "track_name", "position",
                      "previous_position", "gain")
