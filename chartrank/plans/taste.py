"""Taste and geography: how alike the markets listen, and how songs travel between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.scalars import haversine_km
from chartrank.operators.common import materialize
from chartrank.operators.geo import market_points, pair_distances
from chartrank.operators.market_graph import communities, walk_shares
from chartrank.plans.ranking import DEFAULT_COUNTRY
from chartrank.sources.tables import market_chart, read_table

# The period number that stands for the whole chart; months count from year 0.
WHOLE_CHART = -1


def _song_streams(chart: DataFrame, *keys) -> DataFrame:
    """Streams per song and region (and further ``keys``); songs without artist or title keep their regions listed."""
    return chart.groupBy(*keys, "region", "artist", "track_name").agg(F.sum("streams").alias("streams"))


def taste_pairs(song_streams: DataFrame, markets: DataFrame) -> DataFrame:
    """(period, market_a, market_b, similarity, km) for each pair of markets charted in a period.

    ``song_streams`` holds (period, region, artist, track_name, streams), one row
    each. Similarity is the cosine of the two markets' stream shares over all
    songs. Each song lists its markets once, a list no longer than the markets
    table, and products are summed per pair before they are shuffled.
    """
    known = F.col("artist").isNotNull() & F.col("track_name").isNotNull()
    totals = materialize(song_streams.groupBy("period", "region").agg(
        F.sum(F.when(known, F.col("streams"))).cast("double").alias("total")))
    shares = (song_streams.filter(known & (F.col("streams") != 0))
              .join(totals, ["period", "region"])
              .select("period", "region", "artist", "track_name", (F.col("streams") / F.col("total")).alias("share")))
    songs = shares.groupBy("period", "artist", "track_name").agg(
        F.collect_list(F.struct("region", "share")).alias("listed"))
    dots = materialize(songs.select("period", "listed", F.explode("listed").alias("a"))
                       .select("period", "a", F.explode("listed").alias("b"))
                       .filter(F.col("a.region") <= F.col("b.region"))
                       .groupBy("period", F.col("a.region").alias("market_a"), F.col("b.region").alias("market_b"))
                       .agg(F.sum(F.col("a.share") * F.col("b.share")).alias("dot")))
    norms = dots.filter(F.col("market_a") == F.col("market_b")).select(
        "period", F.col("market_a").alias("region"), F.sqrt("dot").alias("norm"))
    regions = totals.select("period", "region").join(norms, ["period", "region"], "left")
    a = regions.select("period", F.col("region").alias("market_a"), F.col("norm").alias("norm_a"))
    b = regions.select("period", F.col("region").alias("market_b"), F.col("norm").alias("norm_b"))
    km = pair_distances(totals.select("region"), markets, "market_a", "market_b")
    return (a.join(b, "period").filter(F.col("market_a") < F.col("market_b"))
            .join(dots, ["period", "market_a", "market_b"], "left")
            .join(km, ["market_a", "market_b"])
            .select("period", "market_a", "market_b",
                    (F.coalesce("dot", F.lit(0.0)) / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"), "km"))


def market_taste_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair of markets with the cosine similarity of their song shares and their distance.

    Similarity is NULL when a market has no streams, and 0 when two markets share no song.
    """
    streams = _song_streams(market_chart(spark, data_dir)).withColumn("period", F.lit(WHOLE_CHART))
    return taste_pairs(materialize(streams), read_table(spark, data_dir, "markets")).drop("period")


def ranked_markets(chart: DataFrame, markets: DataFrame) -> DataFrame:
    """(region) of the charted markets with coordinates."""
    return market_points(markets).select("region").join(chart.select("region").distinct(), "region", "left_semi")


def market_taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of markets that listen to much the same songs, by the modularity of their taste similarity."""
    markets = materialize(ranked_markets(market_chart(spark, data_dir), read_table(spark, data_dir, "markets")))
    edges = market_taste_similarity(spark, data_dir).filter(F.col("similarity").isNotNull())
    for side in ("market_a", "market_b"):
        edges = edges.join(markets.select(F.col("region").alias(side)), side, "left_semi")
    return communities(markets, edges.select(F.col("market_a").alias("a"), F.col("market_b").alias("b"), F.col("similarity").alias("w")))


def market_song_influence(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, back: float = 0.15) -> DataFrame:
    """How much each market gives its songs to a reference market, directly or by way of others.

    A market counts as a song's source for another when the song charted there
    earlier. The scores are the shares of a random walk from markets to their
    sources that returns to ``country`` with probability ``back`` at each step.
    """
    chart = market_chart(spark, data_dir)
    markets = materialize(ranked_markets(chart, read_table(spark, data_dir, "markets")))
    first = (chart.filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
             .groupBy("artist", "track_name", "region").agg(F.min("date").alias("first_date")))
    # A song's markets form one list, no longer than the markets table; the pairs are counted before they are shuffled.
    songs = first.join(markets, "region", "left_semi").groupBy("artist", "track_name").agg(
        F.collect_list(F.struct("region", "first_date")).alias("reached"))
    later = songs.select("reached", F.explode("reached").alias("later"))
    pairs = later.select("later", F.explode("reached").alias("earlier")).filter("earlier.first_date < later.first_date")
    edges = pairs.groupBy(F.col("later.region").alias("a"), F.col("earlier.region").alias("b")).agg(F.count(F.lit(1)).alias("w"))
    return walk_shares(markets, edges, country, back)


def taste_distance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, and for the whole chart (month NULL): how alike the markets listen, and whether near ones do more.

    ``correlation`` is Pearson's between distance and similarity over the pairs
    of markets that have both.
    """
    period = F.year("date") * 12 + F.month("date") - 1
    monthly = materialize(_song_streams(market_chart(spark, data_dir), period.alias("period")))
    whole = (monthly.groupBy("region", "artist", "track_name").agg(F.sum("streams").alias("streams"))
             .withColumn("period", F.lit(WHOLE_CHART)))
    streams = materialize(monthly.filter(F.col("period").isNotNull()).unionByName(whole))
    pairs = taste_pairs(streams, read_table(spark, data_dir, "markets"))
    used = pairs.filter(F.col("similarity").isNotNull() & F.col("km").isNotNull())
    both_vary = (F.min("km") < F.max("km")) & (F.min("similarity") < F.max("similarity"))
    stats = used.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("similarity").alias("mean_similarity"),
        F.when(both_vary, F.try_divide(F.covar_pop("km", "similarity"),
                                       F.stddev_pop("km") * F.stddev_pop("similarity"))).alias("correlation"))
    periods = streams.select("period").distinct().unionByName(
        spark.range(0, 1, 1, 1).select(F.lit(WHOLE_CHART).alias("period"))).distinct()
    year, month = F.floor(F.col("period") / 12).cast("int"), (F.col("period") % 12 + 1).cast("int")
    return periods.join(stats, "period", "left").select(
        F.when(F.col("period") != WHOLE_CHART, F.make_date(year, month, F.lit(1))).alias("month"),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"), "mean_similarity", "correlation")


def song_market_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each song reached each market after its debut, and how far that market lies from where it started.

    A song's markets form one list, no longer than the markets table, so debut
    day, debut markets and distances are all found in it without another join.
    """
    chart = market_chart(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    first = chart.groupBy("artist", "track_name", "region").agg(F.min("date").alias("first_date"))
    placed = first.join(market_points(read_table(spark, data_dir, "markets")), "region", "left")
    songs = placed.groupBy("artist", "track_name").agg(
        F.min("first_date").alias("debut"),
        F.collect_list(F.struct("region", "first_date", "lat", "lon")).alias("reached"))
    songs = songs.withColumn("origins", F.filter("reached", lambda m: m["first_date"] == F.col("debut")))
    rows = songs.select("artist", "track_name", "debut", "origins", F.explode("reached").alias("m"))
    km = F.array_min(F.transform("origins", lambda o: haversine_km(F.col("m.lat"), F.col("m.lon"), o["lat"], o["lon"])))
    return rows.select("artist", "track_name", F.col("m.region").alias("region"),
                       F.col("m.first_date").alias("first_date"),
                       F.datediff(F.col("m.first_date"), F.col("debut")).cast("long").alias("days_after_debut"),
                       km.alias("km"))
