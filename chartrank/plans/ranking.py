"""Ranking jobs: the three signals, their blend and the per-market catalog.

Each job takes the folder holding the tables and its parameters, and returns
a DataFrame. Jobs whose output is stored (TSV score files, per-market
folders, the partitioned catalog) write it under ``out_dir``, which defaults
to a folder under the session's working folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.functions.scalars import CHART_SIZE, linear_decay, parse_decimal
from chartrank.operators import ranking as R
from chartrank.operators.chart import SONG, chart_totals, song_region_totals, with_song_identity
from chartrank.operators.cleaning import parse_chart_lines, split_parsed
from chartrank.operators.common import attach_totals, materialize, score_order, top_k_per_group
from chartrank.operators.geo import distances_from, market_points, reference_distances
from chartrank.operators.standings import Standings, song_standings
from chartrank.session import fresh_dir, job_dir
from chartrank.sources.tables import market_chart, read_table
from chartrank.sources.text import partition_folder, read_chart_files, read_partition, write_partitioned, write_tsv

DEFAULT_COUNTRY = "cl"
DEFAULT_COUNTRIES = ("cl", "us", "de", "fr")

CATALOG_SCHEMA = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("ranking", T.DoubleType()),
    T.StructField("ref_country", T.StringType()),
])

def song_order():
    """Ranking descending with NULLs last, then artist and title ascending."""
    return score_order("ranking", ("artist", "track_name"))


def catalog_order():
    """Ranking descending with NULLs last, then artist and song ascending."""
    return score_order("ranking", ("artist", "song"))


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return market_chart(spark, data_dir), read_table(spark, data_dir, "markets")


# --- catalog builders over DataFrames -------------------------------------------------


def catalog_from_song_region(song_region: DataFrame, ref_km: DataFrame, combine=None, decay=R.exp_decay,
                             songs: DataFrame | None = None, per: Sequence[str] = ()) -> DataFrame:
    """(per..., ref_country, artist, song, ranking) from the (song, region) aggregate of a chart.

    ``ref_km`` is (ref_country, region, km); ``songs`` optionally limits the rows.
    ``per`` names columns of ``song_region`` that tell several charts apart; each is ranked on its own.
    """
    signals = R.popularity_signals(song_region, per=per)
    sets = R.song_region_sets(song_region, per)
    return R.multi_market_blend(signals, sets, ref_km, combine, songs, per, decay)


def best_of_markets(song_region: DataFrame, ref_km: DataFrame, k: int, weights: Sequence[float] = R.TOTAL_WEIGHTS,
                    per: Sequence[str] = ()) -> DataFrame:
    """(per..., ref_country, rank, artist, song, ranking): the ``k`` first rows of every market's catalog.

    A song is as far from a market as the nearest region where it charted. All
    other songs of that region are at most as far, so a song can only be among
    the best if it is among the ``k`` most popular ones of some region. Only these
    are ranked for every market. A negative weight breaks that rule; then all songs are ranked.
    """
    combine, songs = R.weighted(weights), None
    if min(weights) >= 0:
        popular = R.popularity_signals(song_region, per=per).filter("artist IS NOT NULL AND track_name IS NOT NULL").select(
            *per, "artist", "track_name", combine(F.col("P"), F.col("S"), F.lit(0.0)).alias("ranking"))
        charted = song_region.select(*per, *SONG, "region").join(popular, [*per, *SONG])
        leaders = top_k_per_group(charted, [*per, "region"], song_order(), k)
        songs = materialize(leaders.select("artist", F.col("track_name").alias("song")).distinct())
    catalog = catalog_from_song_region(song_region, ref_km, combine, songs=songs, per=per)
    return (top_k_per_group(catalog, [*per, "ref_country"], catalog_order(), k)
            .select(*per, "ref_country", "rank", "artist", "song", "ranking"))


def country_signals(chart: DataFrame, km: DataFrame, **kw) -> DataFrame:
    """Per song: P, S and (for songs with a distance) D for one reference market.

    ``km`` is (region, km) from that market; the chart is read and shuffled once.
    """
    return R.country_signals(R.song_distance_totals(chart, km), **kw)


def country_catalog(chart: DataFrame, markets: DataFrame, country: str, combine=None) -> DataFrame:
    """The catalog of one reference market; empty when the market is unknown or lacks coordinates."""
    return R.country_blend(country_signals(chart, distances_from(markets, country)), country, combine)


def named_markets(markets: DataFrame, countries: Sequence[str] | DataFrame) -> DataFrame:
    """(region) of the markets with coordinates that a list, or a DataFrame with a ``region`` column, names."""
    named = (countries.select("region") if isinstance(countries, DataFrame)
             else markets.sparkSession.createDataFrame([(c,) for c in countries], "region string"))
    return market_points(markets).select("region").join(named.distinct(), "region", "left_semi")


def all_country_catalogs(chart: DataFrame, markets: DataFrame, countries: Sequence[str] | DataFrame | None = None,
                         songs: DataFrame | None = None, **kw) -> DataFrame:
    """Catalogs of many markets in one job: P and S are shared, only D depends on the market.

    ``countries`` defaults to every charted market with coordinates. A list, or a
    DataFrame with a ``region`` column, names the markets instead; each named
    market with coordinates gets the catalog ``country_catalog`` would give it.
    ``songs`` (artist, song) limits the rows to those songs, denominators unchanged.
    """
    sr = materialize(song_region_totals(chart))
    refs = charted_markets(sr, markets) if countries is None else named_markets(markets, countries)
    return catalog_from_song_region(sr, reference_distances(refs, markets), songs=songs, **kw)


def market_standings(chart: DataFrame, markets: DataFrame, refs: DataFrame | None = None) -> Standings:
    """What ``all_country_catalogs`` says, without a row for each song and market; for all charted markets or ``refs``."""
    sr = materialize(song_region_totals(chart))
    return song_standings(sr, reference_distances(charted_markets(sr, markets) if refs is None else refs, markets))


def charted_markets(song_region: DataFrame, markets: DataFrame) -> DataFrame:
    """(region) of markets with coordinates that appear in a (song, region) aggregate."""
    return market_points(markets).select("region").join(song_region.select("region").distinct(), "region",
                                                        "left_semi")


# --- single signals -----------------------------------------------------------------


def position_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Position signal per song: ``(200 - mean position) / sum of mean positions``; stored as TSV."""
    chart = market_chart(spark, data_dir)
    out = materialize(R.popularity_signals(chart_totals(chart))
                      .select(*SONG, F.col("P").alias("ranking"))).orderBy(*song_order())
    write_tsv(out, out_dir or job_dir(spark, "scores", "position"))
    return out


def stream_ranking(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream signal per song: mean streams per chart row as a share of all songs' means; stored as TSV."""
    chart = market_chart(spark, data_dir)
    out = materialize(R.popularity_signals(chart_totals(chart))
                      .select(*SONG, F.col("S").alias("ranking"))).orderBy(*song_order())
    write_tsv(out, out_dir or job_dir(spark, "scores", "streams"))
    return out


def _distance_job(spark, data_dir, country, distance, decay, out_kind, out_dir):
    chart, markets = _inputs(spark, data_dir)
    sig = country_signals(chart, distances_from(markets, country), decay=decay, distance=distance)
    out = sig.filter(F.col("dist").isNotNull()).select(*SONG, F.col("D").alias("ranking"))
    if out_kind:
        out = materialize(out)
        write_tsv(out.orderBy(*song_order()), out_dir or job_dir(spark, "scores", out_kind, country))
    return out.orderBy(*song_order())


def distance_ranking(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                     out_dir: str | None = None) -> DataFrame:
    """Distance signal for a market: exp(-km to the nearest charted market / 2000), as a share; stored per market."""
    return _distance_job(spark, data_dir, country, "dist", R.exp_decay, "distance", out_dir)


def mean_distance_ranking(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distance signal variant: decay of the mean km over the song's chart rows."""
    return _distance_job(spark, data_dir, country, "dist_mean", R.exp_decay, None, None)


def linear_distance_ranking(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distance signal variant: ``max(0, 1 - d / 20015)`` instead of the exponential decay."""
    return _distance_job(spark, data_dir, country, "dist", linear_decay, None, None)


def nearest_charted_distance(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """km from a market to the nearest market where each song charted."""
    chart, markets = _inputs(spark, data_dir)
    km = distances_from(markets, country)
    d = (with_song_identity(chart).join(F.broadcast(km.select("region", "km")), "region")
         .groupBy(*SONG).agg(F.min("km").alias("km")))
    return d.filter(F.col("km").isNotNull())


def normalized_position_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position signal normalised to sum to 1: ``(200 - m) / sum(200 - m)``."""
    chart = market_chart(spark, data_dir)
    return R.normalized_position_signal(chart_totals(chart)).orderBy(*song_order())


def _points_per_song(chart: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    return (with_song_identity(chart).groupBy(*SONG)
            .agg(F.coalesce(F.sum(F.lit(float(chart_size)) - F.col("position")), F.lit(0.0)).alias("points"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def persistence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points ``sum(200 - position)`` per song divided by the days the chart spans."""
    songs = _points_per_song(market_chart(spark, data_dir))
    span = songs.agg((F.datediff(F.max("last_date"), F.min("first_date")) + 1).alias("span"))
    return (attach_totals(songs, span)
            .select(*SONG, F.try_divide(F.col("points"), F.col("span").cast("double")).alias("ranking"))
            .orderBy(*song_order()))


def persistence_ranking_by_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart points per song divided by the most chart rows of any one song."""
    songs = _points_per_song(market_chart(spark, data_dir))
    peak = songs.agg(F.max("n_rows").alias("peak"))
    return (attach_totals(songs, peak)
            .select(*SONG, F.try_divide(F.col("points"), F.col("peak").cast("double")).alias("ranking"))
            .orderBy(*song_order()))


# --- blends -----------------------------------------------------------------------------


def total_ranking(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                  out_dir: str | None = None, weights: Sequence[float] = R.TOTAL_WEIGHTS) -> DataFrame:
    """The weighted sum of P, S and D per song for a market; stored as TSV under a folder named by the market."""
    chart, markets = _inputs(spark, data_dir)
    out = materialize(country_catalog(chart, markets, country, R.weighted(weights))
                      .select("artist", "song", "ranking")).orderBy(*catalog_order())
    write_tsv(out, out_dir or job_dir(spark, "scores", "total", country))
    return out


def equal_weight_ranking(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """``(P + S + D) / 3``: the equal blend."""
    chart, markets = _inputs(spark, data_dir)
    return (country_catalog(chart, markets, country, R.equal_blend)
            .select("artist", "song", "ranking").orderBy(*catalog_order()))


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """``0.3 P + 0.7 S``: popularity without geography."""
    chart = market_chart(spark, data_dir)
    return R.popularity_blend(R.popularity_signals(chart_totals(chart))).orderBy(*catalog_order())


def ranked_catalog(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY,
                   catalog_dir: str | None = None, weights: Sequence[float] = R.TOTAL_WEIGHTS) -> DataFrame:
    """A market's ranked catalog, written to a table partitioned by ``ref_country``.

    Only the partition of ``country`` is replaced; other markets' catalogs stay.
    The returned frame is that partition read back, best first.
    """
    chart, markets = _inputs(spark, data_dir)
    return store_catalog(chart, markets, country, catalog_dir or job_dir(spark, "catalog"), weights)


def rank_csv_files(spark: SparkSession, files_dir: str, markets: DataFrame, country: str = DEFAULT_COUNTRY,
                   weights: Sequence[float] = R.TOTAL_WEIGHTS, catalog_dir: str | None = None,
                   quarantine_dir: str | None = None) -> DataFrame:
    """A market's ranked catalog straight from a folder of delivered chart CSV files, plain or gzip.

    The valid lines of all files are the chart; bad lines are quarantined with
    their file, line number and reason. The catalog is stored as by ``ranked_catalog``.
    """
    valid, bad = split_parsed(materialize(parse_chart_lines(read_chart_files(spark, files_dir))))
    bad.write.mode("overwrite").parquet(quarantine_dir or fresh_dir(spark, "quarantine"))
    return store_catalog(valid, markets, country, catalog_dir or fresh_dir(spark, "catalog"), weights)


def store_catalog(chart: DataFrame, markets: DataFrame, country: str, path: str,
                  weights: Sequence[float] = R.TOTAL_WEIGHTS) -> DataFrame:
    """Ranks a chart for one market, replaces that market's stored catalog and returns it read back."""
    spark = chart.sparkSession
    out = country_catalog(chart, markets, country, R.weighted(weights))
    # The market's folder is replaced as a whole, so that an empty catalog replaces an older one too.
    out.select("artist", "song", "ranking").write.mode("overwrite").parquet(
        f"{path}/{partition_folder('ref_country', country)}")
    return read_catalog(spark, path, country)


def read_catalog(spark: SparkSession, path: str, country: str) -> DataFrame:
    """One market's stored catalog, best first."""
    return (read_partition(spark, path, "ref_country", country, CATALOG_SCHEMA)
            .select("ref_country", "artist", "song", "ranking").orderBy(*catalog_order()))


def rank_all_countries(spark: SparkSession, data_dir: str, catalog_dir: str | None = None) -> DataFrame:
    """Catalogs of every charted market with coordinates, one partition per market.

    They replace all catalogs stored before, so a market that is no longer ranked has none.
    """
    chart, markets = _inputs(spark, data_dir)
    sr = materialize(song_region_totals(chart))
    refs = charted_markets(sr, markets)
    out = catalog_from_song_region(sr, reference_distances(refs, markets))
    path = catalog_dir or job_dir(spark, "catalog")
    write_partitioned(out.select("artist", "song", "ranking", "ref_country"), path, "ref_country", keep_others=False)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path).select("ref_country", "artist", "song", "ranking")


def top_by_country(spark: SparkSession, data_dir: str, countries: Sequence[str] = DEFAULT_COUNTRIES,
                   k: int = 10, weights: Sequence[float] = R.TOTAL_WEIGHTS) -> DataFrame:
    """The ``k`` best songs of each listed market, in one job."""
    chart, markets = _inputs(spark, data_dir)
    km = reference_distances(named_markets(markets, countries), markets)
    return best_of_markets(materialize(song_region_totals(chart)), km, k, weights)


def rank_with_stored_matrix(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Total ranking with distances taken from the stored distance matrix instead of centroids."""
    chart = market_chart(spark, data_dir)
    pairs = read_table(spark, data_dir, "distance_pairs")
    # One origin's slice, folded to one distance per destination (the minimum, as the ranking takes).
    km = (pairs.filter(F.col("country1") == country)
          .select(F.col("country2").alias("region"), parse_decimal("distance").alias("km"))
          .filter(F.col("km").isNotNull())
          .groupBy("region").agg(F.min("km").alias("km")))
    return R.country_blend(country_signals(chart, km), country).select("ref_country", "artist", "song", "ranking")


def ranking_denominators(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The three normalising sums behind a market's ranking, with song and ranked-song counts."""
    chart, markets = _inputs(spark, data_dir)
    sig = country_signals(chart, distances_from(markets, country))
    ranked = F.col("artist").isNotNull() & F.col("track_name").isNotNull() & F.col("dist").isNotNull()
    return (sig.agg(F.first("pos_total").alias("sum_mean_position"),
                    F.first("str_total").alias("sum_mean_streams"),
                    F.first("e_total").alias("sum_exp_distance"),
                    F.count(F.lit(1)).alias("n_songs"),
                    F.count_if(ranked).alias("n_ranked"),
                    F.count_if(F.col("dist").isNotNull()).alias("n_dist"))
            .filter(F.col("n_dist") > 0)
            .select("sum_mean_position", "sum_mean_streams", "sum_exp_distance", "n_songs", "n_ranked"))


def artist_market_ranking(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Artists of a market's catalog ranked by the sum of their songs' total rankings, with their song counts."""
    chart, markets = _inputs(spark, data_dir)
    cat = country_catalog(chart, markets, country)
    return (cat.groupBy("ref_country", "artist")
            .agg(F.sum("ranking").alias("ranking"), F.count(F.lit(1)).alias("n_songs"))
            .orderBy(*score_order("ranking", ("artist",))))
