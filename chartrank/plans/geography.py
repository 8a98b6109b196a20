"""Geography jobs: the market distance matrix, resuming a stored matrix, neighbours and taste overlap.

Each of these is over market pairs. Markets are a dimension (tens to a few
thousand rows), so the pair tables are small; the chart is read once for the
list of charted markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chartrank.functions.scalars import parse_decimal
from chartrank.operators.chart import song_region_totals
from chartrank.operators.common import materialize, top_k_per_group
from chartrank.operators.geo import charted_regions, pair_distances, reference_distances
from chartrank.plans.ranking import best_of_markets, charted_markets
from chartrank.session import fresh_dir, job_dir
from chartrank.sources.tables import market_chart, read_table


def build_distance_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """km between every ordered pair of charted markets from their centroids; written as a table."""
    chart = market_chart(spark, data_dir)
    markets = read_table(spark, data_dir, "markets")
    out = pair_distances(charted_regions(chart), markets)
    path = out_dir or job_dir(spark, "distances", "matrix")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def resume_distance_matrix(spark: SparkSession, data_dir: str, matrix_dir: str | None = None) -> DataFrame:
    """Appends the charted market pairs that the stored matrix lacks a usable distance for.

    The stored matrix (country1, country2, distance as text) lives in
    ``matrix_dir``; on the first run it is seeded from the ``distance_pairs``
    table. A run returns every charted pair still without a usable stored
    distance, with its km from centroids, and appends those that have a km; a
    second run right after appends nothing. Stored rows are never rewritten.
    """
    path = matrix_dir or fresh_dir(spark, "stored_matrix")
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        read_table(spark, data_dir, "distance_pairs").write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path)
    chart = market_chart(spark, data_dir)
    markets = read_table(spark, data_dir, "markets")
    usable = (stored.filter(parse_decimal("distance").isNotNull())
              .select(F.col("country1").alias("region1"), F.col("country2").alias("region2")).distinct())
    wanted = pair_distances(charted_regions(chart), markets)
    missing_path = fresh_dir(spark, "resume_missing")
    wanted.join(usable, ["region1", "region2"], "left_anti").write.mode("errorifexists").parquet(missing_path)
    missing = spark.read.parquet(missing_path)
    (missing.filter(F.col("km").isNotNull())
     .select(F.col("region1").alias("country1"), F.col("region2").alias("country2"),
             F.col("km").cast("string").alias("distance"))
     .write.mode("append").parquet(path))
    return missing


def nearest_markets(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other charted markets of each charted market with coordinates."""
    chart = market_chart(spark, data_dir)
    pairs = (pair_distances(charted_regions(chart), read_table(spark, data_dir, "markets"), "region", "neighbour")
             .filter((F.col("region") != F.col("neighbour")) & F.col("km").isNotNull()))
    ranked = top_k_per_group(pairs, ["region"], [F.col("km").asc(), F.col("neighbour").asc()], k)
    return ranked.select("region", "rank", "neighbour", "km")


def country_top_overlap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each pair of ranked markets: their distance and how many top-``k`` songs they share."""
    chart = market_chart(spark, data_dir)
    markets = read_table(spark, data_dir, "markets")
    sr = materialize(song_region_totals(chart))
    refs = charted_markets(sr, markets)
    tops = materialize(best_of_markets(sr, reference_distances(refs, markets), k).select("ref_country", "artist", "song"))
    a = tops.select(F.col("ref_country").alias("market_a"), "artist", "song")
    b = tops.select(F.col("ref_country").alias("market_b"), "artist", "song")
    # Each market contributes at most k songs, so this join emits at most k × markets² rows.
    common = (a.join(b, ["artist", "song"]).filter(F.col("market_a") < F.col("market_b"))
              .groupBy("market_a", "market_b").agg(F.count(F.lit(1)).alias("n_common")))
    pairs = pair_distances(refs, markets, "market_a", "market_b").filter(F.col("market_a") < F.col("market_b"))
    return (pairs.join(common, ["market_a", "market_b"], "left")
            .select("market_a", "market_b", "km", F.coalesce("n_common", F.lit(0)).cast("long").alias("n_common")))
