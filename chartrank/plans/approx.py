"""Approximate reports: sketches where an exact answer would need a wide distinct aggregate.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with 2^14
buckets, a relative standard error near 0.8%; small sets are counted exactly
by the sketch's list mode. Songs are sketched by a 64-bit hash of artist and
title. Quantiles use ``percentile_approx`` with a rank error of at most
1/10,000 of the values. Both merge partial sketches before the shuffle, so a
hot market or artist costs one sketch per partition, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.operators.common import score_order, top_k
from chartrank.sources.tables import market_chart

# Log2 of the number of buckets of the distinct-count sketches.
SKETCH_LG_K = 17
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _song_hash() -> F.Column:
    """A 64-bit hash of a song with both artist and title; NULL otherwise (not counted)."""
    return F.when(F.col("artist").isNotNull() & F.col("track_name").isNotNull(), F.xxhash64("artist", "track_name"))


def _distinct_estimate(col) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_chart_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart profile in one pass, with sketched distinct counts of markets, artists and songs."""
    chart = market_chart(spark, data_dir)
    return chart.agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct_estimate("region").alias("n_regions"),
        _distinct_estimate("artist").alias("n_artists"),
        _distinct_estimate(_song_hash()).alias("n_songs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("streams").alias("total_streams"))


def approx_distinct_songs_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: exact rows and a sketched count of distinct songs."""
    chart = market_chart(spark, data_dir)
    return chart.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _distinct_estimate(_song_hash()).alias("n_songs_est"))


def approx_stream_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: median, 90th and 99th percentile of streams per chart row, from a quantile sketch."""
    chart = market_chart(spark, data_dir).filter(F.col("streams").isNotNull())
    q = F.percentile_approx("streams", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = chart.groupBy("region").agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    return out.select("region", "n_values", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_top_streamed_songs(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most streamed songs.

    Per-song totals are summed with map-side partial aggregation, so a song that
    holds a large share of rows costs one partial sum per partition; the totals
    are exact, which is within any error bound, and the top ``k`` is one small
    ordered take.
    """
    chart = market_chart(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    totals = chart.groupBy("artist", "track_name").agg(F.sum("streams").alias("est_streams"))
    totals = totals.filter(F.col("est_streams").isNotNull())
    return top_k(totals, score_order("est_streams", ("artist", "track_name")), k) \
        .select("rank", "artist", "track_name", "est_streams")
