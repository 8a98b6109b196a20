"""Geography: market centroids, great-circle distances and distance matrices.

Markets are a dimension table (one row per market). A matrix between markets
has at most markets × markets rows; it is written once, and Spark picks the
join from its file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.functions.scalars import haversine_km
from chartrank.operators.common import materialize


def market_points(markets: DataFrame) -> DataFrame:
    """(region, lat, lon) for markets with both coordinates."""
    return markets.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("region", "lat", "lon")


def charted_regions(chart: DataFrame) -> DataFrame:
    return chart.select("region").distinct()


def distances_from(markets: DataFrame, origin: str) -> DataFrame:
    """(ref_country, region, km) from ``origin`` to every market with coordinates.

    Empty when the origin is unknown or lacks coordinates. The one-row origin is
    attached as a scalar; the result has at most one row per market.
    """
    pts = market_points(markets)
    o = pts.filter(F.col("region") == origin).select(
        F.col("region").alias("ref_country"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"))
    return (pts.crossJoin(F.broadcast(o))
            .select("ref_country", "region",
                    haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("lat"), F.col("lon")).alias("km")))


def reference_distances(refs: DataFrame, markets: DataFrame) -> DataFrame:
    """(ref_country, region, km) from each reference market in ``refs.region`` to every market with coordinates.

    The matrix is written once, so the planner knows its size when it picks the joins that use it.
    """
    pts = market_points(markets)
    o = refs.select(F.col("region").alias("ref_country")).distinct().join(
        pts.select(F.col("region").alias("ref_country"), F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon")),
        "ref_country")
    return materialize(o.crossJoin(pts).select(
        "ref_country", "region",
        haversine_km(F.col("o_lat"), F.col("o_lon"), F.col("lat"), F.col("lon")).alias("km")))


def pair_distances(regions: DataFrame, markets: DataFrame, left_col: str = "region1",
                   right_col: str = "region2") -> DataFrame:
    """Every ordered pair of two regions of the list ``regions`` (region), with km.

    The output is by definition all pairs of a list of markets. km is NULL when
    either region lacks coordinates. The list is written once with its
    coordinates, so whatever it comes from is read once.
    """
    located = materialize(regions.select("region").distinct().join(market_points(markets), "region", "left"))
    left = located.select(F.col("region").alias(left_col), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    right = located.select(F.col("region").alias(right_col), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    return left.crossJoin(right).select(
        left_col, right_col, haversine_km(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("km"))
