"""Aggregations over the cleaned chart.

The ranking signals all derive from one aggregate at the grain of
(song, region): row count plus the sum and non-NULL count of position and
streams. Song-level means are re-derived from those sums, never averaged
from averages, and the distance signal joins distances to this aggregate
rather than to the raw rows, so the chart is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.functions.scalars import song_identity

SONG = ["artist", "track_name"]


def with_song_identity(chart: DataFrame) -> DataFrame:
    """Nulls artist and title together, so rows missing either form one song."""
    artist, title = song_identity("artist", "track_name")
    return chart.withColumn("artist", artist).withColumn("track_name", title)


def song_region_totals(chart: DataFrame) -> DataFrame:
    """(artist, track_name, region) → rows, sums and non-NULL counts of position and streams."""
    return chart_totals(chart, [*SONG, "region"])


def chart_totals(chart: DataFrame, keys: Sequence[str] = tuple(SONG)) -> DataFrame:
    """Per song, or per finer ``keys``: rows, sums and non-NULL counts of position and streams."""
    return (with_song_identity(chart)
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("position").alias("pos_sum"),
                 F.count("position").alias("pos_n"),
                 F.sum("streams").alias("str_sum"),
                 F.count("streams").alias("str_n")))


def song_totals(song_region: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Rolls an aggregate of ``chart_totals`` up to songs (of each ``per``) with mean position and mean streams."""
    agg = song_region.groupBy(*per, *SONG).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("pos_sum").alias("pos_sum"),
        F.sum("pos_n").alias("pos_n"),
        F.sum("str_sum").alias("str_sum"),
        F.sum("str_n").alias("str_n"))
    return (agg.withColumn("mean_position", F.when(F.col("pos_n") > 0, F.col("pos_sum") / F.col("pos_n")))
               .withColumn("mean_streams", F.when(F.col("str_n") > 0, F.col("str_sum") / F.col("str_n"))))


def song_chart_stats(chart: DataFrame) -> DataFrame:
    """Per song: rows, mean position and streams, distinct regions and days, first and last day."""
    return (with_song_identity(chart)
            .groupBy(*SONG)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.avg("position").alias("mean_position"),
                 F.avg("streams").alias("mean_streams"),
                 # Sets bounded by the markets and the calendar: two distinct counts without tripling the rows.
                 F.size(F.collect_set("region")).cast("long").alias("n_regions"),
                 F.size(F.collect_set("date")).cast("long").alias("n_days"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def unique_songs(chart: DataFrame) -> DataFrame:
    """Distinct (artist, title) pairs compared exactly; NULLs stay as their own values."""
    return chart.select("artist", F.col("track_name").alias("song")).distinct()


def song_documents(chart: DataFrame) -> DataFrame:
    """Distinct songs with both artist and title present: the documents of the song search."""
    return (chart.filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
            .select("artist", F.col("track_name").alias("song")).distinct())
