"""The three ranking signals and their blend.

For song ``s`` and reference market ``c``:

    P(s)   = (200 - mean_position(s)) / sum of mean_position over all songs
    S(s)   = mean_streams(s) / sum of mean_streams over all songs
    D(s,c) = exp(-d(s,c) / 2000) / sum of the same over songs with a d
    R(s,c) = 0.1 P + 0.2 S + 0.7 D

where d(s,c) is the km from c to the nearest market where s charted. Every
sum runs over all songs, the song made of rows without artist or title
included. P does not sum to 1; that is intended.

Layout. For one reference market the chart is joined to a broadcast
(region -> km) lookup and aggregated straight to songs, so it is read and
shuffled once; the song rows and the one-row normalising sums read the same
shuffle output. For many markets the chart is aggregated once to the
(song, region) grain; each song's sorted set of regions is formed, and its
nearest region is looked up for every market in a broadcast market-distance
matrix (market pairs only, never chart rows). Where only a market's best songs
are asked for, only songs that lead some market's chart are looked up.
Normalising sums are one-row (or one-row-per-market) aggregates attached by
broadcast, so no step funnels rows into one task.

Several charts can be ranked side by side, each on its own: ``per`` names the
columns that tell them apart, and every sum and set is then formed within them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.functions.scalars import CHART_SIZE, exp_decay, position_score, share_of_total
from chartrank.operators.chart import SONG, song_totals, with_song_identity
from chartrank.operators.common import attach_totals

# Weights of position, streams and distance in the total ranking.
TOTAL_WEIGHTS = (0.1, 0.2, 0.7)
# Weights of position and streams in the ranking without geography.
POPULARITY_WEIGHTS = (0.3, 0.7)
# Rows whose distances to all markets one task holds at a time.
ROWS_AT_ONCE = 512


def song_distance_totals(chart: DataFrame, km: DataFrame) -> DataFrame:
    """One pass over the chart for one reference market: per song, the position and
    stream sums and counts with the nearest (``dist``) and mean (``dist_mean``) km.

    ``km`` is (region, km) from the reference market, at most one row per market,
    so it is broadcast and the chart is shuffled once, already aggregated to songs.
    """
    return (with_song_identity(chart).join(F.broadcast(km.select("region", "km")), "region", "left")
            .groupBy(*SONG)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("position").alias("pos_sum"), F.count("position").alias("pos_n"),
                 F.sum("streams").alias("str_sum"), F.count("streams").alias("str_n"),
                 F.min("km").alias("dist"), F.avg("km").alias("dist_mean")))


def song_region_distances(song_region: DataFrame, km: DataFrame) -> DataFrame:
    """What ``country_signals`` takes, from the (song, region) aggregate of a chart; a song and region may have several rows."""
    return (song_region.join(F.broadcast(km.select("region", "km")), "region", "left").groupBy(*SONG)
            .agg(*[F.sum(c).alias(c) for c in ("pos_sum", "pos_n", "str_sum", "str_n")], F.min("km").alias("dist")))


def country_signals(songs: DataFrame, decay: Callable[[Column], Column] = exp_decay,
                    distance: str = "dist", chart_size: int = CHART_SIZE) -> DataFrame:
    """(artist, track_name, P, S, D, dist, pos_total, str_total, e_total) from ``song_distance_totals``.

    All three normalising sums come from one one-row aggregate over the same
    song table, so Spark reads that table's shuffle output for both the rows
    and the sums. D is NULL for songs without a distance.
    """
    songs = (songs.withColumn("mean_position", F.when(F.col("pos_n") > 0, F.col("pos_sum") / F.col("pos_n")))
             .withColumn("mean_streams", F.when(F.col("str_n") > 0, F.col("str_sum") / F.col("str_n")))
             .withColumn("dist", F.col(distance))
             .withColumn("e", decay(F.col("dist"))))
    totals = songs.agg(F.sum("mean_position").alias("pos_total"), F.sum("mean_streams").alias("str_total"),
                       F.sum("e").alias("e_total"))
    return (attach_totals(songs, totals)
            .withColumn("P", position_score(F.col("mean_position"), F.col("pos_total"), chart_size))
            .withColumn("S", share_of_total(F.col("mean_streams"), F.col("str_total")))
            .withColumn("D", F.when(F.col("dist").isNotNull(), share_of_total(F.col("e"), F.col("e_total")))))


def country_blend(signals: DataFrame, ref_country: str,
                  combine: Callable[..., Column] | None = None) -> DataFrame:
    """(ref_country, artist, song, ranking) for songs with artist, title and a distance."""
    combine = combine or weighted(TOTAL_WEIGHTS)
    # One condition that reads the distance: Spark keeps it above the song aggregate,
    # so the rows and the totals share one scan and one shuffle of the chart.
    ranked = F.when(F.col("dist").isNotNull(), F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    return (signals.filter(F.coalesce(ranked, F.lit(False)))
            .select(F.lit(ref_country).alias("ref_country"), "artist", F.col("track_name").alias("song"),
                    combine(F.col("P"), F.col("S"), F.col("D")).alias("ranking")))


def popularity_signals(song_region: DataFrame, chart_size: int = CHART_SIZE, per: Sequence[str] = ()) -> DataFrame:
    """(per..., artist, track_name, mean_position, mean_streams, P, S, pos_total, str_total) for every song."""
    songs = song_totals(song_region, per)
    totals = songs.groupBy(*per).agg(F.sum("mean_position").alias("pos_total"), F.sum("mean_streams").alias("str_total"))
    return (attach_totals(songs, totals, per)
            .withColumn("P", position_score(F.col("mean_position"), F.col("pos_total"), chart_size))
            .withColumn("S", share_of_total(F.col("mean_streams"), F.col("str_total"))))


def normalized_position_signal(song_region: DataFrame, chart_size: int = CHART_SIZE) -> DataFrame:
    """(artist, track_name, ranking): ``(200 - m) / sum(200 - m)``, which sums to 1."""
    songs = song_totals(song_region).withColumn("points", F.lit(float(chart_size)) - F.col("mean_position"))
    totals = songs.agg(F.sum("points").alias("points_total"))
    return attach_totals(songs, totals).select(
        *SONG, share_of_total(F.col("points"), F.col("points_total")).alias("ranking"))








def song_region_sets(song_region: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """(per..., artist, track_name, regions): each song with the sorted set of regions where it charted.

    A set holds at most one entry per market, so it is bounded by the markets table.
    """
    return song_region.groupBy(*per, *SONG).agg(F.array_sort(F.collect_set("region")).alias("regions"))


def market_distances(rows: DataFrame, ref_km: DataFrame) -> DataFrame:
    """``rows`` for every reference market, with ``dist``: the km to the nearest of the row's ``regions``.

    The distances (markets × markets numbers) go to every task as one matrix, so
    the rows are neither exploded to regions nor shuffled by market. Rows without
    a distance are left out.
    """
    pairs = ref_km.filter(F.col("km").isNotNull()).groupBy("ref_country", "region").agg(F.min("km").alias("km")).toArrow()
    refs, regions = (pairs[c].combine_chunks().dictionary_encode() for c in ("ref_country", "region"))
    km = np.full((len(regions.dictionary), len(refs.dictionary)), np.inf)
    km[regions.indices.to_numpy(), refs.indices.to_numpy()] = pairs["km"].to_numpy()
    spark = rows.sparkSession
    matrix = spark.sparkContext.broadcast((regions.dictionary.to_pylist(), km))
    # The rows grow by the number of markets here, so they are spread over all tasks first.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = T.StructType([*rows.schema.fields, T.StructField("near", T.ArrayType(T.DoubleType()))])
    near = rows.repartition(tasks).mapInArrow(_nearest(matrix), schema)
    names = F.lit(refs.dictionary.to_pylist()).cast("array<string>")
    return (near.select(*rows.columns, F.posexplode("near").alias("place", "dist")).filter(F.col("dist") < float("inf"))
            .select(*rows.columns, F.get(names, F.col("place")).alias("ref_country"), "dist"))


def _nearest(matrix: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches with ``regions`` that adds ``near``: the km from each reference market to the nearest."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, km = matrix.value
        place = {name: i for i, name in enumerate(names)}
        n_refs = km.shape[1]
        for part in (batch.slice(start, ROWS_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, ROWS_AT_ONCE)):
            near = np.full((part.num_rows, n_refs), np.inf)
            for i, regions in enumerate(part.column("regions").to_pylist()):
                known = [place[r] for r in regions if r in place]
                if known:
                    km[known].min(axis=0, out=near[i])
            lists = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * n_refs, near.ravel())
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "near"])
    return add


def distance_signal(rows: DataFrame, song_sets: DataFrame, ref_km: DataFrame,
                    decay: Callable[[Column], Column] = exp_decay, per: Sequence[str] = ()) -> DataFrame:
    """``rows`` (per..., regions, ...) for every reference market with a distance, with ``dist`` and ``D``.

    The normalising sum of a market runs over all songs of ``song_sets``. Songs
    that charted in the same markets are equally far from every market, so it is
    formed over the distinct sets, weighted by how many songs share each.
    """
    sets = song_sets.groupBy(*per, "regions").agg(F.count(F.lit(1)).alias("n_songs"))
    totals = (market_distances(sets, ref_km).groupBy(*per, "ref_country")
              .agg(F.sum(decay(F.col("dist")) * F.col("n_songs")).alias("e_total")))
    # One row per reference market: bounded by the markets table.
    return (market_distances(rows, ref_km).join(F.broadcast(totals), [*per, "ref_country"])
            .withColumn("D", share_of_total(decay(F.col("dist")), F.col("e_total"))).drop("e_total"))


def set_distance_signal(song_sets: DataFrame, ref_km: DataFrame, decay: Callable[[Column], Column] = exp_decay,
                        per: Sequence[str] = ()) -> DataFrame:
    """(per..., regions, ref_country, dist, D) for every distinct region set and reference market."""
    return (distance_signal(song_sets.select(*per, "regions").distinct(), song_sets, ref_km, decay, per)
            .select(*per, "regions", "ref_country", "dist", "D"))


def multi_market_blend(signals: DataFrame, song_sets: DataFrame, ref_km: DataFrame,
                       combine: Callable[..., Column] | None = None, songs: DataFrame | None = None,
                       per: Sequence[str] = (), decay: Callable[[Column], Column] = exp_decay) -> DataFrame:
    """(per..., ref_country, artist, song, ranking) for every song with artist and title and every market with a D.

    ``songs`` (artist, song), when given, limits the output rows to those songs
    (for example the candidates of a search) without changing any denominator.
    """
    combine = combine or weighted(TOTAL_WEIGHTS)
    per_song = signals.select(*per, *SONG, "P", "S").join(song_sets, [*per, *SONG])
    if songs is not None:
        per_song = per_song.join(songs.select("artist", F.col("song").alias("track_name")).distinct(), SONG,
                                 "left_semi")
    return (distance_signal(per_song, song_sets, ref_km, decay, per)
            .select(*per, "ref_country", "artist", F.col("track_name").alias("song"),
                    combine(F.col("P"), F.col("S"), F.col("D")).alias("ranking")))


def weighted(weights: Sequence[float]) -> Callable[..., Column]:
    """``w1*x1 + w2*x2 + ...``, added left to right; NULL if any term is NULL."""
    def combine(*signals: Column) -> Column:
        out = F.lit(float(weights[0])) * signals[0]
        for w, s in zip(weights[1:], signals[1:]):
            out = out + F.lit(float(w)) * s
        return out
    return combine


def equal_blend(*signals: Column) -> Column:
    """``(x1 + x2 + ...) / n``."""
    out = signals[0]
    for s in signals[1:]:
        out = out + s
    return out / F.lit(float(len(signals)))




def popularity_blend(signals: DataFrame, weights: tuple[float, float] = POPULARITY_WEIGHTS) -> DataFrame:
    """(artist, song, ranking) from position and streams alone, for songs with artist and title."""
    return (signals.filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
            .select("artist", F.col("track_name").alias("song"),
                    weighted(weights)(F.col("P"), F.col("S")).alias("ranking")))
