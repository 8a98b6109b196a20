"""Fitting the blend weights of the total ranking from judged search results.

Given judged searches — (search_id, ref_country, query, artist, song, gain),
where ``gain`` grades how good a song is as an answer — every weight triple
(w_position, w_streams, w_distance) on a grid over the simplex is scored by
the mean NDCG@k of ranking each search's judged songs by
``relevance * (w_position P + w_streams S + w_distance D)``.

Searches with the same tokens and market rank the same songs alike, so they
are evaluated once and weighted by how many searches they stand for. Only
songs that reach some triple's ``k`` best, or the ``k`` best grades, can count.
Each partition keeps just those of each group before the groups are brought
together and scored for every triple, so neither the grid nor a common query
multiplies what one task holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.operators import ranking as R
from chartrank.operators import search as S
from chartrank.operators.chart import song_region_totals
from chartrank.operators.common import materialize
from chartrank.operators.geo import market_points, reference_distances
from chartrank.operators.standings import share_in_market, song_standings
from chartrank.plans.search import song_index
from chartrank.sources.tables import market_chart, read_table

# Grid step over the weight simplex and the depth of the NDCG cut.
WEIGHT_STEP = 0.1
NDCG_K = 20


def weight_grid(step: float = WEIGHT_STEP) -> list[tuple[float, float, float]]:
    n = round(1 / step)
    return [(i / n, j / n, (n - i - j) / n) for i in range(n + 1) for j in range(n + 1 - i)]


GROUP_KEYS = ["q_key", "ref_country"]
FIT_SCHEMA = "q_key string, ref_country string, wp double, ws double, wd double, ndcg double"


def best_songs(pdf: pd.DataFrame, triple: tuple[float, float, float], k: int) -> np.ndarray:
    """Row numbers of a group's ``k`` best songs: score descending, then artist and song, as the search orders hits."""
    signals = sum(w * pdf[c].to_numpy(dtype=float) for w, c in zip(triple, ("P", "S", "D")))
    scores = pdf["relevance"].to_numpy(dtype=float) * signals
    return np.lexsort((pdf["song"].to_numpy(dtype=str), pdf["artist"].to_numpy(dtype=str), -scores))[:k]


def keep_contenders(k: int, grid: list[tuple[float, float, float]]) -> Callable:
    """A function over one partition, sorted by group, that drops songs which can change no NDCG@k."""
    def contenders(group: pd.DataFrame) -> pd.DataFrame:
        if len(group) <= k:
            return group
        kept = [best_songs(group, triple, k) for triple in grid]
        kept.append(np.argsort(-group["gain"].to_numpy(dtype=float), kind="stable")[:k])
        return group.iloc[np.unique(np.concatenate(kept))]

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            groups = [contenders(g) for _, g in pd.concat([*held, batch]).groupby(GROUP_KEYS, sort=False)]
            yield from groups[:-1]
            # The last group may go on in the next batch.
            held = groups[-1:]
        yield from held
    return keep


def ndcg_per_triple(k: int, grid: list[tuple[float, float, float]]):
    """A pandas function scoring one group of judged songs for every weight triple."""
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        gains = pdf["gain"].to_numpy(dtype=float)
        ideal = np.sort(gains)[::-1][:k]
        discounts = 1.0 / np.log2(np.arange(2, k + 2))
        idcg = float((ideal * discounts[:len(ideal)]).sum())
        if idcg <= 0:
            return pd.DataFrame(columns=["q_key", "ref_country", "wp", "ws", "wd", "ndcg"])
        rows = []
        for wp, ws, wd in grid:
            order = best_songs(pdf, (wp, ws, wd), k)
            dcg = float((gains[order] * discounts[:len(order)]).sum())
            rows.append((pdf["q_key"].iat[0], pdf["ref_country"].iat[0], wp, ws, wd, dcg / idcg))
        return pd.DataFrame(rows, columns=["q_key", "ref_country", "wp", "ws", "wd", "ndcg"])
    return score


def fit_blend_weights(chart: DataFrame, markets: DataFrame, judged: DataFrame, step: float = WEIGHT_STEP,
                      k: int = NDCG_K) -> DataFrame:
    """(rank, w_position, w_streams, w_distance, ndcg, n_searches): grid triples, best first."""
    sr = materialize(song_region_totals(chart))
    signals = R.popularity_signals(sr).select(F.col("artist"), F.col("track_name").alias("song"), "P", "S")
    refs = market_points(markets).select("region").join(
        judged.select(F.col("ref_country").alias("region")).distinct(), "region", "left_semi")
    standings = song_standings(sr, reference_distances(refs, markets), weights=(0.0, 0.0, 1.0))
    index = song_index(chart)
    j = judged.withColumn("q_key", S.query_key("query")).filter(F.col("q_key").isNotNull())
    weights = j.groupBy(*GROUP_KEYS).agg(F.count_distinct("search_id").alias("n_searches"))
    pool = j.groupBy(*GROUP_KEYS, "artist", "song").agg(F.avg("gain").alias("gain"))
    # Only judged songs are scored and ranked, each for the searches and markets for which it was judged.
    judged_terms = S.query_terms(pool).join(pool.select("q_key", "artist", "song").distinct(), "q_key")
    rel = S.relevance(index, S.score_parts(index, judged_terms))
    placed = pool.join(standings.songs.select("artist", "song", "places"), ["artist", "song"])
    rows = (share_in_market(placed, standings.shares).withColumnRenamed("share", "D")
            .join(rel, ["q_key", "artist", "song"], "left").join(signals, ["artist", "song"])
            .select(*GROUP_KEYS, "artist", "song", "gain", F.coalesce("score", F.lit(0.0)).alias("relevance"),
                    "P", "S", "D"))
    grid = weight_grid(step)
    kept = rows.sortWithinPartitions(*GROUP_KEYS).mapInPandas(keep_contenders(k, grid), rows.schema)
    per_group = kept.groupBy(*GROUP_KEYS).applyInPandas(ndcg_per_triple(k, grid), FIT_SCHEMA)
    fit = (per_group.join(weights, GROUP_KEYS)
           .groupBy("wp", "ws", "wd")
           .agg((F.sum(F.col("ndcg") * F.col("n_searches")) / F.sum("n_searches")).alias("ndcg"),
                F.sum("n_searches").alias("n_searches")))
    order = [F.col("ndcg").desc(), F.col("wd").desc(), F.col("ws").desc(), F.col("wp").desc()]
    # One row per grid triple: a small final numbering.
    return (fit.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", F.col("wp").alias("w_position"), F.col("ws").alias("w_streams"),
                    F.col("wd").alias("w_distance"), "ndcg", "n_searches"))


def learn_blend_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid of signal weights, best first, fitted on the judged results of the logged searches.

    A song's gain for a search is the mean of its grades.
    """
    grades = (read_table(spark, data_dir, "search_judgments").filter(F.col("grade").isNotNull())
              .groupBy(F.col("query_id").alias("search_id"), "artist", "song").agg(F.avg("grade").alias("gain")))
    log = (read_table(spark, data_dir, "search_log").dropDuplicates(["query_id"]).filter(F.col("ref_country").isNotNull())
           .select(F.col("query_id").alias("search_id"), "ref_country", "query"))
    return fit_blend_weights(market_chart(spark, data_dir), read_table(spark, data_dir, "markets"),
                             log.join(grades, "search_id"))
