"""Judging which songs will newly reach which markets, without a row for each song and market.

Any song is a candidate for all markets but its own, so candidates are far more
than songs. They exist only inside tasks, some hundred songs at a time: a task
gets songs with the numbers of their markets, works out what is known of each
song and market, and passes on sums to learn from or the best candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartrank.operators.chart import SONG
from chartrank.operators.common import materialize, top_k_per_group

#: What is known of a song and a market it has not reached: markets reached, their nearness, days since it last
#: charted, chart rows, and the share of its artist's songs that reached the market.
FEATURES = ["reach", "nearness", "idle", "presence", "artist_share"]
# Songs whose candidates a task holds at a time, and songs of one artist that are kept in one row.
SONGS_AT_ONCE = 512
# Passes over the candidates after which learning ends, if it has not settled before.
MOST_PASSES = 25


@dataclass
class Travels:
    """``songs`` is (id, artist, track_name, ...), with ids in the order of names; ``groups`` has them by artist, for tasks."""

    songs: DataFrame
    groups: DataFrame


def song_travels(seen: DataFrame, upto: int, asof: Column) -> Travels:
    """What is known of each song at the end of period ``upto``, and the places it newly reached in the period after.

    ``seen`` is (artist, track_name, place, period, n_rows, last_date); a place is the number of a market.
    """
    early = F.col("period") <= upto
    songs = seen.filter(F.col("period") <= upto + 1).groupBy(*SONG).agg(
        F.collect_set(F.when(early, F.col("place"))).alias("places"), F.collect_set(F.when(~early, F.col("place"))).alias("came"),
        F.sum(F.when(early, F.col("n_rows"))).alias("n_rows"), F.max(F.when(early, F.col("last_date"))).alias("last_date"))
    songs = materialize(songs.filter(F.size("places") > 0).orderBy(*SONG).select(
        F.monotonically_increasing_id().alias("id"), *SONG, "places", F.array_except("came", "places").alias("came"),
        F.log1p(F.datediff(asof, "last_date")).alias("idle"), F.log("n_rows").alias("presence")))
    there = (songs.select("artist", F.explode("places").alias("place")).groupBy("artist", "place").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("artist").agg(F.collect_list(F.struct("place", "n")).alias("there")))
    counts = songs.groupBy("artist").agg(F.count(F.lit(1)).alias("n_songs"))
    # An artist with very many songs gets several rows, so that these can go to several tasks.
    part = F.pmod(F.xxhash64("track_name"), F.ceil(F.col("n_songs") / SONGS_AT_ONCE))
    groups = (songs.join(counts, "artist").groupBy("artist", "n_songs", part.alias("part"))
              .agg(F.collect_list(F.struct("id", "places", "came", "idle", "presence")).alias("songs")).join(there, "artist"))
    tasks = int(seen.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return Travels(songs, materialize(groups.select("n_songs", "there", "songs").repartition(tasks)))


def _split(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Where each list begins and ends among the members of all lists, and these members."""
    return np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(int), pc.list_flatten(lists)


def _marks(ends: np.ndarray, places: np.ndarray, start: int, end: int, n_places: int, values: np.ndarray | bool = True) -> np.ndarray:
    """A row for each list from ``start`` to ``end``, with its ``values`` at its places."""
    marks = np.zeros((end - start, n_places), bool if values is True else float)
    own = slice(ends[start], ends[end])
    marks[np.repeat(np.arange(end - start), np.diff(ends[start:end + 1])), places[own]] = values if values is True else values[own]
    return marks


def _candidates(batches: Iterator[pa.RecordBatch], near: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(song ids, markets reached, is a candidate, arrived, features) of some songs at a time, in a column for each market."""
    n_places = len(near)
    for batch in batches:
        song_ends, songs = _split(batch.column("songs"))
        there_ends, there = _split(batch.column("there"))
        there_places, there_n = (pc.struct_field(there, c).to_numpy() for c in ("place", "n"))
        n_songs = batch.column("n_songs").to_numpy()
        ids, idle, presence = (pc.struct_field(songs, c).to_numpy() for c in ("id", "idle", "presence"))
        (ends, places), (came_ends, came) = (_split(pc.struct_field(songs, c)) for c in ("places", "came"))
        places, came = places.to_numpy(), came.to_numpy()
        group = np.repeat(np.arange(batch.num_rows), np.diff(song_ends))
        for start in range(0, len(ids), SONGS_AT_ONCE):
            end = min(start + SONGS_AT_ONCE, len(ids))
            charted = _marks(ends, places, start, end, n_places)
            first, last = group[start], group[end - 1] + 1
            share = _marks(there_ends, there_places, first, last, n_places, there_n) / n_songs[first:last, None]
            reach = np.diff(ends[start:end + 1])
            # Rounded, so that songs with the same markets are equally near whatever the order of the sum.
            nearness = np.log1p(np.round(charted.astype(float) @ near, 9))
            row = lambda values: np.broadcast_to(values[:, None], charted.shape)
            yield (ids[start:end], reach, ~charted, _marks(came_ends, came, start, end, n_places),
                   np.stack([row(np.log(reach)), nearness, row(idle[start:end]), row(presence[start:end]), share[group[start:end] - first]]))


def _sums(near: Broadcast, weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that sums the loss of a logistic regression over candidates, with its first and second derivatives."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(weights)
        loss, slope, curve = 0.0, np.zeros(n), np.zeros((n, n))
        for _, _, candidate, arrived, features in _candidates(batches, near.value):
            x, y = np.vstack([features[:, candidate], np.ones(candidate.sum())]), arrived[candidate]
            z = weights @ x
            chance = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            loss += np.logaddexp(0, z).sum() - z[y].sum()
            slope += x @ (chance - y)
            curve += (x * (chance * (1 - chance))) @ x.T
        yield pa.RecordBatch.from_pydict({"sums": pa.array([[loss, *slope, *curve.ravel()]], pa.list_(pa.float64()))})
    return add


def arrival_weights(travels: Travels, near: Broadcast) -> list[float]:
    """The weight of each feature in a logistic regression on all candidates; only ``reach`` counts if it can't learn.

    Newton's method, with one pass over the songs for each step.
    """
    n_places, n = len(near.value), len(FEATURES) + 1
    found = travels.songs.agg(F.sum(F.size("came")).alias("arrived"), F.sum(n_places - F.size("places")).alias("all")).first()
    if not found.arrived or found.arrived == found.all:
        return [1.0] + [0.0] * (n - 2)
    weights = np.append(np.zeros(n - 1), np.log(found.arrived / (found.all - found.arrived)))
    step, least = np.zeros(n), np.inf
    for _ in range(MOST_PASSES):
        rows = travels.groups.mapInArrow(_sums(near, weights + step), "sums array<double>").collect()
        sums = np.sum([r.sums for r in rows], axis=0)
        if sums[0] > least:
            step = step / 2
            continue
        weights, least = weights + step, sums[0]
        step = -np.linalg.lstsq(sums[n + 1:].reshape(n, n), sums[1:n + 1], rcond=1e-12)[0]
        if -step @ sums[1:n + 1] <= 1e-9 * least:
            break
    return [float(w) for w in weights[:-1]]


def _best(near: Broadcast, weights: Sequence[float], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that keeps the ``k`` best candidates of each market, by score and by markets reached."""
    def first(place: np.ndarray, score: np.ndarray, song: np.ndarray, arrived: np.ndarray) -> list[np.ndarray]:
        order = np.lexsort((song, -score, place))
        place = place[order]
        kept = np.arange(len(place)) - np.searchsorted(place, place) < k
        return [place[kept], *(values[order][kept] for values in (score, song, arrived))]

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_places = len(near.value)
        none = [np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64), np.zeros(0, bool)]
        best, least = {"score": none, "reach": none}, {by: np.full(n_places, -np.inf) for by in ("score", "reach")}
        for ids, reach, candidate, arrived, features in _candidates(batches, near.value):
            score = sum(w * values for w, values in zip(weights, features))
            for by, values in (("score", score), ("reach", np.broadcast_to(reach[:, None].astype(float), score.shape))):
                song, place = np.nonzero(candidate & (values >= least[by]))
                new = (place, values[song, place], ids[song], arrived[song, place])
                best[by] = first(*(np.concatenate(both) for both in zip(best[by], new)))
                places, at, n = np.unique(best[by][0], return_index=True, return_counts=True)
                full = n == k
                least[by][places[full]] = best[by][1][at[full] + k - 1]
        for by, (place, score, song, came) in best.items():
            yield pa.RecordBatch.from_pydict({"by": pa.array([by] * len(place), pa.string()), "place": pa.array(place, pa.int32()),
                                              "id": song, "score": score, "arrived": came})
    return pick


def best_candidates(travels: Travels, near: Broadcast, weights: Sequence[float], k: int) -> DataFrame:
    """(by, place, rank, artist, track_name, arrived): the ``k`` first candidates of each market by ``score`` and by ``reach``."""
    found = travels.groups.mapInArrow(_best(near, weights, k), "by string, place int, id long, score double, arrived boolean")
    best = top_k_per_group(found, ["by", "place"], [F.col("score").desc(), F.col("id")], k)
    return best.join(travels.songs.select("id", *SONG), "id").select("by", "place", "rank", *SONG, "arrived")
