"""Chart histories of songs: which are alike, and where one changes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.operators.common import materialize

#: Signatures have BANDS groups of BAND_ROWS hashes. Two sets half of whose members are shared agree on no group,
#: and are missed, with a chance of (1 - 0.5 ** 3) ** 40, or 0.5 %; more similar ones less often.
BANDS, BAND_ROWS = 40, 3


_SEEDS = np.random.default_rng(0).integers(1, 2**64, (2, BANDS * BAND_ROWS), dtype=np.uint64) | np.uint64(1)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _band_keys(hashes: pd.Series) -> pd.Series:
    """A key for each group of a set's smallest hashes, from the hashes of its members."""
    keys = []
    for of_set in hashes:
        smallest = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max)
        members = np.asarray(of_set, dtype=np.int64).view(np.uint64)
        for at in range(0, len(members), 4096):
            mixed = (members[at:at + 4096, None] ^ _SEEDS[0]) * _SEEDS[1]
            smallest = np.minimum(smallest, (mixed ^ (mixed >> np.uint64(29))).min(axis=0))
        groups = smallest.reshape(BANDS, BAND_ROWS)
        keys.append((groups * _SEEDS[0, :BAND_ROWS]).sum(axis=1, dtype=np.uint64).view(np.int64))
    return pd.Series(keys)


def similar_sets(members: DataFrame, least: float, named: Callable[[Column], Column] = lambda member: member) -> DataFrame:
    """(a, b, n_common, similarity) of the sets that share at least ``least`` of all their members; a < b.

    ``members`` is (id, member), repeats allowed; a member is a number or a text,
    since Spark compares arrays of structs pair by pair. Numbers take much less room in the
    shuffles; ``named`` turns one into what is hashed, if the numbers themselves may change. Equal sets count as one while
    candidates are sought, so that many of them cost no more than their pairs in
    the result. Candidates agree on a group of smallest hashes (MinHash); their
    similarity is then worked out exactly.
    """
    sets = members.groupBy("id").agg(F.array_sort(F.collect_set("member")).alias("all"))
    sets = materialize(sets.withColumn("kind", F.unhex(F.sha2(F.to_json("all"), 256))))
    kinds = materialize(sets.groupBy("kind").agg(F.first("all").alias("all"), F.count(F.lit(1)).alias("n_sets")))
    hashed = kinds.select("kind", F.transform("all", lambda m: F.xxhash64(named(m))).alias("hashes"))
    banded = materialize(hashed.select("kind", F.posexplode(_band_keys("hashes")).alias("band", "key")))
    met = banded.alias("a").join(banded.alias("b"), ["band", "key"]).filter("a.kind < b.kind").select(
        F.col("a.kind").alias("kind_a"), F.col("b.kind").alias("kind_b")).distinct()
    both = (met.join(kinds.select(F.col("kind").alias("kind_a"), F.col("all").alias("all_a")), "kind_a")
            .join(kinds.select(F.col("kind").alias("kind_b"), F.col("all").alias("all_b")), "kind_b"))
    n = F.size(F.array_intersect("all_a", "all_b")).cast("long")
    near = both.select("kind_a", "kind_b", n.alias("n_common"), (n / (F.size("all_a") + F.size("all_b") - n)).alias("similarity"))
    same = kinds.filter("n_sets > 1").select(F.col("kind").alias("kind_a"), F.col("kind").alias("kind_b"),
                                             F.size("all").cast("long").alias("n_common"), F.lit(1.0).alias("similarity"))
    found = materialize(near.filter(F.col("similarity") >= least).unionByName(same))
    pairs = (found.join(sets.select(F.col("kind").alias("kind_a"), F.col("id").alias("x")), "kind_a")
             .join(sets.select(F.col("kind").alias("kind_b"), F.col("id").alias("y")), "kind_b")
             .filter((F.col("kind_a") != F.col("kind_b")) | (F.col("x") < F.col("y"))))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "n_common", "similarity")


def phase_starts(values: np.ndarray, penalty: float) -> list[int]:
    """Where the phases of a series begin, if they fit best: least squared deviation from their means plus a penalty each.

    Of equally good splits, the one with the fewest phases counts, then the one with the earliest cuts.
    """
    n = len(values)
    centred = values - values.mean()
    total, square = np.append(0, np.cumsum(centred)), np.append(0, np.cumsum(centred * centred))
    slack = 1e-12 * (1 + square[-1] + penalty)
    cost, starts = np.zeros(n + 1), [[] for _ in range(n + 1)]
    cost[0] = -penalty
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = square[end] - square[:end] - (total[end] - total[:end]) ** 2 / (end - start)
        costs = cost[:end] + penalty + np.maximum(spread, 0)
        cost[end] = costs.min()
        equal = np.flatnonzero(costs <= cost[end] + slack)
        starts[end] = min((starts[s] + [int(s)] for s in equal), key=lambda cuts: (len(cuts), cuts))
    return starts[n]


def steady_phases(series: DataFrame, ids: list[str]) -> DataFrame:
    """Splits each series into phases of a steady level: (ids..., phase, first_date, last_date, n_days, mean).

    ``series`` is (ids..., date, value), one row for each date, values positive. Levels
    are compared as logarithms. A phase costs 2 * v * ln(n) for n dates, with v half
    the mean squared step between successive dates, so noise makes no phases. A
    series is as long as the calendar, so one fits into a task's memory.
    """
    gathered = series.groupBy(*ids).agg(F.array_sort(F.collect_list(F.struct("date", "value"))).alias("days"))
    gathered = gathered.select(*ids, F.transform("days", lambda d: d["value"].cast("double")).alias("values"), "days")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for values in batch["values"]:
                y = np.log(np.asarray(values, dtype=float))
                v = np.mean(np.diff(y) ** 2) / 2 if len(y) > 1 else 0.0
                found.append(phase_starts(y, 2 * v * np.log(len(y))))
            yield pd.DataFrame({**{c: batch[c] for c in ids}, "starts": found})

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in series.select(*ids).schema.fields)
    starts = gathered.select(*ids, "values").mapInPandas(split, f"{kinds}, starts array<int>")
    phases = gathered.join(starts, ids).select(*ids, "days", "starts", F.posexplode("starts").alias("at", "start"))
    end = F.coalesce(F.try_element_at("starts", F.col("at") + 2), F.size("days"))
    phases = phases.withColumn("own", F.slice("days", F.col("start") + 1, end - F.col("start")))
    mean = F.aggregate("own", F.lit(0.0), lambda s, d: s + d["value"]) / F.size("own")
    return phases.select(*ids, (F.col("at") + 1).alias("phase"), F.col("own")[0]["date"].alias("first_date"),
                         F.element_at("own", -1)["date"].alias("last_date"), F.size("own").cast("long").alias("n_days"), mean.alias("mean"))
