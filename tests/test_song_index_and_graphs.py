"""Phrases, prefixes, the live index, similar histories, phases, communities and nearest points against brute force.

All songs, searches and places in these tests are made up.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartrank.functions.scalars import trim_control
from chartrank.operators import search as S
from chartrank.operators.chart import song_documents
from chartrank.operators.histories import phase_starts, similar_sets, steady_phases
from chartrank.operators.live_index import LiveIndex
from chartrank.operators.nearest import nearest_point
from chartrank.plans import index_updates, ingest, search
from chartrank.sources.tables import drop_global
from compare import assert_same_rows


def test_trimming_ends_at_the_very_end(spark):
    texts = [" a \u0085", "\ta  ", " a \n", "a"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(trim_control("t")).collect()
    assert [r[0] for r in found] == ["a \u0085", "a  ", "a", "a"]


def holds(words, text, gap):
    """Tries every choice of rising positions."""
    return any([text[i] for i in at] == words and at[-1] - at[0] + 1 - len(words) <= gap
               for at in itertools.combinations(range(len(text)), len(words)))


def test_one_word_phrases_are_searches(spark, sf001):
    phrases, plain = search.search_phrases(spark, sf001), search.search_batch(spark, sf001)
    log = spark.read.parquet(f"{sf001}/search_log.parquet").filter(F.size(F.split(S.query_key("query"), " ")) == 1)
    one = [df.join(log.select("query_id").distinct(), "query_id", "left_semi").collect() for df in (phrases, plain)]
    assert len(one[0]) > 0
    assert_same_rows(*one)


def test_suggestions_equal_brute_force(spark, sf001, scratch):
    from chartrank.plans.ranking import ranked_catalog
    songs = ranked_catalog(spark, sf001, "cl", f"{scratch}/catalog").filter("ranking IS NOT NULL")
    songs = songs.select("artist", "song", "ranking", F.concat(S.tokens("artist"), S.tokens("song")).alias("words")).collect()
    expected = {}
    for r in sorted(songs, key=lambda r: (-r.ranking, r.artist.encode(), r.song.encode())):
        for prefix in {w[:n] for w in r.words for n in range(1, len(w) + 1)}:
            expected.setdefault(prefix, []).append((r.artist, r.song))
    found = {}
    for r in search.suggest_songs_as_typed(spark, sf001, "cl", suggestions_dir=f"{scratch}/typed").orderBy("prefix", "rank").collect():
        found.setdefault(r.prefix, []).append((r.artist, r.song))
    assert found == {p: hits[:10] for p, hits in expected.items()}
    typed = next(p for p in expected if len(p) == 2 and p.isascii())
    assert [(r.artist, r.song) for r in search.songs_for_prefix(spark, f"{scratch}/typed", typed.upper()).collect()] == expected[typed][:10]


def test_live_index_follows_adds_removals_and_merges(spark, scratch):
    rng, charts = random.Random(5), {}
    index, days = LiveIndex(spark, f"{scratch}/index", most_versions=3), [dt.date(2021, 1, d) for d in range(1, 5)]
    for step in range(6):
        touched = days if step == 0 else rng.sample(days, 2)
        for d in touched:
            charts[d] = {(f"Artist {rng.randrange(3)}", f"song {rng.randrange(6)} again again") for _ in range(rng.randrange(4))}
        rows = [(d, *song) for d in touched for song in charts[d]]
        for _ in range(2 if step == 3 else 1):  # The same update again changes nothing.
            index.update(spark.createDataFrame(rows, "date date, artist string, song string"), touched)
        songs = {song for chart in charts.values() for song in chart}
        fresh = S.build_index(spark.createDataFrame(list(songs), "artist string, song string"), ("artist", "song"), ("artist", "song"))
        live, columns = index.read(), ["artist", "song", "field", "term", "tf", "dl", "df"]
        assert_same_rows(live.postings.select(columns).collect(), fresh.postings.select(columns).collect())
        assert_same_rows(live.fields.select("field", "n_docs", "avgdl").collect(), fresh.fields.select("field", "n_docs", "avgdl").collect())
        assert {tuple(r) for r in live.docs.collect()} == songs


def test_live_index_finds_the_last_notes_without_moving_songs(spark, scratch):
    index, first, second = LiveIndex(spark, f"{scratch}/index"), dt.date(2021, 1, 1), dt.date(2021, 1, 2)
    update = lambda rows, dates: index.update(spark.createDataFrame(rows, "date date, artist string, song string"), dates)
    update([(first, "A", "x"), (first, "A", "x"), (second, "B", "y"), (None, "C", "z")], [first, second, None])
    update([(first, "A", "v")], [first])
    update([], [second])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # As if the table of days were large.
    try:
        noted = index._noted_days().select("date", "artist", "song", "version")
        plan = noted._jdf.queryExecution().executedPlan().toString()
        assert {tuple(r) for r in noted.collect()} == {(first, "A", "v", 2), (first, None, None, 2), (second, None, None, 3)}
    finally:
        spark.conf.set(threshold, before)
    assert "SortMergeJoin" not in plan and "IsNull(artist)" in plan
    assert [tuple(r) for r in index.read().docs.collect()] == [("A", "v")]


def test_refreshed_index_equals_a_new_one(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    refreshed = index_updates.refresh_search_index(spark, data_dir, f"{scratch}/index", f"{scratch}/chart", batches=2)
    new = S.build_index(song_documents(drop_global(ingest.ingest_chart_files(spark, data_dir))), ("artist", "song"), ("artist", "song"))
    expected = [tuple(r) for r in new.postings.select(refreshed.columns).collect()]
    assert_same_rows([tuple(r) for r in refreshed.collect()], expected)


def test_similar_sets_are_found_with_exact_figures(spark):
    rng = random.Random(6)
    sets = {i: set(rng.sample(range(40), rng.randrange(1, 30))) for i in range(150)}
    for i in range(150, 300):
        sets[i] = {m for m in sets[i - 150] if rng.random() < 0.9} or {1}
    rows = [(i, m) for i, of in sets.items() for m in of] * 2
    expected = {(a, b): len(x & y) for (a, x), (b, y) in itertools.combinations(sets.items(), 2) if 2 * len(x & y) >= len(x | y)}
    found = similar_sets(spark.createDataFrame(rows, "id int, member int"), 0.5).collect()
    assert len({(r.a, r.b) for r in found}) == len(found) > 0.95 * len(expected)
    assert all(expected[r.a, r.b] == r.n_common and math.isclose(r.similarity, r.n_common / len(sets[r.a] | sets[r.b])) for r in found)


def test_phases_are_the_best_split(spark):
    rng = np.random.default_rng(7)
    for penalty in (0.0, 0.3, 2.0):
        y = rng.integers(0, 3, 9).astype(float)
        cost = lambda cuts: sum(((part - part.mean()) ** 2).sum() for part in np.split(y, cuts[1:])) + penalty * len(cuts)
        splits = [(0, *cuts) for n in range(9) for cuts in itertools.combinations(range(1, 9), n)]
        assert tuple(phase_starts(y, penalty)) == min(splits, key=lambda cuts: (round(cost(cuts), 9), len(cuts), cuts))
    day = lambda i: dt.date(2021, 1, 1) + dt.timedelta(i)
    rows = [("a", day(i), v) for i, v in enumerate([10, 11, 10, 11, 900, 910, 900])] + [("b", day(3), 5)]
    found = [tuple(r) for r in steady_phases(spark.createDataFrame(rows, "id string, date date, value long"), ["id"]).orderBy("id", "phase").collect()]
    assert found == [("a", 1, day(0), day(3), 4, 10.5), ("a", 2, day(4), day(6), 3, pytest.approx(2710 / 3)), ("b", 1, day(3), day(3), 1, 5.0)]


def test_nearest_point_equals_brute_force(spark):
    rng = random.Random(8)
    points = [(f"p{i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(40)] + [("twin", 10.0, 179.9), ("also", 10.0, 179.9)]
    places = [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(2000)] + [(-1, 90.0, 180.0), (-2, -90.0, -180.0), (-3, 10.0, -179.9), (-4, None, 1.0)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))

    table = spark.createDataFrame(places, "id int, lat double, lon double")
    found = {r.id: (r.region, r.km) for r in nearest_point(table, spark.createDataFrame(points, "region string, lat double, lon double")).collect()}
    assert len(found) == len(places) - 1 and found[-3][0] == "also"
    for i, lat, lon in places[:-1]:
        assert math.isclose(found[i][1], min(km(lat, lon, *p[1:]) for p in points), abs_tol=1e-6)
    assert nearest_point(table, spark.createDataFrame([], "region string, lat double, lon double")).count() == 0
