"""Ranking and search on a small hand-made chart with values worked out by hand.

The chart rows, the round-number distance matrix and the expected scores are
made up for the test; they exercise the song without artist or title, a song
seen only in a market without distances, and a worldwide row.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartrank.operators import ranking as R
from chartrank.operators import search as S
from chartrank.operators.chart import song_region_totals
from chartrank.plans.ranking import catalog_from_song_region
from chartrank.plans.search import SONG_FIELDS, SONG_ID, plain_hits, ranked_hits
from chartrank.sources.tables import CHART_SCHEMA, drop_global

D = dt.date(2017, 1, 1)
D2 = dt.date(2017, 1, 2)
T = dt.datetime(2017, 1, 3)
ROWS = [
    (1.0, "Luz", "Mon Río", 1000, "u1", D, "cl", T),
    (3.0, "Luz", "Mon Río", 800, "u1", D2, "cl", T),
    (50.0, "Luz", "Mon Río", 300, "u1", D, "ar", T),
    (10.0, "Mon ami", "Zed", 5000, "u2", D, "us", T),
    (20.0, "Mon ami", "Zed", 3000, "u2", D, "de", T),
    (200.0, "Dans mon lit", "Kai", 100, "u3", D, "de", T),
    (5.0, "Mon Mon", "Mon Río", 600, "u4", D, "ar", T),
    (100.0, "Solo", "Uma", 200, "u5", D, "zz", T),
    (150.0, None, None, 400, "u6", D, "cl", T),
    (1.0, "Mon ami", "Zed", 8000, "u2", D, "global", T),
]
# Distances in km from cl and from de; zz has none.
MATRIX = [("cl", "cl", 0.0), ("cl", "ar", 1000.0), ("cl", "us", 8000.0), ("cl", "de", 12000.0),
          ("de", "cl", 12000.0), ("de", "ar", 11500.0), ("de", "us", 7500.0), ("de", "de", 0.0)]

EXPECTED = {  # artist, song -> P, S, D cl, R cl, D de, R de
    ("Mon Río", "Luz"): (0.372950820, 0.116666667, 0.380615257, 0.327059095, 0.001584384, 0.061737484),
    ("Mon Río", "Mon Mon"): (0.399590164, 0.100000000, 0.230854823, 0.221557393, 0.001584384, 0.061068085),
    ("Zed", "Mon ami"): (0.379098361, 0.666666667, 0.006971212, 0.176123018, 0.497798656, 0.519702229),
    ("Kai", "Dans mon lit"): (0.000000000, 0.016666667, 0.000943451, 0.003993749, 0.497798656, 0.351792393),
    ("Uma", "Solo"): (0.204918033, 0.033333333, None, None, None, None),
    (None, None): (0.102459016, 0.066666667, 0.380615257, None, 0.001233920, None),
}


@pytest.fixture(scope="module")
def chart(spark):
    return drop_global(spark.createDataFrame(ROWS, CHART_SCHEMA))


@pytest.fixture(scope="module")
def ref_km(spark):
    return spark.createDataFrame(MATRIX, "ref_country string, region string, km double")


def test_position_and_stream_signals(chart):
    rows = R.popularity_signals(song_region_totals(chart)).collect()
    assert len(rows) == 6
    for r in rows:
        p, s = EXPECTED[(r.artist, r.track_name)][:2]
        assert r.P == pytest.approx(p, abs=1e-9)
        assert r.S == pytest.approx(s, abs=1e-9)
        assert r.pos_total == pytest.approx(488.0)
        assert r.str_total == pytest.approx(6000.0)


def test_position_signal_does_not_sum_to_one(chart):
    total = R.popularity_signals(song_region_totals(chart)).agg(F.sum("P")).first()[0]
    assert total == pytest.approx(1.459016393, abs=1e-9)


@pytest.mark.parametrize("country, col", [("cl", 2), ("de", 4)])
def test_distance_signal(chart, ref_km, country, col):
    sets = R.song_region_sets(song_region_totals(chart))
    per_set = R.set_distance_signal(sets, ref_km.filter(F.col("ref_country") == country))
    got = {(r.artist, r.track_name): r.D for r in sets.join(per_set, "regions").collect()}
    want = {k: v[col] for k, v in EXPECTED.items() if v[col] is not None}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


@pytest.mark.parametrize("country, col", [("cl", 3), ("de", 5)])
def test_total_ranking_drops_null_song_and_unlocated_song(chart, ref_km, country, col):
    cat = catalog_from_song_region(song_region_totals(chart), ref_km.filter(F.col("ref_country") == country))
    got = {(r.artist, r.song): r.ranking for r in cat.collect()}
    want = {k: v[col] for k, v in EXPECTED.items() if v[col] is not None}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


@pytest.fixture(scope="module")
def index(chart):
    return S.build_index(chart.filter(F.col("artist").isNotNull() & (F.col("track_name") != "Solo"))
                         .select("artist", F.col("track_name").alias("song")).distinct(), SONG_ID, SONG_FIELDS)


def test_field_statistics(index):
    stats = {r.field: (r.n_docs, r.avgdl) for r in index.fields.collect()}
    assert stats == {"artist": (4, 1.5), "song": (4, 2.0)}


SEARCH = {  # query -> {(artist, song): (plain, ranked cl, ranked de)}
    "mon": {("Mon Río", "Luz"): (0.609970, 0.199496, 0.037658),
            ("Mon Río", "Mon Mon"): (0.609970, 0.135143, 0.037250),
            ("Zed", "Mon ami"): (0.356675, 0.062819, 0.185365),
            ("Kai", "Dans mon lit"): (0.296108, 0.001183, 0.104168)},
}


def test_plain_search_takes_best_field_and_breaks_ties_by_name(spark, index):
    hits = plain_hits(index, S.single_query(spark, "mon")).orderBy("rank").collect()
    assert [(h.artist, h.song) for h in hits] == [("Mon Río", "Luz"), ("Mon Río", "Mon Mon"), ("Zed", "Mon ami"),
                                                  ("Kai", "Dans mon lit")]
    for h in hits:
        assert h.score == pytest.approx(SEARCH["mon"][(h.artist, h.song)][0], abs=1e-6)


def test_two_term_query(spark, index):
    hits = {(h.artist, h.song): h.score for h in plain_hits(index, S.single_query(spark, "mon luz")).collect()}
    assert hits[("Mon Río", "Luz")] == pytest.approx(1.513566, abs=1e-6)
    assert hits[("Zed", "Mon ami")] == pytest.approx(0.356675, abs=1e-6)


@pytest.mark.parametrize("query", ["MON", "  mon\t"])
def test_case_and_blanks_do_not_matter(spark, index, query):
    a = {(h.artist, h.song, h.score) for h in plain_hits(index, S.single_query(spark, query)).collect()}
    b = {(h.artist, h.song, h.score) for h in plain_hits(index, S.single_query(spark, "mon")).collect()}
    assert a == b


@pytest.mark.parametrize("query", ["rio", "mo", "", "   "])
def test_queries_without_a_match_give_nothing(spark, index, query):
    assert plain_hits(index, S.single_query(spark, query)).count() == 0


@pytest.mark.parametrize("country, col", [("cl", 1), ("de", 2)])
def test_ranked_search_multiplies_before_the_cut(spark, chart, ref_km, index, country, col):
    cat = catalog_from_song_region(song_region_totals(chart), ref_km.filter(F.col("ref_country") == country))
    req = S.single_query(spark, "mon").withColumn("ref_country", F.lit(country))
    hits = ranked_hits(index, req, cat, k=20).orderBy("rank").collect()
    want = {k: v[col] for k, v in SEARCH["mon"].items()}
    assert {(h.artist, h.song) for h in hits} == set(want)
    for h in hits:
        assert h.score == pytest.approx(want[(h.artist, h.song)], abs=1e-6)
    scores = [h.score for h in hits]
    assert scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("country, d_col, r_col", [("cl", 2, 3), ("de", 4, 5)])
def test_one_pass_country_signals(chart, ref_km, country, d_col, r_col):
    km = ref_km.filter(F.col("ref_country") == country).select("region", "km")
    sig = R.country_signals(R.song_distance_totals(chart, km))
    got_d = {(r.artist, r.track_name): r.D for r in sig.collect() if r.D is not None}
    assert got_d == pytest.approx({k: v[d_col] for k, v in EXPECTED.items() if v[d_col] is not None}, abs=1e-9)
    got_r = {(r.artist, r.song): r.ranking for r in R.country_blend(sig, country).collect()}
    assert got_r == pytest.approx({k: v[r_col] for k, v in EXPECTED.items() if v[r_col] is not None}, abs=1e-9)
