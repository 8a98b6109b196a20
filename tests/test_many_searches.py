"""Many searches at once find the same hits as scoring every matching song for each of them."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from chartrank.operators import ranking as R
from chartrank.operators import search as S
from chartrank.operators.common import top_k_per_group
from chartrank.plans.ranking import best_of_markets, catalog_from_song_region, catalog_order

SONG = ("artist", "song")


@pytest.fixture(scope="module")
def songs():
    """Songs made up for the test from a few words, so that most searches match many of them."""
    pick = random.Random(5)
    words = "luz mar noche red sky".split()
    return sorted({(" ".join(pick.choices(words, k=pick.randint(1, 2))), " ".join(pick.choices(words, k=pick.randint(1, 4))))
                   for _ in range(60)})


@pytest.mark.parametrize("boosts", [None, {"artist": 2.0}])
def test_best_hits_equal_full_scoring(spark, songs, boosts):
    pick = random.Random(6)
    index = S.build_index(spark.createDataFrame(songs, "artist string, song string"), SONG, SONG)
    rankings = spark.createDataFrame([(m, a, s, pick.uniform(-0.2, 1) if m == "cl" else -pick.random())
                                      for a, s in songs for m in ("cl", "de")],
                                     "ref_country string, artist string, song string, ranking double")
    keys = ["luz", "luz luz", "luz mar", "mar noche noche red", "nothing", "nothing sky"]
    asked = spark.createDataFrame([(q, m) for q in keys for m in ("cl", "de", "xx")], "q_key string, ref_country string")
    full = S.match_scores(index, asked, boosts=boosts)
    ranked = S.top_hits(full.join(asked, "q_key").join(rankings, ["ref_country", *SONG])
                        .withColumn("score", F.col("score") * F.col("ranking")), ["q_key", "ref_country"], 3)
    cases = [(S.top_hits(full, ["q_key"], 3), S.best_hits(index, asked, 3, boosts=boosts), ["q_key"]),
             (ranked, S.best_hits(index, asked, 3, rankings, ["ref_country"], boosts), ["q_key", "ref_country"])]
    for expected, found, key in cases:
        rows = [{tuple(r)[:-1]: r.score for r in df.select(*key, "rank", *SONG, "score").collect()} for df in (expected, found)]
        assert rows[0] and rows[1] == pytest.approx(rows[0], rel=1e-12)


def test_market_distances_keep_one_row_per_song_and_market(spark):
    rows = spark.createDataFrame([("a", ["cl", "xx"]), ("b", ["de", "cl"]), ("c", ["xx"])], "song string, regions array<string>")
    km = spark.createDataFrame([("cl", "cl", 0.0), ("cl", "de", 9.0), ("de", "cl", 9.0), ("de", "de", 0.0)],
                               "ref_country string, region string, km double")
    found = {(r.song, r.ref_country): r.dist for r in R.market_distances(rows, km).collect()}
    assert found == {("a", "cl"): 0.0, ("a", "de"): 9.0, ("b", "cl"): 0.0, ("b", "de"): 0.0}


@pytest.mark.parametrize("weights", [(0.1, 0.2, 0.7), (0.5, -0.4, 0.1)])
def test_best_of_markets_are_the_first_rows_of_the_catalogs(spark, songs, weights):
    pick, places = random.Random(7), {"cl": 0.0, "de": 900.0, "fr": 1500.0, "jp": 9000.0}
    totals = spark.createDataFrame([(year, a, s, r, 1, float(pick.randint(1, 200)), 1, pick.randint(1, 999), 1)
                                    for year in ("old", "new") for a, s in songs for r in pick.sample([*places, "xx"], 2)],
                                   "year string, artist string, track_name string, region string, n_rows long, "
                                   "pos_sum double, pos_n long, str_sum long, str_n long")
    km = spark.createDataFrame([(a, b, abs(x - y)) for a, x in places.items() for b, y in places.items()],
                               "ref_country string, region string, km double")
    full = top_k_per_group(catalog_from_song_region(totals, km, R.weighted(weights), per=["year"]),
                           ["year", "ref_country"], catalog_order(), 4)
    rows = [{(r.year, r.ref_country, r["rank"], r.artist, r.song) for r in df.collect()}
            for df in (full, best_of_markets(totals, km, 4, weights, ["year"]))]
    assert len(rows[0]) == 32 and rows[0] == rows[1]
