"""Taste, spread, spelling and search reports on small made-up charts, with values worked out by hand."""

from __future__ import annotations

import math
import random

import pytest

from chartrank.operators.search import closest_words
from chartrank.plans import ranking, reports, search, spellings, taste
from small_tables import LOADED, chart_row, day, write_tables

QUARTER = math.pi / 2  # of the equator, in Earth radii


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


@pytest.fixture()
def shares(spark, scratch):
    """cl hears A three times as often as B, de hears only A, xx has no streams."""
    rows = [chart_row("cl", day(1, 1), "A", "a", streams=20), chart_row("cl", day(2, 1), "A", "a", streams=10),
            chart_row("cl", day(1, 1), "B", "b", streams=10), chart_row("de", day(1, 3), "A", "a", streams=7),
            chart_row("xx", day(1, 1), "A", "a", streams=None), chart_row("global", day(3, 1), "A", "a"),
            chart_row("cl", day(1, 1), None, "a", streams=900)]
    return write_tables(spark, f"{scratch}/in", chart_rows=rows)


def test_taste_similarity(spark, shares):
    found = {(r.market_a, r.market_b): r for r in taste.market_taste_similarity(spark, shares).collect()}
    assert set(found) == {("cl", "de"), ("cl", "xx"), ("de", "xx")}
    assert found["cl", "de"].similarity == pytest.approx(3 / math.sqrt(10))
    assert found["cl", "de"].km == pytest.approx(6371 * QUARTER, rel=1e-3)
    assert found["cl", "xx"].similarity is None and found["cl", "xx"].km is None


def test_taste_by_month(spark, shares):
    found = {r.month: r for r in taste.taste_distance_by_month(spark, shares).collect()}
    assert set(found) == {None, day(1, 1), day(2, 1)}
    assert found[None].mean_similarity == pytest.approx(3 / math.sqrt(10))
    assert found[day(1, 1)].mean_similarity == pytest.approx(2 / math.sqrt(5))
    assert (found[day(2, 1)].n_pairs, found[day(2, 1)].mean_similarity) == (0, None)
    assert all(r.correlation is None for r in found.values())


def test_song_spread(spark, shares):
    found = {(r.artist, r.region): r for r in taste.song_market_spread(spark, shares).collect()}
    assert set(found) == {("A", "cl"), ("A", "de"), ("A", "xx"), ("B", "cl")}
    assert (found["A", "cl"].days_after_debut, found["A", "cl"].km) == (0, 0.0)
    assert found["A", "de"].days_after_debut == 2 and found["A", "de"].km == pytest.approx(6371 * QUARTER, rel=1e-3)
    assert (found["A", "xx"].days_after_debut, found["A", "xx"].km) == (0, None)


def test_spellings_join_over_links_and_folded_titles(spark, scratch):
    rows = [chart_row("cl", day(1, 1), "X", "Luz", url="1"), chart_row("cl", day(1, 2), "X", "Light", url="1"),
            chart_row("cl", day(1, 3), "X", "Light", url="2"), chart_row("cl", day(1, 1), "Y", "Licht", url="2"),
            chart_row("cl", day(1, 1), "X", " LUZ", url=None), chart_row("cl", day(1, 1), "Y", "Luz", url="")]
    found = values(spellings.song_spelling_groups(spark, write_tables(spark, f"{scratch}/in", chart_rows=rows)),
                   "artist", "track_name", "main_artist", "main_track_name", "n_spellings")
    assert found == [("X", " LUZ", "X", "Light", 4), ("X", "Light", "X", "Light", 4), ("X", "Luz", "X", "Light", 4),
                     ("Y", "Licht", "X", "Light", 4), ("Y", "Luz", "Y", "Luz", 1)]


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character parts the words, by trying them all."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_closest_words_against_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(1, 7))) for _ in range(400)}
    asked = set(list(sorted(words))[::4])
    known = {w: draw.randint(1, 5) for w in words - asked}
    expected = {a: min((-n, w) for w, n in known.items() if one_edit(a, w))[1]
                for a in asked if any(one_edit(a, w) for w in known)}
    found = closest_words(spark.createDataFrame([(a,) for a in asked], "term string"),
                          spark.createDataFrame(list(known.items()), "term string, n_docs long"))
    assert {r.term: r.suggestion for r in found.collect()} == expected


@pytest.fixture()
def searches(spark, scratch):
    """Two songs hold the word mon, one in the artist and one in the title."""
    chart = [chart_row("cl", day(1, 1), "Mon", "luz azul", position=10.0, streams=30),
             chart_row("cl", day(1, 1), "Zed", "mon", position=30.0, streams=10)]
    log = [(1, LOADED, None, "MON"), (1, LOADED, None, "MON"), (2, LOADED, "cl", "mon"), (3, LOADED, None, "lus luz"),
           (4, LOADED, "xx", "mon"), (5, LOADED, "de", "mon"), (6, LOADED, None, None)]
    return write_tables(spark, f"{scratch}/in", chart_rows=chart, search_log=log)


def test_field_weights_change_the_winner(spark, searches):
    plain, artist = math.log(2) * 2.2 / 1.9, math.log(2)
    even = {(r.query_id, r["rank"]): r for r in search.search_stored_index(spark, searches, 1.0, 1.0).collect()}
    assert (even[1, 1].artist, even[1, 1].score) == ("Zed", pytest.approx(plain))
    double = {(r.query_id, r["rank"]): r for r in search.search_stored_index(spark, searches).collect()}
    assert (double[1, 1].artist, double[1, 1].score) == ("Mon", pytest.approx(2 * artist))
    batch = {(r.query_id, r["rank"]): r for r in search.search_batch(spark, searches).collect()}
    assert {k: (r.artist, pytest.approx(r.score)) for k, r in batch.items()} == {
        k: (r.artist, r.score) for k, r in even.items()}
    assert {q for q, _ in batch} == {1, 2, 3, 5}


def test_single_searches_answer_from_storage_alone(spark, scratch, searches):
    search.build_search_index(spark, searches, index_dir=f"{scratch}/index")
    ranking.ranked_catalog(spark, searches, "cl", catalog_dir=f"{scratch}/catalog")
    empty = write_tables(spark, f"{scratch}/empty", chart_rows=[])
    stored = search.search_songs_ranked(spark, empty, "mon", "cl", index_dir=f"{scratch}/index",
                                        catalog_dir=f"{scratch}/catalog")
    fresh = search.search_songs_ranked(spark, searches, "mon", "cl")
    assert [r.artist for r in stored.collect()] == [r.artist for r in fresh.collect()] == ["Mon", "Zed"]
    assert search.search_songs(spark, empty, "mon", index_dir=f"{scratch}/index").count() == 2


def test_unanswered_terms(spark, searches):
    assert values(search.unanswered_search_terms(spark, searches), "term", "n_searches", "suggestion") == [
        ("lus", 1, "luz")]


def test_artist_ranking_sums_songs(spark, scratch):
    """P = 190/40 and 170/40, S and D each sum to 1 over the artist's two songs."""
    rows = [chart_row("cl", day(1, 1), "X", "a", 10.0, 30), chart_row("cl", day(1, 1), "X", "b", 30.0, 10)]
    found = ranking.artist_market_ranking(spark, write_tables(spark, f"{scratch}/in", chart_rows=rows)).collect()
    assert [(r.artist, r.n_songs) for r in found] == [("X", 2)]
    assert found[0].ranking == pytest.approx(0.1 * 9 + 0.2 + 0.7)


def test_momentum_looks_at_the_previous_chart_day(spark, scratch):
    rows = [chart_row("cl", day(1, 1), "X", "a", 10.0), chart_row("cl", day(1, 1), "X", "b", 20.0),
            chart_row("cl", day(1, 9), "X", "a", 9.0), chart_row("cl", day(1, 9), "X", "b", 5.0),
            chart_row("cl", day(1, 9), "X", "new", 1.0)]
    found = reports.song_momentum(spark, write_tables(spark, f"{scratch}/in", chart_rows=rows)).collect()
    assert sorted((r["rank"], r.track_name, r.gain) for r in found) == [(1, "b", 15.0), (2, "a", 1.0)]
