"""The NDCG scorer behind blend-weight fitting, checked against a hand computation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from chartrank.plans.tuning import keep_contenders, learn_blend_weights, ndcg_per_triple, weight_grid
from small_tables import LOADED, chart_row, day, write_tables


def test_grid_covers_the_simplex():
    grid = weight_grid(0.5)
    assert sorted(grid) == sorted([(0.0, 0.0, 1.0), (0.0, 0.5, 0.5), (0.0, 1.0, 0.0), (0.5, 0.0, 0.5),
                                   (0.5, 0.5, 0.0), (1.0, 0.0, 0.0)])
    assert all(abs(sum(t) - 1.0) < 1e-12 for t in weight_grid(0.1))


def test_ndcg_by_hand():
    # Three made-up judged songs of one search: "b" is the only good answer.
    pdf = pd.DataFrame({"q_key": ["q"] * 3, "ref_country": ["cl"] * 3, "artist": ["a", "b", "c"],
                        "song": ["x", "y", "z"], "gain": [0.0, 1.0, 0.0], "relevance": [1.0, 1.0, 1.0],
                        "P": [0.9, 0.1, 0.5], "S": [0.1, 0.2, 0.3], "D": [0.0, 0.9, 0.1]})
    out = ndcg_per_triple(2, [(1.0, 0.0, 0.0), (0.0, 0.0, 1.0), (0.0, 1.0, 0.0)])(pdf)
    got = {(r.wp, r.ws, r.wd): r.ndcg for r in out.itertuples()}
    # By position: a, c, b -> b is outside the top 2. By distance: b first. By streams: c, b.
    assert got[(1.0, 0.0, 0.0)] == 0.0
    assert got[(0.0, 0.0, 1.0)] == pytest.approx(1.0)
    assert got[(0.0, 1.0, 0.0)] == pytest.approx(1.0 / math.log2(3))


def test_group_without_gain_is_skipped():
    pdf = pd.DataFrame({"q_key": ["q"], "ref_country": ["cl"], "artist": ["a"], "song": ["x"], "gain": [0.0],
                        "relevance": [1.0], "P": [0.1], "S": [0.1], "D": [0.1]})
    assert ndcg_per_triple(20, weight_grid())(pdf).empty


def test_dropped_songs_change_no_figure():
    """One large made-up group, cut into batches, scores alike before and after."""
    draw = np.random.default_rng(3)
    pdf = pd.DataFrame({c: draw.random(3000) for c in ("relevance", "P", "S", "D")})
    pdf = pdf.assign(q_key="q", ref_country="cl", artist=[f"a{i % 50}" for i in range(3000)],
                     song=[f"s{i}" for i in range(3000)], gain=draw.integers(0, 4, 3000).astype(float))
    kept = pd.concat(keep_contenders(5, weight_grid())(iter([pdf[:1000], pdf[1000:1010], pdf[1010:]])))
    assert len(kept) < 400
    score = ndcg_per_triple(5, weight_grid())
    assert np.allclose(score(kept)["ndcg"], score(pdf)["ndcg"])


def test_fit_prefers_the_signal_that_puts_the_judged_song_first(spark, scratch):
    """Two made-up songs match alike: "far" has more streams, "near" charted in the asking market."""
    chart = [chart_row("cl", day(1, 1), "near", "luz", 50.0, 10), chart_row("de", day(1, 1), "far", "luz", 50.0, 90)]
    data = write_tables(spark, f"{scratch}/in", chart_rows=chart, search_log=[(1, LOADED, "cl", "luz")])
    spark.createDataFrame([(1, "near", "luz", 3), (1, "far", "luz", 0)],
                          "query_id long, artist string, song string, grade int").write.parquet(f"{data}/search_judgments.parquet")
    fit = {(r.w_position, r.w_streams, r.w_distance): r for r in learn_blend_weights(spark, data).collect()}
    assert len(fit) == 66 and fit[0.0, 0.0, 1.0]["rank"] == 1
    assert fit[0.0, 0.0, 1.0].ndcg == pytest.approx(1.0)
    assert fit[0.0, 1.0, 0.0].ndcg == pytest.approx(1 / math.log2(3))
