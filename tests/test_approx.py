"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from chartrank.plans import approx, reports
from chartrank.sources.tables import market_chart


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_profile_within_two_percent(spark, data_dir):
    est = approx.approx_chart_profile(spark, data_dir).first()
    exact = reports.chart_profile(spark, data_dir).first()
    for col in ("n_regions", "n_artists", "n_songs"):
        assert abs(est[col] - exact[col]) <= 0.02 * exact[col]
    for col in ("n_rows", "first_date", "last_date", "total_streams"):
        assert est[col] == exact[col]


def test_distinct_songs_per_region(spark, data_dir):
    est = {r.region: (r.n_rows, r.n_songs_est) for r in approx.approx_distinct_songs_per_region(spark, data_dir).collect()}
    chart = market_chart(spark, data_dir)
    song = F.when(F.col("artist").isNotNull() & F.col("track_name").isNotNull(), F.struct("artist", "track_name"))
    exact = chart.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(song).alias("s")).collect()
    assert set(est) == {r.region for r in exact}
    for r in exact:
        n_rows, n_est = est[r.region]
        assert n_rows == r.n
        assert abs(n_est - r.s) <= 0.02 * r.s


def test_quantiles_within_rank_bound(spark, data_dir):
    got = {r.region: r for r in approx.approx_stream_quantiles(spark, data_dir).collect()}
    values = {}
    for r in market_chart(spark, data_dir).filter(F.col("streams").isNotNull()).select("region", "streams").collect():
        values.setdefault(r.region, []).append(r.streams)
    assert set(got) == set(values)
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[region].n_values == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[region][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_streamed_songs_bounds(spark, data_dir):
    got = approx.approx_top_streamed_songs(spark, data_dir, k=100).collect()
    chart = market_chart(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    totals = {(r.artist, r.track_name): r.t or 0 for r in
              chart.groupBy("artist", "track_name").agg(F.sum("streams").alias("t")).collect()}
    big_n = sum(totals.values())
    kth = sorted(totals.values(), reverse=True)[min(99, len(totals) - 1)]
    listed = {(r.artist, r.track_name) for r in got}
    for r in got:
        assert abs(r.est_streams - totals[(r.artist, r.track_name)]) <= 0.001 * big_n
    for song, t in totals.items():
        if t > kth + 0.002 * big_n:
            assert song in listed
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
