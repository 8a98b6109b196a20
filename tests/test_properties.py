"""Laws the jobs must keep on real tables: shares sum to 1, symmetric distances,
one-job results equal to repeated single runs, and no dependence on partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chartrank.operators.chart import song_region_totals
from chartrank.operators.geo import distances_from
from chartrank.plans import geography, ranking, search
from chartrank.plans.ranking import country_signals
from chartrank.sources.tables import market_chart, read_table
from compare import assert_same_rows


@pytest.mark.parametrize("job", [ranking.stream_ranking, ranking.distance_ranking, ranking.normalized_position_ranking])
def test_shares_sum_to_one(spark, sf01, scratch, job):
    kwargs = {"out_dir": os.path.join(scratch, "out")} if job is not ranking.normalized_position_ranking else {}
    total = job(spark, sf01, **kwargs).agg(F.sum("ranking")).first()[0]
    assert total == pytest.approx(1.0, rel=1e-9)


def test_distance_matrix_is_symmetric_with_zero_diagonal(spark, sf01, scratch):
    m = {(r.region1, r.region2): r.km for r in
         geography.build_distance_matrix(spark, sf01, out_dir=os.path.join(scratch, "m")).collect()}
    for (a, b), km in m.items():
        if km is None:
            assert m[(b, a)] is None
        else:
            assert km == pytest.approx(m[(b, a)], abs=1e-6)
            if a == b:
                assert km == 0.0


def test_top_by_country_equals_catalog_per_country(spark, sf01, scratch):
    top = ranking.top_by_country(spark, sf01, countries=("cl", "de")).collect()
    for c in ("cl", "de"):
        cat = ranking.ranked_catalog(spark, sf01, c, catalog_dir=os.path.join(scratch, "cat")).limit(10).collect()
        got = [(r.artist, r.song, r.ranking) for r in sorted((t for t in top if t.ref_country == c),
                                                                key=lambda t: t.rank)]
        want = [(r.artist, r.song, r.ranking) for r in cat]
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want], rel=1e-12)


def test_batch_equals_single_searches(spark, sf01):
    log = read_table(spark, sf01, "search_log").dropDuplicates(["query_id"]).filter(F.col("query").isNotNull())
    picked = log.orderBy("query_id").limit(6).collect()
    batch = search.search_batch(spark, sf01)
    for s in picked:
        got = batch.filter(F.col("query_id") == s.query_id).select("rank", "artist", "song", "score").collect()
        if s.ref_country is None:
            want = search.search_songs(spark, sf01, query=s.query).collect()
        else:
            want = search.search_songs_ranked(spark, sf01, query=s.query, country=s.ref_country).collect()
        assert_same_rows(got, want)


def test_ranking_does_not_depend_on_partitioning(spark, sf01):
    chart = market_chart(spark, sf01)
    markets = read_table(spark, sf01, "markets")
    km = distances_from(markets, "cl")
    a = country_signals(chart, km).select("artist", "track_name", "P", "S", "D").collect()
    shuffled = chart.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    b = country_signals(shuffled, km).select("artist", "track_name", "P", "S", "D").collect()
    assert_same_rows(a, b, rel=1e-12)


def test_song_region_grain_keeps_every_row(spark, sf01):
    chart = market_chart(spark, sf01)
    assert song_region_totals(chart).agg(F.sum("n_rows")).first()[0] == chart.count()
