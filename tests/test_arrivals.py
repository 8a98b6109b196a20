"""The forecast of arrivals: its candidates, its independence of later rows, and its quality."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chartrank.plans.arrivals import predict_market_arrivals
from chartrank.sources.tables import chart_rows, read_table
from small_tables import chart_row, day, write_tables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_at_least_as_many_arrive_as_of_the_widest_spread(spark, data_root, scratch, scale):
    report = os.path.join(scratch, "report")
    found = predict_market_arrivals(spark, os.path.join(data_root, scale), report_dir=report).collect()
    counts = spark.read.json(report).first()
    assert counts.n_arrived == sum(r.arrived for r in found) >= counts.n_arrived_of_widest_spread
    assert len({(r.ref_country, r.rank) for r in found}) == len(found)


def test_later_rows_change_only_what_arrived(spark, sf01, scratch):
    chart, folder = chart_rows(spark, sf01), os.path.join(scratch, "t")
    cutoff = F.date_sub(F.lit(chart.agg(F.max("date")).first()[0]), 90)
    chart.withColumn("artist", F.when(F.col("date") > cutoff, "other").otherwise(F.col("artist"))).write.parquet(f"{folder}/chart_rows.parquet")
    read_table(spark, sf01, "markets").write.parquet(f"{folder}/markets.parquet")
    told = lambda where: {(r.ref_country, r.rank, r.artist, r.song) for r in predict_market_arrivals(spark, where).collect()}
    assert told(folder) == told(sf01)


def test_few_rows_and_none(spark, scratch):
    rows = [chart_row("cl", day(1, 1), "a", "x"), chart_row("de", day(1, 2), "a", "y"), chart_row("xx", day(1, 1), "a", "z"),
            chart_row("cl", day(1, 1), None, "n"), chart_row("de", day(8, 1), "a", "x"), chart_row("de", day(8, 1), "b", "late")]
    folder = write_tables(spark, os.path.join(scratch, "t"), chart_rows=rows)
    assert {tuple(r) for r in predict_market_arrivals(spark, folder).collect()} == {
        ("de", 1, "a", "x", True), ("cl", 1, "a", "y", False)}
    assert predict_market_arrivals(spark, write_tables(spark, os.path.join(scratch, "e"), chart_rows=[])).collect() == []


def test_no_table_has_a_row_for_each_song_and_market(spark, scratch):
    names = [f"m{i:02d}" for i in range(20)]
    markets = [(name, name.upper(), name, "country", float(i), float(i)) for i, name in enumerate(names)]
    rows = [chart_row(names[(i + late) % 20], day(1 + 4 * late, 1), f"a{i % 7}", f"t{i}") for i in range(1000) for late in (0, 1)]
    folder = write_tables(spark, os.path.join(scratch, "t"), markets=markets, chart_rows=rows)
    work = os.path.join(scratch, "work")
    spark.conf.set("spark.chartrank.workDir", work)
    try:
        assert predict_market_arrivals(spark, folder).count() == 200
    finally:
        spark.conf.unset("spark.chartrank.workDir")
    stored = [spark.read.parquet(os.path.join(work, "runs", name)).count()
              for name in os.listdir(os.path.join(work, "runs")) if name.startswith("materialized")]
    assert max(stored) <= len(rows)
