"""Very long fields and tokens, numbers with line breaks, and catalogs that become empty."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartrank.functions import scalars
from chartrank.plans import ingest, ranking

LINES = "file string, line_no int, value string, received_at timestamp"


def test_long_joined_token(spark):
    text = "a." * 50_000 + "a"
    found = spark.createDataFrame([(text,)], "t string").select(F.regexp_extract_all("t", F.lit(scalars.TOKEN_PATTERN), F.lit(0))).first()[0]
    assert found == [text]


def test_number_followed_by_line_break_is_no_number(spark):
    rows = spark.createDataFrame([("5.5",), ("5.5\n",), ("5.5\r",), ("-1e3",)], "t string")
    assert [r[0] for r in rows.select(scalars.parse_decimal("t")).collect()] == [5.5, None, None, -1000.0]


def test_market_without_coordinates_replaces_its_catalog(spark, scratch):
    chart = spark.createDataFrame([(1.0, "Song", "Artist", 10, "u", "2021-01-01", "cl", "2021-01-02")],
                                  "position double, track_name string, artist string, streams long, url string, date string, region string, loaded_at string")
    chart = chart.withColumn("date", F.to_date("date")).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    counts = []
    for folder, lat in (("a", -33.0), ("b", None)):
        chart.write.parquet(f"{scratch}/{folder}/chart_rows.parquet")
        markets = spark.createDataFrame([("cl", "CL", "Chile", "country", lat, lat)], "region string, country string, name string, kind string, lat double, lon double")
        markets.write.parquet(f"{scratch}/{folder}/markets.parquet")
        counts.append(ranking.ranked_catalog(spark, f"{scratch}/{folder}", "cl", catalog_dir=f"{scratch}/catalog").count())
    assert counts == [1, 0]


def test_catalog_loader_fails_on_bad_lines_by_default(spark, sf001):
    with pytest.raises(Exception):
        ingest.load_catalog_files(spark, sf001).collect()
    assert ingest.load_valid_catalog_lines(spark, sf001).count() > 0
