"""Cleaning and parsing rules on dirty lines; the lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartrank.functions import scalars as X
from chartrank.plans.ingest import page_distance
from chartrank.sources.catalog import load_catalog

T = dt.datetime(2021, 1, 2)


def lines(spark, values, file="f.csv"):
    rows = [(file, i + 1, v, T) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file string, line_no int, value string, received_at timestamp")


BRACKETS = [
    ('1,"Luz [feat. A, B]",Ana,9,u,d,cl', '1,"Luz (feat)",Ana,9,u,d,cl', True),
    ("1,Luz [Live],Ana,9,u,d,cl", "1,Luz [Live],Ana,9,u,d,cl", False),
    ("1,Luz [Live],Ana [DJ],9,u,d,cl", "1,Luz (feat),9,u,d,cl", True),
    ('1,"Luz (con A, B)",Ana,9,u,d,cl', '1,"Luz (con A, B)",Ana,9,u,d,cl', False),
]


@pytest.mark.parametrize("text, want", [("7.8E-4", 0.00078), ("ERROR", None), ("NaN", None), ("", None),
                                        (" 1.0", None), ("1,234.5", None), ("-12", -12.0), ("Infinity", None)])
def test_parse_decimal(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(X.parse_decimal("t").alias("v")).first().v
    assert got == (pytest.approx(want) if want is not None else None)


def test_page_distance(spark):
    pages = ['<p><span id="straightDist">Kilometers: <b>795.6 km.</b> Miles: <b>494 mi.</b></span>',
             "<p>busy</p>", None, '<span id="straightDist">Kilometers: <b>1,234.5 km.</b>']
    df = spark.createDataFrame([(p,) for p in pages], "html string")
    assert [r.km for r in df.select(page_distance("html").alias("km")).collect()] == [795.6, None, None, None]


def test_tokens(spark):
    texts = ["Mon p'tit loup", "The U.S.A.", "444+222", "İki"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.k for r in df.select(X.tokens("t").alias("k")).collect()]
    assert got == [["mon", "p'tit", "loup"], ["the", "u.s.a"], ["444", "222"], ["iki"]]


def test_haversine_is_null_without_coordinates(spark):
    df = spark.createDataFrame([(-30.0, -71.0, None, None), (-30.0, -71.0, -30.0, -71.0)],
                               "a double, b double, c double, d double")
    got = [r.km for r in df.select(X.haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km")).collect()]
    assert got == [None, 0.0]


def test_catalog_loader(spark):
    rows = [("catalog/cl/part-r-00000", 1, " Ana\tLuz\t9.99E-4 \r"), ("catalog/cl/part-r-00000", 2, "   "),
            ("catalog/cl/part-r-00000", 3, "Ana\tLuz"), ("catalog/cl/part-r-00000", 4, "Ana\tLuz\tNaN"),
            ("catalog/de/part-r-00000.gz", 5, "Bo\tSol\t0.5\textra")]
    df = spark.createDataFrame(rows, "file string, line_no int, value string")
    good, bad = load_catalog(df, on_bad="drop")
    assert sorted((r.ref_country, r.artist, r.song, r.ranking) for r in good.collect()) == [
        ("cl", "Ana", "Luz", 0.000999), ("de", "Bo", "Sol", 0.5)]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4]
    failing, _ = load_catalog(df)
    with pytest.raises(Exception):
        failing.collect()
