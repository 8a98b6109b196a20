"""Stored outputs: round trips, per-market partitions, failing on values a format cannot hold."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartrank.plans import geography, ingest, ranking, search
from chartrank.sources.catalog import load_catalog
from chartrank.sources.text import read_catalog_files, read_chart_csv, read_numbered_lines, write_tsv
from small_tables import chart_row, day, write_tables


def test_catalog_partition_rewrite_leaves_other_markets(spark, sf001, scratch):
    path = os.path.join(scratch, "catalog")
    us = ranking.ranked_catalog(spark, sf001, "us", catalog_dir=path).collect()
    cl = ranking.ranked_catalog(spark, sf001, "cl", catalog_dir=path).collect()
    again = ranking.ranked_catalog(spark, sf001, "cl", catalog_dir=path).collect()
    assert cl == again and len(cl) > 0
    assert ranking.read_catalog(spark, path, "us").collect() == us
    stored = spark.read.parquet(path)
    assert stored.filter(F.col("ref_country") == "cl").count() == len(cl)


def test_unknown_market_gives_no_rows(spark, sf001, scratch):
    assert ranking.total_ranking(spark, sf001, "nowhere", out_dir=os.path.join(scratch, "t")).count() == 0
    assert ranking.ranking_denominators(spark, sf001, "nowhere").count() == 0


def test_tsv_writer_rejects_tabs(spark, scratch):
    df = spark.createDataFrame([("a\tb", 1.0)], "key string, ranking double")
    with pytest.raises(Exception):
        write_tsv(df, os.path.join(scratch, "bad"))


def test_tsv_keeps_text_as_is(spark, scratch):
    # Values chosen to trip CSV writers: a leading '#', an empty string, NULL and quotes.
    df = spark.createDataFrame([("#1", "", None, ' "q"')], "a string, b string, c string, d string")
    path = os.path.join(scratch, "tsv")
    write_tsv(df, path)
    assert [r.value for r in spark.read.text(path).collect()] == ['#1\t\t\t "q"']


def test_resume_appends_once(spark, sf001, scratch):
    path = os.path.join(scratch, "matrix")
    first = geography.resume_distance_matrix(spark, sf001, matrix_dir=path)
    n_stored = spark.read.parquet(path).count()
    appended = first.filter(F.col("km").isNotNull()).count()
    assert appended > 0
    second = geography.resume_distance_matrix(spark, sf001, matrix_dir=path)
    assert second.filter(F.col("km").isNotNull()).count() == 0
    assert spark.read.parquet(path).count() == n_stored


def test_index_rebuild_overwrites(spark, sf001, scratch):
    path = os.path.join(scratch, "index")
    a = search.build_search_index(spark, sf001, index_dir=path).count()
    b = search.build_search_index(spark, sf001, index_dir=path).count()
    assert a == b
    docs = search.read_index(spark, path).docs
    assert docs.count() == docs.distinct().count()


def test_stopped_index_build_leaves_the_previous_index(spark, sf001, scratch, monkeypatch):
    before = search.build_search_index(spark, sf001, index_dir=scratch).count()

    def stop(*_):
        raise RuntimeError("stopped")

    index = search.read_index(spark, scratch)
    with monkeypatch.context() as patched:
        patched.setattr(search.S, "field_statistics", stop)
        with pytest.raises(RuntimeError):
            search.write_index(replace(index, postings=index.postings.limit(5)), scratch)
    assert search.read_index(spark, scratch).postings.count() == before
    search.write_index(replace(index, postings=index.postings.limit(5)), scratch)
    assert search.read_index(spark, scratch).postings.count() == 5


def test_market_that_is_no_longer_ranked_has_no_catalog(spark, scratch):
    chart = [chart_row("cl", day(1, 1), "Ana", "Luz"), chart_row("de", day(1, 1), "Bo", "Mar")]
    both = write_tables(spark, f"{scratch}/both", chart_rows=chart)
    one = write_tables(spark, f"{scratch}/one", chart_rows=chart[:1])
    for data_dir, markets in ((both, {"cl", "de"}), (one, {"cl"})):
        ranking.rank_all_countries(spark, data_dir, catalog_dir=f"{scratch}/catalog")
        stored = spark.read.parquet(f"{scratch}/catalog")
        assert {r.ref_country for r in stored.select("ref_country").distinct().collect()} == markets


def test_chart_csv_reader(spark, scratch):
    # Made-up chart lines: a quoted comma, doubled quotes and a short line.
    path = os.path.join(scratch, "raw.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Position,Track Name,Artist,Streams,URL,Date,Region\n")
        fh.write('1,"Hola, Sol",Ana,100,u,2017-01-01,cl\n')
        fh.write('2,"Di ""Si""",Bo,5,u,2017-01-01,cl\n')
        fh.write("4,Short\n")
    rows = read_chart_csv(spark, path).collect()
    assert (rows[0].track_name, rows[0].artist) == ("Hola, Sol", "Ana")
    assert rows[1].track_name == 'Di "Si"'
    assert rows[2].track_name == "Short" and rows[2].artist is None and rows[2].region is None
    raw = read_chart_csv(spark, path, quoted=False).collect()
    assert (raw[0].track_name, raw[0].artist, raw[0].streams, raw[0].region) == ('"Hola', ' Sol"', None, "2017-01-01")


def test_catalog_files_reader_numbers_lines(spark, scratch):
    root = os.path.join(scratch, "catalog", "cl")
    os.makedirs(root)
    with open(os.path.join(root, "part-r-00000"), "w", encoding="utf-8") as fh:
        fh.write("Ana\tLuz\t0.5\n\nBo\tSol\t0.25\n")
    lines = read_catalog_files(spark, os.path.join(scratch, "catalog"))
    good, bad = load_catalog(lines)
    assert sorted((r.ref_country, r.line_no, r.artist) for r in good.collect()) == [("cl", 1, "Ana"), ("cl", 3, "Bo")]


def test_line_numbers_span_splits(spark, scratch):
    path = os.path.join(scratch, "big")
    os.makedirs(path)
    with open(os.path.join(path, "a.txt"), "w", encoding="utf-8") as fh:
        fh.writelines(f"line {i}\n" for i in range(1, 20001))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = read_numbered_lines(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.value == f"line {r.line_no}" for r in rows)


def test_clean_lines_report(spark, sf001, scratch):
    path = os.path.join(scratch, "clean")
    cleaned = ingest.clean_chart_lines(spark, sf001, out_dir=path)
    report = spark.read.json(path + "_report").first()
    assert report.n_changed == cleaned.filter("changed").count()
    assert spark.read.text(path).count() == cleaned.count()


def test_catalogs_of_oddly_named_markets_read_back(spark, scratch):
    from chartrank.plans.ranking import store_catalog
    from chartrank.sources.tables import SCHEMAS
    from small_tables import chart_row, day
    for name in ("a%3Ab", "x/y:z=1", "[é]"):
        chart = spark.createDataFrame([chart_row(name, day(1, 1), "Made Up", "Song")], SCHEMAS["chart_rows"])
        markets = spark.createDataFrame([(name, "AA", "Aa", "country", 0.0, 0.0)], SCHEMAS["markets"])
        assert [(r.ref_country, r.song) for r in store_catalog(chart, markets, name, f"{scratch}/catalog").collect()] == [(name, "Song")]
