"""Ingest stopped at any step and run again leaves the table that an undisturbed run leaves."""

from __future__ import annotations

import glob
import gzip
import math
import os
import re
import shutil

import pytest

from chartrank.plans import ingest, ranking
from chartrank.sources.text import CHART_HEADER
from small_tables import LOADED, chart_row, day, write_tables

CHART = [chart_row("cl", day(1, 1), "Ana", "Old"), chart_row("de", day(1, 1), "Bo", "Kept"),
         chart_row("cl", day(1, 2), "Ana", "Other day"), chart_row("de", day(1, 3), "Bo", "Third")]
VALUES = [CHART_HEADER, "1,New,Ana,70,u,2021-01-01,cl", "2,bad line", '2,"a, b",Ana,5,u,2021-01-01,cl\r']
LINES = [("f.csv", i, v, LOADED) for i, v in enumerate(VALUES)]
EXPECTED = [("cl", "New"), ("cl", "Other day"), ("cl", "a, b"), ("de", "Kept"), ("de", "Third")]


def titles(df):
    return sorted((r.region, r.track_name) for r in df.collect())


@pytest.fixture()
def data(spark, scratch):
    return write_tables(spark, f"{scratch}/in", chart_rows=CHART, chart_lines=LINES)


def test_stop_while_merged_days_are_prepared(spark, scratch, data, monkeypatch):
    def stops(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(ingest.C, "merge_deliveries", stops)
    with pytest.raises(RuntimeError):
        ingest.ingest_chart_files(spark, data, chart_dir=f"{scratch}/chart")
    monkeypatch.undo()
    assert titles(ingest.ingest_chart_files(spark, data, chart_dir=f"{scratch}/chart")) == EXPECTED


def write_files(folder: str) -> str:
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(VALUES[:2]) + "\n")
    with gzip.open(f"{folder}/b.csv.gz", "wt", encoding="utf-8", newline="") as fh:
        fh.write("\n".join([VALUES[0] + "\r", "", *VALUES[2:]]) + "\n")
    return folder


def test_files_plain_and_gzip_rank_a_market_with_chosen_weights(spark, scratch):
    markets = spark.read.parquet(write_tables(spark, f"{scratch}/in") + "/markets.parquet")
    files = write_files(f"{scratch}/files")
    rows = ranking.rank_csv_files(spark, files, markets, "cl", weights=(0.0, 1.0, 0.0), quarantine_dir=f"{scratch}/bad").collect()
    assert [(r.song, round(r.ranking, 6)) for r in rows] == [("New", round(70 / 75, 6)), ("a, b", round(5 / 75, 6))]
    bad = spark.read.parquet(f"{scratch}/bad").collect()
    assert [(r.file.split("/")[-1], r.line_no) for r in bad] == [("b.csv.gz", 3)] and bad[0].reason
    assert ranking.rank_csv_files(spark, files, markets, "zz").count() == 0


def test_ingest_reads_a_folder_of_files(spark, scratch, data):
    assert titles(ingest.ingest_chart_files(spark, data, files_dir=write_files(f"{scratch}/files") + "/a.csv")) == [
        ("cl", "New"), ("cl", "Other day"), ("de", "Kept"), ("de", "Third")]


def test_repair_takes_the_one_known_song_that_fits(spark, scratch):
    chart = [chart_row("cl", day(1, 1), "C", "A, B", url="one"),
             chart_row("cl", day(1, 1), "y,z", "x", url="two"), chart_row("cl", day(1, 1), "z", "x,y", url="two")]
    values = ["3,A, B,C,9,one,2021-02-01,de\r", "3,A, B,C,9,one,2021-02-01,global", "3,x,y,z,9,two,2021-02-01,de",
              "3,A, B,C,9,other,2021-02-01,de", "0,A, B,C,9,one,2021-02-01,de", "3,A,C,9,one,2021-02-01,de"]
    data = write_tables(spark, f"{scratch}/in", chart_rows=chart,
                        chart_lines=[("f", i, v, LOADED) for i, v in enumerate(values, 1)])
    rows = ingest.repair_chart_lines(spark, data, quarantine_dir=f"{scratch}/bad").collect()
    assert [(r.line_no, r.position, r.track_name, r.artist, r.streams, r.region) for r in rows] == [
        (1, 3.0, "A, B", "C", 9, "de")]
    bad = {r.line_no: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert sorted(bad) == [3, 4, 5] and bad[3].startswith("several") and bad[4].startswith("no known")
