"""Writes small hand-made tables for tests; all names, links and searches in them are made up."""

from __future__ import annotations

import datetime as dt

from chartrank.sources.tables import SCHEMAS

LOADED = dt.datetime(2021, 5, 1)


def day(month: int, number: int) -> dt.date:
    return dt.date(2021, month, number)


def chart_row(region, date, artist, title, position=1.0, streams=10, url="u"):
    return (position, title, artist, streams, url, date, region, LOADED)


# cl and de lie a quarter of the equator apart; xx has no coordinates.
MARKETS = [("cl", "CL", "Cl", "country", 0.0, 0.0), ("de", "DE", "De", "country", 0.0, 90.0),
           ("xx", "XX", "Xx", "country", None, None)]


def write_tables(spark, folder: str, **tables) -> str:
    """Writes each table under ``folder``; ``markets`` has a default."""
    for name, rows in {"markets": MARKETS, **tables}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
