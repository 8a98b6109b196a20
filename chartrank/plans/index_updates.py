"""Keeping the stored song index in step with delivered chart files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartrank.operators.common import materialize
from chartrank.operators.live_index import LiveIndex
from chartrank.plans.ingest import merge_into_chart_table
from chartrank.session import fresh_dir
from chartrank.sources.day_table import distinct_days, open_table, read_days
from chartrank.sources.tables import drop_global, read_table, table_path


def charted_songs(chart: DataFrame) -> DataFrame:
    """(date, artist, song) of the chart rows that name a song, without the worldwide chart."""
    named = drop_global(chart).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
    return named.select("date", "artist", F.col("track_name").alias("song"))


def deliver(spark: SparkSession, chart_dir: str, index: LiveIndex, lines: DataFrame) -> None:
    """Merges delivered lines into the chart table, then takes the days they touch over into the index.

    Delivering the same lines again after a stop completes both.
    """
    work = fresh_dir(spark, "delivery")
    bad, days = merge_into_chart_table(spark, chart_dir, lines, work)
    bad.write.parquet(f"{work}/quarantine")
    index.update(charted_songs(read_days(spark, chart_dir, days)), days)


def refresh_search_index(spark: SparkSession, data_dir: str, index_dir: str | None = None, chart_dir: str | None = None,
                         batches: int = 3) -> DataFrame:
    """Stores the song index once, then keeps it current while chart files are delivered in ``batches``.

    Files arrive in the order in which they were received. Each batch costs work
    in proportion to the days it touches. Returns the postings after the last
    one, as ``build_search_index`` would for the final chart.
    """
    work = fresh_dir(spark, "live_index")
    chart_dir, index = chart_dir or f"{work}/chart", LiveIndex(spark, index_dir or f"{work}/index")
    open_table(spark, chart_dir, table_path(data_dir, "chart_rows"))
    first = read_days(spark, chart_dir)
    index.update(charted_songs(first), distinct_days(first))
    lines = read_table(spark, data_dir, "chart_lines")
    files = lines.select("file", "received_at").distinct()
    # One row for each delivered file; whole files go to a batch.
    numbered = materialize(files.withColumn("batch", F.ntile(batches).over(Window.orderBy("received_at", "file"))))
    for batch in range(1, batches + 1):
        deliver(spark, chart_dir, index, lines.join(numbered.filter(F.col("batch") == batch), ["file", "received_at"], "left_semi"))
    return index.read().postings.select("artist", "song", "field", "term", "tf", "dl", "df")
