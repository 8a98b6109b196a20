"""Ingest jobs: raw chart lines, delivered files, catalog files and the stored distance matrix.

Every job here reads its input with a declared schema, keeps bad input aside
instead of guessing, and writes its results so that a rerun after a stop
produces the same tables (outputs are replaced, never appended to blindly).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartrank.functions.scalars import GLOBAL_REGION, parse_decimal
from chartrank.operators import cleaning as C
from chartrank.operators.common import materialize
from chartrank.session import fresh_dir, job_dir
from chartrank.sources.catalog import load_catalog
from chartrank.sources.day_table import distinct_days, open_table, read_days, replace_days
from chartrank.sources.tables import CHART_COLUMNS, CHART_SCHEMA, chart_rows, read_table, table_path
from chartrank.sources.text import read_chart_files, write_lines, write_partitioned, write_tsv

log = logging.getLogger(__name__)

DEFAULT_ORIGIN = "cl"

# The markup around the straight-line distance on a fetched distance page.
DISTANCE_ANCHOR = '<span id="straightDist">'
DISTANCE_LEAD = "Kilometers: <b>"
DISTANCE_TAIL = " km.</b>"


# --- raw chart lines ---------------------------------------------------------------------


def clean_chart_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collapses bracketed spans holding a comma, drops worldwide lines and writes the cleaned text.

    The number of changed lines is counted while writing (no second pass),
    logged, and stored as a one-row JSON report beside the text.
    """
    lines = read_table(spark, data_dir, "chart_lines")
    obs = Observation("clean_chart_lines")
    cleaned = materialize(C.clean_lines(lines).observe(obs, F.count_if("changed").alias("n_changed")))
    path = out_dir or job_dir(spark, "clean", "chart_lines")
    write_lines(cleaned, path)
    n_changed = obs.get.get("n_changed")
    log.info("clean_chart_lines changed %s lines", n_changed)
    spark.createDataFrame([(n_changed,)], "n_changed long").write.mode("overwrite").json(f"{path}_report")
    return cleaned


def count_bracket_comma_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of raw lines the bracket-comma rule changes, worldwide lines included."""
    return C.count_bracket_comma_lines(read_table(spark, data_dir, "chart_lines"))


def strip_quoted_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with the commas inside double-quoted fields deleted."""
    return C.strip_commas_in_quotes(read_table(spark, data_dir, "chart_lines"))


def raw_lines_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines counted by their trailing region field."""
    return C.lines_by_region(read_table(spark, data_dir, "chart_lines"))


# --- delivered chart files ---------------------------------------------------------------


def delivered_rows(spark: SparkSession, lines: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """(rows of the latest file for each market and day, quarantined lines), both stored under ``work``."""
    C.parse_chart_lines(lines).write.parquet(f"{work}/parsed")
    valid, bad = C.split_parsed(spark.read.parquet(f"{work}/parsed"))
    C.latest_deliveries(valid).write.parquet(f"{work}/winners")
    return spark.read.schema(CHART_SCHEMA).parquet(f"{work}/winners"), bad


def merge_into_chart_table(spark: SparkSession, chart_dir: str, lines: DataFrame,
                           work: str) -> tuple[DataFrame, list[dt.date]]:
    """Merges delivered lines into the chart table at ``chart_dir`` (partitioned by date).

    Lines are parsed once and kept under ``work``. Only the days that a delivery
    touches are read and rewritten: the winning files' rows and the untouched
    markets of those days are stored under ``work`` first, then swapped in.
    Rerunning with the same lines rewrites the same days with the same rows.
    Returns the quarantined lines and the touched days.
    """
    winners, bad = delivered_rows(spark, lines, work)
    days = distinct_days(winners)
    if days:
        C.merge_deliveries(read_days(spark, chart_dir, days), winners).write.parquet(f"{work}/merged")
        replace_days(spark, chart_dir, f"{work}/merged")
    return bad, days


def ingest_chart_files(spark: SparkSession, data_dir: str, chart_dir: str | None = None,
                       quarantine_dir: str | None = None, files_dir: str | None = None) -> DataFrame:
    """Parses delivered chart files, quarantines bad lines and merges each delivered market-day.

    The deliveries are the CSV files under ``files_dir`` (plain or gzip), or the
    ``chart_lines`` table without it. The chart table lives at ``chart_dir``,
    partitioned by date; it is created from ``chart_rows`` when absent, and each
    run reads and rewrites only the days its deliveries touch. A run that was
    stopped at any point can be repeated: the next one first completes what it
    left half done. Without ``chart_dir`` a new table is made for the run. No later
    run can find that one half done, so it is written once, with the deliveries in it.
    """
    work = fresh_dir(spark, "ingest")
    lines = read_chart_files(spark, files_dir) if files_dir else read_table(spark, data_dir, "chart_lines")
    if chart_dir is None:
        chart_dir = f"{work}/chart"
        winners, bad = delivered_rows(spark, lines, work)
        write_partitioned(C.merge_deliveries(chart_rows(spark, data_dir), winners), chart_dir, "date")
    else:
        chart_dir = chart_dir.rstrip("/")
        open_table(spark, chart_dir, table_path(data_dir, "chart_rows"))
        bad, _ = merge_into_chart_table(spark, chart_dir, lines, work)
    bad.write.mode("overwrite").parquet(quarantine_dir or f"{work}/quarantine")
    return read_days(spark, chart_dir)


def repair_chart_lines(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Recovers delivered lines that unquoted commas in a title or artist made unreadable.

    The fields around title and artist are found by counting commas from both
    ends. Where title ends and artist begins is settled by the songs the chart
    already holds under the line's link: exactly one of them must spell the text
    in between. All other bad lines stay in quarantine, each with a reason.
    """
    lines = materialize(C.parse_chart_lines(read_table(spark, data_dir, "chart_lines"), carry=(*C.LINE_ID, "line")))
    split = materialize(C.split_around_song(lines.filter(F.col("reason").isNotNull())))
    asked = split.filter(F.col("middle").isNotNull())
    songs = (chart_rows(spark, data_dir).filter(F.col("artist").isNotNull() & F.col("track_name").isNotNull())
             .select("url", "track_name", "artist", F.concat_ws(",", "track_name", "artist").alias("middle"))
             .join(asked.select("url", "middle").distinct(), ["url", "middle"], "left_semi").distinct())
    readings = songs.groupBy("url", "middle").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("track_name").alias("track_name"), F.min("artist").alias("artist"))
    found = materialize(split.join(readings, ["url", "middle"], "left"))
    repaired = F.coalesce(F.col("n_readings") == 1, F.lit(False))
    reason = (F.when(F.col("middle").isNull(), F.col("reason"))
              .when(F.col("n_readings").isNull(), F.lit("no known song under this link spells title and artist"))
              .otherwise(F.lit("several known songs under this link spell title and artist")))
    (found.filter(~repaired).select(*C.LINE_ID, reason.alias("reason"))
     .write.mode("overwrite").parquet(quarantine_dir or fresh_dir(spark, "unrepaired")))
    return (found.filter(repaired & (F.col("region") != GLOBAL_REGION))
            .select("file", "line_no", "position", "track_name", "artist", "streams", "url", "date", "region",
                    F.col("received_at").alias("loaded_at")))


def latest_version_order() -> F.Column:
    """A sort key whose smallest value is the version to keep among rows of one chart place.

    Latest ``loaded_at`` first, then most streams (NULL last), then the smallest
    artist, title and link (NULL first), so the choice never depends on row order.
    The key holds all that tells the versions apart, so the version can be read from it.
    """
    def nulls_first(c: str) -> F.Column:
        return F.struct(F.col(c).isNotNull().alias("known"), F.col(c).alias("text")).alias(c)

    return F.struct(
        (-F.unix_micros("loaded_at")).alias("newest"),
        F.col("streams").isNull().alias("no_streams"),
        (-F.coalesce(F.col("streams"), F.lit(0))).alias("most_streams"),
        *[nulls_first(c) for c in ("artist", "track_name", "url")])


def latest_chart_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per (region, date, position): the latest loaded version; written as a table.

    The winner is picked by a grouped minimum, which combines map-side: a chart
    place loaded many times costs one candidate per input partition in the
    shuffle, however many copies it has. Each candidate is shuffled once, as its sort key.
    """
    chart = chart_rows(spark, data_dir).filter(F.col("position").isNotNull())
    best = chart.groupBy("region", "date", "position").agg(F.min(latest_version_order()).alias("row"))
    out = best.select(
        "region", "date", "position", F.col("row.track_name.text").alias("track_name"), F.col("row.artist.text").alias("artist"),
        F.when(~F.col("row.no_streams"), -F.col("row.most_streams")).alias("streams"), F.col("row.url.text").alias("url"),
        F.timestamp_micros(-F.col("row.newest")).alias("loaded_at"))
    path = out_dir or job_dir(spark, "chart", "latest")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def chart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and data faults per market and day of the loaded chart.

    Exact repeats are folded first (one group per distinct row with its count),
    so every later count works on distinct rows and needs no distinct aggregate
    over the raw chart.
    """
    chart = chart_rows(spark, data_dir)
    markets = read_table(spark, data_dir, "markets").select("region").distinct()
    distinct_rows = chart.groupBy(*CHART_COLUMNS).agg(F.count(F.lit(1)).alias("cnt"))
    pos = F.col("position")
    bad_pos = pos.isNull() | (pos != F.floor(pos)) | (pos < 1) | (pos > 200)
    late_from = (F.unix_date(F.date_add("date", 3)).cast("long") * F.lit(86_400_000_000))
    per_day = distinct_rows.groupBy("region", "date").agg(
        F.sum("cnt").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(F.col("artist").isNull() | F.col("track_name").isNull(), F.col("cnt")).otherwise(0))
         .alias("n_null_identity"),
        F.sum(F.when(F.col("streams").isNull(), F.col("cnt")).otherwise(0)).alias("n_null_streams"),
        F.sum(F.when(bad_pos, F.col("cnt")).otherwise(0)).alias("n_bad_position"),
        F.sum(F.when(pos.isNotNull(), F.col("cnt")).otherwise(0)).alias("n_with_position"),
        F.count_distinct(pos).alias("n_positions"),
        F.sum(F.when(F.unix_micros("loaded_at") >= late_from, F.col("cnt")).otherwise(0)).alias("n_late"))
    known = F.col("region") == "global"
    out = per_day.join(markets.withColumn("_known", F.lit(True)), "region", "left")
    return out.select(
        "region", "date", "n_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "n_null_identity", "n_null_streams", "n_bad_position",
        (F.col("n_with_position") - F.col("n_positions")).alias("n_dup_position"),
        "n_late",
        (known | F.coalesce(F.col("_known"), F.lit(False))).alias("known_region"))


# --- catalog files -------------------------------------------------------------------------


def load_catalog_files(spark: SparkSession, data_dir: str, on_bad: str = "fail",
                       quarantine_dir: str | None = None) -> DataFrame:
    """Catalog lines trimmed, split and parsed; malformed lines fail the job or go to quarantine."""
    good, bad = load_catalog(read_table(spark, data_dir, "catalog_lines"), on_bad=on_bad)
    if on_bad == "drop":
        bad.write.mode("overwrite").parquet(quarantine_dir or job_dir(spark, "catalog_load", "quarantine"))
    return good


def load_valid_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed catalog lines, parsed; malformed ones go to quarantine."""
    return load_catalog_files(spark, data_dir, on_bad="drop")


# --- stored distance matrix and fetched pages ---------------------------------------------


def load_distance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored matrix with distances parsed; failed or unparsable ones become NULL."""
    pairs = read_table(spark, data_dir, "distance_pairs")
    return pairs.select("country1", "country2", parse_decimal("distance").alias("distance"))


def slice_country_distances(spark: SparkSession, data_dir: str, origin: str = DEFAULT_ORIGIN,
                            out_dir: str | None = None) -> DataFrame:
    """One origin's slice of the stored matrix, farthest first; stored as TSV under a folder named by the origin."""
    pairs = load_distance_pairs(spark, data_dir)
    out = (materialize(pairs.filter(F.col("country1") == origin).select(F.col("country2").alias("country"), "distance"))
           .orderBy(F.col("distance").desc_nulls_last(), F.col("country").asc_nulls_first()))
    write_tsv(out, out_dir or job_dir(spark, "distances", origin))
    return out


def page_distance(html) -> F.Column:
    """The km figure of a distance page; NULL without the markup or with a malformed number."""
    h = F.col(html) if isinstance(html, str) else html
    at = F.instr(h, DISTANCE_ANCHOR)
    after = F.when(at > 0, F.substring(h, at + F.lit(len(DISTANCE_ANCHOR)), F.lit(2_147_483_647)))
    # Text after the last lead-in that follows the anchor.
    rest = F.when(F.instr(after, DISTANCE_LEAD) > 0, F.substring_index(after, DISTANCE_LEAD, -1))
    # Text before the last tail in that remainder.
    figure = F.when(F.instr(rest, DISTANCE_TAIL) > 0,
                    F.regexp_extract(rest, r"(?s)^(.*) km\.</b>", 1))
    return parse_decimal(figure)


def extract_page_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The straight-line km of every fetched distance page."""
    pages = read_table(spark, data_dir, "distance_pages")
    return pages.select("country1", "country2", "fetched_at", page_distance("html").alias("km"))


def distance_pairs_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One distance per ordered pair from its latest page with a figure; stored as TSV with ``ERROR`` for none."""
    figures = extract_page_distances(spark, data_dir)
    out = (figures.groupBy("country1", "country2")
           .agg(F.max(F.when(F.col("km").isNotNull(), F.struct("fetched_at", "km"))).alias("latest"),
                F.count_if(F.col("km").isNull()).cast("long").alias("failed_fetches"))
           .select("country1", "country2", F.col("latest.km").alias("distance"), "failed_fetches"))
    out = materialize(out)
    text = out.select("country1", "country2",
                      F.coalesce(F.col("distance").cast("string"), F.lit("ERROR")).alias("distance"))
    write_tsv(text, out_dir or job_dir(spark, "distances", "matrix_from_pages"))
    return out


def distance_matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin of the stored matrix: rows, failures, repeats, conflicts, missing charted destinations, bad self distance."""
    pairs = load_distance_pairs(spark, data_dir)
    chart = chart_rows(spark, data_dir)
    regions = chart.filter(~F.col("region").eqNullSafe("global")).select("region").distinct()
    per_dest = pairs.groupBy("country1", "country2").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("distance").isNull()).alias("n_failed"),
        F.count_distinct("distance").alias("n_values"),
        F.max(F.when((F.col("country1") == F.col("country2")) & (F.col("distance") != 0), True)).alias("bad_self"))
    covered = (per_dest.join(regions.withColumnRenamed("region", "country2"), "country2", "left_semi")
               .groupBy("country1").agg(F.count(F.lit(1)).alias("n_covered")))
    per_origin = per_dest.groupBy("country1").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_failed").alias("n_failed"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeated"),
        F.count_if(F.col("n_values") >= 2).cast("long").alias("n_conflicts"),
        F.max(F.coalesce(F.col("bad_self"), F.lit(False))).alias("bad_self"))
    n_regions = regions.agg(F.count(F.lit(1)).alias("n_regions"))
    origins = (regions.select(F.col("region").alias("country1"))
               .unionByName(pairs.select("country1")).distinct())
    out = (origins.join(per_origin, "country1", "left").join(covered, "country1", "left")
           .crossJoin(F.broadcast(n_regions)))
    return out.select(
        F.col("country1").alias("origin"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"),
        F.coalesce("n_repeated", F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce("n_conflicts", F.lit(0)).cast("long").alias("n_conflicts"),
        (F.col("n_regions") - F.coalesce("n_covered", F.lit(0))).cast("long").alias("n_missing"),
        F.coalesce("bad_self", F.lit(False)).alias("bad_self"))
