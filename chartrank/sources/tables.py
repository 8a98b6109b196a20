"""Declared schemas and readers for the Parquet tables the jobs read.

Every reader selects only the declared columns, so Catalyst prunes the scan
to them and pushes later filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.functions.scalars import GLOBAL_REGION

CHART_SCHEMA = T.StructType([
    T.StructField("position", T.DoubleType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("streams", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CHART_COLUMNS = [f.name for f in CHART_SCHEMA.fields]

SCHEMAS: dict[str, T.StructType] = {
    "chart_rows": CHART_SCHEMA,
    "chart_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "markets": T.StructType([
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]),
    "countries": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "distance_pairs": T.StructType([
        T.StructField("country1", T.StringType()),
        T.StructField("country2", T.StringType()),
        T.StructField("distance", T.StringType()),
    ]),
    "distance_pages": T.StructType([
        T.StructField("country1", T.StringType()),
        T.StructField("country2", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]),
    "catalog_lines": T.StructType([
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]),
    "search_log": T.StructType([
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("ref_country", T.StringType()),
        T.StructField("query", T.StringType()),
    ]),
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet``, restricted to the declared columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chart_rows")


def drop_global(chart: DataFrame, region: str = "region") -> DataFrame:
    """Drops the worldwide chart, whose streams would count twice.

    The match is exact and case-sensitive: ``Global`` or ``global\\r`` stay.
    """
    return chart.filter(~F.col(region).eqNullSafe(GLOBAL_REGION))


def market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned chart: every loaded row except the worldwide chart, repeats kept."""
    return drop_global(chart_rows(spark, data_dir))
