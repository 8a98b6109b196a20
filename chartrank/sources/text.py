"""Text sources and sinks at the edges: raw lines, headerless TSV, JSON Lines.

TSV is written through ``concat_ws`` and the text writer, not the CSV writer:
the CSV writer quotes or NUL-wraps some values and writes an empty string as
``""``. Values holding a tab or a line break cannot be stored, so writing one
fails the job instead of corrupting a line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.functions.scalars import fail_on_unwritable, parse_decimal
from chartrank.sources.tables import CHART_SCHEMA

# The first line of a delivered chart file.
CHART_HEADER = "Position,Track Name,Artist,Streams,URL,Date,Region"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the files under ``path`` (``value``); ``.gz`` files are decompressed."""
    return spark.read.text(path)


def write_lines(df: DataFrame, path: str, column: str = "value", compression: str | None = None) -> None:
    """Writes one column as text lines, replacing the target folder."""
    w = df.select(F.col(column).alias("value")).write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def tsv_line(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``value``: the columns as text joined by tabs, NULL as empty; fails on a tab or line break."""
    cols = list(columns or df.columns)
    fields = [F.coalesce(fail_on_unwritable(F.col(c).cast("string"), c), F.lit("")) for c in cols]
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None, compression: str | None = None) -> None:
    """Stores rows as headerless, unquoted TSV, replacing the target folder."""
    write_lines(tsv_line(df, columns), path, compression=compression)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headerless TSV by position with a declared schema; empty or unparsable fields become NULL."""
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        raw = F.when(raw != "", raw)
        if isinstance(f.dataType, T.StringType):
            cols.append(raw.alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(parse_decimal(raw).cast(f.dataType).alias(f.name))
        else:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
    return spark.read.text(path).select(*cols)


def write_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "parquet",
                      keep_others: bool = True) -> None:
    """Writes ``df`` partitioned by ``partition_col``, replacing the partitions present in ``df``, or all of them."""
    replaced = "dynamic" if keep_others else "static"
    (df.hint("rebalance", F.col(partition_col)).write.mode("overwrite").option("partitionOverwriteMode", replaced)
     .partitionBy(partition_col).format(fmt).save(path))


def partition_folder(column: str, value: str) -> str:
    """The folder in which Spark looks for a partition: some characters are written as % and their code."""
    coded = "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)
    return f"{column}={coded}"


def store_sorted(df: DataFrame, path: str, key: str, *then: str) -> None:
    """Writes ``df`` as Parquet in the order of ``key``, so that a look-up skips all row groups but the key's own."""
    df.repartitionByRange(key, *then).sortWithinPartitions(key, *then).write.mode("overwrite").parquet(path)


def read_partition(spark: SparkSession, path: str, partition_col: str, value: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """Reads one partition back; the filter on the partition column prunes the others."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).filter(F.col(partition_col) == value)


def read_chart_csv(spark: SparkSession, path: str, header: bool = True, quoted: bool = True) -> DataFrame:
    """Reads raw chart CSV files with the seven-column chart schema.

    Quoted fields may hold commas and doubled quotes. ``quoted=False`` splits on
    every comma instead, keeping quote characters in the values, and a short
    line leaves its last columns NULL.
    """
    schema = T.StructType([f for f in CHART_SCHEMA.fields if f.name != "loaded_at"])
    reader = (spark.read.schema(schema).option("header", header).option("mode", "PERMISSIVE")
              .option("dateFormat", "yyyy-MM-dd"))
    reader = reader.option("quote", '"').option("escape", '"') if quoted else reader.option("quote", "")
    return reader.csv(path)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, value, received_at) for every line of the text files under ``path``; ``.gz`` files are decompressed.

    Line numbers count from 1 within each file without moving a file into one
    task: each split of a file counts its own lines, a running sum over the
    splits of the file (one row per split) gives each split its first line
    number, and rows keep their order within a split.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    rows = raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.col("_metadata.file_modification_time").alias("received_at"), "value", F.monotonically_increasing_id().alias("pos"))
    splits = rows.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return (rows.join(splits, ["file", "block"])
            .select("file", (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
                    "value", "received_at"))


def read_catalog_files(spark: SparkSession, path: str) -> DataFrame:
    """Catalog TSV files under ``path`` (plain or ``.gz``) as (file, line_no, value) lines for the loader."""
    return read_numbered_lines(spark, path).drop("received_at")


def read_chart_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered chart CSV files under ``path`` (plain or ``.gz``) as the lines the parser takes, headers left out.

    A file counts as received when it was last modified.
    """
    return read_numbered_lines(spark, path).filter(F.regexp_replace("value", "\r\\z", "") != CHART_HEADER)
