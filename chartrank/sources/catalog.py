"""Ranked catalog files: ``artist<TAB>song<TAB>ranking`` lines, one folder per market.

Loading trims each line of leading and trailing characters up to U+0020,
skips blank lines, splits on tabs (fields after the third are ignored) and
parses the ranking strictly. A line with fewer than three fields or a bad
ranking is malformed: by default it fails the job; with ``on_bad="drop"`` it
is set aside with its file, line number and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.functions.scalars import parse_decimal, trim_control

# The market is the folder under ``catalog/`` that holds the file.
MARKET_IN_PATH = r"catalog/([^/]+)/"


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """(ref_country, file, line_no, artist, song, ranking, reason) for every non-blank line."""
    trimmed = lines.withColumn("line", trim_control("value")).filter(F.col("line") != "")
    parts = F.split(F.col("line"), "\t", -1)
    rank_text = F.get(parts, 2)
    parsed = trimmed.select(
        F.regexp_extract("file", MARKET_IN_PATH, 1).alias("ref_country"),
        "file", "line_no",
        F.get(parts, 0).alias("artist"),
        F.get(parts, 1).alias("song"),
        parse_decimal(rank_text).alias("ranking"),
        F.when(F.size(parts) < 3, F.lit("fewer than three fields"))
         .when(parse_decimal(rank_text).isNull(), F.lit("ranking is not a number")).alias("reason"))
    return parsed


def load_catalog(lines: DataFrame, on_bad: str = "fail") -> tuple[DataFrame, DataFrame]:
    """(good rows, malformed rows) of catalog lines; see the module docstring for ``on_bad``."""
    parsed = parse_catalog_lines(lines)
    if on_bad == "fail":
        parsed = parsed.withColumn("reason", F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("malformed catalog line "), F.col("file"), F.lit(":"),
                                   F.col("line_no").cast("string"), F.lit(": "), F.col("reason"))).cast("string")))
    elif on_bad != "drop":
        raise ValueError("on_bad must be 'fail' or 'drop'")
    good = parsed.filter(F.col("reason").isNull()).select("ref_country", "file", "line_no", "artist", "song", "ranking")
    bad = parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "reason")
    return good, bad
