"""A song index that follows the chart without being built anew.

The index is a row of versions, each an immutable set of small tables about what
changed: the postings of added songs, the songs that were removed, and what to
add to or take from the counts that relevance needs. A version counts once it is
listed in the ``versions`` table, which is written last; what a stopped run left
behind is written over by the next one. When there are many versions, one that
holds everything still in force takes their place.

An update compares the songs of the touched days with those that the index has
noted for these days. It therefore finds all changes since the index was last
right, whatever happened in between, and reads no other days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.operators import search as S
from chartrank.operators.common import materialize

SONG = ("artist", "song")

TABLES = {
    "days": "date date, artist string, song string",
    "songs": "artist string, song string, n_days long",
    "postings": "artist string, song string, field string, term string, tf long, dl long",
    "removed": "artist string, song string",
    "terms": "field string, term string, n_docs long",
    "lengths": "field string, n_docs long, n_tokens long",
}


class LiveIndex:
    """The index stored under ``path``; versions are merged once there are more than ``most_versions``."""

    def __init__(self, spark: SparkSession, path: str, most_versions: int = 8):
        self._spark, self._path, self._most = spark, path, most_versions

    def _versions(self) -> tuple[int, int]:
        """(first version in force, last version); (1, 0) for a new index."""
        try:
            listed = self._spark.read.schema("version int, first int").parquet(f"{self._path}/versions")
        except AnalysisException:
            return 1, 0
        last = listed.agg(F.max_by(F.struct("first", "version"), "version")).first()[0]
        return (last.first, last.version) if last else (1, 0)

    def _read(self, table: str) -> DataFrame:
        """The rows of all versions in force, with their ``version``."""
        first, last = self._versions()
        rows = [self._spark.read.schema(TABLES[table]).parquet(f"{self._path}/{n}/{table}").withColumn("version", F.lit(n))
                for n in range(first, last + 1)]
        found = self._spark.createDataFrame([], f"{TABLES[table]}, version int") if not rows else rows[0]
        for more in rows[1:]:
            found = found.unionByName(more)
        return found

    def _store(self, table: str, rows: DataFrame) -> DataFrame:
        """Writes a table of the next version, which counts once it is committed, and returns it read back."""
        path = f"{self._path}/{self._versions()[1] + 1}/{table}"
        rows.write.mode("overwrite").parquet(path)
        return self._spark.read.schema(TABLES[table]).parquet(path)

    def _commit(self, tables: dict[str, DataFrame], merged: bool = False) -> None:
        first, last = self._versions()
        for name, rows in tables.items():
            rows.write.mode("overwrite").parquet(f"{self._path}/{last + 1}/{name}")
        self._spark.createDataFrame([(last + 1, last + 1 if merged else first)], "version int, first int") \
            .coalesce(1).write.mode("append").parquet(f"{self._path}/versions")

    def _noted_days(self) -> DataFrame:
        """(date, artist, song) as last noted for each day; every noted day also has one row without artist.

        These rows alone tell which version noted a day last. That list is as long
        as the calendar, so the songs of all days are read once and not shuffled.
        """
        days = self._read("days")
        latest = days.filter("artist IS NULL").groupBy("date").agg(F.max("version").alias("version"))
        return days.join(F.broadcast(latest), ["date", "version"], "left_semi")

    def update(self, songs: DataFrame, dates: Sequence) -> None:
        """Takes over the days ``dates``, whose charts hold ``songs`` (date, artist, song); other days stay as they are."""
        if not dates:
            return
        touched = self._spark.createDataFrame([(d,) for d in dates], "date date")
        now = songs.join(F.broadcast(touched), "date", "left_semi").select("date", *SONG).distinct()
        now = self._store("days", now.unionByName(touched.select("date", *[F.lit(None).cast("string").alias(c) for c in SONG])))
        before = self._noted_days().join(F.broadcast(touched), "date", "left_semi").select("date", *SONG)
        moved = (now.withColumn("n", F.lit(1)).unionByName(before.withColumn("n", F.lit(-1)))
                 .filter("artist IS NOT NULL").groupBy(*SONG).agg(F.sum("n").alias("n_days")).filter("n_days <> 0"))
        known = self._read("songs").groupBy(*SONG).agg(F.sum("n_days").alias("had"))
        had = F.coalesce("had", F.lit(0))
        changed = materialize(moved.join(known, [*SONG], "left").select(
            *SONG, "n_days", F.when(had == 0, 1).when(had + F.col("n_days") == 0, -1).otherwise(0).alias("sign")))
        # A song's words are in its id, so removed songs are counted off without reading their postings.
        postings = materialize(S.tokenize_fields(changed.filter("sign <> 0"), SONG, SONG).join(changed.select(*SONG, "sign"), [*SONG]))
        fields = postings.select(*SONG, "field", "dl", "sign").distinct()
        self._commit({
            "songs": changed.select(*SONG, "n_days"),
            "postings": postings.filter("sign > 0").drop("sign"), "removed": changed.filter("sign < 0").select(*SONG),
            "terms": postings.groupBy("field", "term").agg(F.sum("sign").alias("n_docs")).filter("n_docs <> 0"),
            "lengths": fields.groupBy("field").agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("dl")).alias("n_tokens")),
        })
        first, last = self._versions()
        if last - first >= self._most:
            self._merge()

    def _live_postings(self) -> DataFrame:
        removed = self._read("removed").groupBy(*SONG).agg(F.max("version").alias("gone"))
        postings = self._read("postings").join(removed, [*SONG], "left")
        return postings.filter("gone IS NULL OR gone < version").drop("gone", "version")

    def _counts(self, table: str, *keys: str) -> DataFrame:
        sums = [c for c in self._spark.createDataFrame([], TABLES[table]).columns if c not in keys]
        return self._read(table).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).filter(F.col(sums[0]) > 0)

    def _merge(self) -> None:
        """Writes all that is in force as one version, on which later ones build."""
        self._commit({
            "days": self._noted_days().drop("version"), "songs": self._counts("songs", *SONG),
            "postings": self._live_postings(), "removed": self._spark.createDataFrame([], TABLES["removed"]),
            "terms": self._counts("terms", "field", "term"), "lengths": self._counts("lengths", "field"),
        }, merged=True)

    def read(self) -> S.SearchIndex:
        """The index as searches take it."""
        postings = self._live_postings().join(self._counts("terms", "field", "term").withColumnRenamed("n_docs", "df"), ["field", "term"])
        fields = self._counts("lengths", "field").select("field", "n_docs", (F.col("n_tokens") / F.col("n_docs")).alias("avgdl"))
        return S.SearchIndex(postings=postings, fields=fields, docs=self._counts("songs", *SONG).select(*SONG),
                             id_cols=SONG, field_names=SONG)
