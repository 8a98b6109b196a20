"""Search jobs: the song index, plain and ranked keyword search, batch answering.

Documents are the distinct (artist, title) pairs of the cleaned chart, with
fields ``artist`` and ``song``. Text statistics do not depend on the market,
so one index serves every market; only the ranking joined at query time does.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartrank.functions.scalars import fold_case, tokens
from chartrank.operators import search as S
from chartrank.operators.chart import song_documents
from chartrank.operators.common import materialize, score_order, top_k_per_group
from chartrank.operators.geo import market_points
from chartrank.operators.phrases import build_positional_index, phrase_key, phrase_relevance
from chartrank.operators.prefixes import word_beginnings
from chartrank.operators.standings import Standings, best_in_markets
from chartrank.plans.ranking import (CATALOG_SCHEMA, DEFAULT_COUNTRY, _inputs, all_country_catalogs, country_catalog,
                                     market_standings)
from chartrank.session import fresh_dir, job_dir
from chartrank.sources.catalog import load_catalog
from chartrank.sources.tables import market_chart, read_table
from chartrank.sources.text import read_partition, store_sorted, write_partitioned

# The phrase searched when a job is run without one: the most asked phrase of the search log.
DEFAULT_QUERY = "hara"
# The phrase searched over long documents when none is given.
DEFAULT_DOCUMENT_QUERY = "license"

SONG_ID = ("artist", "song")
SONG_FIELDS = ("artist", "song")
PLAIN_K = 10
RANKED_K = 20

HIT_COLUMNS = ["rank", "artist", "song", "score"]


def song_index(chart: DataFrame, path: str | None = None) -> S.SearchIndex:
    """The inverted index over the songs of a cleaned chart.

    Scoring, candidate lookup and statistics all read the postings; they are
    computed once, either stored as a reusable index under ``path`` or written
    to the checkpoint folder for this job, so no reader tokenizes the chart again.
    """
    index = S.build_index(song_documents(chart), SONG_ID, SONG_FIELDS)
    return stored(index, path) if path else checkpointed(index)


def song_index_for(chart: DataFrame, query: str) -> S.SearchIndex:
    """The part of the song index that one query needs, from one pass over the chart."""
    return S.index_words(song_documents(chart), SONG_ID, SONG_FIELDS, S.query_words(chart.sparkSession, query))


def checkpointed(index: S.SearchIndex) -> S.SearchIndex:
    """The index with its postings written to the checkpoint folder and its field statistics derived from them."""
    postings = materialize(index.postings)
    return replace(index, postings=postings, fields=S.field_statistics(postings, index.id_cols, index.corpus_cols))


def song_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each song's artist and title, with their counts."""
    docs = song_documents(market_chart(spark, data_dir))
    return S.tokenize_fields(docs, SONG_ID, SONG_FIELDS).select("artist", "song", "field", "term", "tf")


def _ready_build(spark: SparkSession, path: str) -> str | None:
    """The folder name of the last complete build of the index at ``path``; None before the first."""
    try:
        builds = spark.read.schema("build string, number long").parquet(f"{path}/ready")
    except AnalysisException:
        return None
    return builds.agg(F.max_by("build", "number")).first()[0]


def write_index(index: S.SearchIndex, path: str, with_docs: bool = True) -> None:
    """Stores the postings, term and field tables (and the documents) as the index at ``path``.

    Builds alternate between two folders, and one counts only when all its
    tables are written: a build that stops halfway leaves the previous index in
    use. Postings are clustered by term, common terms over several files, and
    sorted within files, so a term lookup skips row groups by their min/max statistics.
    """
    spark = index.postings.sparkSession
    build = "b" if _ready_build(spark, path) == "a" else "a"
    root = f"{path}/{build}"
    (index.postings.hint("rebalance", F.col("term")).sortWithinPartitions("field", "term")
     .write.mode("overwrite").parquet(f"{root}/postings"))
    stored = spark.read.parquet(f"{root}/postings")
    if with_docs:
        index.docs.write.mode("overwrite").parquet(f"{root}/docs")
    # Term and field tables are derived from the written postings, not recomputed from the documents.
    stored.select(*index.corpus_cols, "field", "term", "df").distinct() \
        .write.mode("overwrite").parquet(f"{root}/terms")
    S.field_statistics(stored, index.id_cols, index.corpus_cols).write.mode("overwrite").parquet(f"{root}/fields")
    spark.createDataFrame([(build, time.time_ns())], "build string, number long").coalesce(1) \
        .write.mode("append").parquet(f"{path}/ready")


def read_index(spark: SparkSession, path: str, id_cols=SONG_ID, fields=SONG_FIELDS, corpus_cols=(),
               docs: DataFrame | None = None) -> S.SearchIndex:
    """An index stored by ``write_index``; ``docs`` stands in for a documents table that was not stored."""
    build = _ready_build(spark, path)
    if build is None:
        raise FileNotFoundError(f"no complete search index at {path}")
    root = f"{path}/{build}"
    return S.SearchIndex(postings=spark.read.parquet(f"{root}/postings"), fields=spark.read.parquet(f"{root}/fields"),
                         docs=docs if docs is not None else spark.read.parquet(f"{root}/docs"),
                         id_cols=tuple(id_cols), field_names=tuple(fields), corpus_cols=tuple(corpus_cols))


def stored(index: S.SearchIndex, path: str, with_docs: bool = True) -> S.SearchIndex:
    """Writes an index and returns it read back from storage."""
    write_index(index, path, with_docs)
    return read_index(index.postings.sparkSession, path, index.id_cols, index.field_names, index.corpus_cols,
                      docs=None if with_docs else index.docs)


def build_search_index(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """Builds and stores the song index, replacing any previous one; returns its postings with tf, dl and df."""
    path = index_dir or job_dir(spark, "index", "songs")
    index = song_index(market_chart(spark, data_dir), path)
    return index.postings.select("artist", "song", "field", "term", "tf", "dl", "df")


def match_scores(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """BM25 relevance of every song matching a query, the better of artist and title."""
    index = song_index_for(market_chart(spark, data_dir), query)
    return S.match_scores(index, S.single_query(spark, query)).select("artist", "song", "score")


def plain_hits(index: S.SearchIndex, queries: DataFrame, k: int = PLAIN_K,
               boosts: Mapping[str, float] | None = None) -> DataFrame:
    """(q_key, rank, artist, song, score): the ``k`` most relevant songs per query key."""
    return S.top_hits(S.match_scores(index, queries, boosts=boosts), ["q_key"], k)


def ranked_hits(index: S.SearchIndex, requests: DataFrame, catalogs: DataFrame, k: int = RANKED_K,
                relevance: DataFrame | None = None) -> DataFrame:
    """(q_key, ref_country, rank, artist, song, score): relevance times the market's ranking, best ``k``.

    ``requests`` holds (q_key, ref_country); songs without a ranking never appear,
    and the cut to ``k`` is taken after the multiplication. ``relevance`` may be
    passed when already computed for these query keys.
    """
    rel = relevance if relevance is not None else S.match_scores(index, requests)
    req = requests.select("q_key", "ref_country").filter(F.col("q_key").isNotNull()).distinct()
    scored = (rel.join(req, "q_key")
              .join(catalogs.select("ref_country", "artist", "song", "ranking"), ["ref_country", "artist", "song"])
              .filter(F.col("ranking").isNotNull())
              .select("q_key", "ref_country", "artist", "song", (F.col("score") * F.col("ranking")).alias("score")))
    return S.top_hits(scored, ["q_key", "ref_country"], k)


def search_songs(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, k: int = PLAIN_K,
                 index_dir: str | None = None, boosts: Mapping[str, float] | None = None) -> DataFrame:
    """The ``k`` most relevant songs for a query by text relevance alone.

    With ``index_dir``, an index stored by ``build_search_index`` answers and the chart is not read.
    """
    index = read_index(spark, index_dir) if index_dir else song_index_for(market_chart(spark, data_dir), query)
    return plain_hits(index, S.single_query(spark, query), k, boosts).select(*HIT_COLUMNS)


def search_songs_ranked(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY,
                        country: str = DEFAULT_COUNTRY, k: int = RANKED_K, index_dir: str | None = None,
                        catalog_dir: str | None = None, boosts: Mapping[str, float] | None = None) -> DataFrame:
    """The ``k`` best songs for a query in a market: relevance times the market's total ranking.

    A stored index (``index_dir``) and stored catalogs (``catalog_dir``) stand in
    for the chart; with both, it is not read.
    """
    chart, markets = _inputs(spark, data_dir)
    req = S.single_query(spark, query).withColumn("ref_country", F.lit(country))
    index = read_index(spark, index_dir) if index_dir else song_index_for(chart, query)
    catalog = (read_partition(spark, catalog_dir, "ref_country", country, CATALOG_SCHEMA) if catalog_dir
               else country_catalog(chart, markets, country))
    return ranked_hits(index, req, catalog, k, S.match_scores(index, req, boosts=boosts)).select(*HIT_COLUMNS)


def search_across_countries(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY,
                            k: int = RANKED_K) -> DataFrame:
    """One query answered for every charted market with coordinates, to compare hits across markets.

    Only the best songs of each market leave the tasks that score them.
    """
    chart, markets = _inputs(spark, data_dir)
    found = S.match_scores(song_index_for(chart, query), S.single_query(spark, query))
    standings = market_standings(chart, markets)
    docs = S.numbered(found.select(*SONG_ID), SONG_ID)
    songs = (found.join(docs, [*SONG_ID]).withColumnRenamed("score", "relevance").join(standings.songs, [*SONG_ID]))
    best = top_k_per_group(best_in_markets(songs, standings.shares, k, "q_key"), ["ref_country"], score_order("score", ["doc"]), k)
    return best.join(docs, "doc").select("ref_country", *HIT_COLUMNS)


def answer_searches(index: S.SearchIndex, searches: DataFrame, catalogs: DataFrame,
                    plain_k: int = PLAIN_K, ranked_k: int = RANKED_K,
                    boosts: Mapping[str, float] | None = None) -> DataFrame:
    """(query_id, rank, artist, song, score) for a log of searches (query_id, ref_country, query).

    Repeated query ids are one search; blank or null queries give no rows. A
    search without a market is answered by relevance alone, one with a market
    by relevance times that market's ranking from ``catalogs`` (ref_country,
    artist, song, ranking); a market without a catalog gives no rows. Identical
    searches are answered once and fanned back out to their ids.
    """
    s = materialize(keyed_searches(searches, S.query_key("query")))
    return fan_out(s, *batch_hits(index, s, catalogs, plain_k, ranked_k, boosts))


def batch_hits(index: S.SearchIndex, s: DataFrame, catalogs: DataFrame, plain_k: int = PLAIN_K,
               ranked_k: int = RANKED_K, boosts: Mapping[str, float] | None = None) -> tuple[DataFrame, DataFrame]:
    """The best hits of keyed searches: those of each key without a market, and those of each key and market."""
    plain = S.best_hits(index, s.filter(F.col("ref_country").isNull()), plain_k, boosts=boosts)
    ranked = S.best_hits(index, s.filter(F.col("ref_country").isNotNull()), ranked_k, catalogs, ["ref_country"], boosts)
    return plain, ranked


def keyed_searches(searches: DataFrame, key: Column) -> DataFrame:
    """(query_id, ref_country, q_key) of the searches that have a key, each id once."""
    return (searches.dropDuplicates(["query_id"]).select("query_id", "ref_country", key.alias("q_key"))
            .filter(F.col("q_key").isNotNull()))


def fan_out(s: DataFrame, plain: DataFrame, ranked: DataFrame) -> DataFrame:
    """(query_id, rank, artist, song, score): the hits of each key, or key and market, for every search that has it."""
    hits = (plain.withColumn("ref_country", F.lit(None).cast("string")).select("q_key", "ref_country", *HIT_COLUMNS)
            .unionByName(ranked.select("q_key", "ref_country", *HIT_COLUMNS)))
    joined = s.join(hits, (s.q_key == hits.q_key) & s.ref_country.eqNullSafe(hits.ref_country))
    return joined.select(s.query_id, hits.rank, hits.artist, hits.song, hits.score)


def asked_catalogs(chart: DataFrame, markets: DataFrame, searches: DataFrame,
                   index: S.SearchIndex | None = None) -> DataFrame:
    """Catalog rows of the markets that some search asks for, built in one job.

    With ``index``, rows are built only for songs that some asked query can
    match; the denominators still cover every song.
    """
    asked = searches.filter(F.col("ref_country").isNotNull())
    songs = None
    if index is not None:
        songs = S.candidates(index, asked.select(S.query_key("query").alias("q_key")))
    return materialize(all_country_catalogs(chart, markets, asked.select(F.col("ref_country").alias("region")),
                                            songs=songs))


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged search answered in one job, plain or boosted by the asker's market."""
    chart, markets = _inputs(spark, data_dir)
    log = read_table(spark, data_dir, "search_log")
    index = song_index(chart)
    return answer_searches(index, log, asked_catalogs(chart, markets, log, index))


def search_phrases(spark: SparkSession, data_dir: str, gap: int = 2, index_dir: str | None = None) -> DataFrame:
    """Every logged search answered as a phrase: its words stand in order in the artist or in the title.

    At most ``gap`` other words may stand between the first and the last of
    them. Hits, scores and cuts are those of ``search_batch`` among these songs.
    With ``index_dir``, the index with word positions is stored there.
    """
    chart, markets = _inputs(spark, data_dir)
    log = read_table(spark, data_dir, "search_log")
    index = build_positional_index(song_documents(chart), SONG_ID, SONG_FIELDS)
    index = stored(index, index_dir) if index_dir else checkpointed(index)
    s = materialize(keyed_searches(log, phrase_key("query")))
    catalogs = asked_catalogs(chart, markets, log, index)
    # A single word is a phrase wherever it stands, so its hits are those of the plain search.
    is_phrase = F.contains("q_key", F.lit(" "))
    plain, ranked = batch_hits(index, s.filter(~is_phrase), catalogs)
    phrases = s.filter(is_phrase)
    held = materialize(phrase_relevance(index, phrases, gap))
    asked_alone = phrases.filter(F.col("ref_country").isNull()).select("q_key").distinct()
    plain = plain.unionByName(S.top_hits(held.join(asked_alone, "q_key", "left_semi"), ["q_key"], PLAIN_K))
    ranked = ranked.unionByName(
        ranked_hits(index, phrases.filter(F.col("ref_country").isNotNull()), catalogs, relevance=held))
    return fan_out(s, plain, ranked)


def suggest_songs_as_typed(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY, k: int = PLAIN_K,
                           suggestions_dir: str | None = None) -> DataFrame:
    """For every beginning of a word, a market's ``k`` best songs with such a word; stored for look-ups by prefix."""
    catalog = country_catalog(*_inputs(spark, data_dir), country).filter(F.col("ranking").isNotNull())
    words = F.array_distinct(F.concat(tokens("artist"), tokens("song")))
    best = top_k_per_group(word_beginnings(catalog.select("artist", "song", "ranking", words.alias("words"))),
                           ["prefix"], score_order(), k)
    path = suggestions_dir or fresh_dir(spark, "suggestions")
    store_sorted(best.select("prefix", "rank", "artist", "song", "ranking"), path, "prefix", "rank")
    return spark.read.parquet(path)


def songs_for_prefix(spark: SparkSession, suggestions_dir: str, typed: str) -> DataFrame:
    """The stored suggestions for what was typed, in any case; reads only the row groups that can hold them."""
    key = spark.range(1).select(fold_case(F.lit(typed))).first()[0]
    return spark.read.parquet(suggestions_dir).filter(F.col("prefix") == key).orderBy("rank")


def store_search_tables(chart: DataFrame, markets: DataFrame, index_dir: str, catalog_dir: str) -> None:
    """Stores the song index, and the catalogs of every market with coordinates, since a search may ask for any."""
    song_index(chart, index_dir)
    catalogs = all_country_catalogs(chart, markets, market_points(markets))
    write_partitioned(catalogs.select("artist", "song", "ranking", "ref_country"), catalog_dir, "ref_country")


def answer_from_store(searches: DataFrame, index_dir: str, catalog_dir: str, artist_weight: float = 1.0,
                      title_weight: float = 1.0) -> DataFrame:
    """Answers searches from a stored index and stored catalogs, without reading the chart.

    A song is as relevant as the better of its artist and title matches, each times its weight.
    """
    spark = searches.sparkSession
    catalogs = spark.read.schema(CATALOG_SCHEMA).parquet(catalog_dir)
    return answer_searches(read_index(spark, index_dir), searches, catalogs,
                           boosts={"artist": artist_weight, "song": title_weight})


def store_standings(chart: DataFrame, markets: DataFrame, index_dir: str, standings_dir: str) -> None:
    """Stores the song index and the standings of all songs, for searches that may ask for any market."""
    song_index(chart, index_dir)
    standings = market_standings(chart, markets, market_points(markets))
    standings.songs.write.mode("overwrite").parquet(f"{standings_dir}/songs")
    standings.shares.write.mode("overwrite").parquet(f"{standings_dir}/shares")


def answer_from_standings(searches: DataFrame, index_dir: str, standings_dir: str) -> DataFrame:
    """The answers of ``answer_searches`` from a stored index and stored standings, without reading the chart."""
    spark = searches.sparkSession
    s, index = materialize(keyed_searches(searches, S.query_key("query"))), read_index(spark, index_dir)
    standings = Standings(*[spark.read.parquet(f"{standings_dir}/{table}") for table in ("songs", "shares")])
    return fan_out(s, S.best_hits(index, s.filter(F.col("ref_country").isNull()), PLAIN_K),
                   S.best_market_hits(index, s.filter(F.col("ref_country").isNotNull()), RANKED_K, standings))


def search_stored_index(spark: SparkSession, data_dir: str, artist_weight: float = 2.0,
                        title_weight: float = 1.0) -> DataFrame:
    """Stores index and catalogs once, then answers every logged search from them, artist matches counting double."""
    root = fresh_dir(spark, "search_store")
    store_search_tables(*_inputs(spark, data_dir), f"{root}/index", f"{root}/catalogs")
    return answer_from_store(read_table(spark, data_dir, "search_log"), f"{root}/index", f"{root}/catalogs",
                             artist_weight, title_weight)


def unanswered_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched words that no artist or title holds, how many searches hold each, and the likeliest intended word."""
    songs = S.tokenize_fields(song_documents(market_chart(spark, data_dir)), SONG_ID, SONG_FIELDS)
    known = materialize(songs.select(*SONG_ID, "term").distinct().groupBy("term")
                        .agg(F.count(F.lit(1)).alias("n_docs")))
    asked = (read_table(spark, data_dir, "search_log")
             .select("query_id", F.explode(tokens("query")).alias("term")).distinct()
             .groupBy("term").agg(F.count(F.lit(1)).alias("n_searches")))
    unknown = materialize(asked.join(known, "term", "left_anti"))
    return unknown.join(S.closest_words(unknown, known), "term", "left").select("term", "n_searches", "suggestion")


def explain_hits(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY,
                 country: str | None = None) -> DataFrame:
    """Per hit, field and query term: the parts of its BM25 score (tf, dl, df, avgdl, idf, term score)."""
    chart, markets = _inputs(spark, data_dir)
    index = song_index_for(chart, query)
    q = S.single_query(spark, query)
    if country is None:
        hits = plain_hits(index, q, PLAIN_K)
    else:
        hits = ranked_hits(index, q.withColumn("ref_country", F.lit(country)),
                           country_catalog(chart, markets, country), RANKED_K)
    parts = S.score_parts(index, S.query_terms(q))
    return (hits.select("q_key", "rank", "artist", "song").join(parts, ["q_key", "artist", "song"])
            .select("rank", "artist", "song", "field", "term", "n_in_query", "tf", "dl", "df", "avgdl", "idf",
                    "term_score"))


def search_documents(spark: SparkSession, data_dir: str, query: str = DEFAULT_DOCUMENT_QUERY,
                     k: int = RANKED_K) -> DataFrame:
    """Keyword search over long documents (fields text and source), boosted by each document's share of characters."""
    docs = read_table(spark, data_dir, "documents")
    index = S.index_words(docs, ("doc_id",), ("text", "source"), S.query_words(spark, query))
    total = docs.agg(F.sum("n_chars").alias("chars_total"))
    ranking = (docs.filter(F.col("n_chars").isNotNull()).crossJoin(F.broadcast(total))
               .select("doc_id", (F.col("n_chars") / F.col("chars_total")).alias("ranking")))
    rel = S.match_scores(index, S.single_query(spark, query))
    scored = rel.join(ranking, "doc_id").select("q_key", "doc_id", (F.col("score") * F.col("ranking")).alias("score"))
    return S.top_hits(scored, ["q_key"], k, ties=("doc_id",)).select("rank", "doc_id", "score")


def search_loaded_catalog(spark: SparkSession, data_dir: str, k: int = RANKED_K) -> DataFrame:
    """Logged searches answered over the catalogs loaded from catalog files, one index per market."""
    good, _ = load_catalog(read_table(spark, data_dir, "catalog_lines"), on_bad="drop")
    docs = good.groupBy("ref_country", "artist", "song").agg(F.max("ranking").alias("ranking"))
    index = checkpointed(S.build_index(docs, SONG_ID, SONG_FIELDS, corpus_cols=("ref_country",)))
    log = read_table(spark, data_dir, "search_log").dropDuplicates(["query_id"])
    s = (log.select("query_id", "ref_country", S.query_key("query").alias("q_key"))
         .filter(F.col("q_key").isNotNull())
         .join(docs.select("ref_country").distinct(), "ref_country", "left_semi"))
    rel = S.match_scores(index, s)
    scored = (rel.join(docs, ["ref_country", "artist", "song"])
              .select("q_key", "ref_country", "artist", "song", (F.col("score") * F.col("ranking")).alias("score")))
    hits = S.top_hits(scored, ["q_key", "ref_country"], k)
    return (s.join(hits, ["q_key", "ref_country"])
            .select("query_id", "rank", "artist", "song", "score"))


SEARCH_HIT_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("artist", T.StringType()),
    T.StructField("song", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
