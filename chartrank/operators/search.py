"""Keyword search with BM25 relevance, as Spark joins and aggregations.

The index is four tables:

* ``docs``: the documents with their id columns and static ``ranking``;
* ``postings``: one row per document, field and distinct term with ``tf``,
  the field's token count ``dl`` and the term's document frequency ``df``;
* ``terms``: (field, term, df);
* ``fields``: per field, ``n_docs`` (documents with a token there) and ``avgdl``.

An optional corpus column (for example one catalog per market) keeps
separate statistics per corpus. Scoring joins query terms to postings on the
term (a shuffle join on a high-cardinality key; adaptive execution splits hot
terms), attaches the per-field statistics by broadcast (one row per corpus
and field), sums term scores per field, and keeps the best field:

    idf        = ln(1 + (n_docs - df + 0.5) / (df + 0.5))
    term_score = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))
    score      = max over fields of sum over query tokens of term_score
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartrank.functions.scalars import tokens, trim_control
from chartrank.operators.common import materialize, score_order, top_k_per_group
from chartrank.operators.standings import Standings, best_in_markets

# BM25 term-frequency saturation and length normalisation.
K1 = 1.2
B = 0.75


@dataclass
class SearchIndex:
    """Tables of an inverted index; see the module docstring."""

    postings: DataFrame
    fields: DataFrame
    docs: DataFrame
    id_cols: tuple[str, ...]
    field_names: tuple[str, ...]
    corpus_cols: tuple[str, ...] = ()

    @property
    def terms(self) -> DataFrame:
        return self.postings.select(*self.corpus_cols, "field", "term", "df").distinct()


def tokenize_fields(docs: DataFrame, id_cols: Sequence[str], fields: Sequence[str],
                    corpus_cols: Sequence[str] = ()) -> DataFrame:
    """(corpus..., id..., field, term, tf, dl): one row per document, field and distinct token."""
    keys = [*corpus_cols, *id_cols]
    # Documents are spread by id before tokenizing: token counts per document then
    # need no second shuffle, and long documents are tokenized in parallel.
    per_field = field_lengths(docs.repartition(*keys), id_cols, fields, corpus_cols, keep_tokens=True)
    return (per_field.select(*keys, "field", "dl", F.explode("toks").alias("term"))
            .groupBy(*keys, "field", "term", "dl").agg(F.count(F.lit(1)).alias("tf"))
            .select(*keys, "field", "term", "tf", "dl"))


def field_lengths(docs: DataFrame, id_cols: Sequence[str], fields: Sequence[str],
                  corpus_cols: Sequence[str] = (), keep_tokens: bool = False) -> DataFrame:
    """(corpus..., id..., field, dl[, toks]) for every field with at least one token."""
    keys = [*corpus_cols, *id_cols]
    long = docs.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text")) for f in fields])).alias("f"))
    long = long.select(*keys, F.col("f.field").alias("field"), tokens(F.col("f.text")).alias("toks"))
    long = long.withColumn("dl", F.size("toks").cast("long")).filter(F.col("dl") > 0)
    return long if keep_tokens else long.drop("toks")


def build_index(docs: DataFrame, id_cols: Sequence[str], fields: Sequence[str],
                corpus_cols: Sequence[str] = ()) -> SearchIndex:
    """Builds the index tables of ``docs`` (lazily; see ``write_index`` to store them)."""
    keys = list(corpus_cols)
    tok = tokenize_fields(docs, id_cols, fields, corpus_cols)
    df = tok.groupBy(*keys, "field", "term").agg(F.count(F.lit(1)).alias("df"))
    postings = tok.join(df, [*keys, "field", "term"])
    stats = field_statistics(postings, id_cols, corpus_cols)
    return SearchIndex(postings=postings, fields=stats, docs=docs, id_cols=tuple(id_cols),
                       field_names=tuple(fields), corpus_cols=tuple(corpus_cols))


def index_words(docs: DataFrame, id_cols: Sequence[str], fields: Sequence[str], words: Sequence[str]) -> SearchIndex:
    """The part of an index that answers queries made of ``words``: their postings, with statistics over all documents.

    One pass over the documents keeps each field's token count and its tokens
    among ``words``; no other word is counted, shuffled or written.
    """
    asked = F.array(*[F.lit(w) for w in words]).cast("array<string>")
    seen = field_lengths(docs, id_cols, fields, keep_tokens=True)
    seen = materialize(seen.withColumn("toks", F.filter("toks", lambda t: F.array_contains(asked, t))))
    tok = (seen.select(*id_cols, "field", "dl", F.explode("toks").alias("term"))
           .groupBy(*id_cols, "field", "term", "dl").agg(F.count(F.lit(1)).alias("tf")))
    df = tok.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return SearchIndex(postings=tok.join(df, ["field", "term"]), fields=field_statistics(seen, id_cols), docs=docs,
                       id_cols=tuple(id_cols), field_names=tuple(fields))


def field_statistics(postings: DataFrame, id_cols: Sequence[str], corpus_cols: Sequence[str] = ()) -> DataFrame:
    """(corpus..., field, n_docs, avgdl) from postings: every document with a token in a field has a posting there."""
    keys = list(corpus_cols)
    per_doc = postings.select(*keys, *id_cols, "field", "dl").distinct()
    return per_doc.groupBy(*keys, "field").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))


def query_key(text: str | Column) -> Column:
    """A canonical form of a query: its sorted tokens joined by blanks.

    Two queries with the same tokens in any order and case score alike, so
    repeated searches (one artist's name can be a tenth of all of them) are
    answered once.
    """
    toks = tokens(trim_control(text))
    return F.when(F.size(toks) > 0, F.array_join(F.array_sort(toks), " "))


def query_terms(queries: DataFrame, key_col: str = "q_key") -> DataFrame:
    """(q_key, term, n_in_query) for distinct query keys."""
    return (queries.select(key_col).filter(F.col(key_col).isNotNull()).distinct()
            .select(key_col, F.explode(F.split(F.col(key_col), " ")).alias("term"))
            .groupBy(key_col, "term").agg(F.count(F.lit(1)).alias("n_in_query")))


def score_parts(index: SearchIndex, qterms: DataFrame, key_col: str = "q_key") -> DataFrame:
    """One row per query key, document, field and matching distinct query term, with BM25 parts.

    When the index has corpus columns, ``qterms`` must carry them too and a query
    only meets documents of its own corpus. When ``qterms`` carries document ids,
    each row only meets that document.
    """
    corpus = list(index.corpus_cols)
    parts = qterms.join(index.postings, ["term", *corpus, *[c for c in index.id_cols if c in qterms.columns]])
    # One row per corpus and field: bounded by corpora × fields.
    parts = parts.join(F.broadcast(index.fields), [*corpus, "field"])
    idf = F.log(F.lit(1.0) + (F.col("n_docs") - F.col("df") + F.lit(0.5)) / (F.col("df") + F.lit(0.5)))
    norm = F.lit(K1) * (F.lit(1.0 - B) + F.lit(B) * F.col("dl") / F.col("avgdl"))
    term_score = F.col("idf") * F.col("tf") * F.lit(K1 + 1.0) / (F.col("tf") + norm)
    return parts.withColumn("idf", idf).withColumn("term_score", term_score)


def relevance(index: SearchIndex, parts: DataFrame, key_col: str = "q_key",
              boosts: Mapping[str, float] | None = None) -> DataFrame:
    """(q_key, corpus..., id..., score): the best field's sum of term scores, repeats counting each time.

    ``boosts`` multiplies the sum of a field before the best field is chosen; a field without one keeps its sum.
    """
    boosts = boosts or {}
    contrib = F.col("n_in_query") * F.col("term_score")
    per_field = [F.sum(F.when(F.col("field") == f, contrib)) * F.lit(float(boosts.get(f, 1.0)))
                 for f in index.field_names]
    best = per_field[0] if len(per_field) == 1 else F.greatest(*per_field)
    return (parts.groupBy(key_col, *index.corpus_cols, *index.id_cols).agg(best.alias("score")))


def match_scores(index: SearchIndex, queries: DataFrame, key_col: str = "q_key",
                 boosts: Mapping[str, float] | None = None) -> DataFrame:
    """Relevance of every matching document for each distinct query key of ``queries``."""
    qterms = query_terms(queries, key_col)
    if index.corpus_cols:
        qterms = qterms.join(queries.select(key_col, *index.corpus_cols).distinct(), key_col)
    return relevance(index, score_parts(index, qterms, key_col), key_col, boosts)


def candidates(index: SearchIndex, queries: DataFrame, key_col: str = "q_key") -> DataFrame:
    """Distinct documents holding any term of any query: the only ones a search can return."""
    terms = query_terms(queries, key_col).select("term").distinct()
    return index.postings.join(terms, "term", "left_semi").select(*index.id_cols).distinct()


def word_scores(index: SearchIndex, terms: DataFrame) -> DataFrame:
    """(term, id..., one column per field): the term score of each of ``terms`` in every document that holds it."""
    parts = score_parts(index, terms)
    return parts.groupBy("term", *index.id_cols).agg(
        *[F.max(F.when(F.col("field") == f, F.col("term_score"))).alias(f"in_{f}") for f in index.field_names])


def several_words(words: DataFrame, qterms: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """(q_key, id...): the documents that hold at least two different words of a query.

    They are found by pairs of words, so a query meets only the documents that share a pair with it.
    """
    pair = lambda rows, key: (rows.select(*key, F.col("term").alias("term_1"))
                              .join(rows.select(*key, F.col("term").alias("term_2")), list(key)).filter("term_1 < term_2"))
    asked = pair(qterms, ["q_key"])
    held = words.join(asked.select(F.explode(F.array("term_1", "term_2")).alias("term")).distinct(), "term", "left_semi")
    return pair(held, id_cols).join(asked, ["term_1", "term_2"]).select("q_key", *id_cols).distinct()


def digest(ids: Sequence[str]) -> list[Column]:
    """128 bits, as two columns, that stand for a document's id columns in a join."""
    return [F.xxhash64(*ids).alias("digest_1"), F.xxhash64(F.lit(1), *ids).alias("digest_2")]


def numbered(docs: DataFrame, ids: Sequence[str]) -> DataFrame:
    """The distinct documents ``docs`` with their ``digest`` and a number ``doc``; the numbers follow the order of the ids."""
    return materialize(docs.orderBy(*ids).select(*ids, *digest(ids), F.monotonically_increasing_id().alias("doc")))


def asked_words(index: SearchIndex, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The words of the queries, the numbered documents that hold any of them, and the words' scores in each document."""
    ids = list(index.id_cols)
    qterms = materialize(query_terms(requests))
    scores = materialize(word_scores(index, qterms.select("term").distinct()))
    docs = numbered(scores.select(*ids).distinct(), ids)
    return qterms, docs, materialize(scores.join(docs.select(*ids, "doc"), ids).drop(*ids))


def best_field(index: SearchIndex, boosts: Mapping[str, float] | None, total: Callable[[Column], Column]) -> Column:
    """The highest of the fields' totals, each times its boost."""
    sums = [total(F.col(f"in_{f}")) * F.lit(float((boosts or {}).get(f, 1.0))) for f in index.field_names]
    return sums[0] if len(sums) == 1 else F.greatest(*sums)


def best_market_hits(index: SearchIndex, requests: DataFrame, k: int, standings: Standings,
                     boosts: Mapping[str, float] | None = None) -> DataFrame:
    """(q_key, ref_country, rank, id..., score): the hits of ``best_hits``, with rankings worked out from ``standings``.

    No table holds a row for each song and market, however many there are of both.
    Songs are picked as in ``best_hits``; only a song of negative popularity can have a negative ranking.
    """
    ids = list(index.id_cols)
    asked = materialize(requests.select("q_key", "ref_country").dropna().distinct())
    qterms, docs, words = asked_words(index, requests)
    songs = materialize(standings.songs.join(docs.select(*ids, "doc"), ids).select("doc", "popularity", "places"))
    held, wanted = words.join(songs, "doc"), asked.join(qterms, "q_key")
    leaders = best_in_markets(held.filter("popularity >= 0").withColumn("relevance", best_field(index, boosts, lambda score: score)),
                              standings.shares, k, "term", wanted.select("term", "ref_country"))
    one_word = wanted.join(leaders, ["term", "ref_country"]).select(
        "q_key", "ref_country", "doc", (F.col("n_in_query") * F.col("score")).alias("score"))
    in_full = several_words(words, qterms, ["doc"]).unionByName(
        held.filter("popularity < 0").join(qterms, "term").select("q_key", "doc")).distinct()
    scored = (in_full.join(qterms, "q_key").join(words, ["term", "doc"]).groupBy("q_key", "doc")
              .agg(best_field(index, boosts, lambda score: F.sum(F.col("n_in_query") * score)).alias("relevance")))
    hits = one_word.unionByName(best_in_markets(scored.join(songs, "doc"), standings.shares, k, "q_key", asked))
    hits = hits.groupBy("q_key", "ref_country", "doc").agg(F.max("score").alias("score"))
    best = top_k_per_group(hits, ["q_key", "ref_country"], score_order("score", ["doc"]), k)
    return best.join(docs, "doc").select("q_key", "ref_country", "rank", *ids, "score")


def best_hits(index: SearchIndex, requests: DataFrame, k: int, rankings: DataFrame | None = None,
              per: Sequence[str] = (), boosts: Mapping[str, float] | None = None) -> DataFrame:
    """(q_key, per..., rank, id..., score): the ``k`` best hits of many queries, by relevance times ranking.

    ``requests`` holds (q_key, per...), ``rankings`` (per..., id..., ranking); without
    it relevance alone counts. The hits are those of scoring every document that
    matches, but common words don't bring all their documents to every query:

    * A document that holds one word of a query can only be a hit if it is among
      the ``k`` best for that word, since others are no worse with more words.
      These are picked once for each word, whichever queries ask for it.
    * Documents that hold several words of a query are scored in full.
    * More relevance makes a negative ranking worse, so all such documents are scored in full.

    Until the hits are known, a number stands for each document: titles can be long, and each
    would otherwise be sorted and shuffled once for every word, query and market.
    """
    per, ids = list(per), list(index.id_cols)
    asked = requests.select("q_key", *per).filter(F.col("q_key").isNotNull()).distinct()
    qterms, docs, words = asked_words(index, requests)
    if rankings is not None:
        rankings = materialize(rankings.filter(F.col("ranking").isNotNull()).select(*per, "ranking", *digest(ids))
                               .join(docs.drop(*ids), ["digest_1", "digest_2"]).select(*per, "doc", "ranking"))

    def ranked(rows: DataFrame, rankings: DataFrame | None) -> DataFrame:
        return rows.join(rankings, [*per, "doc"]) if rankings is not None else rows.withColumn("ranking", F.lit(1.0))

    def in_full(words: DataFrame, found: DataFrame, rankings: DataFrame | None) -> DataFrame:
        scored = (found.join(qterms, "q_key").join(words, ["term", "doc"]).groupBy("q_key", "doc")
                  .agg(best_field(index, boosts, lambda score: F.sum(F.col("n_in_query") * score)).alias("relevance")))
        return ranked(scored.join(asked, "q_key"), rankings).select(
            "q_key", *per, "doc", (F.col("relevance") * F.col("ranking")).alias("score"))

    upward = rankings.filter("ranking >= 0") if rankings is not None else None
    wanted = asked.join(qterms, "q_key")
    of_word = words.join(upward, "doc") if rankings is not None else words.withColumn("ranking", F.lit(1.0))
    of_word = (of_word.join(wanted.select("term", *per).distinct(), ["term", *per], "left_semi")
               .withColumn("score", best_field(index, boosts, lambda score: score) * F.col("ranking")))
    leaders = top_k_per_group(of_word, ["term", *per], score_order("score", ["doc"]), k).drop("score", "rank")
    one_word = wanted.join(leaders, ["term", *per]).select(
        "q_key", *per, "doc", (best_field(index, boosts, lambda score: F.col("n_in_query") * score) * F.col("ranking")).alias("score"))
    more_words = in_full(words, several_words(words, qterms, ["doc"]), upward)
    hits = one_word.unionByName(top_k_per_group(more_words, ["q_key", *per], score_order("score", ["doc"]), k).drop("rank"))
    if rankings is not None:
        downward = rankings.filter("ranking < 0")
        held = words.join(downward.select("doc").distinct(), "doc", "left_semi")
        hits = hits.unionByName(in_full(held, held.join(qterms, "term").select("q_key", "doc").distinct(), downward))
    # A document picked for a single word may have been scored in full too; that score is the higher one.
    hits = hits.groupBy("q_key", *per, "doc").agg(F.max("score").alias("score"))
    best = top_k_per_group(hits, ["q_key", *per], score_order("score", ["doc"]), k)
    return best.join(docs, "doc").select("q_key", *per, "rank", *ids, "score")


def one_edit_keys(word: Column) -> Column:
    """Keys of which two words share at least one if a single inserted, deleted or replaced character parts them.

    Such an edit lies in one half of the shorter word, so the other half stands
    unchanged at the start or the end of both. A word is keyed once as the
    shorter (or equally long) of a pair and once as the longer.
    """
    def halves(shorter: Column) -> list[Column]:
        half = F.floor(shorter / 2).cast("int")
        return [F.struct(F.lit(side).alias("side"), shorter.alias("length"), part.alias("part"))
                for side, part in (("start", F.left(word, half)), ("end", F.right(word, shorter - half)))]

    return F.array(*halves(F.length(word)), *halves(F.length(word) - 1))


def closest_words(words: DataFrame, known: DataFrame) -> DataFrame:
    """(term, suggestion): per term of ``words``, the known word one character away that most documents hold.

    ``known`` is (term, n_docs); ties go to the smallest word, and terms without such a word have no row.
    """
    asked = words.select("term", F.explode(one_edit_keys(F.col("term"))).alias("key"))
    near = known.select(F.col("term").alias("word"), "n_docs", F.explode(one_edit_keys(F.col("term"))).alias("key"))
    pairs = asked.join(near, "key").filter(F.levenshtein("term", "word", 1) == 1)
    return (pairs.groupBy("term").agg(F.min(F.struct((-F.col("n_docs")).alias("n"), "word")).alias("best"))
            .select("term", F.col("best.word").alias("suggestion")))


def single_query(spark, query: str) -> DataFrame:
    """A one-row frame holding the key of one query string."""
    return spark.createDataFrame([(query,)], "query string").select(query_key("query").alias("q_key"))


def query_words(spark, query: str) -> list[str]:
    """The distinct tokens of one query string."""
    key = single_query(spark, query).first()[0]
    return sorted(set(key.split(" "))) if key else []


def top_hits(scored: DataFrame, group: Sequence[str], k: int, ties: Sequence[str] = ("artist", "song")) -> DataFrame:
    """The ``k`` best hits per group by score descending, then the tie columns ascending, numbered from 1."""
    return top_k_per_group(scored, list(group), score_order("score", ties), k)
