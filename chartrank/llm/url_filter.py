"""URL filtering by rules, and by a classifier for what no rule covers.

Rules name a host and the beginning of a path. Where none fits, logistic
regression on the hashed character n-grams of host and path decides, trained
from a small table of labelled URLs. All of it is DataFrame operations.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartrank.sources.tables import read_table

#: Words in the host names of unwanted and of harmless sites, to start from where no labelled URLs are at hand.
UNWANTED_WORDS = """casino poker slots jackpot lottery betting bets gambling win bonus pills viagra pharma cheap discount adult
dating xxx porn cams ads adserver track tracker clicks banner popup spam seo links farm free loans payday crypto""".split()
HARMLESS_WORDS = """news library museum university school weather city council health science data recipes garden travel history
archive parliament press wiki books orchestra mountain railway station nation dictionary law theatre nature research institute
northern eastern other mother earth heritage story reading hand land motion notion lesson order winter painting sailing
cooking water shed thread bread breath tent event student parent island England Boston London stone""".lower().split()

#: (host, path, verdict)
DEFAULT_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """(length, rule, verdict) of the longest rule that fits; a rule fits its host and all subdomains. Null if none fits."""
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))) for h, p, v in rules]
    return F.array_max(F.array(*fits))


def _grams(text: Column, mark: str, sizes: tuple[int, ...]) -> Column:
    text = F.concat(F.lit("^"), text, F.lit("$"))
    each = [F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.length(text) - (n - 1)), lambda i, n=n: F.concat(F.lit(mark), text.substr(i, F.lit(n))))).otherwise(F.array().cast("array<string>")) for n in sizes]
    return F.concat(*each)


def url_features(url: Column, size: int) -> Column:
    """The numbers, below ``size``, of the hashed character n-grams of host and path; digits in paths count as 0.

    Each n-gram is marked with where it stands, and counts once. Those of a host
    lie within one of its parts between dots, so subdomains don't change how a name looks.
    """
    names = F.flatten(F.transform(F.split(url_host(url), "[.]"), lambda name: _grams(name, "h", (3, 4, 5))))
    grams = F.concat(names, _grams(F.regexp_replace(url_path(url), "[0-9]+", "0"), "p", (3,)))
    return F.array_distinct(F.transform(grams, lambda gram: F.pmod(F.xxhash64(gram), F.lit(size)).cast("int")))


def seed_urls(spark: SparkSession) -> DataFrame:
    """A starting table of about 1,500 labelled URLs, (url, label) with 1 for unwanted.

    Each word makes hosts alone and with others of its list. Names that mean
    nothing, made from letters by rule, stand for the many harmless hosts named
    after people and places. All kinds get the same subdomains, domains and
    paths, so that only the words tell.
    """
    heads = ("www.", "", "m.", "blog.")
    tails = (".com/en/1234", ".example.net/de/45.html", ".org/", ".example.com/fr/page/", ".net/es/7", ".example.org/en/8/")
    onsets, vowels, ends = "b c d f g h l m n p r s t th sh st ch wh tr".split(), "a e i o u ea ou".split(), "n r s t nd ng on re ly th st".split()
    part = lambda i: onsets[i * 7 % 19] + vowels[i * 5 % 7]
    names = [part(i) + (part(i // 3 + 1) if i % 3 else "") + ends[i * 3 % 11] for i in range(600)]
    rows = []
    for words, label in ((UNWANTED_WORDS, 1.0), (HARMLESS_WORDS, 0.0)):
        for i, word in enumerate(words):
            others = [words[(i + k) % len(words)] for k in (1, 2, 3, 5, 8, 13, 21)]
            rows += [(host, label) for host in (word, *(f"{word}-{x}" for x in others), *(f"{word}{x}" for x in others[:4]))]
    rows += [(name, 0.0) for name in names]
    urls = [(f"https://{heads[i % 4]}{host}{tails[i // 4 % 6]}", label) for i, (host, label) in enumerate(rows)]
    return spark.createDataFrame(urls, "url string, label double")


@dataclass
class UrlModel:
    """A logistic regression: the weight of each hashed n-gram, and the intercept."""

    weights: list[float]
    intercept: float

    def probability(self, url: Column) -> Column:
        """How likely a URL is unwanted, as an expression that needs nothing but the weights."""
        weights = F.split(F.lit(" ".join(map(repr, self.weights))), " ").cast("array<double>")
        total = F.aggregate(url_features(url, len(self.weights)), F.lit(self.intercept), lambda sum_, i: sum_ + F.get(weights, i))
        return 1 / (1 + F.exp(-total))


def fit_url_classifier(labelled: DataFrame, size: int = 1 << 14) -> UrlModel:
    """Learns from a small table of URLs with label 1 (unwanted) or 0; both kinds weigh the same in all."""
    rows = labelled.where("url is not null and label is not null").select(
        "label", url_features(F.col("url"), size).cast("array<string>").alias("grams"))
    rows = rows.join(F.broadcast(rows.groupBy("label").agg((1 / F.count("*")).alias("weight"))), "label")
    counted = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=size, binary=True).fit(rows)
    learner = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.001, maxIter=50)
    learnt = learner.fit(counted.transform(rows))
    weights = [0.0] * size
    for number, weight in zip(counted.vocabulary, learnt.coefficients.toArray().tolist()):
        weights[int(number)] = weight
    return UrlModel(weights, learnt.intercept)


def judge_urls(urls: DataFrame, model: UrlModel, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES, threshold: float = 0.5) -> DataFrame:
    """Adds host, path, rule, unwanted (the classifier's probability) and verdict to rows with a url.

    The longest rule that fits decides; else a probability of ``threshold`` or
    more blocks. A null url, or one without ://, has an empty host and path.
    Columns with the added names are replaced.
    """
    added = ("host", "path", "rule", "unwanted", "verdict")
    kept = [c for c in urls.columns if c.lower() not in added]
    scored = urls.select(*kept, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), model.probability(F.col("url")).alias("unwanted"))
    fit = longest_rule(F.col("host"), F.col("path"), rules)
    judged = F.when(F.col("unwanted") >= threshold, "block").otherwise("allow")
    return scored.withColumn("__fit", fit).select(*kept, "host", "path", F.col("__fit.rule").alias("rule"), "unwanted", F.coalesce(F.col("__fit.verdict"), judged).alias("verdict"))


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Whether to allow or block each crawled page, by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, fit_url_classifier(seed_urls(spark)))
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted")
