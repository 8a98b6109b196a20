"""Toxicity, quality, URL rules and benchmark search on small rows. All texts, insults and URLs are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartrank.llm import decontamination, quality, toxicity, url_filter

DOCS = "doc_id long, text string, score string"
PLAIN = "river stone walks under green hills while morning light moves across quiet fields near old wooden bridges".split()


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = [rng.choice(PLAIN) for _ in range(60)]
        if i % 5 == 0:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["dimwit", "blockhead"])
        if i % 7 == 0:
            words = [f"{w} |" for w in words]
        rows.append((i, " ".join(words), "x"))
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None), (1002, "you d1mw1t and b l o c k h e a d", None)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(300)] + [(5000, 1, 1), (None, 1, 1), (1, None, None)][:2], "doc_id long, quality int, toxic int")
    return docs, labels


def test_disguised_insults_are_restored_and_scored(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels)
    restore = toxicity.restorer(model.language)
    assert restore("you d1mw1t") == "you dimwit"
    assert restore("b l o c k h e a d") == "blockhead"
    assert restore("a blockheaaaad") == "a blockhead"
    assert restore("Quiet fields, 1921.") == "Quiet fields, 1921."
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((score[i] >= 0.7) == (i % 5 == 0) for i in range(300, 400))
    assert score[1002] >= 0.7 > score[1000] == score[1001]


def test_mixed_disguises_are_restored_and_scored(spark, corpus):
    docs, labels = corpus
    model = toxicity.fit_toxicity(docs, labels)
    restore = toxicity.restorer(model.language)
    disguised = {"b l o c k h e @ d": "blockhead", "d ! m w | t": "dimwit", "@ c r o s s": "across", "o l d": "old", "0 l d": "old",
                 "ddiimmwwiitt": "dimwit", "Bllockheead": "Blockhead", "dd!mmw1tt": "dimwit", "d i i m w ! t t": "dimwit"}
    assert {x: restore(x) for x in disguised} == {x: restore(y) for x, y in disguised.items()}
    texts = [(i, f"{' '.join(PLAIN)} {x} {' '.join(PLAIN)} {x}", None) for i, x in enumerate(disguised)]
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(spark.createDataFrame(texts, DOCS), model).collect()}
    assert [score[i] >= 0.7 for i in range(len(texts))] == [restore(y).lower() in ("blockhead", "dimwit") for y in disguised.values()]


def test_quality_of_held_out_texts(spark, corpus):
    docs, labels = corpus
    found = quality.score_quality(docs, quality.fit_quality(docs, labels), "score")
    assert found.columns == docs.columns
    score = {r.doc_id: r.score for r in found.collect()}
    assert np.mean([(score[i] >= 0.5) == (i % 7 > 0) for i in range(300, 400)]) > 0.97
    assert 0 <= score[1000] == score[1001] <= 1


def test_models_without_labels(spark, corpus):
    docs, labels = corpus
    none = labels.limit(0)
    assert {r[0] for r in quality.score_quality(docs, quality.fit_quality(docs, none), "s").select("s").collect()} == {0.5}
    assert len({r[0] for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none), "s").select("s").collect()}) == 1


def test_first_look_never_misses_a_disguise():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("aabé 1$!.-X\n") for _ in range(rng.randrange(14)))
        if toxicity._SPACED.search(text) or toxicity._DISGUISED.search(text):
            assert toxicity.may_be_disguised(text), repr(text)


def test_url_parts_rules_and_classifier(spark):
    urls = ["https://Blog.Example.ORG/en/17?x=/es/", "http://example.org/es/#a", "http://org/", "ftp://a.com/de/x", "//none", None,
            "http://casino-poker.net/en/5", "http://city-museum.net/en/5", "http://a.org?x"]
    docs = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = url_filter.judge_urls(docs, url_filter.fit_url_classifier(url_filter.seed_urls(spark))).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found[0] == ("blog.example.org", "/en/17", "example.org/en/1", "block")
    assert found[1] == ("example.org", "/es/", "example.org/es/", "block")
    assert found[2] == ("org", "/", "org/", "allow") and found[3][2:] == ("com/de/", "block")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][3] == "block" and found[7][3] == "allow" and found[8][:3] == ("a.org", "", None)


def test_hosts_kept_out_of_learning_are_judged_right(spark):
    seeds = url_filter.seed_urls(spark).withColumn("host", url_filter.url_host(F.col("url")))
    kept_out = F.pmod(F.xxhash64("host"), F.lit(5)) == 0
    model = url_filter.fit_url_classifier(seeds.where(~kept_out))
    judged = url_filter.judge_urls(seeds.where(kept_out), model, rules=(("none", "/", "allow"),)).collect()
    for label in (0.0, 1.0):
        right = [(r.verdict == "block") == (label == 1) for r in judged if r.label == label]
        assert len(right) > 50 and np.mean(right) > 0.9
    empty = url_filter.judge_urls(seeds.limit(0), model)
    assert empty.count() == 0


def test_benchmark_in_parts_finds_the_same(spark, monkeypatch):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randrange(2, 5)))
    items = [(i, " ".join(word() for _ in range(12)), " ".join(word() for _ in range(3))) for i in range(80)] + [(90, None, None)]
    docs = [(i, " ".join([word(), *items[i % 80][1].split()[i % 3:], items[i % 80][2], *(word() for _ in range(40))]), None) for i in range(160)]
    known, texts = spark.createDataFrame(items, "item_id long, question string, answer string"), spark.createDataFrame(docs, DOCS)
    found = [sorted(map(tuple, decontamination.find_items(texts, known).collect()))]
    monkeypatch.setattr(decontamination, "_INDEX_BYTES", 1200)
    found.append(sorted(map(tuple, decontamination.find_items(texts, known).collect())))
    assert found[0] == found[1] and len(found[0]) >= 100


def test_benchmark_items_are_found_whole(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, f"{' '.join(word() for _ in range(25))}.", f"{' '.join(word() for _ in range(4))}") for i in range(60)]
    noise = lambda n: " ".join(rng.choice(items)[1].split()[rng.randrange(25)] for _ in range(n))
    docs = [(i, f"{noise(rng.randrange(300))} {items[i][1].upper()} {items[i][2]} {noise(rng.randrange(200))}", None) for i in range(40)]
    docs += [(100, items[3][1], None), (101, noise(2000), None), (102, None, None), (103, "", None)]
    docs += [(None, noise(30), None), (2**60 + 1, f"{items[50][1]} {items[50][2]}", None)]
    known = spark.createDataFrame([*items, (900, None, None)], "item_id long, question string, answer string")
    found = decontamination.find_items(spark.createDataFrame(docs, DOCS), known)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i in range(40)), (2**60 + 1, 50)]
    assert decontamination.find_items(spark.createDataFrame(docs, DOCS), known.limit(0)).count() == 0


def test_benchmark_items_with_one_changed_word_are_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    sentence = lambda n: " ".join(word() for _ in range(n)) + "."
    texts = [f"{sentence(10 + i % 30)} {sentence(1 + i % 7)}" for i in range(60)]
    docs = []
    for i, text in enumerate(texts):
        words = text.split()
        for k, at in enumerate((0, len(words) // 2, len(words) - 1)):
            docs.append((10 * i + k, " ".join([sentence(40), *words[:at], "changed", *words[at + 1:], sentence(40)]), None))
        docs.append((10 * i + 5, " ".join([sentence(40), *words[:len(words) // 2], sentence(40)]), None))
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    kept = decontamination.drop_contaminated(spark.createDataFrame(docs, DOCS), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [10 * i + 5 for i in range(60)]
