"""Toxicity of texts whose insults may be disguised.

Writers hide insults by look-alike marks (``1d10t``), by spacing letters out
(``i d i o t``) and by repeating them (``idiooot``), or mix all of these. Each
disguised span is a lattice of possible readings; a Viterbi search picks the
likeliest one under a character language model counted over the whole corpus. A
span with a single reading is the text itself and is left as it is. Doubled
letters are in every text; which of two readings is likelier depends only on the
letters beside them, so all of them are decided at once by a table.

The restored text is scored by the density of telling words. Which words (or
word beginnings, so that inflected forms count) tell toxic texts is learnt from
labelled ones: occurrences count once per context, so a text copied a thousand
times weighs no more than one. A logistic curve over the density gives a score
from 0 to 1. Null and empty texts have density 0 and the lowest score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.llm.labelled import held_out, labelled_sample
from chartrank.llm.tokens import Words, mix, pieces
from chartrank.sources.tables import read_table

#: Letters that the language model tells apart; 0 stands for everything between words.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿßœ"
_SYMBOL = {c: i + 1 for i, c in enumerate(LETTERS)}
_SIZE = 64
_SYMBOLS = np.zeros(0x251, dtype=np.int64)
_SYMBOLS[[ord(c) for c in LETTERS]] = range(1, len(LETTERS) + 1)
#: The same for letters of either case.
_ANY_CASE = _SYMBOLS.astype(np.uint8)
for _c in LETTERS.replace("ß", ""):
    _ANY_CASE[ord(_c.upper())] = _SYMBOL[_c]

#: Marks and digits that stand in for letters.
STAND_INS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_SEPARATORS = " ._*-"
#: Costs, in negative log likelihood, of what a writer does to disguise a word.
_COST = {"stand_in": 1.0, "as_written": 3.0, "repeated": 0.5, "joined": 1.5, "next_word": 5.0}

_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+])(?:[ ._*-](?:[^\W_]|[@$!|+])){2,}(?![^\W_])")
_DISGUISED = re.compile(r"(?<!\S)(?=\S*?(?:[0-9@$!|+][^\W\d_]|[^\W\d_][0-9@]|[^\W\d_]\$\$?(?!\$)|([^\W\d_])\1\1))\S+")

# For a first look: 1 letters and all that Latin-1 lacks, 2 stand-ins, 3 separators.
_KINDS = np.zeros(256, dtype=np.uint8)
_KINDS[65:91] = _KINDS[97:123] = _KINDS[128:] = _KINDS[ord("?")] = 1
_KINDS[[ord(c) for c in "0123456789@$!|+"]] = 2
_KINDS[[ord(c) for c in _SEPARATORS]] = 3
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[48:58] = _PLAIN[65:91] = _PLAIN[97:123] = True
#: Texts whose words are hashed at once.
_TEXTS = 250

PREFIX_BYTES = (4, 5, 6, 7)
FEATURE_BITS = 22
MIN_EVIDENCE = 3.5


def count_trigrams(docs: DataFrame) -> DataFrame:
    """How often each three letters follow one another in all texts, as (code, n): at most 64**3 rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(_SIZE**3, dtype=np.int64)
        for batch in batches:
            for some in range(0, len(batch), _TEXTS):
                joined = " ".join(x for x in batch["text"].iloc[some:some + _TEXTS] if x).lower()
                for at in range(0, len(joined), 1 << 18):
                    code = np.frombuffer(joined[at:at + (1 << 18)].encode("utf-32-le", "replace"), dtype=np.uint32)
                    s = np.concatenate(([0, 0], _SYMBOLS[np.minimum(code, 0x250)], [0]))
                    s = s[np.concatenate(([True], (s[1:] > 0) | (s[:-1] > 0)))]
                    total += np.bincount((s[:-2] * _SIZE + s[1:-1]) * _SIZE + s[2:], minlength=_SIZE**3)
        code = np.flatnonzero(total)
        yield pd.DataFrame({"code": code, "n": total[code]})

    return docs.select("text").mapInPandas(count, "code int, n long").groupBy("code").agg(F.sum("n").alias("n"))


def language_model(trigrams: DataFrame) -> np.ndarray:
    """Cost of each letter after the two before it, smoothed by shorter contexts."""
    rows = trigrams.toPandas()
    n = np.zeros(_SIZE**3)
    n[rows["code"].to_numpy(dtype=np.int64)] = rows["n"]
    n = n.reshape(_SIZE, _SIZE, _SIZE)
    one = n.sum((0, 1)) + 1
    one /= one.sum()
    two = n.sum(0)
    two = (two + 5 * one) / (two.sum(1, keepdims=True) + 5)
    three = (n + 5 * two) / (n.sum(2, keepdims=True) + 5)
    return -np.log(three).astype(np.float32)


def _readings(c: str, before: str, spaced: bool) -> list[tuple[int | None, str, float]]:
    """(symbol or None if nothing was meant, text, cost) for each reading of a character.

    Where every letter is spaced out, a separator means nothing unless the words say so.
    """
    if spaced and c in _SEPARATORS:
        return [(None, "", 0.0), (0, c, _COST["next_word"])]
    if c in _SYMBOL:
        found = [(_SYMBOL[c], c, 0.0)]
    elif c in STAND_INS:
        found = [(_SYMBOL[x], x, _COST["stand_in"]) for x in STAND_INS[c]] + [(0, c, _COST["as_written"])]
    else:
        found = [(0, c, 0.0)]
        if c in _SEPARATORS:
            found.append((None, "", _COST["joined"]))
    if c == before and c not in _SEPARATORS:
        found.append((None, "", _COST["repeated"]))
    return found


def decode(span: str, model: np.ndarray) -> str:
    """The likeliest reading of a span, by a Viterbi search over the last two letters."""
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before, spaced = "", _SPACED.fullmatch(span) is not None
    for c in span.lower():
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        readings = _readings(c, before, spaced)
        for (a, b), (cost, path) in states.items():
            for symbol, text, extra in readings:
                if symbol is None:
                    to, total, way = (a, b), cost + extra, path
                else:
                    step = 0.0 if b == symbol == 0 else float(model[a, b, symbol])
                    to, total, way = (b, symbol), cost + extra + step, (path, text)
                    again = cost + extra + _COST["repeated"]
                    if symbol == b != 0 and ((a, b) not in after or again < after[a, b][0]):
                        after[a, b] = (again, path)
                if to not in after or total < after[to][0]:
                    after[to] = (total, way)
        states, before = after, c
    path = min(((cost + (float(model[a, b, 0]) if b else 0.0), way) for (a, b), (cost, way) in states.items()), key=lambda x: x[0])[1]
    out = []
    while path:
        path, text = path
        out.append(text)
    return "".join(reversed(out))


def may_be_disguised(text: str) -> bool:
    """A quick look that never misses a span that the patterns find."""
    c = np.frombuffer(text.encode("latin-1", "replace"), dtype=np.uint8)
    if len(c) < 2:
        return False
    kind = _KINDS[c]
    letter, mark, blank = kind == 1, kind == 2, kind == 3
    if ((mark[1:] & letter[:-1]) | (letter[1:] & mark[:-1])).any() or ((c[2:] == c[1:-1]) & (c[1:-1] == c[:-2]) & letter[2:]).any():
        return True
    # Three single characters, which begin after and end before anything but a plain letter or digit.
    shut = np.concatenate(([True], ~_PLAIN[c], [True]))
    return bool((shut[:-6] & ~blank[:-4] & blank[1:-3] & ~blank[2:-2] & blank[3:-1] & ~blank[4:] & shut[6:]).any())


def needless_doubles(model: np.ndarray) -> np.ndarray:
    """Whether a doubled letter is likelier meant once, by the letters (before, doubled, after)."""
    x = np.arange(_SIZE)
    twice = model[:, x, x][:, :, None] + model[x, x][None]
    needless = twice > model + _COST["repeated"]
    needless[:, 0] = False
    return needless


def undouble(text: str, needless: np.ndarray) -> str:
    """The text without the second of two equal letters where one is likelier."""
    code = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    s = np.concatenate(([0], _ANY_CASE[np.minimum(code, 0x250)], [0]))
    second = np.flatnonzero((s[2:-1] == s[1:-2]) & (s[2:-1] > 0)) + 1
    second = second[needless[s[second - 1], s[second], s[second + 2]]]
    return np.delete(code, second).tobytes().decode("utf-32-le") if len(second) else text


def restorer(model: np.ndarray):
    """A function that restores the disguised spans of a text; spans seen before are remembered."""
    known = lru_cache(maxsize=1 << 16)(lambda span: decode(span, model))
    needless = needless_doubles(model)

    def restore(text: str | None) -> str:
        if not text:
            return ""
        if may_be_disguised(text):
            text = _SPACED.sub(lambda m: known(m[0]), text)
            text = _DISGUISED.sub(lambda m: known(m[0]) if len(m[0]) < 64 else decode(m[0], model), text)
        return undouble(text, needless)

    return restore


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hashed word and beginnings, hash of the word with its neighbours) for each word."""
    owners, features, contexts = [], [], []
    for data, owner in pieces(texts):
        words = Words(data, owner, fold_case=True)
        at = np.flatnonzero(words.is_word)
        whole = words.hashes()[at]
        length = (words.end - words.start)[at]
        columns = [whole] + [np.where(length > n, words.hashes(n)[at] * np.uint64(2 * n + 1), whole) for n in PREFIX_BYTES]
        near = np.zeros_like(whole)
        near[1:] += whole[:-1]
        near[:-1] += whole[1:] * np.uint64(3)
        owners.append(words.owner[at])
        features.append((np.stack(columns, 1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))
        contexts.append(mix(near + whole * np.uint64(5)))
    if not owners:
        return np.zeros(0, np.int64), np.zeros((0, 1 + len(PREFIX_BYTES)), np.int32), np.zeros(0, np.uint64)
    return np.concatenate(owners), np.concatenate(features), np.concatenate(contexts)


def _density(weights: np.ndarray, owner: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
    told = np.bincount(owner, weights[features].max(axis=1), minlength=n)
    return np.log1p(100 * told / np.maximum(np.bincount(owner, minlength=n), 1))


@dataclass
class ToxicityModel:
    """Costs of the language model, telling features with their weights, and the curve over their density."""

    language: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float]


def _fit(owner: np.ndarray, features: np.ndarray, contexts: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    size = 1 << FEATURE_BITS
    _, first = np.unique(contexts, return_index=True)
    toxic = labels[owner[first]]
    once = features[first]
    with_toxic, in_all = np.zeros(size), np.zeros(size)
    for j in range(once.shape[1]):
        new = np.full(len(once), True) if j == 0 else once[:, j] != once[:, 0]
        with_toxic += np.bincount(once[new, j], toxic[new], minlength=size)
        in_all += np.bincount(once[new, j], minlength=size)
    clean = in_all - with_toxic
    odds = np.log((with_toxic + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / (len(toxic) - toxic.sum() + 1))
    sure = odds / np.sqrt(1 / (with_toxic + 0.5) + 1 / (clean + 0.5))
    weights = np.where((sure >= MIN_EVIDENCE) & (odds > 1.5), odds, 0)
    x = np.stack([np.ones(len(labels)), _density(weights, owner, features, len(labels))], 1)
    curve = np.zeros(2)
    for _ in range(30):  # Newton's method with a slight pull to zero
        p = 1 / (1 + np.exp(-x @ curve))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (labels - p) - 0.1 * curve)
    at = np.flatnonzero(weights)
    return pd.DataFrame({"feature": np.append([-1, -2], at), "weight": np.append(curve, weights[at])})


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = 6000) -> ToxicityModel:
    """Counts the language model over all texts and learns from at most ``max_labelled`` labelled ones.

    Without any label, or with labels of one kind only, no word tells and all texts score alike.
    """
    language = language_model(count_trigrams(docs))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = restorer(language)
        found, marks, seen = [], [], 0
        for batch in batches:
            for at in range(0, len(batch), _TEXTS):
                part = batch.iloc[at:at + _TEXTS]
                owner, features, contexts = _features([restore(x) for x in part["text"]])
                found.append((owner + seen, features, contexts))
                marks.append(part["label"].to_numpy())
                seen += len(part)
        if seen:
            yield _fit(*(np.concatenate(x) for x in zip(*found)), np.concatenate(marks))

    rows = labelled_sample(docs, labels, label, max_labelled).mapInPandas(learn, "feature int, weight double").toPandas()
    known = dict(zip(rows["feature"], rows["weight"]))
    told = rows[rows["feature"] >= 0]
    return ToxicityModel(language, told["feature"].to_numpy(), told["weight"].to_numpy(), (known.get(-1, 0.0), known.get(-2, 0.0)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, to: str = "toxicity") -> DataFrame:
    """Adds the score of each whole text, from 0 to 1, as column ``to``."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restore = restorer(model.language)
        weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weights[model.features] = model.weights
        for batch in texts:
            x = [np.zeros(0)]
            for at in range(0, len(batch), _TEXTS):
                part = [restore(t) for t in batch.iloc[at:at + _TEXTS]]
                owner, features, _ = _features(part)
                x.append(_density(weights, owner, features, len(part)))
            yield pd.Series(1 / (1 + np.exp(-model.curve[0] - model.curve[1] * np.concatenate(x))))

    return docs.withColumn(to, score("text"))


def toxicity_scores(spark, data_dir: str, threshold: float = 0.7):
    """Scores every document; one third of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~out))
    scored = score_toxicity(docs, model, "score")
    return scored.select("doc_id", out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
