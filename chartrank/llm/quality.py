"""Quality of texts: logistic regression on hashed word n-grams.

Words and runs of marks are hashed as written, so shouting, table bars and
stray symbols tell as much as words do; a word that repeats the one before it
hashes as "repeated". Single words and pairs make a sparse vector of
log-scaled counts with length 1. The weights are learnt by the
follow-the-regularised-leader update, which keeps most of them at zero, and a
text's score is the logistic curve of a sparse dot product. Null and empty
texts have no words; their score is that of the intercept alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartrank.llm.labelled import held_out, labelled_sample
from chartrank.llm.tokens import Words, mix, pieces
from chartrank.sources.tables import read_table

FEATURE_BITS = 20
#: Texts whose words are counted at once.
_TEXTS = 250
_REPEATED = np.uint64(0x5265706561746564)


def sparse_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, values, start of each text and the end): the hashed one- and two-word counts of texts."""
    keys = []
    for data, owner in pieces(texts):
        words = Words(data, owner, fold_case=False)
        h = words.hashes()
        same = words.owner[1:] == words.owner[:-1]
        repeated = np.zeros(len(h), dtype=bool)
        repeated[1:] = same & (h[1:] == h[:-1])
        h = np.where(repeated, _REPEATED, h)
        pair = mix(h[:-1] * np.uint64(3) + h[1:])[same]
        for of, x in ((words.owner, h), (words.owner[1:][same], pair)):
            keys.append((of.astype(np.int64) << FEATURE_BITS) | (x >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    key, count = np.unique(np.concatenate(keys) if keys else np.zeros(0, np.int64), return_counts=True)
    owner = key >> FEATURE_BITS
    value = np.log1p(count)
    value /= np.sqrt(np.bincount(owner, value * value, minlength=len(texts)))[owner]
    return key & ((1 << FEATURE_BITS) - 1), value, np.searchsorted(owner, np.arange(len(texts) + 1))


@dataclass
class FollowTheLeader:
    """Follow-the-regularised-leader learning of a logistic regression; the last weight is the intercept."""

    size: int
    rate: float = 5.0
    smoothing: float = 1.0
    l1: float = 0.05
    l2: float = 0.1

    def __post_init__(self):
        self.z = np.zeros(self.size + 1)
        self.n = np.zeros(self.size + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = (self.smoothing + np.sqrt(n)) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / pull)

    def update(self, features: np.ndarray, values: np.ndarray, label: float) -> None:
        at, x = np.append(features, self.size), np.append(values, 0.3)
        w = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        more = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(more) - np.sqrt(self.n[at])) / self.rate * w
        self.n[at] = more


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = 12000, passes: int = 5) -> pd.DataFrame:
    """(feature, weight) of the weights that aren't zero, learnt from at most ``max_labelled`` labelled texts.

    Without labels there are no weights, and every text scores one half.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[np.ndarray, np.ndarray, float]] = []
        for batch in batches:
            for some in range(0, len(batch), _TEXTS):
                part = batch.iloc[some:some + _TEXTS]
                features, values, at = sparse_vectors(part["text"].tolist())
                features, values = features.astype(np.int32), values.astype(np.float32)
                rows += [(features[a:b], values[a:b], y) for a, b, y in zip(at[:-1], at[1:], part["label"])]
        model = FollowTheLeader(1 << FEATURE_BITS)
        order = np.random.default_rng(0)
        for _ in range(passes if rows else 0):
            for i in order.permutation(len(rows)):
                model.update(*rows[i])
        w = model.weights()
        at = np.flatnonzero(w)
        yield pd.DataFrame({"feature": at, "weight": w[at]})

    return labelled_sample(docs, labels, label, max_labelled).mapInPandas(learn, "feature int, weight double").toPandas()


def score_quality(docs: DataFrame, model: pd.DataFrame, to: str = "quality_score") -> DataFrame:
    """Adds the score of each whole text, from 0 to 1, as column ``to``."""
    features, learnt = model["feature"].to_numpy(), model["weight"].to_numpy()

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[features] = learnt
        for batch in texts:
            x = [np.zeros(0)]
            for some in range(0, len(batch), _TEXTS):
                found, values, at = sparse_vectors(batch.iloc[some:some + _TEXTS].tolist())
                total = np.concatenate(([0.0], np.cumsum(weights[found] * values)))
                x.append(total[at[1:]] - total[at[:-1]])
            yield pd.Series(1 / (1 + np.exp(-np.concatenate(x) - 0.3 * weights[-1])))

    return docs.withColumn(to, score("text"))


def quality_scores(spark, data_dir: str, threshold: float = 0.7):
    """Scores every document; one quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = held_out(F.col("doc_id"), 4, 2)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~out))
    scored = score_quality(docs, model, "score")
    return scored.select("doc_id", out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
