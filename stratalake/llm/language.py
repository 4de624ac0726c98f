"""Language of a text: sparse multinomial logistic regression on TF-IDF character n-grams.

Weights are learned with follow-the-regularised-leader, whose elastic-net
penalty leaves most of them at zero, and a temperature fitted on unseen texts
turns the scores into honest probabilities.  How many texts have an n-gram is
counted over all training texts; the weights come from a bounded sample, as
more texts would not change them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratalake.llm.common import fold, read_table

BITS = 14
BUCKETS = 1 << BITS
UNKNOWN = "und"
_PLACE = np.array([2246822519, 3266489917, 668265263], np.uint32)  # odd multipliers, one for each place


def _counts(text: str) -> np.ndarray:
    """How often each hashed pair and triple of characters occurs in the whole text, with a blank at either end."""
    total = np.zeros(BUCKETS, np.int64)
    text = f" {text} "
    for at in range(0, len(text), 1 << 20):  # parts bound memory; two characters of overlap keep every triple
        code = np.frombuffer(text[max(0, at - 2):at + (1 << 20)].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        pair = code[:-1] * _PLACE[0] + code[1:] * _PLACE[1]
        both = np.concatenate([pair[1 if at else 0:], pair[:-1] + code[2:] * _PLACE[2]])
        total += np.bincount((both * np.uint32(2654435769)) >> np.uint32(32 - BITS), minlength=BUCKETS)
    return total


def _weighted(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(counts)
    value = (1 + np.log(counts[at])) * idf[at]
    return at, value / max(np.sqrt((value ** 2).sum()), 1e-12)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


class LanguageModel:
    """Learned labels, inverse document frequencies, weights and temperature."""

    def __init__(self, labels: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float):
        self.labels, self.idf, self.weights, self.temperature = labels, idf, weights, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.labels or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        at, value = _weighted(_counts(text), self.idf)
        p = _softmax(value @ self.weights[at] / self.temperature)
        best = int(p.argmax())
        return self.labels[best], float(p[best])


def _follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha: float = 0.5, beta: float = 1.0,
                       l1: float = 0.05, l2: float = 0.5, epochs: int = 3) -> np.ndarray:
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at, value, label = rows[k]
            w = weights(at)
            error = _softmax(value @ w)
            error[label] -= 1
            g = value[:, None] * error[None, :]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def _temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The temperature with the least log loss, by golden-section search over its logarithm."""
    def loss(t):
        return -np.log(_softmax(scores / np.exp(t))[np.arange(len(truth)), truth] + 1e-300).mean()

    low, high, ratio = -5.0, 3.0, (5 ** 0.5 - 1) / 2
    for _ in range(40):
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))


def train_language_model(docs: DataFrame, sample_per_language: int = 1000) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null or without letters teach nothing.

    About ``sample_per_language`` texts of each language, drawn by a hash of
    the text, fit the weights; a fifth of them fit the temperature instead.
    Copies of a drawn text count once.  An empty table gives a model that
    knows no language.
    """
    known = docs.select("text", "lang").where("lang is not null").where(F.col("text").rlike(r"\p{L}"))

    def presence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, seen = np.zeros(BUCKETS, np.int64), {}
        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                total += _counts(text) > 0
                seen[lang] = seen.get(lang, 0) + 1
        if not seen:  # a part of the table without labelled texts
            return
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": [*at, *[-1] * len(seen)], "lang": [*[None] * len(at), *seen], "n": [*total[at], *seen.values()]})

    table = known.mapInPandas(presence, "bucket long, lang string, n long").groupBy("bucket", "lang").agg(F.sum("n").alias("n")).collect()
    sizes = {r.lang: r.n for r in table if r.bucket < 0}
    if not sizes:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    total = sum(sizes.values())
    seen = np.zeros(BUCKETS)
    for r in table:
        if r.bucket >= 0:
            seen[r.bucket] = r.n
    idf = np.log((1 + total) / (1 + seen)) + 1
    labels = sorted(sizes)

    share = F.create_map(*[F.lit(x) for k in labels for x in (k, min(1.0, sample_per_language / sizes[k]))])
    draw = (F.xxhash64("text", F.lit(7)) / 2.0 ** 64 + 0.5)

    def weigh(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f for f in frames if len(f)):
            rows = [_weighted(_counts(text), idf) for text in frame["text"]]
            yield pd.DataFrame({"lang": frame["lang"], "at": [a.astype(np.int32).tobytes() for a, _ in rows],
                                "value": [v.astype(np.float32).tobytes() for _, v in rows]})

    drawn = known.where(draw < share[F.col("lang")]).dropDuplicates(["text", "lang"]).mapInPandas(weigh, "lang string, at binary, value binary").collect()
    code = {k: i for i, k in enumerate(labels)}
    rows = sorted(((bytes(r.at), bytes(r.value), code[r.lang]) for r in drawn))  # the same order however the table is split
    rows = [(np.frombuffer(a, np.int32), np.frombuffer(v, np.float32), k) for a, v, k in rows]
    rows = [rows[k] for k in np.random.default_rng(5).permutation(len(rows))]
    fifth = len(rows) // 5
    weights = _follow_the_leader(rows[fifth:], len(labels))
    heat = _temperature(np.array([v @ weights[a] for a, v, _ in rows[:fifth]]), np.array([k for *_, k in rows[:fifth]])) if fifth else 1.0
    return LanguageModel(labels, idf, weights, heat)


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[..., Column]:
    """Function of a text column that gives (lang_pred, score): ``und`` and 0 where there is no letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()  # so that a filter on the result does not predict again


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (its probability) of every row of ``docs``, also where ids are null or repeated."""
    return docs.select("doc_id", language_of(docs.sparkSession, model)("text").alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a third of them is held out from training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    return with_language(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
