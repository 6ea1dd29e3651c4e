"""Toxicity by multiple-instance learning: sentence scores learned from document labels.

Only documents carry labels. Each sentence gets a probability from a logistic model over
its words and their stems (so that inflected forms share what is learned), and a document is toxic unless every sentence is harmless (noisy-or). A leak
term stands for labels that no sentence explains; it is learned too, so that mislabelled
documents do not push up the weight of harmless words. It does not enter the scores.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.tables import read_table

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Most labelled documents that a model is fitted on (those with the lowest hash of their id).
MAX_TRAINING_DOCS = 5000
#: Lengths of the word beginnings that stand for stems.
_STEMS = (4, 5, 7)


def _features(word: str) -> tuple[str, ...]:
    return (word, *(f"{word[:n]}-" for n in _STEMS if len(word) >= n))


@dataclass(frozen=True)
class SentenceModel:
    """Weight of each known word or stem and the bias of a sentence."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        known = self.weights.get
        word_weight = functools.lru_cache(1 << 18)(lambda w: sum(known(f, 0.0) for f in _features(w)))
        object.__setattr__(self, "_word_weight", word_weight)

    def __reduce__(self):  # the cache stays behind
        return SentenceModel, (self.weights, self.bias)

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and log-odds of every sentence.

        A sentence with nothing that speaks for toxicity is harmless (log-odds of minus
        infinity), so that the length of a text is not held against it.
        """
        found = []
        for m in _SENTENCE.finditer(text or ""):
            weight = sum(map(self._word_weight, set(_WORD.findall(m[0].lower()))))
            found.append((m.start(), m.end(), self.bias + weight if weight > 0 else -math.inf))
        return found


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


def document_score(log_odds: Iterable[float]) -> float:
    """Noisy-or of sentence probabilities; 0 for a text without sentences."""
    return float(-np.expm1(-_softplus(np.fromiter(log_odds, float)).sum()))


def fit(docs: Iterable[tuple[str | None, int]], min_share: float = 0.002, steps: int = 120, penalty: float = 1e-3) -> SentenceModel:
    """Fit sentence weights to (text, label) pairs by gradient descent on the noisy-or likelihood.

    Words and stems found in less than ``min_share`` of the documents, or in fewer than three, are not
    used. Without both kinds of labels, all sentences score as harmless.
    """
    ids: dict[str, int] = {}
    columns_of = functools.cache(lambda w: [ids.setdefault(f, len(ids)) for f in _features(w)])
    words, sentence_sizes, doc_sizes, labels = [], [], [], []
    seen: Counter[int] = Counter()
    for text, label in docs:
        rows = [[f for w in set(_WORD.findall(s.lower())) for f in columns_of(w)] for s in _SENTENCE.findall(text or "")]
        rows = [r for r in rows if r]
        if rows:
            seen.update(set().union(*rows))
            words.append(np.fromiter((w for r in rows for w in r), np.int32))
            sentence_sizes += map(len, rows)
            doc_sizes.append(len(rows))
            labels.append(label)
    y = np.array(labels, float)
    if not len(y) or y.min() == y.max():
        return SentenceModel({}, -30.0)
    common = np.zeros(len(ids), bool)
    common[[w for w, n in seen.items() if n >= max(3, min_share * len(y))]] = True
    column = np.where(common, np.cumsum(common), 0)  # column 0 gathers the words that are not used
    x = column[np.concatenate(words)]
    sentence = np.repeat(np.arange(len(sentence_sizes)), sentence_sizes)
    sentence, x = sentence[x > 0], x[x > 0]
    doc_of = np.repeat(np.arange(len(y)), doc_sizes)
    # the last two parameters are the bias and the leak
    p = np.zeros(int(common.sum()) + 3)
    p[-2], p[-1] = -6.0, -3.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, steps + 1):
        z = p[-2] + np.bincount(sentence, p[x], len(sentence_sizes))
        harm = np.bincount(doc_of, _softplus(z), len(y)) + _softplus(p[-1])  # -log P(harmless)
        # d(-log likelihood)/d(harm): 1 where harmless, -exp(-harm) / (1 - exp(-harm)) where toxic
        slope = np.where(y > 0, -1.0 / np.expm1(np.maximum(harm, 1e-9)), 1.0) / len(y)
        by_sentence = slope[doc_of] / (1.0 + np.exp(-z))
        g = np.bincount(x, by_sentence[sentence], len(p))
        g[0] = 0.0
        g[-2], g[-1] = by_sentence.sum(), slope.sum() / (1.0 + np.exp(-p[-1]))
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p -= 0.1 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
        shrink = 0.1 * penalty * (t / steps) ** 2 / (np.sqrt(v[:-2] / (1 - 0.99**t)) + 1e-4)  # rising soft threshold: most words end at 0
        p[:-2] = np.sign(p[:-2]) * np.maximum(np.abs(p[:-2]) - shrink, 0.0)
    names = {int(column[i]): w for w, i in ids.items() if common[i]}
    return SentenceModel({w: float(p[c]) for c, w in names.items() if p[c]}, float(p[-2]))


def training_rows(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """At most ``max_docs`` labelled documents (text, toxic) outside the held-out fifth.

    A document labelled more than once counts as toxic if any label says so; null labels
    and ids are left out, and of repeated documents one text is taken.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null").where(~held_out())
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic")


def held_out():
    """Whether a document belongs to the fifth that no label is learned from (never for a null id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> SentenceModel:
    """Fit a model on a bounded sample, which is all that reaches the calling process."""
    return fit((r.text, int(r.toxic > 0)) for r in training_rows(docs, labels, max_docs).toLocalIterator())


def with_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with ``toxicity``: the document's score and its offending sentences.

    ``toxicity.offending`` lists start, end (code points, end exclusive) and probability of
    every sentence that is toxic by itself with a probability of at least one half. Null
    and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<struct<start: int, end: int, score: double>>")
    def udf(texts: pd.Series) -> pd.DataFrame:
        scores, found = [], []
        for text in texts:
            rows = shared.value.sentences(text)
            scores.append(document_score(z for _, _, z in rows))
            found.append([{"start": a, "end": b, "score": 1 / (1 + float(np.exp(-z)))} for a, b, z in rows if z >= 0])
        return pd.DataFrame({"score": scores, "offending": found})

    return docs.withColumn("toxicity", udf(F.col("text")))


def score_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted and the offending sentences.

    Repeated rows are scored as often as they come; columns of ``docs`` other than doc_id
    and text are ignored.
    """
    scored = with_toxicity(docs.select("doc_id", "text"), train(docs, labels, max_docs))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.offending",
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores below one half."""
    return with_toxicity(docs, train(docs, labels)).where("toxicity.score < 0.5").select(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
