"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is a bag of sentences. A sentence's probability is logistic in the weights of its
distinct words, where a word counts by its whole form and by its beginnings, so that inflected forms
share what is learnt. A document is toxic unless all of its sentences are clean (noisy-or). Weights
are trained from document labels alone; the sentence scores then locate the offending sentences.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The model is fitted on at most this many labelled documents of each class (clean, toxic), drawn by
# a hash of their ids.
SAMPLE = (5_000, 2_500)
# A feature gets a weight if it is in at least this many toxic training documents, and if chance
# would put it in so many of them with less than this probability, by the Chernoff bound.
LEAST_DOCS = 3
CHANCE = 1e-5
PASSES = 300
RATE = 0.05
PENALTY = 1e-4
SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
# Words whose weights a task remembers; it starts afresh when there are more.
REMEMBERED = 1_000_000


def features(word: str) -> list[str]:
    """A word and its beginnings of four to six letters, marked as such."""
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) >= n)]


class WordWeights(dict):
    """The summed feature weights of each word, resolved when it is first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = sum(self.weights.get(f, 0.0) for f in features(word))
        return found


class SentenceModel:
    """Weights by feature, and the log odds of a sentence without any of them."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.word = WordWeights(weights).__getitem__

    def sentences(self, text: str | None) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Where each sentence starts and ends, and its probability of being toxic."""
        text = text or ""
        ends = [*((m.start(), m.end()) for m in SENTENCE_END.finditer(text)), (len(text), len(text))]
        spans, odds, start = [], [], 0
        for end, after in ends:
            if end > start:
                spans.append((start, end))
                odds.append(sum(map(self.word, set(WORD.findall(text[start:end].lower())))))
            start = after
        return spans, 1 / (1 + np.exp(-np.clip(np.array(odds, float) + self.bias, -30, 30)))

    def document(self, text: str | None) -> float:
        """The noisy-or of the sentences' probabilities; 0 for a text without sentences."""
        odds = [sum(map(self.word, words)) for words in sentence_words(text)]
        return float(-np.expm1(-np.logaddexp(0.0, np.array(odds, float) + self.bias).sum()))


def training_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, label: str, most: tuple[int, int]
) -> DataFrame:
    """Labelled documents, at most ``most`` of class 0 and 1, drawn by a hash of their ids."""
    drawn = None
    for value in (0, 1):
        part = labels.where(F.col(label) == value).select(id_col, F.lit(value).alias("_label"))
        part = part.orderBy(F.xxhash64(id_col), id_col).limit(most[value])
        drawn = part if drawn is None else drawn.unionByName(part)
    return docs.join(F.broadcast(drawn), id_col)


def sentence_words(text: str | None) -> list[set[str]]:
    """The distinct lower-case words of each sentence."""
    return [set(WORD.findall(s)) for s in SENTENCE_END.split((text or "").lower()) if s]


def telling_features(texts: list[str | None], y: np.ndarray) -> list[str]:
    """Features that are in more toxic documents (``y`` 1) than chance would put them in."""
    toxic, clean = Counter(), Counter()
    for text in (t for t, label in zip(texts, y, strict=True) if label):
        toxic.update({f for w in set().union(*sentence_words(text)) for f in features(w)})
    toxic = {f: k for f, k in toxic.items() if k >= LEAST_DOCS}
    for text in (t for t, label in zip(texts, y, strict=True) if not label):
        clean.update({f for w in set().union(*sentence_words(text)) for f in features(w) if f in toxic})
    base, found = y.mean(), []
    for f, k in toxic.items():
        n = k + clean[f]
        if k / n > base:
            surprise = k * np.log(k / n / base) + (n - k) * np.log(max((1 - k / n) / (1 - base), 1e-300))
            if surprise > -np.log(CHANCE):
                found.append(f)
    return sorted(found)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    most: tuple[int, int] = SAMPLE,
) -> SentenceModel:
    """Train sentence weights from document labels (0 or 1) by gradient steps on the noisy-or.

    The sample's classes are weighted by their shares among ``labels``, so scores are
    probabilities over the corpus. Without labels of both classes, every sentence is clean.
    """
    counts = {r[0]: r[1] for r in labels.where(F.col(label).isin(0, 1)).groupBy(label).count().collect()}
    drawn = training_sample(docs.select(id_col, text), labels, id_col, label, most)
    rows = drawn.select("_label", text).collect()
    y = np.array([r[0] for r in rows], float)
    if len(counts) < 2 or len(set(y)) < 2:
        return SentenceModel({}, -30.0)

    texts = [row[1] for row in rows]
    index = {f: i for i, f in enumerate(telling_features(texts, y))}
    sentence, feature, owner = [], [], []
    for doc, text in enumerate(texts):
        for words in sentence_words(text):
            found = [i for w in words for f in features(w) if (i := index.get(f)) is not None]
            feature += found
            sentence += [len(owner)] * len(found)
            owner.append(doc)
    sentence, feature, owner = np.array(sentence, np.int32), np.array(feature, np.int32), np.array(owner, np.int32)

    importance = np.where(y == 1, counts[1] / max(y.sum(), 1), counts[0] / max((1 - y).sum(), 1))
    importance *= len(y) / importance.sum()
    w, moment, spread = np.zeros(len(index) + 1), np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    w[-1] = -5.0
    for step in range(1, PASSES + 1):
        z = np.bincount(sentence, w[feature], len(owner)) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        dirty = -np.expm1(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)))
        push = importance * np.where(y == 1, -(1 - dirty) / np.maximum(dirty, 1e-9), 1.0)
        slope = push[owner] * p
        gradient = np.append(np.bincount(feature, slope[sentence], len(index)), slope.sum()) / len(y)
        gradient[:-1] += PENALTY * w[:-1]
        moment = 0.9 * moment + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        w -= RATE * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return SentenceModel({x: float(w[i]) for x, i in index.items()}, float(w[-1]))


def score(docs: DataFrame, model: SentenceModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: each whole text's probability of being toxic; 0 for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return texts.map(SentenceModel(*shared.value).document).astype(float)

    return docs.withColumn(out, probability(F.coalesce(F.col(text), F.lit(""))))


def offending_sentences(
    docs: DataFrame, model: SentenceModel, id_col: str = "doc_id", text: str = "text", least: float = 0.5
) -> DataFrame:
    """The sentences whose own probability is ``least`` or more: id, start, end, sentence, score."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("array<struct<start:int,end:int,sentence:string,score:double>>")
    def locate(texts: pd.Series) -> pd.Series:
        scorer = SentenceModel(*shared.value)

        def found(text: str) -> list[dict]:
            spans, scores = scorer.sentences(text)
            return [
                {"start": a, "end": b, "sentence": text[a:b], "score": float(p)}
                for (a, b), p in zip(spans, scores, strict=True)
                if p >= least
            ]

        return texts.map(found)

    located = F.explode(locate(F.coalesce(F.col(text), F.lit("")))).alias("s")
    return docs.select(id_col, located).select(id_col, "s.*")
