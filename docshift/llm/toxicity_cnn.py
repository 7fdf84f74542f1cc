"""Toxicity scores from a small convolutional text classifier, trained here with numpy.

Words are hashed to rows of an embedding table, the whole word to one and its first
letters to another, so unseen forms of a known stem are recognised.  Filters over one, two and three
neighbouring words look for patterns, max pooling keeps each filter's strongest
answer anywhere in the text, and a logistic layer turns these into a score.  As only
the strongest place counts, one toxic passage in a long clean text is enough.

Each filter is a sum of one product per word, so a trained model is a single table
with the products of every hashed word: scoring needs lookups and additions only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 15, 12, 8, (1, 2, 3)
#: Columns of the product table for each place of each filter width.
PLACES = [(width, place) for width in WIDTHS for place in range(width)]
#: The classifier is fitted on at most this many labelled documents of each class.
TRAINING_DOCUMENTS = 2_500
EPOCHS, BATCH, RATE = 8, 128, 0.01
_AROUND = b" .,;:!?\"'()[]{}<>*_-"


#: Letters at a word's start that have a row of their own.
STEM = 4


class _Buckets(dict):
    """Both rows of each word as one number: A-Z lower-cased and punctuation around it dropped."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 300_000:
            self.clear()
        plain = word.strip(_AROUND).lower()
        stem = b"^" + plain.decode("utf-8")[:STEM].encode("utf-8")
        rows = [xxhash.xxh3_64_intdigest(part) % BUCKETS for part in (plain, stem)]
        value = self[word] = rows[0] << 32 | rows[1]
        return value


_BUCKETS = _Buckets()


def hashed_words(text: str | None) -> np.ndarray:
    """Two rows of the table for each word of a whole text; one shorter than the widest filter is padded with row 0."""
    words = (text or "").encode("utf-8").split()
    found = np.fromiter(map(_BUCKETS.__getitem__, words), np.int64, len(words))
    return np.concatenate([found, np.zeros(max(0, max(WIDTHS) - len(found)), np.int64)]).view(np.int32).reshape(-1, 2)


@dataclass
class Model:
    """Products of hashed words and filters, the filters' biases, and the logistic layer."""

    products: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    offset: float

    def pooled(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest answer of each filter, and the word where it starts; long texts go in blocks."""
        best, where = np.full(len(self.biases), -np.inf, np.float32), np.zeros(len(self.biases), np.int64)
        overlap = max(WIDTHS) - 1
        for at in range(0, max(1, len(words) - overlap), 20_000):
            part = words[at : at + 20_000 + overlap]
            each = self.products[part[:, 0]] + self.products[part[:, 1]]
            column = filters = 0
            for width in WIDTHS:
                n = len(each) - width + 1
                total = each[:n, column : column + FILTERS]
                for place in range(1, width):
                    start = column + place * FILTERS
                    total = total + each[place : place + n, start : start + FILTERS]
                top = total.argmax(axis=0)
                value, part = total[top, range(FILTERS)], slice(filters, filters + FILTERS)
                where[part] = np.where(value > best[part], top + at, where[part])
                best[part] = np.maximum(value, best[part])
                column, filters = column + width * FILTERS, filters + FILTERS
        return np.maximum(0, best + self.biases), where

    def score(self, words: np.ndarray) -> float:
        logit = float(self.pooled(words)[0] @ self.weights + self.offset)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 3) -> Model:
    """Fit a model to hashed texts with labels 0 and 1.

    The first number of each word's embedding starts as the logarithm of how much more often
    it occurs in toxic texts, and one filter of a single word starts by reading it; all others
    start at random.  Both classes have the same weight in the loss.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, np.float32)
    share = toxic.mean() if len(toxic) else 0.0
    seen = np.full((2, BUCKETS), 0.5)
    for words, label in zip(texts, toxic):
        seen[int(label), np.unique(words)] += 1
    rates = seen / (np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]]) + 1)
    reliable = seen.sum(axis=0) / (seen.sum(axis=0) + 5)  # rare words start near 0
    embedding = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    embedding[:, 0] = np.log(rates[1] / rates[0]) * reliable / 2  # each word has two rows
    kernels = {p: rng.normal(0, 0.1, (SIZE, FILTERS)).astype(np.float32) for p in PLACES}
    kernels[PLACES[0]][0, 0] = 1
    n = FILTERS * len(WIDTHS)
    model = Model(np.empty((BUCKETS, 0)), np.zeros(n, np.float32), rng.normal(0, 0.1, n).astype(np.float32), -2.0)
    model.weights[0] = 1
    if not 0 < share < 1:  # nothing to tell apart
        model.products = np.zeros((BUCKETS, len(PLACES) * FILTERS), np.float32)
        model.offset = 3.0 if share else -3.0
        return model

    def products() -> np.ndarray:
        return np.hstack([embedding @ kernels[p] for p in PLACES])

    for epoch in range(EPOCHS):
        order, rate = rng.permutation(len(texts)), RATE * (1 - epoch / EPOCHS)
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            model.products = products()
            for i in batch:
                words = texts[i]
                values, where = model.pooled(words)
                guess = 1 / (1 + np.exp(-np.clip(values @ model.weights + model.offset, -30, 30)))
                error = (guess - toxic[i]) * (0.5 / share if toxic[i] else 0.5 / (1 - share))
                back = rate * error * model.weights * (values > 0)  # only the strongest places learn
                model.weights -= rate * (error * values + 1e-3 * model.weights)
                model.offset -= rate * error
                model.biases -= back
                for place_index, (width, place) in enumerate(PLACES):
                    part = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
                    rows, kernel = words[where[part] + place], kernels[PLACES[place_index]]
                    change = back[part, None] * kernel.T
                    kernel -= embedding[rows].sum(axis=1).T * back[part]
                    np.subtract.at(embedding, rows, change[:, None])
    model.products = products()
    return model


def best_threshold(scores: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best F1 value; 0.5 where a class is missing."""
    if not 0 < toxic.sum() < len(toxic):
        return 0.5
    order = np.argsort(-scores)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    at = int(f1.argmax())
    after = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((scores[order[at]] + after) / 2)


def training_sample(docs: DataFrame, labels: DataFrame, usable: Column, most: int) -> pd.DataFrame:
    """At most ``most`` labelled documents of each class, chosen by a hash of their id: hashed words, label and language."""
    chosen = labels.filter(usable & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    of = lambda label: chosen.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    hashed = F.pandas_udf(lambda texts: texts.map(lambda t: hashed_words(t).ravel(), na_action=None), "array<int>")
    sample = docs.select("doc_id", "text", "lang").join(F.broadcast(of(0).union(of(1))), "doc_id")
    return sample.select("doc_id", "toxic", "lang", hashed("text").alias("words")).toPandas().sort_values(["doc_id", "toxic"], ignore_index=True)


def fit(docs: DataFrame, labels: DataFrame, usable: Column, most: int = TRAINING_DOCUMENTS) -> tuple[Model, dict[str, float]]:
    """A model and a threshold for each language, from labelled documents for which ``usable`` holds.

    A fifth of the sample is left out of a first training to calibrate: the scores of the final
    model are moved so that 0.5 separates best over all, and each language gets the threshold that
    separates its own documents best, pulled towards 0.5 where it has few.
    """
    sample = training_sample(docs, labels, usable, most)
    texts, toxic = [np.asarray(w, np.int32).reshape(-1, 2) for w in sample.words], sample.toxic.to_numpy(np.float32)
    aside = np.arange(len(sample)) % 5 == 4
    trial = train([t for t, a in zip(texts, aside) if not a], toxic[~aside])
    scores = np.array([trial.score(t) for t, a in zip(texts, aside) if a])
    middle = min(0.95, max(0.05, best_threshold(scores, toxic[aside])))
    move = np.log(middle / (1 - middle))
    moved = 1 / (1 + np.exp(-(np.log(np.clip(scores, 1e-9, 1 - 1e-9) / np.clip(1 - scores, 1e-9, 1)) - move)))
    thresholds = {}
    for lang in sample.lang.dropna().unique():
        own = (sample.lang[aside] == lang).to_numpy()
        positive = toxic[aside][own].sum()
        thresholds[lang] = float((positive * best_threshold(moved[own], toxic[aside][own]) + 10 * 0.5) / (positive + 10))
    model = train(texts, toxic)
    model.offset -= move
    return model, thresholds


def score_documents(docs: DataFrame, model: Model, thresholds: dict[str, float], key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``key``, ``score`` of each whole text from 0 to 1, and ``flagged`` by the threshold of its language.

    The score depends on the text alone; null and empty texts get the score of a text without
    words.  A language without a threshold of its own, or none, has 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few megabytes, whatever the input

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shared.value.score(hashed_words(t)), na_action=None).astype(float)

    least = F.lit(0.5)
    for name, value in sorted(thresholds.items()):
        least = F.when(F.col("l") == name, value).otherwise(least)
    found = docs.select(F.col(key), F.col(lang).alias("l"), scored(text).alias("score"))
    return found.select(key, "score", (F.col("score") >= least).alias("flagged"))
