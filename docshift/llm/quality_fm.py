"""Quality scores from a factorisation machine, trained here with numpy.

A text is described by features of three kinds: its hashed words, statistics of its
structure (letters, signs, lines, repetitions) and numbers from other columns, both cut into
ranges.  The model adds a weight for each feature and one for each pair of features.  A pair's weight is the
product of two short vectors, so pairs never seen in training have one too, and the sum over all
pairs needs no loop over them: it is half of the squared sum of the features' vectors less the sum of
their squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.words import HASHES, scrambled

#: Rows of the word table, ranges of each statistic, and length of the features' vectors.
BUCKETS, RANGES, RANK = 1 << 14, 16, 8
#: The classifier is fitted on at most this many labelled documents of each class.
TRAINING_DOCUMENTS = 2_500
EPOCHS, RATE, DECAY = 5, 0.05, 1e-4
#: The score that separates the classes best.
THRESHOLD = 0.3

_KINDS = np.full(256, 6, np.uint8)  # other signs
for _kind, _chars in enumerate((b" \t\r\x0b\x0c", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?!")):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = 2  # bytes of letters beyond ASCII, as a rule
STATISTICS = 12


def statistics_of(text: str, data: bytes, words: np.ndarray) -> list[float]:
    """Numbers that describe how a text is built, from the text, its bytes and the hashes of its words."""
    _, breaks, small, capital, digits, marks, signs = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=7).tolist()
    n, size = max(1, len(words)), max(1, len(data))
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = scrambled(words[:-1]) + words[1:]
    return [
        len(words),
        (small + capital) / n,
        capital / max(1, small + capital),
        digits / size,
        marks / n,
        signs / n,
        len(words) / max(1, len(lines)),
        breaks / n,
        len(set(lines)) / max(1, len(lines)),
        len(np.unique(words)) / n,
        len(np.unique(pairs)) / max(1, len(pairs)),
        text.count("!") / n,
    ]


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Rows of a whole text's words in the table, their values, and the text's statistics."""
    text = text or ""
    data = text.encode("utf-8")
    words = HASHES.of(data.lower().split())
    rows, counts = np.unique(words & np.uint64(BUCKETS - 1), return_counts=True)
    values = np.log1p(counts)
    return rows.astype(np.int32), (values / max(1e-9, np.sqrt(values @ values))).astype(np.float32), statistics_of(text, data, words)


@dataclass
class Model:
    """Weights and vectors of all features, the borders of each statistic's ranges, and an offset."""

    borders: list[np.ndarray]
    weights: np.ndarray
    vectors: np.ndarray
    offset: float = 0.0

    def features(self, rows: np.ndarray, values: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All features of a text: its words and one for the range of each statistic; a missing number has a range of its own."""
        ranges = [RANGES - 1 if np.isnan(s) else int(b.searchsorted(s)) for b, s in zip(self.borders, statistics)]
        own = BUCKETS + np.arange(len(ranges)) * RANGES + ranges
        return np.concatenate([rows, own]), np.concatenate([values, np.ones(len(own), np.float32)])

    def logit(self, rows: np.ndarray, values: np.ndarray) -> float:
        each = values[:, None] * self.vectors[rows]
        total = each.sum(axis=0)
        return float(self.offset + self.weights[rows] @ values + (total @ total - (each * each).sum()) / 2)


def probability(logit: float | np.ndarray) -> float | np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], good: np.ndarray, seed: int = 11) -> Model:
    """Fit a model to ``(rows, values, statistics)`` of texts with labels 0 and 1, which weigh the same in total."""
    rng = np.random.default_rng(seed)
    numbers = np.array([s for _, _, s in texts], float) if texts else np.zeros((0, STATISTICS))
    known = [column[~np.isnan(column)] for column in numbers.T]
    borders = [np.unique(np.quantile(c, np.linspace(0, 1, RANGES)[1:-1])) if len(c) else np.zeros(0) for c in known]
    size = BUCKETS + RANGES * len(borders)
    model = Model(borders, np.zeros(size, np.float32), rng.normal(0, 0.05, (size, RANK)).astype(np.float32))
    share = good.mean() if len(good) else 0.5
    if not 0 < share < 1:  # nothing to tell apart
        model.vectors[:] = 0
        model.offset = 3.0 if share else -3.0
        return model
    described = [model.features(*text) for text in texts]
    seen_weights, seen_vectors = np.full(size, 1e-2, np.float32), np.full((size, RANK), 1e-2, np.float32)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(described)):
            rows, values = described[i]
            error = (probability(model.logit(rows, values)) - good[i]) * (0.5 / share if good[i] else 0.5 / (1 - share))
            weights, vectors = model.weights[rows], model.vectors[rows]
            each = values[:, None] * vectors
            # steps shrink with the steps that a feature has already made
            step = error * values + DECAY * weights
            seen_weights[rows] += step * step
            model.weights[rows] = weights - RATE * step / np.sqrt(seen_weights[rows])
            step = error * values[:, None] * (each.sum(axis=0) - each) + DECAY * vectors
            seen_vectors[rows] += step * step
            model.vectors[rows] = vectors - RATE * step / np.sqrt(seen_vectors[rows])
            model.offset -= RATE * 0.1 * error
    return model


def best_border(logits: np.ndarray, good: np.ndarray) -> float:
    """The logit that separates the classes with the fewest errors, each class weighing the same; 0 where one is missing."""
    if not 0 < good.sum() < len(good):
        return 0.0
    order = np.argsort(logits)
    found = np.where(good[order] == 1, -1 / good.sum(), 1 / (len(good) - good.sum())).cumsum()
    at = np.flatnonzero(found[:-1] == found[:-1].max())
    return float(logits[order[at[len(at) // 2]]] + logits[order[at[len(at) // 2] + 1]]) / 2


def other_numbers(columns: tuple[str, ...]) -> Column:
    """Numbers of other columns as one array; what is not a number is null."""
    return F.array(*[F.col(c).try_cast("double") for c in columns]).cast("array<double>")


def fit(
    docs: DataFrame, labels: DataFrame, usable: Column, most: int = TRAINING_DOCUMENTS, label: str = "quality",
    key: str = "doc_id", text: str = "text", numbers: tuple[str, ...] = ("n_chars",),
) -> Model:
    """A model from labelled documents for which ``usable``, a condition on ``labels``, holds.

    At most ``most`` documents of each class are used, chosen by a hash of their id.  Rows without an
    id or a label of 0 or 1 are left out; an id with both labels counts for both.  ``numbers`` names
    other columns of ``docs`` to learn from.  A fifth of the sample is left out of a first training, to
    find the border that separates it best; scores are moved so that it becomes ``THRESHOLD``.
    """
    describe = F.pandas_udf(
        lambda texts: pd.DataFrame([word_features(t) for t in texts], columns=["rows", "values", "statistics"]),
        "rows array<int>, values array<float>, statistics array<double>",
    )
    chosen = labels.filter(usable & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("good")).distinct()
    of = lambda value: chosen.filter(F.col("good") == value).orderBy(F.xxhash64(key), key).limit(most)
    wanted = docs.select(key, F.col(text).alias("t"), other_numbers(numbers).alias("more")).join(F.broadcast(of(0).union(of(1))), key)
    sample = wanted.select(key, "good", "more", describe("t").alias("d")).select(key, "good", "more", "d.*").toPandas()
    sample = sample.sort_values([key, "good"], ignore_index=True)
    texts = [(r, v, np.append(s, np.asarray(m, float))) for r, v, s, m in zip(sample.rows, sample["values"], sample.statistics, sample.more)]
    good = sample.good.to_numpy(np.float32)
    aside = np.arange(len(texts)) % 5 == 4
    trial = train([t for t, a in zip(texts, aside) if not a], good[~aside])
    logits = np.array([trial.logit(*trial.features(*t)) for t, a in zip(texts, aside) if a])
    model = train(texts, good)
    model.offset += np.log(THRESHOLD / (1 - THRESHOLD)) - best_border(logits, good[aside])
    return model


def score_documents(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text", numbers: tuple[str, ...] = ("n_chars",)) -> DataFrame:
    """``key`` and ``score`` of each whole text, from 0 to 1; higher means that label 1 is likelier.

    ``numbers`` must be those that the model was fitted with.  Null texts count as empty; empty
    texts have a score too.  Each row is scored by itself, repeated or not; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # under a megabyte, whatever the input

    @F.pandas_udf("double")
    def scored(texts: pd.Series, more: pd.Series) -> pd.Series:
        fitted, found = shared.value, []
        for t, m in zip(texts, more):
            rows, values, statistics = word_features(t)
            found.append(probability(fitted.logit(*fitted.features(rows, values, [*statistics, *np.asarray(m, float)]))))
        return pd.Series(found, dtype=float)

    return docs.select(F.col(key), scored(F.col(text), other_numbers(numbers)).alias("score"))
