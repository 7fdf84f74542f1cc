"""The factorisation machine against a plain sum over pairs, and its scores on texts held out."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from docshift.llm import quality_fm as fm


def made_up_text(rng, good):
    """Invented sentences; bad ones shout, carry signs or repeat themselves."""
    words = ["".join(rng.choice("aeioustnrl") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 90))]
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.randrange(3)
    return (" ".join(w.upper() + "!!" for w in words), " ".join(w + "$%#" for w in words), " ".join(words[:4] * 20))[kind]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, i % 3 > 0), int(i % 3 > 0), "x") for i in range(900)]
    docs = spark.createDataFrame([(i, t, str(len(t)), s) for i, t, _, s in rows], "doc_id long, text string, n_chars string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rows] + [(0, 0), (5, None), (None, 1), (10_000, 1)], "doc_id long, quality int")
    return docs, labels


def test_pairs_are_summed_in_linear_time():
    rng = np.random.default_rng(1)
    model = fm.Model([], rng.normal(size=50), rng.normal(size=(50, 4)), 0.3)
    rows, values = np.array([3, 8, 9, 40]), rng.normal(size=4)
    plain = 0.3 + sum(model.weights[r] * v for r, v in zip(rows, values))
    plain += sum(model.vectors[rows[i]] @ model.vectors[rows[j]] * values[i] * values[j] for i in range(4) for j in range(i))
    assert model.logit(rows, values) == pytest.approx(plain)


def test_held_out_texts_are_told_apart(corpus):
    docs, labels = corpus
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fm.fit(docs, labels, ~held_out)
    found = fm.score_documents(docs, model).filter(held_out).collect()
    assert len(found) > 100
    right = [(r.score >= fm.THRESHOLD) == (r.doc_id % 3 > 0) for r in found]
    assert np.mean(right) > 0.95
    again = {r.doc_id: r.score for r in fm.score_documents(docs.repartition(3), model).collect()}
    assert all(again[r.doc_id] == r.score for r in found)


def test_held_out_labels_change_nothing(corpus):
    docs, labels = corpus
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    turned = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    models = [fm.fit(docs, each, ~held_out, most=60) for each in (labels, turned)]
    assert (models[0].weights == models[1].weights).all() and models[0].offset == models[1].offset


def test_odd_texts_and_missing_classes(spark, corpus):
    docs, labels = corpus
    odd = spark.createDataFrame([(1, None, None), (1, "", "x"), (None, "a " * 400_000, "7"), (2, "😀", "1e9"), (2, "😀", "1e9")], "doc_id long, text string, n_chars string")
    for chosen in (labels, labels.filter("quality = 1"), labels.filter("quality = 0"), labels.limit(0)):
        model = fm.fit(docs, chosen, F.lit(True), most=40)
        scores = [r.score for r in fm.score_documents(odd, model).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[3] == scores[4]
    assert fm.score_documents(odd.limit(0), model).count() == 0
    assert fm.score_documents(odd, fm.fit(docs, labels, F.lit(True), most=40, numbers=()), numbers=()).count() == 5
