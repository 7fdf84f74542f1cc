"""Conversations, personal data and toxicity against plain versions of the same work.

All texts, addresses and numbers below are made up for the tests.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from docshift.llm import chat_trees, pii_spans
from docshift.llm import toxicity_cnn as cnn


def _sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_conversations_are_read_back_as_they_were(spark):
    rng = random.Random(4)
    bits = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "[", "\n", "s>", " hello ", "é", "😀", ""]
    text = lambda: rng.choice([None, "", "".join(rng.choices(bits, k=rng.randrange(8)))])
    roles = ["user", "assistant", "assistant", "system", "a\\b\nc", "", None]
    rows = [(c, rng.choice([None, *range(9)]), rng.choice(roles), text(), "x") for c in range(60) for _ in range(rng.randrange(1, 9))]
    rows += rows[:20]  # repeated rows are turns of their own
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string")
    found = chat_trees.conversation_digests(chat_trees.format_trees(chat_trees.as_messages(df), None)).collect()

    order = lambda r: (r[1] is None, r[1] or 0, r[2] is not None, (r[2] or "").encode(), r[3] is not None, (r[3] or "").encode())
    expected = {}
    for c in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == c), key=order)]
        loss = "".join(t for role, t in turns if role == "assistant")
        expected[c] = (len(turns), _sha("".join(f"{role}\n{t}\n" for role, t in turns)), len(loss), _sha(loss))
    assert {r.leaf.c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected
    assert len(found) == len(expected)
    assert chat_trees.conversation_digests(chat_trees.format_trees(chat_trees.as_messages(df.limit(0)))).count() == 0


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_identifiers(text):
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m)]


def test_every_kind_of_identifier_is_counted_and_placed(spark):
    rng = random.Random(8)
    bits = [
        "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "1", "0", " ", "-", ".", "+", "(", ")", "+49 (30) 123-45.67",
        "+1234567", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "a.b@c-d.example", "@", "word", "\n", "é", "😀", "７",
    ]
    texts = [None, "", *["".join(rng.choices(bits, k=rng.randrange(1, 14))) for _ in range(3000)], "x " * 200_000 + "a@b.example"]
    df = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = {r.doc_id: r for r in pii_spans.find_identifiers(df).collect()}
    assert len(rows) == len(texts)
    seen = set()
    for i, text in enumerate(texts):
        expected = _plain_identifiers(text or "")
        seen |= {k for k, _, _ in expected}
        counts = tuple(sum(k == kind for k, _, _ in expected) for kind in ("email", "ip", "card", "phone"))
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == counts, text
        assert rows[i].plain == ",".join(f"{k}:{a}:{b}" for k, a, b in expected), text
        assert set(filter(None, rows[i].plain.split(","))) <= set(rows[i].spans.split(","))
    assert seen == {"email", "ip", "card", "phone"}


def test_filters_are_pooled_as_by_a_plain_convolution():
    rng = np.random.default_rng(3)
    n = cnn.FILTERS * len(cnn.WIDTHS)
    model = cnn.Model(rng.normal(size=(cnn.BUCKETS, len(cnn.PLACES) * cnn.FILTERS)).astype(np.float32), rng.normal(size=n).astype(np.float32), np.ones(n, np.float32), 0.0)
    for length in (3, 50, 45_003):  # the longest one takes several blocks
        words = rng.integers(0, cnn.BUCKETS, (length, 2)).astype(np.int32)
        each = model.products[words].sum(axis=1).reshape(length, len(cnn.PLACES), cnn.FILTERS)
        best = []
        for width in cnn.WIDTHS:
            at = [cnn.PLACES.index((width, place)) for place in range(width)]
            best.append(sum(each[p : length - width + 1 + p, at[p]] for p in range(width)).max(axis=0))
        assert model.pooled(words)[0] == pytest.approx(np.maximum(0, np.concatenate(best) + model.biases), abs=1e-4)


def test_toxicity_is_learnt_from_usable_labels_alone(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioustnrl", k=5)) for _ in range(300)]
    rows = []
    for i in range(900):
        text = rng.choices(words, k=rng.randrange(5, 40))
        if i % 3 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["zgrumpf", "zgrumpfer", "zgrumpfs"]))  # an insult made up here
        rows.append((i, " ".join(text), rng.choice(["en", "de", None]), int(i % 3 == 0)))
    docs = spark.createDataFrame([(i, t, lang, 0.5) for i, t, lang, _ in rows] + [(1000, None, "en", 0.0), (1001, "", "xx", 0.0)], "doc_id long, text string, lang string, score double")
    usable = F.col("doc_id") % 5 != 0
    wrong = [(i, y if i % 5 else 1 - y) for i, _, _, y in rows]  # those that may not be used are false
    labels = spark.createDataFrame(wrong + [(None, 1), (3, None)], "doc_id long, toxic int")
    model, thresholds = cnn.fit(docs, labels, usable)
    again, _ = cnn.fit(docs, labels.filter(usable), F.lit(True))
    assert np.array_equal(model.products, again.products) and model.offset == again.offset
    assert set(thresholds) <= {"en", "de"} and all(0 < t < 1 for t in thresholds.values())
    scored = {r.doc_id: r for r in cnn.score_documents(docs, model, thresholds).collect()}
    assert len(scored) == len(rows) + 2 and scored[1000].score == scored[1001].score < 0.5
    held_out = [(scored[i].score >= 0.5) == bool(y) for i, _, _, y in rows if i % 5 == 0]
    assert sum(held_out) >= 0.95 * len(held_out)
    for i, _, lang, _ in rows:
        assert scored[i].flagged == (scored[i].score >= thresholds.get(lang, 0.5))
