"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from docshift.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts):
    """Every word's expected row, by comparing it with every other."""
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, rows = {}, {}
    for w, n in words.items():
        near = sorted((-words[v], v) for v in words if one_edit(w, v))
        if near and -near[0][0] >= 10 * n:
            forms[w] = near[0][1]
        rows[w] = (n, len(near))
    for w, (n, n_near) in rows.items():
        root = w
        while root in forms:
            root = forms[root]
        rows[w] = (forms.get(w), root, n, n_near, words.get(forms.get(w)))
    return rows


def made_up_texts():
    """Invented words with misspellings of misspellings, ties, doubled letters, accents and very long words."""
    rng = random.Random(8)
    stems = ["".join(rng.choice("abeéÉßÿz") for _ in range(rng.randrange(6, 12))) for _ in range(40)]
    words = []
    for stem in stems:
        word, n = stem, 300
        while n:
            words += [word] * n
            at = rng.randrange(len(word))
            word, n = word[:at] + rng.choice(["", "a", "b", "ÿ", word[at] * 2]) + word[at + 1 :], n // rng.choice([3, 10, 12])
    long = "Langeswort" * 600
    words += [long] * 20 + [long[:-1], long[:3000] + "x" + long[3001:]] * 2 + ["aaaaaaa", "aaaaaaaa", "Aaaaaaaaa"] * 3
    rng.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "1234 short", "strássenĀtafel, x-ray"]


@pytest.mark.parametrize("limits", [{}, {"filter_words": 8, "broadcast_bytes": 2000}])
def test_variants_equal_a_comparison_of_all_words(spark, limits):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = {r.word: tuple(r)[1:] for r in sv.spelling_variants(docs, **limits).collect()}
    expected = plain_variants(texts)
    assert found == expected
    assert any(form and form != root for form, root, *_ in expected.values())  # some forms have forms themselves


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("few words",)], "text string")
    assert sv.spelling_variants(docs).collect() == []
    assert sv.spelling_variants(docs.limit(0)).collect() == []


def test_hashes_of_edits_follow_from_the_word():
    words = ["lettered", "aabbccdd", "àéîõüßzz"]
    for edits in (sv.shorter, sv.replaced):
        made = {}
        for rows, places, codes, hashes in edits(sv.letters_of(words)):
            for row, place, code, h in zip(rows, places, codes, hashes):
                middle = "" if edits is sv.shorter else chr(code)
                made[words[row][:place] + middle + words[row][place + 1 :]] = h
        assert made
        assert (sv.word_hashes(pd.Series(list(made))).to_numpy().view(np.uint64) == np.array(list(made.values()))).all()
