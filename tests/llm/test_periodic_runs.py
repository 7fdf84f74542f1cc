"""Periodic runs against a plain search over all starts and periods."""

import hashlib
import random

import numpy as np
import pytest

from docshift.llm import periodic_runs as pr


def plain_runs(words, repeats=4, least=6):
    """Every maximal stretch by its smallest period, straight from the definition."""
    n, found = len(words), {}
    for period in range(1, n // repeats + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, repeats * period):
                found.setdefault((start, length), period)  # smaller periods come first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def texts():
    rng = random.Random(5)
    yield from ([], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 400, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"])
    for _ in range(1500):
        words = [rng.choice("ab" if rng.random() < 0.5 else "abcdefgh") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            unit = [rng.choice("abc") for _ in range(rng.randrange(1, 40))]
            words += (unit * rng.randrange(2, 9))[: rng.randrange(1, 300)] + [rng.choice("abc")] * rng.randrange(3)
        yield words


def test_runs_equal_a_plain_search():
    for words in texts():
        numbers = pr.numbered([w.encode() for w in words])
        assert pr.periodic_runs(numbers) == plain_runs(words), words
        assert pr.periodic_runs(numbers, repeats=3, least=10) == plain_runs(words, 3, 10), words


def test_fewer_than_three_repeats_are_refused():
    with pytest.raises(ValueError):
        pr.periodic_runs(np.arange(10), repeats=2)


def test_long_text_with_a_long_period():
    unit = [b"%d" % i for i in range(70_000)]
    words = [b"x", *unit * 4, b"y", *[b"z"] * 300_000]
    assert pr.periodic_runs(pr.numbered(words)) == [(1, 280_000, 70_000), (280_002, 300_000, 1)]


def test_collapsed_documents(spark):
    # made-up texts: a null, an empty one, a repeated row, overlapping runs, a null key and a no-break space, which parts no words
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one two three"), (4, "one two three"),
        (5, "so a\tb a b  a b\na b end"), (None, "no no no no no no\u00a0no no"), (6, "é " * 9 + "x y " * 5),
    ]
    docs = spark.createDataFrame([(k, t, "other") for k, t in rows], "doc_id long, text string, runs string")
    found = pr.collapse_runs(docs)
    by_key = {r.doc_id: r for r in found.collect()}
    assert found.count() == len(rows)
    assert [by_key[k].collapsed for k in (1, 2, 3, 4, 5)] == ["", "", "", "one two three", "so a b end"]
    assert by_key[5].strongest.asDict() == {"start": 1, "length": 8, "period": 2}
    assert by_key[6].collapsed == "é x y" and [r.period for r in by_key[6].runs] == [1, 2]
    assert by_key[None].runs == [] and by_key[4].strongest is None
    digests = {r.doc_id: r for r in pr.run_digests(found).collect()}
    assert digests[6].runs_sha256 == hashlib.sha256(b"0,9,1\n9,10,2\n").hexdigest()
    assert (digests[6].n_runs, digests[6].start, digests[6].exponent_milli) == (2, 0, 9000)
    empty = hashlib.sha256(b"").hexdigest()
    assert (digests[1].n_runs, digests[1].length, digests[1].runs_sha256, digests[1].collapsed_sha256) == (0, None, empty, empty)
    assert pr.collapse_runs(docs.limit(0)).count() == 0
