"""Passages that repeat the same few words over and over, found and collapsed.

A run is a stretch of words that repeats with a period: words one period apart are
equal.  On the diagonal of that lag, the text agrees with itself over the run's length
less one period.  That overlap is long enough to hold a whole k-gram, so runs are found
by seeds that are extended:

1. Every k-gram of the document gets a number, equal k-grams the same one.
2. Each occurrence is paired with the next one of the same k-gram.  Where their lag is
   at most k, the first is a seed of a run with that period.  No period that is a
   repetition of a shorter one comes up, as the shorter one has a nearer occurrence.
3. A seed is extended to both sides as far as words one lag apart agree.  A table keeps
   how far each lag is covered, so other seeds of the same run are passed over.

Longer periods guarantee a longer overlap, so k doubles from pass to pass, and each
pass looks for the lags between its k and the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least this often, and has at least this many words.
LEAST_REPEATS, LEAST_WORDS = 4, 6

RUN = "struct<start: long, length: long, period: long>"


def numbered(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words have equal numbers."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def longer_grams(grams: np.ndarray, k: int, longer: int) -> np.ndarray:
    """Numbers of all grams of ``longer`` words, at most ``2 * k``, from those of ``k`` words."""
    apart = longer - k
    pairs = grams[: len(grams) - apart] * (grams.max() + 1) + grams[apart:]
    return np.unique(pairs, return_inverse=True)[1]


def seeds(grams: np.ndarray, shortest: int, longest: int) -> Iterator[tuple[int, int]]:
    """``(position, lag)`` where a gram comes again after ``shortest`` to ``longest`` words and not before."""
    order = np.argsort(grams, kind="stable")
    lags = np.diff(order)
    again = (np.diff(grams[order]) == 0) & (lags >= shortest) & (lags <= longest)
    at = order[:-1][again]
    first = np.argsort(at)
    return zip(at[first].tolist(), lags[again][first].tolist())


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays share."""
    n, at, step = min(len(a), len(b)), 0, 32
    while at < n:
        end = min(n, at + step)
        differ = np.flatnonzero(a[at:end] != b[at:end])
        if len(differ):
            return at + int(differ[0])
        at, step = end, step * 2
    return n


def periodic_runs(words: np.ndarray, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers, by start and period.

    A run has at least ``repeats`` times its period (3 or more) and ``least`` words.  Its period is
    the smallest that it has, and no neighbouring word continues it.
    """
    if repeats < 3:
        raise ValueError("runs are found from three repeats on")
    # the overlap of a run with period q is at least this long for every q
    k = min(max(least - q, (repeats - 1) * q) for q in range(1, least + 1))
    if len(words) < max(least, repeats, k):
        return []
    grams, size = words, 1
    found, shortest = [], 1
    while repeats * shortest <= len(words):
        while size < k:
            longer = min(2 * size, k)
            grams, size = longer_grams(grams, size, longer), longer
        if grams.max() + 1 == len(grams):
            break  # no gram of this length comes twice, so no longer one does
        covered: dict[int, int] = {}
        for at, lag in seeds(grams, shortest, k):
            if at < covered.get(lag, 0):
                continue
            start = at - agreement(words[:at][::-1], words[: at + lag][::-1])
            covered[lag] = end = at + agreement(words[at:], words[at + lag :])
            length = end - start + lag
            if length >= max(least, repeats * lag):
                found.append((start, length, lag))
        shortest, k = k + 1, 2 * k
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that are left when each run keeps its first period only."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` lists the start (word number from 0), length and period of every run of the whole text,
    by start and period.  ``strongest`` is the one with the most repeats (ties: smallest start, then
    period), null without runs.  ``collapsed`` has the words, joined by one space, that no run holds
    after its first period.  Null texts and texts without words have no runs and an empty
    ``collapsed``.  Repeated rows and null keys are kept as they are; other columns are not read.
    """

    @F.pandas_udf(f"runs array<{RUN}>, top int, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            words = (t or "").encode("utf-8").split()
            runs = periodic_runs(numbered(words), repeats, least)
            top = min(range(len(runs)), key=lambda i: (-Fraction(*runs[i][1:]), *runs[i]), default=-1)
            left = b" ".join(without_repeats(words, runs)).decode("utf-8")
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs], top, left))
        return pd.DataFrame(rows, columns=["runs", "top", "collapsed"])

    found = docs.select(F.col(key), collapse(F.col(text)).alias("c"))
    return found.select(key, "c.runs", F.get("c.runs", F.col("c.top")).alias("strongest"), "c.collapsed")


def run_digests(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Fixed-size columns of ``collapse_runs``: the number of runs, the strongest one, and SHA-256 digests.

    ``exponent_milli`` is how often the strongest run repeats, in thousandths, rounded down.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return collapsed.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
