"""Text quality rules judged host by host.

Some rules are certain enough to reject a document alone (too few words, mostly
repeated passages).  Others, such as many symbols or repeated lines, also hit
good pages now and then.  For these, failures are counted per host, each host's
failure rate is pulled towards the rate usual among all hosts by a beta prior
fitted to them, and the verdict is joined back: a document that breaks such a
rule is rejected where its host breaks it regularly, and kept as an exception on
an otherwise clean host.  A document that breaks no rule is always kept.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.words import HASHES, scrambled
from docshift.session import materialize

WHITE, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rules that reject a document by themselves.
BASE_RULE = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"
#: Rules whose failures count for the host: symbols per word, repeated lines, mean word length.
HOST_RULES = {
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars > 15 * n_words or word_chars < 2 * n_words",
}


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside windows of eight words that occur twice or more, the first time included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    h = HASHES.of(words)
    for step in (1, 2, 4):  # hashes of runs of two, four and eight words
        h = scrambled(h[:-step]) + h[step:]
    order = np.argsort(h, kind="stable")
    equal = h[order[1:]] == h[order[:-1]]
    if not equal.any():
        return 0
    starts = order[np.append(equal, False) | np.append(False, equal)]
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return int((np.cumsum(change) > 0).sum())


def measure(text: str) -> tuple[int, ...]:
    """The values named in ``MEASURES`` for one whole text."""
    words = text.encode("utf-8").split()
    lines = Counter(line for line in text.split("\n") if line.strip(WHITE))
    n_lines = lines.total()
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        n_lines,
        n_lines - len(lines),
        repeated_words(words),
    )


def measure_all(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t or "") for t in texts], columns=MEASURES, dtype="int64")


def host_rates(measured: DataFrame) -> DataFrame:
    """``(host, documents, rate_<rule>...)``: shrunk failure rates of every host.

    The prior of each rule is the beta distribution with the mean and variance of
    the hosts' raw rates; without any variance the overall rate holds for all.
    """
    fails = [F.sum(F.expr(f"int({rule})")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = materialize(measured.groupBy("host").agg(F.count(F.lit(1)).alias("documents"), *fails), "hosts")
    raw = {name: F.col(name) / F.col("documents") for name in HOST_RULES}
    moments = [f(raw[name]).alias(f"{name}_{f.__name__}") for name in HOST_RULES for f in (F.avg, F.var_pop)]
    prior = (hosts.agg(*moments).first() or {}).asDict()  # one row
    rates = []
    for name in HOST_RULES:
        mean, var = prior[f"{name}_avg"] or 0.0, prior[f"{name}_var_pop"] or 0.0
        strength = min(1e6, max(1.0, mean * (1 - mean) / var - 1)) if var > 0 else 1e6
        rates.append(((F.col(name) + mean * strength) / (F.col("documents") + strength)).alias(f"rate_{name}"))
    return hosts.select("host", "documents", *rates)


def judged(docs: DataFrame, keys: dict, host: str = "source", text: str = "text", usual: float = 0.02) -> DataFrame:
    """``keys`` (name to column), the measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    A host breaks a rule regularly from a shrunk failure rate of ``usual`` on.  Null texts
    count as empty, and rows without a host form one host together.  Ties and repeated rows
    are judged alike.  Columns of ``docs`` other than the ones named are not read.
    """
    measures = F.pandas_udf(measure_all, ", ".join(f"{m} long" for m in MEASURES))
    measured = docs.select(*[c.alias(k) for k, c in keys.items()], F.col(host).alias("host"), measures(text).alias("m"))
    measured = materialize(measured.select(*keys, "host", "m.*"), "measured")
    rates = host_rates(measured).withColumnRenamed("host", "h")
    strict = [(F.expr(rule) & (F.col(f"rate_{name}") >= usual)) for name, rule in HOST_RULES.items()]
    found = measured.join(rates, F.col("host").eqNullSafe(F.col("h")), "left")
    base = F.expr(BASE_RULE)
    kept = ~base & ~reduce(lambda a, b: a | b, strict)
    return found.select(*keys, *MEASURES, base.alias("base_failed"), kept.alias("kept"))


def quality_report(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """One row per document: its id, measures, ``base_failed`` and ``kept``; see :func:`judged`."""
    return judged(docs, {key: F.col(key)}, host, text)


def good_documents(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the rules, all columns unchanged.

    Rows are matched to their verdict by host and text digest, which decide it, so
    missing or repeated ids do not matter.
    """
    digest = F.md5(F.coalesce(text, F.lit("")))
    verdicts = judged(docs, {"__digest": digest, "__host": F.col(host)}, host, text)
    rejected = materialize(verdicts.filter("not kept").select("__digest", "__host").distinct(), "rejected")
    return docs.join(
        rejected, (digest == F.col("__digest")) & F.col(host).eqNullSafe(F.col("__host")), "left_anti"
    )
