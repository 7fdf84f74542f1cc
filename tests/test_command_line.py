"""Retention cutoffs given on the command line, and the choice of hot join keys."""

import pytest

from docshift.__main__ import argument_parser, cutoffs
from docshift.operators.joins import hot_keys, skew_join
from docshift.plans.context import Cutoffs


def parsed(*options):
    return cutoffs(argument_parser().parse_args(["full", "source", "target", *options]))


def test_cutoffs_from_options():
    assert parsed() == Cutoffs()
    all_kinds = parsed("--since", "2019-01-01")
    assert {all_kinds.users, all_kinds.launches, all_kinds.items, all_kinds.log_cutoff, all_kinds.attachments} == {"2019-01-01"}
    some = parsed("--since", "2019-01-01", "--launches-since", "2019-02-01")
    assert (some.items, some.launches, some.log_cutoff) == ("2019-01-01", "2019-02-01", "2019-02-01")
    assert parsed("--logs-since", "2019-05-01").log_cutoff == "2019-05-01"


def test_unreadable_cutoff_is_refused():
    with pytest.raises(SystemExit):
        parsed("--since", "yesterday")


def test_hottest_keys_stay_split_when_too_many_qualify(spark):
    left = spark.createDataFrame([(k, i) for k in range(1, 8) for i in range(4 + k)], "k long, i long")
    right = spark.createDataFrame([(k, str(k)) for k in range(1, 7)], "k long, name string")
    spark.conf.set("spark.docshift.skew.maxHotKeys", "2")
    try:
        assert hot_keys(left, "k") == [7, 6]
        joined = skew_join(left, right, ["k"], "left").collect()
    finally:
        spark.conf.unset("spark.docshift.skew.maxHotKeys")
    assert sorted((r.k, r.i, r.name) for r in joined) == [(k, i, str(k) if k < 7 else None) for k in range(1, 8) for i in range(4 + k)]
