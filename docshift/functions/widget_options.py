"""Widget option documents rewritten for the target, by widget type.

Source options are ``map<string, array<string>>``.  The result is a
``map<string, variant>`` (values may become text, booleans or lists) that is
serialised as ``{"options": {...}}``.  A missing options document counts as
empty.  Rules by source ``gadgetType``:

* ``activity_stream``: ``userRef`` joined with commas; each ``actionType``
  recoded by the action dictionary (unknown -> null).
* ``investigated_trend``, ``cases_trend``: timeline rule -- a non-empty
  ``timeline`` becomes its first element, lower-cased.
* ``flaky_test_cases``, ``most_failed_test_cases``: ``includeMethods`` is true
  when ``include_methods`` is present (that key is removed), else false;
  ``launchNameFilter`` becomes its first element.
* ``launches_duration_chart``: latest rule -- a present ``latest`` (even
  empty) becomes true and other keys stay; otherwise only ``{latest: false}``.
* ``overall_statistics``: latest rule, then ``viewMode`` becomes its first
  element, or ``panel``.
* ``passing_rate_summary``: view rule, ignoring case -- a first ``viewMode``
  of ``barMode`` gives ``bar``, ``pieChartMode`` gives ``pie``, any other list
  is left alone, and no ``viewMode`` gives ``bar``.
* ``passing_rate_per_launch``: a non-empty ``launchNameFilter`` becomes its
  first element, then the view rule.
* ``statistic_trend``: timeline rule; ``viewMode`` is ``area-spline`` when its
  first element is ``areaChartMode`` (ignoring case), else ``bar``; ``zoom`` false.
* ``unique_bug_table``: only ``{latest: false}``.
* any other type: ``{}``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docshift.functions.columns import recode
from docshift.seeds import ACTIVITY_ACTIONS

_VMAP = "map<string,variant>"


def _empty() -> Column:
    return F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<variant>"))


def _v(value: Column) -> Column:
    return value.cast("variant")


def _put(m: Column, key: str, value: Column) -> Column:
    kept = F.map_filter(m, lambda k, _v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), value))


def _drop(m: Column, key: str) -> Column:
    return F.map_filter(m, lambda k, _v: k != F.lit(key))


def rewrite_options(gadget_type: Column, options: Column) -> Column:
    """The target options document (``map<string, variant>``) for one widget."""
    raw = F.coalesce(options, F.create_map().cast("map<string,array<string>>"))
    as_variant = F.transform_values(raw, lambda _k, v: F.to_variant_object(v))
    base = F.coalesce(as_variant, _empty())

    def opt(key: str) -> Column:
        return F.try_element_at(raw, F.lit(key))

    def first(key: str) -> Column:
        return F.get(opt(key), 0)

    def non_empty(key: str) -> Column:
        return F.coalesce(F.size(opt(key)) > 0, F.lit(False))

    # timeline rule
    timeline = F.when(
        non_empty("timeline"), _put(base, "timeline", _v(F.lower(first("timeline"))))
    ).otherwise(base)

    # latest rule
    has_latest = opt("latest").isNotNull()
    latest = F.when(has_latest, _put(base, "latest", _v(F.lit(True)))).otherwise(
        F.create_map(F.lit("latest"), _v(F.lit(False)))
    )

    def view_rule(m: Column) -> Column:
        mode = F.lower(first("viewMode"))
        return (
            F.when(opt("viewMode").isNull(), _put(m, "viewMode", _v(F.lit("bar"))))
            .when(mode == "barmode", _put(m, "viewMode", _v(F.lit("bar"))))
            .when(mode == "piechartmode", _put(m, "viewMode", _v(F.lit("pie"))))
            .otherwise(m)
        )

    activity = _put(
        F.when(
            opt("userRef").isNotNull(),
            _put(base, "userRef", _v(F.array_join(opt("userRef"), ",", ""))),
        ).otherwise(base),
        "actionType",
        F.to_variant_object(
            F.transform(F.coalesce(opt("actionType"), F.array().cast("array<string>")),
                        lambda a: recode(a, ACTIVITY_ACTIONS, keep_unknown=False))
        ),
    )

    flaky_base = F.when(
        opt("include_methods").isNotNull(),
        _put(_drop(base, "include_methods"), "includeMethods", _v(F.lit(True))),
    ).otherwise(_put(base, "includeMethods", _v(F.lit(False))))
    flaky = F.when(
        opt("launchNameFilter").isNotNull(),
        _put(flaky_base, "launchNameFilter", _v(first("launchNameFilter"))),
    ).otherwise(flaky_base)

    overall = F.when(
        has_latest & non_empty("viewMode"), _put(latest, "viewMode", _v(first("viewMode")))
    ).otherwise(_put(latest, "viewMode", _v(F.lit("panel"))))

    per_launch = view_rule(
        F.when(
            non_empty("launchNameFilter"),
            _put(base, "launchNameFilter", _v(first("launchNameFilter"))),
        ).otherwise(base)
    )

    trend_mode = F.when(
        F.coalesce(F.lower(first("viewMode")) == "areachartmode", F.lit(False)), F.lit("area-spline")
    ).otherwise(F.lit("bar"))
    trend = _put(_put(timeline, "viewMode", _v(trend_mode)), "zoom", _v(F.lit(False)))

    t = gadget_type
    return (
        F.when(t == "activity_stream", activity)
        .when(t.isin("investigated_trend", "cases_trend"), timeline)
        .when(t.isin("flaky_test_cases", "most_failed_test_cases"), flaky)
        .when(t == "launches_duration_chart", latest)
        .when(t == "overall_statistics", overall)
        .when(t == "passing_rate_summary", view_rule(base))
        .when(t == "passing_rate_per_launch", per_launch)
        .when(t == "statistic_trend", trend)
        .when(t == "unique_bug_table", F.create_map(F.lit("latest"), _v(F.lit(False))))
        .otherwise(_empty())
    )


def options_json(gadget_type: Column, options: Column) -> Column:
    """``{"options": {...}}`` text of :func:`rewrite_options`."""
    return F.to_json(F.struct(rewrite_options(gadget_type, options).alias("options")))
