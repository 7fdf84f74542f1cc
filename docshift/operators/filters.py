"""Row filters and predicates.

Plain column predicates are kept declarative so Catalyst pushes them into
the Parquet scan (``PushedFilters`` in the plan).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.session import utc_midnight

OBJECT_ID_PATTERN = "^[0-9a-fA-F]{24}$"

#: Reason given to rows that no rule drops.
KEPT = "kept"


def keep_since(df: DataFrame, col: str, iso_date: str) -> DataFrame:
    """Rows whose (possibly nested) ``col`` is at or after UTC midnight of ``iso_date``.

    A NULL value, or a NULL containing struct, drops the row.
    """
    return df.filter(F.col(col) >= utc_midnight(iso_date))


def time_range(df: DataFrame, col: str, lo: Column, hi: Column) -> DataFrame:
    """Rows with ``lo <= col <= hi``."""
    return df.filter(F.col(col).between(lo, hi))


def filter_in(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Case-sensitive membership in a fixed, small list of values."""
    return df.filter(F.col(col).isin(list(values)))


def present(col: str | Column) -> Column:
    """True when a value is non-null and, for a list or map, non-empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.size(c) > 0)


def require_present(df: DataFrame, cols: Sequence[str], lists: Sequence[str] = ()) -> DataFrame:
    """Drop rows where a field is null or a list field is null or empty."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    for c in lists:
        cond = cond & present(c)
    return df.filter(cond)


def valid_ref(col: str | Column) -> Column:
    """True for a well-formed object id: exactly 24 hexadecimal characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(OBJECT_ID_PATTERN), F.lit(False))


def valid_refs(df: DataFrame, col: str) -> DataFrame:
    return df.filter(valid_ref(col))


def check_enum(df: DataFrame, col: str, allowed: Iterable[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into values the target enum accepts (or NULL) and values it refuses."""
    ok = F.col(col).isNull() | F.col(col).isin(list(allowed))
    return df.filter(ok), df.filter(~ok)


def split_by(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Two complementary, null-safe filters: rows where the predicate is true, and the rest."""
    yes = F.coalesce(predicate, F.lit(False))
    return df.filter(yes), df.filter(~yes)


def flag_non_empty(col: str | Column) -> Column:
    """True only for a non-empty list; a NULL list gives false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.size(c) > 0, F.lit(False))


def tree_depth(df: DataFrame, path_col: str, out: str = "depth", level: int | None = None) -> DataFrame:
    """Depth is the number of ancestors, so a root is 0; optionally keep one level."""
    out_df = df.withColumn(out, F.size(path_col))
    return out_df if level is None else out_df.filter(F.col(out) == level)


def slice_bounds(df: DataFrame, col: str, n: int) -> tuple[int, int] | None:
    """``(lo, width)`` in epoch milliseconds for :func:`time_slices`; None for no rows.

    One aggregate row (two numbers) is read back, never the data.
    """
    ms = F.unix_millis(F.col(col))
    row = df.agg(F.min(ms).alias("lo"), F.max(ms).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], (row["hi"] - row["lo"]) // n + 1


def time_slices(df: DataFrame, col: str, n: int, out: str = "slice") -> DataFrame:
    """Label rows with one of at most ``n`` equal-width time slices.

    Width in milliseconds is ``(max - min) div n + 1``, so the last slice
    ends at the maximum.  The bounds become literals, so the labelling is a
    narrow projection.
    """
    bounds = slice_bounds(df, col, n)
    if bounds is None:
        return df.withColumn(out, F.lit(None).cast("int")).filter(F.lit(False))
    lo, width = bounds
    return df.withColumn(
        out, F.floor((F.unix_millis(F.col(col)) - F.lit(lo)) / F.lit(width)).cast("int")
    )


def map_columns(df: DataFrame, spec: Mapping[str, str | Column]) -> DataFrame:
    """Select and rename: each output name maps to a (possibly nested) source field or a Column.

    Constants are passed as ``F.lit(...)``.  Nested fields are read with the
    dotted name, so only those leaves reach the scan.
    """
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in spec.items()])


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a per-column default, keeping every other column as it is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def first_reason(rules: Sequence[tuple[Column, str]]) -> Column:
    """Reason of the first rule whose condition is true for a row, or ``kept``; a null condition is false."""
    out = F
    for condition, reason in rules:
        out = out.when(F.coalesce(condition, F.lit(False)), F.lit(reason))
    return out.otherwise(F.lit(KEPT))
