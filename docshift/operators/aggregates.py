"""Aggregations, deduplication and growing dimensions.

Every grouping here is decomposable (min, max, count, min_by), so Spark
combines map-side before the shuffle and a hot key costs one partial row
per task, not one task holding the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.operators.ids import assign_ids

COPY_KEYS_CONF = "spark.docshift.copies.broadcastKeys"
DEFAULT_COPY_KEYS = 1_000_000


def time_bounds(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Earliest and latest value of ``col``, overall or per group, with the row count."""
    return df.groupBy(*by).agg(
        F.min(col).alias("first"), F.max(col).alias("last"), F.count(F.lit(1)).alias("rows")
    )


def max_depth(df: DataFrame, path_col: str) -> DataFrame:
    """One row: the deepest tree level (number of ancestors)."""
    return df.agg(F.max(F.size(path_col)).cast("int").alias("max_depth"))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], values: Sequence[str]
) -> DataFrame:
    """Per key, the ``values`` of the row that sorts first by ``order``.

    Deterministic (unlike ``dropDuplicates``): ``min_by`` over a struct of the
    ordering columns, evaluated partially on each task before the shuffle.
    """
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(v) for v in values]), order_struct).alias("__first")
    )
    return picked.select(*keys, *[F.col("__first")[v].alias(v) for v in values])


def distinct_refs(df: DataFrame, col: str, out: str = "ref") -> DataFrame:
    """Distinct referenced ids held in a list column."""
    return df.select(F.explode(col).alias(out)).distinct()


def extend_dimension(
    dim: DataFrame, observed: DataFrame, key: str, id_col: str
) -> DataFrame:
    """Get-or-create: known keys keep their ids, new keys are numbered after the largest id.

    ``dim`` holds ``(id_col, key)``; ``observed`` holds ``key`` values, with
    repeats.  New keys are numbered in ascending byte order of ``key``.
    """
    new = observed.select(key).distinct().join(dim.select(key), key, "left_anti")
    top = dim.agg(F.max(id_col)).first()[0] or 0
    numbered = assign_ids(new, [key], id_col, start=top + 1)
    return dim.select(id_col, key).unionByName(numbered.select(id_col, key))


def step_counts(df: DataFrame, entity: str = "entity", reason: str = "reason") -> DataFrame:
    """Rows per entity and reason."""
    return df.groupBy(entity, reason).agg(F.count(F.lit(1)).alias("rows"))


def order_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows in ascending key order (a range-partitioned sort, no single task)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*keys)


def top_row(df: DataFrame, col: str, descending: bool = False, tie_break: str | None = None) -> DataFrame:
    """The first row by ``col`` (ties broken by ``tie_break``), as a one-row DataFrame.

    Spark plans this as a per-partition top-1 followed by a merge of one row
    per partition, so nothing is sorted globally.
    """
    order = [F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()]
    if tie_break:
        order.append(F.col(tie_break))
    return df.orderBy(*order).limit(1)


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` where rows equal in ``key`` are known to be identical copies.

    ``dropDuplicates`` would shuffle and sort every full row (wide text
    included) to remove a few copies.  Instead the repeated keys are found
    from the key column alone (counts combined map-side) and written to the
    checkpoint folder.  When there are at most ``spark.docshift.copies.broadcastKeys``
    of them -- counted, so the bound is proven -- they are broadcast: rows
    with a unique key pass through without any shuffle and only the
    repeated rows are de-duplicated.  Beyond the bound the plain
    de-duplication runs.
    """
    from docshift.session import materialize

    limit = int(df.sparkSession.conf.get(COPY_KEYS_CONF, str(DEFAULT_COPY_KEYS)))
    repeated = materialize(
        df.groupBy(key).agg(F.count(F.lit(1)).alias("__copies")).filter(F.col("__copies") > 1).select(key),
        "repeated-keys",
    )
    if repeated.count() > limit:
        return df.dropDuplicates([key])
    keys = F.broadcast(repeated)
    singles = df.join(keys, key, "left_anti")
    copies = df.join(keys, key, "left_semi").dropDuplicates([key])
    return singles.unionByName(copies)
