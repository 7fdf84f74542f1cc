"""Dense, repeatable surrogate keys.

A global ``row_number()`` runs in a single task and ``monotonically_increasing_id``
leaves gaps that depend on the partitioning.  ``assign_ids`` gives the same
numbers as ``row_number() OVER (ORDER BY keys)`` while every step stays
distributed:

1. range-partition and sort on the keys (one shuffle);
2. tag each row with its partition and its position inside the partition;
3. materialize (a Parquet table in the checkpoint folder), because range
   bounds are sampled and could differ if the plan were evaluated twice;
4. count rows per partition (one row per partition), turn the counts into
   running offsets and broadcast them -- their size is bounded by the number
   of partitions, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.session import materialize

_PART = "__part"
_MONO = "__mono"
_OFF = "__off"


def _columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "id",
    start: int = 1,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` by ``order_by``.

    Rows should be unique on ``order_by``; ties get distinct ids in an
    unspecified order.  Pass only the columns the caller needs: they travel
    through one sort and one materialized table.
    """
    tagged = df.orderBy(*_columns(order_by)).select(
        "*",
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MONO),
    )
    tagged = materialize(tagged, "numbered")
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFF))
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col(_OFF) + position + F.lit(start)).cast("long"))
        .drop(_PART, _MONO, _OFF)
    )


def continue_ids(
    df: DataFrame,
    key: Sequence[str],
    known: DataFrame | None = None,
    id_col: str = "id",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``id_col`` as :func:`assign_ids` does, but let rows keep the ids that they already have.

    ``known`` holds ``key`` and ``id_col`` of an earlier run, each key once.  Rows with other keys are
    numbered on from its greatest id by ``order_by`` (the key, unless given), without gaps.
    """
    order_by = order_by or key
    if known is None:
        return assign_ids(df, order_by, id_col)
    greatest = known.agg(F.max(id_col)).first()[0] or 0
    new = assign_ids(df.join(known.select(*key), list(key), "left_anti"), order_by, id_col, start=greatest + 1)
    return materialize(df.join(known.select(*key, id_col), list(key)).unionByName(new), "continued")


def number_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    out_col: str,
    start: int = 0,
) -> DataFrame:
    """``row_number() OVER (PARTITION BY group ORDER BY order) - 1 + start``.

    Computed as a global dense id minus the first id of the group, so a group
    holding a large share of the rows is never buffered by one task.
    """
    from docshift.operators.joins import skew_join

    numbered = assign_ids(df, [*group_by, *_columns(order_by)], "__gid")
    starts = numbered.groupBy(*group_by).agg(F.min("__gid").alias("__gstart"))
    joined = skew_join(numbered, starts, list(group_by), "inner")
    return joined.withColumn(
        out_col, (F.col("__gid") - F.col("__gstart") + F.lit(start)).cast("int")
    ).drop("__gid", "__gstart")
