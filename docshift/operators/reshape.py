"""Array, map and counter reshaping: nested documents to child rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_values(df: DataFrame, keep: Sequence[str], col: str | Column, out: str) -> DataFrame:
    """One row per list element; repeats stay, a NULL element gives a NULL value,
    a NULL or empty list gives no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return df.select(*keep, F.explode(c).alias(out))


def explode_structs(
    df: DataFrame, keep: Sequence[str], col: str | Column, position: str | None = None
) -> DataFrame:
    """One row per sub-document, its fields as columns; ``position`` adds the list index."""
    c = F.col(col) if isinstance(col, str) else col
    if position is None:
        return df.select(*keep, F.inline(c))
    return df.select(*keep, F.posexplode(c).alias(position, "__elem")).select(
        *keep, position, "__elem.*"
    )


def explode_map(df: DataFrame, keep: Sequence[str], col: str | Column, key: str, value: str) -> DataFrame:
    """One row per map entry."""
    c = F.col(col) if isinstance(col, str) else col
    return df.select(*keep, F.explode(c).alias(key, value))


def _lookup(mapping: Mapping[str, object], col: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def unpivot_counters(
    df: DataFrame,
    keep: Sequence[str],
    counters: str,
    groups: Mapping[str, str],
    defect_prefix: str = "statistics$defects$",
) -> DataFrame:
    """Counter sub-document -> ``(*keep, kind, field, count)`` for counts above 0.

    Execution counters keep their key as ``field`` (kind ``execution``).
    Defect counters of a known group become
    ``<prefix><group>$<lower(key)>`` (kind ``defect``); unknown groups are
    skipped.  Both maps are turned into one array and inlined once.
    """
    stats = F.col(counters)
    entry_type = "array<struct<kind:string,field:string,count:int>>"
    execution = F.transform(
        F.map_entries(stats["executionCounter"]),
        lambda e: F.struct(
            F.lit("execution").alias("kind"), e["key"].alias("field"), e["value"].alias("count")
        ),
    )
    defects = F.flatten(
        F.transform(
            F.map_entries(stats["issueCounter"]),
            # a group without counters gives no rows and leaves the other groups alone
            lambda g: F.coalesce(
                F.transform(
                    F.map_entries(g["value"]),
                    lambda e: F.struct(
                        F.lit("defect").alias("kind"),
                        F.concat(
                            F.lit(defect_prefix), _lookup(groups, g["key"]), F.lit("$"), F.lower(e["key"])
                        ).alias("field"),
                        e["value"].alias("count"),
                    ),
                ).cast(entry_type),
                F.array().cast(entry_type),
            ),
        )
    )
    empty = F.array().cast(entry_type)
    both = F.concat(F.coalesce(execution.cast(entry_type), empty), F.coalesce(defects.cast(entry_type), empty))
    return (
        df.select(*keep, F.inline(both))
        .filter((F.col("count") > 0) & F.col("field").isNotNull())
    )


def settings_to_rows(
    df: DataFrame, keep: Sequence[str], values: Mapping[int, Column], id_col: str, value_col: str
) -> DataFrame:
    """One ``(id, value)`` row per known setting; values are already defaulted and cast."""
    entries = F.array(
        *[F.struct(F.lit(k).cast("bigint").alias(id_col), v.cast("string").alias(value_col)) for k, v in values.items()]
    )
    return df.select(*keep, F.inline(entries))


def array_to_columns(col: str | Column, names: Sequence[str]) -> list[Column]:
    """Positional list elements as columns; a short or NULL list gives NULLs."""
    c = F.col(col) if isinstance(col, str) else col
    return [F.get(c, i).alias(n) for i, n in enumerate(names)]


def hoist_embedded(
    df: DataFrame, col: str, inherit: Mapping[str, str], position: str = "__pos"
) -> DataFrame:
    """Embedded versions as rows, with their owner's columns under new names."""
    inherited = [F.col(k).alias(v) for k, v in inherit.items()]
    return df.select(*inherited, F.posexplode(col).alias(position, "__emb")).select(
        *inherit.values(), position, "__emb.*"
    )


def rewrite_list_join(col: str | Column, sep: str = ",") -> Column:
    """A list joined into one text with ``sep``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(c, sep)


def rewrite_lists(col: str | Column, sep: str | None = ",", mapping: Mapping[str, str] | None = None) -> Column:
    """Rewrite a list: recode each element through ``mapping`` (a miss becomes NULL), or join it with ``sep``.

    With a mapping the result is still a list; without one it is text.
    """
    c = F.col(col) if isinstance(col, str) else col
    if mapping is not None:
        return F.transform(c, lambda x: _lookup(mapping, x))
    return F.array_join(c, sep)


def union_branches(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; a column absent from a branch is NULL there."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
