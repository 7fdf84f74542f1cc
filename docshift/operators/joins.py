"""Reference resolution: natural keys to surrogate ids, with orphans.

All joins are equi-joins.  Id maps grow with the data, so none is broadcast
blindly: Spark (with adaptive execution) broadcasts a side only when its
measured size is under the threshold.  ``skew_join`` additionally splits off
keys that hold a large share of the probe side -- one test item can own a
tenth of all log lines -- and joins those through a broadcast whose size is
checked first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOT_ROWS_CONF = "spark.docshift.skew.hotKeyRows"
MAX_HOT_KEYS_CONF = "spark.docshift.skew.maxHotKeys"
SAMPLE_CONF = "spark.docshift.skew.sampleFraction"
SALTS_CONF = "spark.docshift.skew.salts"
DIM_ROWS_CONF = "spark.docshift.join.broadcastRows"
DEFAULT_DIM_ROWS = 200_000
DEFAULT_SALTS = 32
DEFAULT_HOT_ROWS = 2_000_000
DEFAULT_MAX_HOT_KEYS = 10_000
DEFAULT_SAMPLE = 0.01


def _conf(df: DataFrame, key: str, default: float) -> float:
    return float(df.sparkSession.conf.get(key, str(default)))


def _null_right(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows with the right side's non-key columns as typed NULLs."""
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name not in on]
    return left.select("*", *extra)


def hot_keys(df: DataFrame, key: str, hot_rows: int | None = None) -> list:
    """Values of ``key`` holding more than ``hot_rows`` rows of ``df``, estimated from a sample.

    Only the key column is read; counts are combined map-side.  When more keys
    than the configured limit qualify, the hottest are returned, so the list is
    always small and the worst skew is always split off.
    The estimate only routes rows; it never changes a result.
    """
    hot_rows = hot_rows or int(_conf(df, HOT_ROWS_CONF, DEFAULT_HOT_ROWS))
    max_hot = int(_conf(df, MAX_HOT_KEYS_CONF, DEFAULT_MAX_HOT_KEYS))
    fraction = _conf(df, SAMPLE_CONF, DEFAULT_SAMPLE)
    keys = df.select(key).filter(F.col(key).isNotNull())
    if fraction < 1.0:
        keys = keys.sample(fraction=fraction, seed=17)
    threshold = max(1, int(hot_rows * min(fraction, 1.0)))
    found = keys.groupBy(key).count().filter(F.col("count") > threshold)
    found = found.orderBy(F.desc("count"), key).select(key).limit(max_hot).collect()
    return [r[0] for r in found]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_rows: int | None = None,
    right_unique: bool = True,
    hot: list | None = None,
) -> DataFrame:
    """Equi-join ``left`` to ``right`` on one key (``inner``, ``left``, ``left_semi``, ``left_anti``).

    * Rows of ``left`` with a NULL key never match; they bypass the shuffle so
      they cannot pile up in the partition that NULL hashes to.
    * Keys holding more than ``hot_rows`` rows of ``left`` (see
      :func:`hot_keys`) get their own route.  When ``right`` is unique on
      the key, its rows for the hot keys are broadcast -- at most one row
      per hot key, a proven bound -- and the hot rows join map-side.
      Otherwise (a fan-out where both sides may be large) the hot rows are
      salted into ``spark.docshift.skew.salts`` buckets and the matching
      ``right`` rows are copied once per bucket, so no single task receives
      a whole hot key.  All other rows shuffle as usual.

    ``hot`` passes hot keys already found for the same ``left`` and key, so
    two joins of one input sample it once.
    """
    on = list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if len(on) != 1:
        return left.join(right, on, how)
    key = on[0]
    keyed = left.filter(F.col(key).isNotNull())
    unkeyed = left.filter(F.col(key).isNull())

    if hot is None:
        hot = hot_keys(keyed, key, hot_rows)
    if not hot:
        joined = keyed.join(right, on, how)
    else:
        is_hot = F.col(key).isin(hot)
        cold = keyed.filter(~is_hot).join(right, on, how)
        if right_unique:
            hot_joined = keyed.filter(is_hot).join(F.broadcast(right.filter(is_hot)), on, how)
        else:
            salts = int(_conf(left, SALTS_CONF, DEFAULT_SALTS))
            atomic = [f.name for f in left.schema.fields
                      if not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))]
            salted_left = keyed.filter(is_hot).withColumn(
                "__salt", F.pmod(F.xxhash64(*[F.col(c) for c in atomic]), F.lit(salts))
            )
            salted_right = right.filter(is_hot).withColumn(
                "__salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
            )
            hot_joined = salted_left.join(salted_right, [key, "__salt"], how).drop("__salt")
        joined = hot_joined.unionByName(cold)

    if how == "left":
        rest = _null_right(unkeyed, right, on)
    elif how == "left_anti":
        rest = unkeyed
    else:
        return joined
    return joined.unionByName(rest.select(*joined.columns))


def dimension_join(
    left: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "inner", max_rows: int | None = None
) -> DataFrame:
    """Join a possibly huge ``left`` to a dimension that is usually small (field names, trackers, projects).

    The dimension's rows are counted first (one number comes back).  With at
    most ``spark.docshift.join.broadcastRows`` rows -- a proven bound -- it is
    broadcast, so ``left`` is never shuffled and a hot key costs nothing.
    A larger dimension goes through :func:`skew_join`.
    """
    limit = max_rows or int(_conf(left, DIM_ROWS_CONF, DEFAULT_DIM_ROWS))
    if dim.count() <= limit:
        return left.join(F.broadcast(dim), list(on), how)
    return skew_join(left, dim, on, how)


def rename_map(id_map: DataFrame, key: str, key_as: str, cols: dict[str, str]) -> DataFrame:
    """Project an id map to ``key_as`` plus renamed payload columns."""
    return id_map.select(F.col(key).alias(key_as), *[F.col(k).alias(v) for k, v in cols.items()])


def resolve_required(
    df: DataFrame, ref: str, id_map: DataFrame, map_key: str, cols: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Reference -> ids; a miss drops the row.  Returns ``(kept, orphans)``."""
    m = rename_map(id_map, map_key, ref, cols)
    hot = hot_keys(df.filter(F.col(ref).isNotNull()), ref)
    return skew_join(df, m, [ref], "inner", hot=hot), skew_join(df, m.select(ref), [ref], "left_anti", hot=hot)


def resolve_optional(
    df: DataFrame, ref: str, id_map: DataFrame, map_key: str, cols: dict[str, str]
) -> DataFrame:
    """Reference -> ids; a miss gives NULL ids and keeps the row."""
    return skew_join(df, rename_map(id_map, map_key, ref, cols), [ref], "left")


def keep_if_exists(df: DataFrame, other: DataFrame, on: str, other_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value occurs in ``other`` (a semi-join)."""
    keys = other.select(F.col(other_col or on).alias(on))
    return df.join(keys, on, "left_semi")


def resolve_parent(
    nodes: DataFrame, parent_col: str, id_map: DataFrame, map_key: str, map_id: str, out: str
) -> DataFrame:
    """Parent reference -> parent's new id; NULL for a root or a lost parent."""
    return resolve_optional(nodes, parent_col, id_map, map_key, {map_id: out})


def resolve_path(
    nodes: DataFrame,
    node_key: str,
    path_col: str,
    own_id: str,
    id_map: DataFrame,
    map_key: str,
    map_id: str,
    out: str,
) -> DataFrame:
    """Dotted path of new ids: ancestors in order, then the node's own id.

    Only ``(node_key, position, ancestor)`` is exploded and joined, so the
    row multiplication by depth touches narrow rows; a lost ancestor is
    written as ``null``.  Nodes without ancestors skip the join entirely.
    """
    anc = nodes.select(node_key, F.posexplode(path_col).alias("__pos", "__anc"))
    resolved = skew_join(
        anc, rename_map(id_map, map_key, "__anc", {map_id: "__anc_id"}), ["__anc"], "left"
    )
    parts = resolved.groupBy(node_key).agg(
        F.sort_array(F.collect_list(F.struct("__pos", "__anc_id"))).alias("__parts")
    )
    prefix = parts.select(
        node_key,
        F.array_join(
            F.transform("__parts", lambda p: p["__anc_id"].cast("string")), ".", "null"
        ).alias("__prefix"),
    )
    joined = nodes.join(prefix, node_key, "left")
    own = F.col(own_id).cast("string")
    return joined.withColumn(
        out,
        F.when(F.col("__prefix").isNull() | (F.col("__prefix") == ""), own).otherwise(
            F.concat_ws(".", F.col("__prefix"), own)
        ),
    ).drop("__prefix")


def resolve_elements(
    df: DataFrame, keep: Sequence[str], list_col: str, id_map: DataFrame, map_key: str, cols: dict[str, str]
) -> DataFrame:
    """Explode a list of references with positions; keep only elements that resolve."""
    exploded = df.select(*keep, F.posexplode(list_col).alias("__pos", "__ref"))
    return skew_join(exploded, rename_map(id_map, map_key, "__ref", cols), ["__ref"], "inner")


def resolve_locator(df: DataFrame, col: str, types: DataFrame, out: str) -> DataFrame:
    """Look up ``lower(col)`` against stored locators (``locator``, ``id``); lowest id wins."""
    lowest = types.groupBy("locator").agg(F.min("id").alias(out))
    probe = df.withColumn("__loc", F.lower(F.col(col)))
    return skew_join(probe, lowest.withColumnRenamed("locator", "__loc"), ["__loc"], "left").drop("__loc")


def join_on_json_key(df: DataFrame, ref: str, dim: DataFrame, json_col: str, path: str, keep: Sequence[str]) -> DataFrame:
    """Match ``ref`` to the dimension row whose JSON text holds it at ``path``."""
    keyed = dim.select(F.get_json_object(json_col, path).alias(ref), *keep)
    return skew_join(df, keyed, [ref], "inner")


def join_blob(df: DataFrame, ref: str, meta: DataFrame, since: Column | None = None) -> DataFrame:
    """Attach blob metadata by id, optionally only blobs uploaded on or after ``since``."""
    if since is not None:
        meta = meta.filter(F.col("uploadDate") >= since)
    return skew_join(df, meta.withColumnRenamed("_id", ref), [ref], "left")


def fan_out_members(
    entities: DataFrame, members: DataFrame, on: str, owner_col: str, member_col: str
) -> DataFrame:
    """Pair each entity with every member of its group except its owner.

    An equi-join on ``on`` with the residual ``member != owner``.  Both sides
    can hold many rows of one group (a large project owns many shared
    entities and has many members), so hot groups are salted rather than
    sent to one task.
    """
    pairs = skew_join(entities, members, [on], "inner", right_unique=False)
    return pairs.filter(F.col(member_col) != F.col(owner_col))


def cross_defaults(df: DataFrame, keep: Sequence[str], rows: Sequence[dict]) -> DataFrame:
    """Give every row of ``df`` the same constant child rows.

    The constant rows are generated per input row with ``inline`` over a
    literal array, so no cross join and no shuffle is involved.
    """
    literal = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in r.items()]) for r in rows])
    return df.select(*keep, F.inline(literal))
