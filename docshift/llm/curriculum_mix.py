"""Mix sources to target weights that change over the course of training.

Each source has a schedule: its weight in equal phases of the training run.  The
mean over the phases is the source's share of all words taken; its course says
when they are due.  A document starts at some cumulative number of words of its
source; looking up when the source's demand reaches that number gives the
document its training position, and sorting by position gives the mix.

Cumulative sums are taken over buckets of a hash first and inside each bucket
then, so a source holding a large part of all documents is never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.words import word_count
from docshift.session import materialize

#: Buckets that each source's documents are dealt into.
BUCKETS = 4096


def source_targets(sizes: DataFrame, schedules: Sequence[Sequence[float]], share: float, most: float) -> DataFrame:
    """``(source, source_size, schedule, target)`` for ``sizes`` with one row per source.

    The schedules go to the sources in code point order, null last, and repeat.  All
    targets together are ``share`` times all words, dealt by mean weight; none is above
    ``most`` times its source's words, and what that leaves over is dealt among the others.
    """
    given = F.array(*[F.array(*map(F.lit, map(float, s))) for s in schedules])
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedules)
    s = sizes.withColumn("schedule", F.get(given, turn))
    mean = F.aggregate("schedule", F.lit(0.0), lambda a, x: a + x) / F.size("schedule")
    s = s.select("*", mean.alias("w"), (most * F.col("source_size")).alias("cap"))
    # sources reach their cap in the order of cap over weight; the level is that at which the others share the rest
    order = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight = F.sum("w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("level", rest / weight)
    target = F.least("cap", F.col("w") * F.max("level").over(everything))
    return s.select("source", "source_size", "schedule", target.alias("target"))


def due(schedule: Column, part: Column) -> Column:
    """When, from 0 to 1, a source's demand reaches ``part`` (0 to 1) of its total."""
    total = F.aggregate(schedule, F.lit(0.0), lambda a, x: a + x)
    state = F.struct((part * total).alias("rest"), F.lit(0.0).alias("phases"), F.lit(False).alias("found"))

    def phase(a: Column, w: Column) -> Column:
        # phases without demand are passed over, also at the very start
        inside = F.when(a["found"], 0.0).when(w > 0, F.least(F.lit(1.0), a["rest"] / w)).otherwise(1.0)
        return F.struct(
            F.greatest(F.lit(0.0), a["rest"] - w).alias("rest"),
            (a["phases"] + inside).alias("phases"),
            (a["found"] | (a["rest"] < w)).alias("found"),
        )

    return F.aggregate(schedule, state, phase)["phases"] / F.size(schedule)


def _text_hash(source: str, text: str) -> Column:
    return F.xxhash64(F.coalesce(source, F.lit("")), F.coalesce(text, F.lit("")))


def placements(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]],
    share: float = 1.5,
    most: float = 2.0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Where each document goes in training.

    Returns ``key``, ``text_hash``, ``source``, ``copies`` (equal rows of ``docs``, which are
    placed together), ``size`` in words, ``source_size``, ``target``, ``taken`` (words the mix
    takes of each row, repeats counted) and ``positions`` (a number from 0 to 1 for each time a
    row is taken).  Null texts have no words; they are taken like others, at no cost.  Rows
    without a source form a source of their own.  The result depends on nothing but the rows.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), _text_hash(source, text).alias("h"), word_count(F.col(text)).alias("size"))
    items = rows.groupBy("key", "source", "h", "size").agg(F.count(F.lit(1)).alias("copies"))
    tag = F.xxhash64("key", "h", F.lit("order"))
    items = items.select("*", tag.alias("tag"), F.pmod(tag, F.lit(BUCKETS)).alias("bucket"), (F.col("size") * F.col("copies")).alias("words"))
    items = materialize(items, "items")

    buckets = items.groupBy("source", "bucket").agg(F.sum("words").alias("words"))
    buckets = materialize(buckets, "buckets")
    sources = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), schedules, share, most)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    offsets = offsets.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    offsets = materialize(offsets.withColumnsRenamed({"source": "s", "bucket": "b"}), "offsets")

    inside = Window.partitionBy("source", "bucket").orderBy("tag", "key", "h", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = items.withColumn("before", F.coalesce(F.sum("words").over(inside), F.lit(0)))
    placed = placed.join(offsets, (F.col("bucket") == F.col("b")) & F.col("source").eqNullSafe(F.col("s")))
    start = F.col("offset") + F.col("before")
    # whole passes over the source first, then as much of another one as the target asks for
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    extra = (start + F.col("words") / 2 < F.col("target") - whole * F.col("source_size")).cast("long")
    passes = F.when(F.col("source_size") > 0, F.sequence(F.lit(0).cast("long"), whole + extra - 1)).otherwise(F.array(F.lit(0).cast("long")))
    passes = F.when(whole + extra > 0, passes).otherwise(F.array().cast("array<long>"))
    part = lambda p: F.when(F.col("target") > 0, F.least(F.lit(1.0), (start + p * F.col("source_size")) / F.col("target"))).otherwise(0.0)
    return placed.select(
        F.col("key").alias(key), F.col("h").alias("text_hash"), "source", "copies", "size", "source_size", "target",
        ((whole + extra) * F.col("size")).cast("long").alias("taken"),
        F.transform(passes, lambda p: due(F.col("schedule"), part(p))).alias("positions"),
    )


def mix_report(docs: DataFrame, schedules: Sequence[Sequence[float]], key: str = "doc_id", **options) -> DataFrame:
    """One row per row of ``docs``, in the order of first use; rows never used come last."""
    placed = placements(docs, schedules, key=key, **options)
    rows = placed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
    first = F.get("positions", F.lit(0)).alias("position")
    rows = rows.select(key, "source", "size", F.col("source_size").cast("long").alias("source_size"), "target", "taken", first)
    return rows.orderBy(F.col("position").asc_nulls_last(), key)


def mixed_documents(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]],
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    position: str | None = None,
    **options,
) -> DataFrame:
    """The documents as training reads them: range-sorted by position, each as often as it is taken.

    Files that are read again may come in another order; a column named ``position`` keeps it.
    """
    placed = placements(docs, schedules, key=key, source=source, text=text, **options)
    placed = placed.select(F.col(key).alias("__key"), F.col("text_hash").alias("__hash"), F.explode("positions").alias("__position"))
    same = F.col(key).eqNullSafe(F.col("__key")) & (_text_hash(source, text) == F.col("__hash"))
    order = [F.col("__position").alias(position)] if position else []
    return docs.join(placed, same).orderBy("__position", "__key", "__hash").select(*[docs[c] for c in docs.columns], *order)
