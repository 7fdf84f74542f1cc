"""Near-duplicate documents by an inverted join on signature coordinates.

A document's signature has one minimum per hash function; two documents agree in
a coordinate with the probability of their sets' similarity.  Similar documents
are found as in a set join with an overlap threshold:

1. Texts with equal shingle sets form one class; a class is handled once.
2. Classes are posted under pairs of neighbouring coordinates with their values, as
   texts with little in common seldom agree in two places at once.  Two signatures
   that differ in few coordinates must share some of these pairs, and so one of the
   rarest that each has; only that prefix is posted.  Values that very many texts
   share, such as a common passage's, are skipped that way.
3. In every posting list each class is first compared with two members of the
   list only, which joins large groups of copies without forming all their pairs.
   That compares all members of lists of two or three, so these are done.
4. What remains are links between different components in one list.  Its members are
   described by their difference from the list's largest component and joined on
   these differences, again by prefix, so no link is lost and a text that is nearly
   like thousands of copies is not compared with each of them.  Most members have
   little in common with that component; the difference of signatures is enough for
   them, and only those near it are described by their full sets.

Pairs whose signatures agree often enough are confirmed on the full sets.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import components
from docshift.llm.words import shingle_set
from docshift.session import materialize, session_settings, temporary_table

#: Coordinates of a signature, and the most that may be missed of the pairs that are just similar enough.
COORDINATES, MISSED = 48, 1 / 20_000

_rng = np.random.default_rng(20_240_229)
_FACTORS = (_rng.integers(0, 2**32, COORDINATES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _rng.integers(0, 2**32, COORDINATES, dtype=np.uint32)[:, None]


#: Bytes of texts or shingle sets that a Python worker gets at a time; a long text has a set of its own size.
BATCH_BYTES = 8 << 20


def small_batches(df: DataFrame) -> AbstractContextManager[None]:
    """Bound what Python steps get at a time, for all that is written inside the block."""
    return session_settings(df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)})


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, its Python steps in small batches."""
    with small_batches(df):
        return materialize(df, name)


def least_matches(percent: int) -> int:
    """How many coordinates must agree, so that at most ``MISSED`` of the pairs ``percent`` percent alike agree in fewer.

    At 80 percent, 38.4 of 48 agree on average and 27 must.
    """
    p, fewer = percent / 100, 0.0
    for n in range(COORDINATES + 1):
        fewer += comb(COORDINATES, n) * p**n * (1 - p) ** (COORDINATES - n)
        if fewer > MISSED:
            break
    if n == 0:
        raise ValueError(f"signatures of {COORDINATES} coordinates cannot find texts that are only {percent} percent alike")
    return n


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each hash function over a set, as signed 32-bit numbers; an empty set has none."""
    if not len(shingles):
        return np.zeros(0, np.int32)
    low = shingles.astype(np.uint32)
    least = np.full((COORDINATES, 1), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 65_536):  # long texts in blocks
        least = np.minimum(least, (low[at : at + 65_536] * _FACTORS + _SHIFTS).min(axis=1, keepdims=True))
    return least.ravel().view(np.int32)


def sketches(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_shingles, set_key, signature)`` of every row; equal sets have equal keys."""

    @F.pandas_udf("n_shingles long, set_key binary, signature array<int>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            s = shingle_set(t or "", shingle_words)
            rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), signature(s)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    return docs.select(F.col(key).alias("id"), sketch(F.col(text)).alias("s")).select("id", "s.*")


def tokens(signature: str) -> Column:
    """The coordinate-value pairs of a signature, each as one number."""
    return F.transform(signature, lambda v, k: F.shiftleft(k.cast("long"), 32) + v.cast("long"))


def bands(signature: str, width: int) -> Column:
    """A number for the values of each ``width`` neighbouring coordinates of a signature."""
    starts = F.array(*map(F.lit, range(0, COORDINATES, width)))
    return F.transform(starts, lambda at: F.xxhash64(at, F.slice(signature, at + 1, F.lit(width))))


def prefix_postings(classes: DataFrame, matches: int) -> DataFrame:
    """``(token, id)``: each class under its rarest bands of coordinates that another class shares.

    A coordinate that differs spoils one band, so two signatures that agree in ``matches`` places
    share ``least`` bands.  Bands have two coordinates, or one where none of two would be sure to be left.
    """
    width = 2 if 2 * matches > COORDINATES else 1
    least = COORDINATES // width - (COORDINATES - matches)
    # the hash tells different texts of one id apart
    posted = classes.select("id", F.xxhash64("set_key").alias("row"), F.explode(bands("signature", width)).alias("token"))
    shared = posted.groupBy("token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    by_class = posted.join(shared, "token").groupBy("id", "row").agg(
        F.array_sort(F.collect_list(F.struct("n", "token"))).alias("t")  # at most one for each band
    )
    # bands that no other class has come first, and need no posting
    room = F.size("t") - (least - 1)
    return by_class.filter(room > 0).select(F.explode(F.slice("t", F.lit(1), room)).alias("t"), "id").select("t.token", "id")


def _agreeing(pairs: DataFrame, classes: DataFrame, matches: int) -> DataFrame:
    """Pairs whose signatures agree in at least ``matches`` coordinates."""
    sides = [classes.select(F.col("id").alias(x), F.col("signature").alias(f"s{x}")) for x in "ab"]
    same = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return pairs.join(sides[0], "a").join(sides[1], "b").filter(same >= matches).select("a", "b").distinct()


def shingle_sets(ids: DataFrame, docs: DataFrame, shingle_words: int, key: str, text: str) -> DataFrame:
    """``(id, s, centre)``: the full shingle sets of the documents that ``ids`` ``(id, centre)`` names, any number of times.

    ``centre`` is true where one of these rows says so.
    """
    hashes = F.pandas_udf(lambda texts: texts.map(lambda t: shingle_set(t or "", shingle_words).view(np.int64), na_action=None), "array<long>")
    wanted = ids.groupBy(F.col("id").alias("__id")).agg(F.max("centre").alias("__centre"))
    found = docs.select(F.col(key).alias("id"), F.col(text).alias("t")).join(wanted, F.col("id") == F.col("__id"))
    return found.select("id", hashes("t").alias("s"), F.col("__centre").alias("centre"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of documents whose full shingle sets are at least ``percent`` percent alike."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    sides = [sets.select(F.col("id").alias(x), F.col("s").alias(f"s{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").filter(alike("sa", "sb")).select("a", "b")


def apart_from_centres(met: DataFrame, classes: DataFrame) -> DataFrame:
    """``met`` ``(main, id, c)`` with ``row``, which tells texts of one id apart, and ``d``: the pairs of the signature that ``main``'s lacks."""
    own = classes.select("id", F.xxhash64("set_key").alias("row"), tokens("signature").alias("own"))
    centres = classes.groupBy(F.col("id").alias("main")).agg(F.min_by("signature", "set_key").alias("centre"))
    signed = met.join(own, "id").join(centres, "main")
    return signed.select("main", "id", "c", "row", F.array_except("own", tokens("centre")).alias("d"))


def pairs_far_from_centres(away: DataFrame, matches: int, near: int) -> DataFrame:
    """Pairs ``(a, b)`` from different components around one centre, one or both of them far from it.

    ``away`` comes from ``apart_from_centres``; a text is far where its signature differs from the
    centre's in more than ``near`` coordinates.  Signatures that differ from the centre's in ``x`` and
    ``y`` places and agree in ``matches`` share at least ``max(x, y) - (COORDINATES - matches)`` pairs
    that the centre lacks, so each text is posted under its rarest ones only, as far as they leave
    room for the rest.  Near copies of the centre lack that many and are not posted at all.
    """
    spare = COORDINATES - matches
    posted = away.select("main", "id", "c", "row", F.size("d").alias("size"), F.explode("d").alias("e"))
    # what only one component has cannot link two
    shared = posted.groupBy("main", "e").agg(F.count(F.lit(1)).alias("n"), F.min("c").alias("lo"), F.max("c").alias("hi"))
    shared = shared.filter("lo != hi").select("main", "e", "n")
    ordered = posted.join(shared, ["main", "e"]).groupBy("main", "id", "c", "row", "size").agg(F.array_sort(F.collect_list(F.struct("n", "e"))).alias("t"))
    placed = ordered.select("main", "id", "c", "size", F.size("t").alias("left"), F.posexplode("t").alias("at", "t"))
    placed = placed.select("main", "id", "c", "size", "t.e", (F.col("left") - F.col("at")).alias("room"))
    placed = staged(placed.filter(f"room >= greatest(size, {near + 1}) - {spare}"), "far")
    side = lambda x: ["main", "e", *[F.col(k).alias(k + x) for k in ("id", "c", "size", "room")]]
    pairs = placed.filter(f"size > {near}").select(*side("a")).join(placed.select(*side("b")), ["main", "e"])
    pairs = pairs.filter(f"ca != cb and (sizeb <= {near} or ida < idb) and least(rooma, roomb) >= greatest(sizea, sizeb) - {spare}")
    return pairs.select(F.col("ida").alias("a"), F.col("idb").alias("b"))


def pairs_around_centres(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that can hold every link between different components around one centre.

    ``met`` has ``main`` (an id, the centre), ``id`` and ``c``, the component that ``id`` is known to
    belong to; ``sets`` has the shingle sets of all these ids and marks centres.  A set is
    described by its difference from the centre's set: what only one of the two has.  Sets of ``n`` shingles with ``d`` of difference are similar enough if and only if their
    differences share ``(wa + wb) / 2`` elements or more, where ``w = d - n * (100 - percent) / (100 +
    percent)``.  Where that sum is not positive, both are linked to the set with the least ``w``, so
    one pair for each will do.  All others share an element early enough in their differences, rarest
    first, to leave room for the rest.  Copies differ from their centre in little, so a large group
    of them costs no more than those few elements.
    """
    centres = sets.filter("centre").dropDuplicates(["id"]).select(F.col("id").alias("main"), F.col("s").alias("centre"))
    apart = F.concat(F.array_except("s", "centre"), F.array_except("centre", "s"))
    unit = 100 + percent  # w is counted in parts of this size, as a whole number
    away = met.join(sets.select("id", "s"), "id").join(centres, "main").select("main", "id", "c", F.size("s").alias("n"), F.xxhash64("s").alias("row"), apart.alias("d"))
    away = staged(away.withColumn("w", unit * F.size("d") - (100 - percent) * F.col("n")), "differences")
    outside = F.when(F.col("c") != F.col("main"), F.col("w"))
    least = away.groupBy("main").agg(F.min(F.struct("w", "id")).alias("nearest"), F.min(outside).alias("outer"))
    least = staged(least.select("main", "nearest", "outer"), "nearest")
    close = away.join(least, "main").filter("w + nearest.w <= 0").select(F.col("id").alias("a"), F.col("nearest.id").alias("b"))

    posted = away.select("main", "id", "c", "row", "w", F.explode("d").alias("e"))
    shared = posted.groupBy("main", "e").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ordered = posted.join(shared, ["main", "e"]).groupBy("main", "id", "c", "row", "w").agg(F.array_sort(F.collect_list(F.struct("n", "e"))).alias("t"))
    placed = ordered.select("main", "id", "c", "w", F.size("t").alias("size"), F.posexplode("t").alias("at", "t"))
    placed = placed.select("main", "id", "c", "w", "t.e", (F.col("size") - F.col("at")).alias("room")).join(least, "main")
    # one of the two lies outside the centre's component
    enough = f"{2 * unit} * room >= w + if(c = main, outer, nearest.w)"
    placed = staged(placed.filter(enough).select("main", "id", "c", "w", "e", "room"), "placed")
    side = lambda x: ["main", "e", *[F.col(k).alias(k + x) for k in ("id", "c", "w", "room")]]
    far = placed.filter("c != main").select(*side("a")).join(placed.select(*side("b")), ["main", "e"])
    far = far.filter(f"ca != cb and (cb = main or ida < idb) and {2 * unit} * least(rooma, roomb) >= wa + wb")
    return close.unionByName(far.select(F.col("ida").alias("a"), F.col("idb").alias("b"))).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``shingle_words``-word shingles have a
    similarity of ``percent`` percent or more; ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the document that carries it.  Null texts
    and texts without words are linked with nothing.  Rows that repeat an id count as
    one document.  A row without an id belongs to its copies' component, or to none.
    ``docs`` may have any other columns; they are not read.
    """
    matches = least_matches(percent)
    all_rows = staged(sketches(docs, shingle_words, key, text), "sketches")
    filled = all_rows.filter("n_shingles > 0")
    by_set = filled.groupBy("set_key").agg(F.min("id").alias("id"))
    signatures = filled.select("id", "set_key", "signature")
    classes = signatures.join(by_set.filter("id is not null"), ["set_key", "id"]).dropDuplicates(["set_key"])
    classes = staged(classes, "classes")
    postings = staged(prefix_postings(classes, matches), "postings")

    def agreeing(pairs: DataFrame) -> DataFrame:
        pairs = pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return staged(_agreeing(pairs, classes, matches), "pairs")

    ends = lambda pairs: pairs.select(F.explode(F.array("a", "b")).alias("id"), F.lit(False).alias("centre"))
    sets_of = lambda ids: temporary_table(shingle_sets(ids, docs, shingle_words, key, text), "shingles")

    # the second member differs from list to list, so a copy far from one of them is near another;
    # in a list of three it is the last, so that all of them are compared
    pivots = postings.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"), F.min_by("id", F.xxhash64("id", "token")).alias("any")
    )
    pivots = pivots.filter("n > 1").select("token", "n", "lo", F.when(F.col("n") > 3, F.col("any")).otherwise(F.col("hi")).alias("any"))
    pivots = staged(pivots, "pivots")
    pairs = agreeing(postings.join(pivots, "token").select(F.col("id").alias("a"), F.explode(F.array("lo", "any")).alias("b")))
    with small_batches(docs), sets_of(ends(pairs)) as sets:
        first = staged(confirmed(pairs, sets, percent), "links")
    joined = components(first)

    # members of each list by component; the one that is largest over all lists is the centre of the rest,
    # so texts that meet in many lists have few centres between them
    members = postings.join(pivots.filter("n > 3"), "token", "left_semi").join(joined.withColumnRenamed("node", "id"), "id", "left")
    members = staged(members.select("token", "id", F.coalesce("component", "id").alias("c")), "members")
    sizes = members.select("token", "c").distinct().join(members.groupBy("c").agg(F.count(F.lit(1)).alias("n")), "c")
    largest = sizes.groupBy("token").agg(F.max(F.struct("n", "c")).alias("top"), F.count(F.lit(1)).alias("parts"))
    largest = staged(largest.filter("parts > 1").select("token", F.col("top.c").alias("main")), "lists")
    met = members.join(largest, "token").select("main", "id", "c").distinct()
    away = staged(apart_from_centres(met, classes), "apart")
    near = (COORDINATES - matches) * 3 // 2
    far = agreeing(pairs_far_from_centres(away, matches, near))
    close = away.filter(F.size("d") <= near).select("main", "id", "c").distinct()
    several = close.groupBy("main").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).filter("lo != hi").select("main")
    close = staged(close.join(several, "main"), "close")
    around = close.select(F.inline(F.array(F.struct("id", F.lit(False).alias("centre")), F.struct(F.col("main").alias("id"), F.lit(True).alias("centre")))))
    with small_batches(docs), sets_of(around.unionByName(ends(far))) as sets:
        pairs = agreeing(pairs_around_centres(close, sets, percent)).unionByName(far).distinct()
        second = staged(confirmed(pairs, sets, percent), "links")
    joined = components(first.unionByName(second))

    by_set = by_set.join(joined.withColumnRenamed("node", "id"), "id", "left")
    by_set = by_set.select("set_key", F.coalesce("component", "id").alias("c"))
    # rows of one id with different texts: the id's smallest component counts for all
    found = all_rows.join(by_set, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("c")).otherwise(F.col("id"))
    found = found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.col("component_id").isNull()))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every group of near duplicates left, all columns unchanged.

    The one with the smallest id stays; rows without an id stay only where no other row of the group
    has one.  Rows equal in id and text count as one document, different texts of one id as several.
    """
    loose = staged(docs.filter(F.col(key).isNull()).dropDuplicates([text]), "loose")  # few or none, as a rule
    rows = docs.filter(F.col(key).isNotNull()).unionByName(loose)
    # 126 bits of two hashes as one number: no two rows of a corpus share it by chance
    high, low = F.xxhash64(key, F.lit(0), text), F.xxhash64(F.lit(1), text, key).bitwiseAND(F.lit(2**62 - 1))
    rows = rows.withColumn("__row", (high.cast("decimal(19,0)") * F.lit(2**62).cast("decimal(19,0)") + low).cast("decimal(38,0)"))
    groups = near_duplicates(rows, shingle_words, percent, "__row", text).select("__row", "component_id").dropDuplicates(["__row"])
    first = F.min(F.struct(F.col(key).isNull().alias("loose"), F.col(key).alias("id"), "__row"))
    kept = rows.select(key, "__row").join(groups, "__row").groupBy("component_id").agg(first.alias("first"))
    kept = staged(kept.select(F.col("first.__row").alias("__kept")), "kept")
    return rows.join(kept, F.col("__row") == F.col("__kept"), "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
