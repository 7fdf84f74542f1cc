"""Approximate nearest neighbours with a pruned graph for each shard of the vectors.

Every vector is a node with at most ``EDGES`` edges.  While the graph is built, a
greedy search for each vector proposes neighbours.  Of these the nearest is kept and
all that lie closer to it than to the vector itself, by the factor ``SLACK``, are
dropped, and so on; what stays points in different directions, some of it far away.
A query walks each shard's graph with a beam of the best nodes seen so far.

Equal vectors are one node that carries their smallest ids, so copies, however many,
cost nothing and stay in the results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.session import materialize

EDGES, SLACK = 32, 1.2
#: Nodes that a beam holds while building and while answering, and how many of them step at once.
BUILD_BEAM, QUERY_BEAM, STEP = 64, 256, 4
#: Vectors in a shard, and queries that one task answers, at about most.
SHARD_VECTORS, TASK_QUERIES = 6_000, 50_000
BATCH = 256


def beam_search(x: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and similarities (``len(queries)`` by ``beam``, best first, -1: none) that walks from ``start`` find."""
    m, rows = len(queries), np.arange(len(queries))[:, None]
    ids = np.full((m, beam), -1)
    near = np.full((m, beam), -np.inf, np.float32)
    ids[:, 0], near[:, 0] = start, queries @ x[start]
    walked, seen = np.zeros((m, beam), bool), np.zeros((m, len(x) + 1), bool)
    seen[:, start] = seen[:, -1] = True  # the last column stands for "none"
    while True:
        open_ = np.where(walked | (ids < 0), beam, np.arange(beam))
        step = np.sort(open_, axis=1)[:, :STEP]
        if (step == beam).all():
            return ids, near
        valid = step < beam
        step = np.where(valid, step, 0)
        row, column = np.nonzero(valid)
        walked[row, step[row, column]] = True
        new = np.where(valid[:, :, None], edges[ids[rows, step]], -1).reshape(m, -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[rows, new]] = -1
        seen[rows, new] = True
        close = np.einsum("mcd,md->mc", x[new], queries)
        close[new < 0] = -np.inf
        ids, near = np.hstack([ids, new]), np.hstack([near, close])
        walked = np.hstack([walked, np.zeros(new.shape, bool)])
        best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        ids, near, walked = ids[rows, best], near[rows, best], walked[rows, best]


def robust_prune(x: np.ndarray, points: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """For each of ``points`` up to ``EDGES`` diverse neighbours out of its row of ``pool`` (-1: none)."""
    rows = np.arange(len(points))
    pool = np.sort(pool, axis=1)
    pool[:, 1:][pool[:, 1:] == pool[:, :-1]] = -1
    pool[pool == points[:, None]] = -1
    vectors = x[pool]
    away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("mcd,md->mc", vectors, x[points])))
    away[pool < 0] = np.inf
    kept = np.full((len(points), EDGES), -1)
    for k in range(EDGES):
        nearest = away.argmin(axis=1)
        there = np.isfinite(away[rows, nearest])
        if not there.any():
            break
        kept[:, k] = np.where(there, pool[rows, nearest], -1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("mcd,md->mc", vectors, vectors[rows, nearest])))
        away[(SLACK * apart <= away) & there[:, None]] = np.inf
        away[rows, nearest] = np.inf
    return kept


def build_graph(x: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (-1: none) and the start node for rows of unit length."""
    n, rng = len(x), np.random.default_rng(5)
    start = int((x @ x.mean(axis=0)).argmax())
    edges = np.full((n, EDGES), -1)
    if n > 1:
        edges[:, : EDGES // 2] = rng.integers(0, n, (n, EDGES // 2))
    for batch in np.array_split(rng.permutation(n), -(-n // BATCH)):
        found, _ = beam_search(x, edges, start, x[batch], BUILD_BEAM)
        edges[batch] = robust_prune(x, batch, np.hstack([found, edges[batch]]))
        # the way back: a neighbour with no room left prunes its edges anew
        source, target = np.repeat(batch, EDGES), edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), count.max(initial=0)), -1)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        edges[nodes] = robust_prune(x, nodes, np.hstack([edges[nodes], back]))
    return edges, start


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1; scaled by their largest component first, so none overflows."""
    x = np.stack(vectors).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has a direction: neither null nor zero nor with null or non-finite components."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.filter(F.col(column).isNotNull() & finite & F.exists(column, lambda x: x != 0))


def build_index(vectors: DataFrame, key: str, column: str, copies: int) -> DataFrame:
    """Graphs of all shards, a row for each distinct vector: ``dim``, ``shard``, ``node``, ``start``,
    ``vector``, ``ids`` (the ``copies`` smallest ids of the vector) and ``edges``."""
    rows = usable(vectors, column).select(F.col(key).alias("id"), F.col(column).cast("array<double>").alias("vector"))
    first = Window.partitionBy("vector").orderBy("id")
    rows = rows.filter("id is not null").distinct().withColumn("n", F.row_number().over(first)).filter(F.col("n") <= copies)
    distinct = materialize(rows.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors")
    shards = max(1, -(-distinct.count() // SHARD_VECTORS))
    dealt = distinct.select(F.size("vector").alias("dim"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "vector", "ids")

    def graph(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("ids", key=lambda s: s.str[0], ignore_index=True)  # reruns agree
        edges, start = build_graph(unit_rows(shard.vector).astype(np.float32))
        return shard.assign(node=range(len(shard)), start=start, edges=list(edges))

    schema = "dim int, shard long, vector array<double>, ids array<long>, node int, start int, edges array<int>"
    # a number given here keeps adaptive execution from merging shards, small in bytes but long to build, into one task
    dealt = dealt.repartition(2 * shards, "dim", "shard")
    return materialize(dealt.groupBy("dim", "shard").applyInPandas(graph, schema), "graphs")


def search_index(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query, ids, score)``: the ``k`` best vectors of every shard for each of ``queries`` (``query``, ``vector``).

    The score is the cosine in double precision.  Queries go to the shards of their own dimension, in
    blocks of about ``TASK_QUERIES``, each with the shard's graph.
    """
    blocks = max(1, -(-queries.count() // TASK_QUERIES))
    asked = queries.select("query", "vector", F.size("vector").alias("dim"), F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
    shards = materialize(index.select(F.col("dim").alias("d"), F.col("shard").alias("s")).distinct(), "shards")
    tasks = 2 * blocks * max(1, shards.count())
    asked = asked.join(shards, F.col("dim") == F.col("d")).select("query", "vector", "dim", F.col("s").alias("shard"), "block")
    graphs = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def answer(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or asked.empty:
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        graph = graph.sort_values("node", ignore_index=True)
        x, q = unit_rows(graph.vector), unit_rows(asked.vector)
        edges, near, out = np.stack(graph.edges), x.astype(np.float32), []
        for at in range(0, len(q), BATCH):
            found, _ = beam_search(near, edges, int(graph.start[0]), q[at : at + BATCH].astype(np.float32), max(k, QUERY_BEAM))
            score = np.einsum("mcd,md->mc", x[found], q[at : at + BATCH])
            score[found < 0] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            for i, row in enumerate(best):
                out += [(asked["query"].iloc[at + i], graph.ids[found[i, j]], score[i, j]) for j in row if found[i, j] >= 0]
        return pd.DataFrame(out, columns=["query", "ids", "score"])

    sides = [side.repartition(tasks, "dim", "shard", "block").groupBy("dim", "shard", "block") for side in (graphs, asked)]
    groups = sides[0].cogroup(sides[1])
    return groups.applyInPandas(answer, "query long, ids array<long>, score double")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each row of ``queries`` by cosine, as far as the graphs find them.

    Returns ``query_id``, ``rank`` (from 1, nearest first, ties to the smaller id), ``key`` and ``score``.
    A query never finds its own id.  Vectors that are null or zero, or hold null or non-finite components,
    take no part on either side, and only vectors of equal length are compared.  Rows that repeat an id
    with the same vector count once.  With fewer than ``k`` candidates all are returned.
    """
    index = build_index(vectors, key, column, k + 1)
    asked = usable(queries, column).select(F.col(key).alias("query_id"), F.col(column).cast("array<double>").alias("vector"))
    asked = materialize(asked.filter("query_id is not null").distinct(), "queries")
    distinct = asked.groupBy("vector").agg(F.min("query_id").alias("query"))
    found = materialize(search_index(index, distinct, k + 1), "found")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), F.get("ids", F.lit(0)))
    found = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1).drop("n")
    pairs = asked.join(distinct, "vector").select("query_id", "query").join(found, "query")
    pairs = pairs.select("query_id", F.explode("ids").alias(key), "score").filter(F.col(key) != F.col("query_id"))
    pairs = pairs.groupBy("query_id", key).agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), key)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", key, "score")
