"""Connected components of an edge list, with Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.session import materialize


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an undirected edge list; the component is its smallest node.

    Each round hangs every node's larger neighbours on the node's smallest one, and
    then its smaller neighbours on their smallest, until all components are stars.
    The number of rounds grows with the logarithm of the longest path.  Each round's
    edges are written to the checkpoint folder, so a lost executor costs one round.
    Edges with a null end or between equal nodes are left out.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    links = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = materialize(links.select(high.alias("x"), low.alias("y")).distinct(), "edges")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        larger = both.filter("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        least = larger.groupBy("x").agg(F.min("y").alias("m"))
        smaller = larger.join(least, "x").select(F.explode(F.array("x", "y")).alias("x"), F.col("m").alias("y"))
        links = materialize(smaller.filter("x != y").distinct(), "edges")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("y").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("x").alias("node"), F.col("y").alias("component")).unionByName(roots)
