"""Connected components by alternating star contractions.

Each pass ties the neighbours of a node to the smallest of them; large stars
and small stars take turns until every node hangs on the smallest node of its
component. Passes grow with the logarithm of the component size. Everything
is a grouped minimum (combined before the shuffle) and a join, so a hub with a
third of all edges is no single task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwork.llm.workspace import Workspace


def _contract(edges: DataFrame, large: bool) -> DataFrame:
    """One star pass over edges (a, b) with a > b."""
    around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    tied = around.join(least, "a")
    if large:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = tied.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.distinct()


def connected_components(work: Workspace, edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b).

    Nodes are of any ordered type. Edges with a null end and loops are ignored,
    so a node without another edge is not in the result; repeated and
    reversed edges count once. No edges give an empty table.
    """
    edges = work.save(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            break
        state, before = now, edges
        edges = work.save(_contract(_contract(edges, large=True), large=False))
        work.drop(before)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
