"""Connected components of large graphs by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastflow.llm.storage import stored


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of every node to the smallest among them and itself.

    With ``larger`` only neighbours above the node are tied, else the node
    and those below it. Both keep the graph's components.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("centre"))
    tied = both.join(centre, "a")
    if larger:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("centre").alias("b"))
    else:
        tied = tied.where("b != centre").select(F.col("b").alias("a"), F.col("centre").alias("b")).unionByName(
            centre.select("a", F.col("centre").alias("b")))
    return tied.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b): root is the component's smallest node.

    Rounds grow with the logarithm of the component size, also for long
    chains. Only two numbers a round reach the driver. Edges from a node to
    itself are ignored, so a node that has no other edge isn't returned.
    """
    edges = stored(edges.where("a != b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
