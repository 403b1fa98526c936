"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optlake.llm.storage import saved


def _contract(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links every neighbour of a node to the smallest node of its neighbourhood.

    With ``larger_only`` the larger neighbours move, otherwise the node and its smaller ones.
    The smallest neighbour comes from a partial aggregate and joins back, so a node with very
    many neighbours is never gathered in one task.
    """
    if larger_only:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = links.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b); the root is the smallest node
    of the component. Self-links, repeated links and links in both directions are harmless.

    Each round's links are checkpointed, which cuts the lineage and survives lost executors.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        links = saved(_contract(_contract(links, larger_only=True), larger_only=False))
        before, state = state, links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
