"""Connected components of a graph given as links between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.session import materialize


def _to_smallest(links: DataFrame) -> DataFrame:
    """Replace each node's links (u, v) by links of its neighbours v to the smallest of u and them.

    Both sides grow with the graph, so neither is sent through the driver.
    """
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.hint("merge").join(smallest, "u")


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that reaches a smaller one, as (node, component).

    ``links`` has the long columns a and b; direction, order and repeats do not matter.  Alternates two steps that
    hang a node's larger, then its smaller neighbours on the smallest one, until every
    component is a star.  Both steps are aggregations with partial sums and joins that
    Spark can split, so a node with very many links does not fill one task.  Each
    round is written down, which keeps plans short and lets lost work be redone.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where(F.col("u") != F.col("v")).distinct(), "links")
    before = None
    while True:
        # Every node sees all its neighbours; those above it move to the smallest.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Every node sees its smaller neighbours; they and it move to the smallest.
        seen = _to_smallest(large)
        small = seen.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            seen.select("u", F.col("m").alias("v"))).distinct()
        edges = materialize(small, "links")
        # Sums of hashes as decimals do not depend on the order of the rows.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
