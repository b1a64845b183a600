"""Counts of items bought together, from per-order item sets.

Orders are first counted per distinct item set (partial aggregation folds common
sets, however hot, before the shuffle); pairs are then expanded once per distinct
set and weighted by its order count.  The result equals expanding every order but
the expansion work follows the number of distinct sets, not of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolytics.session import materialize

# Items up to which a set's pairs are made within its own row.
LARGE_SET = 64


def _unordered_pairs(items: Column) -> Column:
    """Pairs (items[i], items[j]) with i < j of an array."""
    n = F.size(items)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(
            F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda j: (j > i) & (j <= n)),
            lambda j: F.struct(F.element_at(items, i).alias("a"), F.element_at(items, j).alias("b")))))


def set_counts(sets: DataFrame, set_col: str) -> DataFrame:
    """Orders per distinct sorted item set: ``(set_col, orders)``."""
    return sets.groupBy(set_col).agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(sets: DataFrame, set_col: str, large_set: int = LARGE_SET) -> DataFrame:
    """Orders holding both items, per unordered pair: ``(item_a, item_b, orders)``.

    ``set_col`` holds each order's items as a sorted array without repeats, so
    ``item_a < item_b``.  Sets of more than ``large_set`` items are paired by a join over
    their items, so no row ever holds all pairs of a large one.
    """
    per_set = set_counts(sets.where(F.size(set_col) >= 2), set_col)
    small = per_set.where(F.size(set_col) <= large_set)
    pairs = small.select(F.explode(_unordered_pairs(F.col(set_col))).alias("p"), "orders").select("p.a", "p.b", "orders")
    # The sets are numbered once, so both sides of the join see the same numbers.
    large = materialize(per_set.where(F.size(set_col) > large_set).withColumn("_set", F.monotonically_increasing_id()), "large_sets")
    first = large.select("_set", "orders", F.posexplode(set_col).alias("_i", "a"))
    second = large.select("_set", F.posexplode(set_col).alias("_j", "b"))
    joined = first.join(second, "_set").where(F.col("_i") < F.col("_j")).select("a", "b", "orders")
    return (pairs.union(joined).groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
            .agg(F.sum("orders").cast("long").alias("orders")))


def partner_counts(sets: DataFrame, set_col: str) -> DataFrame:
    """Ordered pairs (item, partner) of different items: ``(item, partner, orders)``."""
    unordered = pair_counts(sets, set_col)
    forward = unordered.select(F.col("item_a").alias("item"), F.col("item_b").alias("partner"), "orders")
    backward = unordered.select(F.col("item_b").alias("item"), F.col("item_a").alias("partner"), "orders")
    return forward.unionByName(backward)
