"""Joins of large order frames to lookup frames.

A lookup is written down first.  Spark then knows its size in bytes and sends it to every
executor only when it fits ``spark.sql.autoBroadcastJoinThreshold``; each lookup is judged
by its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.session import materialize


def sized(df: DataFrame, name: str = "lookup") -> DataFrame:
    """``df`` computed once, with its size known to the planner of later joins."""
    table = materialize(df, name)
    if table.is_cached:
        table.count()  # a cached frame's size is known once it is filled
    return table


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])
