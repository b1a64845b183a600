"""Surrogate keys for dimension rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.session import materialize


def with_surrogate_key(df: DataFrame, key: str, order_by: list[str], distributed: bool = True,
                       within: list[str] | None = None) -> DataFrame:
    """Number the rows 1..n in ascending code-point order of ``order_by``, NULL last; each group of ``within`` by itself.

    The ``order_by`` values are expected to be distinct (dimension values).  The
    rows are range-partitioned on the order, numbered inside each range, and shifted by
    the number of rows in the earlier ranges; no task holds more than its range, and the
    table of per-range counts that is broadcast has one row per range.  Without
    ``distributed`` the numbering is one window, so one task, for frames whose size has
    a fixed bound.  The key is placed first.
    """
    within = within or []
    sort = [F.col(c).asc_nulls_last() for c in order_by]
    if not distributed:
        numbered = df.withColumn(key, F.row_number().over(Window.partitionBy(*within).orderBy(*sort)).cast("long"))
        return numbered.select(key, *df.columns)
    # Range membership is written down once, so the counts and the numbering below
    # see the same ranges even if a task is rerun.
    ranged = materialize(df.repartitionByRange(*within, *sort).withColumn("_range", F.spark_partition_id()),
                         f"{key}_ranges")
    counts = ranged.groupBy("_range", *within).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", *within, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range", *within).orderBy(*sort)
    numbered = ranged.join(F.broadcast(offsets), ["_range", *within]).withColumn(
        key, (F.col("_offset") + F.row_number().over(inside)).cast("long"))
    return numbered.select(key, *df.columns)
