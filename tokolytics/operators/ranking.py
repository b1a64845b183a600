"""Top-N lists, running shares and concentration of aggregated results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.session import materialize


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` (give tie-breaks so the set is stable).

    Planned as a per-partition top-N followed by one small merge.
    """
    return df.orderBy(*order).limit(n)


def with_running_sums(df: DataFrame, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Add running sums over the whole frame in ``order``; a running sum of 1 is the rank.

    Rows are put into ranges of the order.  Each range sums its own rows and adds what the
    ranges before it hold, so no task sees more than one range.  Rows that tie are taken
    one after the other; give tie-breaks so that their order is stable.
    """
    # The ranges are written down once, so that totals and sums see the same ones.
    values = {f"_{name}": value for name, value in sums.items()}
    ranged = materialize(df.withColumns(values).repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values]).select(
        "_range", *[F.sum(v).over(earlier).alias(f"{v}_before") for v in values])
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per range.
    summed = ranged.join(F.broadcast(offsets), "_range")
    total = lambda v: F.coalesce(F.sum(v).over(inside) + F.coalesce(f"{v}_before", F.lit(0)), f"{v}_before")
    return summed.select(*df.columns, *[total(v).alias(v[1:]) for v in values])


def with_total(df: DataFrame, name: str, value: str | Column, partition: list[str] | None = None) -> DataFrame:
    """Add the total of ``value`` over the frame (or over each ``partition``)."""
    col = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return df.withColumn(name, F.sum(col).over(w))
