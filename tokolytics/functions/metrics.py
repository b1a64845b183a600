"""The KPI vocabulary, one definition each.

Aggregates expect an order frame with ``status_group``, ``total_pembayaran`` and
``total_returned_qty``; rates are built from the aggregated counts so every job
uses the same denominators: cancellation over all orders, returns over completed
orders, revenue and order value over completed orders only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.numeric import mean_rounded, pct, sum_money


def status_group(status: Column) -> Column:
    """Completed for 'Selesai', Cancelled for 'Batal', In-Progress otherwise."""
    return (
        F.when(status == L.STATUS_DONE, L.COMPLETED)
        .when(status == L.STATUS_CANCELLED, L.CANCELLED)
        .when(status.isNotNull(), L.IN_PROGRESS)
    )


def is_completed() -> Column:
    return F.col("status_group") == L.COMPLETED


def is_cancelled() -> Column:
    return F.col("status_group") == L.CANCELLED


def has_return() -> Column:
    return F.col("total_returned_qty") > 0


def orders() -> Column:
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def completed_revenue() -> Column:
    """Exact sum of payment over completed orders; 0 when there are none."""
    return sum_money(F.when(is_completed(), F.coalesce("total_pembayaran", F.lit(0.0))).otherwise(F.lit(0.0)))


def sum_where(cond: Column, value: Column) -> Column:
    """Exact sum of ``value`` where ``cond`` holds; NULL values skipped."""
    return sum_money(F.when(cond, value))


def whole(col: Column) -> Column:
    """An exact sum rounded to whole, as double."""
    return F.round(col, 0).cast("double")


def kpi_aggregates() -> list[Column]:
    """Counts and sums behind the scorecards, under fixed working names."""
    return [
        orders().alias("_orders"),
        count_where(is_completed()).alias("_completed"),
        count_where(is_cancelled()).alias("_cancelled"),
        count_where(F.col("status_group") == L.IN_PROGRESS).alias("_in_progress"),
        completed_revenue().alias("_revenue"),
        count_where(is_completed() & has_return()).alias("_with_return"),
    ]


def revenue_completed() -> Column:
    return whole(F.col("_revenue"))


def aov_completed() -> Column:
    return mean_rounded(F.col("_revenue"), F.col("_completed"), 0)


def cancellation_rate() -> Column:
    return pct(F.col("_cancelled"), F.col("_orders"))


def return_rate() -> Column:
    return pct(F.col("_with_return"), F.col("_completed"))
