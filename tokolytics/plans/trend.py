"""Revenue of each month against the same month a year earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.dates import year_month
from tokolytics.functions.metrics import count_where, orders, sum_where
from tokolytics.plans.clean import CLEAN_ORDERS_CTE


def revenue_year_change(clean: DataFrame) -> DataFrame:
    """What changed a month's revenue: the number of orders, the share completed or their value.

    Revenue is orders x completed share x value per completed order.  The effects replace
    the earlier month's factors by this month's one after another, so they add up to the
    whole change.  They are NULL where a factor is missing, which is so if either month
    has no completed order; a month without orders a year earlier leaves nothing to compare.
    """
    day = F.col("order_date_clean")
    months = clean.where(day.isNotNull()).groupBy(year_month(day).alias("year_month"), F.year(day).alias("_year"), F.month(day).alias("_month")).agg(
        orders().alias("_n"), count_where(F.col("status_pesanan") == L.STATUS_DONE).alias("_completed"),
        count_where(F.col("status_pesanan") == L.STATUS_CANCELLED).alias("_cancelled"),
        F.coalesce(sum_where(F.col("status_pesanan") == L.STATUS_DONE, F.col("total_pembayaran")), F.lit(0.0)).alias("revenue_completed"))
    months = months.withColumns({"_share": F.col("_completed") / F.col("_n"),
                                 "_value": F.col("revenue_completed") / F.nullif(F.col("_completed"), F.lit(0))})
    year_ago = Window.partitionBy("_month").orderBy("_year").rangeBetween(-1, -1)
    months = months.withColumns({f"{name}_ago": F.first(name).over(year_ago) for name in ["_n", "_share", "_value", "revenue_completed"]})
    n, share, value = F.col("_n"), F.col("_share"), F.col("_value")
    n_ago, share_ago, value_ago = F.col("_n_ago"), F.col("_share_ago"), F.col("_value_ago")
    both = value.isNotNull()
    return months.select(
        "year_month", (n > F.col("_completed") + F.col("_cancelled")).alias("is_incomplete_month"), "revenue_completed",
        F.col("revenue_completed_ago").alias("revenue_year_ago"),
        (F.col("revenue_completed") - F.col("revenue_completed_ago")).alias("revenue_change"),
        F.when(both, (n - n_ago) * share_ago * value_ago).alias("orders_effect"),
        F.when(both, n * (share - share_ago) * value_ago).alias("completion_effect"),
        (n * share * (value - value_ago)).alias("value_effect")).orderBy("year_month")


REVENUE_YEAR_CHANGE_SQL = CLEAN_ORDERS_CTE + """, months AS (
    SELECT date_trunc('month', order_date_clean) AS m, count(*) AS n,
           count(*) FILTER (WHERE status_pesanan = 'Selesai') AS done,
           count(*) FILTER (WHERE status_pesanan IS DISTINCT FROM 'Selesai' AND status_pesanan IS DISTINCT FROM 'Batal') AS open,
           coalesce(sum(total_pembayaran) FILTER (WHERE status_pesanan = 'Selesai'), 0) AS rev
    FROM clean_orders WHERE order_date_clean IS NOT NULL GROUP BY 1
)
SELECT strftime(b.m, '%Y-%m') AS year_month, b.open > 0 AS is_incomplete_month, b.rev AS revenue_completed,
       a.rev AS revenue_year_ago, b.rev - a.rev AS revenue_change,
       CASE WHEN a.done > 0 AND b.done > 0 THEN (b.n - a.n) * a.rev / a.n END AS orders_effect,
       CASE WHEN a.done > 0 AND b.done > 0 THEN (b.done - b.n * a.done / a.n) * a.rev / a.done END AS completion_effect,
       CASE WHEN a.done > 0 AND b.done > 0 THEN b.rev - b.done * a.rev / a.done END AS value_effect
FROM months b LEFT JOIN months a ON a.m = b.m - INTERVAL 1 YEAR
"""
