"""Order status funnel, cancellation and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions import metrics as M
from tokolytics.functions.buckets import qty_bucket, qty_bucket_order
from tokolytics.functions.numeric import pct
from tokolytics.operators.ranking import with_total
from tokolytics.plans.marts import category_orders
from tokolytics.plans.clean import CLEAN_ORDERS_CTE
from tokolytics.plans.model import OrderModel


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def cancel_by_actor(model: OrderModel) -> DataFrame:
    f = model.orders("reason")
    agg = f.groupBy("cancel_reason_key", "cancel_actor").agg(M.orders().alias("orders"))
    agg = with_total(agg, "_all", "orders")
    agg = with_total(agg, "_cancel", F.when(F.col("cancel_reason_key").isNotNull()
                                            & (F.col("cancel_actor") != L.NOT_CANCELLED), F.col("orders")))
    kept = agg.where(F.col("cancel_reason_key").isNotNull()).groupBy("cancel_actor").agg(
        F.sum("orders").cast("long").alias("orders"), F.first("_all").alias("_all"), F.first("_cancel").alias("_cancel"))
    return kept.select(
        "cancel_actor", "orders", pct(F.col("orders"), F.col("_all")).alias("pct_all"),
        F.when(F.col("cancel_actor") != L.NOT_CANCELLED, pct(F.col("orders"), F.col("_cancel"))).alias("pct_cancelled"),
    ).orderBy(F.desc("orders"), "cancel_actor")


def cancel_by_payment_method(model: OrderModel) -> DataFrame:
    f = model.orders("status", "reason", "payment").where(_not_null("status_key", "cancel_reason_key", "payment_key"))
    actor = F.col("cancel_actor")
    agg = f.groupBy("metode_pembayaran").agg(
        M.orders().alias("orders"), M.count_where(M.is_cancelled()).alias("cancelled"),
        M.count_where(actor == "Pembeli").alias("by_buyer"), M.count_where(actor == "Sistem").alias("by_system"),
        M.count_where(actor == "Penjual").alias("by_seller"),
        M.count_where(F.col("cancel_reason_group") == L.UNPAID).alias("unpaid"))
    return agg.select(
        "metode_pembayaran", "orders", "cancelled", pct(F.col("cancelled"), F.col("orders")).alias("cancellation_rate_pct"),
        "by_buyer", "by_system", "by_seller", "unpaid",
        pct(F.col("cancelled") - F.col("unpaid"), F.col("orders")).alias("rate_without_unpaid_pct"),
    ).orderBy(F.desc("orders"), "metode_pembayaran")


def reason_by_payment_group(model: OrderModel) -> DataFrame:
    f = model.orders("reason", "payment").where(
        _not_null("cancel_reason_key", "payment_key") & (F.col("cancel_actor") != L.NOT_CANCELLED))
    agg = f.groupBy("payment_group", "cancel_reason_group").agg(M.orders().alias("orders"))
    agg = with_total(agg, "_group", "orders", ["payment_group"])
    return agg.select("payment_group", "cancel_reason_group", "orders",
                      pct(F.col("orders"), F.col("_group")).alias("pct_in_group")
                      ).orderBy("payment_group", F.desc("orders"), "cancel_reason_group")


def cancel_monthly(model: OrderModel) -> DataFrame:
    f = model.orders("status").where(_not_null("date_key", "status_key"))
    agg = f.groupBy("year_month").agg(M.orders().alias("orders"), M.count_where(M.is_cancelled()).alias("cancelled"))
    return agg.select("year_month", "orders", "cancelled",
                      pct(F.col("cancelled"), F.col("orders")).alias("cancellation_rate_pct")).orderBy("year_month")


def cancel_by_qty_bucket(model: OrderModel) -> DataFrame:
    f = model.orders("status").where(_not_null("status_key"))
    q = F.col("total_qty")
    agg = f.groupBy(qty_bucket(q).alias("qty_bucket"), qty_bucket_order(q).alias("bucket_order")).agg(
        M.orders().alias("orders"), M.count_where(M.is_cancelled()).alias("cancelled"))
    return agg.select("qty_bucket", "bucket_order", "orders", "cancelled",
                      pct(F.col("cancelled"), F.col("orders")).alias("cancellation_rate_pct")).orderBy("bucket_order")


def reason_share_by_dimension(model: OrderModel, reason_group: str = L.FAILED_DELIVERY,
                              dimension: str | None = None) -> DataFrame:
    """How the orders of one reason group split over payment methods and/or couriers."""
    dims = [dimension] if dimension else ["payment", "courier"]
    out = None
    for dim in dims:
        if dim == "payment":
            f = model.orders("reason", "payment").where(F.col("payment_key").isNotNull())
            value = F.col("metode_pembayaran")
        elif dim == "courier":
            f = model.orders("reason", "shipping").where(F.col("shipping_key").isNotNull())
            value = F.col("kurir")
        else:
            raise ValueError("dimension must be 'payment' or 'courier'")
        f = f.where(F.col("cancel_reason_group") == reason_group)
        agg = with_total(f.groupBy(value.alias("value")).agg(M.orders().alias("orders")), "_all", "orders")
        part = agg.select(F.lit(dim).alias("dimension"), "value", "orders", pct(F.col("orders"), F.col("_all")).alias("pct"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("dimension", F.desc("orders"), "value")


def reason_by_actor(model: OrderModel) -> DataFrame:
    f = model.orders("reason").where(_not_null("cancel_reason_key") & (F.col("cancel_actor") != L.NOT_CANCELLED))
    agg = with_total(f.groupBy("cancel_reason_group", "cancel_actor").agg(M.orders().alias("orders")), "_all", "orders")
    return agg.select("cancel_reason_group", "cancel_actor", "orders",
                      pct(F.col("orders"), F.col("_all")).alias("pct_of_cancelled")).orderBy(F.desc("orders"),
                                                                                             "cancel_reason_group")


def return_by_status_group(model: OrderModel) -> DataFrame:
    f = model.orders("status").where(_not_null("status_key"))
    return f.groupBy("status_group").agg(M.orders().alias("orders"), M.count_where(M.has_return()).alias("with_return")) \
        .orderBy(F.desc("orders"))


def _completed(model: OrderModel, *parts: str) -> DataFrame:
    return model.orders("status", *parts).where(M.is_completed())


def return_overview(model: OrderModel) -> DataFrame:
    f = _completed(model)
    agg = f.agg(M.orders().alias("completed_orders"), M.count_where(M.has_return()).alias("with_return"),
                F.coalesce(F.sum(F.coalesce(F.col("total_qty"), F.lit(0)).cast("long")), F.lit(0)).alias("qty_completed"),
                F.coalesce(F.sum(F.coalesce(F.col("total_returned_qty"), F.lit(0)).cast("long")), F.lit(0)).alias("qty_returned"))
    return agg.select("completed_orders", "with_return",
                      pct(F.col("with_return"), F.col("completed_orders")).alias("return_rate_order_pct"),
                      F.col("qty_completed").cast("long").alias("qty_completed"),
                      F.col("qty_returned").cast("long").alias("qty_returned"),
                      pct(F.col("qty_returned"), F.col("qty_completed")).alias("return_rate_qty_pct"))


def return_full_vs_partial(model: OrderModel) -> DataFrame:
    f = _completed(model).where(M.has_return())
    kind = F.when(F.col("total_returned_qty") >= F.col("total_qty"), "Retur penuh").otherwise("Retur sebagian")
    return f.groupBy(kind.alias("tipe_retur")).agg(M.orders().alias("orders")).orderBy("tipe_retur")


def _return_rate(df: DataFrame, keys: list, min_count: int | None = None) -> DataFrame:
    agg = df.groupBy(*keys).agg(M.orders().alias("completed_orders"), M.count_where(M.has_return()).alias("with_return"))
    if min_count is not None:
        agg = agg.where(F.col("completed_orders") >= min_count)
    return agg.withColumn("return_rate_pct", pct(F.col("with_return"), F.col("completed_orders")))


def return_by_payment_group(model: OrderModel) -> DataFrame:
    f = _completed(model, "payment").where(_not_null("payment_key"))
    return _return_rate(f, ["payment_group"]).orderBy(F.desc("completed_orders"))


def return_by_province(model: OrderModel, min_count: int = 200) -> DataFrame:
    f = _completed(model, "location").where(_not_null("location_key"))
    return _return_rate(f, ["provinsi"], min_count).orderBy(F.desc("return_rate_pct"), "provinsi")


def return_by_category(model: OrderModel, min_count: int = 100) -> DataFrame:
    f = category_orders(model, "status").where(M.is_completed())
    return _return_rate(f, ["category_name"], min_count).orderBy(F.desc("return_rate_pct"), "category_name")


def return_by_qty_bucket(model: OrderModel) -> DataFrame:
    f = _completed(model).where(F.col("total_qty").isNotNull())
    q = F.col("total_qty")
    out = _return_rate(f, [qty_bucket(q).alias("qty_bucket"), qty_bucket_order(q).alias("bucket_order")])
    return out.select("qty_bucket", "bucket_order", "completed_orders", "with_return", "return_rate_pct").orderBy("bucket_order")


def return_monthly(model: OrderModel) -> DataFrame:
    f = _completed(model).where(_not_null("date_key"))
    return _return_rate(f, ["year_month"]).orderBy("year_month")


# Two results stated in SQL (DuckDB dialect) over the clean orders, the tests' second
# opinion.  Shares are rounded exactly, halves away from zero, with integer division.

CANCEL_MONTHLY_SQL = CLEAN_ORDERS_CTE + """
SELECT strftime(order_date_clean, '%Y-%m') AS year_month, count(*) AS orders,
       count(*) FILTER (WHERE status_pesanan = 'Batal') AS cancelled,
       ((20000 * count(*) FILTER (WHERE status_pesanan = 'Batal') + count(*)) // (2 * count(*))) / 100.0
           AS cancellation_rate_pct
FROM clean_orders WHERE order_date_clean IS NOT NULL AND status_pesanan IS NOT NULL
GROUP BY 1
"""

RETURN_OVERVIEW_SQL = CLEAN_ORDERS_CTE + """, s AS (
    SELECT count(*) AS completed_orders,
           count(*) FILTER (WHERE total_returned_qty > 0) AS with_return,
           coalesce(sum(coalesce(total_qty, 0)), 0) AS qty_completed,
           coalesce(sum(coalesce(total_returned_qty, 0)), 0) AS qty_returned
    FROM clean_orders WHERE status_pesanan = 'Selesai'
)
SELECT completed_orders, with_return,
       CASE WHEN completed_orders <> 0
            THEN ((20000 * with_return + completed_orders) // (2 * completed_orders)) / 100.0 END
           AS return_rate_order_pct,
       CAST(qty_completed AS BIGINT) AS qty_completed, CAST(qty_returned AS BIGINT) AS qty_returned,
       CASE WHEN qty_completed <> 0
            THEN sign(qty_returned) * sign(qty_completed)
                 * ((20000 * abs(qty_returned) + abs(qty_completed)) // (2 * abs(qty_completed))) / 100.0 END
           AS return_rate_qty_pct
FROM s
"""
