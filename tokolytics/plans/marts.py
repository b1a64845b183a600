"""The eleven pre-aggregated marts behind the dashboard, and one that combines their dimensions.

Each mart is a small aggregate of the star schema; every rate uses the shared KPI
definitions.  Category marts take an order's categories from its own list, which is
exactly its bridge rows, so no order-level shuffle join is needed.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions import metrics as M
from tokolytics.functions.numeric import mean_rounded, pct, ratio_of_means, sum_money
from tokolytics.functions.text import list_items
from tokolytics.operators.cooccurrence import pair_counts
from tokolytics.operators.lookup import sized
from tokolytics.operators.quantiles import exact_quantiles
from tokolytics.operators.ranking import top_n, with_total
from tokolytics.plans.clean import CLEAN_ORDERS_CTE
from tokolytics.plans.model import OrderModel

MART_NAMES = [
    "mart_overview_kpi", "mart_monthly_trend", "mart_order_status", "mart_cancellation_reason",
    "mart_payment_method", "mart_regional_province", "mart_regional_city", "mart_category",
    "mart_category_pair", "mart_shipping_kurir", "mart_shipping_region_failure",
]


def _kpi_columns(jumlah: str = "jumlah_order") -> list:
    return [
        F.col("_orders").alias(jumlah),
        F.col("_completed").alias("completed_orders"),
        M.revenue_completed().alias("revenue_completed"),
        M.aov_completed().alias("aov_completed"),
        M.cancellation_rate().alias("cancellation_rate_pct"),
    ]


def category_orders(model: OrderModel, *parts: str) -> DataFrame:
    """Orders with one row per distinct category name of their list (the bridge rows)."""
    return model.orders(*parts).withColumn(
        "category_name", F.explode(F.array_distinct(list_items(F.col("product_categories")))))


def overview_kpi(model: OrderModel) -> DataFrame:
    f = model.orders("status")
    agg = f.agg(*M.kpi_aggregates(), F.min("order_date_clean").alias("periode_mulai"),
                F.max("order_date_clean").alias("periode_akhir"))
    return agg.select(
        F.col("_orders").alias("total_orders"),
        F.col("_completed").alias("completed_orders"),
        F.col("_cancelled").alias("cancelled_orders"),
        F.col("_in_progress").alias("in_progress_orders"),
        M.cancellation_rate().alias("cancellation_rate_pct"),
        M.revenue_completed().alias("revenue_completed"),
        M.aov_completed().alias("aov_completed"),
        F.col("_with_return").alias("completed_dengan_retur"),
        M.return_rate().alias("return_rate_pct"),
        "periode_mulai", "periode_akhir")


def monthly_trend(model: OrderModel) -> DataFrame:
    f = model.orders("status").where(F.col("date_key").isNotNull() & F.col("status_key").isNotNull())
    agg = f.groupBy("year_month").agg(*M.kpi_aggregates())
    return agg.select(
        "year_month", F.col("_orders").alias("jumlah_order"), F.col("_completed").alias("completed_orders"),
        F.col("_cancelled").alias("cancelled_orders"), F.col("_in_progress").alias("in_progress_orders"),
        M.revenue_completed().alias("revenue_completed"), M.cancellation_rate().alias("cancellation_rate_pct"),
        M.return_rate().alias("return_rate_pct"), (F.col("_in_progress") > 0).alias("is_incomplete_month"),
    ).orderBy("year_month")


def order_status(model: OrderModel) -> DataFrame:
    f = model.orders("status")
    agg = f.groupBy("status_key", "status_pesanan", "status_group").agg(
        M.orders().alias("jumlah_order"), M.sum_where(F.lit(True), F.col("total_pembayaran")).alias("_pay"))
    agg = with_total(agg, "_all", "jumlah_order").where(F.col("status_key").isNotNull())
    return agg.select(
        "status_pesanan", "status_group", "jumlah_order",
        pct(F.col("jumlah_order"), F.col("_all")).alias("pct_order"),
        M.whole(F.col("_pay")).alias("total_pembayaran")).orderBy(F.desc("jumlah_order"), "status_pesanan")


def cancellation_reason(model: OrderModel) -> DataFrame:
    f = model.orders("status", "reason")
    agg = f.groupBy("cancel_reason_key", "cancel_actor", "cancel_reason_group").agg(
        M.orders().alias("jumlah_order"), M.count_where(M.is_cancelled()).alias("_cancelled"))
    agg = with_total(agg, "_all_cancelled", "_cancelled")
    kept = agg.where(F.col("cancel_reason_key").isNotNull() & (F.col("cancel_actor") != L.NOT_CANCELLED))
    out = kept.groupBy("cancel_actor", "cancel_reason_group").agg(
        F.sum("jumlah_order").cast("long").alias("jumlah_order"), F.first("_all_cancelled").alias("_den"))
    return out.select("cancel_actor", "cancel_reason_group", "jumlah_order",
                      pct(F.col("jumlah_order"), F.col("_den")).alias("pct_dari_order_batal")
                      ).orderBy(F.desc("jumlah_order"), "cancel_actor", "cancel_reason_group")


def payment_method(model: OrderModel) -> DataFrame:
    f = model.orders("status", "reason", "payment").where(
        F.col("status_key").isNotNull() & F.col("cancel_reason_key").isNotNull() & F.col("payment_key").isNotNull())
    agg = f.groupBy("metode_pembayaran", "payment_group").agg(
        *M.kpi_aggregates(), M.count_where(F.col("cancel_reason_group") == L.UNPAID).alias("_unpaid"))
    return agg.select(
        "metode_pembayaran", "payment_group", *_kpi_columns(),
        pct(F.col("_cancelled") - F.col("_unpaid"), F.col("_orders")).alias("cancellation_rate_tanpa_belum_dibayar_pct"),
        M.return_rate().alias("return_rate_pct")).orderBy(F.desc("jumlah_order"), "metode_pembayaran")


def regional_province(model: OrderModel) -> DataFrame:
    agg = model.orders_region.groupBy("provinsi", "region_group").agg(
        *M.kpi_aggregates(), M.count_where(F.col("payment_group") == L.COD).alias("_cod"))
    return agg.select(
        "provinsi", "region_group", *_kpi_columns(), M.return_rate().alias("return_rate_pct"),
        pct(F.col("_cod"), F.col("_orders")).alias("pct_cod")).orderBy(F.desc("jumlah_order"), "provinsi")


def regional_city(model: OrderModel, n: int = 30) -> DataFrame:
    agg = model.orders_region.groupBy("provinsi", "kota_norm").agg(
        *M.kpi_aggregates(), M.count_where(F.col("payment_group") == L.COD).alias("_cod"))
    out = agg.select(
        "provinsi", F.col("kota_norm").alias("kota_kabupaten"), *_kpi_columns(),
        pct(F.col("_cod"), F.col("_orders")).alias("pct_cod"))
    return top_n(out, n, [F.desc("jumlah_order"), F.asc_nulls_last("provinsi"), F.asc_nulls_last("kota_kabupaten")])


def category(model: OrderModel) -> DataFrame:
    f = category_orders(model, "status").where(
        (F.col("num_product_categories") == 1) & F.col("status_key").isNotNull())
    agg = f.groupBy("category_name").agg(
        *M.kpi_aggregates(), F.sum(F.col("total_qty").cast("long")).alias("_qty"),
        F.count("total_qty").alias("_qty_n"))
    return agg.select("category_name", *_kpi_columns(),
                      mean_rounded(F.col("_qty"), F.col("_qty_n"), 2).alias("avg_qty")
                      ).orderBy(F.desc("revenue_completed"), "category_name")


def order_category_sets(model: OrderModel) -> DataFrame:
    """Each order's distinct category names, sorted by code point."""
    return model.clean.select(F.array_sort(F.array_distinct(list_items(F.col("product_categories")))).alias("cats"))


def category_pair(model: OrderModel, n: int = 20) -> DataFrame:
    pairs = pair_counts(order_category_sets(model), "cats").select(
        F.col("item_a").alias("kategori_a"), F.col("item_b").alias("kategori_b"),
        F.col("orders").alias("jumlah_order_bersama"))
    return top_n(pairs, n, [F.desc("jumlah_order_bersama"), F.asc("kategori_a"), F.asc("kategori_b")])


def shipping_kurir(model: OrderModel) -> DataFrame:
    f = model.orders("status", "shipping").where(F.col("status_key").isNotNull() & F.col("shipping_key").isNotNull())
    done = M.is_completed()
    agg = f.groupBy("kurir").agg(
        *M.kpi_aggregates(),
        M.sum_where(done, F.col("ongkir_dibayar_pembeli")).alias("_paid"),
        M.count_where(done & F.col("ongkir_dibayar_pembeli").isNotNull()).alias("_paid_n"),
        M.sum_where(done, F.col("perkiraan_ongkos_kirim")).alias("_est"),
        M.count_where(done & F.col("perkiraan_ongkos_kirim").isNotNull()).alias("_est_n"),
        M.sum_where(done, F.col("total_weight_gr")).alias("_wt"),
        M.count_where(done & F.col("total_weight_gr").isNotNull()).alias("_wt_n"))
    return agg.select(
        "kurir", *_kpi_columns(), M.return_rate().alias("return_rate_pct"),
        mean_rounded(F.col("_paid"), F.col("_paid_n"), 0).alias("avg_ongkir_dibayar"),
        paid_share_of_estimate().alias("pct_dibayar_dari_perkiraan"),
        mean_rounded(F.col("_wt"), F.col("_wt_n"), 0).alias("avg_berat_gr")).orderBy(F.desc("jumlah_order"), "kurir")


def paid_share_of_estimate():
    """100 x mean paid / mean estimate, from sums and counts; NULL if the estimate mean is 0 or NULL."""
    return ratio_of_means(F.col("_paid"), F.col("_paid_n"), F.col("_est"), F.col("_est_n"))


def shipping_region_failure(model: OrderModel, min_count: int = 50) -> DataFrame:
    f = model.region_orders("shipping").where(F.col("shipping_key").isNotNull())
    agg = f.groupBy("region_group", "kurir").agg(
        M.orders().alias("jumlah_order"),
        M.count_where(F.col("cancel_reason_group") == L.FAILED_DELIVERY).alias("pengiriman_gagal"))
    return agg.where(F.col("jumlah_order") >= min_count).select(
        "region_group", "kurir", "jumlah_order", "pengiriman_gagal",
        pct(F.col("pengiriman_gagal"), F.col("jumlah_order")).alias("pct_pengiriman_gagal")
    ).orderBy(F.desc("pct_pengiriman_gagal"), "region_group", "kurir")


CUBE_DIMENSIONS = ["year_month", "region_group", "payment_group", "kurir"]
EVERY = "ALL"


def order_cube(model: OrderModel) -> DataFrame:
    """Orders, revenue and median payment by month, region, payment group and courier, and by every subset of them.

    A dimension that a row doesn't tell apart holds 'ALL'.  Orders are first folded to one
    row per combination, and payments to one per combination and amount, so that only
    these are repeated for the sixteen subsets.
    """
    regions = sized(model.rules.province_regions.select("provinsi", "region_group"))
    f = model.orders("status", "payment", "shipping").join(regions, "provinsi", "left")
    missing = {"kurir": L.NO_COURIER}
    f = f.withColumns({name: F.coalesce(name, F.lit(missing.get(name, L.UNMAPPED))) for name in CUBE_DIMENSIONS})
    cells = f.groupBy(*CUBE_DIMENSIONS, "status_group", "total_pembayaran").agg(M.orders().alias("_n"))
    cells = sized(cells, "order_cells")

    def subsets(df: DataFrame, *fixed: str) -> DataFrame:
        kept = [c for size in range(len(CUBE_DIMENSIONS) + 1) for c in combinations(CUBE_DIMENSIONS, size)]
        return df.groupingSets([[*map(F.col, c), *map(F.col, fixed)] for c in kept], *CUBE_DIMENSIONS, *fixed)

    names = [F.coalesce(name, F.lit(EVERY)).alias(name) for name in CUBE_DIMENSIONS]
    counted = lambda group: F.sum(F.when(F.col("status_group") == group, F.col("_n")).otherwise(0))
    sums = cells.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum("_n").alias("_orders"), counted(L.COMPLETED).alias("_completed"), counted(L.CANCELLED).alias("_cancelled"),
        sum_money(F.when(M.is_completed(), F.col("total_pembayaran") * F.col("_n"))).alias("_revenue"))
    totals = subsets(sums).agg(*[F.sum(c).alias(c) for c in ["_orders", "_completed", "_cancelled"]],
                               F.coalesce(sum_money(F.col("_revenue")), F.lit(0.0)).alias("_revenue"))
    paid = cells.where(M.is_completed() & F.col("total_pembayaran").isNotNull())
    amounts = subsets(paid, "total_pembayaran").agg(F.sum("_n").alias("_n")).select(*names, "total_pembayaran", "_n")
    medians = exact_quantiles(amounts, CUBE_DIMENSIONS, F.col("total_pembayaran"), [0.5], ["median_completed_payment"], F.col("_n"))
    return totals.select(*names, "_orders", "_completed", "_cancelled", "_revenue").join(medians, CUBE_DIMENSIONS, "left").select(
        *CUBE_DIMENSIONS, F.col("_orders").alias("jumlah_order"), F.col("_completed").alias("completed_orders"),
        F.col("_cancelled").alias("cancelled_orders"), F.col("_revenue").alias("revenue_completed"), "median_completed_payment",
        M.cancellation_rate().alias("cancellation_rate_pct"))


MART_BUILDERS = {
    "mart_overview_kpi": overview_kpi,
    "mart_monthly_trend": monthly_trend,
    "mart_order_status": order_status,
    "mart_cancellation_reason": cancellation_reason,
    "mart_payment_method": payment_method,
    "mart_regional_province": regional_province,
    "mart_regional_city": regional_city,
    "mart_category": category,
    "mart_category_pair": category_pair,
    "mart_shipping_kurir": shipping_kurir,
    "mart_shipping_region_failure": shipping_region_failure,
}


# Two marts stated in SQL (DuckDB dialect) over the clean orders, the tests' second
# opinion: the fact table holds exactly one row per clean order.

OVERVIEW_KPI_SQL = CLEAN_ORDERS_CTE + """, s AS (
    SELECT count(*) AS total_orders,
           count(*) FILTER (WHERE status_pesanan = 'Selesai') AS completed_orders,
           count(*) FILTER (WHERE status_pesanan = 'Batal') AS cancelled_orders,
           count(*) FILTER (WHERE status_pesanan IS DISTINCT FROM 'Selesai'
                              AND status_pesanan IS DISTINCT FROM 'Batal') AS in_progress_orders,
           sum(CASE WHEN status_pesanan = 'Selesai' THEN CAST(total_pembayaran AS DECIMAL(38,4)) END) AS rev,
           count(*) FILTER (WHERE status_pesanan = 'Selesai' AND total_returned_qty > 0) AS completed_dengan_retur,
           min(order_date_clean) AS periode_mulai, max(order_date_clean) AS periode_akhir
    FROM clean_orders
)
SELECT total_orders, completed_orders, cancelled_orders, in_progress_orders,
       CASE WHEN total_orders > 0
            THEN ((20000 * cancelled_orders + total_orders) // (2 * total_orders)) / 100.0 END AS cancellation_rate_pct,
       CAST(round(rev, 0) AS DOUBLE) AS revenue_completed,
       CASE WHEN completed_orders > 0 THEN round(CAST(rev AS DOUBLE) / completed_orders, 0) END AS aov_completed,
       completed_dengan_retur,
       CASE WHEN completed_orders > 0
            THEN ((20000 * completed_dengan_retur + completed_orders) // (2 * completed_orders)) / 100.0 END
           AS return_rate_pct,
       periode_mulai, periode_akhir
FROM s
"""

ORDER_STATUS_SQL = CLEAN_ORDERS_CTE + """
SELECT status_pesanan,
       CASE WHEN status_pesanan = 'Selesai' THEN 'Completed' WHEN status_pesanan = 'Batal' THEN 'Cancelled'
            ELSE 'In-Progress' END AS status_group,
       count(*) AS jumlah_order,
       ((20000 * count(*) + max(t.n)) // (2 * max(t.n))) / 100.0 AS pct_order,
       CAST(round(sum(CAST(total_pembayaran AS DECIMAL(38,4))), 0) AS DOUBLE) AS total_pembayaran
FROM clean_orders, (SELECT count(*) AS n FROM clean_orders) t
WHERE status_pesanan IS NOT NULL
GROUP BY status_pesanan
"""

ORDER_CUBE_SQL = CLEAN_ORDERS_CTE + """, labelled AS (
    SELECT coalesce(strftime(o.order_date_clean, '%Y-%m'), 'Belum Terpetakan') AS year_month,
           coalesce(r.region_group, 'Belum Terpetakan') AS region_group,
           coalesce(p.payment_group, 'Belum Terpetakan') AS payment_group,
           coalesce((SELECT arg_min(s.label, (s.priority, s.rule_id)) FROM shipping_rules s
                     WHERE s.rule_kind = 'kurir' AND o.opsi_pengiriman LIKE s.like_pattern), 'Tidak disebutkan (generik)') AS kurir,
           o.status_pesanan = 'Selesai' AS done, o.status_pesanan = 'Batal' AS cancelled, o.total_pembayaran AS paid
    FROM clean_orders o
    LEFT JOIN province_regions r ON r.provinsi = o.provinsi
    LEFT JOIN payment_groups p ON p.metode_pembayaran = o.metode_pembayaran
)
SELECT coalesce(year_month, 'ALL') AS year_month, coalesce(region_group, 'ALL') AS region_group,
       coalesce(payment_group, 'ALL') AS payment_group, coalesce(kurir, 'ALL') AS kurir, count(*) AS jumlah_order,
       count(*) FILTER (WHERE done) AS completed_orders, count(*) FILTER (WHERE cancelled) AS cancelled_orders,
       coalesce(sum(paid) FILTER (WHERE done), 0) AS revenue_completed,
       quantile_cont(paid, 0.5) FILTER (WHERE done) AS median_completed_payment,
       ((20000 * count(*) FILTER (WHERE cancelled) + count(*)) // (2 * count(*))) / 100.0 AS cancellation_rate_pct
FROM labelled GROUP BY CUBE (year_month, region_group, payment_group, kurir)
"""
