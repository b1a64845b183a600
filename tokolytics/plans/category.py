"""Product categories: name quality, incidence, single-category scorecards and pairs.

An order's revenue is never split across its categories: revenue measures use
single-category orders only, and the bridge serves incidence measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.functions import metrics as M
from tokolytics.functions.numeric import mean_rounded, pct
from tokolytics.functions.text import normalise_category
from tokolytics.operators.cooccurrence import partner_counts
from tokolytics.operators.ranking import top_n, with_total
from tokolytics.operators.similarity import similar_pairs
from tokolytics.plans.marts import category_orders, order_category_sets
from tokolytics.plans.model import OrderModel


def category_name_quality(model: OrderModel) -> DataFrame:
    return model.dim_category.agg(
        F.count(F.lit(1)).alias("names"),
        F.count_distinct(normalise_category(F.col("category_name"))).alias("normalised_names"))


def category_listing(model: OrderModel) -> DataFrame:
    f = model.bridge_order_category.join(model.dim_category, "category_key")
    return f.groupBy("category_name").agg(M.orders().alias("orders")) \
        .orderBy(F.desc("orders"), "category_name")


def similar_category_names(model: OrderModel, max_distance: int = 3) -> DataFrame:
    return similar_pairs(model.dim_category, "category_name", max_distance).orderBy("distance", "name_a", "name_b")


def category_incidence(model: OrderModel) -> DataFrame:
    f = category_orders(model, "status").where(F.col("status_key").isNotNull())
    agg = f.groupBy("category_name").agg(
        M.orders().alias("orders"), M.count_where(F.col("num_product_categories") > 1).alias("multi_category_orders"),
        M.count_where(M.is_cancelled()).alias("_cancelled"),
        F.sum(F.col("total_qty").cast("long")).alias("_qty"), F.count("total_qty").alias("_qty_n"))
    return agg.select("category_name", "orders", "multi_category_orders",
                      pct(F.col("multi_category_orders"), F.col("orders")).alias("pct_multi"),
                      pct(F.col("_cancelled"), F.col("orders")).alias("cancellation_rate_pct"),
                      mean_rounded(F.col("_qty"), F.col("_qty_n"), 2).alias("avg_qty")).orderBy(F.desc("orders"))


def category_bulk(model: OrderModel, min_count: int = 50) -> DataFrame:
    f = category_orders(model, "status").where(
        (F.col("num_product_categories") == 1) & F.col("total_qty").isNotNull() & F.col("status_key").isNotNull())
    q = F.col("total_qty")
    agg = f.groupBy("category_name").agg(
        M.orders().alias("orders"), F.sum(q.cast("long")).alias("_qty"),
        F.percentile(q, 0.5).alias("median_qty"), M.count_where(q >= 11).alias("_bulk"))
    return agg.where(F.col("orders") >= min_count).select(
        "category_name", "orders", mean_rounded(F.col("_qty"), F.col("orders"), 2).alias("avg_qty"),
        "median_qty", pct(F.col("_bulk"), F.col("orders")).alias("pct_bulk")).orderBy(F.desc("pct_bulk"), "category_name")


def category_top_partner(model: OrderModel) -> DataFrame:
    pairs = partner_counts(order_category_sets(model), "cats")
    w = Window.partitionBy("item").orderBy(F.desc("orders"), F.asc("partner"))
    best = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return best.select(F.col("item").alias("category_name"), F.col("partner").alias("top_partner"),
                       F.col("orders").alias("shared_orders")).orderBy("category_name")


def top_category_trend(model: OrderModel, n: int = 5) -> DataFrame:
    f = category_orders(model, "status").where(
        (F.col("num_product_categories") == 1) & F.col("date_key").isNotNull() & F.col("status_key").isNotNull())
    monthly = f.groupBy("category_name", "year_month").agg(M.orders().alias("orders"), M.completed_revenue().alias("_rev"))
    totals = monthly.groupBy("category_name").agg(F.sum("_rev").alias("_total"))
    best = top_n(totals, n, [F.desc("_total"), F.asc("category_name")]).select("category_name")
    return monthly.join(F.broadcast(best), "category_name").select(
        "category_name", "year_month", "orders", M.whole(F.col("_rev")).alias("revenue_completed")
    ).orderBy("category_name", "year_month")


def category_coverage(model: OrderModel) -> DataFrame:
    f = model.orders("status").where(F.col("status_key").isNotNull())
    kind = F.when(F.col("num_product_categories") == 1, "Single-category").otherwise("Multi-category")
    agg = f.groupBy(kind.alias("order_type")).agg(M.orders().alias("orders"), M.completed_revenue().alias("_rev"))
    agg = with_total(with_total(agg, "_all", "orders"), "_all_rev", "_rev")
    return agg.select("order_type", "orders", pct(F.col("orders"), F.col("_all")).alias("pct_orders"),
                      M.whole(F.col("_rev")).alias("revenue_completed"),
                      pct(F.col("_rev"), F.col("_all_rev")).alias("pct_revenue")).orderBy(F.desc("orders"))
