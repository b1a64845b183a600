"""Figures the analysts used to compute by hand: decompositions, gaps, period rates.

All of them work on small aggregates (per month and group, per region and reason)
built in one pass over the orders; the arithmetic that follows runs on a handful of
rows with window totals instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions import metrics as M
from tokolytics.functions.dates import year_month_of_key
from tokolytics.functions.numeric import pct, ratio
from tokolytics.operators.ranking import top_n
from tokolytics.plans.marts import category as category_mart
from tokolytics.plans.model import OrderModel


def cod_share_decomposition(model: OrderModel, month_start: str | None = None,
                            month_end: str | None = None) -> DataFrame:
    """Split the change of COD share between two months into within-group and mix change.

    Groups are Java and everything outside Java.  Both weightings are reported.
    Defaults: the first and last month with orders.
    """
    f = model.orders_region.where(F.col("date_key").isNotNull()).select(
        year_month_of_key(F.col("date_key")).alias("year_month"),
        F.when(F.col("region_group") == L.JAVA, L.JAVA).otherwise(L.OUTSIDE_JAVA).alias("g"),
        (F.col("payment_group") == L.COD).alias("cod"))
    monthly = f.groupBy("year_month", "g").agg(M.orders().alias("n"), M.count_where(F.col("cod")).alias("c"))
    everywhere = Window.partitionBy()
    start = F.lit(month_start) if month_start else F.min("year_month").over(everywhere)
    end = F.lit(month_end) if month_end else F.max("year_month").over(everywhere)
    marked = monthly.withColumn("_start", start).withColumn("_end", end)
    ends = marked.where((F.col("year_month") == F.col("_start")) | (F.col("year_month") == F.col("_end")))
    is_s, is_e = F.col("year_month") == F.col("_start"), F.col("year_month") == F.col("_end")
    per_group = ends.groupBy("g").agg(
        F.sum(F.when(is_s, F.col("n"))).alias("ns"), F.sum(F.when(is_s, F.col("c"))).alias("cs"),
        F.sum(F.when(is_e, F.col("n"))).alias("ne"), F.sum(F.when(is_e, F.col("c"))).alias("ce"))
    # Column names ignore case, so the totals need names of their own.
    per_group = per_group.withColumns({f"all_{c}": F.sum(c).over(everywhere) for c in ("ns", "ne", "cs", "ce")})
    ws, we = ratio(F.col("ns"), F.col("all_ns")), ratio(F.col("ne"), F.col("all_ne"))
    rs, re_ = ratio(F.col("cs"), F.col("ns")), ratio(F.col("ce"), F.col("ne"))
    terms = per_group.select(
        (ws * (re_ - rs) * 100).alias("within_s"), ((we - ws) * re_ * 100).alias("comp_s"),
        (we * (re_ - rs) * 100).alias("within_e"), ((we - ws) * rs * 100).alias("comp_e"),
        ((ratio(F.col("all_ce"), F.col("all_ne")) - ratio(F.col("all_cs"), F.col("all_ns"))) * 100).alias("total"))
    # A group without orders in either month leaves its terms, and so the sums, unknown.
    whole = lambda term: F.when(F.count(term) == F.count(F.lit(1)), F.sum(term)).alias(term)
    agg = terms.agg(F.first("total").alias("total"), *[whole(term) for term in ("within_s", "comp_s", "within_e", "comp_e")])
    rows = F.array(
        F.struct(F.lit("start_weights").alias("weighting"), F.col("total").alias("total_change_pts"),
                 F.col("within_s").alias("within_pts"), F.col("comp_s").alias("composition_pts")),
        F.struct(F.lit("end_weights").alias("weighting"), F.col("total").alias("total_change_pts"),
                 F.col("within_e").alias("within_pts"), F.col("comp_e").alias("composition_pts")))
    return agg.select(F.explode(rows).alias("r")).select("r.*")


def rate_gap_attribution(model: OrderModel, base_region: str = L.JAVA) -> DataFrame:
    """Share of the cancellation-rate gap to the base region explained by each reason group."""
    f = model.orders_region
    per_region = f.groupBy("region_group").agg(M.orders().alias("n"), M.count_where(M.is_cancelled()).alias("k"))
    per_reason = f.where(F.col("cancel_actor") != L.NOT_CANCELLED).groupBy("region_group", "cancel_reason_group") \
        .agg(M.orders().alias("m"))
    maps = per_reason.groupBy("region_group").agg(
        F.map_from_entries(F.collect_list(F.struct("cancel_reason_group", "m"))).alias("reasons"))
    regions = per_region.join(maps, "region_group", "left")
    everywhere = Window.partitionBy()
    base = F.col("region_group") == base_region
    regions = (regions.withColumn("_bn", F.max(F.when(base, F.col("n"))).over(everywhere))
               .withColumn("_bk", F.max(F.when(base, F.col("k"))).over(everywhere))
               .withColumn("_breasons", F.first(F.when(base, F.col("reasons")), ignorenulls=True).over(everywhere)))
    others = regions.where(~base & F.col("_bn").isNotNull())
    empty = F.create_map().cast("map<string,bigint>")
    mine, theirs = F.coalesce(F.col("reasons"), empty), F.coalesce(F.col("_breasons"), empty)
    groups = F.array_distinct(F.concat(F.map_keys(mine), F.map_keys(theirs)))
    rows = others.select("region_group", "n", "k", "_bn", "_bk", F.explode(groups).alias("cancel_reason_group"),
                         mine.alias("_mine"), theirs.alias("_theirs"))
    share_r = ratio(F.coalesce(F.element_at("_mine", F.col("cancel_reason_group")), F.lit(0)), F.col("n"), 100)
    share_b = ratio(F.coalesce(F.element_at("_theirs", F.col("cancel_reason_group")), F.lit(0)), F.col("_bn"), 100)
    gap = ratio(F.col("k"), F.col("n"), 100) - ratio(F.col("_bk"), F.col("_bn"), 100)
    out = rows.select("region_group", "cancel_reason_group", gap.alias("gap_pts"), (share_r - share_b).alias("reason_gap_pts"))
    return out.withColumn("pct_of_gap", F.when(F.col("gap_pts") != 0, F.col("reason_gap_pts") * 100 / F.col("gap_pts"))) \
        .orderBy("region_group", F.desc("reason_gap_pts"), "cancel_reason_group")


def period_rate_compare(model: OrderModel, period_a: tuple[str, str] | None = None,
                        period_b: tuple[str, str] | None = None) -> DataFrame:
    """Pooled cancellation rate over two inclusive month ranges.

    Defaults: A is the earlier half of the months with orders, B the later half.
    """
    f = model.orders("status").where(F.col("date_key").isNotNull() & F.col("status_key").isNotNull())
    monthly = f.groupBy("year_month").agg(M.orders().alias("n"), M.count_where(M.is_cancelled()).alias("k"))
    everywhere = Window.partitionBy()
    if period_a and period_b:
        marked = (monthly.withColumn("_a", F.col("year_month").between(*period_a))
                  .withColumn("_b", F.col("year_month").between(*period_b)))
    else:
        ranked = monthly.withColumn("_i", F.row_number().over(Window.orderBy("year_month"))) \
            .withColumn("_count", F.count(F.lit(1)).over(everywhere))
        half = F.ceil(F.col("_count") / 2)
        marked = ranked.withColumn("_a", F.col("_i") <= half).withColumn("_b", F.col("_i") > half)
    # One row of totals, which is there even without any dated order.
    total = lambda side, value: F.coalesce(F.sum(F.when(F.col(side), F.col(value))), F.lit(0)).cast("long")
    totals = marked.agg(F.array(*[
        F.struct(F.lit(name).alias("period"), total(side, "n").alias("orders"), total(side, "k").alias("cancelled"))
        for name, side in (("A", "_a"), ("B", "_b"))]).alias("periods"))
    agg = totals.select(F.explode("periods").alias("r")).select("r.*")
    return agg.select("period", "orders", "cancelled", pct(F.col("cancelled"), F.col("orders")).alias("rate_pct")) \
        .orderBy("period")


# Sizes of the leading groups whose revenue share is reported.
TOPK_SIZES = [3, 5, 10]


def topk_share(model: OrderModel, entity: str | None = None) -> DataFrame:
    """Cumulative completed-revenue share of the top 3, 5 and 10 provinces or categories."""
    entities = [entity] if entity else ["province", "category"]
    out = None
    for ent in entities:
        if ent == "province":
            rev = model.orders_region.groupBy(F.col("provinsi").alias("name")).agg(M.completed_revenue().alias("rev"))
        elif ent == "category":
            rev = category_mart(model).select(F.col("category_name").alias("name"),
                                              F.col("revenue_completed").alias("rev"))
        else:
            raise ValueError("entity must be 'province' or 'category'")
        # The leading groups are few, whatever the number of all.
        top = top_n(rev, max(TOPK_SIZES), [F.desc("rev"), F.asc("name")]).withColumn(
            "_rank", F.row_number().over(Window.orderBy(F.desc("rev"), F.asc("name"))))
        leading = top.agg(*[F.sum(F.when(F.col("_rank") <= k, F.col("rev"))).alias(f"_k{k}") for k in TOPK_SIZES])
        agg = rev.agg(F.count(F.lit(1)).alias("entities"), F.sum("rev").alias("_total")).crossJoin(leading)  # one row each
        rows = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"_k{k}").alias("_top")) for k in TOPK_SIZES])
        part = agg.select(F.lit(ent).alias("entity"), "entities", "_total", F.explode(rows).alias("r")).select(
            "entity", F.col("r.k").cast("int").alias("k"), F.col("entities").cast("long").alias("entities"),
            pct(F.col("r._top"), F.col("_total")).alias("share_pct"))
        out = part if out is None else out.unionByName(part)
    return out.orderBy("entity", "k")


def failure_per_cod_by_region(model: OrderModel) -> DataFrame:
    f = model.orders_region.where(F.col("payment_group") == L.COD)
    agg = f.groupBy("region_group").agg(M.orders().alias("cod_orders"),
                                        M.count_where(F.col("cancel_reason_group") == L.FAILED_DELIVERY).alias("cod_failed"))
    return agg.select("region_group", "cod_orders", "cod_failed",
                      pct(F.col("cod_failed"), F.col("cod_orders")).alias("pct_failed_per_cod")).orderBy(F.desc("cod_orders"))
