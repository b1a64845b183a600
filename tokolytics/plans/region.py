"""Regional performance: city name quality, province and region scorecards, mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions import metrics as M
from tokolytics.functions.dates import year_month_of_key
from tokolytics.functions.numeric import mean_rounded, money, pct, sum_money
from tokolytics.functions.text import city_prefix_class
from tokolytics.operators.ranking import top_n, with_running_sums, with_total
from tokolytics.operators.similarity import similar_pairs
from tokolytics.plans.model import OrderModel


def _city_spellings(model: OrderModel) -> DataFrame:
    """Orders per (provinsi, kota_raw, kota_norm): the small frame name checks work on."""
    return model.orders_region.groupBy("provinsi", "kota_raw", "kota_norm").agg(M.orders().alias("orders"))


def city_name_quality(model: OrderModel) -> DataFrame:
    s = _city_spellings(model)
    return s.agg(F.count_distinct("kota_raw").alias("raw_names"), F.count_distinct("kota_norm").alias("norm_names"),
                 F.count_distinct("provinsi", "kota_raw").alias("raw_pairs"),
                 F.count_distinct("provinsi", "kota_norm").alias("norm_pairs"))


def city_name_patterns(model: OrderModel) -> DataFrame:
    s = _city_spellings(model).withColumn("prefix_class", city_prefix_class(F.col("kota_norm")))
    return s.groupBy("prefix_class").agg(
        F.count_distinct("kota_norm").alias("cities"), F.sum("orders").cast("long").alias("orders"),
        F.min("kota_norm").alias("example_min"), F.max("kota_norm").alias("example_max")).orderBy(F.desc("orders"))


def city_name_variants(model: OrderModel, n: int = 30) -> DataFrame:
    per_raw = _city_spellings(model).groupBy("kota_norm", "kota_raw").agg(F.sum("orders").alias("orders"))
    agg = per_raw.groupBy("kota_norm").agg(
        F.count("kota_raw").alias("spellings"), F.sum("orders").cast("long").alias("orders"),
        F.concat_ws(" | ", F.array_sort(F.collect_list("kota_raw"))).alias("variants"))
    return top_n(agg.where(F.col("spellings") > 1), n, [F.desc("spellings"), F.desc("orders"), F.asc("kota_norm")])


def similar_city_names(model: OrderModel, max_distance: int = 2, n: int = 40) -> DataFrame:
    names = _city_spellings(model).groupBy("provinsi", "kota_norm").agg(F.sum("orders").cast("long").alias("orders"))
    pairs = similar_pairs(names, "kota_norm", max_distance, ["provinsi"])
    a = names.select("provinsi", F.col("kota_norm").alias("name_a"), F.col("orders").alias("orders_a"))
    b = names.select("provinsi", F.col("kota_norm").alias("name_b"), F.col("orders").alias("orders_b"))
    scored = pairs.join(a, ["provinsi", "name_a"]).join(b, ["provinsi", "name_b"]).select(
        "provinsi", "name_a", "name_b", "distance", "orders_a", "orders_b")
    return top_n(scored, n, [F.asc("distance"), F.desc(F.col("orders_a") + F.col("orders_b")),
                             F.asc("provinsi"), F.asc("name_a"), F.asc("name_b")])


def multi_province_city_names(model: OrderModel, n: int = 30) -> DataFrame:
    per_prov = _city_spellings(model).groupBy("kota_norm", "provinsi").agg(F.sum("orders").alias("orders"))
    agg = per_prov.groupBy("kota_norm").agg(
        F.count("provinsi").alias("provinces"), F.sum("orders").cast("long").alias("orders"),
        F.concat_ws(" | ", F.array_sort(F.collect_list("provinsi"))).alias("province_list"))
    return top_n(agg.where(F.col("provinces") > 1), n, [F.desc("provinces"), F.desc("orders"), F.asc("kota_norm")])


def _city_kpis(model: OrderModel) -> DataFrame:
    return model.orders_region.groupBy("provinsi", "kota_norm").agg(*M.kpi_aggregates())


def top_cities(model: OrderModel, n: int = 20) -> DataFrame:
    out = _city_kpis(model).select(
        "provinsi", "kota_norm", F.col("_orders").alias("orders"), F.col("_completed").alias("completed_orders"),
        M.revenue_completed().alias("revenue_completed"), M.cancellation_rate().alias("cancellation_rate_pct"))
    return top_n(out, n, [F.desc("orders"), F.asc("provinsi"), F.asc("kota_norm")])


def city_concentration(model: OrderModel) -> DataFrame:
    """Cities needed for half and four fifths of orders and of completed revenue."""
    cities = _city_kpis(model).select("provinsi", "kota_norm", money(F.col("_orders")).alias("orders"),
                                      F.col("_revenue").alias("revenue"))
    out = None
    for measure in ("orders", "revenue"):
        order = [F.desc(measure), F.asc("provinsi"), F.asc("kota_norm")]
        ranked = with_running_sums(cities, order, {"_run": F.col(measure), "_rank": F.lit(1)})
        totals = cities.agg(F.sum(measure).alias("_total"))
        ranked = ranked.crossJoin(F.broadcast(totals))  # one row
        agg = ranked.agg(
            F.count(F.lit(1)).alias("total_cities"),
            F.min(F.when(F.col("_run") * 2 >= F.col("_total"), F.col("_rank"))).cast("long").alias("cities_for_50_pct"),
            F.min(F.when(F.col("_run") * 5 >= F.col("_total") * 4, F.col("_rank"))).cast("long").alias("cities_for_80_pct"),
            F.max(F.when(F.col("_rank") == 10, F.col("_run"))).alias("_top10"),
            F.first("_total").alias("_t"))
        part = agg.select(F.lit(measure).alias("measure"), "total_cities", "cities_for_50_pct", "cities_for_80_pct",
                          pct(F.col("_top10"), F.col("_t")).alias("top10_share_pct"))
        out = part if out is None else out.unionByName(part)
    return out


def province_scorecard(model: OrderModel) -> DataFrame:
    agg = model.orders_region.groupBy("provinsi", "region_group").agg(
        *M.kpi_aggregates(), M.count_where(F.col("payment_group") == L.COD).alias("_cod"))
    agg = with_total(with_total(agg, "_all", "_orders"), "_all_rev", "_revenue")
    agg = with_running_sums(agg, [F.desc("_revenue"), F.asc("provinsi"), F.asc("region_group")], {"_cum_rev": F.col("_revenue")})
    return agg.select(
        "provinsi", "region_group", F.col("_orders").alias("orders"), pct(F.col("_orders"), F.col("_all")).alias("pct_orders"),
        F.col("_completed").alias("completed_orders"), M.revenue_completed().alias("revenue_completed"),
        pct(F.col("_revenue"), F.col("_all_rev")).alias("pct_revenue"),
        pct(F.col("_cum_rev"), F.col("_all_rev")).alias("cum_pct_revenue"),
        M.aov_completed().alias("aov_completed"), M.cancellation_rate().alias("cancellation_rate_pct"),
        F.col("_with_return").alias("completed_dengan_retur"), M.return_rate().alias("return_rate_pct"),
        pct(F.col("_cod"), F.col("_orders")).alias("pct_cod")).orderBy(F.desc("revenue_completed"), "provinsi")


def region_scorecard(model: OrderModel) -> DataFrame:
    agg = model.orders_region.groupBy("region_group").agg(
        F.count_distinct("provinsi").alias("provinces"), *M.kpi_aggregates(),
        M.count_where(F.col("payment_group") == L.COD).alias("_cod"))
    agg = with_total(with_total(agg, "_all", "_orders"), "_all_rev", "_revenue")
    return agg.select(
        "region_group", "provinces", F.col("_orders").alias("orders"), pct(F.col("_orders"), F.col("_all")).alias("pct_orders"),
        F.col("_completed").alias("completed_orders"), M.revenue_completed().alias("revenue_completed"),
        pct(F.col("_revenue"), F.col("_all_rev")).alias("pct_revenue"), M.aov_completed().alias("aov_completed"),
        M.cancellation_rate().alias("cancellation_rate_pct"), M.return_rate().alias("return_rate_pct"),
        pct(F.col("_cod"), F.col("_orders")).alias("pct_cod")).orderBy(F.desc("orders"))


def cancel_cod_split(model: OrderModel, min_count: int = 200) -> DataFrame:
    """Cancellation rate overall, for COD and non-COD, nationally ('ALL') and per province."""
    cod = F.col("payment_group") == L.COD
    per_prov = model.orders_region.groupBy("provinsi").agg(
        M.orders().alias("orders"), M.count_where(M.is_cancelled()).alias("cancelled"),
        M.count_where(cod).alias("cod_orders"), M.count_where(cod & M.is_cancelled()).alias("cod_cancelled"),
        M.count_where(F.col("cancel_reason_group") == L.UNPAID).alias("unpaid"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["orders", "cancelled", "cod_orders", "cod_cancelled", "unpaid"]]
    national = per_prov.agg(*sums).select(F.lit("ALL").alias("provinsi"), "*")
    rows = national.unionByName(per_prov.where(F.col("orders") >= min_count))
    non_cod = F.col("orders") - F.col("cod_orders")
    return rows.select(
        "provinsi", "orders", pct(F.col("cancelled"), F.col("orders")).alias("rate_all_pct"), "cod_orders",
        pct(F.col("cod_cancelled"), F.col("cod_orders")).alias("rate_cod_pct"), non_cod.alias("non_cod_orders"),
        pct(F.col("cancelled") - F.col("cod_cancelled"), non_cod).alias("rate_non_cod_pct"),
        pct(F.col("cancelled") - F.col("unpaid"), F.col("orders")).alias("rate_without_unpaid_pct"),
    ).orderBy(F.col("provinsi") != "ALL", F.desc("orders"), "provinsi")


def shipping_cost_by_region(model: OrderModel) -> DataFrame:
    f = model.orders_region.where(M.is_completed())
    cols = {"paid": "ongkir_dibayar_pembeli", "est": "perkiraan_ongkos_kirim", "wt": "total_weight_gr"}
    aggs = [M.orders().alias("completed_orders"), M.count_where(F.col("ongkir_dibayar_pembeli") == 0).alias("_free")]
    for alias, c in cols.items():
        aggs += [sum_money(F.col(c)).alias(f"_{alias}"), F.count(c).alias(f"_{alias}_n")]
    agg = f.groupBy("region_group").agg(*aggs)
    return agg.select("region_group", "completed_orders",
                      mean_rounded(F.col("_paid"), F.col("_paid_n")).alias("avg_ongkir_dibayar"),
                      mean_rounded(F.col("_est"), F.col("_est_n")).alias("avg_perkiraan_ongkir"),
                      mean_rounded(F.col("_wt"), F.col("_wt_n")).alias("avg_berat_gr"),
                      pct(F.col("_free"), F.col("completed_orders")).alias("pct_free_shipping")
                      ).orderBy(F.desc("completed_orders"))


def monthly_java_cod_mix(model: OrderModel) -> DataFrame:
    f = model.orders_region.where(F.col("date_key").isNotNull()) \
        .withColumn("year_month", year_month_of_key(F.col("date_key")))
    java, cod = F.col("region_group") == L.JAVA, F.col("payment_group") == L.COD
    agg = f.groupBy("year_month").agg(
        M.orders().alias("orders"), M.count_where(java).alias("_java"), M.count_where(cod).alias("_cod"),
        M.count_where(java & cod).alias("_java_cod"))
    return agg.select("year_month", "orders", pct(F.col("_java"), F.col("orders")).alias("pct_java"),
                      pct(F.col("_cod"), F.col("orders")).alias("pct_cod_all"),
                      pct(F.col("_java_cod"), F.col("_java")).alias("pct_cod_java"),
                      pct(F.col("_cod") - F.col("_java_cod"), F.col("orders") - F.col("_java")).alias("pct_cod_outside")
                      ).orderBy("year_month")


def reason_mix_by_region(model: OrderModel) -> DataFrame:
    """Reason-group shares of all orders of each region (one pass, window on the aggregate)."""
    agg = model.orders_region.groupBy("region_group", "cancel_reason_group", "cancel_actor").agg(M.orders().alias("orders"))
    agg = with_total(agg, "_region", "orders", ["region_group"])
    kept = agg.where(F.col("cancel_actor") != L.NOT_CANCELLED).groupBy("region_group", "cancel_reason_group").agg(
        F.sum("orders").cast("long").alias("orders"), F.first("_region").alias("_region"))
    return kept.select("region_group", "cancel_reason_group", "orders",
                       pct(F.col("orders"), F.col("_region")).alias("pct_of_region_orders")
                       ).orderBy("region_group", F.desc("orders"), "cancel_reason_group")
