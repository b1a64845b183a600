"""Data and model checks, reported as named values; a failed check never stops a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.numeric import money, parse_double, sum_money
from tokolytics.functions.text import list_items
from tokolytics.plans.model import FACT_COLUMNS, OrderModel
from tokolytics.session import materialize

# Numeric clean columns that must never be negative.
NON_NEGATIVE_COLUMNS = [
    "total_qty", "total_weight_gr", "total_returned_qty", "total_diskon",
    "ongkir_dibayar_pembeli", "total_pembayaran", "perkiraan_ongkos_kirim",
]


def _as_text(col):
    """Number as text; whole numbers without a fraction, others without trailing zeros."""
    dec = money(col)
    whole = F.floor(dec) == dec
    text = F.when(whole, F.floor(dec).cast("string")).otherwise(F.regexp_replace(dec.cast("string"), r"0+$", ""))
    # Numbers too large for the exact type are whole.
    return F.when(col.isNotNull(), F.coalesce(text, F.format_string("%.0f", col.cast("double"))))


def _stack(df: DataFrame, entries: list[tuple[str, object]], value_cast=None) -> DataFrame:
    """One-row frame of named values to one row per name (``check_name``, ``value``)."""
    items = [F.struct(F.lit(name).alias("check_name"), (value_cast(col) if value_cast else col).alias("value"))
             for name, col in entries]
    return df.select(F.explode(F.array(*items)).alias("c")).select("c.check_name", "c.value")


def validate_clean_orders(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Reconciliation of raw and clean orders and business-rule invariants.

    Raw totals and clean totals are two one-pass aggregates, stacked as rows.
    """
    raw_totals = raw.agg(
        F.count(F.lit(1)).alias("rows_raw"),
        sum_money(parse_double(F.col("total_pembayaran"))).alias("payment_raw"))
    status, reason = F.col("status_pesanan"), F.col("alasan_pembatalan")
    lst = F.col("product_categories")
    commas_plus_one = F.length(lst) - F.length(F.replace(lst, F.lit(","), F.lit(""))) + 1
    clean_totals = clean.agg(
        F.count(F.lit(1)).alias("rows_clean"),
        sum_money(F.col("total_pembayaran")).alias("payment_clean"),
        F.count_distinct("order_id").alias("distinct_order_id"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == L.STATUS_DONE).alias("completed"),
        F.count_if(status == L.STATUS_CANCELLED).alias("cancelled"),
        F.count_if((status != L.STATUS_DONE) & (status != L.STATUS_CANCELLED)).alias("in_progress"),
        F.count_if((status == L.STATUS_CANCELLED) & (reason == L.NOT_CANCELLED_TEXT)).alias("cancelled_without_reason"),
        F.count_if((status != L.STATUS_CANCELLED) & (reason != L.NOT_CANCELLED_TEXT)).alias("reason_without_cancel"),
        F.count_if(F.col("flag_selesai_bayar_nol") & (status != L.STATUS_DONE)).alias("flag_outside_completed"),
        F.count_if(F.col("total_returned_qty") > F.col("total_qty")).alias("returned_gt_qty"),
        F.count_if(F.col("num_product_categories") != commas_plus_one).alias("category_count_mismatch"),
        *[F.count_if(F.col(c) < 0).alias(f"negative_{c}") for c in NON_NEGATIVE_COLUMNS],
        F.count_if(F.col("kota_kabupaten").isNull()).alias("city_null"),
        F.date_format(F.min("order_date_clean"), "yyyy-MM-dd").alias("min_order_date"),
        F.date_format(F.max("order_date_clean"), "yyyy-MM-dd").alias("max_order_date"))
    raw_rows = _stack(raw_totals, [("rows_raw", F.col("rows_raw")), ("payment_raw", F.col("payment_raw"))], _as_text)
    numeric = [c for c in clean_totals.columns if c not in ("min_order_date", "max_order_date")]
    clean_rows = _stack(clean_totals, [(c, F.col(c)) for c in numeric], _as_text)
    dates = _stack(clean_totals, [("min_order_date", F.col("min_order_date")),
                                  ("max_order_date", F.col("max_order_date"))])
    order = ["rows_raw", "rows_clean", "payment_raw", "payment_clean", *numeric[2:], "min_order_date", "max_order_date"]
    out = raw_rows.unionByName(clean_rows).unionByName(dates)
    pos = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("check_name"))
    return out.orderBy(pos).select("check_name", "value")


def _named(df: DataFrame, name: str, item, value) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), item.cast("string").alias("item"),
                     value.cast("double").alias("value"))


def validate_order_model(model: OrderModel) -> DataFrame:
    """Grain, revenue, orphan keys, calendar, mapping groups and bridge totals of the star."""
    keys = ["date_key", "status_key", "cancel_reason_key", "payment_key", "location_key", "shipping_key"]
    # The orders are joined once; every check below reads the few columns it needs of the result.
    fact = materialize(model.orders("status", "reason", "payment", "location", "shipping").select(
        "order_id", *keys, "total_pembayaran", "status_group", "product_categories", "num_product_categories",
        "cancel_actor", "cancel_reason_group", "payment_group"), "checked_orders")
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("order_id").alias("fact_distinct_orders"),
        sum_money(F.col("total_pembayaran")).alias("revenue_fact"),
        *[F.count_if(F.col(k).isNull()).alias(f"null_{k}") for k in keys],
        sum_money(F.when(F.col("status_group") == L.COMPLETED, F.col("total_pembayaran"))).alias("_star_rev"),
        F.count_if(F.col("product_categories").isNotNull()).alias("orders_with_category"),
        F.sum(F.col("num_product_categories").cast("long")).alias("declared_category_sum"))
    e = F.lit("")
    parts = [
        _named(f, "fact_rows", e, F.col("fact_rows")),
        _named(f, "fact_distinct_orders", e, F.col("fact_distinct_orders")),
        _named(f, "revenue_fact", e, F.col("revenue_fact")),
        _named(model.clean.agg(sum_money(F.col("total_pembayaran")).alias("v")), "revenue_clean", e, F.col("v")),
    ]
    parts += [_named(f, "null_key", F.lit(k), F.col(f"null_{k}")) for k in keys]
    dim_keys = model.dim_date.select("date_key")
    orphans = fact.where(F.col("date_key").isNotNull()).join(dim_keys, "date_key", "left_anti") \
        .agg(F.count(F.lit(1)).alias("v"))
    parts.append(_named(orphans, "date_orphans", e, F.col("v")))
    missing = model.dim_date.where("is_missing_period_month").select("year_month").distinct()
    parts.append(_named(missing, "missing_month", F.col("year_month"), F.lit(1)))
    for name, key, col in [("actor_orders", "cancel_reason_key", "cancel_actor"),
                           ("reason_group_orders", "cancel_reason_key", "cancel_reason_group"),
                           ("payment_group_orders", "payment_key", "payment_group")]:
        g = fact.where(F.col(key).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("v"))
        parts.append(_named(g, name, F.col(col), F.col("v")))
    bridge = model.bridge_order_category.agg(F.count_distinct("order_id").alias("orders"),
                                             F.count(F.lit(1)).alias("rows"))
    parts += [
        _named(bridge, "bridge_orders", e, F.col("orders")),
        _named(f, "orders_with_category", e, F.col("orders_with_category")),
        _named(bridge, "bridge_rows", e, F.col("rows")),
        _named(f, "declared_category_sum", e, F.col("declared_category_sum")),
        _named(f, "star_revenue_completed", e, F.round(F.col("_star_rev"), 0)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unmapped_labels(model: OrderModel) -> DataFrame:
    """Orders per raw value that a mapping sends to its visible unmapped label.

    Orders are counted per raw value first (a small aggregate), then the counts are
    matched with the mapped dimensions, so order rows are never joined here.
    """
    clean = model.clean

    def counts(col: str) -> DataFrame:
        return clean.groupBy(col).agg(F.count(F.lit(1)).alias("orders"))

    pay = counts("metode_pembayaran").join(model.dim_payment_method, "metode_pembayaran") \
        .where(F.col("payment_group") == L.UNMAPPED).select(F.lit("payment").alias("dimension"),
                                                            F.col("metode_pembayaran").alias("raw_value"), "orders")
    r = model.dim_cancellation_reason
    rc = counts("alasan_pembatalan")
    reason = rc.join(r, rc["alasan_pembatalan"].eqNullSafe(r["alasan_pembatalan"])) \
        .where((F.col("cancel_actor") == L.UNMAPPED) | (F.col("cancel_reason_group") == L.UNMAPPED)) \
        .select(F.lit("reason").alias("dimension"), rc["alasan_pembatalan"].alias("raw_value"), "orders")
    regions = model.rules.province_regions.select("provinsi", F.lit(True).alias("_known"))
    region = counts("provinsi").join(regions, "provinsi", "left").where(F.col("_known").isNull()) \
        .select(F.lit("region").alias("dimension"), F.col("provinsi").alias("raw_value"), "orders")
    s = model.shipping_parsed
    sc = counts("opsi_pengiriman")
    ship = sc.join(s, sc["opsi_pengiriman"].eqNullSafe(s["opsi_pengiriman"]))
    courier = ship.where(F.col("kurir") == L.NO_COURIER).select(
        F.lit("courier").alias("dimension"), sc["opsi_pengiriman"].alias("raw_value"), "orders")
    tier = ship.where(F.col("tier_layanan") == L.NO_TIER).select(
        F.lit("tier").alias("dimension"), sc["opsi_pengiriman"].alias("raw_value"), "orders")
    out = pay.unionByName(reason).unionByName(region).unionByName(courier).unionByName(tier)
    return out.orderBy("dimension", F.desc("orders"), F.asc_nulls_last("raw_value"))


__all__ = ["FACT_COLUMNS", "check_unmapped_labels", "validate_clean_orders", "validate_order_model"]
