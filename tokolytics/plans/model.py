"""Star schema of orders: seven dimensions, the order-category bridge and the fact.

Dimensions are built from distinct values of the clean rows (a small aggregate
each) and numbered by code-point order.  The fact attaches their keys to the clean
orders with joins against the small dimensions, so the order rows never shuffle
for the model.  A NULL natural value never matches, so its key is NULL and the
order stays.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.dates import date_key, iso_day_of_week, year_month
from tokolytics.functions.metrics import status_group
from tokolytics.functions.text import list_items, normalise_city
from tokolytics.operators.calendar import day_series
from tokolytics.operators.keys import with_surrogate_key
from tokolytics.operators.lookup import sized
from tokolytics.operators.rules import match_like_rules, match_prefix_rules
from tokolytics.plans.inventory import days, value_inventory
from tokolytics.session import materialize_by
from tokolytics.sources.exports import RuleTables

FACT_COLUMNS = [
    "order_id", "date_key", "status_key", "cancel_reason_key", "payment_key", "location_key",
    "shipping_key", "waktu_pesanan_dibuat", "total_qty", "total_weight_gr", "total_returned_qty",
    "total_diskon", "num_product_categories", "ongkir_dibayar_pembeli", "estimasi_potongan_ongkir",
    "perkiraan_ongkos_kirim", "total_pembayaran", "flag_qty_missing", "flag_selesai_bayar_nol",
]

REGION_COLUMNS = [
    "order_id", "date_key", "total_qty", "total_weight_gr", "total_returned_qty",
    "ongkir_dibayar_pembeli", "perkiraan_ongkos_kirim", "total_pembayaran", "flag_selesai_bayar_nol",
    "provinsi", "kota_raw", "kota_norm", "region_group", "status_group", "payment_group",
    "cancel_reason_group", "cancel_actor",
]

MODEL_TABLES = [
    "dim_date", "dim_status", "dim_cancellation_reason", "dim_payment_method", "dim_location",
    "dim_shipping", "dim_category", "bridge_order_category", "fact_orders",
]


def cancel_actor(text):
    """Who cancelled, from the start of the cancellation text."""
    expr = F.when(text == L.NOT_CANCELLED_TEXT, F.lit(L.NOT_CANCELLED))
    for prefix, actor in L.ACTOR_PREFIXES:
        expr = expr.when(text.startswith(prefix), F.lit(actor))
    return expr.otherwise(F.lit(L.UNMAPPED))


def cancel_detail(text):
    """Trimmed text after the first 'Alasan: ', NULL without the marker."""
    pos = F.instr(text, L.REASON_MARKER)
    return F.when(pos > 0, F.trim(F.call_function("substr", text, pos + len(L.REASON_MARKER))))


class OrderModel:
    """Lazily built star schema over clean orders.

    ``clean`` holds one row per order; it may be a function that makes this frame once
    it is needed.  ``inventory`` holds the distinct dimension
    values (see ``tokolytics.plans.inventory``); by default it is gathered from
    ``clean`` in one pass.
    """

    def __init__(self, clean: DataFrame | Callable[[], DataFrame], rules: RuleTables, inventory: DataFrame | None = None):
        self._clean = clean
        self.rules = rules
        self._inventory = inventory

    @cached_property
    def clean(self) -> DataFrame:
        return self._clean if isinstance(self._clean, DataFrame) else self._clean()

    @cached_property
    def inventory(self) -> DataFrame:
        inv = self._inventory
        if inv is None:
            inv = value_inventory(self.clean, F.col("status_pesanan"), F.col("metode_pembayaran"), "method",
                                  F.col("order_date_clean"))
        return sized(inv, "inventory")

    @cached_property
    def keyed_values(self) -> dict[str, DataFrame]:
        """The distinct values (a, b) of each dimension with their surrogate keys, numbered in one pass."""
        kinds = ["status", "method", "reason", "location", "shipping", "category"]
        numbered = with_surrogate_key(self.inventory.where(F.col("kind").isin(kinds)).drop("d"), "key", ["a", "b"], within=["kind"])
        return materialize_by(numbered, "kind", kinds, "keyed_values")

    def _keyed(self, kind: str, key: str, *names: str) -> DataFrame:
        named = [F.col(column).alias(name) for column, name in zip("ab", names)]
        return self.keyed_values[kind].select(F.col("key").alias(key), *named)

    # ---- dimensions -------------------------------------------------------------

    @cached_property
    def dim_date(self) -> DataFrame:
        dates = days(self.inventory)
        span = day_series(dates, "order_date_clean", "full_date")
        months_with_orders = dates.select(year_month(F.col("order_date_clean")).alias("year_month")).distinct() \
            .withColumn("_has_orders", F.lit(True))
        d = F.col("full_date")
        cal = span.select(
            date_key(d).alias("date_key"), d,
            F.year(d).alias("year_num"), F.quarter(d).alias("quarter_num"), F.month(d).alias("month_num"),
            year_month(d).alias("year_month"), F.date_format(d, "MMMM").alias("month_name"),
            F.dayofmonth(d).alias("day_of_month"), iso_day_of_week(d).alias("iso_day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"), (iso_day_of_week(d) >= 6).alias("is_weekend"))
        flagged = cal.join(months_with_orders, "year_month", "left")
        return flagged.select(
            "date_key", "full_date", "year_num", "quarter_num", "month_num", "year_month", "month_name",
            "day_of_month", "iso_day_of_week", "day_name", "is_weekend",
            F.col("_has_orders").isNull().alias("is_missing_period_month"))

    @cached_property
    def dim_status(self) -> DataFrame:
        rows = self._keyed("status", "status_key", "status_pesanan").where(F.col("status_pesanan").isNotNull())
        return rows.withColumn("status_group", status_group(F.col("status_pesanan")))

    @cached_property
    def dim_cancellation_reason(self) -> DataFrame:
        text = F.col("alasan_pembatalan")
        parsed = self._keyed("reason", "cancel_reason_key", "alasan_pembatalan").select(
            "cancel_reason_key", "alasan_pembatalan", cancel_actor(text).alias("cancel_actor"),
            cancel_detail(text).alias("cancel_reason_detail"))
        groups = match_prefix_rules(parsed.select(F.col("cancel_reason_detail").alias("_detail")), "_detail",
                                    self.rules.reason_groups, "detail_text", "match_kind", "rule_id",
                                    "cancel_reason_group")
        joined = parsed.join(groups, parsed["cancel_reason_detail"] == groups["_detail"], "left")
        group = (F.when(F.col("cancel_actor") == L.NOT_CANCELLED, F.lit(L.NOT_CANCELLED))
                 .otherwise(F.coalesce(F.col("cancel_reason_group"), F.lit(L.UNMAPPED))))
        return sized(joined.select("cancel_reason_key", "alasan_pembatalan", "cancel_actor", "cancel_reason_detail",
                                   group.alias("cancel_reason_group")))

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        rows = self._keyed("method", "payment_key", "metode_pembayaran").where(F.col("metode_pembayaran").isNotNull())
        groups = self.rules.payment_groups.select("metode_pembayaran", "payment_group")
        return sized(rows.join(groups, "metode_pembayaran", "left").select(
            "payment_key", "metode_pembayaran", F.coalesce("payment_group", F.lit(L.UNMAPPED)).alias("payment_group")))

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._keyed("location", "location_key", "provinsi", "kota_kabupaten")

    @cached_property
    def dim_shipping(self) -> DataFrame:
        return self._keyed("shipping", "shipping_key", "opsi_pengiriman")

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._keyed("category", "category_key", "category_name")

    # ---- bridge and fact ---------------------------------------------------------

    @cached_property
    def order_category_names(self) -> DataFrame:
        """One row per (order, distinct category name in its list)."""
        return self.clean.select(
            "order_id", F.explode(F.array_distinct(list_items(F.col("product_categories")))).alias("category_name"))

    @cached_property
    def bridge_order_category(self) -> DataFrame:
        return self.order_category_names.join(self.dim_category, "category_name").select("order_id", "category_key")

    @cached_property
    def shipping_parsed(self) -> DataFrame:
        """Courier and service tier of every shipping option by ordered LIKE rules."""
        dim = self.dim_shipping
        labels = match_like_rules(dim.select(F.col("opsi_pengiriman").alias("_option")), "_option",
                                  self.rules.shipping_rules, "like_pattern", ["priority", "rule_id"], "label",
                                  group_cols=["rule_kind"])
        wide = (labels.groupBy("_option")
                .agg(F.max(F.when(F.col("rule_kind") == "kurir", F.col("label"))).alias("_kurir"),
                     F.max(F.when(F.col("rule_kind") == "tier", F.col("label"))).alias("_tier")))
        parsed = dim.join(wide, dim["opsi_pengiriman"] == wide["_option"], "left").select(
            "shipping_key", "opsi_pengiriman",
            F.coalesce("_kurir", F.lit(L.NO_COURIER)).alias("kurir"),
            F.coalesce("_tier", F.lit(L.NO_TIER)).alias("tier_layanan"))
        return sized(parsed)

    @cached_property
    def location_regions(self) -> DataFrame:
        """Location rows with normalised city and island region."""
        regions = self.rules.province_regions.select("provinsi", F.col("region_group").alias("_region"))
        loc = self.dim_location.join(regions, "provinsi", "left")
        return sized(loc.select(
            "location_key", "provinsi", "kota_kabupaten",
            normalise_city(F.col("kota_kabupaten")).alias("kota_norm"),
            F.coalesce("_region", F.lit(L.UNMAPPED)).alias("region_group")))

    def orders(self, *parts: str) -> DataFrame:
        """Clean orders with ``date_key`` and the keys and labels of the named dimensions.

        Parts: ``status`` (status_key, status_group), ``reason`` (cancel_reason_key,
        cancel_actor, cancel_reason_detail, cancel_reason_group), ``payment``
        (payment_key, payment_group), ``location`` (location_key, kota_norm,
        region_group), ``shipping`` (shipping_key, kurir, tier_layanan).  Keys of
        NULL natural values stay NULL.  Only the named lookups are joined.
        """
        df = self.clean.withColumn("date_key", F.when(F.col("order_date_clean").isNotNull(),
                                                      date_key(F.col("order_date_clean"))))
        df = df.withColumn("year_month", year_month(F.col("order_date_clean")))
        for part in parts:
            if part == "status":
                df = df.join(self.dim_status, "status_pesanan", "left")
            elif part == "reason":
                df = df.join(self.dim_cancellation_reason, "alasan_pembatalan", "left")
            elif part == "payment":
                df = df.join(self.dim_payment_method, "metode_pembayaran", "left")
            elif part == "location":
                df = df.join(self.location_regions, ["provinsi", "kota_kabupaten"], "left")
            elif part == "shipping":
                df = df.join(self.shipping_parsed, "opsi_pengiriman", "left")
            else:
                raise ValueError(f"unknown dimension: {part}")
        return df

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.orders("status", "reason", "payment", "location", "shipping").select(*FACT_COLUMNS)

    @cached_property
    def orders_region(self) -> DataFrame:
        """Fact orders having location, status, payment and reason keys, with labels."""
        return self.region_orders()

    def region_orders(self, *extra: str) -> DataFrame:
        """The regional order view, plus the columns of ``extra`` dimension parts.

        Extra parts are joined in the same narrow stage (no join back on order_id).
        """
        df = self.orders("status", "reason", "payment", "location", *extra)
        kept = df.where(F.col("location_key").isNotNull() & F.col("status_key").isNotNull()
                        & F.col("payment_key").isNotNull() & F.col("cancel_reason_key").isNotNull())
        extra_cols = {"shipping": ["shipping_key", "kurir", "tier_layanan"]}
        more = [c for part in extra for c in extra_cols.get(part, [])]
        return kept.withColumnRenamed("kota_kabupaten", "kota_raw").select(*REGION_COLUMNS, *more)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def dimension_tables(self) -> dict[str, DataFrame]:
        """The dimension tables as published (working columns removed)."""
        return {
            "dim_date": self.dim_date,
            "dim_status": self.dim_status,
            "dim_cancellation_reason": self.dim_cancellation_reason,
            "dim_payment_method": self.dim_payment_method,
            "dim_location": self.dim_location,
            "dim_shipping": self.dim_shipping,
            "dim_category": self.dim_category,
        }
