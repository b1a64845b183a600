"""Everything a job derives from one source folder, built lazily and only once."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.dates import parse_created_at
from tokolytics.plans.clean import clean_orders, clean_rows, fold_repeated_orders, normalise_status, payment_method_map
from tokolytics.operators.lookup import sized
from tokolytics.plans.inventory import value_inventory, values
from tokolytics.plans.model import OrderModel
from tokolytics.session import materialize, source_fingerprint
from tokolytics.sources.exports import RuleTables, read_order_exports, read_rule_tables


class OrderData:
    """Raw export, rule tables, clean orders and the star schema of a source folder.

    The folder holds ``order_exports.parquet`` and the rule tables
    (``province_regions``, ``payment_aliases``, ``payment_groups``, ``reason_groups``,
    ``shipping_rules``), each as ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.fingerprint: str | None = None

    def release(self) -> None:
        """Drop cached frames this context made."""
        frames = [*vars(self).values(), *vars(self.__dict__.get("model", self)).values()]
        for df in frames:
            if isinstance(df, DataFrame) and df.is_cached:
                df.unpersist()

    @cached_property
    def raw(self) -> DataFrame:
        return read_order_exports(self.spark, f"{self.source_dir}/order_exports.parquet")

    @cached_property
    def rules(self) -> RuleTables:
        return read_rule_tables(self.spark, self.source_dir)

    @cached_property
    def raw_inventory(self) -> DataFrame:
        """Distinct dimension values of the raw export, payment texts still raw."""
        raw = self.raw
        day = F.to_date(parse_created_at(F.col("waktu_pesanan_dibuat")))
        inv = value_inventory(raw, normalise_status(F.col("status_pesanan")), F.col("metode_pembayaran"),
                              "raw_method", day)
        return sized(inv, "raw_inventory")

    @cached_property
    def method_map(self) -> DataFrame:
        """Canonical method per raw payment text, resolved once on the distinct texts."""
        texts = values(self.raw_inventory, "raw_method", "metode_pembayaran")
        return sized(payment_method_map(texts, self.rules.payment_aliases), "payment_methods")

    @cached_property
    def inventory(self) -> DataFrame:
        """Distinct dimension values with payment texts mapped to canonical methods."""
        inv = self.raw_inventory
        raw_methods = inv.where(F.col("kind") == "raw_method")
        mapped = raw_methods.join(self.method_map, raw_methods["a"] == F.col("_raw_method"), "left").select(
            F.lit("method").alias("kind"),
            F.when(F.col("a").isNull(), F.lit(L.UNKNOWN_METHOD)).otherwise(F.coalesce("_method", "a")).alias("a"),
            "b", "d")
        return inv.where(F.col("kind") != "raw_method").unionByName(mapped).distinct()

    @cached_property
    def orders(self) -> DataFrame:
        """Clean orders, not computed yet; repeats go before any text is parsed."""
        return clean_rows(fold_repeated_orders(self.raw), self.rules.payment_aliases, self.method_map)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean orders, materialised once for every job of this context."""
        return materialize(self.orders, "clean_orders")

    @cached_property
    def model(self) -> OrderModel:
        # The dimensions need the inventory alone, so orders are cleaned when they are first asked for.
        return OrderModel(lambda: self.clean, self.rules, self.inventory)


_CONTEXTS: dict[tuple, OrderData] = {}


def order_data(spark: SparkSession, source_dir: str) -> OrderData:
    """The shared ``OrderData`` of a source folder in this session.

    Jobs of one session reuse it, so the raw export is scanned and cleaned once.  A
    change of the folder's files (names, sizes, modification times) starts a new one
    and releases the old one's cached frames.
    """
    folder = source_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, id(spark), folder)
    fingerprint = source_fingerprint(spark, folder)
    current = _CONTEXTS.get(key)
    if current is not None and current.fingerprint == fingerprint:
        return current
    if current is not None:
        current.release()
    data = OrderData(spark, folder)
    data.fingerprint = fingerprint
    _CONTEXTS[key] = data
    return data


__all__ = ["OrderData", "clean_orders", "order_data"]
