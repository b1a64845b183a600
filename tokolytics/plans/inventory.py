"""Distinct values of every dimension attribute, gathered in one pass.

Dimensions of the star are small: their size follows the sets of statuses, reasons,
methods, places, shipping options, categories and days, not the number of orders.
One scan emits (kind, value) pairs per order and keeps the distinct pairs (folded
map-side, so a hot value never loads one task); every dimension is then derived
from this small frame.  Its row count is checked once, which bounds every dimension
built from it and decides whether they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolytics.functions.text import list_items

KINDS = ("status", "method", "raw_method", "reason", "location", "shipping", "date", "category")


def _entry(kind: str, a: Column | None = None, b: Column | None = None, d: Column | None = None) -> Column:
    none_s, none_d = F.lit(None).cast("string"), F.lit(None).cast("date")
    return F.struct(F.lit(kind).alias("kind"), (a if a is not None else none_s).alias("a"),
                    (b if b is not None else none_s).alias("b"), (d if d is not None else none_d).alias("d"))


def value_inventory(df: DataFrame, status: Column, method: Column, method_kind: str, day: Column) -> DataFrame:
    """Distinct (kind, a, b, d) values of the dimension attributes of order rows.

    ``status``, ``method`` and ``day`` are the normalised status, the payment text
    (recorded under ``method_kind``) and the order date; the other attributes are
    read from the row's own columns.  NULL values are kept as values.
    """
    fixed = F.array(
        _entry("status", status),
        _entry(method_kind, method),
        _entry("reason", F.col("alasan_pembatalan")),
        _entry("location", F.col("provinsi"), F.col("kota_kabupaten")),
        _entry("shipping", F.col("opsi_pengiriman")),
        _entry("date", d=day),
        _entry("category_list", F.col("product_categories")),
    )
    found = df.select(F.explode(fixed).alias("e")).select("e.*").distinct()
    # Far fewer lists of categories differ than there are orders, so only those are split.
    cats = F.transform(list_items(F.col("a")), lambda c: _entry("category", c))
    split = F.when(F.col("kind") == "category_list", cats).otherwise(F.array(F.struct("kind", "a", "b", "d")))
    return found.select(F.explode(split).alias("e")).select("e.*").distinct()


def values(inventory: DataFrame, kind: str, *names: str) -> DataFrame:
    """The values of one kind, under the given column names (``a``, ``b`` in order)."""
    picked = [F.col(src).alias(name) for src, name in zip(("a", "b"), names)]
    return inventory.where(F.col("kind") == kind).select(*picked)


def days(inventory: DataFrame) -> DataFrame:
    return inventory.where((F.col("kind") == "date") & F.col("d").isNotNull()).select(F.col("d").alias("order_date_clean"))
