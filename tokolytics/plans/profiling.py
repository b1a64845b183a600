"""Profiling of the raw export and summaries of the clean orders.

Raw profiles count every exported row, repeats included, because they describe
the delivery as it is; clean summaries count orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.dates import parse_created_at, year_month
from tokolytics.functions.numeric import parse_double, pct
from tokolytics.operators.calendar import month_series
from tokolytics.operators.profile import column_profile, full_duplicates
from tokolytics.operators.ranking import top_n, with_total
from tokolytics.plans.clean import CLEAN_ORDERS_CTE

# Raw text columns whose value distribution is profiled.
VALUE_COUNT_COLUMNS = ["status_pesanan", "metode_pembayaran", "alasan_pembatalan", "opsi_pengiriman"]
# Raw columns holding dates, for format samples.
DATE_COLUMNS = ["waktu_pesanan_dibuat", "order_date"]


def profile_raw_columns(raw: DataFrame) -> DataFrame:
    return column_profile(raw).orderBy("position")


def raw_full_duplicates(raw: DataFrame) -> DataFrame:
    return full_duplicates(raw)


def raw_missing_overlap(raw: DataFrame) -> DataFrame:
    qty, pay = F.col("total_qty").isNull(), F.col("metode_pembayaran").isNull()
    return raw.agg(F.count_if(qty).alias("qty_null"), F.count_if(pay).alias("payment_null"),
                   F.count_if(qty & pay).alias("both_null"))


def missing_period_months(raw: DataFrame) -> DataFrame:
    """Every month from the first to the last month with data, with its raw row count.

    Months without rows are missing periods, reported rather than zero-filled in trends.
    """
    months = raw.select(F.trunc(F.to_date(parse_created_at(F.col("waktu_pesanan_dibuat"))), "MM").alias("m")) \
        .where(F.col("m").isNotNull())
    counts = months.groupBy("m").agg(F.count(F.lit(1)).alias("rows"))
    spine = month_series(counts, "m", "m")
    joined = spine.join(counts, "m", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return joined.select(
        year_month(F.col("m")).alias("month"), rows.alias("rows"),
        F.when(rows == 0, F.lit("MISSING PERIOD")).otherwise(F.lit("ada data")).alias("status")).orderBy("month")


def raw_value_counts(raw: DataFrame, column_name: str = "status_pesanan") -> DataFrame:
    """Distribution of one raw text column with shares of all raw rows."""
    if column_name not in VALUE_COUNT_COLUMNS:
        raise ValueError(f"column_name must be one of {VALUE_COUNT_COLUMNS}")
    counts = raw.groupBy(F.col(column_name).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counts = with_total(counts, "_all", "rows")
    if column_name == "alasan_pembatalan":
        counts = counts.where(F.col("value").isNotNull())
    return counts.select(F.lit(column_name).alias("column_name"), "value", "rows",
                         pct(F.col("rows"), F.col("_all")).alias("pct")).orderBy(F.desc("rows"), "value")


def raw_value_counts_all(raw: DataFrame) -> DataFrame:
    """The distributions of all profiled raw text columns, stacked."""
    out = None
    for name in VALUE_COUNT_COLUMNS:
        part = raw_value_counts(raw, name)
        out = part if out is None else out.unionByName(part)
    return out


def raw_top_provinces(raw: DataFrame, n: int = 15) -> DataFrame:
    counts = raw.groupBy("provinsi").agg(F.count(F.lit(1)).alias("rows"))
    return top_n(counts, n, [F.desc("rows"), F.asc_nulls_last("provinsi")])


def completed_zero_payment(raw: DataFrame) -> DataFrame:
    cond = (F.col("status_pesanan") == L.STATUS_DONE) & (parse_double(F.col("total_pembayaran")) == 0)
    return raw.agg(F.count_if(cond).alias("completed_zero_payment"))


def date_format_samples(raw: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct raw values of each date column (top-N per column)."""
    out = None
    for name in DATE_COLUMNS:
        values = raw.select(F.col(name).alias("value")).where(F.col("value").isNotNull()).distinct()
        part = top_n(values, n, [F.asc("value")]).select(F.lit(name).alias("column_name"), "value")
        out = part if out is None else out.unionByName(part)
    return out


def qty_summary(clean: DataFrame) -> DataFrame:
    q = F.col("total_qty")
    return clean.where(q.isNotNull()).agg(
        F.min(q).alias("min_qty"), F.max(q).alias("max_qty"),
        (F.sum(q.cast("long")).cast("double") / F.count(q)).alias("avg_qty"),
        F.percentile(q, 0.5).alias("median_qty"))


def clean_flag_summary(clean: DataFrame) -> DataFrame:
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_date_clean").isNull()).alias("null_order_date"),
        F.count_if(F.col("flag_qty_missing")).alias("flag_qty_missing"),
        F.count_if(F.col("flag_selesai_bayar_nol")).alias("flag_selesai_bayar_nol"))


def clean_value_counts(clean: DataFrame) -> DataFrame:
    """Value counts of normalised method, normalised status and order month, in one pass."""
    pairs = clean.select(F.explode(F.array(
        F.struct(F.lit("metode_pembayaran").alias("column_name"), F.col("metode_pembayaran").alias("value")),
        F.struct(F.lit("status_pesanan").alias("column_name"), F.col("status_pesanan").alias("value")),
        F.struct(F.lit("order_month").alias("column_name"), year_month(F.col("order_month")).alias("value")),
    )).alias("p")).select("p.column_name", "p.value")
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")) \
        .orderBy("column_name", F.desc("rows"), "value")


def province_value_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("provinsi").agg(F.count(F.lit(1)).alias("orders")).orderBy(F.asc_nulls_last("provinsi"))


# The same results stated in SQL (DuckDB dialect), the tests' second opinion.  A
# share of counts is rounded exactly with integer division: (20000 n + d) // 2d / 100.

RAW_FULL_DUPLICATES_SQL = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_exports)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_exports)) AS full_duplicates
FROM order_exports
"""

RAW_MISSING_OVERLAP_SQL = """
SELECT count(*) FILTER (WHERE total_qty IS NULL) AS qty_null,
       count(*) FILTER (WHERE metode_pembayaran IS NULL) AS payment_null,
       count(*) FILTER (WHERE total_qty IS NULL AND metode_pembayaran IS NULL) AS both_null
FROM order_exports
"""

RAW_VALUE_COUNTS_SQL = """
WITH v AS (
    SELECT 'status_pesanan' AS column_name, status_pesanan AS value FROM order_exports
    UNION ALL SELECT 'metode_pembayaran', metode_pembayaran FROM order_exports
    UNION ALL SELECT 'alasan_pembatalan', alasan_pembatalan FROM order_exports
    UNION ALL SELECT 'opsi_pengiriman', opsi_pengiriman FROM order_exports
), n AS (SELECT count(*) AS total FROM order_exports)
SELECT column_name, value, count(*) AS rows,
       ((20000 * count(*) + max(n.total)) // (2 * max(n.total))) / 100.0 AS pct
FROM v, n
WHERE NOT (column_name = 'alasan_pembatalan' AND value IS NULL)
GROUP BY column_name, value
"""

RAW_TOP_PROVINCES_SQL = """
SELECT provinsi, count(*) AS rows FROM order_exports
GROUP BY provinsi ORDER BY rows DESC, provinsi ASC NULLS LAST LIMIT 15
"""

COMPLETED_ZERO_PAYMENT_SQL = """
SELECT count(*) FILTER (WHERE status_pesanan = 'Selesai' AND TRY_CAST(total_pembayaran AS DOUBLE) = 0)
       AS completed_zero_payment
FROM order_exports
"""

QTY_SUMMARY_SQL = CLEAN_ORDERS_CTE + """
SELECT min(total_qty) AS min_qty, max(total_qty) AS max_qty, avg(total_qty) AS avg_qty,
       quantile_cont(total_qty, 0.5) AS median_qty
FROM clean_orders WHERE total_qty IS NOT NULL
"""

CLEAN_FLAG_SUMMARY_SQL = CLEAN_ORDERS_CTE + """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE order_date_clean IS NULL) AS null_order_date,
       count(*) FILTER (WHERE flag_qty_missing) AS flag_qty_missing,
       count(*) FILTER (WHERE flag_selesai_bayar_nol) AS flag_selesai_bayar_nol
FROM clean_orders
"""

PROVINCE_VALUE_COUNTS_SQL = CLEAN_ORDERS_CTE + """
SELECT provinsi, count(*) AS orders FROM clean_orders GROUP BY provinsi
"""
