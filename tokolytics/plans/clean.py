"""The clean order table: typed, normalised and flagged, one row per order.

Anomalies are flagged, never dropped or imputed: a missing quantity stays NULL and
sets ``flag_qty_missing``; a completed order paid zero is kept and flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.dates import parse_created_at
from tokolytics.functions.numeric import parse_double, parse_whole
from tokolytics.operators.lookup import sized
from tokolytics.operators.rules import match_aliases

# Hashes of repeated orders that are sent to every executor, at most (8 bytes each).
MOST_REPEATED = 2_000_000

CLEAN_COLUMNS = [
    "order_id", "total_qty", "total_weight_gr", "total_returned_qty", "total_diskon",
    "product_categories", "num_product_categories", "ongkir_dibayar_pembeli",
    "estimasi_potongan_ongkir", "total_pembayaran", "perkiraan_ongkos_kirim",
    "alasan_pembatalan", "opsi_pengiriman", "kota_kabupaten", "provinsi", "status_pesanan",
    "metode_pembayaran", "waktu_pesanan_dibuat", "order_date_clean", "order_month",
    "flag_qty_missing", "flag_selesai_bayar_nol",
]


def payment_method_map(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Canonical method per distinct payment text (``metode_pembayaran``) that an alias knows.

    The lowest ``alias_id`` whose ``alias_text`` equals the text (the lower-cased text
    where ``ignore_case``) wins.  Returns ``(_raw_method, _method)``.
    """
    values = raw.select(F.col("metode_pembayaran").alias("_raw_method"))
    return match_aliases(values, "_raw_method", aliases, "alias_text", "ignore_case",
                         "alias_id", "metode_pembayaran").withColumnRenamed("metode_pembayaran", "_method")


def normalise_status(raw_status):
    """Every dated return-window status becomes one status."""
    return F.when(raw_status.startswith(L.RETURN_WINDOW_PREFIX), F.lit(L.RETURN_WINDOW)).otherwise(raw_status)


def clean_rows(raw: DataFrame, aliases: DataFrame, method_map: DataFrame | None = None,
               keep: list[str] | None = None) -> DataFrame:
    """Raw rows typed and normalised, repeats still present (a narrow stage).

    Every value depends on its own row only, so distinct values of any clean column
    can be taken from here without first removing repeats.  ``method_map`` is the
    resolved ``(_raw_method, _method)`` map when already known; otherwise it is resolved
    from the raw texts.  ``keep`` names further columns of ``raw`` that stay as they are.
    """
    if method_map is None:
        method_map = payment_method_map(raw, aliases)
    mapped = raw.join(method_map, raw["metode_pembayaran"] == F.col("_raw_method"), "left")
    # Texts that several columns come from are parsed once.
    mapped = mapped.withColumns({"_created": parse_created_at(F.col("waktu_pesanan_dibuat")),
                                 "_paid": parse_double(F.col("total_pembayaran"))})
    created, paid = F.col("_created"), F.col("_paid")
    method = (F.when(F.col("metode_pembayaran").isNull(), F.lit(L.UNKNOWN_METHOD))
              .otherwise(F.coalesce(F.col("_method"), F.col("metode_pembayaran"))))
    return mapped.select(
        *(keep or []),
        "order_id",
        parse_whole(F.col("total_qty")).alias("total_qty"),
        parse_double(F.col("total_weight_gr")).alias("total_weight_gr"),
        parse_whole(F.col("total_returned_qty")).alias("total_returned_qty"),
        parse_double(F.col("total_diskon")).alias("total_diskon"),
        "product_categories",
        parse_whole(F.col("num_product_categories")).alias("num_product_categories"),
        parse_double(F.col("ongkir_dibayar_pembeli")).alias("ongkir_dibayar_pembeli"),
        parse_double(F.col("estimasi_potongan_ongkir")).alias("estimasi_potongan_ongkir"),
        paid.alias("total_pembayaran"),
        parse_double(F.col("perkiraan_ongkos_kirim")).alias("perkiraan_ongkos_kirim"),
        "alasan_pembatalan",
        "opsi_pengiriman",
        "kota_kabupaten",
        "provinsi",
        normalise_status(F.col("status_pesanan")).alias("status_pesanan"),
        method.alias("metode_pembayaran"),
        created.alias("waktu_pesanan_dibuat"),
        F.to_date(created).alias("order_date_clean"),
        F.date_trunc("month", created).alias("order_month"),
        F.col("total_qty").isNull().alias("flag_qty_missing"),
        F.coalesce((F.col("status_pesanan") == L.STATUS_DONE) & (paid == 0), F.lit(False)).alias("flag_selesai_bayar_nol"),
    )


def one_per_order(rows: DataFrame) -> DataFrame:
    """One row per order_id (rows sharing an order_id are copies).

    Keyed on order_id alone, so a query that reads a few columns shuffles only those
    (unused columns are pruned out of the deduplication).  Rows are dealt out first:
    folding them before the shuffle would only sort, and spill, the whole table once more.
    """
    copy = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    return rows.repartition("order_id").withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def fold_repeated_orders(rows: DataFrame, most: int = MOST_REPEATED) -> DataFrame:
    """One row per order_id, like ``one_per_order``, for large tables where few orders repeat.

    64-bit hashes of order_id are counted first, and only rows whose hash occurs more than
    once are shuffled.  If there are more than ``most`` such hashes, all rows are.
    """
    order = F.xxhash64("order_id")
    counts = rows.select(order.alias("_order")).repartition("_order").groupBy("_order").agg(F.count(F.lit(1)).alias("_n"))
    repeated = sized(counts.where("_n > 1").select("_order"), "repeated_orders")
    if repeated.count() > most:
        return one_per_order(rows)
    same = order == F.col("_order")
    single = rows.join(F.broadcast(repeated), same, "left_anti")
    return single.unionByName(one_per_order(rows.join(F.broadcast(repeated), same, "left_semi")))


def clean_orders(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """The clean order table from the raw export and the payment aliases."""
    return one_per_order(clean_rows(raw, aliases))


# The clean order table stated in SQL (DuckDB dialect) over the raw export and the
# payment aliases; the tests compare clean_orders and the SQL of other queries built
# on it (see CLEAN_ORDERS_CTE) with the Spark jobs.
CLEAN_ORDERS_SQL = """
WITH alias_hits AS (
    SELECT e.metode_pembayaran AS raw_method, arg_min(a.metode_pembayaran, a.alias_id) AS method
    FROM (SELECT DISTINCT metode_pembayaran FROM order_exports WHERE metode_pembayaran IS NOT NULL) e
    JOIN payment_aliases a
      ON (NOT a.ignore_case AND a.alias_text = e.metode_pembayaran)
      OR (a.ignore_case AND a.alias_text = lower(e.metode_pembayaran))
    GROUP BY e.metode_pembayaran
), one_row AS (
    SELECT DISTINCT ON (order_id) * FROM order_exports
)
SELECT
    o.order_id,
    TRY_CAST(round(TRY_CAST(o.total_qty AS DOUBLE)) AS INTEGER) AS total_qty,
    TRY_CAST(o.total_weight_gr AS DOUBLE) AS total_weight_gr,
    TRY_CAST(round(TRY_CAST(o.total_returned_qty AS DOUBLE)) AS INTEGER) AS total_returned_qty,
    TRY_CAST(o.total_diskon AS DOUBLE) AS total_diskon,
    o.product_categories,
    TRY_CAST(round(TRY_CAST(o.num_product_categories AS DOUBLE)) AS INTEGER) AS num_product_categories,
    TRY_CAST(o.ongkir_dibayar_pembeli AS DOUBLE) AS ongkir_dibayar_pembeli,
    TRY_CAST(o.estimasi_potongan_ongkir AS DOUBLE) AS estimasi_potongan_ongkir,
    TRY_CAST(o.total_pembayaran AS DOUBLE) AS total_pembayaran,
    TRY_CAST(o.perkiraan_ongkos_kirim AS DOUBLE) AS perkiraan_ongkos_kirim,
    o.alasan_pembatalan,
    o.opsi_pengiriman,
    o.kota_kabupaten,
    o.provinsi,
    CASE WHEN starts_with(o.status_pesanan, 'Pesanan diterima, namun') THEN 'Diterima (window retur)'
         ELSE o.status_pesanan END AS status_pesanan,
    CASE WHEN o.metode_pembayaran IS NULL THEN 'Tidak Diketahui'
         ELSE coalesce(h.method, o.metode_pembayaran) END AS metode_pembayaran,
    try_strptime(o.waktu_pesanan_dibuat, '%Y-%m-%d %H:%M') AS waktu_pesanan_dibuat,
    CAST(try_strptime(o.waktu_pesanan_dibuat, '%Y-%m-%d %H:%M') AS DATE) AS order_date_clean,
    date_trunc('month', try_strptime(o.waktu_pesanan_dibuat, '%Y-%m-%d %H:%M')) AS order_month,
    o.total_qty IS NULL AS flag_qty_missing,
    coalesce(o.status_pesanan = 'Selesai' AND TRY_CAST(o.total_pembayaran AS DOUBLE) = 0, false)
        AS flag_selesai_bayar_nol
FROM one_row o
LEFT JOIN alias_hits h ON h.raw_method = o.metode_pembayaran
"""

# Prefix for SQL of queries that read the clean orders as ``clean_orders``.
CLEAN_ORDERS_CTE = f"WITH clean_orders AS ({CLEAN_ORDERS_SQL})\n"
