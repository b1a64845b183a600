"""The raw order export and the small rule tables that map its texts.

The export is read with a declared all-text schema: nothing is inferred, so values
that would not cast stay visible for profiling and are typed later by the cleaning
job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the raw order table, in export order.
RAW_COLUMNS = [
    "order_id",
    "total_qty",
    "total_weight_gr",
    "total_returned_qty",
    "total_diskon",
    "product_categories",
    "num_product_categories",
    "status_pesanan",
    "alasan_pembatalan",
    "opsi_pengiriman",
    "metode_pembayaran",
    "kota_kabupaten",
    "provinsi",
    "ongkir_dibayar_pembeli",
    "estimasi_potongan_ongkir",
    "total_pembayaran",
    "perkiraan_ongkos_kirim",
    "waktu_pesanan_dibuat",
    "order_date",
]

# Header texts of the marketplace CSV export and the table column each becomes.
EXPORT_HEADERS = {
    "order_id": "order_id",
    "total_qty": "total_qty",
    "total_weight_gr": "total_weight_gr",
    "total_returned_qty": "total_returned_qty",
    "Total Diskon": "total_diskon",
    "product_categories": "product_categories",
    "num_product_categories": "num_product_categories",
    "Status Pesanan": "status_pesanan",
    "Alasan Pembatalan": "alasan_pembatalan",
    "Opsi Pengiriman": "opsi_pengiriman",
    "Metode Pembayaran": "metode_pembayaran",
    "Kota/Kabupaten": "kota_kabupaten",
    "Provinsi": "provinsi",
    "Ongkos Kirim Dibayar oleh Pembeli": "ongkir_dibayar_pembeli",
    "Estimasi Potongan Biaya Pengiriman": "estimasi_potongan_ongkir",
    "Total Pembayaran": "total_pembayaran",
    "Perkiraan Ongkos Kirim": "perkiraan_ongkos_kirim",
    "Waktu Pesanan Dibuat": "waktu_pesanan_dibuat",
    "order_date": "order_date",
}

# Code points that Unicode sets aside for a program's own use, so no text holds them.
FIELD_END, RECORD_END = "\ufdd0", "\ufdd1"

RULE_TABLE_NAMES = (
    "province_regions",
    "payment_aliases",
    "payment_groups",
    "reason_groups",
    "shipping_rules",
)


def raw_schema(names: list[str] | None = None) -> T.StructType:
    """All-text schema of the raw order table."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in (names or RAW_COLUMNS)])


def read_order_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw order export as text, exactly as delivered.

    ``fmt="parquet"``: a table already in the raw layout; the schema is enforced,
    never inferred.  ``fmt="csv"``: the marketplace export with its own headers;
    doubled quotes inside quotes and line breaks inside fields are honoured, empty
    fields are NULL, and headers are renamed to the table's column names.
    """
    if fmt == "parquet":
        return spark.read.schema(raw_schema()).parquet(path)
    if fmt == "csv":
        headers = list(EXPORT_HEADERS)
        df = (
            spark.read.schema(raw_schema(headers))
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("enforceSchema", False)
            .csv(path)
        )
        return df.select([df[f"`{h}`"].alias(EXPORT_HEADERS[h]) for h in headers])
    raise ValueError(f"unsupported export format: {fmt}")


def _unquoted(field: Column) -> Column:
    """A field's value: outer quotes removed, doubled quotes single; NULL if nothing is left."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"') & field.endswith('"') & (F.length(field) > 1), inner).otherwise(field), F.lit(""))


def _label(name: Column) -> Column:
    """A header text in the form in which columns are found: lower case, underscores for spaces."""
    return F.lower(F.replace(name, F.lit(" "), F.lit("_")))


def _place(names: Column, column: str) -> Column:
    """Index of a raw column among a file's labels; -1, which holds no field, if the file lacks it."""
    header = {column: header for header, column in EXPORT_HEADERS.items()}[column]
    return F.greatest(F.array_position(names, header.lower().replace(" ", "_")), F.array_position(names, column)).cast("int") - 1


def split_exports(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every line of whole CSV exports held as text in the column ``content``: ``keep``, record, labels and fields.

    ``record`` numbers a file's records from 1; the header is record 0, and a NULL file has
    one row without record and fields.  Text between two quotes is inside a field, so only
    commas and line breaks outside of them separate; those are first replaced by characters
    that no text holds.  Blank lines are no records.  Fields keep their quotes.
    """
    keep = keep or []
    part = lambda text, number: F.when(number % 2 == 0, F.replace(
        F.regexp_replace(text, "\r\n?|\n", RECORD_END), F.lit(","), F.lit(FIELD_END))).otherwise(text)
    marked = F.array_join(F.transform(F.split(F.regexp_replace("content", "^\ufeff", ""), '"'), part), '"')
    lines = files.select(*keep, F.filter(F.split(marked, RECORD_END), lambda line: line != "").alias("_lines"))
    labels = F.transform(F.split(F.get("_lines", F.lit(0)), FIELD_END), lambda name: _label(F.coalesce(_unquoted(name), F.lit(""))))
    rows = lines.withColumn("labels", labels).select(*keep, "labels", F.posexplode_outer("_lines").alias("record", "_line"))
    return rows.select(*keep, F.col("record").cast("long").alias("record"), "labels", F.split("_line", FIELD_END).alias("fields"))


def raw_values() -> list[Column]:
    """The raw columns of a row of ``split_exports``, found by header text; empty and missing fields are NULL."""
    return [_unquoted(F.get("fields", _place(F.col("labels"), column))).alias(column) for column in RAW_COLUMNS]


def missing_columns() -> Column:
    """How many of the raw columns the header of a row's file lacks; all of them without a header."""
    return sum((F.coalesce(_place(F.col("labels"), column), F.lit(-1)) < 0).cast("long") for column in RAW_COLUMNS)


def export_records(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Records of whole CSV exports held as text in the column ``content``: ``keep``, record and the raw columns.

    Columns are found by header text, in any order and letter case.  Empty and missing
    fields are NULL, all other text stays as it is.  A NULL or empty file gives no rows.
    """
    return split_exports(files, keep).where("record > 0").select(*(keep or []), "record", *raw_values())


def parse_export_files(files: DataFrame) -> DataFrame:
    """Raw order rows from whole CSV exports held as text, every record of each; see ``export_records``."""
    return export_records(files).drop("record")


@dataclass(frozen=True)
class RuleTables:
    """Mapping rules kept as data, so another shop can swap them without code changes.

    province_regions(provinsi, region_group); payment_aliases(alias_id, alias_text,
    ignore_case, metode_pembayaran); payment_groups(metode_pembayaran, payment_group);
    reason_groups(rule_id, detail_text, match_kind, cancel_reason_group);
    shipping_rules(rule_id, rule_kind, priority, like_pattern, label).
    """

    province_regions: DataFrame
    payment_aliases: DataFrame
    payment_groups: DataFrame
    reason_groups: DataFrame
    shipping_rules: DataFrame


def read_rule_tables(spark: SparkSession, folder: str) -> RuleTables:
    """Read the five rule tables stored as ``<folder>/<name>.parquet``."""
    tables = {name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet") for name in RULE_TABLE_NAMES}
    return RuleTables(**tables)
