"""Checking delivered export files before they are used.

A record is set aside if cleaning would lose something in it: fields that have no column,
an order without its id, or a text in a number or time column that can't be read as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.functions.dates import parse_created_at
from tokolytics.functions.numeric import parse_double, parse_whole
from tokolytics.sources.exports import missing_columns, raw_values, split_exports

# How cleaning reads each column that isn't text.
TYPED = {
    **dict.fromkeys(["total_qty", "total_returned_qty", "num_product_categories"], parse_whole),
    **dict.fromkeys(["total_weight_gr", "total_diskon", "ongkir_dibayar_pembeli", "estimasi_potongan_ongkir", "total_pembayaran",
                     "perkiraan_ongkos_kirim"], parse_double),
    "waktu_pesanan_dibuat": parse_created_at,
}
FAULTS = ["wrong_field_count", "no_order_id", "unreadable_value"]


def screen_records(files: DataFrame) -> DataFrame:
    """Every record of the export files with its faults: file_id, record, missing_columns, fields, faults.

    Each file also has a row for its header (record 0), or one without a record if it has
    no content.  Only records with faults carry their fields.  A record with a wrong number
    of fields isn't judged further, since its values can't be told to belong to a column.
    """
    rows = split_exports(files, ["file_id"]).select("file_id", "record", "labels", "fields", missing_columns().alias("missing_columns"), *raw_values())
    fits = F.size("fields") == F.size("labels")
    unreadable = F.lit(False)
    for column, parse in TYPED.items():
        unreadable |= F.col(column).isNotNull() & parse(F.col(column)).isNull()
    faults = {"wrong_field_count": ~fits, "no_order_id": fits & ~F.coalesce(F.col("order_id").rlike(r"[^\s\p{Z}]"), F.lit(False)),
              "unreadable_value": fits & unreadable}
    found = F.array_compact(F.array(*[F.when((F.col("record") > 0) & faults[name], F.lit(name)) for name in FAULTS]))
    judged = rows.withColumn("faults", found)
    return judged.select("file_id", "record", "missing_columns", F.when(F.size("faults") > 0, F.col("fields")).alias("fields"), "faults")


def screening_report(records: DataFrame) -> DataFrame:
    """One row per file: missing columns, records, records with each fault, and records with any."""
    counts = {name: F.count_if(F.array_contains("faults", name)) for name in FAULTS}
    return records.groupBy("file_id").agg(
        F.max("missing_columns").alias("missing_columns"), F.count_if(F.coalesce(F.col("record") > 0, F.lit(False))).alias("records"),
        *[count.alias(name) for name, count in counts.items()], F.count_if(F.size("faults") > 0).alias("rejected")).orderBy("file_id")
