"""Screening of export files, and failures of couriers next to those usual for their orders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tokolytics import jobs
from tokolytics.plans.clean import clean_rows
from tokolytics.plans.context import order_data
from tokolytics.plans.screening import TYPED, screen_records, screening_report
from tokolytics.sources.exports import EXPORT_HEADERS, RAW_COLUMNS

HEADER = ",".join(EXPORT_HEADERS)


def line(**values: str) -> str:
    return ",".join(values.get(column, "") for column in RAW_COLUMNS)


# Files made up for the test, most of them damaged on purpose.
FILES = [
    (1, HEADER + "\n" + "\n".join([
        line(order_id="a", total_qty="2", waktu_pesanan_dibuat="2025-01-02 10:00"),
        "",
        line(order_id="b", total_qty="two", total_pembayaran="oops"),
        line(order_id='" "', total_weight_gr="heavy"),
        line(order_id="c", product_categories='"x, ""y""\nz"'),
        line(order_id="d") + ",more",
        "e"])),
    (2, "Status Pesanan,total_qty\nSelesai,1\nBatal,\n"),
    (3, HEADER),
    (4, ""),
    (5, None),
]


def test_faults_of_each_file(spark):
    files = spark.createDataFrame(FILES, "file_id long, content string").repartition(3)
    records = screen_records(files).cache()
    assert [tuple(r) for r in screening_report(records).collect()] == [
        (1, 0, 6, 2, 1, 2, 4), (2, 17, 2, 0, 2, 0, 2), (3, 0, 0, 0, 0, 0, 0), (4, 19, 0, 0, 0, 0, 0), (5, 19, 0, 0, 0, 0, 0)]
    faulty = {(r["file_id"], r["record"]): r for r in records.where("size(faults) > 0").collect()}
    assert sorted(faulty) == [(1, 2), (1, 3), (1, 5), (1, 6), (2, 1), (2, 2)]
    assert faulty[1, 3]["faults"] == ["no_order_id", "unreadable_value"]
    assert faulty[1, 6]["fields"] == ["e"]


def test_unreadable_means_lost_in_cleaning(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/order_exports.parquet")
    aliases = spark.read.parquet(f"{data_root}/odd/payment_aliases.parquet")
    clean = clean_rows(raw.withColumn("_text", F.struct(*TYPED)), aliases, keep=["_text"])
    for column, parse in TYPED.items():
        text = F.col(f"_text.{column}")
        assert clean.where(~parse(text).eqNullSafe(F.col(column))).isEmpty(), column


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_failures_add_up(spark, data_root, folder):
    """Against a plain count of the same regional orders."""
    source = f"{data_root}/{folder}"
    rows = {r["kurir"]: r for r in jobs.courier_failure_adjusted(spark, source).collect()}
    model = order_data(spark, source).model
    orders = model.orders_region.join(model.clean.select("order_id", "opsi_pengiriman"), "order_id").join(
        model.shipping_parsed, "opsi_pengiriman").where("kurir != 'Tidak disebutkan (generik)'").collect()
    pairs, couriers = {}, {}
    for o in orders:
        failed = o["cancel_reason_group"] == "Pengiriman gagal"
        for key, counts in (((o["region_group"], o["payment_group"]), pairs), (o["kurir"], couriers)):
            n, f = counts.get(key, (0, 0))
            counts[key] = n + 1, f + failed
    assert {k: (r["orders"], r["failed"]) for k, r in rows.items()} == couriers
    usual = dict.fromkeys(couriers, 0.0)
    for o in orders:
        n, f = pairs[o["region_group"], o["payment_group"]]
        usual[o["kurir"]] += f / n
    for kurir, r in rows.items():
        assert r["expected_failed"] == pytest.approx(usual[kurir])
        assert r["failure_ratio"] == (pytest.approx(r["failed"] / usual[kurir]) if usual[kurir] else None)
