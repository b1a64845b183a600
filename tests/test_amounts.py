"""Strict numbers, very large amounts, courier shares, empty periods, and exports in odd shapes.

All orders here are made up for the tests.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tokolytics import jobs
from tokolytics.functions.numeric import parse_double, parse_whole, round_ratio, sum_money
from tokolytics.plans.pipeline import schema_name
from tokolytics.sources.exports import EXPORT_HEADERS, RAW_COLUMNS, parse_export_files


def order(i: int, **values) -> dict:
    row = dict.fromkeys(RAW_COLUMNS)
    return row | {"order_id": f"o{i}", "status_pesanan": "Selesai", "waktu_pesanan_dibuat": "2025-01-02 10:00",
                  "total_pembayaran": "100", "total_qty": "1", "opsi_pengiriman": "Reguler (Cashless)-J&T Express"} | values


@pytest.fixture
def folder(spark, data_root, scratch_dir):
    """A source folder with the given orders, stored as several part files."""

    def make(orders: list[dict]) -> str:
        for name in os.listdir(f"{data_root}/sf0.001"):
            if name.split(".")[0] in ("province_regions", "payment_aliases", "payment_groups", "reason_groups", "shipping_rules"):
                shutil.copy(f"{data_root}/sf0.001/{name}", scratch_dir)
        schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
        rows = [tuple(o[c] for c in RAW_COLUMNS) for o in orders]
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch_dir}/order_exports.parquet")
        return scratch_dir

    return make


def test_only_plain_numbers_are_numbers(spark):
    texts = ["5", " 3.0 ", "-.5", "1e3", "5d", "7F", "0x1p3", "NaN", "Infinity", "1e999", "", "1,5", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    found = frame.select(parse_double(F.col("t")), parse_whole(F.col("t"))).collect()
    assert [r[0] for r in found] == [5.0, 3.0, -0.5, 1000.0] + [None] * 9
    assert [r[1] for r in found] == [5, 3, -1, 1000] + [None] * 9


def test_sums_and_ratios_of_very_large_amounts(spark):
    frame = spark.createDataFrame([(1e40,), (0.1,), (0.2,), (None,)], "x double")
    assert frame.agg(sum_money(F.col("x"))).first()[0] == 1e40
    assert frame.where("x < 1").agg(sum_money(F.col("x"))).first()[0] == 0.3
    assert frame.where("x is null").agg(sum_money(F.col("x"))).first()[0] is None
    assert frame.where("x > 1").select(round_ratio(F.col("x"), F.lit(4))).first()[0] == 2.5e39


def test_one_huge_amount_does_not_stop_the_marts(spark, folder):
    source = folder([order(1, total_pembayaran="1e40"), order(2), order(3, total_pembayaran="5d")])
    assert jobs.mart_overview_kpi(spark, source).first()["revenue_completed"] == 1e40
    assert jobs.eda_monthly_orders(spark, source).count() >= 1


def test_the_stream_reads_an_export_of_several_files(spark, folder):
    source = folder([order(i) for i in range(20)])
    assert jobs.stream_order_exports(spark, source).count() == jobs.clean_orders(spark, source).count() == 20


def test_courier_scorecard(spark, folder):
    source = folder([
        order(1, ongkir_dibayar_pembeli="10", perkiraan_ongkos_kirim="21", total_weight_gr="5"),
        order(2, total_pembayaran="51", perkiraan_ongkos_kirim="20", total_returned_qty="1"),
        order(3, status_pesanan="Batal", ongkir_dibayar_pembeli="99"),
        order(4, opsi_pengiriman="an unknown option", total_pembayaran=None)])
    rows = [tuple(r) for r in jobs.courier_scorecard(spark, source).collect()]
    assert rows[0][1:] == (3, 75.0, 2, 151.0, 76.0, 33.33, 50.0, 10.0, 21.0, 5.0)
    assert rows[1] == ("Tidak disebutkan (generik)", 1, 25.0, 1, 0.0, 0.0, 0.0, 0.0, None, None, None)


def test_periods_without_dated_orders(spark, folder):
    source = folder([order(1, waktu_pesanan_dibuat="no date")])
    assert [tuple(r) for r in jobs.period_rate_compare(spark, source).collect()] == [("A", 0, 0, None), ("B", 0, 0, None)]


def test_csv_exports_keep_every_record_and_text(spark):
    headers = list(reversed(EXPORT_HEADERS))
    fields = dict.fromkeys(headers, "") | {"order_id": "x", "Alasan Pembatalan": '"a, ""b""\n c"', "Kota/Kabupaten": " KOTA  A "}
    record = ",".join(fields[h] for h in headers)
    content = ",".join(headers) + f"\n{record}\n{record}\n"
    rows = parse_export_files(spark.createDataFrame([(content,), ("",), (None,)], "content string")).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    assert {k: v for k, v in rows[0].asDict().items() if v is not None} == {
        "order_id": "x", "alasan_pembatalan": 'a, "b"\n c', "kota_kabupaten": " KOTA  A "}


def test_a_published_mart_is_replaced_whole(spark, folder):
    source = folder([order(1), order(2)])
    name = f"{schema_name(source)}.mart_overview_kpi"
    jobs.build_marts(spark, source).collect()
    assert spark.table(name).first()["total_orders"] == 2
    spark.createDataFrame([tuple(order(3).values())], ", ".join(f"{c} string" for c in RAW_COLUMNS)).write.mode(
        "append").parquet(f"{source}/order_exports.parquet")
    jobs.build_marts(spark, source).collect()
    assert spark.table(name).count() == 1 and spark.table(name).first()["total_orders"] == 3
    profile = jobs.model_table_profile(spark, source).collect()
    assert ("fact_orders", "order_id", "string", 3) in [tuple(r) for r in profile]
    assert len({r["table_name"] for r in profile}) == 20


def test_location_keys_follow_the_values(spark, folder):
    source = folder([order(i, provinsi=p, kota_kabupaten=k) for i, (p, k) in
                     enumerate([("B", "x"), ("A", None), (None, "y"), ("A", "z"), ("A", "z")])])
    rows = jobs.dim_location_keys_stable(spark, source).collect()
    assert len(rows) == 4 and all(r["same_key"] for r in rows)
