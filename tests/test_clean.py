"""Cleaning rules on rows built here, odd values included (made up for the test)."""

from __future__ import annotations

import datetime as dt

from tokolytics.plans.clean import clean_orders
from tokolytics.sources.exports import RAW_COLUMNS, raw_schema


def _raw(spark, rows):
    full = [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(full, raw_schema())


def _aliases(spark):
    return spark.createDataFrame(
        [(1, "COD (Bayar di Tempat)", False, "COD"), (2, "shopeepay", True, "ShopeePay"),
         (3, "ShopeePay", False, "Other")],
        "alias_id int, alias_text string, ignore_case boolean, metode_pembayaran string")


def test_clean_rules(spark):
    base = {"status_pesanan": "Selesai", "waktu_pesanan_dibuat": "2024-03-05 14:07", "total_pembayaran": "1000"}
    rows = [
        {**base, "order_id": "a", "total_qty": "3.0", "metode_pembayaran": "COD (Bayar di Tempat)"},
        {**base, "order_id": "a", "total_qty": "3.0", "metode_pembayaran": "COD (Bayar di Tempat)"},
        {**base, "order_id": "b", "total_qty": "1.5", "metode_pembayaran": "SHOPEEPAY", "total_pembayaran": "0.0"},
        {**base, "order_id": "c", "total_qty": "abc", "metode_pembayaran": "ShopeePay",
         "status_pesanan": "Pesanan diterima, namun Pembeli masih dapat mengajukan pengembalian hingga 2024-03-09"},
        {**base, "order_id": "d", "total_qty": None, "metode_pembayaran": None, "total_pembayaran": None,
         "waktu_pesanan_dibuat": "05/03/2024"},
        {**base, "order_id": "e", "total_qty": "-2.5", "metode_pembayaran": "Transfer", "status_pesanan": "Batal",
         "total_pembayaran": "0"},
    ]
    out = {r.order_id: r for r in clean_orders(_raw(spark, rows), _aliases(spark)).collect()}
    assert sorted(out) == ["a", "b", "c", "d", "e"]
    assert out["a"].total_qty == 3 and out["b"].total_qty == 2 and out["e"].total_qty == -3
    assert out["c"].total_qty is None and not out["c"].flag_qty_missing
    assert out["d"].total_qty is None and out["d"].flag_qty_missing
    assert out["a"].metode_pembayaran == "COD"
    assert out["b"].metode_pembayaran == "ShopeePay"
    assert out["c"].metode_pembayaran == "ShopeePay"
    assert out["d"].metode_pembayaran == "Tidak Diketahui"
    assert out["e"].metode_pembayaran == "Transfer"
    assert out["c"].status_pesanan == "Diterima (window retur)"
    assert out["b"].flag_selesai_bayar_nol and not out["e"].flag_selesai_bayar_nol
    assert not out["d"].flag_selesai_bayar_nol
    assert out["a"].waktu_pesanan_dibuat == dt.datetime(2024, 3, 5, 14, 7)
    assert out["a"].order_date_clean == dt.date(2024, 3, 5)
    assert out["a"].order_month == dt.datetime(2024, 3, 1)
    assert out["d"].waktu_pesanan_dibuat is None and out["d"].order_date_clean is None
