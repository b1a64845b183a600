"""Reading the marketplace CSV export: headers renamed, quotes and line breaks honoured."""

from __future__ import annotations

import csv
import io
import os

from tokolytics.sources.exports import EXPORT_HEADERS, RAW_COLUMNS, export_records, parse_export_files, read_order_exports


def _write_export(path: str, rows: list[dict[str, str | None]]) -> None:
    headers = list(EXPORT_HEADERS)
    with open(path, "w", newline="", encoding="utf-8") as fh:
        writer = csv.writer(fh, quoting=csv.QUOTE_MINIMAL)
        writer.writerow(headers)
        for row in rows:
            values = [row[EXPORT_HEADERS[h]] for h in headers]
            writer.writerow(["" if v is None else v for v in values])


def test_csv_export_is_read_as_text(spark, scratch_dir):
    # Orders made up for the test: a quoted comma, a doubled quote, a line break
    # inside a field, an empty field and a number that must stay text.
    rows = [
        {**{c: f"{c}-1" for c in RAW_COLUMNS}, "order_id": "A1", "product_categories": "Dapur, Rumah",
         "total_qty": "007", "alasan_pembatalan": None},
        {**{c: f"{c}-2" for c in RAW_COLUMNS}, "order_id": "A2", "opsi_pengiriman": 'Reguler "Cepat"',
         "kota_kabupaten": "KOTA\nBANDUNG", "total_pembayaran": "1.5e3"},
    ]
    path = os.path.join(scratch_dir, "export.csv")
    _write_export(path, rows)
    df = read_order_exports(spark, path, fmt="csv")
    assert df.columns == list(EXPORT_HEADERS.values())
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    got = {r["order_id"]: r.asDict() for r in df.collect()}
    assert set(got) == {"A1", "A2"}
    assert got["A1"]["product_categories"] == "Dapur, Rumah"
    assert got["A1"]["total_qty"] == "007"
    assert got["A1"]["alasan_pembatalan"] is None
    assert got["A2"]["opsi_pengiriman"] == 'Reguler "Cepat"'
    assert got["A2"]["kota_kabupaten"] == "KOTA\nBANDUNG"
    assert got["A2"]["total_pembayaran"] == "1.5e3"
    for order_id, row in zip(("A1", "A2"), rows):
        assert got[order_id] == {c: row[c] for c in EXPORT_HEADERS.values()}


def csv_rows(content: str | None) -> list[tuple]:
    """The records of an export, read by Python's csv module."""
    csv.field_size_limit(1 << 30)
    records = [r for r in csv.reader(io.StringIO(content or "", newline="")) if r]
    names = [EXPORT_HEADERS.get(h, h) for h in records[0]] if records else []
    return [tuple(dict(zip(names, record)).get(c) or None for c in RAW_COLUMNS) for record in records[1:]]


def test_export_files_are_taken_apart_like_csv(spark):
    # Files made up for the test: short, long and blank records, columns in another order, quotes and breaks in fields.
    head = "Status Pesanan,order_id,Kota/Kabupaten,Alasan Pembatalan"
    files = [
        None, "", head, head + "\n",
        f'{head}\nSelesai,A1,KOTA A\n\nBatal,A2,"B, ""C""\nD",""\nBatal,A3,,x,too,many\n',
        f'"order_id",Provinsi\r\n"A4","two\r\nlines"\r\nA5,"""quoted"""\r\n',
        f'order_id,unknown\nA6,1\n"A7"," kept "',
        f'order_id,Alasan Pembatalan\nA8,"{"long, " * 40_000}"\nA9,{"x" * 200_000}\n',
    ]
    rows = spark.createDataFrame(list(enumerate(files)), "file_id long, content string").repartition(3)
    found = export_records(rows, ["file_id"])
    for i, content in enumerate(files):
        own = sorted(found.where(f"file_id = {i}").collect(), key=lambda r: r["record"])
        assert [tuple(r[c] for c in RAW_COLUMNS) for r in own] == csv_rows(content)
        assert [r["record"] for r in own] == list(range(1, len(own) + 1))


def test_every_delivered_record_is_loaded(spark, data_root):
    files = spark.read.parquet(f"{data_root}/odd/export_files.parquet")
    want = [row for r in files.select("content").collect() for row in csv_rows(r["content"])]
    found = [tuple(r) for r in parse_export_files(files).collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
