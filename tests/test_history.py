"""Order versions, month revisions, outcomes and the late-export stream against replays of all files."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter, defaultdict

import pytest

from helpers import same_rows
from tokolytics.plans import history as H
from tokolytics.plans.clean import CLEAN_COLUMNS
from tokolytics.streaming.late_exports import apply_exports, arrival_report, current_orders, start_export_stream

SCHEMA = "file_id long, file_name string, exported_at string, arrived_at string, content string"
HEADERS = ["order_id", "Status Pesanan", "Metode Pembayaran", "Total Pembayaran", "Waktu Pesanan Dibuat", "total_qty"]
STATUSES = ["Selesai", "Batal", "Perlu Dikirim", "Sedang Dikirim", "Pesanan diterima, namun dapat diretur hingga tanggal 01-02-2025"]


def made_files(seed: int = 2, count: int = 14) -> list[tuple]:
    """Exports made up for the test: late and repeated ones, orders that change, come back or stand twice in a file."""
    rng = random.Random(seed)
    files = []
    for i in range(count):
        day = 1 + i // 2  # two files a day
        out = io.StringIO()
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(HEADERS)
        for _ in range(rng.choice([0, 8, 15])):
            n = rng.randint(1, 12)
            month = rng.choice([1, 1, 1, 2]) if n % 5 == 0 else 1 + n % 3
            writer.writerow([f"2501{n:02d}X" if n < 12 else "", rng.choice(STATUSES), rng.choice(["COD", "x", ""]),
                             rng.choice(["100.5", "7", "", "1e22", "oops"]), f"2025-{month:02d}-05 10:00", rng.choice(["1", "2"])])
        exported = f"2025-03-{day:02d} {8 + i % 2:02d}:00"
        arrived = exported if i % 4 else f"2025-04-{day:02d} 09:00"
        files.append((i, f"f{i}.csv", exported, arrived, out.getvalue()))
    return files + [(count, "empty.csv", "2025-03-20 08:00", "2025-03-20 08:00", "")]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(made_files(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([(1, "cod", True, "COD (Bayar di Tempat)")],
                                 "alias_id long, alias_text string, ignore_case boolean, metode_pembayaran string")


@pytest.fixture(scope="module")
def records(files, aliases):
    """Per file in order of export: {order_id: its clean row}, the last record of the file counting."""
    found = defaultdict(dict)
    for r in H.exported_orders(files, aliases).orderBy(*H.PLACE).collect():
        found[r["exported_at"], r["file_id"]][r["order_id"]] = tuple(r[c] for c in CLEAN_COLUMNS)
    return dict(sorted(found.items()))


def value(row: tuple, column: str):
    return row[CLEAN_COLUMNS.index(column)]


def test_history_shows_what_every_export_knew(files, aliases, records):
    rows = H.order_history(H.exported_orders(files, aliases)).collect()
    times = sorted({at for at, _ in records})
    for now in times:
        known = {}
        for (at, _), orders in records.items():
            if at <= now:
                known.update(orders)
        valid = [r for r in rows if f"{r['valid_from']:%Y-%m-%d %H:%M}" <= now and (
            r["valid_to"] is None or f"{r['valid_to']:%Y-%m-%d %H:%M}" > now)]
        same_rows([tuple(r[c] for c in CLEAN_COLUMNS) for r in valid], list(known.values()))
    by_order = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["version_no"]):
        by_order[r["order_id"]].append(r)
    for versions in by_order.values():
        assert [r["version_no"] for r in versions] == list(range(1, len(versions) + 1))
        assert [r["is_current"] for r in versions] == [False] * (len(versions) - 1) + [True]
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"]
            assert any(a[c] != b[c] for c in CLEAN_COLUMNS)


def test_month_revisions_equal_a_count_on_every_day(files, aliases, records):
    want = []
    for day in sorted({at[:10] for at, _ in records}):
        known = {}
        for (at, _), orders in records.items():
            if at[:10] <= day:
                known.update(orders)
        held = {value(row, "order_date_clean").strftime("%Y-%m") for (at, _), orders in records.items() if at[:10] == day for row in orders.values()}
        for month in held:
            rows = [r for r in known.values() if value(r, "order_date_clean").strftime("%Y-%m") == month]
            status = Counter(value(r, "status_pesanan") for r in rows)
            paid = sum(value(r, "total_pembayaran") or 0 for r in rows if value(r, "status_pesanan") == "Selesai")
            rate = int(20_000 * status["Batal"] / len(rows) + 1) // 2 / 100 if rows else None
            want.append((month, day, len(rows), status["Selesai"], status["Batal"], len(rows) - status["Selesai"] - status["Batal"],
                         float(int(paid + 0.5)), rate))
    found = [(r[0], str(r[1]), *r[2:]) for r in H.monthly_trend_revisions(H.exported_orders(files, aliases)).collect()]
    same_rows(found, want)


def test_outcomes_of_orders_first_seen_open(spark, files, aliases, records):
    groups = spark.createDataFrame([("COD (Bayar di Tempat)", "Cash on Delivery")], "metode_pembayaran string, payment_group string")
    first, last = {}, {}
    for orders in records.values():
        for order_id, row in orders.items():
            first.setdefault(order_id, row)
            last[order_id] = row
    counts = defaultdict(Counter)
    for order_id, row in first.items():
        status = value(row, "status_pesanan")
        if status not in ("Selesai", "Batal"):
            group = "Cash on Delivery" if value(last[order_id], "metode_pembayaran").startswith("COD") else "Belum Terpetakan"
            counts[status, group][value(last[order_id], "status_pesanan")] += 1
    want = []
    for (status, group), n in counts.items():
        done, gone = n["Selesai"], n["Batal"]
        rate = round(100 * gone / (done + gone) + 1e-9, 2) if done + gone else None
        want.append((status, group, sum(n.values()), done, gone, sum(n.values()) - done - gone, rate))
    assert want
    same_rows([tuple(r) for r in H.open_order_outcomes(H.exported_orders(files, aliases), groups).collect()], want)


def replay(records: dict, made: list[tuple]) -> tuple[dict, list[tuple]]:
    """The table after all arrivals, and what each file changed, one file after the other."""
    table, out = {}, []
    completed = lambda: sum(value(row, "status_pesanan") == "Selesai" for _, row in table.values())
    for file_id, _, exported, _, content in sorted(made, key=lambda f: (f[3], f[0])):
        new = changed = 0
        for order_id, row in records.get((exported, file_id), {}).items():
            before = table.get(order_id)
            new += before is None
            if before is None or (exported, file_id) > before[0]:
                changed += before is not None and before[1] != row
                table[order_id] = ((exported, file_id), row)
        rows = max(0, len(list(csv.reader(io.StringIO(content)))) - 1)
        out.append((file_id, rows, new, changed, len(table), completed()))
    return table, out


def test_late_exports_never_replace_newer_values(spark, files, aliases, records, scratch_dir):
    table, want = replay(records, made_files())
    by_arrival = files.orderBy("arrived_at", "file_id").collect()
    # All at once; in three batches; and with the second batch repeated as after a crash.
    for name, cuts in (("once", [0, 15]), ("parts", [0, 4, 9, 15]), ("again", [0, 4, 9, 15])):
        root = f"{scratch_dir}/{name}"
        for batch_id, (a, b) in enumerate(zip(cuts, cuts[1:])):
            batch = spark.createDataFrame(by_arrival[a:b], SCHEMA)
            for _ in range(2 if name == "again" and batch_id == 1 else 1):
                apply_exports(batch, batch_id, aliases, root)
        same_rows([tuple(r) for r in arrival_report(spark, root).collect()], want)
        same_rows([tuple(r) for r in current_orders(spark, root).select(*CLEAN_COLUMNS).collect()], [row for _, row in table.values()])
    # Another order of arrival ends in the same table.
    root = f"{scratch_dir}/turned"
    for batch_id, row in enumerate(reversed(by_arrival[:6])):
        apply_exports(spark.createDataFrame([row], SCHEMA), batch_id, aliases, root)
    apply_exports(spark.createDataFrame(by_arrival[6:], SCHEMA), 6, aliases, root)
    same_rows([tuple(r) for r in current_orders(spark, root).select(*CLEAN_COLUMNS).collect()], [row for _, row in table.values()])


def test_export_stream_resumes(spark, files, aliases, records, scratch_dir):
    source, root, checkpoint = (f"{scratch_dir}/{name}" for name in ("in", "out", "checkpoint"))
    _, want = replay(records, made_files())
    early = files.where("arrived_at < '2025-04-01'")
    early.coalesce(1).write.parquet(source)
    start_export_stream(spark, source, aliases, root, checkpoint).awaitTermination()
    files.where("arrived_at >= '2025-04-01'").coalesce(1).write.mode("append").parquet(source)
    for _ in range(2):
        start_export_stream(spark, source, aliases, root, checkpoint).awaitTermination()
        same_rows([tuple(r) for r in arrival_report(spark, root).collect()], want)
