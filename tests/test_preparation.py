"""Orders are prepared with one shuffle, and only as far as a query needs them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tokolytics.operators.profile import full_duplicates
from tokolytics.plans import context
from tokolytics.plans import model as order_model
from tokolytics.plans.clean import clean_rows, fold_repeated_orders, one_per_order
from tokolytics.plans.inventory import value_inventory, values
from tokolytics.plans.model import OrderModel
from tokolytics.plans.pipeline import model_on_clean_table
from tokolytics.sources.exports import RAW_COLUMNS
from tokolytics.sources.tables import TableStore
from tokolytics.streaming.order_stream import distinct_orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def repeated(spark):
    rows = [("a", "x"), ("a", "x"), ("b", None), ("b", None), ("c", "")]
    return spark.createDataFrame(rows, "order_id string, note string")


@pytest.mark.parametrize("fold", [one_per_order, distinct_orders])
def test_rows_are_not_gathered_before_the_shuffle(repeated, fold):
    folded = fold(repeated)
    _, before = _plan(folded).split("Exchange")
    assert "Sort" not in before and "Aggregate" not in before
    assert sorted(folded.collect()) == [("a", "x"), ("b", None), ("c", "")]


@pytest.mark.parametrize("most", [0, 100])
def test_repeated_orders_are_folded(spark, repeated, most):
    more = repeated.union(spark.createDataFrame([(None, "n"), (None, "n"), ("d", "y")], repeated.schema))
    found = fold_repeated_orders(more, most).collect()
    assert sorted(found, key=str) == sorted([("a", "x"), ("b", None), ("c", ""), ("d", "y"), (None, "n")], key=str)


def test_orders_that_occur_once_are_not_shuffled(spark, scratch_dir):
    """Ten of a thousand orders occur twice; only their rows are written to the shuffle."""
    once = spark.range(1000).selectExpr("cast(id as string) as order_id", "id as n")
    once.union(once.where("n < 10")).write.parquet(f"{scratch_dir}/orders")
    folded = fold_repeated_orders(spark.read.parquet(f"{scratch_dir}/orders"))
    assert folded.count() == folded.select("order_id").distinct().count() == 1000
    single, shuffled = _plan(folded).split("LeftAnti")
    assert "hashpartitioning(order_id" not in single and "LeftSemi" in shuffled.split("hashpartitioning(order_id")[1]


def test_full_duplicates_move_no_texts(spark, repeated):
    more = repeated.union(spark.createDataFrame([(None, "b")], repeated.schema))
    found = full_duplicates(more)
    assert found.first() == (6, 4, 2)
    keys = [part.split(")")[0] for part in _plan(found).split("hashpartitioning(")[1:]]
    assert keys and not any("order_id" in k or "note" in k for k in keys)


def test_dimensions_need_no_clean_orders(spark):
    inventory = spark.createDataFrame([("category", "Tas", None, None), ("category", "Buku", None, None)],
                                      "kind string, a string, b string, d date")
    model = OrderModel(lambda: pytest.fail("orders were cleaned"), None, inventory)
    assert sorted(r["category_name"] for r in model.dim_category.collect()) == ["Buku", "Tas"]


def test_category_lists_are_split_once_each(spark):
    lists = ["Tas, Buku", "Tas, Buku", "Buku,,Tas , Buku", None, ""]
    orders = spark.createDataFrame([(text,) for text in lists], "product_categories string").selectExpr(
        "*", *[f"cast(null as string) as {c}" for c in ("alasan_pembatalan", "provinsi", "kota_kabupaten", "opsi_pengiriman")])
    found = value_inventory(orders, F.lit("s"), F.lit("m"), "method", F.lit(None).cast("date"))
    assert sorted(r[0] for r in values(found, "category", "name").collect()) == ["Buku", "Tas"]
    assert found.count() == 8
    # Lists are split after the first removal of repeats.
    assert "split(" not in _plan(found).split("Exchange")[-1]


def test_texts_are_parsed_once_each(spark):
    texts = {"status_pesanan": "Selesai", "total_pembayaran": "0", "waktu_pesanan_dibuat": "2024-03-01 04:20"}
    orders = spark.createDataFrame([tuple(texts.get(c) for c in RAW_COLUMNS)], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    methods = spark.createDataFrame([], "_raw_method string, _method string")
    rows = clean_rows(orders, None, methods)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("yyyy-MM-dd HH:mm") == 1
    row = rows.first()
    assert (row["total_pembayaran"], row["flag_selesai_bayar_nol"], str(row["order_date_clean"])) == (0.0, True, "2024-03-01")


def test_tables_are_built_on_one_copy_of_the_clean_orders(spark, data_root, scratch_dir, monkeypatch):
    written = []
    monkeypatch.setattr(context, "materialize", lambda df, name: written.append(name) or df)
    data = context.OrderData(spark, f"{data_root}/sf0.001")
    model = model_on_clean_table(data, TableStore(spark, scratch_dir))
    assert "clean_orders" not in written and data.clean is model.clean
    assert model.clean.inputFiles() and all(scratch_dir in f for f in model.clean.inputFiles())
    assert model.clean.count() == data.raw.select("order_id").distinct().count()


def test_distinct_values_are_gathered_once(spark, data_root, scratch_dir, monkeypatch):
    monkeypatch.setattr(order_model, "value_inventory", lambda *_: pytest.fail("values were gathered again"))
    data = context.OrderData(spark, f"{data_root}/sf0.001")
    model = model_on_clean_table(data, TableStore(spark, scratch_dir))
    names = {r[0] for r in model.dim_status.select("status_pesanan").collect()}
    assert names == {r[0] for r in data.clean.select("status_pesanan").where("status_pesanan is not null").distinct().collect()}
