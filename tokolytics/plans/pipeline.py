"""Jobs that write tables: raw load, clean orders, the star schema, marts and exports.

Every table is a Parquet folder written once, in a folder of its own per run.  Jobs that build several
outputs from the clean orders read the clean table back once it is written, which
cuts the lineage back to the raw export and lets every later stage scan compact,
typed columns.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.operators.profile import content_digest
from tokolytics.plans.context import OrderData, order_data
from tokolytics.plans.marts import MART_BUILDERS, MART_NAMES
from tokolytics.plans.model import MODEL_TABLES, OrderModel
from tokolytics.session import dataset_tag, output_root
from tokolytics.sources.tables import TableStore

DIMENSIONS = ["dim_date", "dim_status", "dim_cancellation_reason", "dim_payment_method", "dim_location",
              "dim_shipping", "dim_category"]


# Dimension rows with the labels that the rule tables give them; the named views read them.
LABEL_TABLES = ["shipping_parsed", "location_regions"]

# Views for analysts over the model tables of the same schema, whichever version is current.
ORDER_VIEWS = {
    "v_orders_region": """
        SELECT f.order_id, f.date_key, f.total_qty, f.total_weight_gr, f.total_returned_qty, f.ongkir_dibayar_pembeli,
               f.perkiraan_ongkos_kirim, f.total_pembayaran, f.flag_selesai_bayar_nol, l.provinsi,
               l.kota_kabupaten AS kota_raw, l.kota_norm, l.region_group, s.status_group, p.payment_group,
               r.cancel_reason_group, r.cancel_actor
        FROM {schema}.fact_orders f
        JOIN {schema}.location_regions l ON l.location_key = f.location_key
        JOIN {schema}.dim_status s ON s.status_key = f.status_key
        JOIN {schema}.dim_payment_method p ON p.payment_key = f.payment_key
        JOIN {schema}.dim_cancellation_reason r ON r.cancel_reason_key = f.cancel_reason_key""",
    "v_shipping_parsed": "SELECT shipping_key, opsi_pengiriman, kurir, tier_layanan FROM {schema}.shipping_parsed",
}


def store_for(spark: SparkSession, source_dir: str, area: str = "tables") -> TableStore:
    return TableStore(spark, f"{output_root(spark, source_dir)}/{area}", schema_name(source_dir, area))


def schema_name(source_dir: str, area: str = "tables") -> str:
    """Catalog schema that names the current tables of a source folder."""
    return re.sub(r"\W", "_", f"{area}_{dataset_tag(source_dir)}").lower()


def _counts(store: TableStore, names: list[str], label: str) -> DataFrame:
    out = None
    for name in names:
        part = store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), F.col("row_count").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def load_raw(data: OrderData, store: TableStore) -> DataFrame:
    """Write the raw order table (all text, every delivered row) and return it."""
    return store.write(data.raw, "raw_orders")


def write_clean(data: OrderData, store: TableStore) -> DataFrame:
    """Write the clean order table and return it as read back.

    Unless the orders were cleaned before, later jobs on ``data`` read this table too, so
    it is not written a second time for them.
    """
    if "clean" in vars(data):
        return store.write(data.clean, "clean_orders")
    data.clean = store.write(data.orders, "clean_orders")
    return data.clean


def model_on_clean_table(data: OrderData, store: TableStore) -> OrderModel:
    """A star-schema builder over the written clean table (lineage cut at the table)."""
    clean = write_clean(data, store)
    return OrderModel(clean, data.rules, data.inventory)


def write_model(model: OrderModel, store: TableStore) -> dict[str, DataFrame]:
    """Write the dimensions, then the bridge and the fact keyed on the written dimensions."""
    tables: dict[str, DataFrame] = {}
    for name in DIMENSIONS:
        tables[name] = store.write(getattr(model, name), name, max_files=1)
        # The fact and bridge take their keys from the dimension as written.
        model.__dict__[name] = tables[name]
    for name in LABEL_TABLES:
        model.__dict__.pop(name, None)
        model.__dict__[name] = store.write(getattr(model, name), name, max_files=1)
    tables["bridge_order_category"] = store.write(model.bridge_order_category, "bridge_order_category")
    tables["fact_orders"] = store.write(model.fact_orders, "fact_orders")
    return tables


def build_order_model(spark: SparkSession, source_dir: str) -> DataFrame:
    data = order_data(spark, source_dir)
    store = store_for(spark, source_dir)
    write_model(model_on_clean_table(data, store), store)
    return _counts(store, MODEL_TABLES, "table_name")


def publish_order_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the model, publish its named views, and compare them with the rows they stand for."""
    data = order_data(spark, source_dir)
    store = store_for(spark, source_dir)
    model = model_on_clean_table(data, store)
    write_model(model, store)
    out = None
    for name, query in ORDER_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{store.schema}`.{name} AS {query.format(schema=f'`{store.schema}`')}")
        view = content_digest(spark.table(f"`{store.schema}`.{name}"))
        want = content_digest(getattr(model, name.removeprefix("v_"))).select(F.col("row_count").alias("_rows"), F.col("digest").alias("_digest"))
        part = view.crossJoin(want).select(  # one row each
            F.lit(name).alias("view_name"), "row_count",
            ((F.col("row_count") == F.col("_rows")) & (F.col("digest") == F.col("_digest"))).alias("same_content"))
        out = part if out is None else out.unionByName(part)
    return out


def build_marts_tables(model: OrderModel, store: TableStore) -> dict[str, DataFrame]:
    """Write each mart as its own table (one file each; marts are small)."""
    return {name: store.write(MART_BUILDERS[name](model), name, max_files=1) for name in MART_NAMES}


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    data = order_data(spark, source_dir)
    store = store_for(spark, source_dir)
    build_marts_tables(model_on_clean_table(data, store), store)
    return _counts(store, MART_NAMES, "mart_name")


def model_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns, types and row counts of the model tables and marts, taken from the tables as written."""
    data = order_data(spark, source_dir)
    store = store_for(spark, source_dir)
    model = model_on_clean_table(data, store)
    write_model(model, store)
    build_marts_tables(model, store)
    names = [*MODEL_TABLES, *MART_NAMES]
    layout = [(name, column, {"bigint": "long"}.get(kind, kind)) for name in names for column, kind in store.read(name).dtypes]
    columns = spark.createDataFrame(layout, "table_name string, column_name string, data_type string")
    return columns.join(_counts(store, names, "table_name"), "table_name").select(*columns.columns, "row_count")


def dim_location_keys_stable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location keys of two independent builds side by side."""
    runs = [OrderData(spark, source_dir).model.dim_location.withColumn("_run", F.lit(run)) for run in (1, 2)]
    key = lambda run: F.max(F.when(F.col("_run") == run, F.col("location_key")))
    pairs = runs[0].unionByName(runs[1]).groupBy("provinsi", "kota_kabupaten").agg(
        key(1).alias("key_first_run"), key(2).alias("key_second_run"))
    return pairs.withColumn("same_key", F.coalesce(F.col("key_first_run") == F.col("key_second_run"), F.lit(False)))


def reconcile_marts(model: OrderModel) -> DataFrame:
    """Each mart's order total against the fact's own total; a gap is a finding."""
    fact = model.orders("status")
    expected = fact.agg(F.count(F.lit(1)).cast("double").alias("all"),
                        F.count_if(F.col("status_group") == L.CANCELLED).cast("double").alias("cancelled"))
    checks = [
        ("overview_total_orders", "mart_overview_kpi", "total_orders", "all"),
        ("monthly_orders", "mart_monthly_trend", "jumlah_order", "all"),
        ("status_orders", "mart_order_status", "jumlah_order", "all"),
        ("payment_orders", "mart_payment_method", "jumlah_order", "all"),
        ("province_orders", "mart_regional_province", "jumlah_order", "all"),
        ("courier_orders", "mart_shipping_kurir", "jumlah_order", "all"),
        ("cancel_reason_orders", "mart_cancellation_reason", "jumlah_order", "cancelled"),
    ]
    sums = None
    for check, mart, col, _ in checks:
        part = MART_BUILDERS[mart](model).agg(F.sum(col).cast("double").alias("mart_value")).select(
            F.lit(check).alias("check_name"), F.coalesce("mart_value", F.lit(0.0)).alias("mart_value"))
        sums = part if sums is None else sums.unionByName(part)
    totals = expected.select(F.explode(F.array(
        F.struct(F.lit("__all").alias("check_name"), F.col("all").alias("mart_value")),
        F.struct(F.lit("__cancelled").alias("check_name"), F.col("cancelled").alias("mart_value")))).alias("t")
    ).select("t.*")
    everywhere = Window.partitionBy()
    rows = sums.unionByName(totals)
    rows = (rows.withColumn("_all", F.max(F.when(F.col("check_name") == "__all", F.col("mart_value"))).over(everywhere))
            .withColumn("_cancelled",
                        F.max(F.when(F.col("check_name") == "__cancelled", F.col("mart_value"))).over(everywhere)))
    which = F.when(F.col("check_name") == "cancel_reason_orders", F.col("_cancelled")).otherwise(F.col("_all"))
    out = rows.where(~F.col("check_name").startswith("__")).select("check_name", "mart_value", which.alias("expected"))
    return out.withColumn("ok", F.col("mart_value") == F.col("expected"))


def export_marts_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every mart to its own Parquet folder, read it back and compare as multisets."""
    data = order_data(spark, source_dir)
    tables = store_for(spark, source_dir)
    exports = store_for(spark, source_dir, "exports")
    model = model_on_clean_table(data, tables)
    out = None
    for name in MART_NAMES:
        mart = tables.write(MART_BUILDERS[name](model), name, max_files=1)
        back = exports.write(mart, name, max_files=1)
        diff = mart.exceptAll(back).unionByName(back.exceptAll(mart))
        counts = (mart.select(F.lit("table_rows").alias("what"))
                  .unionByName(back.select(F.lit("file_rows").alias("what")))
                  .unionByName(diff.select(F.lit("diff").alias("what"))))
        part = counts.agg(F.count_if(F.col("what") == "table_rows").alias("table_rows"),
                          F.count_if(F.col("what") == "file_rows").alias("file_rows"),
                          F.count_if(F.col("what") == "diff").alias("_diff")).select(
            F.lit(name).alias("mart_name"), "table_rows", "file_rows", (F.col("_diff") == 0).alias("same_content"))
        out = part if out is None else out.unionByName(part)
    return out
