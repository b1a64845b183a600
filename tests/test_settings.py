"""Settings of jobs reach the plans behind them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tokolytics import jobs


def test_settings_change_the_result(spark, data_root):
    folder = f"{data_root}/sf0.001"
    one = jobs.raw_value_counts(spark, folder, column_name="metode_pembayaran")
    assert one.count() == spark.read.parquet(f"{folder}/order_exports.parquet").select("metode_pembayaran").distinct().count()
    orders = spark.read.parquet(f"{folder}/order_exports.parquet").dropDuplicates(["order_id"])
    provinces = orders.groupBy("provinsi").count().where(F.col("provinsi").isNotNull())
    for least in (1, 50):
        rows = jobs.payment_mix_by_province(spark, folder, min_count=least).collect()
        assert all(r["orders"] >= least for r in rows) and len(rows) <= provinces.where(F.col("count") >= least).count()
    assert {r["entity"] for r in jobs.topk_share(spark, folder, entity="category").collect()} == {"category"}
    periods = jobs.period_rate_compare(spark, folder, period_a=("1900-01", "1900-02"), period_b=("1900-01", "9999-12"))
    assert [(r["period"], r["orders"] > 0, r["rate_pct"] is None) for r in periods.collect()] == [
        ("A", False, True), ("B", True, False)]
    assert jobs.date_format_samples(spark, folder, n=2).count() < jobs.date_format_samples(spark, folder, n=4).count()
