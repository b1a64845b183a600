"""The export stream ends with exactly the batch clean table, across a restart."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from helpers import same_rows
from tokolytics import jobs
from tokolytics.streaming.order_stream import STREAM_COLUMNS, read_stream_table, start_order_stream


def test_stream_restart_matches_batch_clean(spark, data_root, scratch_dir):
    source = f"{data_root}/odd"
    table = pq.read_table(f"{source}/order_exports.parquet")
    n = table.num_rows
    incoming = f"{scratch_dir}/incoming"
    out, checkpoint = f"{scratch_dir}/clean", f"{scratch_dir}/checkpoint"
    first, second = table.slice(0, n // 2), table.slice(n // 2)
    # A third file repeats rows of the first one, arriving late.
    late = table.slice(0, max(1, n // 5))

    os.makedirs(incoming)
    pq.write_table(first, f"{incoming}/part-0.parquet")
    aliases = spark.read.parquet(f"{source}/payment_aliases.parquet")

    start_order_stream(spark, incoming, aliases, out, checkpoint).awaitTermination()
    after_first = read_stream_table(spark, out).count()

    pq.write_table(second, f"{incoming}/part-1.parquet")
    pq.write_table(late, f"{incoming}/part-2.parquet")
    start_order_stream(spark, incoming, aliases, out, checkpoint).awaitTermination()
    # A restart with nothing new changes nothing.
    start_order_stream(spark, incoming, aliases, out, checkpoint).awaitTermination()

    got = read_stream_table(spark, out).select(*STREAM_COLUMNS)
    want = jobs.clean_orders(spark, source).select(*STREAM_COLUMNS)
    assert after_first <= got.count()
    assert got.count() == got.select("order_id").distinct().count()
    same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_stream_reads_an_export_stored_as_file_or_folder(spark, data_root, scratch_dir):
    odd = f"{data_root}/odd"
    want = [tuple(r) for r in jobs.clean_orders(spark, odd).select(*STREAM_COLUMNS).collect()]
    same_rows([tuple(r) for r in jobs.stream_order_exports(spark, odd).collect()], want)
    for name in ["payment_aliases", "payment_groups", "province_regions", "reason_groups", "shipping_rules"]:
        shutil.copy(f"{odd}/{name}.parquet", scratch_dir)
    spark.read.parquet(f"{odd}/order_exports.parquet").repartition(3).write.parquet(f"{scratch_dir}/order_exports.parquet")
    same_rows([tuple(r) for r in jobs.stream_order_exports(spark, scratch_dir).collect()], want)
