"""Keep the clean order table current while export files keep arriving.

Each micro-batch is cleaned like the batch job, repeated orders inside it are folded,
and only orders not yet in the table are added (insert-if-absent: copies of an order
are identical, so an upsert never changes an existing row).  The table itself is the
state: no watermark, so a row arriving however late is still applied, and no state
store grows with the number of orders.

Exactly once across restarts: the stream's checkpoint records which files each batch
read, and each batch writes its own partition of the table (``batch_id``) with a
dynamic overwrite.  A batch that is replayed after a crash replaces its own earlier
output and is compared only against the other batches, so it neither loses nor
duplicates orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokolytics.plans.clean import CLEAN_COLUMNS, clean_rows, payment_method_map
from tokolytics.sources.exports import raw_schema

# Columns the stream's result reports.
STREAM_COLUMNS = [
    "order_id", "total_qty", "total_returned_qty", "total_pembayaran", "status_pesanan", "metode_pembayaran",
    "waktu_pesanan_dibuat", "flag_qty_missing", "flag_selesai_bayar_nol",
]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path`` yet."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def distinct_orders(rows: DataFrame) -> DataFrame:
    """Rows without their copies; dealt out first, as a task would otherwise gather all rows of its files."""
    return rows.repartition("order_id").distinct()


def upsert_batch(batch: DataFrame, batch_id: int, aliases: DataFrame, table_path: str) -> None:
    """Add the batch's new orders to the clean table at ``table_path``."""
    spark = batch.sparkSession
    # Both are kept for this batch only; counting them tells the planner their size.
    methods = payment_method_map(batch, aliases).persist()
    methods.count()
    cleaned = distinct_orders(clean_rows(batch, aliases, methods)).persist()
    cleaned.count()
    try:
        fresh = cleaned
        if table_exists(spark, table_path):
            earlier = spark.read.parquet(table_path).where(F.col("batch_id") != batch_id).select("order_id")
            present = earlier.join(cleaned.select("order_id"), "order_id", "left_semi")
            fresh = cleaned.join(present, "order_id", "left_anti")
        (fresh.select(*CLEAN_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table_path))
    finally:
        cleaned.unpersist()
        methods.unpersist()


def start_order_stream(spark: SparkSession, source: str, aliases: DataFrame, table_path: str, checkpoint: str,
                       files_per_batch: int = 1000, available_now: bool = True,
                       file_glob: str | None = None) -> StreamingQuery:
    """Start the stream from export files under ``source`` into the clean table.

    ``source`` is a folder, or a pattern of folders and files, of raw exports in the all-text
    layout; ``file_glob`` narrows which files of the folder are read.  With
    ``available_now`` the query processes what is there and stops.
    """
    reader = spark.readStream.schema(raw_schema()).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    rows = reader.parquet(source)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: upsert_batch(df, batch_id, aliases, table_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The clean order table maintained by the stream, without its batch column."""
    return spark.read.parquet(table_path).drop("batch_id")
