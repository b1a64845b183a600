"""Keep an order table current while exports arrive, some late, and revise each other's orders.

The record from the newest export wins, whenever that export arrives.  The table is kept
as the versions that orders took on, in parts by a hash of the order's day: an export
covers some weeks, so a batch reads only the few parts its orders fall in, and writes only
what changed.  An order's row is its newest version.

Exactly once across restarts: the stream's checkpoint records which files each batch read,
and a batch is compared only with what earlier batches wrote.  If it is repeated after a
crash, it replaces its own earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tokolytics.functions import labels as L
from tokolytics.operators.ranking import with_running_sums
from tokolytics.plans.clean import CLEAN_COLUMNS, clean_rows
from tokolytics.plans.history import FILE_COLUMNS, last_of
from tokolytics.session import materialize
from tokolytics.sources.exports import export_records
from tokolytics.streaming.order_stream import table_exists

# Parts of the table.  Orders whose ids begin alike, as those of one day do, share one.
PARTS, DAY_CHARACTERS = 1024, 6


def _write(df: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    """Write the batch's rows, in place of those it wrote if it ran before."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *parts).parquet(path))


def _newest(versions: DataFrame) -> DataFrame:
    """The newest version of every order."""
    return versions.groupBy("order_id").agg(F.max("version").alias("version"))


def apply_exports(batch: DataFrame, batch_id: int, aliases: DataFrame, root: str) -> None:
    """Apply a batch of export files in the order in which they arrived, and count what each changes."""
    spark = batch.sparkSession
    records = materialize(export_records(batch, FILE_COLUMNS), "export_records")
    cleaned = clean_rows(records, aliases, keep=[*FILE_COLUMNS, "record"]).where("order_id is not null")
    part = F.pmod(F.xxhash64(F.substring("order_id", 1, DAY_CHARACTERS)), F.lit(PARTS)).cast("int")
    arrivals = materialize(cleaned.withColumn("_last", last_of("exported_at", "file_id")).where("_last").select(
        "order_id", "arrived_at", "file_id", part.alias("part"),
        F.struct("exported_at", "file_id", F.struct(*CLEAN_COLUMNS).alias("row")).alias("version")), "arrivals")

    steps = arrivals
    if table_exists(spark, f"{root}/versions"):
        touched = [r["part"] for r in arrivals.select("part").distinct().collect()]
        earlier = spark.read.parquet(f"{root}/versions").where((F.col("batch_id") < batch_id) & F.col("part").isin(touched))
        stored = _newest(earlier.join(arrivals.select("order_id"), "order_id", "left_semi"))
        steps = arrivals.unionByName(stored, allowMissingColumns=True)
    # What was stored before has no time of arrival and comes first.
    arrival = Window.partitionBy("order_id").orderBy("arrived_at", "file_id")
    steps = steps.withColumn("now", F.max("version").over(arrival.rowsBetween(Window.unboundedPreceding, 0)))
    steps = materialize(steps.withColumn("before", F.lag("now").over(arrival)).where("file_id is not null"), "steps")

    won = steps.where(F.col("version").eqNullSafe(F.col("now"))).select("order_id", "version", "part")
    _write(won.hint("rebalance", "part"), f"{root}/versions", batch_id, "part")

    done = lambda side: F.coalesce(F.col(f"{side}.row.status_pesanan") == L.STATUS_DONE, F.lit(False)).cast("long")
    changes = steps.groupBy("file_id").agg(
        F.count_if(F.col("before").isNull()).alias("new_orders"),
        F.count_if(F.col("before").isNotNull() & ~F.col("before.row").eqNullSafe(F.col("now.row"))).alias("changed_orders"),
        F.sum(done("now") - done("before")).alias("completed"))
    rows = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("file_rows"))
    files = batch.select("file_id", "arrived_at").join(rows, "file_id", "left").join(changes, "file_id", "left")
    _write(files.na.fill(0), f"{root}/files", batch_id)


def start_export_stream(spark: SparkSession, source: str, aliases: DataFrame, root: str, checkpoint: str,
                        files_per_batch: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Start the stream from tables of whole CSV exports under ``source`` into the order table at ``root``.

    ``source`` is a folder, or a pattern of folders and files, with the columns file_id,
    exported_at, arrived_at and content.  With ``available_now`` the query processes what is
    there and stops.
    """
    schema = "file_id long, exported_at string, arrived_at string, content string"
    exports = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = exports.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: apply_exports(df, batch_id, aliases, root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order table: one clean row per order_id."""
    return _newest(spark.read.parquet(f"{root}/versions")).select("version.row.*")


def arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """What every file changed, with the orders stored and completed once it was applied."""
    files = spark.read.parquet(f"{root}/files")
    order = [F.col(c).asc() for c in ("batch_id", "arrived_at", "file_id")]
    files = with_running_sums(files, order, {"orders_after": F.col("new_orders"), "completed_after": F.col("completed")})
    return files.select("file_id", "file_rows", "new_orders", "changed_orders", "orders_after", "completed_after")
