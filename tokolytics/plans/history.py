"""What successive exports say about the same orders.

Exports overlap: an order that was still open in one stands in a later one again.  All
jobs here bring the records of an order together once, in the order of the exports they
come from, whenever the files arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.functions import labels as L
from tokolytics.functions.numeric import LARGEST_EXACT, money, pct
from tokolytics.plans.clean import CLEAN_COLUMNS, clean_rows
from tokolytics.session import materialize
from tokolytics.sources.exports import export_records

# The place of a record among all exports: later ones replace earlier ones.
PLACE = ["exported_at", "file_id", "record"]
FILE_COLUMNS = ["file_id", "exported_at", "arrived_at"]
HISTORY_COLUMNS = ["order_id", "version_no", "status_pesanan", "metode_pembayaran", "total_pembayaran", "total_returned_qty",
                   "valid_from", "valid_to", "is_current"]


def exported_orders(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Clean rows of all records that have an order_id, with file_id, exported_at, arrived_at and record."""
    records = materialize(export_records(files, FILE_COLUMNS), "export_records")
    return clean_rows(records, aliases, keep=[*FILE_COLUMNS, "record"]).where(F.col("order_id").isNotNull())


def last_of(*columns: str) -> Column:
    """True for the last record of an order among those that agree in ``columns``, the first of PLACE."""
    following = Window.partitionBy("order_id").orderBy(*PLACE)
    here = F.struct(*columns)
    return F.coalesce(F.lead(here).over(following) != here, F.lit(True))


def order_history(orders: DataFrame) -> DataFrame:
    """Every version of each order with the time it was valid, from the result of ``exported_orders``.

    Successive records that are equal in all clean columns are one version; a value that
    comes back later begins a new one.  All clean columns are kept.
    """
    known = orders.where("exported_at is not null").withColumn("_last", last_of("exported_at")).where("_last")
    time = Window.partitionBy("order_id").orderBy("exported_at")
    row = F.struct(*CLEAN_COLUMNS)
    new = known.withColumn("_same", F.coalesce(F.lag(row).over(time).eqNullSafe(row), F.lit(False))).where("not _same")
    versions = new.withColumns({
        "valid_from": F.to_timestamp("exported_at", "yyyy-MM-dd HH:mm"),
        "version_no": F.row_number().over(time)})
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(time))
    return versions.select(*CLEAN_COLUMNS, "version_no", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def open_order_outcomes(orders: DataFrame, payment_groups: DataFrame) -> DataFrame:
    """How orders ended that were still in progress in the first export that holds them.

    One aggregation finds the first and the last record of each order; of repeats inside a
    file the last one counts.
    """
    value = F.struct("status_pesanan", "metode_pembayaran")
    ends = orders.groupBy("order_id").agg(
        F.min_by(value, F.struct("exported_at", "file_id", -F.col("record"))).alias("first"), F.max_by(value, F.struct(*PLACE)).alias("last"))
    closed = [L.STATUS_DONE, L.STATUS_CANCELLED]
    opened = ends.where(~F.coalesce(F.col("first.status_pesanan").isin(closed), F.lit(False))).select(
        F.col("first.status_pesanan").alias("first_status"), F.col("last.status_pesanan").alias("status"), "last.metode_pembayaran")
    grouped = opened.join(payment_groups.select("metode_pembayaran", "payment_group"), "metode_pembayaran", "left")
    counts = grouped.groupBy("first_status", F.coalesce("payment_group", F.lit(L.UNMAPPED)).alias("payment_group")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("status") == L.STATUS_DONE).alias("completed"),
        F.count_if(F.col("status") == L.STATUS_CANCELLED).alias("cancelled"))
    ended = F.col("completed") + F.col("cancelled")
    return counts.select("first_status", "payment_group", "orders", "completed", "cancelled", (F.col("orders") - ended).alias("still_open"),
                         pct(F.col("cancelled"), ended).alias("pct_cancelled")).orderBy("first_status", "payment_group")


def monthly_trend_revisions(orders: DataFrame) -> DataFrame:
    """Each month's figures as known on every day on which an export held orders of that month.

    A record holds from the day of its export until the day of the order's next one.  It is
    therefore added to its month on the first day and taken off on the second, and the
    figures of a day are running sums of these changes; no order is copied for every day.
    Single payments too large to be summed exactly are summed as doubles.
    """
    report = F.to_date(F.to_timestamp("exported_at", "yyyy-MM-dd HH:mm"))
    following = Window.partitionBy("order_id").orderBy(*PLACE)
    dated = orders.select("order_id", *PLACE, "status_pesanan", "total_pembayaran", report.alias("day"),
                          F.date_format("order_date_clean", "yyyy-MM").alias("year_month")).where("day is not null")
    dated = dated.withColumn("next_day", F.lead("day").over(following)).withColumn("in_file", last_of("exported_at", "file_id"))

    status, paid = F.col("status_pesanan"), F.col("total_pembayaran")
    done = F.coalesce(status == L.STATUS_DONE, F.lit(False))
    large = F.coalesce(F.abs(paid) >= LARGEST_EXACT, F.lit(False))
    figures = {
        "orders": F.lit(1), "completed": done.cast("int"), "cancelled": F.coalesce(status == L.STATUS_CANCELLED, F.lit(False)).cast("int"),
        "revenue": F.coalesce(money(F.when(done & ~large, paid)), money(F.lit(0))),
        "large": F.when(done & large, paid).otherwise(F.lit(0.0))}
    # Only the last record of a day holds on.
    holds = F.col("next_day").isNull() | (F.col("next_day") > F.col("day"))
    change = lambda day, sign, seen: F.struct(
        day.alias("report_date"), seen.cast("int").alias("seen"), *[(value * sign).alias(name) for name, value in figures.items()])
    changes = dated.where("year_month is not null").select("year_month", F.explode(F.array(
        change(F.col("day"), F.when(holds, 1).otherwise(0), F.col("in_file")),
        change(F.col("next_day"), F.when(holds, -1).otherwise(0), F.lit(False)))).alias("c")).select("year_month", "c.*")
    daily = changes.where("report_date is not null").groupBy("year_month", "report_date").agg(
        F.max("seen").alias("seen"), *[F.sum(name).alias(name) for name in figures])
    # One row per month and day of an export.
    so_far = Window.partitionBy("year_month").orderBy("report_date")
    known = daily.withColumns({name: F.sum(name).over(so_far) for name in figures}).where("seen = 1")
    count = lambda c: F.col(c).cast("long")
    return known.select(
        "year_month", "report_date", count("orders").alias("jumlah_order"), count("completed").alias("completed_orders"),
        count("cancelled").alias("cancelled_orders"),
        (count("orders") - count("completed") - count("cancelled")).alias("in_progress_orders"),
        (F.round("revenue", 0).cast("double") + F.round("large", 0)).alias("revenue_completed"),
        pct(F.col("cancelled"), F.col("orders")).alias("cancellation_rate_pct")).orderBy("year_month", "report_date")
