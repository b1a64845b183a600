"""Column profiles and duplicate counts of a table, in few passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, rows, NULLs and distinct non-NULL values.

    NULLs come from one aggregate pass.  Distinct values come from the table
    unpivoted to (column, value): repeats fold in the partial aggregation, so one
    hot value does not load one task, and no per-column distinct expansion is needed.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    nulls = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(f"_n{i}").alias("nulls")) for i in range(len(cols))
    ])).alias("c")).select("_rows", "c.position", "c.nulls")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(cols)])).alias("p")).select("p.position", "p.value")
    distinct = (pairs.where(F.col("value").isNotNull()).distinct()
                .groupBy("position").agg(F.count(F.lit(1)).alias("distinct_values")))
    meta = df.sparkSession.createDataFrame(
        [(i + 1, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(cols)],
        "position int, column_name string, data_type string")
    return (meta.join(nulls, "position").join(distinct, "position", "left")
            .select("column_name", F.col("position").cast("int"), "data_type",
                    F.col("_rows").alias("rows"), F.col("nulls").cast("long").alias("nulls"),
                    F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of every row over all columns, NULL equal to NULL."""
    # Hashes skip NULL values, so where they stand is hashed as well.
    absent = F.concat(*[F.when(df[c].isNull(), "1").otherwise("0") for c in df.columns])
    return [F.xxhash64(absent, *df.columns), F.xxhash64(*reversed(df.columns), absent)]


def full_duplicates(df: DataFrame) -> DataFrame:
    """Rows, distinct rows over every column (NULL equal to NULL), and their difference.

    Rows are told apart by two 64-bit hashes, so none is moved as a whole.
    """
    per_row = df.groupBy(*_row_hashes(df)).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.sum(F.col("_n") - 1).cast("long").alias("full_duplicates"),
    ).select(F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
             "distinct_rows", F.coalesce("full_duplicates", F.lit(0)).cast("long").alias("full_duplicates"))


def content_digest(df: DataFrame) -> DataFrame:
    """One row (row_count, digest) that two frames share if they hold the same rows, in any order.

    All columns count, NULL equals NULL.  The digest adds up two 64-bit hashes of every
    row, so rows need not be brought together to be compared.
    """
    added = [F.coalesce(F.sum(h.cast("decimal(20,0)")), F.lit(0)).cast("string") for h in _row_hashes(df)]
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.concat_ws("/", *added).alias("digest"))
