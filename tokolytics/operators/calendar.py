"""Generated calendars between the first and last date of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_series(df: DataFrame, date_col: str, name: str = "full_date") -> DataFrame:
    """One row per day from the minimum to the maximum non-NULL ``date_col``."""
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.col("_lo"), F.col("_hi"), F.expr("interval 1 day"))).alias(name))


def month_series(df: DataFrame, date_col: str, name: str = "month_start") -> DataFrame:
    """One row per month start from the first to the last month of ``date_col``."""
    bounds = df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc(F.col("_lo"), "MM"), F.trunc(F.col("_hi"), "MM"),
                             F.expr("interval 1 month"))).alias(name))
