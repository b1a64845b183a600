"""Ranges of a whole-number column, and each row's successor without one global sort task."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows that are put in order together.
ROWS_TOGETHER = 2000


def range_starts(df: DataFrame, key: str, ranges: int) -> np.ndarray:
    """First keys of about ``ranges`` ranges with equally many rows; each is a value of ``key``."""
    cuts = [n / ranges for n in range(1, ranges)]
    found = df.agg(F.min(key), F.percentile_approx(key, cuts or [0.5], 10 * ranges)).first()
    return np.unique(np.array([found[0] or 0, *(found[1] or [] if cuts else [])], np.int64))


def with_next(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``df`` with ``next_<column>`` for each column: its value in the next row by ``key``.

    The last row is followed by the first.  A NULL key comes first; equal keys are
    ordered by ``columns``.  Rows are dealt into ranges that begin at actual keys, so
    each range's first rows are known beforehand and are copied to the end of the range
    before it; every row then finds its successor within its own range.
    """
    ordered = df.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))))
    starts = range_starts(ordered, "_key", max(1, math.ceil(ordered.count() / ROWS_TOGETHER)))

    @F.pandas_udf("array<long>")
    def places(keys: pd.Series) -> pd.Series:
        """The row's range and, for a range's first key, minus one minus the range before."""
        keys = keys.to_numpy(np.int64)
        at = np.searchsorted(starts, keys, side="right") - 1
        first = starts[at] == keys
        return pd.Series([[r, -1 - (r - 1) % len(starts)] if f else [r] for r, f in zip(at.tolist(), first.tolist())])

    dealt = ordered.withColumn("_place", F.explode(places("_key")))
    dealt = dealt.withColumns({"_copy": F.col("_place") < 0,
                               "_range": F.when(F.col("_place") < 0, -1 - F.col("_place")).otherwise(F.col("_place"))})
    order = Window.partitionBy("_range").orderBy("_copy", "_key", *columns)
    following = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(~F.col("_copy")).select(*df.columns, *[f"next_{c}" for c in columns])
