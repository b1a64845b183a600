"""Band labels for quantities and payment amounts, each with a sort ordinal.

A NULL input is tested first, so it never falls into the last band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantity bands: upper bounds (inclusive) and labels; the last band is open.
QTY_BOUNDS = [2, 5, 10]
QTY_LABELS = ["1-2", "3-5", "6-10", "11+"]
# The same bands as labelled in the exploratory summary.
QTY_LABELS_EDA = ["1-2 (retail kecil)", "3-5", "6-10", "11+ (indikasi grosir)"]
# Payment bands in rupiah: upper bounds (exclusive) and labels; the last band is open.
VALUE_BOUNDS = [50000, 150000, 300000, 500000]
VALUE_LABELS = ["< 50rb", "50rb - 150rb", "150rb - 300rb", "300rb - 500rb", ">= 500rb"]
UNKNOWN = "Unknown"


def _bands(col: Column, bounds: list, labels: list[str], inclusive: bool, ordinal: bool) -> Column:
    expr = None
    for i, bound in enumerate(bounds):
        cond = col <= bound if inclusive else col < bound
        value = F.lit(i + 1) if ordinal else F.lit(labels[i])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    last = F.lit(len(bounds) + 1) if ordinal else F.lit(labels[-1])
    return F.when(col.isNull(), F.lit(None)).otherwise(expr.otherwise(last))


def qty_bucket(qty: Column, labels: list[str] = QTY_LABELS, unknown: str | None = UNKNOWN) -> Column:
    """Quantity band label; NULL quantity gives ``unknown``."""
    band = _bands(qty, QTY_BOUNDS, labels, inclusive=True, ordinal=False)
    return F.when(qty.isNull(), F.lit(unknown)).otherwise(band)


def qty_bucket_order(qty: Column) -> Column:
    """Sort ordinal of the quantity band: 0 for unknown, then 1..4."""
    return F.when(qty.isNull(), F.lit(0)).otherwise(
        _bands(qty, QTY_BOUNDS, QTY_LABELS, inclusive=True, ordinal=True)).cast("int")


def value_bucket(amount: Column) -> Column:
    """Payment band label; NULL amount gives NULL."""
    return _bands(amount, VALUE_BOUNDS, VALUE_LABELS, inclusive=False, ordinal=False)


def value_bucket_order(amount: Column) -> Column:
    """Sort ordinal 1..5 of the payment band."""
    return _bands(amount, VALUE_BOUNDS, VALUE_LABELS, inclusive=False, ordinal=True).cast("int")
