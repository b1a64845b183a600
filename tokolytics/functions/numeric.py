"""Parsing of numeric text and exact, half-away-from-zero rounding.

Money is summed as DECIMAL so totals do not depend on the order in which partitions
are combined.  Ratios that are reported rounded (rates, shares, means) are rounded on
the exact rational value with integral division, so a true half such as 23/4000 =
0.575 % always becomes 0.58 and never flips on the binary representation of a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type used for sums of money, weights and counts inside ratios.
MONEY = "decimal(38,4)"


# Plain decimal or exponent notation; a cast alone would also take "5d", "0x1p3" and "NaN".
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Amounts from here on are summed as double, since exact sums of them could overflow.
LARGEST_EXACT = 1e20


def _parsed(raw: Column) -> tuple[Column, Column, Column]:
    """Text as a double, as a long, and whether it is a whole number as usually written.

    Most amounts are, and need no pattern.
    """
    value = raw.try_cast("double")
    whole = value.try_cast("long")
    # Longer numbers may not be exact as a double.
    return value, whole, (F.length(raw) <= 15) & (whole.cast("string") == raw)


def _any_number(raw: Column, value: Column) -> Column:
    return F.when(raw.rlike(NUMBER) & (F.abs(value) < float("inf")), value)


def parse_double(raw: Column) -> Column:
    """Numeric text to double; unparsable text, and numbers beyond a double's range, give NULL."""
    value, _, plain = _parsed(raw)
    return F.when(plain, value).otherwise(_any_number(raw, value))


def parse_whole(raw: Column) -> Column:
    """Numeric text to int, rounded to whole with halves away from zero.

    ``"3.0"`` gives 3, ``"1.5"`` gives 2; unparsable or out-of-range text gives NULL.
    """
    value, whole, plain = _parsed(raw)
    return F.when(plain, whole.try_cast("int")).otherwise(F.round(_any_number(raw, value), 0).try_cast("int"))


def money(col: Column) -> Column:
    """Exact decimal form of a number; NULL if it is too large for one."""
    return col.try_cast(MONEY)


def sum_money(value: Column) -> Column:
    """Sum of amounts: exact, but for single amounts too large to be summed exactly.

    NULL values are skipped; NULL if there are no others.
    """
    large = F.abs(value) >= LARGEST_EXACT
    exact = F.sum(F.when(~large, value).try_cast(MONEY)).cast("double")
    rest = F.sum(F.when(large, value.cast("double")))
    return F.when(rest.isNull(), exact).otherwise(rest + F.coalesce(exact, F.lit(0.0)))


def round_ratio(num: Column, den: Column, digits: int = 2, times: int = 1) -> Column:
    """``times * num / den`` rounded to ``digits`` decimals, halves away from zero.

    Computed exactly with integral division (``div``) on decimals; amounts too
    large for that are divided as doubles.  NULL when ``den``
    is 0 or NULL or ``num`` is NULL.  Returns a double holding the rounded value.
    """
    scale = 10 ** digits
    large = F.greatest(F.abs(num.cast("double")), F.abs(den.cast("double"))) >= LARGEST_EXACT
    n = money(F.when(~large, num)) * F.lit(times)
    d = money(F.when(~large, den))
    twice_den = F.nullif(money(F.abs(d) * F.lit(2)), F.lit(0).cast(MONEY))
    magnitude = F.call_function("div", money(F.abs(n) * F.lit(2 * scale) + F.abs(d)), twice_den)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    exact = (signed / F.lit(scale)).cast("double")
    rough = F.round(num.cast("double") * times / F.nullif(den.cast("double"), F.lit(0.0)), digits)
    return F.when(large, rough).otherwise(exact)


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded to ``digits`` decimals (NULL on 0)."""
    return round_ratio(num, den, digits=digits, times=100)


def mean_rounded(total: Column, count: Column, digits: int = 0) -> Column:
    """Mean from an exact sum and a count, rounded half away from zero."""
    return round_ratio(total, count, digits=digits)


def ratio(num: Column, den: Column, times: int = 1) -> Column:
    """Unrounded ``times * num / den`` as a double; NULL when ``den`` is 0."""
    return (money(num) * F.lit(times)).cast("double") / F.nullif(money(den), F.lit(0).cast(MONEY)).cast("double")


def ratio_of_means(num: Column, num_count: Column, den: Column, den_count: Column) -> Column:
    """100 x mean / mean from sums and counts, to 2 decimals; NULL if a mean is missing or the second is 0."""
    large = F.greatest(F.abs(num.cast("double")), F.abs(den.cast("double"))) >= LARGEST_EXACT
    part = lambda total, count: money(F.when(~large, total)) * F.when(~large, count).cast("decimal(15,0)")
    exact = round_ratio(part(num, den_count), part(den, num_count), 2, 100)
    mean = lambda total, count: total.cast("double") / F.nullif(count, F.lit(0))
    rough = F.round(100 * mean(num, num_count) / F.nullif(mean(den, den_count), F.lit(0.0)), 2)
    return F.when(num_count > 0, F.when(large, rough).otherwise(exact))


def round_half_away(col: Column, digits: int = 0) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero."""
    return F.round(col, digits)
