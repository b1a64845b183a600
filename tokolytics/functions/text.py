"""Text normalisation for names and delimited lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collapse_spaces(col: Column) -> Column:
    """Every run of white space made one space, then trimmed."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def normalise_city(col: Column) -> Column:
    """City name compared across spellings: spaces collapsed, trimmed, upper-cased."""
    return F.upper(collapse_spaces(col))


def normalise_category(col: Column) -> Column:
    """Category name compared across spellings: spaces collapsed, trimmed, lower-cased."""
    return F.lower(collapse_spaces(col))


def list_items(col: Column, sep: str = ",") -> Column:
    """Delimited text to the array of its pieces, outer spaces trimmed, empty pieces dropped.

    NULL text gives an empty array.  Repeats are kept; use ``F.array_distinct`` for sets.
    """
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), sep, -1), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != "")


def city_prefix_class(norm: Column) -> Column:
    """Prefix class of a normalised city name: KOTA, KAB., KABUPATEN or LAINNYA."""
    return (
        F.when(norm.startswith("KOTA "), "KOTA")
        .when(norm.startswith("KAB. "), "KAB.")
        .when(norm.startswith("KABUPATEN "), "KABUPATEN")
        .otherwise("LAINNYA")
    )
