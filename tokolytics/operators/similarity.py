"""Near-duplicate names by edit distance, without comparing all pairs.

If two strings are within Levenshtein distance k, deleting at most k characters
from each gives a common string (a substitution is one deletion on each side, an
insertion a deletion on the other).  So every name is expanded to its deletion
variants (up to k deletions), and names that share a variant inside the same block
become candidate pairs through an equi-join.

Long names have too many variants.  They are cut into k + 1 pieces instead: k edits leave
one of them whole, at most k places off in the other name.  Candidates of both kinds are
confirmed with the exact distance, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names up to this many characters are matched by their deletion variants.
LONG_NAME = 32


def _one_deletion(words: Column) -> Column:
    """Every string made by deleting one character from a string of ``words``."""
    non_empty = F.filter(words, lambda s: F.length(s) > 0)
    return F.flatten(F.transform(non_empty, lambda s: F.transform(
        F.sequence(F.lit(1), F.length(s)),
        lambda i: F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, F.length(s))))))


def deletion_variants(text: Column, max_deletions: int) -> Column:
    """``text`` and every string made from it by deleting up to ``max_deletions`` characters."""
    level = F.array(text)
    variants = level
    for _ in range(max_deletions):
        level = F.array_distinct(_one_deletion(level))
        variants = F.concat(variants, level)
    return F.array_distinct(variants)


def _variant_pairs(names: DataFrame, blocks: list[str], distance: int) -> DataFrame:
    """Candidate pairs (_a, _b) that share a deletion variant."""
    expanded = names.select(*blocks, "_name", F.explode(deletion_variants(F.col("_name"), distance)).alias("_variant"))
    return expanded.withColumnRenamed("_name", "_a").join(expanded.withColumnRenamed("_name", "_b"), [*blocks, "_variant"])


def _piece_pairs(names: DataFrame, blocks: list[str], distance: int) -> DataFrame:
    """Candidate pairs (_a, _b), ``_a`` no longer than ``_b``, where a piece of ``_a`` stands in ``_b`` about where it should."""
    pieces = distance + 1
    each = lambda first, last: F.explode(F.sequence(F.lit(first), F.lit(last)))
    begin = lambda piece: F.floor(piece * F.col("_length") / pieces).cast("int")
    size = begin(F.col("_piece") + 1) - begin(F.col("_piece"))
    key = lambda name, start: F.xxhash64(F.substring(name, start + 1, size))
    cut = names.select(*blocks, F.col("_name").alias("_a"), F.length("_name").alias("_length"), each(0, distance).alias("_piece"))
    cut = cut.withColumn("_key", key(F.col("_a"), begin(F.col("_piece"))))
    # The other name looks for pieces of names up to ``distance`` characters shorter.
    asked = names.select(*blocks, F.col("_name").alias("_b"), each(0, distance).alias("_shorter")).select(
        *blocks, "_b", (F.length("_b") - F.col("_shorter")).alias("_length"), each(0, distance).alias("_piece"))
    asked = asked.select("*", each(-distance, distance).alias("_shift")).withColumn("_start", begin(F.col("_piece")) + F.col("_shift"))
    asked = asked.where((F.col("_start") >= 0) & (F.col("_start") + size <= F.length("_b")))
    asked = asked.select(*blocks, "_b", "_length", "_piece", key(F.col("_b"), F.col("_start")).alias("_key"))
    return cut.join(asked, [*blocks, "_length", "_piece", "_key"])


def similar_pairs(names: DataFrame, name_col: str, max_distance: int,
                  block_cols: list[str] | None = None, long_name: int = LONG_NAME) -> DataFrame:
    """Pairs of distinct names within ``max_distance`` edits, inside the same block.

    ``names`` holds one row per (block, name); NULL names are ignored, and so are
    rows whose block holds a NULL (an unknown block is not the same block as another
    unknown one, as with SQL equality).  Returns
    ``(*block_cols, name_a, name_b, distance)`` with ``name_a < name_b`` by code point.
    Distance counts single-character inserts, deletes and substitutions, in characters.
    Pairs with a name of over ``long_name`` characters are found by their pieces.
    """
    blocks = block_cols or []
    base = names.select(*blocks, F.col(name_col).alias("_name")).where(F.col("_name").isNotNull()).distinct()
    size = F.length("_name")
    short = _variant_pairs(base.where(size <= long_name), blocks, max_distance)
    long = _piece_pairs(base.where(size > long_name - max_distance), blocks, max_distance)
    pair = [*blocks, F.least("_a", "_b").alias("name_a"), F.greatest("_a", "_b").alias("name_b")]
    candidates = short.select(*pair).union(long.select(*pair)).where(F.col("name_a") < F.col("name_b")).distinct()
    scored = candidates.withColumn(
        "distance", F.levenshtein(F.col("name_a"), F.col("name_b"), max_distance).cast("int"))
    return scored.where(F.col("distance") >= 0)
