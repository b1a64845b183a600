"""First-match mapping of texts through rule tables, done as equi-joins.

Rules are resolved once per distinct text (a small frame), then the resolved map is
joined to the orders.  Matching by prefix or by LIKE pattern is turned into an
equality: every prefix (or substring) of a text that is as long as a rule's is a candidate key, and the rule's
literal text (or the longest literal piece of its pattern) must equal one of them.
Candidates are then checked with the exact predicate and the winning rule per text
is the lowest by the rule order.  No nested-loop or cross join is needed, so the
rule tables and the text sets can both grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_aliases(values: DataFrame, value_col: str, aliases: DataFrame, text_col: str,
                  fold_col: str, order_col: str, target_col: str) -> DataFrame:
    """Map each text to the target of the lowest-ordered alias equal to it.

    An alias with ``fold_col`` true is compared with the lower-cased text; otherwise
    the text must match exactly.  Texts without a matching alias are left out.
    Returns ``(value_col, target_col)``.
    """
    v = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    exact = aliases.where(~F.col(fold_col)).select(
        F.col(text_col).alias("_key"), F.col(order_col).alias("_order"), F.col(target_col).alias("_target"))
    folded = aliases.where(F.col(fold_col)).select(
        F.col(text_col).alias("_key"), F.col(order_col).alias("_order"), F.col(target_col).alias("_target"))
    by_exact = v.join(exact, v[value_col] == exact["_key"])
    by_folded = v.join(folded, F.lower(v[value_col]) == folded["_key"])
    candidates = by_exact.select(value_col, "_order", "_target").unionByName(
        by_folded.select(value_col, "_order", "_target"))
    return candidates.groupBy(value_col).agg(F.min_by("_target", "_order").alias(target_col))


def _lengths(keys: DataFrame) -> Column:
    """Lengths that the rules' literal texts (column _key) have: only pieces this long can equal one."""
    found = keys.agg(F.sort_array(F.collect_set(F.length("_key")))).first()[0]
    return F.array(*[F.lit(n) for n in found]).cast("array<int>")


def _prefixes(text: Column, lengths: Column) -> Column:
    """Prefixes of ``text`` with one of the lengths."""
    return F.transform(F.filter(lengths, lambda n: n <= F.length(text)), lambda n: F.substring(text, F.lit(1), n))


def match_prefix_rules(values: DataFrame, value_col: str, rules: DataFrame, text_col: str,
                       kind_col: str, order_col: str, label_col: str,
                       exact_kind: str = "exact", prefix_kind: str = "prefix") -> DataFrame:
    """Map each text to the label of the lowest-ordered rule it matches.

    A rule of kind ``exact_kind`` matches a text equal to its text; a rule of kind
    ``prefix_kind`` matches a text that starts with its text.  Case-sensitive.
    Returns ``(value_col, label_col)`` for texts with a match.
    """
    v = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    r = rules.select(F.col(text_col).alias("_key"), F.col(kind_col).alias("_kind"),
                     F.col(order_col).alias("_order"), F.col(label_col).alias("_label"))
    keyed = v.select(value_col, F.explode(_prefixes(F.col(value_col), _lengths(r))).alias("_key"))
    hits = keyed.join(r, "_key").where(
        ((F.col("_kind") == exact_kind) & (F.col("_key") == F.col(value_col)))
        | (F.col("_kind") == prefix_kind))
    return hits.groupBy(value_col).agg(F.min_by("_label", "_order").alias(label_col))


def _longest_literal(pattern: Column) -> Column:
    """Longest piece of a LIKE pattern between wildcards (``%`` and ``_``)."""
    pieces = F.split(pattern, "[%_]", -1)
    return F.aggregate(pieces, F.lit(""),
                       lambda acc, p: F.when(F.length(p) > F.length(acc), p).otherwise(acc))


def _substrings(text: Column, lengths: Column) -> Column:
    """Distinct substrings of ``text`` with one of the lengths."""
    return F.array_distinct(F.flatten(F.transform(
        F.filter(lengths, lambda n: n <= F.length(text)),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, n)))))


def match_like_rules(values: DataFrame, value_col: str, rules: DataFrame, pattern_col: str,
                     order_cols: list[str], label_col: str, group_cols: list[str] | None = None) -> DataFrame:
    """Map each text to the label of the first LIKE rule (by ``order_cols``) it matches.

    ``group_cols`` names rule columns that split the rules into independent sets
    (for example a rule kind); the result has one row per text and set with a match:
    ``(value_col, *group_cols, label_col)``.  Matching is case-sensitive SQL LIKE.
    """
    group_cols = group_cols or []
    v = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    r = rules.select(
        *group_cols, F.col(pattern_col).alias("_pattern"), F.col(label_col).alias("_label"),
        F.struct(*[F.col(c) for c in order_cols]).alias("_order"),
        _longest_literal(F.col(pattern_col)).alias("_key"))
    keyed = v.select(value_col, F.explode(_substrings(F.col(value_col), _lengths(r))).alias("_key"))
    hits = keyed.join(r, "_key").where(F.like(F.col(value_col), F.col("_pattern")))
    return hits.groupBy(value_col, *group_cols).agg(F.min_by("_label", "_order").alias(label_col))
