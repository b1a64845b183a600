"""Allow and block rules on web addresses, found by hashed host and path expressions.

Every address is expanded into its host suffixes combined with its path prefixes.  An
expression's digest is joined with the rules' on a short prefix, which keeps the join
key small; whole digests then confirm each hit, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of the hexadecimal digest that the join compares.
PREFIX_LENGTH = 8


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the host's end up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and every subdomain
    when the address's path starts with the rule's path.  Of several that fit, the
    longest host and path together wins, then the later in code-point order, then
    ``block``.  Without a rule the verdict is ``default`` and rule is NULL.  An
    address that is NULL or has no ``://`` has an empty host and path, which only a
    rule with an empty host could fit.  Rules with a NULL host or path fit nothing;
    a column of ``pages`` with the name of a new one is replaced.
    """
    expression = F.concat("_rule_host", F.lit("\n"), _folder(F.col("_rule_path")))
    known = (
        rules.select(F.lower("host").alias("_rule_host"), F.col("path").alias("_rule_path"),
                     F.col("verdict").alias("_rule_verdict"))
        .where(F.col("_rule_host").isNotNull() & F.col("_rule_path").isNotNull())
        .withColumn("_digest", F.sha2(F.concat("_rule_host", F.lit("\n"), "_rule_path"), 256))
        .withColumn("_prefix", F.substring(F.sha2(expression, 256), 1, PREFIX_LENGTH))
    )
    deepest = known.agg(
        F.max(F.size(F.split("_rule_host", r"\."))).alias("labels"),
        F.max(F.regexp_count("_rule_path", F.lit("/"))).alias("slashes"),
    ).first()
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    addresses = judged.select("host", "path").distinct()
    # No rule has more labels or slashes than the deepest, so longer expressions fit none.
    labels, slashes = deepest["labels"] or 0, deepest["slashes"] or 0
    parts = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."))
    steps = F.split("path", "/")
    folders = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(slashes))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))
    expanded = (
        addresses.withColumn("_suffix", F.explode(hosts)).withColumn("_folder", F.explode(folders))
        .withColumn("_prefix", F.substring(F.sha2(F.concat("_suffix", F.lit("\n"), "_folder"), 256), 1, PREFIX_LENGTH))
    )
    own = F.concat("_suffix", F.lit("\n"), F.expr("substring(path, 1, length(_rule_path))"))
    best = (
        expanded.join(known, "_prefix").where(F.sha2(own, 256) == F.col("_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(F.concat("_rule_host", "_rule_path")).alias("length"),
                            F.concat("_rule_host", "_rule_path").alias("rule"),
                            F.col("_rule_verdict").alias("verdict"))).alias("_best"))
    )
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.join(best, ["host", "path"], "left").select(
        *rest, "host", "path", F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
