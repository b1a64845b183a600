"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words.  Of all ways to repeat or leave out its
documents that meet the target, the balanced one stays closest to taking every document
once, measured by relative entropy with at most ``MAX_COPIES`` copies.  Its rates are
exponential in a document's size, with one multiplier per source; Newton steps on the
convex dual find the multipliers.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokolytics.llm.words import word_count
from tokolytics.operators.keys import with_surrogate_key
from tokolytics.operators.lookup import join_null_safe
from tokolytics.session import materialize

MAX_COPIES = 2
# Documents whose rates are rounded together.
ROUNDED_TOGETHER = 4000
# Largest relative distance from a target at which Newton's steps end, and their number at most.
TOLERANCE, MAX_STEPS = 1e-6, 40


def _exact_sum(value: Column) -> Column:
    """A sum that does not depend on the order of the rows, so that reruns agree."""
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Target words per source, as (source, source_size, docs, target).

    Sources take ``weights`` in turn, in code-point order with NULL last, and share
    ``share`` times all words.  A target stops at ``MAX_COPIES`` times its source's
    words; what is cut off goes to the others by weight until none is above.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    numbered = with_surrogate_key(sources, "_place", ["source"], distributed=True)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    weighted = materialize(numbered.withColumn(
        "_weight", F.element_at(turns, (F.pmod(F.col("_place") - 1, F.lit(len(weights))) + 1).cast("int"))), "sources")
    most = F.lit(float(MAX_COPIES)) * F.col("source_size")
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    # Words per unit of weight; it only rises, and at most once for each source.
    level = None
    while True:
        full = F.lit(False) if level is None else most <= F.lit(level) * F.col("_weight")
        taken, open_weight = weighted.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("_weight")))).first()
        if not open_weight:
            break
        higher = (total - (taken or 0.0)) / open_weight
        if level is not None and higher <= level * (1 + 1e-12):
            break
        level = higher
    return weighted.select("source", "source_size", "docs",
                           F.least(most, F.lit(level or 0.0) * F.col("_weight")).alias("target"))


def _rate(multiplier: Column, relative_size: Column) -> Column:
    """Copies per document: MAX_COPIES shared in proportion to exp(multiplier * size) and 1."""
    return F.lit(float(MAX_COPIES)) / (1 + F.exp(-multiplier * relative_size))


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The multiplier of each source, as (source, mean, multiplier, filled).

    Works on the number of documents per source and size, which says all that the dual
    needs.  ``filled`` marks sources whose target takes every document MAX_COPIES times.
    """
    counts = materialize(sizes.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "sizes")
    part = F.col("target") / (F.lit(float(MAX_COPIES)) * F.col("source_size"))
    # If all documents had the mean size, this first multiplier would be exact.
    state = materialize(targets.where("source_size > 0").select(
        "source", "target", (F.col("source_size") / F.col("docs")).alias("mean"), (part > 1 - 1e-9).alias("filled"),
        F.when(part > 1 - 1e-9, 0.0).otherwise(F.log(part / (1 - part))).alias("multiplier"),
        F.lit(-1e9).alias("low"), F.lit(1e9).alias("high")), "multipliers")
    x = F.col("size") / F.col("mean")
    rate = _rate(F.col("multiplier"), x)
    for _ in range(MAX_STEPS):
        words = F.col("n") * F.col("size") * rate
        slope = words * x * (1 - rate / MAX_COPIES)
        sums = join_null_safe(counts, state, ["source"]).groupBy("source").agg(
            _exact_sum(words).alias("words"), _exact_sum(slope).alias("slope"))
        gap = F.col("target") - F.col("words")
        low = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("high")).otherwise(F.col("multiplier"))
        step = F.col("multiplier") + gap / F.greatest("slope", F.lit(1e-9))
        # A step beyond what is known of the root is replaced by halving or doubling.
        middle = F.when((low > -1e9) & (high < 1e9), (low + high) / 2).otherwise(
            F.col("multiplier") + F.signum(gap) * (F.abs("multiplier") + 1))
        stepped = F.when(step.between(low, high) & (F.abs(step) <= 2 * F.abs("multiplier") + 2), step).otherwise(middle)
        done = (F.abs(gap) <= TOLERANCE * F.col("target")) | F.col("filled")
        state = materialize(join_null_safe(state, sums, ["source"]).select(
            "source", "target", "mean", "filled", F.when(done, F.col("multiplier")).otherwise(stepped).alias("multiplier"),
            low.alias("low"), high.alias("high"), done.alias("done")), "multipliers")
        if state.where("not done").isEmpty():
            break
        state = state.drop("done")
    return state.select("source", "mean", "multiplier", "filled")


def _round_group(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies whose words follow the rates: what one document misses, the next makes up for."""
    group = group.sort_values(["words", "doc_id"], ascending=[False, True], kind="stable")
    missing, copies = 0.0, []
    for words, rate in zip(group["words"].tolist(), group["rate"].tolist()):
        n = min(max(round(rate + missing / words), 0), MAX_COPIES)
        missing += (rate - n) * words
        copies.append(n)
    return group[["doc_id", "source", "size"]].assign(copies=copies)


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Copies of each document that mix the sources to their weights.

    Returns doc_id, source, size (words), source_size, target (words of the source) and
    copies (0 to MAX_COPIES), one row per row of ``docs``.  Documents without words, or
    with a NULL text, are left out (0 copies).  NULL is a source of its own.  Rows equal
    in doc_id, source and size get the same number of copies.  Reruns give the same
    result.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    targets = materialize(source_targets(sizes, weights, share), "targets")
    multipliers = balance(sizes, targets)
    distinct = sizes.where("size > 0").groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("_rows"))
    parts = targets.select("source", F.ceil(F.col("docs") / ROUNDED_TOGETHER).alias("_parts"))
    rated = join_null_safe(join_null_safe(distinct, multipliers, ["source"]), parts, ["source"]).select(
        "doc_id", "source", "size", (F.col("size") * F.col("_rows")).alias("words"),
        F.when(F.col("filled"), float(MAX_COPIES)).otherwise(
            _rate(F.col("multiplier"), F.col("size") / F.col("mean"))).alias("rate"),
        F.pmod(F.xxhash64("doc_id"), F.col("_parts")).alias("_part"))
    schema = T.StructType([*distinct.select("doc_id", "source", "size").schema.fields,
                           T.StructField("copies", T.IntegerType())])
    copies = rated.groupBy("source", "_part").applyInPandas(lambda group: _round_group(group), schema)
    found = join_null_safe(sizes, copies, ["doc_id", "source", "size"], "left")
    return join_null_safe(found, targets.drop("docs"), ["source"]).select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"))


def repeat_documents(docs: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """``docs`` with every document as often as the mix takes it."""
    mixed = mix_sources(docs, weights, share).where("copies > 0").select(
        F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.sequence(F.lit(1), "copies").alias("_copies")).distinct()
    rows = docs.join(mixed, docs["doc_id"].eqNullSafe(mixed["_doc_id"]) & docs["source"].eqNullSafe(mixed["_source"])
                     & (word_count(docs["text"]) == mixed["_size"]))
    return rows.withColumn("_copy", F.explode("_copies")).select(*docs.columns)
