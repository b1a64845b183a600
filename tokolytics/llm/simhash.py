"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within two bits of each other are found without comparing all pairs: of
two halves, one differs by at most one bit, so it is equal once the right bit is
masked.  Every fingerprint is indexed under its halves with each bit masked in turn;
equal keys give the candidates, and the whole fingerprints decide.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tokolytics.llm.components import components
from tokolytics.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
# Buckets of the index with more fingerprints than this are searched by single-bit changes.
LARGE_BUCKET = 64

_HASH_SEED = 42
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256
_BLOCK = 1 << 17


def _fingerprint(text: bytes | None, shingle: int) -> int:
    words = text.lower().split() if text else []  # of bytes: folds A-Z only, splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    pieces = map(joined.__getitem__, map(slice, starts, ends[size - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(_HASH_SEED)), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        places = hashes[at:at + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
        counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
        ones += (counts @ _BYTE_BITS).ravel()
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of the text's word shingles, as a signed long.

    Words are split at ASCII white space and A-Z is folded; repeated shingles count as
    often as they occur.  A text with fewer words than a shingle is one shingle; a text
    without words, or NULL, has the fingerprint 0.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _masked_halves(fingerprint: Column) -> Column:
    """64 keys: half, masked bit and the half's other bits, packed into a long."""

    def key(n: Column) -> Column:
        half, bit = F.shiftright(n, 5), n.bitwiseAND(F.lit(31))
        value = F.call_function("shiftrightunsigned", fingerprint, half * 32).bitwiseAND(F.lit(0xFFFFFFFF))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return value.bitwiseAND(F.bitwise_not(mask)) + n.cast("long") * F.lit(1 << 32)

    return F.transform(F.sequence(F.lit(0), F.lit(63)), key)


def _first_key(a: Column, b: Column) -> Column:
    """The number (half * 32 + bit) of the one key under which a pair is reported."""
    change = a.bitwiseXOR(b)
    low = change.bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.call_function("shiftrightunsigned", change, F.lit(32))
    place = lambda half: F.when(half == 0, 0).otherwise(F.bit_count(half - 1))  # of its only bit
    return F.when(F.bit_count(low) <= 1, place(low)).otherwise(place(high) + 32)


def _spread(fingerprints: DataFrame) -> DataFrame:
    """Deal out rows that are small now but become many each, so that all tasks share the work."""
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.repartition(tasks, "fingerprint")


def _shared_keys(fingerprints: DataFrame) -> DataFrame:
    """Index rows (key, fingerprint, size) of the keys that several fingerprints have.

    Spark takes exploded rows to be as few as those they come from; without the hint it
    would send the whole index through the driver.
    """
    index = _spread(fingerprints).select("fingerprint", F.explode(_masked_halves(F.col("fingerprint"))).alias("key"))
    shared = index.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return index.hint("merge").join(shared, "key")


def _stars(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) from the smallest of all fingerprints that meet in a value, changed in one bit at most, to the others."""
    changed = F.transform(
        F.sequence(F.lit(0), F.lit(64)),
        lambda n: F.when(n == 64, F.col("fingerprint")).otherwise(
            F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), n))))
    balls = _spread(fingerprints).select("fingerprint", F.explode(changed).alias("value"))
    nearest = balls.groupBy("value").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last"))
    # Exploded rows, as in the index.
    stars = balls.hint("merge").join(nearest.where("a < last"), "value").where(F.col("a") != F.col("fingerprint"))
    return stars.select("a", F.col("fingerprint").alias("b")).distinct()


def close_fingerprints(fingerprints: DataFrame, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in one or two bits.

    ``fingerprints`` has distinct longs in the column fingerprint.  Pairs are emitted
    once each, except among fingerprints that share a large bucket: there, each is
    changed in every single bit, fingerprints that meet in a changed value are within
    two bits of each other, and each is linked with the smallest of them.  At most 65
    meet in a value, so the work stays in proportion and no connection is lost.
    """
    members = materialize(_shared_keys(fingerprints), "fingerprint_index")
    few = members.where(F.col("size") <= large_bucket)
    left = few.select("key", F.col("fingerprint").alias("a")).hint("merge")
    right = few.select(F.col("key").alias("other_key"), F.col("fingerprint").alias("b"))
    a, b = F.col("a"), F.col("b")
    pairs = left.join(right, (F.col("key") == F.col("other_key")) & (a < b)
                      & (F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS)
                      & (F.shiftright("key", 32) == _first_key(a, b))).select("a", "b")
    return pairs.union(_stars(members.where(F.col("size") > large_bucket).select("fingerprint").distinct()))


def _grouped(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, fingerprint, component (its smallest fingerprint) and component_id.

    Fingerprints and groups are as many as the documents and small on disk only, so all
    joins shuffle them; Spark would send them through the driver.
    """
    prints = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                     simhash(F.col("text"), shingle).alias("fingerprint")), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = components(close_fingerprints(first.select("fingerprint")))
    grouped = materialize(
        first.hint("merge").join(found, first["fingerprint"] == found["node"], "left")
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")), "groups")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.hint("merge").join(smallest, "component").select("fingerprint", "component", "component_id")
    return prints.hint("merge").join(named, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Returns doc_id, fingerprint (long) and component_id, the smallest doc_id that can be
    reached.  Equal fingerprints are one node of the graph, however many documents
    share them.  Repeated rows are returned as often as they occur; rows with a NULL
    doc_id join their group but never name it.  Documents without words share the
    fingerprint 0 and link like any others.
    """
    return _grouped(docs, shingle).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id, NULL last.

    Different texts under one doc_id are told apart, so none is lost with another's
    group.  Of rows equal in doc_id and text, one is kept; all columns are returned.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("_kept_id"), F.col("text_hash").alias("_kept_text"))
    keep = _grouped(docs, shingle).groupBy("component").agg(F.min(row).alias("row")).select("row._kept_id", "row._kept_text")
    kept = docs.hint("merge").join(keep, docs["doc_id"].eqNullSafe(keep["_kept_id"]) & (F.xxhash64(docs["text"]) == keep["_kept_text"]),
                     "left_semi")
    return kept.withColumn("_kept_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_kept_text"]).drop("_kept_text")
