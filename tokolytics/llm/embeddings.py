"""Near-duplicate embeddings by randomly rotated binary codes.

A vector is rotated at random and only the signs are kept, with one correction factor:
how well the signs stand for the vector.  Signs and factor give an unbiased estimate of
the inner product with any other vector, and a bound on its error.  Pairs whose estimate
lies clearly below the threshold are passed over; the others are computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.llm.components import components
from tokolytics.session import materialize

THRESHOLD = 0.93
# The estimate's error bound in standard deviations; a pair is missed once in some 10^6.
DEVIATIONS = 5.0
# Different vectors of a label that are compared in one task, with each other or with as many others, about.
BLOCK_ROWS = 4096
_SEED = 20


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([_SEED, size]).standard_normal((size, size)))[0]


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the unit vectors in ``a`` and ``b`` whose cosine reaches the threshold."""
    size = a.shape[1]
    turn = _rotation(size)
    rotated, other = a @ turn, (b @ turn).astype(np.float32)
    codes = np.where(rotated > 0, 1, -1) / math.sqrt(size)
    factor = (codes * rotated).sum(axis=1)
    spread = DEVIATIONS * np.sqrt(np.maximum(1 - factor ** 2, 0) / max(size - 1, 1)) / factor
    estimate = (codes.astype(np.float32) @ other.T) / factor[:, None].astype(np.float32)
    i, j = np.nonzero(estimate >= (threshold - spread - 1e-5)[:, None].astype(np.float32))
    exact = np.concatenate([np.einsum("ij,ij->i", a[i[k:k + 65536]], b[j[k:k + 65536]])
                            for k in range(0, len(i), 65536)] or [np.zeros(0)])
    return i[exact >= threshold], j[exact >= threshold]


def _roots(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest row number reachable from each row over the links (i, j)."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD,
                           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links between vectors of equal label whose cosine reaches ``threshold``.

    ``vectors`` has vec_id, embedding and label.  Returns for every row vec_id, n_links
    (other rows linked directly) and component_id (the smallest vec_id that links lead
    to, itself included).  A NULL label, a vector that is NULL or all zero, or one with
    a NULL or non-finite component links with nothing; neither do vectors of different
    lengths.  Equal vectors are compared once and counted as often as they occur.
    Every two different vectors of a label are compared, in blocks of about ``block_rows``.
    """
    sound = (F.col("label").isNotNull()
             & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    # Hashes tell equal vectors; -0.0 and 0.0 are equal.
    key = F.xxhash64(F.transform("embedding", lambda x: x + F.lit(0.0).cast("float")), F.col("label"))
    rows = materialize(vectors.select(
        "vec_id", "label", F.when(F.coalesce(sound, F.lit(False)), key).alias("key"), "embedding"), "vectors")
    classes = materialize(
        rows.where(F.col("key").isNotNull()).groupBy("key", "label", F.size("embedding").alias("length")).agg(
            F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
        "vector_classes")
    # A label with many vectors is cut into blocks, and every two blocks meet in a task of their own.
    sizes = classes.groupBy("label", "length").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    block = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks"))
    met = classes.join(sizes, ["label", "length"]).withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    met = met.select("node", "copies", "embedding", "label", "length", "block",
                     F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", kind="stable")
        unit = np.stack(group["embedding"]).astype(np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        p, q = int(group["p"].iloc[0]), int(group["q"].iloc[0])
        left = np.flatnonzero(group["block"].to_numpy() == p)
        right = np.flatnonzero(group["block"].to_numpy() == q)
        i, j = close_pairs(unit[left], unit[right], threshold) if len(left) and len(right) else (left[:0], left[:0])
        i, j = left[i], right[j]
        once = i < j if p == q else np.ones(len(i), bool)
        i, j = i[once], j[once]
        links, copies = np.zeros(len(group), np.int64), group["copies"].to_numpy()
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        nodes = group["node"].to_numpy()
        found = pd.DataFrame({"node": nodes, "links": links, "root": nodes[_roots(len(group), i, j)]})
        return found[links > 0]

    found = materialize(met.groupBy("label", "length", "p", "q").applyInPandas(
        compare, "node long, links long, root long"), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (classes.select("key", "node", "copies").join(links, "node", "left").join(joined, "node", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return rows.join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
