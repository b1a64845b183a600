"""Rejecting documents that a language model of trusted text finds surprising.

The model is an interpolated Kneser-Ney model with three discounts over the characters
of whole texts, so it also knows how words follow each other.  Counting, discounts and
the interpolation of each order with the one below are joins and aggregations of n-gram
tables; documents are scored with the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolytics.llm.words import mix
from tokolytics.operators.lookup import join_null_safe
from tokolytics.session import materialize

ORDER = 5
# One in so many trusted documents is not learnt from: thresholds need text new to the model.
UNSEEN = 2
# Characters of typical text that every document is credited with, so that a few odd
# words do not condemn a short one.
CREDIT = 60
# A language's threshold is this quantile of its trusted documents.
QUANTILE = 0.99
# Texts are scored in stretches of about this many characters, which bounds a step's memory.
STRETCH = 1 << 19

# Stands before every text.  A text ends like any word, as it may be cut off anywhere.
EDGE = "\n"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _stretches(texts: list[str | None], order: int) -> Iterator[tuple[np.ndarray, str, np.ndarray]]:
    """Parts of texts with one space after each word: the text each comes from, all characters, where each part begins.

    Every part has ``order`` - 1 characters before it that are only context.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        words = " ".join(text.split()) if text else ""
        whole = EDGE * (order - 1) + words + " " if words else ""
        for begin in range(0, len(whole) - order + 1, STRETCH):
            part = whole[begin:begin + STRETCH + order - 1]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= STRETCH:
                yield np.array(rows), "".join(parts), np.cumsum([0, *map(len, parts)])
                rows, parts, size = [], [], 0
    if parts:
        yield np.array(rows), "".join(parts), np.cumsum([0, *map(len, parts)])


def _keys(characters: str, order: int) -> list[np.ndarray]:
    """For each length up to ``order``, a hash of the n-gram that ends at each character."""
    single = mix(np.frombuffer(characters.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1))
    keys = [np.zeros_like(single), single]
    for _ in range(order - 1):
        longer = single.copy()
        longer[1:] += keys[-1][:-1] * _STEP
        keys.append(longer)
    return keys


def _scored(begin: np.ndarray, order: int) -> np.ndarray:
    """Places of the characters that are not only context."""
    inside = np.ones(begin[-1], bool)
    inside[(begin[:-1, None] + np.arange(order - 1)).ravel()] = False
    return np.flatnonzero(inside)


def _counted_grams(sample: DataFrame, order: int) -> DataFrame:
    """N-grams of the highest order and how often each occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, characters, begin in _stretches(batch.column("text").to_pylist(), order):
                at = _scored(begin, order)
                _, first, n = np.unique(_keys(characters, order)[order][at], return_index=True, return_counts=True)
                grams = [characters[i - order + 1:i + 1] for i in at[first].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), pa.array(n)], names=["gram", "n"])

    return sample.select("text").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(seen: list[int]) -> list[float]:
    """Discounts of n-grams counted once, twice and more often, from how many have each of the counts 1 to 4."""
    y = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] else 0.5
    return [min(max(k - (k + 1) * y * seen[k] / seen[k - 1], 0.05), k - 0.05) if seen[k - 1] else 0.5 * k
            for k in (1, 2, 3)]


def train(sample: DataFrame, order: int = ORDER) -> tuple[pa.Table, float]:
    """Learn n-grams: the log-probability of their last character (p) and their log weight as a context (back).

    Also returns the log-probability of an unknown character without context.
    ``sample`` has the column text.  N-grams of the highest order are counted as they
    occur, shorter ones by the number of different characters before them.
    """
    counts = {order: materialize(_counted_grams(sample, order), "grams")}
    for n in range(order - 1, 0, -1):
        counts[n] = materialize(counts[n + 1].groupBy(F.substring("gram", 2, n).alias("gram")).agg(
            F.count(F.lit(1)).alias("n")), "grams")
    contexts: list[DataFrame] = []
    levels: list[DataFrame] = []
    for n in range(1, order + 1):
        seen = counts[n].agg(*[F.coalesce(F.sum((F.col("n") == k).cast("long")), F.lit(0)) for k in (1, 2, 3, 4)]).first()
        cut = _discounts(list(seen))
        discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        shares = counts[n].withColumns({"context": F.substring("gram", 1, F.lit(n - 1)), "cut": discount})
        totals = shares.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("spread"))
        own = shares.join(totals, "context").select(
            "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("own"),
            (F.col("spread") / F.col("total")).alias("weight"))
        contexts.append(totals.select(F.col("context").alias("gram"), F.log(F.col("spread") / F.col("total")).alias("back")))
        if n == 1:
            # Below single characters lies an even chance for each of them and for an unknown one.
            even = 1.0 / (counts[1].count() + 1)
            mixed = own.withColumn("lower", F.lit(even))
        else:
            below = levels[-1].select(F.col("gram").alias("shorter"), F.col("p").alias("lower"))
            mixed = own.join(below, F.substring("gram", 2, n - 1) == F.col("shorter"))
        levels.append(materialize(mixed.select("gram", (F.col("own") + F.col("weight") * F.col("lower")).alias("p")), "level"))
    whole = levels[0]
    for more in levels[1:]:
        whole = whole.union(more)
    back = contexts[0]
    for more in contexts[1:]:
        back = back.union(more)
    table = whole.select("gram", F.log("p").alias("p")).join(back, "gram", "full").toArrow()
    free = table.filter(pc.equal(table["gram"], ""))["back"].to_pylist()
    return table, (free[0] if free else 0.0) + math.log(even)


class _Grams:
    """N-grams of one length, found by their hashes."""

    def __init__(self, keys: np.ndarray, p: np.ndarray, back: np.ndarray):
        order = np.argsort(keys)
        # Hashes without a match may end up behind the last one.
        self.keys = np.append(keys[order], np.uint64(2 ** 64 - 1))
        self.p, self.back = np.append(p[order], -np.inf), np.append(back[order], 0.0)
        bits = max(1, len(keys).bit_length())
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift)

    def find(self, asked: np.ndarray) -> np.ndarray:
        """Place of each hash, or of the end."""
        at = self.first[asked >> self.shift]
        todo = np.flatnonzero(self.keys[at] < asked)
        while len(todo):
            at[todo] += 1
            todo = todo[self.keys[at[todo]] < asked[todo]]
        return np.where(self.keys[at] == asked, at, len(self.keys) - 1)


class Surprise:
    """Surprise (negative log-probability) of texts under the n-grams that ``train`` returns."""

    def __init__(self, table: pa.Table, unknown: float, order: int = ORDER):
        self.order, self.unknown, self.levels = order, unknown, [None]
        lengths = pc.utf8_length(table["gram"])
        for n in range(1, order + 1):
            rows = table.filter(pc.equal(lengths, n))
            keys = _keys("".join(rows["gram"].to_pylist()), n)[n][n - 1::n]
            self.levels.append(_Grams(keys, pc.fill_null(rows["p"], -math.inf).to_numpy(), pc.fill_null(rows["back"], 0.0).to_numpy()))

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats of each text, and its characters with one space after each word."""
        nats, characters = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for rows, text, begin in _stretches(texts, self.order):
            keys, todo = _keys(text, self.order), _scored(begin, self.order)
            total = np.zeros(begin[-1])
            for n in range(self.order, 0, -1):
                p = self.levels[n].p[self.levels[n].find(keys[n][todo])]
                known = p > -np.inf
                total[todo[known]] -= p[known]
                todo = todo[~known]
                total[todo] -= self.levels[n - 1].back[self.levels[n - 1].find(keys[n - 1][todo - 1])] if n > 1 else self.unknown
            np.add.at(nats, rows, np.add.reduceat(total, begin[:-1]))
            np.add.at(characters, rows, np.diff(begin) - self.order + 1)
        return nats, characters


def surprise(docs: DataFrame, model: Surprise) -> Column:
    """Column (nats, characters): surprise of the whole text and the characters it is spread over.

    Every word counts one character more, for its end.  Texts without words give 0, 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("nats double, characters long")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("nats", "characters"), shared.value.of(texts.tolist()))))

    return score("text")


def is_unseen(doc_id: Column) -> Column:
    """Whether a trusted document sets thresholds instead of being learnt from; told by a hash of its doc_id."""
    return F.xxhash64(doc_id) % UNSEEN == 0


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Per document: doc_id, lang, text_hash (XXH64 of the text), perplexity, threshold and kept.

    Trusted are the documents that ``labels`` gives quality 1.  The model learns from all of
    them but one in UNSEEN, from equal texts of one doc_id once.  Perplexity is per character.
    Each language's threshold comes from all trusted documents that the model has not learnt
    from; a language without any, NULL included, uses that of all languages together.  A
    document whose perplexity does not exceed the threshold is kept, so texts without words
    are kept, and so is everything if no trusted document is left for thresholds.  Repeated
    rows stay.
    """
    trusted = materialize(labels.where("quality = 1").select("doc_id").distinct(), "trusted")
    # Documents that cannot be learnt from are left out first, so that a join does not move their texts.
    learnt = docs.where(~is_unseen(F.col("doc_id"))).select("doc_id", "text").join(trusted, "doc_id", "left_semi")
    model = Surprise(*train(learnt.distinct()))
    scored = materialize(docs.select("doc_id", "lang", F.xxhash64("text").alias("text_hash"), surprise(docs, model).alias("s")).select(
        "doc_id", "lang", "text_hash", "s.nats", "s.characters"), "surprise")
    known = scored.where(is_unseen(F.col("doc_id"))).join(trusted, "doc_id", "left_semi")
    typical = known.agg(F.sum("nats") / F.sum("characters")).first()[0] or 0.0
    mean = (F.col("nats") + CREDIT * typical) / (F.col("characters") + CREDIT)
    # Too few documents do not reach up to the quantile; it is then read off an exponential tail.
    middle, high = (F.percentile_approx(mean, F.lit(q), F.lit(10_000)) for q in (0.5, quantile))
    tail = F.greatest(F.lit(1.0), math.log(0.5 / (1 - quantile)) / F.log((F.count(mean) + 2) / 2))
    limit = middle + (high - middle) * tail
    overall = known.agg(limit).first()[0]
    limits = known.groupBy("lang").agg(limit.alias("limit"))
    top = F.coalesce("limit", F.lit(overall if overall is not None else math.inf))
    return join_null_safe(scored, limits, ["lang"], "left").select(
        "doc_id", "lang", "text_hash", F.exp(mean).alias("perplexity"), F.exp(top).alias("threshold"), (mean <= top).alias("kept"))


def keep_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality model rejects.

    Different texts under one doc_id are judged and kept each on its own.
    """
    keys = {"doc_id": docs["doc_id"], "lang": docs["lang"], "text_hash": F.xxhash64(docs["text"])}
    rejected = judge_quality(docs, labels).where("not kept").select(*[F.col(k).alias(f"_rejected_{k}") for k in keys]).distinct()
    return docs.join(rejected, [value.eqNullSafe(rejected[f"_rejected_{k}"]) for k, value in keys.items()], "left_anti")
