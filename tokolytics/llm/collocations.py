"""Phrases of two and three words that occur together more often than their parts suggest.

Every language has its own counts.  Tasks count phrases by 64-bit numbers that stand for a
word of a language, and send them in blocks of sorted numbers, each for one small part of
all phrases.  A frequent phrase only has frequent parts, so once the blocks of every part
are merged, small tables hold everything that scores need.  These tables are joined by
merging sorted streams: in prefix order for a phrase's beginnings and the phrases that go
on from it, in suffix order for its endings and the phrases that lead up to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokolytics.llm.words import hash_ranges, mix, slices
from tokolytics.session import materialize

# A phrase counts from this many occurrences on.
LEAST = 10
# A phrase is left out if a longer one around it has at least this share of its occurrences, in percent.
COVERED = 50
# Phrases returned for each language.
TOP = 2000
# Groups in which a language's phrases are ranked first.
GROUPS = 64
# The language of documents without one.
UNKNOWN = "und"
# Phrases are merged in parts that each stand for about this many bytes of text.
PART_BYTES = 4 << 20

# Kinds of bytes: part of a word, between words, between pieces of text that no phrase crosses.
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*range(10, 14), *b".,;:!?"]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of every different number, and how often it occurs."""
    order = np.argsort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(new)
    return order[first], np.diff(np.append(first, len(keys)))


def _language_seeds(langs: pa.Array) -> np.ndarray:
    """A number for every text's language, the same in every task."""
    names = langs.dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[names.indices.to_numpy()]


def _split(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, ...]:
    """All words of some texts: lower-cased bytes, where each word begins and ends, its text, piece and number.

    Neighbouring words with equal piece numbers may form a phrase.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)  # room to read eight bytes at the last word
    if size:
        data[:size] = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    offsets = offsets - offsets[0]
    kind = _KIND[data[:size]]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = kind == 0
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # A text's first and last byte are at the edge of a word wherever its neighbours end.
    edge = offsets[1:-1][offsets[1:-1] < size]
    starts[edge] = inside[1:-1][edge]
    edge = offsets[1:-1][offsets[1:-1] > 0] - 1
    ends[edge] = inside[1:-1][edge]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == 2)[starts] + text
    return data, starts, ends, text, piece, mix(hash_ranges(data, starts, ends) + _language_seeds(langs)[text])


def _count_words(texts: pa.Array, langs: pa.Array) -> Iterator[pa.RecordBatch]:
    """Different words, their languages and counts."""
    data, starts, ends, text, _, words = _split(texts, langs)
    at, n = _distinct(words)
    raw = data.tobytes()
    names = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())]
    yield pa.RecordBatch.from_arrays([pa.array(words[at].view(np.int64)), pa.array(names, pa.string()),
                                      langs.take(pa.array(text[at])), pa.array(n)], names=["a", "word", "lang", "n"])


def _key(beginning: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A number for the phrases made of a beginning (a word or a phrase) and a last word."""
    return mix(beginning * _STEP + last)


def _count_phrases(texts: pa.Array, langs: pa.Array, parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks of different phrases of a size and their counts, each in prefix order and for one of ``parts``."""
    *_, piece, words = _split(texts, langs)
    beginning = words
    for size in (2, 3):
        at = np.flatnonzero(piece[:1 - size] == piece[size - 1:])
        key = _key(beginning[:-1], words[size - 1:])
        found, n = _distinct(key[at])
        at = at[found]
        part = ((key[at] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((beginning[at], part))
        at, part = at[order], part[order]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        bounds = np.append(first, len(part))
        blocks = [pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((bounds * x.itemsize).astype(np.int32)), pa.py_buffer(x)])
                  for x in (beginning[at], words[at + size - 1], n[order].astype(np.uint32))]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(first), size)), pa.array(part[first]), *blocks],
                                         names=["size", "part", "beginning", "last", "n"])
        beginning = key


def _frequent(blocks: pa.Table, least: int) -> pa.Table:
    """Merge the blocks of one part and keep phrases that occur ``least`` times."""
    beginning, last, n = (np.frombuffer(b"".join(blocks[name].to_pylist()), kind)
                          for name, kind in (("beginning", "u8"), ("last", "u8"), ("n", "u4")))
    key = _key(beginning, last)
    order = np.argsort(key)
    first = np.flatnonzero(np.append(True, key[order[1:]] != key[order[:-1]]))
    total = np.add.reduceat(n[order].astype(np.int64), first)
    at, total = order[first[total >= least]], total[total >= least]
    return pa.table({"size": np.full(len(at), blocks["size"][0].as_py()), "key": key[at].view(np.int64),
                     "beginning": beginning[at].view(np.int64), "last": last[at].view(np.int64), "n": total})


def _merge(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two streams that are sorted by ``keys``, both read once side by side."""
    return left.hint("merge").join(right.hint("merge"), keys, how)


def _score(n: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * n * n / (left * right)) in exact whole numbers."""
    whole = lambda c: c.cast("decimal(15,0)")
    return F.call_function("div", (whole(n) * whole(n) * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"),
                           (whole(left) * whole(right)).cast("decimal(38,0)"))


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, top: int = TOP) -> DataFrame:
    """The ``top`` best phrases of every language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has text and lang; a NULL text is empty and a NULL lang counts as "und".
    Texts are lower-cased (A-Z) and taken apart at . , ; : ! ? and line breaks; phrases of
    two and three words lie within one such piece.  ``a`` is a phrase's number of
    occurrences, ``least`` or more; ``l`` and ``r`` are those of the two parts into which it
    falls most easily; ``n`` is the language's number of words.  The score is
    1000000 * a * a / (l * r), rounded down.  Phrases that mostly occur inside a longer one
    are left out.  Ties go to the phrase with more occurrences, then to the first by its
    bytes.  Repeated rows count again; an empty table gives an empty one.
    """

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES

    def in_slices(count: Callable[[pa.Array, pa.Array], Iterator[pa.RecordBatch]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, end in slices(batch.column("text")):
                    yield from count(batch.column("text")[begin:end], batch.column("lang")[begin:end])

        return run

    counted = texts.mapInArrow(in_slices(_count_words), "a long, word string, lang string, n long")
    every = materialize(counted.groupBy("a", "word", "lang").agg(F.sum("n").alias("n")), "words")
    sizes = every.groupBy("lang").agg(F.sum("n").alias("size"))
    words = every.where(F.col("n") >= least)

    blocks = texts.mapInArrow(in_slices(lambda text, lang: _count_phrases(text, lang, parts)),
                              "size long, part long, beginning binary, last binary, n binary")
    phrases = materialize(blocks.groupBy("size", "part").applyInArrow(
        lambda table: _frequent(table, least), "size long, key long, beginning long, last long, n long"), "phrases")
    pairs = phrases.where("size = 2").select("key", F.col("beginning").alias("a"), F.col("last").alias("b"), "n")
    triples = materialize(_merge(
        phrases.where("size = 3").select(F.col("beginning").alias("key"), F.col("last").alias("c"), "n"),
        pairs.withColumnRenamed("n", "n_ab"), ["key"]).drop("key"), "triples")
    pairs = pairs.drop("key")

    first = words.select("a", F.col("n").alias("n_a"), F.col("word").alias("word_a"), "lang")
    second = words.select(F.col("a").alias("b"), F.col("n").alias("n_b"), F.col("word").alias("word_b"))
    third = words.select(F.col("a").alias("c"), F.col("n").alias("n_c"), F.col("word").alias("word_c"))

    # How often the phrases occur that go on from a pair, and those that lead up to it.
    after = triples.groupBy("a", "b").agg(F.max("n").alias("after"))
    before = triples.groupBy(F.col("b").alias("a"), F.col("c").alias("b")).agg(F.max("n").alias("before"))
    longer = F.greatest(F.coalesce("after", F.lit(0)), F.coalesce("before", F.lit(0)))
    named = _merge(_merge(pairs, first, ["a"]), second, ["b"])
    free = _merge(_merge(named, after, ["a", "b"], "left"), before, ["a", "b"], "left").where(100 * longer < covered * F.col("n"))
    short = free.select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"),
                        F.col("n_a").alias("l"), F.col("n_b").alias("r"), _score(F.col("n"), F.col("n_a"), F.col("n_b")).alias("score"))

    ending = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc"))
    named = _merge(_merge(triples, first, ["a"]), ending, ["b", "c"])
    named = _merge(_merge(named, second.drop("n_b"), ["b"]), third, ["c"])
    cuts = [F.struct(_score(F.col("n"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, left, right in ((1, "n_a", "n_bc"), (2, "n_ab", "n_c"))]
    long = named.withColumn("cut", F.least(*cuts)).select(
        "lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")

    # The best of each language come from the best of its groups, so the last step sees few phrases of even the largest one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    phrases = short.union(long).withColumn("_group", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)))
    best = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_group").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("size").alias("n"), "score")
