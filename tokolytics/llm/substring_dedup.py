"""Removing long passages that occur more than once in the corpus.

Passages that agree in ``window`` words also agree in the smallest hash among the
shorter word groups inside them.  Stretches of text go to a shard by that hash, which
brings equal passages together and leaves out text whose groups occur once.  Each shard
builds an FM-index of its stretches and matches them against it.  A group that stands in
very many surroundings would fill a shard alone, so the windows around it are dealt out
singly and counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokolytics.llm.fm_index import FMIndex
from tokolytics.llm.words import mix, sequence_hashes, slices, word_table
from tokolytics.session import materialize

WINDOW = 35
# Words of the groups whose hashes choose the shard.
GROUP = 15
# Different stretches that one shard indexes, about.
SHARD_STRETCHES = 40_000
# A word group with more different stretches than this is not left to one shard.
GROUP_STRETCHES = 2_000

_SPACES = re.compile(r"[\x20\x09-\x0D]+")
_FIELDS = ["group", "stretch", "doc", "begin", "windows"]


def _smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """Place of the first smallest of every ``reach`` neighbouring values."""
    place, size = np.arange(len(values)), 1
    while size < reach:
        step = min(size, reach - size)
        a, b = place[:-step], place[step:]
        place = np.where(values[a] <= values[b], a, b)
        size += step
    return place


def _stretches(texts: pa.Array, window: int, group: int) -> list[np.ndarray]:
    """Runs of windows that share their smallest group: text row, group and stretch hash, begin, windows."""
    table = word_table(texts)
    if len(table.hashes) < window:
        return [np.zeros(0, np.int64)] * 5
    groups = sequence_hashes(table.hashes, group)
    place = _smallest(groups, window - group + 1)
    whole = sequence_hashes(table.hashes, window)
    rows = table.rows()
    count = len(whole)
    inside = rows[:count] == rows[window - 1:]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (place[1:count] != place[:count - 1]) | (rows[1:count] != rows[:count - 1])
    begin = np.flatnonzero(new)
    # A stretch ends before the next one or where its text has no further window.
    ends = np.minimum(np.append(begin[1:], count), table.first[rows[begin] + 1] - window + 1)
    # Its first and last window cover it.
    stretch = mix(whole[begin] + mix(whole[ends - 1] + (ends - begin).astype(np.uint64)))
    return [rows[begin], groups[place[begin]].view(np.int64), stretch.view(np.int64),
            begin - table.first[rows[begin]], ends - begin]


def _candidates(texts: DataFrame, window: int, group: int) -> DataFrame:
    """Stretches whose smallest word group occurs more than once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                row, groups, stretch, first, windows = _stretches(batch.column("text")[begin:end], window, group)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(groups), pa.array(stretch), batch.column("doc")[begin:end].take(pa.array(row)),
                     pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))], names=_FIELDS)

    found = texts.select("doc", F.col("text").cast("binary").alias("text")).mapInArrow(
        cut, "group long, stretch long, doc long, begin int, windows int")
    return materialize(found, "stretches")


def _count_windows(stretches: DataFrame, window: int) -> DataFrame:
    """Masks of the windows that occur more than once among ``stretches``, counted by their hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("words").to_pylist()
            lengths = np.array([len(w) // 4 for w in words], np.int64)
            row = np.repeat(np.arange(len(words)), lengths)
            hashes = sequence_hashes(np.frombuffer(b"".join(words), "<u4").astype(np.uint64), window)
            inside = np.flatnonzero(row[:len(hashes)] == row[window - 1:]) if len(hashes) else np.zeros(0, np.int64)
            owner = pa.array(row[inside])
            place = inside - (np.cumsum(lengths) - lengths)[row[inside]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[inside].view(np.int64)), batch.column("stretch").take(owner), batch.column("copies").take(owner),
                 pa.array(place.astype(np.int32))], names=["window", "stretch", "copies", "place"])

    windows = stretches.select("stretch", "copies", "words").mapInArrow(cut, "window long, stretch long, copies long, place int")
    repeated = windows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1")
    return windows.join(repeated, "window", "left_semi").groupBy("stretch").agg(F.expr("bit_or(shiftleft(1L, place))").alias("mask"))


def repeated_windows(docs: DataFrame, window: int = WINDOW, group: int = GROUP, shard_stretches: int = SHARD_STRETCHES,
                     group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """Where windows of ``window`` words occur more than once: doc, begin and a bit mask of window starts.

    ``docs`` has doc (a long that only equal texts may share) and text.
    """
    every = _candidates(docs, window, group)
    # Equal stretches fold before the shuffle, however often a passage occurs.
    kinds = every.groupBy("group", "stretch").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "begin", "windows")).alias("at"))
    kinds = materialize(kinds, "stretch_kinds")
    common = kinds.groupBy("group").agg(F.sum("copies").alias("n"), (F.count("stretch") > group_stretches).alias("large")).where("n > 1")
    kinds = materialize(kinds.join(common.drop("n"), "group"), "stretch_kinds")

    wanted = kinds.groupBy("at.doc").agg(F.collect_list(
        F.struct("group", "large", "stretch", "copies", "at.begin", "at.windows")).alias("wanted"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                part = batch.slice(begin, end - begin)
                table, lists = word_table(part.column("text")), part.column("wanted")
                rows = lists.flatten()
                first = table.first[:-1].repeat(np.diff(lists.offsets.to_numpy())) + rows.field("begin").to_numpy()
                short = table.hashes.astype("<u4")
                words = [short[a:a + n + window - 1].tobytes() for a, n in zip(first, rows.field("windows").to_numpy())]
                yield pa.RecordBatch.from_arrays(
                    [*map(rows.field, ["group", "large", "stretch", "copies"]), pa.array(words, pa.binary())],
                    names=["group", "large", "stretch", "copies", "words"])

    texts = docs.join(wanted, "doc").select(F.col("text").cast("binary").alias("text"), "wanted")
    filled = materialize(texts.mapInArrow(read, "group long, large boolean, stretch long, copies long, words binary"), "stretch_words")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        shard = pa.Table.from_batches(batches).combine_chunks()
        words = shard.column("words").to_pylist()
        lengths = np.array([len(w) // 4 for w in words])
        copies = shard.column("copies").to_numpy()
        index = FMIndex(np.frombuffer(b"".join(words), "<u4"), lengths, copies, int(lengths.max()))
        # A stretch that occurs twice repeats as a whole; only the others need matching.
        masks = (1 << (lengths - window + 1)) - 1
        once = np.flatnonzero(copies == 1)
        masks[once] = index.repeats(once, lengths[once], window)
        yield pa.RecordBatch.from_arrays([pa.array(shard.column("stretch").to_numpy()), pa.array(masks)],
                                         names=["stretch", "mask"])

    dealt, spread = (filled.where(part).dropDuplicates(["group", "stretch"]) for part in ("not large", "large"))
    shards = max(1, math.ceil(filled.where("not large").count() / shard_stretches))
    masks = dealt.repartition(shards, "group").mapInArrow(search, "stretch long, mask long").where("mask != 0")
    masks = masks.unionByName(_count_windows(spread, window))
    return every.join(materialize(masks, "stretch_masks"), "stretch").select("doc", "begin", "mask")


def _cut(text: str, found: list[tuple[int, int]], window: int) -> str:
    """The text without the words that the windows cover; kept words keep the space after them."""
    spaces = _SPACES.findall(text)
    words = _SPACES.split(text)
    lead = ""
    if words and not words[0]:
        lead, words, spaces = spaces[0], words[1:], spaces[1:]
    change = np.zeros(len(words) + 1, np.int64)
    for begin, mask in found:
        while mask:
            first = (mask & -mask).bit_length() - 1
            run = (~(mask >> first) & ((mask >> first) + 1)).bit_length() - 1
            change[begin + first] += 1
            change[begin + first + run - 1 + window] -= 1
            mask &= ~(((1 << run) - 1) << first)
    keep = (np.cumsum(change)[:-1] == 0).tolist()
    spaces += [""] * (len(words) - len(spaces))
    return lead + "".join(w + s for w, s, k in zip(words, spaces, keep) if k)


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every passage of ``window`` or more words that occurs again cut from text.

    All occurrences go, within one document or across several, and windows are judged
    on the texts as given.  Texts without a repeat, NULL and empty ones stay as they
    are; repeated rows count as several documents.
    """
    # Rows with equal hashes of doc_id and text are copies and have the same repeats.
    keyed = docs.withColumn("_doc", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_doc").alias("doc"), "text")
    found = repeated_windows(texts, window).distinct().groupBy("doc").agg(
        F.collect_list(F.struct("begin", "mask")).alias("_found"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([t if f is None or t is None else _cut(t, [(x["begin"], x["mask"]) for x in f], window)
                          for t, f in zip(texts, found)], dtype=object)

    joined = keyed.join(found, keyed["_doc"] == found["doc"], "left")
    return joined.withColumn("text", cut("text", "_found")).select(*docs.columns)
