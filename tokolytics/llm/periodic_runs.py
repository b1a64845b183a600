"""Runs: stretches of text in which the same few words repeat over and over.

Short periods are found by comparing every word with the one a few places on.  Longer
ones are found scale by scale: where text repeats with period q, word groups of q or more
words recur exactly q places on.  Only the groups with the smallest hash among their
neighbours are looked at; inside a run they recur at the same distance.  Each such pair
of equal groups is a seed that is extended as far as the words keep repeating.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tokolytics.llm.words import WORD_PATTERN, mix, sequence_hashes, slices, word_table

# A run has at least so many words, and at least so many times its period.
SHORTEST, REPEATS = 6, 4
# Periods up to this one are found by direct comparison.
DIRECT = 8

_WORD = re.compile(WORD_PATTERN)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _over_reach(values: np.ndarray, reach: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``reach`` neighbouring values."""
    size = 1
    while size < reach:
        step = min(size, reach - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def _direct(words: np.ndarray, period: int) -> np.ndarray:
    """Stretches that repeat with a short period, as rows (start, end, period)."""
    same = np.zeros(max(0, len(words) - period) + 2, bool)
    same[1:-1] = words[:-period] == words[period:]
    start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
    return np.stack([start, end + period, np.full(len(start), period)], axis=1)


def _seeds(words: np.ndarray, group: int) -> np.ndarray:
    """Equal word groups at a distance above half of ``group`` and up to it, as rows (distance, place)."""
    hashes = sequence_hashes(words, group)
    reach = group // 2
    if len(hashes) < reach:
        return np.zeros((0, 2), np.int64)
    smallest = _over_reach(hashes, reach, np.minimum)
    # A group counts if it is the smallest in any of the windows around it.
    edge = np.zeros(reach - 1, np.uint64)
    highest = _over_reach(np.concatenate([edge, smallest, edge]), reach, np.maximum)
    chosen = np.flatnonzero(hashes == highest)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    first, second = chosen[:-1], chosen[1:]
    apart = second - first
    seed = (hashes[first] == hashes[second]) & (apart > reach) & (apart <= group)
    return np.stack([apart[seed], first[seed]], axis=1)


def _reach(words: np.ndarray, start: int, period: int, step: int) -> int:
    """How far from ``start`` in the direction of ``step`` words equal those one period on."""
    done, size = 0, 64
    while True:
        if step > 0:
            begin, end = start + done, min(start + done + size, len(words) - period)
        else:
            begin, end = max(start - done - size, 0), start - done
        if begin >= end:
            return done
        other = np.flatnonzero(words[begin:end] != words[begin + period:end + period])
        if len(other):
            return done + int(other[0] if step > 0 else end - begin - 1 - other[-1])
        done, size = done + end - begin, 2 * size


def _extended(words: np.ndarray, group: int) -> np.ndarray:
    """Stretches whose period lies above half of ``group`` and up to it, as rows (start, end, period)."""
    seeds = _seeds(words, group)
    seeds = seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]
    found = []
    period, end = 0, 0
    for apart, place in seeds.tolist():
        # Seeds inside a stretch already found belong to it.
        if apart == period and place < end:
            continue
        period = apart
        start = place - _reach(words, place, period, -1)
        end = place + _reach(words, place, period, 1)
        found.append((start, end + period, period))
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, first: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> np.ndarray:
    """Runs in several texts, as rows (text, start, length, period) ordered by text, start and period.

    ``words`` are the word hashes of all texts and ``first`` where each text's begin, the
    total at the end.  A run's period is the smallest with which it repeats.
    """
    count = np.diff(first)
    texts = np.flatnonzero(count >= max(shortest, repeats))
    found = []
    group = 0
    while len(texts):
        # Every text is followed by a number of its own, which no period crosses.
        size = count[texts] + 1
        begin = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(first[texts] - begin, size)
        line = words[np.minimum(at, len(words) - 1)]
        line[begin + size - 1] = mix(texts.astype(np.uint64) + np.uint64(len(words)))
        rows = _extended(line, group) if group else np.concatenate([_direct(line, q) for q in range(1, DIRECT + 1)])
        length = rows[:, 1] - rows[:, 0]
        rows, length = (x[length >= np.maximum(shortest, repeats * rows[:, 2])] for x in (rows, length))
        text = np.searchsorted(begin, rows[:, 0], side="right") - 1
        found.append(np.stack([texts[text], rows[:, 0] - begin[text], length, rows[:, 2]], axis=1))
        group = 2 * group if group else 2 * DIRECT
        texts = texts[count[texts] >= repeats * (group // 2 + 1)]
    if not found:
        return np.zeros((0, 4), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that also repeats with a multiple of its period was found once for each.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(text: str, runs: np.ndarray) -> str:
    words = _WORD.findall(text)
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period:start + length] = False
    return " ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def repeated_runs(text: Column, shortest: int = SHORTEST, repeats: int = REPEATS) -> Column:
    """Column (runs, collapsed): where a text repeats itself, and the text without the repeats.

    A run is a stretch of at least ``shortest`` words, and of at least ``repeats`` times its
    period, in which every word equals the one a period before it and which cannot be
    extended.  ``runs`` lists start (word number from 0), length and period by start, then
    period.  ``collapsed`` keeps the first period of every run and joins words by one space;
    a text without runs stays as it is.  NULL gives no runs and NULL, an empty text no runs
    and an empty text.
    """

    @F.arrow_udf("struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    def search(texts: pa.Array) -> pa.Array:
        out = []
        for begin, end in slices(texts):
            part = texts[begin:end]
            table = word_table(part)
            runs = find_runs(table.hashes, table.first, shortest, repeats)
            offsets = np.searchsorted(runs[:, 0], np.arange(len(part) + 1))
            collapsed = part.to_pylist() if len(runs) else part
            for i in np.unique(runs[:, 0]).tolist():
                collapsed[i] = _collapse(collapsed[i], runs[offsets[i]:offsets[i + 1], 1:])
            fields = pa.StructArray.from_arrays([pa.array(runs[:, n]) for n in (1, 2, 3)], fields=list(_RUN))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields)
            out.append(pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], fields=list(_RESULT)))
        return pa.concat_arrays(out) if out else pa.array([], _RESULT)

    return search(text)
