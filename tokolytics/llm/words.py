"""Words of whole texts: runs of characters other than space, tab and line breaks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space and the controls tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are taken apart in slices of about this many bytes, which bounds the arrays of a task.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    h = (h ^ (h >> _HALF)) * _MIX
    h = (h ^ (h >> _HALF)) * _MIX
    return h ^ (h >> _HALF)


@dataclass(frozen=True)
class WordTable:
    """The words of several texts in order: a 64-bit hash each, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray  # word index at which each text begins, and the total at the end
    last_byte: np.ndarray  # last byte of each word

    def rows(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Yield (begin, end) row ranges holding about ``limit`` bytes of text, one row at least."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64))
    begin = 0
    while begin < len(texts):
        before = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield begin, end
        begin = end


def word_table(texts: pa.Array, lower: bool = False) -> WordTable:
    """Take texts apart into words; NULL counts as empty.  ``lower`` folds A-Z to a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)  # room to read eight bytes at the last word
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    if lower:
        data = _LOWER[data]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data[:size]]
    edge = np.zeros(size + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return WordTable(hash_ranges(data, starts, ends), np.searchsorted(starts, offsets), data[ends - 1])


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the byte ranges eight bytes at a time."""
    lanes = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    left = ends - starts
    h = left.astype(np.uint64) * _ODD
    todo, at = np.arange(len(starts)), starts
    while len(todo):
        n = left[todo]
        h[todo] = mix(h[todo] ^ (lanes[at] & _KEEP[np.minimum(n, 8)])) + _ODD
        left[todo] = n - 8
        more = n > 8
        todo, at = todo[more], at[more] + 8
    return h


def sequence_hashes(h: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` neighbouring numbers (runs may cross texts)."""
    if len(h) < length:
        return h[:0]
    out, done = None, 0
    power, reach = h, 1
    while True:
        if length & reach:
            tail = power[done:]
            n = len(h) - (done + reach) + 1
            out = tail[:n] if out is None else mix(out[:n] * _ODD + tail[:n])
            done += reach
        if done == length:
            return out
        power = mix(power[:-reach] * _ODD + power[reach:] + np.uint64(reach))
        reach *= 2
