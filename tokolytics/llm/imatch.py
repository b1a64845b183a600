"""Document fingerprints from terms of middling rarity (I-Match).

Terms that occur in very many or very few documents say little about what a document
is a copy of; the others form the lexicon.  Several random parts of the lexicon each
give a hash of the document's distinct terms in them.  Small parts survive edits, large
ones tell documents apart, so the share of equal hashes measures likeness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolytics.llm.words import mix, slices, word_table

# Terms kept: those in at least and at most this share of all documents.  At most
# (distinct terms per document) / MIN_SHARE terms can reach the lower bound, which
# bounds the lexicon whatever the size of the corpus.
MIN_SHARE, MAX_SHARE = 0.001, 0.1

# Each lexicon part holds a term with one of these probabilities; four parts share each.
PART_SHARES = [2.0 ** -n for n in (1, 3, 5, 6, 7, 8, 9, 10)]
PARTS = 4 * len(PART_SHARES)
DIGITS = 8


def _distinct(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs in order; ``rows`` ascends."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    return rows[new], terms[new]


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> np.ndarray:
    """Hashes of the terms in ``min_share`` to ``max_share`` of all documents, ascending.

    Terms are words with A-Z folded.  Every document counts.  A first pass names the terms
    that may reach the lower bound: any that does has half of its documents in batches
    where its share is at least half the bound.  Only those are then counted in full, so
    the many rare terms are never shuffled.
    """

    def counts(least: float, known: np.ndarray | None = None) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for begin, end in slices(batch.column(0)):
                    table = word_table(batch.column(0)[begin:end], lower=True)
                    found.append(_distinct(table.rows(), table.hashes)[1])
                terms, n = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_counts=True)
                kept = n >= least * len(batch) if known is None else np.isin(terms, known)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms[kept].view(np.int64)), pa.array(n[kept].astype(np.int64))], names=["term", "n"])

        return docs.select(F.col("text").cast("binary")).mapInArrow(count, "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n"))

    def terms(found: DataFrame) -> np.ndarray:
        return np.sort(found.select("term").toArrow().column("term").to_numpy().view(np.uint64))

    total = docs.count()
    likely = terms(counts(min_share / 2).where(F.col("n") >= min_share / 2 * total))
    return terms(counts(0, likely).where(F.col("n").between(min_share * total, max_share * total)))


def _signatures(rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
    """One 32-bit number for each text and lexicon part; 0 where the text has no term in the part."""
    out = np.zeros((count, PARTS), np.uint32)
    if not len(rows):
        return out
    rows, terms = _distinct(rows, terms)
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    own = mix(terms)
    for n, share in enumerate(PART_SHARES):
        draws = mix(terms ^ np.uint64(n + 1)).view(np.uint16).reshape(-1, 4)
        for k in range(4):
            # The sum of the terms' hashes is the same in any order, like a hash of the sorted terms.
            sums = np.add.reduceat(np.where(draws[:, k] < share * 65536, own, np.uint64(0)), first)
            out[rows[first], 4 * n + k] = (mix(sums) >> np.uint64(32)).astype(np.uint32) | (sums != 0)
            out[rows[first], 4 * n + k] *= sums != 0
    return out


def _fingerprints(texts: pa.Array, known: np.ndarray) -> list[str]:
    out = []
    for begin, end in slices(texts):
        table = word_table(texts[begin:end], lower=True)
        rows, count = table.rows(), end - begin
        at = np.searchsorted(known, table.hashes)
        inside = known[np.minimum(at, len(known) - 1)] == table.hashes if len(known) else np.zeros(len(rows), bool)
        found = _signatures(rows[inside], table.hashes[inside], count)
        # A text without a term of the lexicon, or with none in any part, is told by all its terms.
        bare = ~found.any(axis=1)
        if bare.any():
            rest = bare[rows]
            whole = np.zeros(count, np.uint64)
            pairs = _distinct(rows[rest], table.hashes[rest])
            np.add.at(whole, pairs[0], mix(pairs[1]))
            found[bare] = ((mix(whole[bare]) >> np.uint64(32)).astype(np.uint32) | np.uint32(1))[:, None]
        out += [row.tobytes().hex() for row in found.astype(">u4")]
    return out


def fingerprint(text: Column, known: np.ndarray) -> Column:
    """The text's fingerprint under a lexicon: eight hexadecimal digits for each lexicon part.

    Equal texts have equal fingerprints.  NULL counts as empty; all texts without words
    share one fingerprint.
    """

    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(_fingerprints(pa.array(texts, pa.large_binary(), from_pandas=True), known), dtype=object)

    return of(text.cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes, from 0 to 1, among the lexicon parts in which either text has terms."""
    empty = "0" * DIGITS
    part = lambda text, n: F.substring(text, n * DIGITS + 1, F.lit(DIGITS))
    slots = F.sequence(F.lit(0), F.lit(PARTS - 1))
    used = F.size(F.filter(slots, lambda n: (part(a, n) != empty) | (part(b, n) != empty)))
    same = F.size(F.filter(slots, lambda n: (part(a, n) != empty) & (part(a, n) == part(b, n))))
    return F.when(used > 0, same / used).otherwise(F.lit(1.0))
