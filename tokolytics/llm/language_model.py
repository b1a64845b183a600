"""Scoring texts with a hierarchical Pitman-Yor language model of the corpus.

Every word is a context: a restaurant of the Chinese restaurant process whose customers
are the words that followed it.  Its tables send customers to the restaurant of its kind
of word, and the kinds send theirs to the one of all words.  Gibbs sampling redraws the
seating given the restaurants' totals of the turn before.  Predictive probabilities are
averaged over several seatings.

The corpus is worked on in blocks of texts.  Blocks and shards exchange sorted arrays: a
block asks the shards of all word pairs how often its pairs occur, and the shards of all
words for their probabilities and totals.  So neither counts nor model need to fit in one
place, and a frequent word adds no more than one number per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokolytics.llm.words import mix, slices, word_table
from tokolytics.session import materialize

DISCOUNT, STRENGTH = 0.75, 1.0
# Times the contexts are seated, rounds of sampling for the other restaurants' totals, and seatings averaged in the end.
TURNS, SWEEPS, SAMPLES = 2, 3, 4
BLOCK_BYTES = 8 << 20

# What stands before the first word of a text, and the token that ends it.
BEGIN, END = np.uint64(0xBE619), np.uint64(0x5EED0E4D)
# Kinds of the word before: none, the end of a sentence, other punctuation, anything else.
KINDS = 4
_KIND = np.full(256, 3, np.uint8)
_KIND[33:48] = _KIND[58:65] = _KIND[91:97] = _KIND[123:127] = 2
_KIND[[ord(c) for c in ".!?"]] = 1
# Of a word: how often it occurs, its tables as a context, its customers in each kind, and whether a block asks for its odds.
_COUNTS = np.dtype([("n", "<u4"), ("tables", "<u4"), ("guests", "<u4", KINDS), ("asked", "u1")])
# Probabilities by kind are binary logarithms in steps of 1/1024, which is exact to 0.04 %.
_ODDS = np.dtype([("n", "<u4"), ("tables", "<u4"), ("bits", "<u2", KINDS)])


def _pack(values: np.ndarray) -> bytes:
    """Compress an array, all first bytes of its values first, as high bytes are mostly alike."""
    data = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True) if data else b""


def _unpack(data: bytes, kind: np.dtype | type | str) -> np.ndarray:
    """The array that was packed."""
    kind = np.dtype(kind)
    if not data:
        return np.zeros(0, kind)
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _packed(values: np.ndarray, starts: np.ndarray | None = None) -> pa.Array:
    """Cut an array at ``starts`` and pack each part; one part without them."""
    return pa.array([_pack(part) for part in ([values] if starts is None else np.split(values, starts[1:]))], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: np.dtype | str) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows, one after the other, and how many each row has."""
    parts = [_unpack(data, kind) for data in column.to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts]), np.array([len(part) for part in parts], np.int64)


def _shard_starts(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where the sorted hashes of each shard begin; a shard is an equal range of hashes."""
    return np.searchsorted(hashes, np.array([(i << 64) // shards for i in range(shards)], np.uint64))


def _blocks(texts: DataFrame, kind: str) -> DataFrame:
    """Blocks of texts: their distinct words by hash, and each text as places in that list."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for begin, end in slices(batch.column("text"), BLOCK_BYTES):
                part = batch.slice(begin, end - begin)
                table = word_table(part.column("text"), lower=True)
                # Every text is framed by its beginning and its end.
                frame = np.stack([table.first[:-1], table.first[1:]], axis=1).ravel()
                tokens = np.insert(table.hashes, frame, np.tile([BEGIN, END], len(part)))
                kinds = np.insert(_KIND[table.last_byte], frame, 0)
                words, first, places = np.unique(tokens, return_index=True, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("doc_id")),
                     _packed(part.column("train").to_numpy(zero_copy_only=False)),
                     _packed((np.diff(table.first) + 2).astype("<u4")), _packed(words),
                     _packed(kinds[first]), _packed(places.astype("<u4"))],
                    names=["block", "ids", "train", "sizes", "words", "kinds", "places"])
                block += 1

    return texts.mapInArrow(build, f"block long, ids array<{kind}>, train binary, sizes binary, words binary, "
                                   "kinds binary, places binary")


class Block:
    """A block's tokens and its distinct pairs of neighbouring words, sorted by hash."""

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        read = lambda name, kind: _unpack(rows.column(name)[0].as_py(), kind)
        self.words, self.kinds, sizes = read("words", "<u8"), read("kinds", np.uint8), read("sizes", "<u4")
        places, self.train = read("places", "<u4"), read("train", bool)
        text = np.repeat(np.arange(len(sizes)), sizes)
        told = np.ones(len(places), bool)
        told[np.cumsum(sizes, dtype=np.int64) - sizes] = False
        at = np.flatnonzero(told)
        self.text, self.token = text[at], places[at]
        self.used = self.train[self.text]
        self.seen = np.bincount(places, self.train[text], len(self.words))
        keys = mix(self.words[self.token] + mix(self.words[places[at - 1]]))
        self.keys, first, self.pair = np.unique(keys, return_index=True, return_inverse=True)
        self.before, self.word = places[at[first] - 1], self.token[first]

    def leaf(self, odds: np.ndarray) -> np.ndarray:
        """Weight of a new table for each pair: the second word in the restaurant of the first."""
        p = np.exp2(odds["bits"][self.word, self.kinds[self.before]] / -1024)
        return (STRENGTH + DISCOUNT * odds["tables"][self.before]) * p


def _seat(customers: np.ndarray, weight: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Tables that each word's customers take when a new table has the given weight.

    They are seated one by one at first, then in groups of a thirty-second of those
    seated before, within which the chance of a new table hardly changes.  Chance comes
    from the seeds, so equal seeds are seated alike wherever that happens.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    todo, seated = np.flatnonzero(customers > 1), 1
    guests, chance_weight, taken, seeds = customers[todo], weight[todo], np.ones(len(todo)), seeds[todo]
    while len(todo):
        group = np.minimum(max(1, seated // 32), guests - seated)
        seeds = mix(seeds + np.uint64(seated))
        chance = chance_weight / (seated - DISCOUNT * taken + chance_weight)
        taken += np.floor(group * chance + (seeds >> np.uint64(11)) * 2.0 ** -53)
        seated += max(1, seated // 32)
        more = guests > seated
        if not more.all():
            tables[todo[~more]] = taken[~more]
            todo, guests, chance_weight, taken, seeds = todo[more], guests[more], chance_weight[more], taken[more], seeds[more]
    return tables


def _count_pairs(blocks: DataFrame, shards: int) -> DataFrame:
    """Per block and shard: how often each of the block's pairs occurs in all training texts.

    Counts are doubled, and one is added for the one block that speaks for the pair.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = Block(batch.slice(i, 1))
                starts = _shard_starts(block.keys, shards)
                n = np.bincount(block.pair, block.used, len(block.keys)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(shards, dtype=np.int32)), pa.array(np.full(shards, batch.column("block")[i].as_py())),
                     _packed(block.keys, starts), _packed(n, starts)], names=["shard", "block", "keys", "n"])

    def count(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        (keys, sizes), (n, _) = _unpacked(rows.column("keys"), "<u8"), _unpacked(rows.column("n"), "<u4")
        _, inverse = np.unique(keys, return_inverse=True)
        answer = 2 * np.bincount(inverse, n).astype("<u4")[inverse]
        known = np.flatnonzero(n)
        answer[known[np.unique(inverse[known], return_index=True)[1]]] += 1
        return pa.table({"block": rows.column("block"), "shard": rows.column("shard"),
                         "pairs": _packed(answer, np.cumsum(sizes) - sizes)})

    asked = blocks.drop("ids").mapInArrow(ask, "shard int, block long, keys binary, n binary")
    return asked.groupBy("shard").applyInArrow(count, "block long, shard int, pairs binary")


def _count_words(blocks: DataFrame, answers: DataFrame, shards: int, last: bool) -> DataFrame:
    """Per shard: its words with their counts in all restaurants, and which of them each block asks for.

    Without probabilities among the ``answers``, everyone who orders the same word in a
    context shares a table there.  Before the ``last`` turn a block asks only for words
    whose seating is open: those of pairs that occur more than once.
    """

    def seat(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = Block(rows), answers.sort_by("shard")
        n, _ = _unpacked(answers.column("pairs").drop_null(), "<u4")
        own = np.flatnonzero(n % 2)
        open_pairs = own[n[own] > 3]
        asked = np.zeros(len(block.words), bool)
        asked[block.before[open_pairs]] = asked[block.word[open_pairs]] = True
        tables, told = np.ones(len(own)), answers.column("odds").drop_null()
        if len(told):
            odds = np.zeros(len(asked), _ODDS)
            odds[asked] = _unpacked(told, _ODDS)[0]
            tables = _seat(n[own] // 2, block.leaf(odds)[own], block.keys[own])
        counts = np.zeros(len(block.words), _COUNTS)
        counts["n"], counts["asked"] = block.seen, asked | last
        counts["tables"] = np.bincount(block.before[own], tables, len(counts))
        to = block.word[own].astype(np.int64) * KINDS + block.kinds[block.before[own]]
        counts["guests"] = np.bincount(to, tables, len(counts) * KINDS).reshape(-1, KINDS)
        starts = _shard_starts(block.words, shards)
        return pa.table({"shard": np.arange(shards, dtype=np.int32), "block": np.full(shards, rows.column("block")[0].as_py()),
                         "words": _packed(block.words, starts), "counts": _packed(counts, starts)})

    def gather(rows: pa.Table) -> pa.Table:
        words, sizes = _unpacked(rows.column("words"), "<u8")
        words, places = np.unique(words, return_inverse=True)
        counts, summed = _unpacked(rows.column("counts"), _COUNTS)[0], np.zeros(len(words), _COUNTS)
        for name in ("n", "tables"):
            summed[name] = np.bincount(places, counts[name], len(words))
        for k in range(KINDS):
            summed["guests"][:, k] = np.bincount(places, counts["guests"][:, k], len(words))
        asked = counts["asked"] > 0
        places, sizes = places[asked], np.bincount(np.repeat(np.arange(len(sizes)), sizes)[asked], minlength=len(sizes))
        return pa.table({"shard": rows.column("shard")[:1], "words": _packed(words), "counts": _packed(summed),
                         "blocks": _packed(rows.column("block").to_numpy()), "sizes": _packed(sizes),
                         "places": _packed(places.astype("<u4"))})

    asked = blocks.drop("ids").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        seat, "shard int, block long, words binary, counts binary")
    return asked.groupBy("shard").applyInArrow(
        gather, "shard int, words binary, counts binary, blocks binary, sizes binary, places binary")


@dataclass
class Restaurants:
    """Totals of the restaurants of all kinds and, last, of the one of all words."""

    customers: np.ndarray
    tables: np.ndarray
    vocabulary: int
    tokens: int

    def sample(self, words: np.ndarray, guests: np.ndarray, turn: int, keep: int):
        """Redraw the seating of words ``keep`` + 2 times.

        Returns the last tables by kind and in the restaurant of all words, and the
        probabilities by kind averaged over the last ``keep`` seatings.
        """
        weight, size = STRENGTH + DISCOUNT * self.tables, STRENGTH + self.customers
        new = weight[-1] / (self.vocabulary + 1)
        seeds = mix(words + np.uint64(turn))
        kind_seeds = mix(seeds[:, None] + np.arange(1, KINDS + 1, dtype=np.uint64))
        kind_tables = (guests > 0).astype(np.float64)
        tables, total = kind_tables.max(axis=1), np.zeros(guests.shape)
        for again in range(keep + 2):
            p = (kind_tables.sum(axis=1) - DISCOUNT * tables + new) / size[-1]
            seeds, kind_seeds = mix(seeds + np.uint64(again)), mix(kind_seeds + np.uint64(again))
            kind_tables = _seat(guests.ravel(), (weight[:-1] * p[:, None]).ravel(), kind_seeds.ravel()).reshape(-1, KINDS)
            tables = _seat(kind_tables.sum(axis=1).astype(np.int64), np.full(len(words), new), seeds)
            if again >= 2:
                p = (kind_tables.sum(axis=1) - DISCOUNT * tables + new) / size[-1]
                total += (guests - DISCOUNT * kind_tables + weight[:-1] * p[:, None]) / size[:-1] / keep
        return kind_tables, tables, total


def _shard_words(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of a shard and their counts."""
    return tuple(_unpack(batch.column(name)[i].as_py(), kind) for name, kind in (("words", "<u8"), ("counts", _COUNTS)))


def _totals(words: DataFrame) -> Restaurants:
    """Sample the totals of the restaurants that all contexts share."""
    state: Restaurants | None = None

    def sweep(turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((KINDS + 2, 2))
            for batch in batches:
                for i in range(len(batch)):
                    names, counts = _shard_words(batch, i)
                    guests = counts["guests"].astype(np.int64)
                    known = guests.any(axis=1)
                    # To begin with, everyone who orders the same word shares a table.
                    kind_tables, tables = guests > 0, known
                    if state is not None:
                        kind_tables, tables, _ = state.sample(names, guests, turn, 1)
                    sums[:KINDS] += np.stack([guests.sum(axis=0), kind_tables.sum(axis=0)], axis=1)
                    sums[KINDS] += kind_tables.sum(), tables.sum()
                    sums[-1] += known.sum(), counts["n"][known].sum()
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums))), pa.array(sums[:, 0]), pa.array(sums[:, 1])],
                                             names=["restaurant", "customers", "tables"])

        found = words.select("words", "counts").mapInArrow(run, "restaurant long, customers double, tables double")
        values = np.zeros((KINDS + 2, 2))
        for r in found.groupBy("restaurant").agg(F.sum("customers"), F.sum("tables")).collect():
            values[r[0]] = r[1:]
        return Restaurants(values[:-1, 0], values[:-1, 1], int(values[-1, 0]), int(values[-1, 1]))

    for turn in range(SWEEPS + 1):
        state = sweep(turn)
    return state


def _probabilities(words: DataFrame, state: Restaurants) -> DataFrame:
    """Per block and shard: counts and probabilities of the block's words."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                names, counts = _shard_words(batch, i)
                odds = np.empty(len(names), _ODDS)
                odds["n"], odds["tables"] = counts["n"], counts["tables"]
                p = state.sample(names, counts["guests"].astype(np.int64), SWEEPS + 1, SAMPLES)[2]
                odds["bits"] = np.clip(np.rint(np.log2(p) * -1024), 0, 65535)
                blocks, sizes, places = (_unpack(batch.column(name)[i].as_py(), kind) for name, kind in (
                    ("blocks", "<i8"), ("sizes", "<i8"), ("places", "<u4")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks), pa.array(np.full(len(blocks), batch.column("shard")[i].as_py(), np.int32)),
                     _packed(odds[places], np.cumsum(sizes) - sizes)], names=["block", "shard", "odds"])

    return words.mapInArrow(answer, "block long, shard int, odds binary")


def score_documents(docs: DataFrame, held_out: Column, turns: int = TURNS) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts that are not ``held_out``.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens that training
    texts have), train_tokens, base_score (a unigram model with 0.1 added to every count)
    and score.  Words have A-Z folded; all words that training texts lack count as one
    unknown word.  NULL texts count as empty, which is the end alone; a NULL ``held_out``
    counts as false.  Repeated rows are learnt from and returned as often as they occur.
    More ``turns`` matter for small vocabularies, where most pairs of words are frequent.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                        (~F.coalesce(held_out, F.lit(False))).alias("train"))
    blocks = materialize(_blocks(texts, kind), "blocks")
    shards = max(1, blocks.count())
    pairs = materialize(_count_pairs(blocks, shards), "pairs")
    answers = pairs.withColumn("odds", F.lit(None).cast("binary"))
    for turn in range(1, turns + 1):
        words = materialize(_count_words(blocks, answers, shards, turn == turns), "words")
        state = _totals(words)
        answers = pairs.unionByName(_probabilities(words, state), allowMissingColumns=True)
    tokens, vocabulary = state.tokens, state.vocabulary

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block, answers = Block(rows), answers.sort_by("shard")
        n = _unpacked(answers.column("pairs").drop_null(), "<u4")[0] // 2
        odds, _ = _unpacked(answers.column("odds").drop_null(), _ODDS)
        weight = block.leaf(odds).astype(np.float64)
        tables = sum(_seat(n, weight, block.keys + np.uint64(i)) for i in range(SAMPLES)) / SAMPLES
        p = np.log10((n - DISCOUNT * tables + weight) / (STRENGTH + odds["n"][block.before]))
        seen = odds["n"][block.token]
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
        total = lambda x: np.bincount(block.text, x, len(block.train))
        ids = rows.column("ids").combine_chunks().flatten()
        return pa.table({"doc_id": ids, "held_out": ~block.train, "n_tokens": total(None).astype(np.int64),
                         "n_known": total(seen > 0).astype(np.int64), "train_tokens": np.full(len(ids), tokens),
                         "base_score": total(base), "score": total(p[block.pair])})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
