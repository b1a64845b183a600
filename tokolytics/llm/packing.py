"""Packing tokenized documents into sequences of a fixed length.

Best fit with a fixed number of open sequences: an integer serves as a bitset with a
bit for every amount of free space that some open sequence has, so the tightest fit is
the lowest set bit at or above the piece's length.  When too many are open, the fullest
is closed.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tokolytics.llm.words import slices

# Sequences that one task keeps open for further pieces.
OPEN_SEQUENCES = 4096
# Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# New words that are tokenized as one text.
WORDS_TOGETHER = 1000

# A space followed by other than white space always begins a new word of the tokenizer.
_CUT = re.compile(r" (?=\S)")
_RUN = r" (?:[\s\v\x1c-\x1f\x{85}\p{Z}]|$)"


class TokenIds:
    """Token ids of texts as little-endian 32-bit numbers, remembering those of each word."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = "|".join(map(re.escape, added)) or "$^"
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        self.spaced = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)  # tokens that begin with a space
        self.spaced[[i for name, i in names.items() if name.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # number of each word that follows a space
        # Ids of all numbered words one after the other, and where each word's begin.
        self.ids, self.first = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """Ids of each text, as the tokenizer gives them for the whole text."""
        texts = pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string())
        if len(self.first) > REMEMBERED_WORDS:
            self._forget()
        lists = self._words(texts)
        heads = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        different = words.dictionary.to_pylist()
        self._learn([word for word in different if word not in self.known])
        number = np.fromiter(map(self.known.__getitem__, different), np.int64, len(different))[words.indices.to_numpy()]
        # A text's first word has no space before it.
        number[heads] = self._add(self._ids(words.take(pa.array(heads)).to_pylist()))
        length = np.diff(self.first)[number]
        ends = np.cumsum(length)
        place = np.repeat(self.first[number] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        raw = self.ids[place].tobytes()
        cuts = 4 * np.append(0, ends)[np.append(heads, len(number))]
        found = [raw[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
        # Texts with special tokens are not made of words alone.
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.added)).tolist():
            (found[i],) = self._ids([texts[i].as_py()])
        return [ids if isinstance(ids, bytes) else ids.tobytes() for ids in found]

    @staticmethod
    def _words(texts: pa.Array) -> pa.ListArray:
        """Each text's words, without the space before them."""
        odd = np.asarray(pc.match_substring_regex(texts, _RUN))
        if not odd.any():
            return pc.split_pattern(texts, " ")
        plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        others = pa.array([_CUT.split(text) for text in texts.filter(pa.array(odd)).to_pylist()], plain.type)
        return pa.concat_arrays([plain, others]).take(pa.array(np.argsort(np.argsort(odd, kind="stable"))))

    def _add(self, ids: list[np.ndarray], lengths: list[np.ndarray] | None = None) -> np.ndarray:
        """Number further words; ``ids`` holds those of one word each, or of several with their ``lengths``."""
        sizes = np.concatenate([self.first[:0], *(lengths or [[len(x)] for x in ids])]).astype(np.int64)
        numbers = np.arange(len(sizes)) + len(self.first) - 1
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, *ids])
        return numbers

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that follow a space."""
        # Most words hold no space and are tokenized together: a token that begins with a space begins the next one.
        plain = [word for word in words if " " not in word]
        others = [word for word in words if " " in word]
        parts = [plain[i:i + WORDS_TOGETHER] for i in range(0, len(plain), WORDS_TOGETHER)]
        names, ids, lengths = [], [], []
        for part, found in zip(parts, self._ids(["".join([" " + word for word in part]) for part in parts])):
            starts = np.flatnonzero(self.spaced[found])
            if len(starts) == len(part):
                names += part
                ids.append(found)
                lengths.append(np.diff(starts, append=len(found)))
            else:
                others += part
        self.known.update(zip(names, self._add(ids, lengths).tolist()))
        self.known.update(zip(others, self._add(self._ids([" " + word for word in others])).tolist()))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_encoders: dict[int, TokenIds] = {}


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's JSON; ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as token ids, cut where they exceed ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before the piece), length
    and ids (binary, little-endian unsigned 32-bit).  ``end_id`` ends every document; a
    NULL or empty text is that id alone.  Of a longer document, every piece but the
    first is full.  Repeated rows give repeated pieces.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    key = zlib.crc32(tokenizer_json.encode())
    last = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _encoders:
            _encoders[key] = TokenIds(shared.value)
        for batch in batches:
            for begin, end in slices(batch.column("text")):
                rows = batch.slice(begin, end - begin)
                row, piece, start, length, ids = [], [], [], [], []
                for i, text_ids in enumerate(_encoders[key].encode(rows.column("text"))):
                    text_ids += last
                    at = [0, *range(len(text_ids) % width or width, len(text_ids), width), len(text_ids)]
                    for n, (a, b) in enumerate(zip(at, at[1:])):
                        row.append(i)
                        piece.append(n)
                        start.append(a // 4)
                        length.append((b - a) // 4)
                        ids.append(text_ids[a:b])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType())])
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, schema)


class OpenSequences:
    """The sequences of one task that still take pieces."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit f is set when a sequence with f free places is open
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            sequence = self.open[space].pop()
            if not self.open[space]:
                self.free ^= 1 << space
            self.count -= 1
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.limit:
                fullest = (self.free & -self.free).bit_length() - 1
                self.open[fullest].pop()
                if not self.open[fullest]:
                    self.free ^= 1 << fullest
                self.count -= 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with sequence_id and offset: places in sequences of ``capacity`` tokens.

    ``length`` must lie between 1 and ``capacity``.  Each task packs the pieces it gets,
    the longest of every batch first, and keeps at most ``open_sequences`` in mind;
    Spark evens out the tasks, so few sequences stay part-filled.  Sequence ids are
    unique, not dense.  Other columns are kept; an empty table gives an empty one.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(capacity, open_sequences)
        task = TaskContext.get().partitionId() << 40
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("length"), sort_keys=[("", "descending")]))
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())], names=[*batch.schema.names, "sequence_id", "offset"])

    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return pieces.hint("rebalance").mapInArrow(place, schema)
