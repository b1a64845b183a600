"""Token counts of a unigram tokenizer without building the tokens.

An Aho-Corasick automaton names every vocabulary piece that ends at a character.  A
dynamic program keeps, for each position, the best score of a segmentation up to
there and the number of its pieces; the segmentation itself is never stored.
"""

from __future__ import annotations

import math
import os

import ahocorasick
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE_MARK = "▁"
# An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


def read_pieces(model_file: str | None = None) -> list[tuple[str, float]]:
    """Pieces of a public SentencePiece vocabulary with unigram log-probabilities.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    The file orders pieces by frequency but gives no probabilities, so they follow
    Zipf's law: a piece's probability is inverse to its place.  Control pieces are
    left out; the unknown piece is not among the pieces.
    """
    import sentencepiece

    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    total = math.log(sum(1 / (i + 1) for i in range(len(names))))
    return [(name, -math.log(i + 1) - total) for i, name in enumerate(names)]


class PieceCounter(dict):
    """Number of pieces of each word, worked out when first asked for.

    Ties go to the piece that starts first, as in the tokenizers library: a later
    candidate replaces an earlier one only with a strictly higher score.  Where the
    vocabulary has a piece for every byte, an unknown character counts one piece for
    each of its UTF-8 bytes; otherwise a run of unknown characters counts as one.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        names = {piece for piece, _ in pieces}
        self.by_byte = all(f"<0x{b:02X}>" in names for b in range(256))

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        count = self.count(SPACE_MARK + word)
        if len(word) <= 64:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        endings: list[list[tuple[int, float]]] = [[] for _ in text]
        for last, piece in self.automaton.iter(text):
            endings[last].append(piece)
        scores, counts, unknown = [0.0], [0], [False]
        for end, (char, pieces) in enumerate(zip(text, endings), start=1):
            pieces.sort(reverse=True)  # the longest piece starts first
            best, pieces_so_far, open_run = None, 0, False
            for length, gain in pieces:
                score = gain + scores[end - length]
                if best is None or score > best:
                    best, pieces_so_far = score, counts[end - length] + 1
            if not pieces or pieces[-1][0] != 1:
                score = self.unknown + scores[end - 1]
                if best is None or score > best:
                    more = len(char.encode("utf-8", "surrogatepass")) if self.by_byte else int(not unknown[end - 1])
                    best, pieces_so_far, open_run = score, counts[end - 1] + more, True
            scores.append(best)
            counts.append(pieces_so_far)
            unknown.append(open_run)
        return counts[-1]

    def of_text(self, text: str | None) -> int:
        """Pieces of a whole text: every space starts a new word and is marked in it."""
        if not text:
            return 0
        words = text.replace(SPACE_MARK, " ").split(" ")
        if not words[0]:
            del words[0]  # the text's own first space marks the first word
        return sum(map(self.__getitem__, words))


_counters: dict[int, PieceCounter] = {}


def token_count(spark: SparkSession, text: Column, pieces: list[tuple[str, float]]) -> Column:
    """Number of tokens of whole texts under a unigram vocabulary.

    NULL and empty texts count 0.  Memory does not depend on a text's neighbours: a
    word of n characters needs lists of n numbers.  The vocabulary is sent to each
    executor once.
    """
    shared = spark.sparkContext.broadcast(pieces)
    key = hash(tuple(pieces))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if key not in _counters:
            _counters[key] = PieceCounter(shared.value)
        return texts.map(_counters[key].of_text, na_action=None).astype("int64")

    return count(text)
