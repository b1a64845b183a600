"""Token counts, packing, fingerprints and scores compared with brute force on made-up texts."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made import SCHEMA, corpus
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tokolytics.llm import imatch, language_model, packing, token_count
from tokolytics.llm.neighbours import with_next

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def pieces():
    return token_count.read_pieces()


def unigram(pieces):
    """The same vocabulary in a tokenizer that builds the tokens."""
    tokenizer = Tokenizer(models.Unigram([("<none>", 0.0), *pieces], 0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    return tokenizer


def test_token_counts_match_the_tokenizer(spark, docs, pieces):
    tokenizer = unigram(pieces)
    found = docs.select("text", token_count.token_count(spark, F.col("text"), pieces).alias("n")).collect()
    assert [r["n"] for r in found] == [len(tokenizer.encode(r["text"]).ids) if r["text"] else 0 for r in found]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab ▁\n.é梦<0x>thein "), max_size=30))
def test_token_counts_of_odd_texts(text):
    pieces = token_count.read_pieces()
    test_token_counts_of_odd_texts.tokenizer = getattr(test_token_counts_of_odd_texts, "tokenizer", None) or unigram(pieces)
    test_token_counts_of_odd_texts.counter = getattr(test_token_counts_of_odd_texts, "counter", None) or token_count.PieceCounter(pieces)
    assert test_token_counts_of_odd_texts.counter.of_text(text) == len(test_token_counts_of_odd_texts.tokenizer.encode(text).ids)


def test_ties_go_to_the_piece_that_starts_first():
    # "ab" + "c" and "a" + "bc" score the same; one piece fewer than "a", "b", "c".
    counter = token_count.PieceCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("c", -1.0), ("ab", -2.0), ("abc", -3.0)])
    assert counter.of_text("abc") == 2
    assert counter.of_text("xx") == 2  # unknown characters in a row are one piece


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab  \n\t.,'s1é梦 \x1c\x85"), max_size=25), max_size=5))
def test_word_by_word_ids_match_the_whole_text(texts):
    own = test_word_by_word_ids_match_the_whole_text
    own.ids = getattr(own, "ids", None) or packing.TokenIds(packing.read_tokenizer())
    whole = [np.array(x.ids, "<u4").tobytes() for x in own.ids.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert own.ids.encode(texts) == whole


def test_packing_keeps_every_id_and_fills_sequences(docs):
    capacity = 64
    pieces = packing.token_pieces(docs, packing.read_tokenizer(), 2, capacity)
    rows = packing.pack(pieces, capacity).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = dict(docs.select("doc_id", "text").collect())
    for doc_id, own in rows[rows.doc_id != 3].sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (own["length"].iloc[1:] == capacity).all()
    assert len(rows[rows.doc_id == 3]) % 2 == 0  # the repeated row is packed twice
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (rows["offset"] == before).all()
    totals = rows.groupby("sequence_id")["length"].sum()
    assert totals.max() <= capacity and len(totals) <= 1.05 * totals.sum() / capacity + 2


def test_few_open_sequences_close_the_fullest():
    bins = packing.OpenSequences(10, 2)
    placed = [bins.place(n) for n in (6, 7, 8, 2, 3)]
    # The third piece opens a third sequence, which is the fullest and closes.
    assert placed == [(0, 0), (1, 0), (2, 0), (1, 7), (0, 6)]


def test_successors(spark, docs, monkeypatch):
    monkeypatch.setattr("tokolytics.llm.neighbours.ROWS_TOGETHER", 9)
    found = {(r["doc_id"], r["next_doc_id"]) for r in with_next(docs.dropDuplicates(), "doc_id", ["doc_id"]).collect()}
    count = docs.select("doc_id").distinct().count()
    assert found == {(i, (i + 1) % count) for i in range(count)}
    assert with_next(docs.limit(0), "doc_id", ["doc_id"]).count() == 0


def test_fingerprints_recognise_copies_and_edits(docs):
    known = imatch.lexicon(docs, 0.02, 0.5)
    texts = [WORD.findall((r[0] or "")) for r in docs.select("text").collect()]
    counts = Counter(w for t in texts for w in {re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in t})
    assert len(known) == sum(0.02 * len(texts) <= n <= 0.5 * len(texts) for n in counts.values())
    prints = {r[0]: r for r in docs.select("doc_id", "text", imatch.fingerprint(F.col("text"), known).alias("f")).collect()}
    assert prints[3]["f"] == prints[1]["f"] and prints[80]["f"] == prints[83]["f"]
    assert len({r["f"] for r in prints.values()}) >= len({tuple(WORD.findall(r["text"] or "")) for r in prints.values()}) - 2
    near = lambda a, b: docs.sparkSession.createDataFrame([(prints[a]["f"], prints[b]["f"])], "a string, b string").select(
        imatch.likeness(F.col("a"), F.col("b"))).first()[0]
    assert near(1, 3) == 1.0
    long = max((i for i in range(5, 80, 7)), key=lambda i: len(prints[i]["text"]))
    assert near(long, long - 1) > 0.5 > near(long, long + 1)


def test_model_beats_unigrams_on_held_out_texts(docs):
    held = F.col("doc_id") % 5 == 0
    rows = {r["doc_id"]: r for r in language_model.score_documents(docs, held).collect()}
    texts = {r[0]: [w.lower() for w in WORD.findall(r[1] or "")] + [None] for r in docs.select("doc_id", "text").collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 for w in t for _ in range(2 if i == 3 else 1))
    total, size = sum(counts.values()), len(counts)
    for i in (0, 1, 3, 10, 80, 83):
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (i % 5 == 0, len(texts[i]), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in texts[i])
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in texts[i]))
    out = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out)


def test_probabilities_of_known_and_unknown_words_sum_to_one(spark, docs):
    """Texts of one word each: what the model gives all words and the unknown one adds up."""
    trained = docs.select("doc_id", "text").where("doc_id < 60")
    words = sorted({w for r in trained.collect() for w in WORD.findall(r["text"])})
    probes = [(1000 + i, w) for i, w in enumerate([*words, "neverseen"])] + [(999, "")]
    asked = trained.union(spark.createDataFrame(probes, "doc_id long, text string"))
    scores = {r["doc_id"]: r["score"] for r in language_model.score_documents(asked, F.col("doc_id") >= 999).collect()}
    # A text is its first word and then the end, whose chance depends on the word's kind only.
    ends = {i: scores[i] for i in scores if i >= 1000}
    assert all(s < 0 for s in ends.values())
    assert sum(10 ** s for s in ends.values()) + 10 ** scores[999] < 1.0


def test_rare_words_are_contexts_of_their_own(spark):
    """Of two rare words of one kind, each predicts the word that follows it and not the other's."""
    words = [f"w{i}" for i in range(600)]
    texts = [f"{words[i]} {words[i + 1]}" for i in range(0, 600, 2) for _ in range(3)]
    texts += [f"{words[100]} {words[101]}", f"{words[100]} {words[201]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, F.col("doc_id") >= 900).collect()}
    assert len(scores) == 902 and scores[900] > scores[901] + 2


def test_scores_agree_with_a_plain_sampler(spark):
    """The mean probability of a text is that of a sampler which seats one customer at a time."""
    rng = np.random.default_rng(5)
    names = np.array([f"v{i}" for i in range(30)])
    texts = [" ".join(names[np.minimum(rng.geometric(0.15, 12) - 1, 29)]) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    scores = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs, F.col("doc_id") >= 120, turns=7).collect()}

    frames = [["<begin>", *t.split(), "<end>"] for t in texts]
    pairs = [(u, w) for t in frames[:120] for u, w in zip(t, t[1:])]
    size = len({w for _, w in pairs}) + 1
    # Restaurants: each word before, its kind (the beginning of a text has one of its own), and that of all words.
    above = lambda room: "all" if room in ("first", "other") else None if room == "all" else "first" if room == "<begin>" else "other"
    seats, guests, tables = defaultdict(list), Counter(), Counter()

    def chance(room, word):
        if room is None:
            return 1 / size
        own = seats[room, word]
        return (sum(own) - 0.75 * len(own) + (1 + 0.75 * tables[room]) * chance(above(room), word)) / (1 + guests[room])

    def add(room, word):
        if room is None:
            return
        own = seats[room, word]
        weights = np.array([n - 0.75 for n in own] + [(1 + 0.75 * tables[room]) * chance(above(room), word)])
        at = rng.choice(len(weights), p=weights / weights.sum())
        guests[room] += 1
        if at < len(own):
            own[at] += 1
        else:
            own.append(1)
            tables[room] += 1
            add(above(room), word)

    def remove(room, word):
        if room is None:
            return
        own = seats[room, word]
        at = rng.choice(len(own), p=np.array(own) / sum(own))
        own[at] -= 1
        guests[room] -= 1
        if not own[at]:
            del own[at]
            tables[room] -= 1
            remove(above(room), word)

    for u, w in pairs:
        add(u, w)
    means = np.zeros(30)
    for turn in range(12):
        for u, w in pairs:
            remove(u, w)
            add(u, w)
        if turn >= 4:
            means += [sum(math.log10(chance(u, w)) for u, w in zip(t, t[1:])) / 8 for t in frames[120:]]
    found = np.array([scores[i] for i in range(120, 150)])
    assert abs(np.mean(found / means) - 1) < 0.01 and np.abs(found / means - 1).max() < 0.05


def test_ids_follow_the_tokenizer_with_its_defaults():
    """Special tokens, odd white space and words met again get the ids of a separately loaded tokenizer."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a<|endoftext|> b", "<|endoftext|>", "x  y ", "", " ", "one two one", "é  ñ", "a \x0b b", "two\n one"] * 2
    ids = packing.TokenIds(packing.read_tokenizer())
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in ids.encode(texts)] == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert np.frombuffer(ids.encode(["<|endoftext|>"])[0], "<u4").tolist() == [50256]
