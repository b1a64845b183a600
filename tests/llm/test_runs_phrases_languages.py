"""Runs, collocations and languages compared with brute force and held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from made import SCHEMA, corpus, sentence
from pyspark.sql import functions as F

from tokolytics.llm.collocations import collocations
from tokolytics.llm.language_id import language, train_language_model
from tokolytics.llm.periodic_runs import find_runs, repeated_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by trying every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += at == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


cycles = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(0, 150)).map(
    lambda c: (c[0] * 150)[:c[1]])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(cycles, max_size=4).map(lambda parts: sum(parts, [])), max_size=4))
def test_runs_match_all_periods_tried(texts):
    words = np.array(sum(texts, []), np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = np.cumsum([0, *map(len, texts)])
    assert [tuple(r) for r in find_runs(words, first)] == [(i, *r) for i, t in enumerate(texts) for r in runs_of(t)]


def test_long_periods_are_found():
    rng = random.Random(3)
    block = [rng.random() for _ in range(700)]
    words = [rng.random() for _ in range(50)] + block * 4 + block[:100] + [rng.random()]
    hashes = np.array([hash(w) for w in words], np.int64).view(np.uint64)
    assert find_runs(hashes, np.array([0, len(words)])).tolist() == [[0, 50, 2900, 700]]


def test_texts_keep_the_first_period_of_a_run(spark):
    texts = [None, "", " \n", "one", "a b\tc", "x " + "no yes " * 5 + "end", "same " * 90, *[row[1] for row in corpus()]]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, runs string")
    for row in docs.select("text", repeated_runs(F.col("text")).alias("found")).collect():
        words = WORD.findall(row["text"] or "")
        runs = runs_of(words)
        assert [tuple(r) for r in row["found"]["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want = " ".join(w for i, w in enumerate(words) if i not in gone) if runs else row["text"]
        assert row["found"]["collapsed"] == want
    assert docs.limit(0).select(repeated_runs(F.col("text"))).collect() == []


def best_phrases(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """The same phrases, from a count of all of them."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, n in counts.items():
        phrases = [p for p in n if len(p) > 1 and n[p] >= least]
        inside = Counter()
        for p in phrases:
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], n[p])
        scored = []
        for p in phrases:
            if not inside[p] or 100 * inside[p] < 50 * n[p]:
                score, k = min((1_000_000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_match_a_count_of_all_phrases(spark):
    rng = random.Random(4)
    few = ["Big", "data", "é", "set", "of", "the", "lake", "x."]
    rows = [(" ".join(rng.choices(few, [9, 8, 3, 2, 5, 5, 1, 1], k=rng.randint(0, 80))), rng.choice(["en", "de", None]), "x") for _ in range(60)]
    rows += [(None, "en", "x"), ("", None, "x"), ("big data! big\tdata, big\ndata", "fr", "x"), ("a" * 20_000, "fr", "x"), rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, n string").repartition(4)
    for least, top in ((3, 1000), (10, 5)):
        found = sorted(tuple(r) for r in collocations(docs, least=least, top=top).collect())
        assert found == best_phrases([r[:2] for r in rows], least, top)
        assert found
    assert collocations(docs.limit(0)).collect() == []


def test_scores_of_very_frequent_phrases_are_exact(spark):
    from tokolytics.llm.collocations import _score

    n, left, right = 10 ** 13 - 1, 10 ** 13 + 7, 3 * 10 ** 13
    row = spark.range(1).select(_score(F.lit(n), F.lit(left), F.lit(right)).alias("score")).first()
    assert row["score"] == 1_000_000 * n * n // (left * right)


def test_languages_of_unseen_texts(spark):
    # Made-up languages: each has endings of its own.
    rng = random.Random(5)
    endings = {"aa": "ung", "bb": "tion", "cc": "ños"}
    made = lambda lang, words: " ".join(w + rng.choice(["", endings[lang]]) for w in sentence(rng, words).split(" "))
    rows = [(i, made(lang, rng.choice([8, 60, 300])), lang, "x") for i, lang in enumerate(rng.choices(list(endings), k=240))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    odd = [(900, None, "aa", "x"), (901, "", "aa", "x"), (902, "12 ! 7", "bb", "x"), (903, "Ω", None, "x")]
    docs = docs.union(spark.createDataFrame(odd, docs.schema)).repartition(3)
    model = train_language_model(docs.where("doc_id % 4 != 0"))
    assert model.languages == list(endings)
    judged = docs.select("doc_id", "lang", language(docs, F.col("text"), model).alias("found"))
    rows = {r["doc_id"]: r for r in judged.collect()}
    unseen = [r["lang"] == r["found"]["lang"] for i, r in rows.items() if i < 900 and i % 4 == 0]
    assert np.mean(unseen) > 0.95
    assert all(0 <= r["found"]["score"] <= 1 for r in rows.values())
    assert [rows[i]["found"]["lang"] for i in (900, 901, 902)] == ["und"] * 3 and rows[903]["found"]["lang"] in endings
    assert {i: r["found"]["lang"] for i, r in rows.items()} == {r["doc_id"]: r["found"]["lang"] for r in judged.collect()}


def test_no_languages_to_learn(spark):
    docs = spark.createDataFrame(corpus(5), SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    assert train_language_model(docs) is None
    assert docs.select(language(docs, F.col("text"), None)["lang"]).distinct().collect()[0][0] == "und"
