"""Duplicates, repeats, mixing, quality and URL rules compared with brute force on made-up rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from made import SCHEMA, corpus, sentence
from pyspark.sql import functions as F

from tokolytics.llm import embeddings, mixing, quality, simhash, substring_dedup, url_filter
from tokolytics.llm.components import _to_smallest, components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def groups(nodes, linked) -> dict:
    """Smallest reachable node of each, by following links until nothing changes."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components(spark):
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(-40, 40, (45, 2))] + [(100 + i, 101 + i) for i in range(30)]
    expected = groups({x for p in links for x in p}, links)
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: c for n, c in expected.items() if n != c}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("large_bucket", [0, 3, 64])
def test_close_fingerprints_connect_all_within_two_bits(spark, large_bucket):
    rng = np.random.default_rng(5)
    prints = [0, -1, *rng.integers(-2**63, 2**63 - 1, 40).tolist()]
    prints += [p ^ int(sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False))) for p in prints * 3]
    prints = sorted(set(prints))
    close = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    found = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), large_bucket).collect()
    if large_bucket == 64:
        assert {(r["a"], r["b"]) for r in found} >= set(close)
    assert all(((r["a"] ^ r["b"]) % 2**64).bit_count() <= 2 for r in found)
    assert groups(prints, [tuple(r) for r in found]) == groups(prints, close)


@pytest.mark.parametrize("exploded", [simhash._shared_keys, simhash._stars])
def test_exploded_fingerprints_do_not_pass_through_the_driver(spark, exploded):
    few = spark.range(1000).withColumnRenamed("id", "fingerprint")
    plan = exploded(few)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_documents_do_not_pass_through_the_driver(spark, docs):
    links = spark.range(1000).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    for found in (_to_smallest(links), simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(docs):
    found = simhash.near_duplicates(docs).toPandas()
    assert len(found) == docs.count()
    component = dict(zip(found.doc_id, found.component_id))
    assert component[3] == component[1] and component[81] == component[80] == component[83]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(set(component.values()))


def test_different_texts_under_one_id_are_told_apart(spark):
    import random

    rng = random.Random(8)
    a, b, c, d = (sentence(rng, 60) + "." for _ in range(4))
    rows = [(1, a), (1, b), (1, a), (2, b), (None, c), (None, d), (3, None), (4, "")]
    docs = spark.createDataFrame([(*r, "en") for r in rows], "doc_id long, text string, component_id string")
    kept = [tuple(r)[:2] for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (None, c), (None, d), (3, None)], key=str)
    # Noise made up for the test shares its doc_id with a sound text.
    noise = " ".join(w.upper() + "%%%" for w in a.split())
    texts = [(i, sentence(rng, 60) + ".", "en") for i in range(40)] + [(50, b, None), (50, noise, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")
    assert [r["text"] for r in quality.keep_quality(docs, labels).where("doc_id = 50").collect()] == [b]


def test_repeated_passages_go(docs):
    window = 35
    rows = docs.select("doc_id", "text").collect()
    words = [WORD.findall(r["text"] or "") for r in rows]
    count = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    expected = []
    for r, w in zip(rows, words):
        gone = {i + k for i in range(len(w) - window + 1) if count[tuple(w[i:i + window])] > 1 for k in range(window)}
        expected.append((r["doc_id"], [x for i, x in enumerate(w) if i not in gone]))
    left = substring_dedup.remove_repeats(docs)
    assert left.columns == docs.columns
    found = [(r["doc_id"], WORD.findall(r["text"] or "")) for r in left.collect()]
    assert sorted(found) == sorted(expected)
    untouched = {r["doc_id"]: r["text"] for r in rows}
    assert all(r["text"] == untouched[r["doc_id"]] for r in left.where("doc_id in (80, 81, 82, 83)").collect())


def test_common_group_is_counted_by_windows(spark):
    """A line of 16 words in many surroundings; some of them share more, up to whole windows."""
    import random

    rng = random.Random(4)
    line, tail = sentence(rng, 16), sentence(rng, 60)
    texts = [f"{sentence(rng, 30)} {line} {sentence(rng, 30) if i % 4 else ' '.join(tail.split()[:10 + i])}" for i in range(50)]
    made = spark.createDataFrame(list(enumerate(texts + texts[1:3])), "doc long, text string").repartition(3)
    found = {}
    for limit in (1, 10_000):
        rows = substring_dedup.repeated_windows(made, group_stretches=limit).distinct().collect()
        found[limit] = {(r["doc"], r["begin"] + k) for r in rows for k in range(64) if r["mask"] >> k & 1}
    words = [t.split() for t in texts + texts[1:3]]
    count = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = {(d, i) for d, w in enumerate(words) for i in range(len(w) - 34) if count[tuple(w[i:i + 35])] > 1}
    assert expected and found[1] == expected and found[10_000] == expected


def test_mix_meets_its_targets(docs):
    mixed = mixing.mix_sources(docs, (5, 2, 1), 1.5)
    rows = mixed.toPandas()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in docs.select("doc_id", "text").collect()}
    assert (rows["size"] == rows.doc_id.map(size)).all() and rows.copies.between(0, 2).all()
    sources = rows.assign(taken=rows["size"] * rows.copies).fillna({"source": "~"}).groupby("source").agg(
        total=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (sources.total == sources.source_size).all()
    assert sources.target.sum() == pytest.approx(1.5 * sources.total.sum())
    free = sources.target < 2 * sources.total * (1 - 1e-9)
    weights = np.array([5, 2, 5, 1])  # a, b, NULL, ä; in code-point order NULL is last and has the first weight again
    assert np.ptp((sources.target / weights)[free]) < 1e-6 * sources.target.max()
    assert ((sources.taken - sources.target).abs() <= 0.03 * sources.target + 3).all()
    again = mixing.mix_sources(docs.repartition(7), (5, 2, 1), 1.5).toPandas()
    assert dict(zip(again.doc_id, again.copies)) == dict(zip(rows.doc_id, rows.copies))
    repeated = mixing.repeat_documents(docs, (5, 2, 1), 1.5)
    assert repeated.columns == docs.columns and repeated.count() == rows.copies.sum()
    assert mixing.mix_sources(docs.limit(0), (5, 2, 1), 1.5).count() == 0


@pytest.mark.parametrize("block_rows", [4, 2048])
def test_linked_vectors(spark, block_rows):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    vectors = np.concatenate([base, base[:20] + 0.06 * rng.standard_normal((20, 16)), base[:5], 3 * base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 10 % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 16, 1), (102, [float("nan")] * 16, 1), (103, rows[0][1], None),
           (104, [None, 1.0], 1), (105, [1.0, 1.0], 1), (106, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    expected = groups(range(len(rows)), np.argwhere(linked).tolist())
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in
             embeddings.near_duplicate_vectors(frame, block_rows=block_rows).collect()}
    assert [found[i] for i in range(len(rows))] == [(int(linked[i].sum()), expected[i]) for i in range(len(rows))]
    assert all(found[r[0]] == (0, r[0]) for r in odd)


def test_large_label_is_compared_in_full(spark):
    vectors = np.random.default_rng(3).standard_normal((9000, 4)).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    expected = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = {r["vec_id"]: r["n_links"] for r in embeddings.near_duplicate_vectors(frame).collect()}
    assert [found[i] for i in range(len(vectors))] == expected.tolist()


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("Example.net", "/en/", "allow"), ("a.org", "/x/y", "block"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    cases = {
        "http://www.example.net/en/1?q=/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "HTTPS://EXAMPLE.NET/fr": ("example.net", "/fr", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.net/en/#/": ("notexample.net", "/en/", "net/", "block"),
        "http://b.a.org/x/yz": ("b.a.org", "/x/yz", "a.org/x/y", "block"),
        "http://b.a.org/x/": ("b.a.org", "/x/", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases] * 2, "url string, verdict string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == 2 * len(cases)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == cases
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_quality_rejects_noise_and_keeps_the_rest(spark):
    import random

    rng = random.Random(4)
    good = [(i, sentence(rng, 60) + ".", ["en", None][i % 2]) for i in range(60)]
    # Noise made up for the test: capitals with marks behind every word.
    noise = [(100 + i, " ".join(w.upper() + "%%%" for w in sentence(rng, 60).split()), "en") for i in range(10)]
    odd = [(200, None, "en"), (201, "", "xx"), (202, "lomi", "en")]
    docs = spark.createDataFrame(good + noise + odd, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(100, 0), (None, 1)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs, labels).collect()}
    assert [i for i, k in kept.items() if not k] == [i for i in kept if 100 <= i < 200]
    assert quality.keep_quality(docs, labels).columns == docs.columns
    assert quality.judge_quality(docs, labels.limit(0)).where("kept").count() == docs.count()


def test_quality_learns_from_all_trusted_documents_but_those_for_thresholds(spark, monkeypatch):
    learnt = []
    train = quality.train

    def watch(texts):
        learnt.extend(r["text"] for r in texts.select("text").collect())
        return train(texts)

    monkeypatch.setattr(quality, "train", watch)
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('number ', id) as text", "'en' as lang")
    docs = docs.union(docs.where("doc_id < 10"))
    quality.judge_quality(docs, spark.range(10_000).selectExpr("id as doc_id", "1 as quality"))
    unseen = spark.range(10_000).where(f"xxhash64(id) % {quality.UNSEEN} = 0").count()
    assert len(set(learnt)) == len(learnt) == 10_000 - unseen
    assert 4_500 < unseen < 5_500


def test_quality_model_probabilities_sum_to_one(spark):
    table, unknown = quality.train(spark.createDataFrame([("ab abc. b ab",), ("cab ba",)], "text string"))
    letters = [p for g, p in zip(table["gram"].to_pylist(), table["p"].to_pylist()) if len(g) == 1 and p is not None]
    nats, characters = quality.Surprise(table, unknown).of(["ab", " bb\n", None, " "])
    assert nats[0] < nats[1] and characters.tolist() == [3, 3, 0, 0]
    assert sum(np.exp(letters)) + np.exp(unknown) == pytest.approx(1.0)


def test_quality_rejects_repeated_ordinary_words(spark):
    import random

    rng = random.Random(5)
    words = sorted(set(sentence(rng, 40).split()))
    follow = {w: rng.sample([x for x in words if x != w], 3) for w in words}

    def text(length: int) -> str:
        out = [rng.choice(words)]
        while len(out) < length:
            out.append(rng.choice(follow[out[-1]]))
        return " ".join(out)

    # Junk made up for the test: one ordinary word over and over.
    junk = [(1000 + i, " ".join([w] * 60), "en") for i, w in enumerate(w for w in words if len(w) > 4)]
    docs = spark.createDataFrame([(i, text(80), "en") for i in range(300)] + junk, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs, labels).collect()}
    assert not any(kept[r[0]] for r in junk)
    assert sum(not kept[i] for i in range(300)) <= 6
