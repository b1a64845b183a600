"""Operators against brute-force versions on small frames built here (odd rows included)."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tokolytics.functions.numeric import pct, round_ratio
from tokolytics.operators.cooccurrence import pair_counts, partner_counts
from tokolytics.operators.rules import match_aliases, match_like_rules, match_prefix_rules
from tokolytics.operators.profile import content_digest
from tokolytics.operators.ranking import with_running_sums
from tokolytics.operators.similarity import similar_pairs


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


NAMES = [
    ("A", "Kota Bandung"), ("A", "Kota Bandng"), ("A", "Kab. Bandung"), ("A", "KOTA BANDUNG"),
    ("A", "Bandung"), ("A", ""), ("A", "x"), ("A", "xy"), ("A", None), ("A", "Kota Bandung"),
    ("B", "Kota Bandung"), ("B", "Kota Bogor"), ("B", "Kota Bogr"), ("B", "Bogor "), ("B", "Ñgawi"),
    ("B", "Ngawi"), ("B", "abc"), ("B", "cab"), ("B", "bca"), (None, "Surabaya"), (None, "Surabya"),
]


@pytest.mark.parametrize("k", [1, 2, 3])
def test_similar_pairs_equals_all_pairs_check(spark, k):
    df = spark.createDataFrame(NAMES, "block string, name string")
    got = {(r.block, r.name_a, r.name_b, r.distance) for r in similar_pairs(df, "name", k, ["block"]).collect()}
    want = set()
    blocks: dict = {}
    for block, name in NAMES:
        if name is not None and block is not None:
            blocks.setdefault(block, set()).add(name)
    for block, names in blocks.items():
        for a, b in itertools.combinations(sorted(names), 2):
            d = levenshtein(a, b)
            if d <= k:
                want.add((block, a, b, d))
    assert got == want


SETS = [["a", "b"], ["a", "b"], ["a", "b", "c"], ["c"], [], ["b", "c"], ["a", "b"], ["d", "e", "f", "g"]]


def test_pair_counts_equals_per_order_expansion(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(SETS)], "order_id int, items array<string>")
    got = {(r.item_a, r.item_b): r.orders for r in pair_counts(df, "items").collect()}
    want = Counter(p for s in SETS for p in itertools.combinations(sorted(s), 2))
    assert got == dict(want)
    partners = {(r.item, r.partner): r.orders for r in partner_counts(df, "items").collect()}
    assert partners == {**dict(want), **{(b, a): n for (a, b), n in want.items()}}


def test_match_aliases_lowest_id_wins(spark):
    aliases = spark.createDataFrame([
        (1, "COD", False, "COD"), (2, "cod", True, "COD-folded"), (3, "shopeepay", True, "ShopeePay"),
        (0, "ShopeePay", False, "Exact-first"), (4, "Kartu", False, "Card")],
        "alias_id int, alias_text string, ignore_case boolean, metode_pembayaran string")
    values = spark.createDataFrame([("COD",), ("cod",), ("CoD",), ("ShopeePay",), ("SHOPEEPAY",), ("kartu",), (None,)],
                                   "m string")
    got = {r.m: r.metode_pembayaran for r in match_aliases(values, "m", aliases, "alias_text", "ignore_case",
                                                          "alias_id", "metode_pembayaran").collect()}
    assert got == {"COD": "COD", "cod": "COD-folded", "CoD": "COD-folded", "ShopeePay": "Exact-first",
                   "SHOPEEPAY": "ShopeePay"}


def test_match_prefix_rules(spark):
    rules = spark.createDataFrame([
        (1, "Dibatalkan oleh Pembeli", "prefix", "Pembeli"), (2, "Dibatalkan", "prefix", "Lain"),
        (3, "Tidak dibatalkan", "exact", "Tidak"), (0, "Dibatalkan oleh Pembeli. Alasan: x", "exact", "X")],
        "rule_id int, detail_text string, match_kind string, label string")
    values = spark.createDataFrame([("Dibatalkan oleh Pembeli. Alasan: x",), ("Dibatalkan oleh Pembeli",),
                                    ("Dibatalkan sistem",), ("Tidak dibatalkan",), ("Tidak dibatalkan lagi",),
                                    ("",), (None,)], "t string")
    got = {r.t: r.label for r in match_prefix_rules(values, "t", rules, "detail_text", "match_kind",
                                                   "rule_id", "label").collect()}
    assert got == {"Dibatalkan oleh Pembeli. Alasan: x": "X", "Dibatalkan oleh Pembeli": "Pembeli",
                   "Dibatalkan sistem": "Lain", "Tidak dibatalkan": "Tidak"}


def _like(text: str, pattern: str) -> bool:
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.fullmatch(rx, text, flags=re.S) is not None


def test_match_like_rules_equals_first_matching_rule(spark):
    rules = [
        ("courier", 1, 1, "%J&T%", "J&T"), ("courier", 2, 2, "%SiCepat%", "SiCepat"), ("courier", 3, 3, "%", "Other"),
        ("tier", 1, 4, "%Hemat%", "Hemat"), ("tier", 1, 5, "%Reg_ler%", "Regular"), ("tier", 2, 6, "Instant%", "Instant"),
        ("tier", 3, 7, "%_%", "Any"),
    ]
    texts = ["J&T Express", "SiCepat Hemat", "Reguler (Cashless)", "Regular", "Instant Kurir", "", "50%_off", "j&t"]
    rdf = spark.createDataFrame(rules, "rule_kind string, priority int, rule_id int, like_pattern string, label string")
    vdf = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {(r.t, r.rule_kind): r.label for r in match_like_rules(
        vdf, "t", rdf, "like_pattern", ["priority", "rule_id"], "label", ["rule_kind"]).collect()}
    want = {}
    for t in texts:
        for kind in ("courier", "tier"):
            hits = sorted((p, i, lab) for k, p, i, pat, lab in rules if k == kind and _like(t, pat))
            if hits:
                want[(t, kind)] = hits[0][2]
    assert got == want


def _half_away(x: Fraction, digits: int) -> float:
    scaled = abs(x) * 10 ** digits
    q = int(scaled + Fraction(1, 2))
    return float((q if x >= 0 else -q) / Fraction(10 ** digits))


def test_round_ratio_is_exact_half_away_from_zero(spark):
    pairs = [(23, 4000), (1, 8), (-1, 8), (5, 2), (-5, 2), (2, 3), (1, 0), (None, 3), (7, None),
             (123456789, 1000), (1, -8), (0, 5), (575, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [(r.p, r.r0, r.r2) for r in df.select(
        pct(F.col("n"), F.col("d")).alias("p"), round_ratio(F.col("n"), F.col("d"), 0).alias("r0"),
        round_ratio(F.col("n"), F.col("d"), 2).alias("r2")).collect()]
    want = []
    for n, d in pairs:
        if n is None or d in (None, 0):
            want.append((None, None, None))
        else:
            f = Fraction(n, d)
            want.append((_half_away(100 * f, 2), _half_away(f, 0), _half_away(f, 2)))
    assert got == want


def test_rules_match_long_texts(spark):
    # Long texts made up for the test.
    texts = ["x" * 5000 + "J&T" + "y" * 5000, "ab" * 4000]
    values = spark.createDataFrame([(t,) for t in texts], "t string")
    like = spark.createDataFrame([(1, "%J&T%", "J&T"), (2, "ab%", "AB")], "rule_id int, pattern string, label string")
    found = match_like_rules(values, "t", like, "pattern", ["rule_id"], "label").collect()
    assert {r["t"]: r["label"] for r in found} == dict(zip(texts, ["J&T", "AB"]))
    assert match_like_rules(values, "t", like.limit(0), "pattern", ["rule_id"], "label").count() == 0


@pytest.mark.parametrize("k", [1, 2, 3])
def test_pairs_found_by_pieces_equal_all_pairs(spark, k):
    # Names made up for the test, close to each other, of 0 to 9 characters; here even the shortest count as long.
    rng = random.Random(k)
    names = sorted({"".join(rng.choices("abß", k=rng.randint(0, 9))) for _ in range(150)})
    df = spark.createDataFrame([(n,) for n in names], "name string")
    want = {(a, b, levenshtein(a, b)) for i, a in enumerate(names) for b in names[i + 1:] if levenshtein(a, b) <= k}
    for long_name in (0, 5):
        assert {tuple(r) for r in similar_pairs(df, "name", k, long_name=long_name).collect()} == want


def test_very_long_names_are_compared(spark):
    rng = random.Random(1)
    base = ["".join(rng.choices("abcdefgh ", k=1000)) for _ in range(20)]
    edited = [b[:400] + "x" + b[401:700] + b[701:] for b in base]
    df = spark.createDataFrame([(n,) for n in base + edited], "name string")
    assert {(r.name_a, r.name_b, r.distance) for r in similar_pairs(df, "name", 3).collect()} == {
        (min(a, b), max(a, b), 2) for a, b in zip(base, edited)}


def test_pairs_of_large_sets(spark):
    sets = [[f"i{n:05d}" for n in range(2000)], ["i00001", "i00002"], ["i00001", "i00002", "i00003"], ["i00001"]]
    df = spark.createDataFrame([(s,) for s in sets], "items array<string>")
    small = spark.createDataFrame([(s[:4],) for s in sets], "items array<string>")
    want = {tuple(r) for r in pair_counts(small, "items").collect()}
    assert {tuple(r) for r in pair_counts(small, "items", large_set=2).collect()} == want
    found = pair_counts(df, "items")
    assert found.count() == 2000 * 1999 // 2
    assert found.where("item_a = 'i00001' and item_b = 'i00002'").first()["orders"] == 3


def test_running_sums_over_ranges(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(0, 9), rng.choice([None, -3, 5, 10 ** 12])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, place int, value long").repartition(7)
    found = with_running_sums(df, [F.desc("place"), F.asc("id")], {"total": F.col("value"), "rank": F.lit(1)}).collect()
    total, want = None, {}
    for rank, (i, _, value) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        total = total if value is None else (total or 0) + value
        want[i] = (total, rank)
    assert {r["id"]: (r["total"], r["rank"]) for r in found} == want
    assert with_running_sums(df.limit(0), [F.asc("id")], {"rank": F.lit(1)}).collect() == []


def test_digest_tells_contents_apart(spark):
    digest = lambda rows: tuple(content_digest(spark.createDataFrame(rows, "a string, b string").repartition(3)).first())
    rows = [("x", None), (None, "x"), ("y", "z"), ("y", "z")]
    assert digest(rows) == digest(rows[::-1])
    for other in ([("x", None), ("x", None), *rows[2:]], rows[:3], [*rows[:3], ("z", "y")], []):
        assert digest(other) != digest(rows)
