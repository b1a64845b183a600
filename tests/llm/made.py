"""Small made-up corpora with copies, edits, shared passages, and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"
SYLLABLES = ["ka", "lo", "mi", "ter", "an", "su", "ro", "be", "din", "or"]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def corpus(count: int = 80, seed: int = 1) -> list[tuple]:
    """Rows for SCHEMA; its last column has a name that operators use themselves."""
    rng = random.Random(seed)
    passage = sentence(rng, 50)
    texts: list[str | None] = []
    for i in range(count):
        text = sentence(rng, rng.choice([3, 40, 120, 400]))
        if i % 7 == 3:
            text = texts[i - 2]  # an exact copy
        elif i % 7 == 5:
            words = texts[i - 1].split(" ")
            words[len(words) // 2] = "changed"
            text = " ".join(words)
        elif i % 7 == 6:
            text = f"{text}\n{passage}\t{sentence(rng, 20)}"
        texts.append(text)
    texts += ["", " \n ", "one", None, "ß É ñ x", "same " * 90, "a" * 30_000]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", "ä", None][i % 4], len(t or ""), "x") for i, t in enumerate(texts)]
    return rows + [rows[3]]  # a repeated row
