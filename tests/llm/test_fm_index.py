"""The index finds exactly the runs that occur twice, as counting all runs does."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tokolytics.llm.fm_index import FMIndex


@pytest.mark.parametrize("seed", range(12))
def test_repeats_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    shortest = int(rng.integers(3, 9))
    base = rng.integers(0, 2 + 3 * seed, 60)
    sequences, copies = [], rng.integers(1, 3, 40)
    for _ in copies:
        # All runs of a sequence share a place, as stretches do.
        n = int(rng.integers(shortest, 2 * shortest))
        at = int(rng.integers(0, len(base) - n))
        sequence = base[at:at + n].copy()
        if rng.random() < 0.6:
            sequence[rng.integers(0, n)] = rng.integers(0, 40)
        sequences.append(sequence)
    lengths = np.array([len(s) for s in sequences])
    count = Counter()
    for s, n in zip(sequences, copies):
        for i in range(len(s) - shortest + 1):
            count[tuple(s[i:i + shortest])] += int(n)
    expected = [sum(1 << i for i in range(len(s) - shortest + 1) if count[tuple(s[i:i + shortest])] > 1)
                for s in sequences]
    index = FMIndex(np.concatenate(sequences), lengths, copies, int(lengths.max()))
    assert index.repeats(np.arange(len(sequences)), lengths, shortest).tolist() == expected
