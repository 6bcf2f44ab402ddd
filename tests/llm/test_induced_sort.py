"""Suffix order, shared prefixes and repeats equal plain sorting and counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from cellwright.llm import induced_sort
from cellwright.llm.induced_sort import SuffixSorter, repeated_starts


def texts():
    rng = random.Random(1)
    yield from ([], [1], [1, 1, 1], [2, 1, 2, 1], [1, 2, 1, 2], [3, 3, 1, 1, 2, 2])
    for size in (2, 3, 20):
        for n in (10, 300, 3000):
            yield [rng.randint(1, size) for _ in range(n)]
    yield [1, 2, 3, 1, 1, 2] * 200
    yield [5] * 300 + [1] + [5] * 300 + [7]


@pytest.mark.parametrize("memory,batch", [(1 << 20, 1 << 16), (50, 7)])
def test_order_and_shared_prefixes(scratch, monkeypatch, memory, batch):
    monkeypatch.setattr(induced_sort, "IN_MEMORY", memory)
    monkeypatch.setattr(induced_sort, "BATCH", batch)
    for text in texts():
        text = [*text, 0]
        for width in (0, 8):
            parts = list(SuffixSorter(np.array(text), width, scratch).sorted_suffixes())[::-1]
            order = np.concatenate([half[0] for part in parts for half in part]).tolist()
            key = (lambda i: text[i:i + width]) if width else (lambda i: text[i:])
            assert sorted(order) == list(range(len(text)))
            assert [key(i) for i in order] == sorted(key(i) for i in range(len(text)))
            for part in parts if width else ():
                suffixes, shared = (np.concatenate(c).tolist() for c in zip(*part, strict=True))
                for a, b, n in zip(suffixes, suffixes[1:], shared[1:], strict=False):
                    same = next((k for k in range(width) if a + k >= len(text) or b + k >= len(text) or text[a + k] != text[b + k]), width)
                    assert n == same


def test_repeats(scratch):
    rng = random.Random(2)
    for alphabet in (b"a", b"ab", b"\0\1\xff", bytes(range(60))):
        strings = [bytes(rng.choice(alphabet) for _ in range(rng.randint(0, 60))) for _ in range(40)]
        strings += [s[3:] + b"x" for s in strings[:9]]
        for width in (1, 5, 20):
            seen = Counter(s[i:i + width] for s in strings for i in range(len(s) - width + 1))
            want = [i + width <= len(s) and seen[s[i:i + width]] > 1 for s in strings for i in range(len(s) + 1)]
            assert repeated_starts(strings, width, scratch).tolist() == want
