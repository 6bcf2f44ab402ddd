"""Measures equal plain counts, and the cascade's order never changes a verdict."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from cellwright.llm.quality import RULES, Measures, apply_quality_rules, judge, order_rules

NAMES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def texts():
    rng = random.Random(3)
    yield from (None, "", " \n\t", "a", "a a a a", "é|漢 \x1f \x85x\n\n é|漢 \x1f \x85x", "one line\r\none line\r\n")
    for n in (10, 60, 400):
        for size in (2, 8, 5000):
            yield "".join(rng.choice("abcdé#")[:1] * rng.randint(1, 9) + str(rng.randint(0, size)) + rng.choice(" \n") for _ in range(n))


def test_measures_and_verdicts(spark):
    rows = [(i, text, i) for i, text in enumerate(texts())]
    df = spark.createDataFrame([*rows, rows[-1], (None, "x", 0)], "doc_id long, text string, n_words int")
    got = apply_quality_rules(df, "doc_id", "text", measures=NAMES).collect()
    assert len(got) == len(rows) + 2
    by_id = dict((r[0], r[1]) for r in rows) | {None: "x"}
    for row in got:
        assert tuple(row[name] for name in NAMES) == counted(by_id[row.doc_id])
    assert apply_quality_rules(df.limit(0), "doc_id", "text").count() == 0


def test_order_does_not_matter():
    for text in texts():
        assert len({judge(Measures(text), order) is None for order in itertools.permutations(RULES)}) == 1


def test_useless_rules_come_last():
    good = " ".join(f"word{i}" for i in range(100))
    assert order_rules([good, "short"] * 20)[0].name == "too_short"
