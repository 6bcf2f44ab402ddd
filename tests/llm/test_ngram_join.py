"""Groups equal those of comparing every pair of documents."""

from __future__ import annotations

import random
import re

import pytest

from cellwright.llm import ngram_join
from cellwright.llm.ngram_join import keep_one_of_each_group, similar_groups
from cellwright.operators.components import connected_components


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def compared(docs, n, percent):
    sets, group = [shingles(t, n) for _, t in docs], {i: i for i, _ in docs}
    for a, (i, _) in enumerate(docs):
        for b, (j, _) in enumerate(docs[:a]):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(s), group[i]) for (i, _), s in zip(docs, sets, strict=True)}


def corpus(seed):
    """Made-up texts: edited copies of a few long and short ones, and texts over very few words."""
    rng = random.Random(seed)
    docs = [None, "", " \n", "one", "One", "one two", "one two three", "x y x y x y x y x y"]
    for length in (9, 12, 31, 60, 150, 700):
        base = [f"w{rng.randint(0, 4000)}" for _ in range(length)]
        docs.append(" ".join(base))
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                copy[rng.randrange(length)] = f"e{rng.randint(0, 3)}"
            docs.append(" ".join(copy[:rng.choice([length, length - 1])]))
    docs += [" ".join(rng.choice("abc") for _ in range(rng.randint(5, 80))) for _ in range(80)]
    rng.shuffle(docs)
    return [(3 * i + 1, text) for i, text in enumerate(docs)]


@pytest.mark.parametrize("words,percent,frequent,block", [(3, 90, 16, 2_000_000), (5, 80, 2, 3000), (1, 90, 1, 2_000_000)])
def test_equals_comparing_all_pairs(spark, monkeypatch, words, percent, frequent, block):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    docs = corpus(words)
    df = spark.createDataFrame([(*d, 1, "k") for d in docs], "doc_id long, text string, n int, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df, "doc_id", "text", words, percent).collect()}
    assert got == compared(docs, words, percent)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    df = spark.createDataFrame([(5, text), (5, text), (None, text), (9, text + " more"), (7, None), (8, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similar_groups(df, "doc_id", "text").collect())
    assert got == [("5", 26, 5), ("5", 26, 5), ("7", 0, 7), ("8", 0, 8), ("9", 27, 5), ("None", 26, None)]
    assert sorted(str(r.doc_id) for r in keep_one_of_each_group(df).collect()) == ["5", "7", "8"]
    assert similar_groups(df.limit(0), "doc_id", "text").count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (7, 7), (None, 3), (99, 100)]
    got = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(99, 99), (100, 99)]
