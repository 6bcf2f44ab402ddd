"""Divergences equal those of exact whole-number arithmetic over all terms and pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cellwright.llm import source_divergence
from cellwright.llm.source_divergence import compare_corpus_sources, compare_sources


def compared(rows, min_docs, top):
    found, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, with_term in docs.items():
        kept = sorted(t for t, n in with_term.items() if n >= min_docs)
        groups = {s: c for (of, s), c in found.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        q = shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum((p[s][t] - p[o][t])**2 // p[o][t] for t in kept), o) for o in groups if o != s]
            terms = [((p[s][t] - q[t])**2 // q[t], t) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:last]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("sources,terms,held", [(32, 8192, 10**6), (2, 5, 3)])
def test_equals_plain_arithmetic(spark, monkeypatch, sources, terms, held):
    for name, value in (("SOURCES", sources), ("TERMS", terms), ("HELD", held)):
        monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(5)
    words = ["The", "the", "été", "Été", "漢字", "a1b", "x-y", "of", *(f"w{c}{d}" for c in "abcdefgh" for d in "xyz")]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["web", "Books", "é", None, "", "z"]), " ".join(rng.choices(words, k=rng.choice([0, 2, 30])))) for _ in range(150)]
    rows += [("de", "only", "once upon"), ("de", "two", None), ("en", "silent", None), ("en", "silent", "12 !"), ("it", "one", "a a a")]
    df = spark.createDataFrame([(*row, "x") for row in rows], "lang string, source string, text string, term string").repartition(3)
    got = compare_sources(df, "lang", "source", "text", top=4)
    assert sorted(map(tuple, got.collect())) == compared(rows, 3, 4)
    assert compare_sources(df.limit(0), "lang", "source", "text").count() == 0


def test_corpus(spark, odd):
    rows = [(r.lang, r.source, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    assert sorted(map(tuple, compare_corpus_sources(spark, odd).collect())) == compared(rows, 3, 200)
