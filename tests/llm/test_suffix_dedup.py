"""What is removed equals what counting every passage in every text removes."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from cellwright.llm import suffix_dedup
from cellwright.llm.suffix_dedup import drop_repeated_passages, remove_repeated


def counted(texts, width):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = {j for i in range(len(d) - width + 1) if seen[d[i:i + width]] > 1 for j in range(i, i + width)}
        spans = sum(j - 1 not in gone for j in gone)
        out.append((len(gone), spans, bytes(b for j, b in enumerate(d) if j not in gone)))
    return out


def made_up():
    """Made-up texts with copies, shared passages, runs of one character and short periods."""
    rng = random.Random(7)

    def prose(n):
        return "".join(rng.choice("abcdefghijklmnop é漢") for _ in range(n))

    shared = [prose(n) for n in (19, 20, 21, 60, 300)]
    texts = [None, "", "short", "x" * 19, "y" * 21, "z" * 90, "ab" * 40, prose(30) + "q" * 30, "q" * 25 + prose(30)]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(rng.randint(0, 50)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))))
    return texts + texts[10:20] + [texts[12]] * 5


def test_equals_counting(spark):
    texts = made_up()
    rows = [(i if i % 9 else None, i, text, "k") for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, n int, text string, repeats string").repartition(3)
    for width in (20, 3):
        got = {r.n: (sum(s.end - s.begin for s in r.repeats.removed), len(r.repeats.removed), bytes(r.repeats.kept))
               for r in remove_repeated(df, "text", width).collect()}
        assert [got[i] for i in range(len(texts))] == counted(texts, width)
    assert remove_repeated(df.limit(0), "text").count() == 0


def test_documents_keep_their_columns(spark):
    rng = random.Random(1)
    shared, own = ("".join(rng.choice("abcdefgh ") for _ in range(400)) for _ in range(2))
    df = spark.createDataFrame([(1, own + shared, 800, "a"), (2, "é" + shared, 401, "b"), (3, shared, 400, "c"), (4, None, None, None), (4, "", 0, "")],
                               "doc_id long, text string, n_chars int, removed string")
    left = drop_repeated_passages(df)
    assert left.schema == df.schema
    assert sorted((r.doc_id, r.text or "", r.n_chars or 0) for r in left.collect()) == [(1, own, 400), (2, "é", 1), (4, "", 0), (4, "", 0)]
    assert left.filter(F.col("text").isNull()).count() == 1


def test_a_passage_in_most_texts_is_not_sorted_in_one_place(spark, monkeypatch):
    rng = random.Random(5)
    common = "".join(rng.choice("abcdefgh") for _ in range(30))
    texts = ["".join(rng.choice("ijklmnop") for _ in range(40)) + common + "".join(rng.choice("ijklmnop") for _ in range(40)) for _ in range(300)]
    texts += texts[:3] + ["é" + common]
    largest, covered = [], suffix_dedup._covered

    def measured(snippets, passage, places):
        size = F.sum(F.octet_length("snippet")).alias("size")
        largest.append(snippets.groupBy(F.pmod("key", F.lit(places))).agg(size).agg(F.max("size")).first()[0] or 0)
        return covered(snippets, passage, places)

    monkeypatch.setattr(suffix_dedup, "_covered", measured)
    monkeypatch.setattr(suffix_dedup, "KEY_BYTES", 1000, raising=False)
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    for width in (20, 45):
        got = {r.n: (sum(s.end - s.begin for s in r.repeats.removed), len(r.repeats.removed), bytes(r.repeats.kept))
               for r in remove_repeated(df, "text", width).collect()}
        assert [got[i] for i in range(len(texts))] == counted(texts, width)
    assert largest[-1] < 1000  # at 45, only windows around the common passage draw much text
