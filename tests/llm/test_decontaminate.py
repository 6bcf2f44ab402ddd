"""Hits equal those of a search for every window in every document."""

from __future__ import annotations

import random
import re

from cellwright.llm.decontaminate import drop_contaminated, find_benchmark_passages


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def searched(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(13, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for j in range(len(doc) - n + 1):
                if doc[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item_id) if item_id is not None else "")
    return len(doc), len(hit), sorted(found)


def test_equals_search_for_every_window(spark):
    rng = random.Random(2)
    vocabulary = ["a", "the", "Été", "x1", "no", "漢字"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.choice([3, 5, 12, 13, 14, 30]))) for i in range(12)]
    items += [(50, None), (51, ""), (52, "?!"), items[0], (None, text(20)), (53, items[3][1]), (54, "unheard")]
    docs = [(i, text(rng.choice([0, 4, 20, 60]))) for i in range(40)]
    docs += [(100 + i, text(5) + (item or "").upper() + text(9)) for i, (_, item) in enumerate(items)]
    docs += [(200, None), (201, ""), docs[3], (None, items[4][1])]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = find_benchmark_passages(df, benchmark, "doc_id", "text", "item_id", "text").collect()
    want = sorted((str(d), *searched(t, items)) for d, t in docs)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids) for r in got) == want
    kept = drop_contaminated(df, benchmark)
    clean = sorted(d for d, n, hit, _ in want if not (hit and 20 * hit >= n))
    assert kept.columns == df.columns and sorted(str(r.doc_id) for r in kept.collect()) == clean


def test_no_rows(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    assert [tuple(r) for r in find_benchmark_passages(df, none, "doc_id", "text", "item_id", "text").collect()] == [(1, 2, 0, [])]
    assert find_benchmark_passages(df.limit(0), none, "doc_id", "text", "item_id", "text").count() == 0


def test_clean_rows_stay_whatever_their_ids(spark):
    leak = " ".join(f"word{i}x" for i in range(20)).replace("0", "o")
    rows = [(1, "a clean text"), (1, leak), (None, "another clean one"), (None, leak + " end"), (2, leak), (3, None), (3, "a clean text"), (4, "")]
    df = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, bad string")
    kept = drop_contaminated(df, spark.createDataFrame([(9, leak)], "item_id int, text string"))
    assert kept.columns == df.columns
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted([rows[0], rows[2], rows[5], rows[6], rows[7]], key=str)
