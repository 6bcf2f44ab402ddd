"""Close texts are those of comparing every pair by a plain edit distance."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cellwright.operators.fuzzy import close_texts, edit_distance
from tests.brute import swap_distance


def texts(seed, n):
    """Made-up texts: short ones over few letters, and long ones with a few errors."""
    rng = random.Random(seed)
    found = {"".join(rng.choices("ab漢😀", k=rng.randint(1, 8))) for _ in range(n)}
    base = random.Random(0)
    for length in (22, 24, 25, 26, 27, 60, 300):
        word = "".join(base.choices("abcdefgh", k=length))
        for _ in range(12):
            letters = list(word)
            for _ in range(rng.randint(0, 3)):
                i = rng.randrange(len(letters) - 1)
                letters[i:i + 2] = rng.choice([letters[i:i + 1], [*letters[i:i + 2], "x"], letters[i:i + 2][::-1], ["y", letters[i + 1]]])
            found.add("".join(letters))
    return sorted(found)


def test_all_close_pairs_are_found(spark):
    terms, vocabulary = texts(1, 60), texts(2, 90)
    got = close_texts(spark.createDataFrame([(t,) for t in terms], "t string"), spark.createDataFrame([(t,) for t in vocabulary], "t string")).collect()
    want = set()
    for a in terms:
        for b in vocabulary:
            allowed = 0 if len(a) <= 2 else 1 if len(a) <= 5 else 2
            if abs(len(a) - len(b)) <= allowed and (d := swap_distance(a, b)) <= allowed:
                want.add((a, b, d))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 200


def test_distances(spark):
    pairs = [("", ""), ("", "ab"), ("ab", ""), ("abc", ""), ("ca", "abc"), ("ab", "ba"), ("abcd", "badc"), ("a", "abc"), ("abc", "a"), (None, "a"), ("same", "same")]
    got = spark.createDataFrame(pairs, "a string, b string").withColumn("d", edit_distance(F.col("a"), F.col("b"))).collect()
    assert [r.d for r in got] == [d if a is not None and (d := swap_distance(a, b)) <= 2 else None for a, b in pairs]
