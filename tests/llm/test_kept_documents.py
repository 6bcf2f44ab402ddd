"""A text that several documents share outlives both removing copies and cutting repeated passages."""

from __future__ import annotations

import random

from cellwright.llm.ngram_join import keep_one_of_each_group
from cellwright.llm.suffix_dedup import drop_repeated_passages


def test_one_of_each_group_survives(spark):
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(60)) for _ in range(5))
    rows = [(5, a), (5, a), (None, a), (None, b), (None, b), (None, b + " more"), (9, c), (None, c), (2, c + " more"),
            (4, d), (4, e), (None, None), (7, None)]
    df = spark.createDataFrame([(*row, {"k": 1}) for row in rows], "doc_id long, text string, tags map<string, int>").repartition(3)
    left = drop_repeated_passages(keep_one_of_each_group(df))
    assert left.schema == df.schema
    got = [(r.doc_id, r.text) for r in left.collect()]
    of_b = [row for row in got if row[1] and row[1].startswith(b)]
    assert len(of_b) == 1 and of_b[0][0] is None
    assert sorted((row for row in got if row not in of_b), key=str) == sorted(
        [(5, a), (2, c + " more"), (4, d), (4, e), (None, None), (7, None)], key=str)
