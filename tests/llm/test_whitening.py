"""Whitened vectors agree with exact fractions and with the plain covariance of distinct vectors."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from cellwright.llm.whitening import whiten, whiten_corpus


def modelled(rows):
    """Whole vectors of the usable rows, and the distinct ones."""
    kept = {i: tuple(math.floor(256 * float(c)) for c in v) for i, v in rows if v and all(c is not None and math.isfinite(c) for c in v)}
    return kept, sorted(set(kept.values()))


def check(got, rows, components):
    kept, fit = modelled(rows)
    n, sums = len(fit), [sum(column) for column in zip(*fit, strict=True)]
    x = np.array([[float(Fraction(n * a - s, n)) for a, s in zip(v, sums, strict=True)] for v in fit])
    covariance = x.T @ x / n
    values, axes = np.linalg.eigh(covariance)
    by_row = defaultdict(dict)
    for r in got:
        by_row[r.vec_id][r.component] = r
    assert set(by_row) == set(kept) and all(sorted(c) == list(range(1, components + 1)) for c in by_row.values())
    for k in range(1, components + 1):
        axis, value = axes[:, -k], values[-k]
        want = {i: float((np.array(v) - np.array([s / n for s in sums])) @ axis / math.sqrt(value)) for i, v in kept.items()}
        top = max(want, key=lambda i: abs(want[i]))
        sign = math.copysign(1, want[top] * by_row[top][k].whitened)
        for i, v in kept.items():
            r = by_row[i][k]
            assert r.whitened == pytest.approx(sign * want[i], abs=1e-7) and r.n == n
            assert r.deviation == sum((n * a - s)**2 for a, s in zip(v, sums, strict=True))
            assert r.explained == pytest.approx(value / np.trace(covariance), rel=1e-9) and r.identity_error < 1e-9


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(0, 1, 6) * [5, 3, 2, 1, 1, 0.5] + 7).tolist()) for i in range(60)]
    rows += [(100 + i, rows[3][1]) for i in range(9)] + [(200, None), (201, [1.0, None] * 3), (202, [math.nan] * 6), (203, [math.inf] * 6)]
    df = spark.createDataFrame([(*row, "k") for row in rows] + [(300, [1.0, 2.0], "short"), (301, [], "empty")], "vec_id long, v array<double>, n string")
    check(whiten(df.repartition(3), "vec_id", "v", components=3).collect(), rows, 3)


def test_vast_entries_and_no_variance(spark):
    rows = [(1, [1e300, 0.0]), (2, [-1e300, 1.0]), (3, [3e9, 1.0])]
    got = whiten(spark.createDataFrame(rows, "vec_id int, v array<double>"), "vec_id", "v").collect()
    assert len(got) == 6 and all(r.deviation is None and r.n == 3 for r in got)
    same = whiten(spark.createDataFrame([(1, [0.5, 2.0]), (None, [0.5, 2.0])], "vec_id int, v array<float>"), "vec_id", "v").collect()
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same} == {
        (i, k, 1, 0, None, 0.0, 0.0) for i in (1, None) for k in (1, 2)}
    assert whiten(spark.createDataFrame([(1, None)], "vec_id int, v array<float>"), "vec_id", "v").count() == 0


def test_corpus(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    kept, _ = modelled(rows)
    got = [r for r in whiten_corpus(spark, odd).collect() if r.vec_id is not None]
    repeated = {i for i, _ in rows if sum(j == i for j, _ in rows) > 1}
    assert {r.vec_id for r in got} == {i for i in kept if i is not None} and got[0].n == len(set(map(str, modelled(list(enumerate(v for _, v in rows)))[1])))
    assert max(r.identity_error for r in got) < 1e-6 and len([r for r in got if r.vec_id not in repeated]) == 4 * len([i for i in kept if i is not None and i not in repeated])
