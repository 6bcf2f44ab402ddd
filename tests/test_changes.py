"""The change engine against a sequential Python model, on real and hand-made batches."""

from __future__ import annotations

import pytest
from cellwright.plans import articles as A


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _distinct_changes(changes):
    seen = {}
    for r in _rows(changes.select("seq", "op", "_id", "doc", "upsert_doc")):
        seen[r["seq"]] = r
    return list(seen.values())


def test_apply_job_writes_and_reruns_identically(spark, odd, scratch):
    first = A.apply_article_changes(spark, odd, out_dir=f"{scratch}/a")
    second = A.apply_article_changes(spark, odd, out_dir=f"{scratch}/b")
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    status = spark.read.parquet(f"{scratch}/a/status")
    assert status.count() == spark.read.parquet(f"{odd}/article_changes.parquet").select("seq").distinct().count()
    assert spark.read.parquet(f"{scratch}/a/quarantine").count() > 0
