"""Joins with an aggregated side are split where one key holds most rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellwright.operators.components import connected_components
from cellwright.operators.enrich import hot_key_join, likely_among

#: Small limits, so that a small table has an overfull partition.
LIMITS = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
          "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.shuffle.partitions": "16"}


@pytest.fixture()
def small_limits(spark):
    before = {k: spark.conf.get(k) for k in LIMITS}
    for k, v in LIMITS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    df.count()
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_hot_key_is_split(spark, small_limits, scratch):
    spark.range(200_000, numPartitions=8).select(
        F.when(F.col("id") % 10 < 8, F.lit(-1)).otherwise(F.col("id")).alias("k"), F.rand(1).alias("x")).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    side = rows.groupBy("k").agg(F.count("*").alias("n"))
    split, plain = hot_key_join(rows, side, "k"), rows.join(side, "k")
    assert "skew=true" in final_plan(split) and "skew=true" not in final_plan(plain)
    assert split.columns == plain.columns and split.agg(F.sum("n")).first() == plain.agg(F.sum("n")).first()


def test_same_rows_as_a_plain_join(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (3, "d")], "k int, x string")
    right = spark.createDataFrame([(1, 10), (None, 20), (4, 40)], "k int, y int")
    for how in ("inner", "left", "left_anti", "left_semi"):
        assert sorted(hot_key_join(left, right, "k", how).collect(), key=str) == sorted(left.join(right, "k", how).collect(), key=str)


def test_components_around_a_hub(spark, small_limits):
    edges = spark.range(30_000).select(F.col("id").alias("u"), F.when(F.col("id") < 20_000, 7).otherwise(F.col("id") - 1).alias("v"))
    groups = connected_components(edges)
    assert groups.agg(F.count("*"), F.max("component")).first()[:] == (30_000, 0)


def test_filter_keeps_every_row_with_a_partner(spark):
    others = spark.range(0, 60_000, 3).select(F.col("id").alias("k"))
    df = spark.range(30_000).select("id", F.lit("x").alias("k"))
    kept = {r.id for r in likely_among(df, "id", others, "k").collect()}
    assert kept >= set(range(0, 30_000, 3)) and len(kept) < 10_200
    assert likely_among(df, "id", others, "k").columns == df.columns and likely_among(df, "id", others.limit(0), "k").count() == 0
