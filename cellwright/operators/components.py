"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwright.operators.enrich import hot_key_join
from cellwright.session import new_output_path


def _point_to_least(edges: DataFrame) -> DataFrame:
    """For every ``u``, the least of it and its neighbours ``v``, beside each of its edges."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return hot_key_join(edges, least, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Least node reachable from each node that has an edge: columns ``node`` and ``component``.

    ``edges`` has two comparable columns ``u`` and ``v`` in either direction; rows with nulls
    and loops are ignored.  Neighbours are moved in turn to the least node around each node
    and to the least below it, until every component is a star.  A node's neighbours are
    never gathered in one place, and each round is written to the shared folder.
    """
    spark = edges.sparkSession
    folder, before, turn = new_output_path(spark, "components"), None, 0
    edges.select("u", "v").filter("u <> v").write.parquet(f"{folder}/edges")
    state = spark.read.parquet(f"{folder}/edges")
    while True:
        both = state.union(state.select("v", "u"))
        upward = _point_to_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        downward = _point_to_least(upward.filter("u <> v").distinct())
        moved = downward.select(F.col("v").alias("u"), F.col("m").alias("v")).union(downward.select("u", F.col("m").alias("v")))
        moved.filter("u <> v").distinct().write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before, turn = now, turn + 1
    roots = state.select(F.col("v").alias("u"), "v").distinct()
    return state.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
