"""Catalog tables bucketed by their key, which joins on that key read without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def create_if_absent(df: DataFrame, table: str, key: str, buckets: int, path: str) -> DataFrame:
    """The catalog table ``table``, written from ``df`` below ``path`` only if the catalog lacks it.

    Rows are dealt to ``buckets`` by ``key`` and sorted by it.  A join on the key leaves them where
    they are if there are at least as many buckets as shuffle partitions.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        df.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return spark.table(table)
