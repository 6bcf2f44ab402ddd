"""Places of rows in an order over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwright.session import new_output_path


def numbered(df: DataFrame, order: Sequence[Column], name: str = "number") -> DataFrame:
    """Every row with its place, from 0, in a stated order without ties.

    Rows are written in ranges of that order, so that no task sees more than one range; a row's
    place is its place in the range after all rows of the ranges before.
    """
    spark, path = df.sparkSession, new_output_path(df.sparkSession, "numbered")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    rows = spark.read.schema(f"{df.schema.toDDL()}, _range int").parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range
    before = rows.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return rows.withColumn("_place", place).join(before, "_range").select(*(f"`{c}`" for c in df.columns), (F.col("_before") + F.col("_place")).alias(name))
