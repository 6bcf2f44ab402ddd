"""Reading tables from a folder of Parquet files, with row order when it matters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read as Parquet."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_row_order(df: DataFrame, name: str = "_row_order") -> DataFrame:
    """Add a struct that orders rows as stored: file path, then row position in the file.

    Taken from Parquet file metadata, so it is exact whatever the split layout.
    """
    return df.withColumn(
        name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    )
