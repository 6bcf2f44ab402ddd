"""Writing results: overwrite and append, never over an input."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def _one_spelling(path: str) -> str:
    """``file:///x`` and ``file:/x`` are the same path; so is one with a slash at its end."""
    return re.sub("^file:/+", "file:/", path).rstrip("/")


def _check_not_input(df: DataFrame, path: str) -> None:
    """Refuse a target that holds, or is, a file that the plan reads, however its path is spelt."""
    hadoop = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    target = _one_spelling(files.makeQualified(hadoop).toString())
    for f in df.inputFiles():
        if f"{_one_spelling(unquote(f))}/".startswith(f"{target}/"):
            raise ValueError(f"refusing to overwrite {path}: the plan reads {f}")


def write_overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None, **options: str) -> None:
    """Replace the collection at ``path``; refuses a path that the plan itself reads."""
    _check_not_input(df, path)
    df.write.format(fmt).options(**options).mode("overwrite").save(path, partitionBy=partition_by)


def write_append(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Add rows to the collection at ``path``; existing files stay untouched."""
    df.write.format(fmt).options(**options).mode("append").save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet collection."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
