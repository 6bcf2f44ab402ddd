"""Where jobs may write: the shared folder the cluster names for checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and default outputs below this folder, so
    that every executor can read them and lost executors do not lose them.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path and sc.master.startswith("local"):
        # On a local master every executor runs on this machine, so a local folder is shared.
        path = tempfile.mkdtemp(prefix="cellwright-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder below the shared folder for one job's output."""
    return f"{shared_dir(spark)}/cellwright/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder for tables that only the steps within read; it is removed after them."""
    path = new_output_path(spark, name)
    try:
        yield path
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
