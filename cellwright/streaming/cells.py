"""Newest version of every cell, kept current while a cell table is read as a stream.

Each micro-batch is a load of its own into a cell store, which costs what its cells cost, however
large the store is.  Late cells need no memory of what came before, since reading the store
picks the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwright.operators.cells import latest_cells
from cellwright.session import new_output_path, shared_dir
from cellwright.sources.cell_store import CELL_SCHEMA, load_cells, read_store


def add_cells(spark: SparkSession, store: str):
    """A foreachBatch function that adds the newest cells of a batch to a store, once however often it is replayed."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        load_cells(spark, latest_cells(batch), store, name=f"batch {batch_id}")

    return apply


def stream_company_cells_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                checkpoint: str | None = None, source: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the company cells as a stream and keep a store of the current cells.

    Runs until the available input is processed and returns the current table.
    Restarting with the same ``checkpoint`` and ``out_dir`` resumes without loss.
    """
    out = out_dir or new_output_path(spark, "company_cells_latest")
    ckpt = checkpoint or f"{shared_dir(spark)}/cellwright/checkpoints/{out.rsplit('/', 1)[-1]}"
    reader = spark.readStream.schema(CELL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source is None:
        # A single-file table: a one-file glob keeps the stream to that file.
        reader = reader.option("basePath", tables_dir.rstrip("/"))
        source = f"{tables_dir.rstrip('/')}/company_cells.parque[t]"
    stream = reader.parquet(source)
    query = (
        stream.writeStream.option("checkpointLocation", ckpt)
        .foreachBatch(add_cells(spark, out))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_store(spark, out)
