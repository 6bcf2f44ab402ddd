"""Streaming jobs: arrival in several files, late rows, and a restart from the checkpoint."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cellwright.operators import cells as C
from cellwright.sources.cell_store import CELL_SCHEMA, load_history, read_store
from cellwright.streaming import cells as SC


def _split_by_time(df, folder, n_files, order_col):
    """Write ``df`` as ``n_files`` files in arrival order, each file a later slice."""
    ranked = df.withColumn("_slice", F.ntile(n_files).over(Window.orderBy(order_col)))
    for i in range(1, n_files + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(1, n_files + 1)]


def test_stream_of_cells_keeps_newest_after_restart(spark, odd, scratch):
    cells = spark.read.parquet(f"{odd}/company_cells.parquet")
    parts = _split_by_time(cells, f"{scratch}/staged", 3, F.rand(7))
    src = f"{scratch}/incoming"
    import shutil

    shutil.copytree(parts[0], f"{src}/a")
    kwargs = dict(out_dir=f"{scratch}/out", checkpoint=f"{scratch}/ckpt", source=f"{src}/*/*.parquet",
                  max_files_per_trigger=1)
    SC.stream_company_cells_latest(spark, odd, **kwargs)
    shutil.copytree(parts[1], f"{src}/b")
    shutil.copytree(parts[2], f"{src}/c")
    current = SC.stream_company_cells_latest(spark, odd, **kwargs)
    expected = C.latest_cells(cells)
    assert current.exceptAll(expected).count() == 0 and expected.exceptAll(current).count() == 0


def test_a_batch_writes_only_its_cells_and_can_be_replayed(spark, scratch):
    store = f"{scratch}/t"

    def cells(*rows):
        return spark.createDataFrame([(k, "info", "q", bytearray(v), ts) for k, v, ts in rows], CELL_SCHEMA)

    apply = SC.add_cells(spark, store)
    apply(cells(*((str(k), b"old", 2) for k in range(200))), 0)
    for _ in range(2):  # a restart may hand the same batch in again
        apply(cells(("7", b"new", 3), ("8", b"late", 1), ("7", b"new", 3)), 1)
        assert {r["row_key"]: bytes(r["value"]) for r in read_store(spark, store).collect()} == {str(k): b"new" if k == 7 else b"old" for k in range(200)}
    assert [(r["load"], r["rows_written"]) for r in load_history(spark, store).orderBy("load").collect()] == [(0, 200), (1, 2)]
