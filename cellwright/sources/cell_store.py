"""Cell stores that loads only add to.

A store is a folder.  Every load writes its own cells below ``cells``, sorted by row key, family and
qualifier, and then adds one row to ``loads``; nothing written earlier is touched.  Readers see
the cells of finished loads only and pick the current version of each.  A load that fails
leaves files that nobody reads, and it can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwright.operators import cells as C
from cellwright.sources.sinks import path_exists

CELL_SCHEMA = "row_key string, family string, qualifier string, value binary, ts bigint"
LOAD_SCHEMA = "load bigint, attempt string, overrides boolean, restarts boolean, name string"


def finished_loads(spark: SparkSession, store: str) -> DataFrame:
    """The loads that readers of a store need: all since the latest compaction, one row each."""
    loads = spark.read.schema(LOAD_SCHEMA).parquet(f"{store}/loads") if path_exists(spark, f"{store}/loads") else spark.createDataFrame([], LOAD_SCHEMA)
    start = loads.filter("restarts").agg(F.coalesce(F.max("load"), F.lit(0)).alias("start")).scalar()
    return loads.filter(F.col("load") >= start)


def _path(load: object) -> str:
    return f"load={load['load']}/overrides={str(load['overrides']).lower()}/attempt={load['attempt']}"


def stored_cells(spark: SparkSession, store: str) -> DataFrame:
    """Every cell of the finished loads as written, with its ``load`` and whether that ``overrides``."""
    paths = [f"{store}/cells/{_path(load)}" for load in finished_loads(spark, store).collect()]
    schema = f"{CELL_SCHEMA}, load bigint, overrides boolean, attempt string"
    read = spark.read.schema(schema).option("basePath", f"{store}/cells").parquet(*paths) if paths else spark.createDataFrame([], schema)
    return read.drop("attempt")


def load_cells(spark: SparkSession, cells: DataFrame, store: str, incoming_wins: bool = False, name: str | None = None,
               restarts: bool = False, parts: Mapping[str, Column] | None = None) -> DataFrame:
    """Add cells to a store, created if absent, and return those of this load.

    For a cell that the store has already the newest ``ts`` wins, or the incoming cell when
    ``incoming_wins``.  A load whose ``name`` the store has already is not repeated.  Loads into
    one store must follow each other.

    ``parts`` makes several loads in turn of one pass over the cells: each name takes the cells that
    meet its condition and none before it.  Cells that meet none are left out.
    """
    loads = spark.read.schema(LOAD_SCHEMA).parquet(f"{store}/loads") if path_exists(spark, f"{store}/loads") else None
    names = [name] if parts is None else list(parts)
    done = {load["name"]: load for load in loads.filter(F.col("name").isin(names)).collect()} if loads else {}
    missing = [n for n in names if n not in done]
    if missing:
        first, attempt = 0 if loads is None else loads.agg(F.max("load")).first()[0] + 1, uuid.uuid4().hex
        new = {n: {"load": i, "attempt": attempt, "overrides": incoming_wins, "restarts": restarts, "name": n} for i, n in enumerate(missing, first)}
        if parts is None:
            C.sort_cells_for_export(cells.select(*C.CELL_COLUMNS)).write.parquet(f"{store}/cells/{_path(new[name])}")
        else:
            _write_parts(cells, store, {n: parts[n] for n in missing}, new)
        spark.createDataFrame([tuple(load.values()) for load in new.values()], LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/loads")
        done |= new
    return spark.read.schema(CELL_SCHEMA).parquet(*(f"{store}/cells/{_path(done[n])}" for n in names))


def _write_parts(cells: DataFrame, store: str, parts: Mapping[str, Column], loads: Mapping[str, dict]) -> None:
    """Write the cells of several loads, each to its own folder and sorted there."""
    load = F.coalesce(*(F.when(condition, F.lit(loads[n]["load"])) for n, condition in parts.items()))
    own = next(iter(loads.values()))
    order = ["load", *C.CELL_KEY]
    cells.select(*C.CELL_COLUMNS, load.alias("load")).filter("load is not null").repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"overrides": F.lit(own["overrides"]), "attempt": F.lit(own["attempt"])}).write.mode("append").partitionBy("load", "overrides", "attempt").parquet(f"{store}/cells")
    for empty in loads.values():
        if not path_exists(cells.sparkSession, path := f"{store}/cells/{_path(empty)}"):
            cells.sparkSession.createDataFrame([], CELL_SCHEMA).write.parquet(path)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current cells of a store; none if nothing was loaded yet."""
    cells = stored_cells(spark, store)
    if not finished_loads(spark, store).filter("overrides").isEmpty():
        # one row for each cell and load meets here
        cells = cells.groupBy(*C.CELL_KEY, "load", "overrides").agg(F.max(F.struct("ts", "value")).alias("v")).select(*C.CELL_KEY, "load", "overrides", "v.*")
        since = F.max(F.when(F.col("overrides"), F.col("load"))).over(Window.partitionBy(*C.CELL_KEY))
        cells = cells.withColumn("since", since).filter("since is null or load >= since")
    return C.latest_cells(cells)


def compact_store(spark: SparkSession, store: str) -> None:
    """Write the current cells as a load of its own, from which readers start; earlier files stay."""
    load_cells(spark, read_store(spark, store), store, restarts=True)


def load_history(spark: SparkSession, store: str) -> DataFrame:
    """What every load since the latest compaction changed, in one pass over the store.

    Columns: ``load``; ``rows_written``; ``new_row_keys`` and ``new_cells``, which the store lacked before;
    ``changed_cells``, whose current value differs after the load; ``row_keys`` and ``cells`` after it.
    """
    version = F.struct("ts", "value")
    steps = stored_cells(spark, store).groupBy(*C.CELL_KEY, "load", "overrides").agg(F.max(version).alias("v"), F.count("*").alias("n")).repartition("row_key")
    in_turn = Window.partitionBy(*C.CELL_KEY).orderBy("load")
    # the version that is current after a load is the newest since the last load that overrode the cell
    steps = steps.withColumn("since", F.coalesce(F.max(F.when(F.col("overrides"), F.col("load"))).over(in_turn), F.lit(-1)))
    steps = steps.withColumn("now", F.max("v").over(Window.partitionBy(*C.CELL_KEY, "since").orderBy("load"))["value"])
    steps = steps.withColumn("before", F.lag("now").over(in_turn)).withColumn(
        "place", F.row_number().over(Window.partitionBy("row_key").orderBy("load", "family", "qualifier")))
    changes = steps.groupBy("load").agg(
        F.sum("n").alias("rows_written"), F.count_if(F.col("place") == 1).alias("new_row_keys"),
        F.count_if(F.col("before").isNull()).alias("new_cells"), F.count_if(F.col("before") != F.col("now")).alias("changed_cells"))
    so_far = Window.orderBy("load").rowsBetween(Window.unboundedPreceding, 0)  # one row for each load
    return finished_loads(spark, store).select("load").join(changes, "load", "left").fillna(0).select(
        "*", F.sum("new_row_keys").over(so_far).alias("row_keys"), F.sum("new_cells").over(so_far).alias("cells"))
