"""Running a function over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Columns of one batch, as Python lists or numpy arrays by name.
Columns = dict[str, object]


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a batch whose columns have exactly the schema's names, order and types."""
    return pa.RecordBatch.from_arrays(
        [x if isinstance(x := columns[f.name], pa.Array) else pa.array(x, type=f.type) for f in schema], schema=schema)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]], schema: str,
                barrier: bool = False) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns instead of record batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield record_batch(columns, arrow)

    return df.mapInArrow(run, schema, barrier)


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
