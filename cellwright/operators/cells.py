"""Wide-column cells: newest versions, tables from cells and cells from tables.

A cell frame has the columns ``row_key string, family string, qualifier string,
value binary, ts long``.  The current value of a (row_key, family, qualifier) is
the row with the greatest ``ts``; equal ``ts`` go to the greater value in unsigned
byte order.  Both choices are a single ``max`` over ``struct(ts, value)``, which
Spark aggregates partially before the shuffle, so a row key with millions of
versions is reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwright.functions.text import is_utf8, utf8_text

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "ts"]
# Up to this many qualifiers are decoded by one conditional aggregate (one shuffle);
# wider tables first collapse versions, then gather a bounded map per row key.
NARROW_DECODE = 8
CELL_KEY = ["row_key", "family", "qualifier"]


def _newest(cond: Column | None = None) -> Column:
    version = F.struct(F.col("ts"), F.col("value"))
    return F.max(version if cond is None else F.when(cond, version))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Keep the current version of every cell (repeated rows change nothing)."""
    return (
        cells.groupBy(*CELL_KEY)
        .agg(_newest().alias("_v"))
        .select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.ts").alias("ts"))
    )


def cells_to_table(
    cells: DataFrame,
    qualifiers: Sequence[str],
    family: str = "info",
    decode: str | Mapping[str, str] = "text",
    key: str = "row_key",
    only_with_cells: bool = False,
) -> DataFrame:
    """One row per row key with a column per qualifier holding its current value.

    ``decode='text'`` turns bytes into UTF-8 text (invalid sequences become U+FFFD);
    ``'binary'`` keeps the bytes, and ``'int'`` and ``'long'`` read big-endian numbers of
    4 and 8 bytes.  A mapping decodes each qualifier its own way, as text where it names
    none.  Absent cells are NULL.  Every row key of the
    input appears, even one with none of the qualifiers, unless ``only_with_cells``
    is set, in which case cells of other qualifiers are filtered out at the scan.

    Versions are first collapsed per cell (partially, before the shuffle); then
    each row key gathers its current cells of the wanted qualifiers into a map.
    That list is bounded by the number of qualifiers, whatever the key's history.
    """
    wanted = (F.col("family") == family) & F.col("qualifier").isin(list(qualifiers))
    if only_with_cells:
        cells = cells.filter(wanted)
    kinds = {q: decode if isinstance(decode, str) else decode.get(q, "text") for q in qualifiers}
    if len(qualifiers) <= NARROW_DECODE:
        # Few columns: one aggregation keyed on the row key, a conditional newest version per column.
        aggs = [_newest((F.col("family") == family) & (F.col("qualifier") == q)).alias(q) for q in qualifiers]
        table = cells.groupBy(F.col("row_key").alias(key)).agg(*aggs)
        return table.select(key, *[DECODERS[kinds[q]](F.col(f"`{q}`.value")).alias(q) for q in qualifiers])
    current = latest_cells(cells)
    entries = F.collect_list(F.when(wanted, F.struct(F.col("qualifier"), F.col("value"))))
    table = current.groupBy(F.col("row_key").alias(key)).agg(F.map_from_entries(entries).alias("_cells"))
    return table.select(key, *[DECODERS[kinds[q]](F.col("_cells")[q]).alias(q) for q in qualifiers])


_ENCODABLE = (T.StringType, T.IntegerType, T.LongType)


def encode_value(col: Column, dtype: T.DataType) -> Column:
    """Bytes of a value: UTF-8 text, or 4/8-byte big-endian two's complement numbers."""
    if isinstance(dtype, T.StringType):
        return F.encode(col, "UTF-8")
    if isinstance(dtype, T.IntegerType):
        return F.unhex(F.right(F.lpad(F.hex(col), 16, "0"), F.lit(8)))
    if isinstance(dtype, T.LongType):
        return F.unhex(F.lpad(F.hex(col), 16, "0"))
    raise TypeError(f"cells hold text, int or long values, not {dtype.simpleString()}")


def decode_long(value: Column) -> Column:
    """An 8-byte big-endian two's complement value as a long."""
    return F.conv(F.hex(value), 16, -10).cast("long")


def decode_int(value: Column) -> Column:
    """A 4-byte big-endian two's complement value as an int."""
    unsigned = F.conv(F.hex(value), 16, 10).cast("long")
    return F.shiftright(F.shiftleft(unsigned, 32), 32).cast("int")


DECODERS = {"text": utf8_text, "binary": lambda value: value, "int": decode_int, "long": decode_long}


def check_cell_schema(df: DataFrame, key: str) -> list[str]:
    """Validate a table before loading it as cells; returns the value columns by name.

    The key must be text and every other column text, int or long.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if key not in fields:
        raise ValueError(f"no key column {key!r}")
    if not isinstance(fields[key], T.StringType):
        raise TypeError(f"the row key must be text, not {fields[key].simpleString()}")
    bad = [f"{n} {t.simpleString()}" for n, t in fields.items() if n != key and not isinstance(t, _ENCODABLE)]
    if bad:
        raise TypeError("cannot encode columns as cells: " + ", ".join(bad))
    return sorted(n for n in fields if n != key)


def table_to_cells(df: DataFrame, key: str, family: str, ts: Column | int) -> DataFrame:
    """One cell per non-NULL value of every non-key column, qualifier = column name.

    Columns are encoded by type before they are stacked, so mixed types load
    together.  NULL writes no cell; an empty string does.
    """
    columns = check_cell_schema(df, key)
    types = {f.name: f.dataType for f in df.schema.fields}
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("qualifier"), encode_value(F.col(f"`{c}`"), types[c]).alias("value"))
                for c in columns
            ]
        )
    )
    ts_col = ts if isinstance(ts, Column) else F.lit(ts).cast("long")
    return (
        df.select(F.col(key).alias("row_key"), stacked)
        .filter(F.col("value").isNotNull())
        .select("row_key", F.lit(family).alias("family"), "qualifier", "value", ts_col.alias("ts"))
    )


def merge_cells(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new cells over a store: the newest ``ts`` wins per cell, other cells survive."""
    return latest_cells(existing.select(*CELL_COLUMNS).unionByName(incoming.select(*CELL_COLUMNS)))


def replace_cells(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new cells over a store so that incoming cells win whatever their ``ts``."""
    kept = existing.join(incoming.select(*CELL_KEY).distinct(), CELL_KEY, "left_anti")
    return kept.select(*CELL_COLUMNS).unionByName(incoming.select(*CELL_COLUMNS))


def sort_cells_for_export(cells: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort cells by row key, family, qualifier (unsigned byte order).

    Written out, part files in name order followed by rows in file order give the
    globally sorted sequence that bulk hand-offs expect.
    """
    key = [F.col(c).asc() for c in CELL_KEY]
    ranged = cells.repartitionByRange(num_partitions, *key) if num_partitions else cells.repartitionByRange(*key)
    return ranged.sortWithinPartitions(*key)


def checked_cells(cells: DataFrame, known_qualifiers: Sequence[str], family: str = "info") -> DataFrame:
    """Every distinct cell with ``reasons``, the list of checks that it failed."""
    reasons = F.array(
        F.when(F.col("family") != family, F.lit("other_family")),
        F.when((F.col("family") == family) & ~F.col("qualifier").isin(list(known_qualifiers)), F.lit("unknown_qualifier")),
        F.when(~is_utf8(F.col("value")), F.lit("not_utf8")),
    )
    return cells.select(*CELL_COLUMNS).distinct().withColumn("reasons", F.array_compact(reasons))


def packed_cells(df: DataFrame, key: Column, parts: Sequence[Column], family: str, qualifier: str, ts: int, sep: str = ":") -> DataFrame:
    """One cell per row whose value joins ``parts`` with ``sep``; NULL parts count as empty.

    Nothing is escaped, so a separator inside a part is kept as is.
    """
    joined = F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts])
    return df.select(
        key.alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.encode(joined, "UTF-8").alias("value"),
        F.lit(ts).cast("long").alias("ts"),
    )


def last_written_wins(cells: DataFrame, order: Column, key: Sequence[str] = CELL_KEY) -> DataFrame:
    """Keep, per cell key, the cell whose ``order`` is greatest (e.g. the later input line)."""
    pick = F.max_by(F.struct(*[F.col(c) for c in CELL_COLUMNS if c not in key]), order)
    agg = cells.groupBy(*key).agg(pick.alias("_c"))
    return agg.select(*key, "_c.*").select(*CELL_COLUMNS)
