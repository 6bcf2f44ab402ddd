"""Loading tables and text feeds into wide-column cell stores, and exporting them sorted.

Loads into one store add up: each adds only its own cells, and reading picks the current ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions import json as J
from cellwright.operators import cells as C
from cellwright.plans.companies import COMPANY_QUALIFIERS, DEFAULT_LOAD_TS, company_numbers_with_default, decode_company_table
from cellwright.session import new_output_path
from cellwright.sources.cell_store import load_cells, load_history, read_store
from cellwright.sources.lines import delimited_ingest, field, split_fields
from cellwright.sources.sinks import write_overwrite
from cellwright.sources.tables import read_table, with_row_order


def write_sorted_cells(cells: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write cells range-partitioned and sorted, so file order then row order is key order."""
    write_overwrite(C.sort_cells_for_export(cells, num_partitions), path)


def _article_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "article_docs").filter(J.is_json_object(F.col("_source")))
    p = J.parse_members(F.col("_source"), ["catid", "author", "id", "title", "classify", "view_count"])
    return docs.select(
        "_id",
        *[J.as_string(p[f]).alias(f) for f in ["catid", "author", "id", "title"]],
        J.as_integer(p["classify"], "int").alias("classify"),
        J.as_integer(p["view_count"], "bigint").alias("view_count"),
    )


def bulk_load_article_cells(spark: SparkSession, tables_dir: str, load_ts: int = DEFAULT_LOAD_TS,
                            store: str | None = None) -> DataFrame:
    """Load readable articles as typed cells (text, 4-byte int, 8-byte long) into a store."""
    cells = C.table_to_cells(_article_source(spark, tables_dir), "_id", "info", load_ts)
    return load_cells(spark, cells, store or new_output_path(spark, "article_cells"))


def recode_company_cells(spark: SparkSession, tables_dir: str, load_ts: int = DEFAULT_LOAD_TS,
                         store: str | None = None) -> DataFrame:
    """Write the decoded company table back as text cells; decoding them again gives the table."""
    cells = C.table_to_cells(decode_company_table(spark, tables_dir), "row_key", "info", load_ts)
    return load_cells(spark, cells, store or new_output_path(spark, "company_text_cells"))


#: How the cells of the combined company store are read back.
COMPANY_STORE_TYPES = {"obj_name": "text", "tel": "text", "source": "text", "is_delete": "int", "sort_long": "long",
                       "status": "long", "total_employees": "int"}


def _current_info_cells(spark: SparkSession, tables_dir: str, table: str, qualifiers: list[str], ts: int) -> DataFrame:
    cells = read_table(spark, tables_dir, table).filter((F.col("family") == "info") & F.col("qualifier").isin(qualifiers))
    return C.latest_cells(cells).withColumn("ts", F.lit(ts).cast("long"))


def build_company_store(spark: SparkSession, tables_dir: str, load_ts: int = DEFAULT_LOAD_TS,
                        store: str | None = None) -> DataFrame:
    """Load company text, then phones, then cleaned numbers into one store and read it as a typed table.

    A company keeps its own phone where the phone store has none.  The returned table reads
    the store's files, so its ``inputFiles()`` tell where a store without a given path is.
    """
    store = store or new_output_path(spark, "company_store")
    load_cells(spark, _current_info_cells(spark, tables_dir, "company_cells", ["obj_name", "tel", "sort_long", "status"], load_ts), store)
    load_cells(spark, _current_info_cells(spark, tables_dir, "phone_cells", ["tel", "source"], load_ts + 1), store)
    load_cells(spark, C.table_to_cells(company_numbers_with_default(spark, tables_dir), "row_key", "info", load_ts + 2), store)
    return C.cells_to_table(read_store(spark, store), list(COMPANY_STORE_TYPES), decode=COMPANY_STORE_TYPES)


#: Beginnings of 2020, 2021 and 2022, in epoch milliseconds.
YEARS = (1577836800000, 1609459200000, 1640995200000)


def load_company_history(spark: SparkSession, tables_dir: str, cuts: Sequence[int] = YEARS, store: str | None = None) -> DataFrame:
    """Load the company cells in one load per span of write time and report what each changed.

    ``cuts`` are ascending; a cut belongs to the span that it begins.  Every load is named by its
    span, so repeating a run on the same ``store`` adds nothing.  Without a given ``store`` the
    files that ``load_history`` reads tell where it is: see ``inputFiles()`` of the returned table.
    """
    store = store or new_output_path(spark, "company_history")
    cells = read_table(spark, tables_dir, "company_cells").select(*C.CELL_COLUMNS).distinct()
    spans = {
        f"{start} to {end}": (F.lit(True) if start is None else F.col("ts") >= start) & (F.lit(True) if end is None else F.col("ts") < end)
        for start, end in zip([None, *cuts], [*cuts, None], strict=True)}
    load_cells(spark, cells, store, parts=spans)
    return load_history(spark, store).select(
        (F.col("load") + 1).cast("int").alias("load"), "rows_written", F.col("new_row_keys").alias("new_companies"), "new_cells", "changed_cells",
        F.col("row_keys").alias("companies"), "cells")


def lines_to_cells(lines: DataFrame, delimiter: str, qualifiers: list[str], ts: int) -> DataFrame:
    """``key,<q1>,<q2>...`` lines to one text cell per present field; the later line wins."""
    ordered = with_row_order(lines)
    parts = split_fields(F.col("value"), delimiter)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(q).alias("qualifier"), field(parts, i + 2).alias("text")) for i, q in enumerate(qualifiers)
    ]))
    cells = ordered.select(field(parts, 1).alias("row_key"), "_row_order", stacked).filter(F.col("text").isNotNull())
    cells = cells.select(
        "row_key", F.lit("info").alias("family"), "qualifier",
        F.encode(F.col("text"), "UTF-8").alias("value"), F.lit(ts).cast("long").alias("ts"), "_row_order",
    )
    return C.last_written_wins(cells, F.col("_row_order"))


def contact_lines_to_cells(spark: SparkSession, tables_dir: str, load_ts: int = DEFAULT_LOAD_TS,
                           store: str | None = None) -> DataFrame:
    """Contact lines ``key,name,age`` as name and age cells, merged into a store (new cells win)."""
    cells = lines_to_cells(read_table(spark, tables_dir, "contact_lines"), ",", ["name", "age"], load_ts)
    return load_cells(spark, cells, store or new_output_path(spark, "contact_cells"), incoming_wins=True)


def parse_contact_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact feed as positional fields key, name and age, with the field count."""
    return delimited_ingest(read_table(spark, tables_dir, "contact_lines"), ",", ["key", "name", "age"])


def company_packed_cells(spark: SparkSession, tables_dir: str, load_ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """One ``info:info`` cell per company: name and registered capital joined by ':'."""
    t = C.cells_to_table(read_table(spark, tables_dir, "company_cells"), ["obj_name", "registered_capital"])
    return C.packed_cells(t, F.col("row_key"), [F.col("obj_name"), F.col("registered_capital")], "info", "info", load_ts)


def deal_lines_to_cells(spark: SparkSession, tables_dir: str, load_ts: int = DEFAULT_LOAD_TS) -> DataFrame:
    """'@'-separated deals as one packed cell per site + company code; the later line wins."""
    lines = with_row_order(read_table(spark, tables_dir, "deal_lines"))
    parts = split_fields(F.col("value"), "@")
    keyed = lines.filter(F.size(parts) >= 2).withColumn("_key", F.concat(field(parts, 1), field(parts, 2)))
    ordered = keyed.select("_key", "_row_order", *[field(parts, i).alias(f"f{i}") for i in range(3, 7)])
    cells = ordered.select(
        F.col("_key").alias("row_key"), F.lit("info").alias("family"), F.lit("info").alias("qualifier"),
        F.encode(F.concat_ws(":", *[F.coalesce(F.col(f"f{i}"), F.lit("")) for i in range(3, 7)]), "UTF-8").alias("value"),
        F.lit(load_ts).cast("long").alias("ts"), "_row_order",
    )
    return C.last_written_wins(cells, F.col("_row_order"))


def sorted_company_cell_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               num_partitions: int | None = None) -> DataFrame:
    """Current company cells written as files sorted by row key, family and qualifier."""
    out = out_dir or new_output_path(spark, "company_cell_export")
    write_sorted_cells(C.latest_cells(read_table(spark, tables_dir, "company_cells")), out, num_partitions)
    return spark.read.parquet(out).orderBy(*C.CELL_KEY)


def merge_phone_cells(spark: SparkSession, tables_dir: str, load_ts: int = DEFAULT_LOAD_TS,
                      out_dir: str | None = None) -> DataFrame:
    """The company store with the phone store's current cells merged in at ``load_ts``."""
    company = read_table(spark, tables_dir, "company_cells")
    phones = C.latest_cells(read_table(spark, tables_dir, "phone_cells")).withColumn("ts", F.lit(load_ts).cast("long"))
    out = out_dir or new_output_path(spark, "merged_phone_cells")
    write_sorted_cells(C.merge_cells(company, phones), out)
    return spark.read.parquet(out)


def quarantine_bad_company_cells(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells that do not fit the company schema, one row per failed check with its reason.

    Failing cells go to ``quarantine/`` and the distinct passing cells to ``clean/``.
    """
    cells = read_table(spark, tables_dir, "company_cells")
    checked = C.checked_cells(cells, COMPANY_QUALIFIERS)
    out = out_dir or new_output_path(spark, "company_cell_checks")
    write_overwrite(checked.select(*C.CELL_COLUMNS, F.explode("reasons").alias("reason")), f"{out}/quarantine")
    write_overwrite(checked.filter(F.size("reasons") == 0).drop("reasons"), f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


# Reference SQL (DuckDB dialect) for the positional parse, compared with it in the tests.
PARSE_CONTACT_LINES_SQL = """
SELECT string_split(value, ',')[1] AS key, string_split(value, ',')[2] AS name,
       string_split(value, ',')[3] AS age, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM contact_lines
"""

COMPANY_PACKED_CELLS_SQL = """
SELECT row_key, 'info' AS family, 'info' AS qualifier,
       encode(coalesce(obj_name, '') || ':' || coalesce(registered_capital, '')) AS value,
       CAST(1735689600000 AS BIGINT) AS ts
FROM (SELECT row_key,
             max(CASE WHEN family = 'info' AND qualifier = 'obj_name' THEN decode(value) END) AS obj_name,
             max(CASE WHEN family = 'info' AND qualifier = 'registered_capital' THEN decode(value) END)
               AS registered_capital
      FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
            FROM company_cells)
      WHERE rn = 1
      GROUP BY row_key)
"""
