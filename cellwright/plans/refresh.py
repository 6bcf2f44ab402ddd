"""Bringing the enriched company collection up to date after new cells arrived.

Only companies that new cells can have altered are enriched again: those with new cells of their
own or in the phone store, and those that a person or e-mail check with new cells names now or
named before.  The collection on disk stays as it is; the new rows of companies that did change
are written beside it, and reading puts both together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions.text import utf8_text
from cellwright.plans.companies import STORES, enrich_stores
from cellwright.session import new_output_path, scratch_folder
from cellwright.sources.tables import read_table

#: 25 December 2022, in epoch milliseconds.
LAST_UPDATE = 1671926400000


def named_companies(cells: DataFrame, since: int, qualifiers: list[str]) -> DataFrame:
    """Companies (``row_key``) that records with new cells name in ``company_id`` now or did before."""
    cells = cells.filter((F.col("family") == "info") & F.col("qualifier").isin(qualifiers) & F.col("row_key").isNotNull())
    version, is_link = F.struct("ts", "value"), F.col("qualifier") == "company_id"
    links = cells.groupBy("row_key").agg(
        F.bool_or(F.col("ts") >= since).alias("touched"),
        F.max(F.when(is_link & (F.col("ts") < since), version)).alias("before"), F.max(F.when(is_link, version)).alias("after")).filter("touched")
    return links.select(F.explode(F.array("before.value", "after.value")).alias("value")).filter("value is not null").select(
        utf8_text(F.col("value")).alias("row_key"))


def touched_companies(company: DataFrame, person: DataFrame, email: DataFrame, phone: DataFrame, since: int) -> DataFrame:
    """Row keys of all companies whose enriched rows cells written from ``since`` on can have altered."""
    own = company.union(phone).filter(F.col("ts") >= since).select("row_key")
    return own.union(named_companies(person, since, ["company_id"])).union(named_companies(email, since, ["company_id", "is_valid"])).distinct()


def changed_companies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Companies whose rows differ between two enriched collections, with what became of them."""
    row = F.sha2(F.to_json(F.struct(*old.columns), {"ignoreNullFields": "false"}), 256).alias("row")
    both = old.select("id", row, "staff_status", F.lit(1).alias("old")).union(new.select("id", row, "staff_status", F.lit(0)))
    # equal rows are counted on either side first
    rows = both.groupBy("id", "row", "staff_status").agg(F.sum("old").alias("before"), F.sum(1 - F.col("old")).alias("after"))
    companies = rows.groupBy("id").agg(
        F.bool_or(F.col("before") != F.col("after")).alias("changed"), F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"),
        F.max(F.when(F.col("before") > 0, F.col("staff_status"))).alias("staff_before"), F.max(F.when(F.col("after") > 0, F.col("staff_status"))).alias("staff_after"))
    action = F.when(F.col("rows_before") == 0, "add").otherwise("replace").alias("action")
    return companies.filter("changed").select("id", action, "rows_before", "rows_after", "staff_before", "staff_after")


def refresh_company_collection(spark: SparkSession, tables_dir: str, since: int = LAST_UPDATE, tz: str = "UTC", out_dir: str | None = None) -> DataFrame:
    """Refresh the enriched collection with the cells written from ``since`` on and report which companies changed.

    Writes below ``out_dir`` the collection as it was before (``before``), the report (``changes``) and the
    new rows of the companies in it (``replaced``); ``refreshed_collection`` reads the result.
    """
    out = out_dir or new_output_path(spark, "company_collection")
    stores = [read_table(spark, tables_dir, table) for table in STORES]
    enrich_stores(*(cells.filter(F.col("ts") < since) for cells in stores), tz).write.parquet(f"{out}/before")
    before = spark.read.parquet(f"{out}/before")
    touched_companies(*stores, since).write.parquet(f"{out}/touched")
    touched = spark.read.parquet(f"{out}/touched")
    company, person, email, phone = stores
    old = before.join(touched, before["id"] == touched["row_key"], "left_semi")
    with scratch_folder(spark, "renewed_companies") as folder:
        enrich_stores(company.join(touched, "row_key", "left_semi"), person, email, phone.join(touched, "row_key", "left_semi"), tz).write.parquet(folder)
        new = spark.read.parquet(folder)
        changed_companies(old, new).write.parquet(f"{out}/changes")
        changes = spark.read.parquet(f"{out}/changes")
        new.join(changes, "id", "left_semi").write.parquet(f"{out}/replaced")
    return changes


def refreshed_collection(spark: SparkSession, out_dir: str) -> DataFrame:
    """The whole collection after a refresh: new rows of the companies that changed, old ones of the rest."""
    changes = spark.read.parquet(f"{out_dir}/changes").select("id")
    return spark.read.parquet(f"{out_dir}/before").join(changes, "id", "left_anti").unionByName(spark.read.parquet(f"{out_dir}/replaced"))
