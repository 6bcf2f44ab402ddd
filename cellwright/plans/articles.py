"""Article collection jobs: reading the export, key lookups and ordered change batches."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellwright.functions import json as J
from cellwright.functions.text import strip_controls
from cellwright.operators import changes as CH
from cellwright.operators import enrich as E
from cellwright.session import new_output_path
from cellwright.sources import documents as D
from cellwright.sources.sinks import write_append, write_overwrite
from cellwright.sources.tables import read_table

DEFAULT_STAMP_AT = _dt.datetime(2024, 1, 1, tzinfo=_dt.timezone.utc)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_docs")


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CH.prepare_changes(read_table(spark, tables_dir, "article_changes"))


def _flatten(final: DataFrame) -> DataFrame:
    return final.select("_id", *D.ARTICLE_FIELDS)


# ---------------------------------------------------------------- reading


def read_article_docs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed articles; unreadable documents are set aside with their key, and counts reported.

    Writes ``articles/``, ``quarantine/`` and a one-row ``report/`` (read, kept,
    quarantined) below ``out_dir``; returns the typed articles as written.
    """
    docs = _docs(spark, tables_dir)
    out = out_dir or new_output_path(spark, "read_article_docs")
    readable, counts = J.is_json_object(F.col("_source")), Observation()
    # counted while the articles are written
    counted = docs.observe(counts, F.count("*").alias("read"), F.count_if(readable).alias("kept"))
    write_overwrite(D.typed_articles(counted), f"{out}/articles")
    write_overwrite(docs.filter(~readable).select("_id", "_source", "_version"), f"{out}/quarantine")
    read, kept = counts.get["read"], counts.get["kept"]
    write_overwrite(spark.createDataFrame([(read, kept, read - kept)], "read long, kept long, quarantined long"), f"{out}/report")
    return spark.read.parquet(f"{out}/articles")


def article_field_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw documents as (``_id``, field map) pairs, without a schema."""
    return D.doc_scan_raw(_docs(spark, tables_dir))


def articles_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed articles rendered back into JSON documents, NULL fields left out."""
    t = D.typed_articles(_docs(spark, tables_dir))
    fields = [c for c in D.ARTICLE_FIELDS]
    return t.select("_id", J.rows_to_json(*fields).alias("doc"))


def change_payloads_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change payloads as typed fields, with the member names each payload sets."""
    return CH.change_payload_rows(_changes(spark, tables_dir))


def max_article_id_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest numeric value of the free-text ``id`` member, as a double."""
    docs = _docs(spark, tables_dir).filter(J.is_json_object(F.col("_source")))
    p = J.parse_members(F.col("_source"), ["id"])
    return E.max_metric(docs, J.as_decimal_number(p["id"]), "max_id")


# ---------------------------------------------------------------- lookups


def multi_get_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One answer per lookup request, with title, author and version for hits."""
    docs = _docs(spark, tables_dir)
    p = J.parse_members(F.col("_source"), ["title", "author"])
    bodies = docs.select("_id", J.as_string(p["title"]).alias("title"), J.as_string(p["author"]).alias("author"), "_version")
    requests = read_table(spark, tables_dir, "article_lookups").select("lookup_id", "_id")
    got = E.multi_get(requests, bodies)
    return got.select("lookup_id", "_id", "found", "title", "author", "_version")


def article_keys_exist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct requested key, whether the article exists (bodies are not read)."""
    return E.keys_exist(read_table(spark, tables_dir, "article_lookups"), _docs(spark, tables_dir).select("_id"))


def stamp_articles(spark: SparkSession, tables_dir: str, suffix: str = " [updated]",
                   at: _dt.datetime = DEFAULT_STAMP_AT) -> DataFrame:
    """Append ``suffix`` to the title of requested articles and stamp them with ``at``."""
    docs = _docs(spark, tables_dir)
    p = J.parse_members(F.col("_source"), ["title"])
    titles = docs.select("_id", J.as_string(p["title"]).alias("title"))
    wanted = read_table(spark, tables_dir, "article_lookups").select(F.col("_id").alias("_req")).filter(
        F.col("_req").isNotNull()).distinct()
    j = titles.join(wanted, titles["_id"] == wanted["_req"], "left")
    hit = F.col("_req").isNotNull()
    micros = int(at.timestamp() * 1_000_000)
    return j.select(
        "_id",
        F.when(hit, F.concat(F.col("title"), F.lit(suffix))).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.timestamp_micros(F.lit(micros))).alias("stamped_at"),
    )


# ---------------------------------------------------------------- change batches


def _apply(spark: SparkSession, tables_dir: str, ops, block_size: int) -> tuple[DataFrame, DataFrame]:
    prepared = _changes(spark, tables_dir)
    base = D.doc_scan(_docs(spark, tables_dir))
    final = CH.final_documents(base, CH.valid_changes(prepared, ops), block_size=block_size)
    return _flatten(final), prepared


def _write_collection(spark: SparkSession, df: DataFrame, out: str) -> DataFrame:
    write_overwrite(df, f"{out}/collection")
    return spark.read.parquet(f"{out}/collection")


def apply_article_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          block_size: int = CH.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Apply the whole batch in order; writes the collection, the per-change status and the invalid changes."""
    final, prepared = _apply(spark, tables_dir, CH.OPS, block_size)
    out = out_dir or new_output_path(spark, "apply_article_changes")
    docs = _docs(spark, tables_dir)
    write_overwrite(CH.change_status(docs, prepared, block_size), f"{out}/status")
    write_overwrite(prepared.filter(F.col("reason").isNotNull()).drop("op_norm"), f"{out}/quarantine")
    return _write_collection(spark, final, out)


def article_change_status(spark: SparkSession, tables_dir: str, block_size: int = CH.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The outcome of every distinct change of the batch."""
    return CH.change_status(_docs(spark, tables_dir), _changes(spark, tables_dir), block_size)


def compact_article_changes(spark: SparkSession, tables_dir: str, block_size: int = CH.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The valid changes that still matter for the final collection."""
    return CH.compact_changes(_changes(spark, tables_dir), block_size)


def put_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 block_size: int = CH.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Apply only the puts: each replaces or creates its key's whole document."""
    final, _ = _apply(spark, tables_dir, ("put",), block_size)
    return _write_collection(spark, final, out_dir or new_output_path(spark, "put_articles"))


def patch_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   block_size: int = CH.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Apply only the patches; writes the ``seq`` of each patch whose key was missing."""
    final, prepared = _apply(spark, tables_dir, ("patch",), block_size)
    out = out_dir or new_output_path(spark, "patch_articles")
    status = CH.change_status(_docs(spark, tables_dir), prepared, block_size, ops=("patch",))
    write_overwrite(status.filter(F.col("status") == "document_missing").select("seq", "_id"), f"{out}/document_missing")
    return _write_collection(spark, final, out)


def upsert_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    block_size: int = CH.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Apply only the upserts: patch present keys, create missing ones from ``upsert_doc``."""
    final, _ = _apply(spark, tables_dir, ("upsert",), block_size)
    return _write_collection(spark, final, out_dir or new_output_path(spark, "upsert_articles"))


def delete_articles(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    block_size: int = CH.DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Apply only the deletes: remove present keys."""
    final, _ = _apply(spark, tables_dir, ("delete",), block_size)
    return _write_collection(spark, final, out_dir or new_output_path(spark, "delete_articles"))


def validate_article_changes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes that cannot be applied, with the first failing reason; valid ones go to a clean folder."""
    prepared = _changes(spark, tables_dir)
    out = out_dir or new_output_path(spark, "validate_article_changes")
    write_overwrite(prepared.filter(F.col("reason").isNull()).drop("reason", "op_norm"), f"{out}/clean")
    write_overwrite(prepared.filter(F.col("reason").isNotNull()).select("seq", "_id", "op", "reason"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def append_article_puts(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append the documents of put changes to a collection folder without checking keys.

    With no ``target_dir``, a new collection is first made from ``article_docs``.
    Existing files of the target are never rewritten.
    """
    target = target_dir
    if target is None:
        target = new_output_path(spark, "append_article_puts")
        write_overwrite(_docs(spark, tables_dir).select("_id", "_source", "_version"), target)
    changes = read_table(spark, tables_dir, "article_changes").select("seq", "op", "_id", "doc").distinct()
    puts = changes.filter((F.lower(strip_controls(F.col("op"))) == "put") & F.col("doc").isNotNull())
    write_append(puts.select("_id", F.col("doc").alias("_source"), F.lit(1).cast("long").alias("_version")), target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over tables registered under their names; the tests compare them with the jobs.

VALIDATE_ARTICLE_CHANGES_SQL = r"""
WITH c AS (SELECT DISTINCT seq, op, _id, doc, upsert_doc FROM article_changes),
     n AS (SELECT *, lower(regexp_replace(op, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS o,
                  CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS doc_ok,
                  CASE WHEN json_valid(upsert_doc) THEN json_type(upsert_doc) = 'OBJECT' ELSE false END AS up_ok
           FROM c)
SELECT seq, _id, op,
       CASE WHEN _id IS NULL THEN 'null_id'
            WHEN o IS NULL OR o NOT IN ('put', 'patch', 'upsert', 'delete') THEN 'bad_op'
            ELSE 'bad_payload' END AS reason
FROM n
WHERE _id IS NULL OR o IS NULL OR o NOT IN ('put', 'patch', 'upsert', 'delete')
   OR (o IN ('put', 'patch', 'upsert') AND NOT doc_ok) OR (o = 'upsert' AND NOT up_ok)
"""

ARTICLE_KEYS_EXIST_SQL = """
SELECT DISTINCT l._id, l._id IN (SELECT _id FROM article_docs) AS "exists"
FROM article_lookups l
WHERE l._id IS NOT NULL
"""

MULTI_GET_ARTICLES_SQL = """
SELECT l.lookup_id, l._id, d._id IS NOT NULL AS found,
       CASE WHEN json_type(d._source, '$.title') = 'VARCHAR' THEN json_extract_string(d._source, '$.title') END AS title,
       CASE WHEN json_type(d._source, '$.author') = 'VARCHAR' THEN json_extract_string(d._source, '$.author') END AS author,
       d._version
FROM article_lookups l
LEFT JOIN (SELECT _id, CASE WHEN json_valid(_source) THEN _source END AS _source, _version FROM article_docs) d
  ON d._id = l._id
"""
