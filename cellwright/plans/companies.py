"""Company enrichment jobs over the wide-column stores.

The company store holds one logical record per row key as cells in family
``info``; the person and e-mail check stores link to companies through their
``company_id`` cell, and the phone store is keyed by the company row key.
The flagship, :func:`enrich_entities`, decodes the company cells, left-joins
the de-duplicated person links, e-mail verdicts and phones on the row key,
cleans numbers and the founding date, and derives ``staff_status``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.functions import dates
from cellwright.functions.json import rows_to_json
from cellwright.functions.numbers import cast_with_default, epoch_or_zero
from cellwright.functions.text import strip_controls
from cellwright.operators import cells as C
from cellwright.operators import enrich as E
from cellwright.session import new_output_path
from cellwright.sources.bucketed import create_if_absent
from cellwright.sources.sinks import write_overwrite
from cellwright.sources.tables import read_table

# The 111 qualifiers of a company record in family "info", in record order.
COMPANY_QUALIFIERS = """
id address address_new apply_date apply_location apply_man apply_num apply_pub_num apply_type
brand brand_location brand_name brand_num brand_register_num brand_time brand_type brief business_model
business_type c_url c_url2 c_url_new c_url_status_new city company_dynamic_time company_dynamic_title
company_mainMarket company_num company_state country country_code country_code_iso country_code_iso2
country_region custom_status district industry_id domain_status email facebook fax financing
financing_investor financing_value img_src_keyword img_url_keyword importExport instagram
investments_abroad_amount investments_abroad_investor investments_abroad_time is_delete kw
legal_proceedings_accused legal_proceedings_accuser legal_proceedings_event legal_proceedings_time
legend_person legend_person_title linkedin linkedin_status logo logo_src_keyword logo_url_keyword
main_products main_status markers marketing_annual_marketing_appraisement
marketing_annual_marketing_turnover marketing_estimated_value marketing_retained_profits
marketing_the_tax_credit_rating media_status new_address obj_name patent_expiration_date patent_name
person_status postcode_keyword process_version province published_date
qualification_certificate_expire_time qualification_certificate_img qualification_certificate_name
qualification_certificate_start_time recruitment_information_job_type
recruitment_information_number_of_people recruitment_information_post_desc
recruitment_information_post_name recruitment_information_update_time recruitment_information_work_place
register_id registered_capital share_aggregate_market_value share_eps share_pe sort_long status street
tel tel_new the_enterprise_referred_to_as total_employees total_employees_new total_revenue twitter
vocation year_established year_established_new youtube
""".split()

# The person and e-mail check records.
PERSON_QUALIFIERS = ["company_id", "name", "position", "email", "phone", "country", "update_time", "source_url"]
EMAIL_QUALIFIERS = ["company_id", "email", "is_valid", "checked_at"]

# The stores that the enriched collection is built from.
STORES = ["company_cells", "person_cells", "email_cells", "phone_cells"]

DEFAULT_LOAD_TS = 1735689600000  # 2025-01-01T00:00:00Z, later than every stored version


# ---------------------------------------------------------------- decoding


def decode_company_cells(company_cells: DataFrame, qualifiers=COMPANY_QUALIFIERS) -> DataFrame:
    """One row per company row key with its current ``info`` cells as text."""
    return C.cells_to_table(company_cells, qualifiers)


def decode_company_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company store as a table: ``row_key`` plus the 111 qualifiers as text."""
    return decode_company_cells(read_table(spark, tables_dir, "company_cells"))


def decode_person_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person with the company it names and its other current fields."""
    return C.cells_to_table(read_table(spark, tables_dir, "person_cells"), PERSON_QUALIFIERS)


def decode_email_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per e-mail check with its company, address, verdict and check time."""
    return C.cells_to_table(read_table(spark, tables_dir, "email_cells"), EMAIL_QUALIFIERS)


def latest_company_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company store with only the newest version of every cell."""
    return C.latest_cells(read_table(spark, tables_dir, "company_cells"))


# ---------------------------------------------------------------- enrichment


def person_links(person_cells: DataFrame) -> DataFrame:
    """Distinct company keys named by persons (NULL links dropped)."""
    p = C.cells_to_table(person_cells, ["company_id"], only_with_cells=True)
    return p.select(F.col("company_id").alias("person_company_id")).filter(F.col("person_company_id").isNotNull()).distinct()


def email_verdicts(email_cells: DataFrame) -> DataFrame:
    """Distinct (company key, verdict text) pairs of the e-mail checks."""
    e = C.cells_to_table(email_cells, ["company_id", "is_valid"], only_with_cells=True)
    return (
        e.select(F.col("company_id").alias("email_company_id"), "is_valid")
        .filter(F.col("email_company_id").isNotNull())
        .distinct()
    )


def phone_lookup(phone_cells: DataFrame) -> DataFrame:
    """One row per phone-store row key: ``tel_id`` and its current ``tel`` text as ``ori_tel``."""
    p = C.cells_to_table(phone_cells, ["tel"])
    return p.select(F.col("row_key").alias("tel_id"), F.col("tel").alias("ori_tel"))


def enrich_entities(company: DataFrame, persons: DataFrame, emails: DataFrame, phones: DataFrame,
                    tz: str = "UTC") -> DataFrame:
    """Flag decoded companies by person links or a valid e-mail, with cleaned fields.

    ``company`` has ``row_key`` and the qualifiers; ``persons`` a distinct
    ``person_company_id``; ``emails`` distinct ``(email_company_id, is_valid)``;
    ``phones`` ``(tel_id, ori_tel)``.  All three joins use the company row key, so
    the company side is shuffled once and the partitioning is reused.  A company
    whose checks hold several verdicts yields one row per verdict: the side table is
    distinct on (company, verdict), not on the company.  Output: the qualifiers (``id`` replaced by the row key, ``tel``
    by the phone store's value even when NULL), then ``tel_id`` and ``staff_status``.
    """
    joined = (
        company.join(persons, company["row_key"] == persons["person_company_id"], "left")
        .join(emails, company["row_key"] == emails["email_company_id"], "left")
        .join(phones, company["row_key"] == phones["tel_id"], "left")
    )
    staff = F.when(F.col("person_company_id").isNotNull() | E.is_one(F.col("is_valid")), 1).otherwise(0)
    cleaned = joined.withColumns(
        {
            "is_delete": cast_with_default(F.col("is_delete"), "int"),
            "sort_long": cast_with_default(F.col("sort_long"), "long"),
            "status": cast_with_default(F.col("status"), "long"),
            "year_established_new": dates.normalize_date_string(F.col("year_established_new"), tz),
            "tel": F.col("ori_tel"),
            "staff_status": staff.cast("int"),
            "id": F.col("row_key"),
        }
    )
    qualifiers = [c for c in company.columns if c != "row_key"]
    return cleaned.select(*qualifiers, "tel_id", "staff_status")


def enrich_stores(company_cells: DataFrame, person_cells: DataFrame, email_cells: DataFrame, phone_cells: DataFrame,
                  tz: str = "UTC") -> DataFrame:
    """The enriched, flagged company collection of four cell stores."""
    return enrich_entities(decode_company_cells(company_cells), person_links(person_cells), email_verdicts(email_cells), phone_lookup(phone_cells), tz)


def enrich_company_flags(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """The enriched, flagged company collection built from the four cell stores."""
    return enrich_stores(*(read_table(spark, tables_dir, table) for table in STORES), tz)


def enrich_company_catalog(spark: SparkSession, tables_dir: str, table: str, path: str, buckets: int) -> DataFrame:
    """The enriched company collection from a catalog table of decoded companies, made on first use.

    Later runs neither decode nor shuffle the companies; persons, e-mail checks and phones are
    read anew each time.
    """
    companies = create_if_absent(decode_company_table(spark, tables_dir), table, "row_key", buckets, path)
    return enrich_entities(companies, person_links(read_table(spark, tables_dir, "person_cells")),
                           email_verdicts(read_table(spark, tables_dir, "email_cells")), phone_lookup(read_table(spark, tables_dir, "phone_cells")))


def enrichment_row_reconcile(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Companies and enriched rows before and after the joins, in one pass.

    Every company yields at least one enriched row and its ``id`` is its row key, so
    grouping the enriched rows by ``id`` counts companies without a second scan.
    """
    per_company = enrich_company_flags(spark, tables_dir, tz).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("staff_status").alias("n_flagged"),
        F.max("staff_status").alias("hi"),
        F.min("staff_status").alias("lo"),
    )
    totals = per_company.agg(
        F.count(F.lit(1)).alias("companies"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("output_rows"),
        F.coalesce(F.sum("n_flagged"), F.lit(0)).alias("flagged_rows"),
        F.count(F.when(F.col("hi") == 1, 1)).alias("flagged_companies"),
        F.count(F.when((F.col("hi") == 1) & (F.col("lo") == 0), 1)).alias("conflicting_companies"),
    )
    return totals.select(
        *[F.col(c).cast("long").alias(c) for c in
          ["companies", "output_rows", "flagged_rows", "flagged_companies", "conflicting_companies"]],
        (F.col("output_rows") - F.col("companies")).cast("long").alias("extra_rows"),
    )


def staffed_company_preview(spark: SparkSession, tables_dir: str, tz: str = "UTC", n: int = 200) -> DataFrame:
    """The first ``n`` flagged enriched rows by company id, for inspection."""
    flagged = E.filter_equals(enrich_company_flags(spark, tables_dir, tz), "staff_status", 1)
    return E.preview(flagged, ["id"], n).select("id", "obj_name", "tel", "year_established_new", "staff_status")


def company_index_documents(spark: SparkSession, tables_dir: str, tz: str = "UTC",
                            out_dir: str | None = None) -> DataFrame:
    """Each enriched row as the JSON document sent to the search collection, written out."""
    enriched = enrich_company_flags(spark, tables_dir, tz)
    docs = enriched.select("id", rows_to_json(*enriched.columns).alias("doc"))
    out = out_dir or new_output_path(spark, "company_index_documents")
    write_overwrite(docs, out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- flags and links


def _company_ids(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return C.cells_to_table(read_table(spark, tables_dir, "company_cells"), ["id", *extra])


def _person_company_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cells_to_table(read_table(spark, tables_dir, "person_cells"), ["company_id"])


def staff_status_by_stored_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag companies whose stored id is named by a person; NULL ids go straight to 0."""
    company = _company_ids(spark, tables_dir)
    links = person_links(read_table(spark, tables_dir, "person_cells"))
    flagged = E.null_key_bypass_join(company, links, "id", "person_company_id", "staff_status",
                                     F.col("person_company_id").isNotNull())
    return flagged.select("row_key", "id", "staff_status")


def flag_companies_by_person(spark: SparkSession, tables_dir: str, key_part: str = "",
                             out_dir: str | None = None) -> DataFrame:
    """Companies whose stored id contains ``key_part``, flagged when a person names that id."""
    company = _company_ids(spark, tables_dir, extra=["obj_name"])
    company = company.filter(F.col("id").isNotNull() & F.col("id").contains(key_part))
    links = _person_company_ids(spark, tables_dir).filter(F.col("company_id").contains(key_part))
    flagged = E.exists_flag(company, links, "id", "company_id", "company_flag")
    result = flagged.select("row_key", "id", "obj_name", "company_flag")
    out = out_dir or new_output_path(spark, "flag_companies_by_person")
    write_overwrite(result, out)
    return spark.read.parquet(out)


def person_company_links_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct company keys named by persons, with the number of persons naming each."""
    persons = _person_company_ids(spark, tables_dir)
    return persons.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_persons"))


def orphan_person_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose company link names no company: near misses (case, spaces) or missing."""
    persons = _person_company_ids(spark, tables_dir).filter(F.col("company_id").isNotNull())
    keys = read_table(spark, tables_dir, "company_cells").select(F.col("row_key").alias("_k")).distinct()
    orphans = persons.join(keys, persons["company_id"] == keys["_k"], "left_anti")
    orphans = orphans.withColumn("_norm", F.lower(strip_controls(F.col("company_id"))))
    near = orphans.join(keys, orphans["_norm"] == keys["_k"], "left")
    return near.select(
        "row_key", "company_id",
        F.when(F.col("_k").isNotNull(), "near_miss").otherwise("missing").alias("kind"),
    )


def company_phone_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's own phone next to the phone store's number that replaces it."""
    company = C.cells_to_table(read_table(spark, tables_dir, "company_cells"), ["tel"])
    phones = phone_lookup(read_table(spark, tables_dir, "phone_cells"))
    joined = E.lookup_override(company.withColumnRenamed("tel", "old_tel"), phones, "row_key", "tel_id", "tel", "ori_tel")
    return joined.select("row_key", "old_tel", "tel", "tel_id")


def email_validity_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose e-mail checks hold two or more distinct verdicts (NULL counts)."""
    checks = C.cells_to_table(read_table(spark, tables_dir, "email_cells"), ["company_id", "is_valid"])
    per_company = checks.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        (F.count_distinct("is_valid") + F.max(F.col("is_valid").isNull().cast("int"))).alias("n_values"),
        F.count(F.lit(1)).alias("n_checks"),
        F.max(E.is_one(F.col("is_valid"))).alias("any_valid"),
    )
    keys = read_table(spark, tables_dir, "company_cells").select("row_key").distinct()
    conflicts = per_company.filter(F.col("n_values") >= 2)
    return conflicts.join(keys, conflicts["company_id"] == keys["row_key"], "left_semi").select(
        F.col("company_id").alias("row_key"),
        F.col("n_values").cast("long"),
        F.col("n_checks").cast("long"),
        "any_valid",
    )


def companies_without_stored_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every company with whether its stored id is present and equal to its row key."""
    company = _company_ids(spark, tables_dir)
    return company.select(
        "row_key", "id",
        F.col("id").isNotNull().alias("has_id"),
        F.coalesce(F.col("id") == F.col("row_key"), F.lit(False)).alias("id_is_row_key"),
    )


# ---------------------------------------------------------------- cleaning


def company_numbers_with_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric text fields as integers, 0 when missing or invalid."""
    t = _company_ids(spark, tables_dir, extra=["is_delete", "sort_long", "status", "total_employees"])
    return t.select(
        "row_key",
        cast_with_default(F.col("is_delete"), "int").alias("is_delete"),
        cast_with_default(F.col("sort_long"), "long").alias("sort_long"),
        cast_with_default(F.col("status"), "long").alias("status"),
        cast_with_default(F.col("total_employees"), "int").alias("total_employees"),
    )


def _founding(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = C.cells_to_table(read_table(spark, tables_dir, "company_cells"), ["year_established_new"])
    return t.select("row_key", F.col("year_established_new").alias("raw"))


def founding_epoch_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Founding dates given as numeric text kept as a long; anything else 0."""
    return _founding(spark, tables_dir).withColumn("epoch", epoch_or_zero(F.col("raw")))


def founding_date_text(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Founding dates as ``yyyy-MM-dd`` text in ``tz``."""
    return _founding(spark, tables_dir).withColumn("day", dates.normalize_date_string(F.col("raw"), tz))


def founding_date_typed(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Founding dates as DATE values in ``tz``."""
    return _founding(spark, tables_dir).withColumn("day", dates.normalize_date_typed(F.col("raw"), tz))


def founding_timestamp_text(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Founding dates as ``yyyy-MM-dd HH:mm:ss.SSSS`` text in ``tz``."""
    return _founding(spark, tables_dir).withColumn("stamp", dates.normalize_timestamp_string(F.col("raw"), tz))


def founding_date_epoch_millis(spark: SparkSession, tables_dir: str, tz: str = "UTC") -> DataFrame:
    """Founding dates as epoch milliseconds of local midnight, as a date field is indexed."""
    day = dates.normalize_date_typed(F.col("raw"), tz)
    return _founding(spark, tables_dir).withColumn("ms", dates.date_to_epoch_millis(day, tz))


def reformat_person_update_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons' update-time text as ``yyyy-MM-dd HH:mm:ss``, with no epoch reading."""
    t = C.cells_to_table(read_table(spark, tables_dir, "person_cells"), ["update_time"])
    return t.select("row_key", F.col("update_time").alias("raw"), dates.reformat_datetime(F.col("update_time")).alias("stamp"))


# ---------------------------------------------------------------- reference SQL
# Plain SQL (DuckDB dialect) over tables registered under their own names, stating
# what the queries above return.  The tests compare each query with its statement.


def _current_text_sql(table: str, qualifiers: list[str]) -> str:
    cols = ",\n       ".join(
        f"max(CASE WHEN family = 'info' AND qualifier = '{q}' THEN decode(value) END) AS {q}" for q in qualifiers
    )
    return (
        f"SELECT row_key,\n       {cols}\n"
        f"FROM (SELECT row_key, family, qualifier, value, row_number() OVER (\n"
        f"        PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn\n"
        f"      FROM {table})\nWHERE rn = 1\nGROUP BY row_key"
    )


LATEST_COMPANY_CELLS_SQL = """
SELECT row_key, family, qualifier, value, ts
FROM (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
      FROM company_cells)
WHERE rn = 1
"""

DECODE_PERSON_LINKS_SQL = _current_text_sql("person_cells", PERSON_QUALIFIERS)

DECODE_EMAIL_CHECKS_SQL = _current_text_sql("email_cells", EMAIL_QUALIFIERS)

PERSON_COMPANY_LINKS_DISTINCT_SQL = f"""
SELECT company_id, count(*) AS n_persons
FROM ({_current_text_sql("person_cells", ["company_id"])})
GROUP BY company_id
"""

COMPANIES_WITHOUT_STORED_ID_SQL = f"""
SELECT row_key, id, id IS NOT NULL AS has_id, coalesce(id = row_key, false) AS id_is_row_key
FROM ({_current_text_sql("company_cells", ["id"])})
"""

STAFF_STATUS_BY_STORED_ID_SQL = f"""
WITH c AS ({_current_text_sql("company_cells", ["id"])}),
     p AS ({_current_text_sql("person_cells", ["company_id"])})
SELECT c.row_key, c.id,
       CAST(CASE WHEN c.id IS NOT NULL AND EXISTS (SELECT 1 FROM p WHERE p.company_id = c.id)
                 THEN 1 ELSE 0 END AS INTEGER) AS staff_status
FROM c
"""

COMPANY_PHONE_OVERRIDE_SQL = f"""
SELECT c.row_key, c.tel AS old_tel, p.tel, p.row_key AS tel_id
FROM ({_current_text_sql("company_cells", ["tel"])}) c
LEFT JOIN ({_current_text_sql("phone_cells", ["tel"])}) p ON p.row_key = c.row_key
"""

ORPHAN_PERSON_LINKS_SQL = f"""
WITH keys AS (SELECT DISTINCT row_key FROM company_cells),
     p AS ({_current_text_sql("person_cells", ["company_id"])})
SELECT p.row_key, p.company_id,
       CASE WHEN lower(regexp_replace(p.company_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))
                 IN (SELECT row_key FROM keys) THEN 'near_miss' ELSE 'missing' END AS kind
FROM p
WHERE p.company_id IS NOT NULL AND p.company_id NOT IN (SELECT row_key FROM keys)
"""

FOUNDING_EPOCH_OR_ZERO_SQL = f"""
WITH t AS (SELECT row_key, year_established_new AS raw,
                  regexp_replace(year_established_new, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS s
           FROM ({_current_text_sql("company_cells", ["year_established_new"])}))
SELECT row_key, raw,
       coalesce(CASE WHEN regexp_full_match(s, '[+-]?[0-9]+(\\.[0-9]*)?')
                     THEN TRY_CAST(regexp_extract(s, '^([+-]?[0-9]+)', 1) AS BIGINT) END, 0) AS epoch
FROM t
"""
