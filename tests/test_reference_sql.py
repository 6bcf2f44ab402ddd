"""Each query with a reference SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from cellwright.plans import articles, companies, loads, search

CASES = [
    ("latest_company_cells", companies.latest_company_cells, companies.LATEST_COMPANY_CELLS_SQL),
    ("decode_person_links", companies.decode_person_links, companies.DECODE_PERSON_LINKS_SQL),
    ("decode_email_checks", companies.decode_email_checks, companies.DECODE_EMAIL_CHECKS_SQL),
    ("person_company_links_distinct", companies.person_company_links_distinct,
     companies.PERSON_COMPANY_LINKS_DISTINCT_SQL),
    ("companies_without_stored_id", companies.companies_without_stored_id, companies.COMPANIES_WITHOUT_STORED_ID_SQL),
    ("staff_status_by_stored_id", companies.staff_status_by_stored_id, companies.STAFF_STATUS_BY_STORED_ID_SQL),
    ("company_phone_override", companies.company_phone_override, companies.COMPANY_PHONE_OVERRIDE_SQL),
    ("orphan_person_links", companies.orphan_person_links, companies.ORPHAN_PERSON_LINKS_SQL),
    ("founding_epoch_or_zero", companies.founding_epoch_or_zero, companies.FOUNDING_EPOCH_OR_ZERO_SQL),
    ("parse_contact_lines", loads.parse_contact_lines, loads.PARSE_CONTACT_LINES_SQL),
    ("company_packed_cells", loads.company_packed_cells, loads.COMPANY_PACKED_CELLS_SQL),
    ("validate_article_changes", articles.validate_article_changes, articles.VALIDATE_ARTICLE_CHANGES_SQL),
    ("article_keys_exist", articles.article_keys_exist, articles.ARTICLE_KEYS_EXIST_SQL),
    ("multi_get_articles", articles.multi_get_articles, articles.MULTI_GET_ARTICLES_SQL),
    ("search_match_all", search.search_match_all, search.SEARCH_MATCH_ALL_SQL),
    ("search_ids", search.search_ids, search.SEARCH_IDS_SQL),
]

TABLES = ["company_cells", "person_cells", "email_cells", "phone_cells", "article_docs", "article_changes",
          "article_lookups", "contact_lines", "deal_lines"]


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, folder, name, job, sql):
    from tests.conftest import data_dir

    d = data_dir(folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    ref = con.execute(sql)
    cols = [c[0] for c in ref.description]
    expected = _bag(ref.fetchall())
    got_df = job(spark, d)
    assert got_df.columns == cols
    assert _bag(tuple(r) for r in got_df.collect()) == expected
