"""Enrichment of a bucketed company table returns the same rows and does not shuffle the companies."""

from __future__ import annotations

from collections import Counter

from cellwright.plans.companies import enrich_company_catalog, enrich_company_flags
from cellwright.sources.bucketed import create_if_absent


def test_companies_stay_in_their_buckets(spark, odd, scratch):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        enriched = enrich_company_catalog(spark, odd, "decoded_companies", f"{scratch}/companies", 4)
        plan = enriched._jdf.queryExecution().executedPlan().toString()
        company_side = plan[:plan.index("decoded_companies")].splitlines()
        depth = len(company_side[-1]) - len(company_side[-1].lstrip(" :+-"))
        above = []
        for line in reversed(company_side):  # the nodes between the scan and the top of the plan
            own = len(line) - len(line.lstrip(" :+-"))
            if own < depth:
                above.append(line)
                depth = own
        assert any("SortMergeJoin" in line for line in above) and not any("Exchange" in line for line in above)
        assert Counter(map(tuple, enriched.collect())) == Counter(map(tuple, enrich_company_flags(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_an_existing_table_is_left_alone(spark, scratch):
    first = create_if_absent(spark.range(5).selectExpr("id", "'a' as x"), "kept_table", "id", 2, f"{scratch}/kept")
    again = create_if_absent(spark.range(9).selectExpr("id", "'b' as x"), "kept_table", "id", 2, f"{scratch}/other")
    assert first.count() == again.count() == 5 and again.filter("x = 'b'").isEmpty()
