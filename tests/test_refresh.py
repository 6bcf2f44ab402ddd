"""A refreshed collection equals a full run, and the report names exactly the companies that differ."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cellwright.plans import companies as P
from cellwright.plans import refresh
from cellwright.plans.refresh import LAST_UPDATE, refresh_company_collection, refreshed_collection
from cellwright.sources.cell_store import CELL_SCHEMA
from cellwright.sources.tables import read_table


def rows_by_company(df):
    found = defaultdict(Counter)
    for r in df.collect():
        found[r["id"]][tuple(r)] += 1
    return found


def test_refresh_equals_a_full_run(spark, odd, scratch):
    report = {r["id"]: r for r in refresh_company_collection(spark, odd, out_dir=f"{scratch}/c").collect()}
    full = P.enrich_company_flags(spark, odd)
    assert refreshed_collection(spark, f"{scratch}/c").columns == full.columns
    new = rows_by_company(full)
    assert rows_by_company(refreshed_collection(spark, f"{scratch}/c")) == new
    old = rows_by_company(P.enrich_stores(*(read_table(spark, odd, t).filter(F.col("ts") < LAST_UPDATE) for t in P.STORES)))
    assert set(report) == {i for i in new if new[i] != old.get(i)} and 0 < len(report) < len(new)
    for i, r in report.items():
        staff = [max((row[-1] for row in side.get(i, ())), default=None) for side in (old, new)]
        assert tuple(r) == (i, "replace" if i in old else "add", sum(old.get(i, Counter()).values()), sum(new[i].values()), *staff)


def test_each_collection_is_enriched_once(spark, odd, scratch, monkeypatch):
    enriched = []
    monkeypatch.setattr(refresh, "enrich_stores", lambda *stores: enriched.append(stores) or P.enrich_stores(*stores))
    refresh_company_collection(spark, odd, out_dir=f"{scratch}/c")
    assert len(enriched) == 2


def test_companies_named_by_touched_records_in_one_scan(spark, scratch):
    # Made-up links: p moves from a to b, q has a new name only, r is new, s lost its key.
    rows = [("p", "company_id", b"a", 1), ("p", "company_id", b"b", 9), ("q", "company_id", b"c", 1), ("q", "name", b"Q", 9), ("r", "company_id", b"d", 5), (None, "company_id", b"e", 9)]
    spark.createDataFrame([(k, "info", q, bytearray(v), ts) for k, q, v, ts in rows], CELL_SCHEMA).write.parquet(f"{scratch}/links")
    cells = spark.read.parquet(f"{scratch}/links")
    for qualifiers, want in ((["company_id"], ["a", "b", "d"]), (["company_id", "name"], ["a", "b", "c", "c", "d"])):
        found = refresh.named_companies(cells, 5, qualifiers)
        assert sorted(r.row_key for r in found.collect()) == want
        assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_a_person_who_moves_changes_both_companies(spark, scratch):
    def cells(*rows):
        return spark.createDataFrame([(k, "info", q, bytearray(v.encode()), ts) for k, q, v, ts in rows], "row_key string, family string, qualifier string, value binary, ts long")

    # Made-up records: a person leaves company a for b; c gets a cell that changes nothing.
    cells(("a", "obj_name", "A", 1), ("b", "obj_name", "B", 1), ("c", "obj_name", "C", 1), ("c", "obj_name", "C", 9)).write.parquet(f"{scratch}/company_cells.parquet")
    cells(("p", "company_id", "a", 1), ("p", "company_id", "b", 9)).write.parquet(f"{scratch}/person_cells.parquet")
    for name in ("email_cells", "phone_cells"):
        cells(("x", "other", "", 1)).write.parquet(f"{scratch}/{name}.parquet")
    got = refresh_company_collection(spark, scratch, since=5, out_dir=f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == [("a", "replace", 1, 1, 1, 0), ("b", "replace", 1, 1, 0, 1)]
