"""Merged company records and matched contacts equal plain Python over all cells and names."""

from __future__ import annotations

from collections import Counter

from cellwright.plans import company_reports as R
from cellwright.sources.cell_store import CELL_SCHEMA
from cellwright.sources.lines import delimited_ingest
from tests.brute import strip_edges, swap_distance


def text(value):
    return bytes(value).decode("utf-8", "replace")


def current_cells(spark, folder, table):
    newest = {}
    for r in spark.read.parquet(f"{folder}/{table}.parquet").filter("family = 'info'").collect():
        key = r.row_key, r.qualifier
        newest[key] = max(newest.get(key, (-1, b"")), (r.ts, bytes(r.value)))
    return newest


def test_merged_records(spark, odd, scratch):
    group = {r.row_key: r.group_id for r in R.company_groups_by_website(spark, odd).collect()}
    filled = {}
    for (row_key, qualifier), (ts, value) in current_cells(spark, odd, "company_cells").items():
        if strip_edges(text(value)):
            filled.setdefault((group[row_key], qualifier), []).append((ts, value, row_key))
    want = []
    for (group_id, qualifier), found in filled.items():
        ts, value, _ = max(found)
        source = min(k for t, v, k in found if (t, v) == (ts, value))
        want.append((group_id, qualifier, text(value), ts, source, len({text(v) for _, v, _ in found})))
    got = R.merged_company_records(spark, odd, out_dir=f"{scratch}/merged")
    assert sorted(map(tuple, got.collect())) == sorted(want) and any(w[5] > 1 for w in want)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/merged/members").collect()} == set(group.items())


def rows_dealt_by(node, column):
    """Rows written by the exchanges of an executed plan that deal them out by ``column`` among others."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return rows_dealt_by(node.executedPlan(), column)
    if name.endswith("QueryStageExec"):
        return rows_dealt_by(node.plan(), column)
    own = name == "ShuffleExchangeExec" and f"{column}#" in node.outputPartitioning().toString()
    return sum(rows_dealt_by(node.children().apply(i), column) for i in range(node.children().size())) + (
        node.metrics().apply("shuffleRecordsWritten").value() if own else 0)


def test_only_companies_that_share_a_group_are_shuffled_to_it(spark):
    # Made-up companies: a and b share a group, 200 others stand alone; b has a damaged name, a cell comes without key.
    lone = [(f"c{i:03}", "name", b"C", 1) for i in range(200)]
    rows = [("a", "name", b"A?", 5), ("b", "name", b"A\xff", 5), ("b", "name", b"B", 4), ("a", "tel", b" ", 9), ("b", "tel", b"1", 2), (None, "tel", b"2", 3), *lone, *lone]
    cells = spark.createDataFrame([(k, "info", q, bytearray(v), ts) for k, q, v, ts in rows], CELL_SCHEMA)
    members = spark.createDataFrame([("a", "a"), ("b", "a"), *((k, k) for k, *_ in lone)], "row_key string, group_id string")
    records = R.merged_fields(cells, members)
    assert sorted(map(tuple, records.collect())) == sorted(
        [("a", "name", "A\ufffd", 5, "b", 2), ("a", "tel", "1", 2, "b", 1), *((k, "name", "C", 1, k, 1) for k, *_ in lone)])
    assert 0 < rows_dealt_by(records._jdf.queryExecution().executedPlan(), "group_id") < 20


def test_contacts_match_the_closest_person(spark, odd):
    lines = delimited_ingest(spark.read.parquet(f"{odd}/contact_lines.parquet"), ",", ["key", "name", "age"]).collect()
    contacts = Counter(n for r in lines if (n := strip_edges((r.name or "").lower())))
    people = Counter(n for (_, q), (_, v) in current_cells(spark, odd, "person_cells").items() if q == "name" and (n := strip_edges(text(v).lower())))
    want = []
    for name, n_lines in contacts.items():
        allowed = 0 if len(name) <= 2 else 1 if len(name) <= 5 else 2
        close = [(d, p) for p in people if abs(len(p) - len(name)) <= allowed and (d := swap_distance(name, p)) <= allowed]
        distance, match = min(close, default=(None, None))
        want.append((name, n_lines, match, distance, people[match] if close else 0))
    got = R.match_contacts_to_people(spark, odd)
    assert sorted(map(tuple, got.collect())) == sorted(want) and len({w[3] for w in want}) > 2
