"""Loads leave earlier files alone, and a store reads back as if its cells had been merged load by load."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cellwright.operators import cells as C
from cellwright.plans import companies, loads
from cellwright.sources.cell_store import CELL_SCHEMA, compact_store, load_cells, load_history, read_store


def files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_store_equals_merging_load_by_load(spark, scratch):
    store, rng, current, history, keys = f"{scratch}/store", random.Random(1), {}, [], set()
    for number in range(6):
        wins = number in (2, 4)
        rows = [(rng.choice("abcd"), "info", rng.choice("xyz"), bytearray(rng.choice([b"1", b"2", b""])), rng.randint(1, 9)) for _ in range(0 if number == 3 else 9)]
        if number == 5:
            compact_store(spark, store)
        before, earlier = dict(current), files(store)
        own = {}
        for *key, value, ts in rows:
            own[tuple(key)] = max(own.get(tuple(key), (0, b"")), (ts, bytes(value)))
        for key, version in own.items():
            current[key] = version if wins else max(current.get(key, (0, b"")), version)
        written = load_cells(spark, spark.createDataFrame(rows, CELL_SCHEMA), store, incoming_wins=wins)
        assert written.count() == len(rows)
        after = files(store)
        assert all(after[name] == time for name, time in earlier.items())
        assert {tuple(r[:3]): (r.ts, bytes(r.value)) for r in read_store(spark, store).collect()} == current
        lacked = {k[0] for k in current} - keys
        keys |= lacked
        history.append((number, len(rows), len(lacked), len(set(current) - set(before)),
                        sum(before[k][1] != current[k][1] for k in before), len(keys), len(current)))
        if number < 5:
            assert [tuple(r) for r in load_history(spark, store).orderBy("load").collect()] == history
    assert load_history(spark, store).count() == 2  # the compaction and the load after it


def test_parts_are_loads_of_their_own_from_one_pass(spark, scratch):
    store, read = f"{scratch}/store", spark.sparkContext.accumulator(0)

    def seen(value):
        read.add(1)
        return value

    rows = [(f"k{i % 97:02}", "info", "q", bytearray(str(i).encode()), i % 40) for i in range(4000)]
    cells = spark.createDataFrame(rows, CELL_SCHEMA).withColumn("value", F.udf(seen, "binary").asNondeterministic()("value")).distinct()
    parts = {"old": F.col("ts") < 10, "none": F.col("ts") < 0, "new": F.col("ts") < 30}
    assert load_cells(spark, cells, store, parts=parts).count() == 3000 and read.value == 4000
    history = [tuple(r)[:2] for r in load_history(spark, store).orderBy("load").collect()]
    assert history == [(0, 1000), (1, 0), (2, 2000)]
    names = {r.name: r.load for r in spark.read.parquet(f"{store}/loads").collect()}
    assert names == {"old": 0, "none": 1, "new": 2}
    for load in (0, 2):
        parquet = sorted(files(f"{store}/cells/load={load}"))
        keys = [r.row_key for name in parquet for r in spark.read.parquet(name).collect()]
        assert keys == sorted(keys)
    before = files(store)
    assert load_cells(spark, cells, store, parts=parts | {"rest": F.col("ts") >= 30}).count() == 4000
    assert load_cells(spark, cells, store, name="new").count() == 2000
    after = files(f"{store}/cells")
    assert all(after[name] == time for name, time in before.items() if "/cells/" in name) and load_history(spark, store).count() == 4


def test_company_history_adds_up_to_the_latest_cells(spark, odd, scratch):
    store = f"{scratch}/history"
    first = loads.load_company_history(spark, odd, store=store)
    report, before = [tuple(r) for r in first.orderBy("load").collect()], files(store)
    again = loads.load_company_history(spark, odd, store=store)
    assert [tuple(r) for r in again.orderBy("load").collect()] == report and files(store) == before
    latest = companies.latest_company_cells(spark, odd)
    stored = read_store(spark, store)
    assert stored.exceptAll(latest).count() == 0 and latest.exceptAll(stored).count() == 0
    cells = spark.read.parquet(f"{odd}/company_cells.parquet").distinct()
    assert len(report) == 4 and sum(r[1] for r in report) == cells.count()
    seen, current = set(), {}
    rows = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in cells.select(*C.CELL_COLUMNS).collect()]
    for number, (low, high) in enumerate(zip([0, *loads.YEARS], [*loads.YEARS, 1 << 62], strict=True), 1):
        before = dict(current)
        span = [r for r in rows if low <= r[4] < high]
        for *key, value, ts in span:
            current[tuple(key)] = max(current.get(tuple(key), (-1, b"")), (ts, value))
        new = {r[0] for r in span} - seen
        seen |= new
        assert report[number - 1] == (number, len(span), len(new), len(current) - len(before),
                                      sum(before[k][1] != current[k][1] for k in before), len(seen), len(current))
