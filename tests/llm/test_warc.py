"""Archives give back every page, and only the records asked for are read."""

from __future__ import annotations

import glob
import gzip
import hashlib

from cellwright.llm import warc
from cellwright.llm.warc import joined_ranges, read_records, write_archives

LONG = "é" * 600


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    rows = [(i, f"http://a.example/{i}", [None, "", "short", LONG, LONG + "\r\n\r\nx", "\0\n" * i * 99][i % 6]) for i in range(50)]
    rows += [(60, None, "x"), (61, "http://b.example/a b\r\nEvil: 1", "y"), (None, "http://c.example/", LONG), (51, "u", LONG), (51, "u", LONG)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id int, url string, html string, digest int").repartition(4)
    index = write_archives(df, "page_id", "url", "html", scratch + "/w")
    got = sorted((str(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in read_records(index).collect())
    keeper = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        if len(data) >= 1000 and page_id is not None:
            keeper[data] = max(page_id, keeper.get(data, -1))
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        to = keeper.get(data)
        again = to is not None and to != page_id
        want.append((str(page_id), len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", to if again else None))
    assert got == sorted(want)
    stored = b"".join(gzip.open(path).read() for path in glob.glob(scratch + "/w/archives/*.warc.gz"))
    assert stored.count(b"WARC/1.1\r\n") == len(rows) and b"\r\nEvil" not in stored
    some = read_records(index.filter("record_id % 7 = 3")).collect()
    assert sorted(r.record_id for r in some) == [i for i in range(62) if i % 7 == 3 and i in {r[0] for r in rows}]
    assert all(r.payload is None or (r.payload == (rows[r.record_id][2] or "").encode()) for r in some if r.record_id < 50)
    assert read_records(write_archives(df.limit(0), "page_id", "url", "html", scratch + "/none")).count() == 0


def test_near_entries_are_read_together():
    entries = [("a", 0, 10), ("a", 10, 5), ("a", 15 + warc.GAP, 1), ("a", 10**9, 1), ("b", 0, 3), ("b", 3, warc.LONGEST_READ)]
    assert [(p, b, e, len(m)) for p, b, e, m in joined_ranges(iter(entries))] == [
        ("a", 0, 16 + warc.GAP, 3), ("a", 10**9, 10**9 + 1, 1), ("b", 0, 3, 1), ("b", 3, 3 + warc.LONGEST_READ, 1)]
