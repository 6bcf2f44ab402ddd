"""WARC archives of fetched pages, and an index from which selected records are read.

Archives are ordinary ``.warc.gz`` files, every record a gzip member of its own.  The index
says where each record lies; a reader sorts the entries it wants by file and offset, joins
neighbouring ones into one byte range and reads each range once.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches
from cellwright.llm.storage import read_range, write_file
from cellwright.operators.enrich import hot_key_join
from cellwright.session import new_output_path, table_path

#: An archive is closed once it holds so many bytes.
FILE_BYTES = 64 << 20
#: Ranges this close are read as one, up to the larger size.
GAP, LONGEST_READ = 64 << 10, 8 << 20
#: Payloads shorter than this are stored again instead of referring to an equal one.
LEAST_SHARED = 1000
DATE = "1970-01-01T00:00:00Z"
INDEX = "path string, offset long, length long, record_id long, url string, digest string"


def _record_name(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def record_bytes(record_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
                 refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member with a response, or a revisit that holds only the response's HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if payload is None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if payload is not None else 'revisit'}", f"WARC-Record-ID: {_record_name(record_id)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url))
    if payload is None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {_record_name(refers_to)}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode("utf-8", "surrogatepass")
    squeeze = zlib.compressobj(1, zlib.DEFLATED, 31)
    return squeeze.compress(head + block + b"\r\n\r\n") + squeeze.flush()


def parse_record(member: bytes) -> dict[str, object]:
    """Fields of a record as stored; a response's size and digest are those of the payload it really holds."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    ids = [re.fullmatch(r"<urn:record:(-?\d*)>", fields.get(k, "<urn:record:>"))[1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
    whole = kind == "response"
    return {"record_id": int(ids[0]) if ids[0] else None, "url": fields.get("WARC-Target-URI"), "record_type": kind,
            "payload_bytes": len(payload) if whole else int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": int(ids[1]) if ids[1] else None, "payload": payload if whole else None}


def write_archives(df: DataFrame, id_col: str, url_col: str, payload_col: str, folder: str) -> DataFrame:
    """Write one record per row below ``folder`` and return the index of all records.

    Text payloads are stored in UTF-8, null ones as empty.  Of equal payloads of at least
    ``LEAST_SHARED`` bytes the one with the largest id is kept and the others refer to it;
    rows that share that id too each keep their payload.  The index lists only archives of
    tasks that ended well: ``path``, ``offset``, ``length``, ``record_id``, ``url``, ``digest``.
    """
    pages = df.select(F.col(id_col).cast("long").alias("record_id"), F.col(url_col).cast("string").alias("url"),
                      F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumns({"digest": F.sha1("payload"), "size": F.length("payload")})
    kept = pages.filter(F.col("size") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("record_id").alias("keeper"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = F.col("keeper").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("keeper"))
    records = hot_key_join(pages, kept, "digest", "left").select(
        "record_id", "url", F.when(~revisits, F.col("payload")).alias("payload"), "size", "digest",
        F.when(revisits, F.col("keeper")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        members, entries, offset = [], [], 0

        def close() -> Columns:
            path = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"
            write_file(path, members)
            columns = dict(zip(("offset", "length", "record_id", "url", "digest"), zip(*entries, strict=True), strict=True))
            return columns | {"path": [path] * len(entries)}

        for batch in batches:
            for fields in zip(*batch.columns, strict=True):
                record_id, url, payload, size, digest, refers_to = (x.as_py() for x in fields)
                members.append(record_bytes(record_id, url, payload, size, digest, refers_to))
                entries.append((offset, len(members[-1]), record_id, url, digest))
                offset += len(members[-1])
                if offset >= FILE_BYTES:
                    yield close()
                    members, entries, offset = [], [], 0
        if members:
            yield close()

    map_batches(records, run, INDEX).write.parquet(f"{folder}/index")
    return df.sparkSession.read.parquet(f"{folder}/index")


def joined_ranges(entries: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Join sorted entries (file, offset, length) that lie close into ranges: file, begin, end, entries."""
    path, begin, end, members = None, 0, 0, []
    for file, offset, length in entries:
        if file != path or offset > end + GAP or offset + length - begin > LONGEST_READ:
            if members:
                yield path, begin, end, members
            path, begin, end, members = file, offset, offset, []
        members.append((offset, length))
        end = max(end, offset + length)
    if members:
        yield path, begin, end, members


def read_records(index: DataFrame) -> DataFrame:
    """Read the records of the given index entries, any selection of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        entries = (entry for batch in batches for entry in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for path, begin, end, members in joined_ranges(entries):
            data = read_range(path, begin, end - begin)
            records = [parse_record(data[offset - begin:offset - begin + length]) for offset, length in members]
            yield {name: [record[name] for record in records] for name in records[0]}

    parts = max(int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = index.select("path", "offset", "length").repartitionByRange(parts, "path", "offset").sortWithinPartitions("path", "offset")
    return map_batches(ordered, run, "record_id long, url string, record_type string, payload_bytes long, "
                                     "payload_digest string, refers_to long, payload binary")


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and report each as read back from the archives."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    records = read_records(write_archives(pages, "page_id", "url", "html", new_output_path(spark, "archives")))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
