"""Token files: the ids of documents in order, Huffman-coded from corpus-wide counts.

A token file holds a run of documents.  Its layout, all integers little-endian:

    magic "TOKF", version, bytes of the header that follows (three unsigned 32-bit integers)
    header: JSON with the number of ids, the ids per block and the sizes of the sections
    sections: code lengths (zlib), bit offset per block (64 bits), ids per document (64 bits), code bits

Blocks start at the stored bit offsets, so any of them can be decoded without the others.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from cellwright.llm.batches import Columns, map_batches
from cellwright.llm.encoding import text_encoder, tokenizer_path
from cellwright.llm.huffman import Decoder, Encoder, code_lengths
from cellwright.llm.storage import read_range, write_file
from cellwright.session import new_output_path, table_path

MAGIC, VERSION = 0x464B4F54, 1
#: Ids between two stored bit offsets.
BLOCK = 256
#: A file is closed once it holds so many ids.
FILE_IDS = 4_000_000


def pack_file(ids: np.ndarray, per_document: np.ndarray, lengths: np.ndarray, encoder: Encoder) -> list[bytes]:
    """The parts of one token file."""
    bits, offsets = encoder.encode(ids, BLOCK)
    sections = [zlib.compress(lengths.astype(np.uint8).tobytes()), offsets.astype("<i8").tobytes(),
                per_document.astype("<i8").tobytes(), bits]
    header = json.dumps({"ids": len(ids), "block": BLOCK, "sections": [len(s) for s in sections]}).encode()
    return [struct.pack("<III", MAGIC, VERSION, len(header)), header, *sections]


def unpack_file(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a token file, and the number of ids of each document."""
    magic, version, size = struct.unpack_from("<III", data)
    if (magic, version) != (MAGIC, VERSION):
        raise ValueError("not a token file of a known version")
    header = json.loads(data[12:12 + size])
    bounds = 12 + size + np.cumsum([0, *header["sections"]])
    lengths, offsets, per_document, bits = (data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True))
    decoder = Decoder(np.frombuffer(zlib.decompress(lengths), dtype=np.uint8))
    ids = decoder.decode(bits, np.frombuffer(offsets, "<i8"), header["block"], header["ids"])
    return ids, np.frombuffer(per_document, "<i8")


def _tokenize(df: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int) -> DataFrame:
    """One row per document in id order: partition, place within it, id, token ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder, part, place = text_encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = struct.pack("<I", end_id)
        for batch in batches:
            n = batch.num_rows
            yield {"part": [part] * n, "place": range(place, place + n), "id": batch.column(0),
                   "ids": [encoder.encode(text.as_py()) + end for text in batch.column(1)]}
            place += n

    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    return map_batches(ordered, run, "part int, place long, id long, ids binary")


def _id_counts(tokens: DataFrame) -> np.ndarray:
    """Occurrences of every id in the corpus; their number is bounded by the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            seen = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<u4"))
            if len(seen) > len(counts):
                counts, seen = seen.astype(np.int64), counts
            counts[:len(seen)] += seen
        used = np.flatnonzero(counts)
        yield {"token": used, "n": counts[used]}

    rows = map_batches(tokens.select("ids"), run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, dtype=np.int64)
    counts[rows["token"].to_numpy(dtype=np.int64)] = rows["n"]
    return counts


def write_token_files(df: DataFrame, id_col: str, text_col: str, vocabulary: str, folder: str, end_id: int) -> DataFrame:
    """Encode documents in ascending id order into token files below ``folder``.

    ``end_id`` closes every document; a null or empty text is that id alone.  Null ids
    come first and repeated ids stay separate documents, in the order of their texts.
    Returns the manifest, one row per file: ``path``, ``start`` (ids in earlier files),
    ``n_ids`` and ``doc_ids``.  Files of lost attempts stay unlisted.
    """
    spark = df.sparkSession
    _tokenize(df, id_col, text_col, vocabulary, end_id).write.option("compression", "zstd").parquet(f"{folder}/ids")
    tokens = spark.read.parquet(f"{folder}/ids")
    lengths = code_lengths(_id_counts(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder = Encoder(lengths)
        docs, ids, held, first = [], [], 0, None

        def close() -> Columns:
            path = f"{folder}/files/{uuid.uuid4().hex}.tok"
            data = b"".join(ids)
            write_file(path, pack_file(np.frombuffer(data, "<u4"), np.array([len(x) // 4 for x in ids]), lengths, encoder))
            return {"path": [path], "part": [first[0]], "place": [first[1]], "n_ids": [len(data) // 4], "doc_ids": [docs]}

        for batch in batches:
            for part, place, doc, row in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if first and (part != first[0] or held >= FILE_IDS):
                    yield close()
                    docs, ids, held, first = [], [], 0, None
                first = first or (part, place)
                docs.append(doc)
                ids.append(row)
                held += len(row) // 4
        if first:
            yield close()

    files = map_batches(tokens, run, "path string, part int, place long, n_ids long, doc_ids array<long>")
    files.write.parquet(f"{folder}/written")
    files = spark.read.parquet(f"{folder}/written")
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    files.join(starts, "path").select("path", "start", "n_ids", "doc_ids").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the listed files: ``doc_id``, ``start`` (ids before it in the corpus) and ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path, start, doc_ids in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                ids, per_document = unpack_file(read_range(path))
                ends = np.cumsum(per_document)
                ids = ids.astype("<u4")
                yield {"doc_id": doc_ids, "start": start + ends - per_document,
                       "ids": [ids[a:b].tobytes() for a, b in zip(ends - per_document, ends, strict=True)]}

    files = manifest.select("path", "start", "doc_ids")
    spread = files.repartition(max(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1), "path")
    return map_batches(spread, run, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and report every document as read back from them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    manifest = write_token_files(docs, "doc_id", "text", tokenizer_path("word_bpe_49k.json"),
                                 new_output_path(spark, "tokens"), end_id=1)
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
