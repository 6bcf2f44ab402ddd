"""Finding passages of benchmark items in training documents, by winnowing.

Of every window of 13 consecutive words the smallest hash of an 8-word gram is kept, on both
sides.  Two texts that share 13 words in a row therefore share a kept hash, so joining the
kept hashes misses no window.  The documents and items that meet are then compared window
by window, which extends each hit to all the words it covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches, slices
from cellwright.llm.text import LETTERS_AND_DIGITS, as_bytes, lower_ascii, mix, run_hashes, word_hashes
from cellwright.operators.enrich import likely_among
from cellwright.session import new_output_path, table_path

#: Words in a window, and in the grams whose hashes are compared within it.
WINDOW, GRAM = 13, 8
#: Rows whose hashes a task holds at a time.
ROWS = 1000


def words_of(text: str | None) -> np.ndarray:
    """Hashes of a text's words: digits, letters in lower case and non-ASCII characters."""
    return word_hashes(lower_ascii(as_bytes(text)), LETTERS_AND_DIGITS)


def fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """Distinct kept hashes of all windows of so many words; short windows are their own gram."""
    gram = GRAM if window == WINDOW else window
    hashes = run_hashes(words, gram)
    kept = hashes[:max(0, len(words) - window + 1)]
    for i in range(1, window - gram + 1):
        kept = np.minimum(kept, hashes[i:i + len(kept)])
    return np.unique(mix(kept + np.uint64(window))).view(np.int64)


@lru_cache(maxsize=4096)
def _item_windows(text: str) -> tuple[int, np.ndarray]:
    words = words_of(text)
    size = min(WINDOW, len(words))
    return size, np.unique(run_hashes(words, size))


def hit_words(words: np.ndarray, items: list[str]) -> tuple[np.ndarray, list[int]]:
    """Which words lie in a window of any item, and the items that have such a window."""
    changes, found = np.zeros(len(words) + 1, dtype=np.int64), []
    runs: dict[int, np.ndarray] = {}
    for i, item in enumerate(items):
        size, windows = _item_windows(item)
        if size not in runs:
            runs[size] = run_hashes(words, size)
        at = np.flatnonzero(np.isin(runs[size], windows))
        if len(at):
            found.append(i)
            changes[at] += 1
            np.subtract.at(changes, at + size, 1)
    return np.cumsum(changes[:-1]) > 0, found


def _fingerprint_rows(df: DataFrame, id_col: str, text_col: str, name: str, windows: list[int] | None) -> DataFrame:
    """Rows of (id, kept hash); ``windows`` lists the window sizes, None stands for each text's own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, ROWS):
            hashes, lengths = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                sizes = windows if windows is not None else [min(WINDOW, len(words))] if len(words) else []
                own = [fingerprints(words, size) for size in sizes]
                hashes += own
                lengths.append(sum(map(len, own)))
            yield {name: batch.column(0).take(pa.array(np.repeat(np.arange(len(lengths)), lengths))),
                   "fingerprint": np.concatenate([np.zeros(0, dtype=np.int64), *hashes])}

    kind = dict(df.dtypes)[id_col]
    return map_batches(df.select(id_col, text_col), run, f"{name} {kind}, fingerprint long")


def _short_windows(items: DataFrame) -> list[int]:
    """The lengths below a full window that items have: at most twelve numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {"n": sorted({len(words_of(text.as_py())) for text in batch.column(0)})}

    lengths = map_batches(items.select("item_text"), run, "n int")
    return [row.n for row in lengths.filter(F.col("n").between(1, WINDOW - 1)).distinct().collect()]


def find_benchmark_passages(df: DataFrame, benchmark: DataFrame, id_col: str, text_col: str,
                            item_id_col: str, item_text_col: str, only_met: bool = False) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` (text) of the items found in it.

    An item shorter than a window must occur whole.  Null and empty texts have no words and
    hit nothing; a repeated item counts once; an item without an id is listed as "".  With
    ``only_met``, documents that surely hit nothing are left out, and their texts stay where they are.
    """
    items = benchmark.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item_id"),
                             F.col(item_text_col).alias("item_text")).filter("item_text is not null").distinct()
    docs = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    item_prints = _fingerprint_rows(items.select("item_text", F.col("item_text").alias("t")), "item_text", "t", "item_text", None)
    doc_prints = _fingerprint_rows(docs, "doc_id", "text", "doc_id", [WINDOW, *_short_windows(items)])
    met = doc_prints.join(item_prints, "fingerprint").select("doc_id", "item_text").distinct()
    candidates = met.join(items, "item_text").groupBy(F.col("doc_id").alias("met_id")).agg(
        F.collect_list(F.struct("item_id", "item_text")).alias("items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, ROWS):
            rows = []
            for text, items in zip(batch.column(1), batch.column(2), strict=True):
                words, items = words_of(text.as_py()), items.as_py() or []
                hit, found = hit_words(words, [item["item_text"] for item in items])
                rows.append((len(words), int(hit.sum()), sorted({items[i]["item_id"] for i in found})))
            n_words, n_hit, item_ids = zip(*rows, strict=True) if rows else ([], [], [])
            yield {"doc_id": batch.column(0), "n_words": n_words, "n_hit": n_hit, "item_ids": item_ids}

    if only_met:
        path = new_output_path(df.sparkSession, "benchmark-candidates")
        candidates.write.parquet(path)  # read twice
        candidates = df.sparkSession.read.parquet(path)
        docs = likely_among(docs, "doc_id", candidates, "met_id")
    how = "inner" if only_met else "left"
    joined = docs.join(candidates, docs["doc_id"].eqNullSafe(candidates["met_id"]), how).select("doc_id", "text", "items")
    kind = dict(docs.dtypes)["doc_id"]
    return map_batches(joined, run, f"doc_id {kind}, n_words long, n_hit long, item_ids array<string>")


#: At least a twentieth of the words hit.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"


def corpus_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and whether that is too much."""
    found = find_benchmark_passages(spark.read.parquet(table_path(sf_dir, "documents")),
                                    spark.read.parquet(table_path(sf_dir, "benchmark")), "doc_id", "text", "item_id", "text")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that consist of benchmark passages to a twentieth or more.

    Texts are judged, not ids, so ids may be missing or repeated.  Documents without a text stay.
    """
    digest = F.unhex(F.md5(docs["text"].cast("binary")))
    texts = docs.filter(docs["text"].isNotNull()).select(digest.alias("digest"), "text")
    found = find_benchmark_passages(texts, benchmark, "digest", "text", "item_id", "text", only_met=True)
    bad = found.filter(CONTAMINATED).select(F.col("doc_id").alias("bad")).distinct()
    return docs.join(bad, digest == bad["bad"], "left_anti")
