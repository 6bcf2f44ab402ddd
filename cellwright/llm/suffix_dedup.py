"""Removing every passage of some length that stands more than once in a corpus.

Suffix sorting needs equal passages in one place.  Every passage-long window of a text is sent
where the least hash among its short grams says, which is the same for equal windows; windows
in a row mostly share it and travel as one snippet.  Grams that occur once in the corpus rule
their windows out before any text moves.  Each place then sorts the suffixes of its snippets.
Where one gram draws more text than a place should hold, its windows are dealt out one by one,
by hashes of their whole text, and counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from tempfile import TemporaryDirectory

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches, record_batch
from cellwright.llm.induced_sort import repeated_starts
from cellwright.llm.text import as_bytes, prefix_hashes, span_hashes
from cellwright.operators.enrich import likely_among
from cellwright.session import new_output_path, scratch_folder, table_path


#: Places for each shuffle partition, at least; a task sorts one place at a time.
PLACES = 4
#: Bytes of text that a place gets on average at most, and that one key may send there.
PLACE_BYTES, KEY_BYTES = 1 << 22, 1 << 20


def _least_over(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """Least of every ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, passage: int, count: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: first window, last window, key, and how often its gram occurs (2 for more).

    The last takes half of the time and is empty without ``count``.
    """
    gram = max(1, passage // 3)  # longer ones rule out more windows, but make more runs
    empty = np.zeros(0, np.int64)
    if len(data) < passage:
        return empty, empty, empty, empty
    grams = np.arange(len(data) - gram + 1)
    hashes = span_hashes(prefix_hashes(data), grams, grams + gram)
    span = passage - gram + 1
    keys = _least_over(hashes, span)
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    last = np.append(first[1:], len(keys)) - 1
    if not count:
        return first, last, keys[first].view(np.int64), empty
    # a gram is some window's least one if it equals the greatest key among the windows around it
    around = np.concatenate([np.zeros(span - 1, keys.dtype), keys, np.zeros(span - 1, keys.dtype)])
    chosen = np.flatnonzero(hashes == _least_over(around, span, np.maximum))
    again = chosen[:-1][(hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) < passage)]
    twice = np.isin(keys[first], hashes[again])
    return first, last, keys[first].view(np.int64), 1 + twice.astype(np.int64)


def _keys(texts: DataFrame, passage: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            found = [window_runs(as_bytes(text.as_py()), passage) for text in batch.column(1)]
            owner = np.repeat(np.arange(len(found)), [len(runs[0]) for runs in found])
            first, last, keys, times = (np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 4
            yield {"text_key": batch.column(0).take(pa.array(owner)), "key": keys, "times": times, "size": last - first + passage}

    return map_batches(texts, run, "text_key binary, key long, times long, size long")


def _snippets(texts: DataFrame, passage: int) -> DataFrame:
    """Text around the windows whose keys are wanted; rows (text_key, copies, text, wanted)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = as_bytes(batch.column(2)[i].as_py())
                first, last, keys, _ = window_runs(data, passage, count=False)
                wanted = np.flatnonzero(np.isin(keys, batch.column(3)[i].values.to_numpy()))
                yield {"text_key": batch.column(0).take(pa.array(np.full(len(wanted), i))), "copies": np.full(len(wanted), batch.column(1)[i].as_py()),
                       "key": keys[wanted], "begin": first[wanted],
                       "snippet": [data[a:b + passage].tobytes() for a, b in zip(first[wanted], last[wanted], strict=True)]}

    return map_batches(texts, run, "text_key binary, copies long, key long, begin long, snippet binary")


def _windows(texts: DataFrame, passage: int) -> DataFrame:
    """Every window whose key is wanted, with hashes of its two halves; rows (text_key, copies, begin, head, tail)."""
    half = passage // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = as_bytes(batch.column(2)[i].as_py())
                first, last, keys, _ = window_runs(data, passage, count=False)
                wanted = np.isin(keys, batch.column(3)[i].values.to_numpy())
                begins = np.flatnonzero(np.repeat(wanted, last - first + 1))
                running = prefix_hashes(data)
                yield {"text_key": batch.column(0).take(pa.array(np.full(len(begins), i))), "copies": np.full(len(begins), batch.column(1)[i].as_py()),
                       "begin": begins, "head": span_hashes(running, begins, begins + half).view(np.int64),
                       "tail": span_hashes(running, begins + half, begins + passage).view(np.int64)}

    return map_batches(texts, run, "text_key binary, copies long, begin long, head long, tail long")


def _counted(windows: DataFrame, passage: int) -> DataFrame:
    """Spans of the windows that occur more than once (text_key, begin, end); equal ones are counted before they meet."""
    halves = F.struct("head", "tail").alias("halves")  # joined as one value, so that Spark deals both sides anew and can split frequent ones
    again = windows.groupBy("head", "tail").agg(F.sum("copies").alias("times")).filter("times > 1").select(halves)
    return windows.select("text_key", "begin", halves).join(again, "halves").select("text_key", "begin", (F.col("begin") + passage).alias("end"))


def _covered(snippets: DataFrame, passage: int, places: int) -> DataFrame:
    """Spans of bytes covered by repeated passages (text_key, begin, end), found by sorting each place's suffixes."""
    schema = pa.schema([("text_key", pa.binary()), ("begin", pa.int64()), ("end", pa.int64())])

    def sort(table: pa.Table) -> pa.Table:
        texts = table["snippet"].combine_chunks().dictionary_encode()
        strings, which = texts.dictionary.to_pylist(), texts.indices.to_numpy()
        copies = np.bincount(which, table["copies"].to_numpy(), len(strings))
        with TemporaryDirectory() as folder:
            marked = repeated_starts(strings, passage, folder)
        ends = np.cumsum([len(s) + 1 for s in strings])
        spans = []
        for i, string in enumerate(strings):
            starts = marked[ends[i] - len(string) - 1:ends[i] - 1]
            if copies[i] > 1:  # its suffixes have equal neighbours: those of its copies
                spans.append(np.array([[0, len(string)]]))
            else:
                spans.append(joined_spans(np.flatnonzero(starts), passage))
        counts = np.array([len(s) for s in spans])[which]
        rows = np.repeat(np.arange(len(which)), counts)
        found = np.concatenate([np.zeros((0, 2), np.int64), *(spans[i] for i in which)]) + table["begin"].to_numpy()[rows][:, None]
        columns = {"text_key": table["text_key"].combine_chunks().take(pa.array(rows)), "begin": found[:, 0], "end": found[:, 1]}
        return pa.Table.from_batches([record_batch(columns, schema)])

    placed = snippets.withColumn("place", F.pmod("key", F.lit(places)))
    return placed.groupBy("place").applyInArrow(sort, "text_key binary, begin long, end long")


def joined_spans(starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Maximal spans covered by spans of the given lengths at sorted starts; touching ones are one."""
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    ends = np.maximum.accumulate(starts + length)
    heads = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return np.stack([starts[heads], ends[np.append(heads[1:], len(starts)) - 1]], axis=1)


def repeated_spans(df: DataFrame, text_col: str, passage: int = 200) -> DataFrame:
    """Bytes of each distinct text that belong to passages found elsewhere too.

    Returns ``text_key``, the MD5 digest of the text, and ``spans``, unordered and maybe overlapping.
    """
    spark, found = df.sparkSession, new_output_path(df.sparkSession, "repeated-passages")
    texts = df.select(F.unhex(F.md5(F.col(text_col).cast("binary"))).alias("text_key"), F.col(text_col).alias("text")).filter(
        F.octet_length("text") >= passage)
    with scratch_folder(spark, "passage-keys") as folder:
        _keys(texts, passage).write.parquet(f"{folder}/keys")
        keys = spark.read.parquet(f"{folder}/keys")
        often = keys.groupBy("key").agg(F.sum("times").alias("times"), F.sum("size").alias("size")).filter("times > 1")
        often.select("key", "size", (F.col("size") > KEY_BYTES).alias("large")).write.parquet(f"{folder}/often")
        often = spark.read.parquet(f"{folder}/often")
        sizes = {r.large: r.size for r in often.groupBy("large").agg(F.sum("size").alias("size")).collect()}
        keys.select("text_key", "key").join(often.select("key", "large"), "key").write.parquet(f"{folder}/wanted")
        wanted = spark.read.parquet(f"{folder}/wanted")
        # texts without any such key stay where they are
        distinct = likely_among(texts, "text_key", wanted, "text_key").groupBy("text_key").agg(
            F.count("*").alias("copies"), F.first("text").alias("text"))

        def with_keys(large: bool) -> DataFrame:
            own = wanted.filter(F.col("large") == large).groupBy("text_key").agg(F.collect_set("key").alias("wanted"))
            return distinct.join(own, "text_key").select("text_key", "copies", "text", "wanted")

        places = max(PLACES * int(spark.conf.get("spark.sql.shuffle.partitions")), sizes.get(False, 0) // PLACE_BYTES, 1)
        spans = _covered(_snippets(with_keys(False), passage), passage, places)
        if True in sizes:
            spans = spans.union(_counted(_windows(with_keys(True), passage), passage))
        spans.groupBy("text_key").agg(F.collect_list(F.struct("begin", "end")).alias("spans")).write.parquet(found)
    return spark.read.parquet(found)


def remove_repeated(df: DataFrame, text_col: str, passage: int = 200, into: str = "repeats") -> DataFrame:
    """All rows and columns, and a struct ``into`` of ``removed`` (spans of bytes), ``kept`` (the other bytes) and ``text``.

    Every byte of a ``passage``-byte string that starts anywhere else too, in the same text
    included, is removed.  ``text`` is what is left of the text, where a character that loses
    some of its bytes goes whole.  Null texts are empty.  A column of that name is replaced.
    """
    rows = df.drop(into)
    found = repeated_spans(rows, text_col, passage).withColumnsRenamed({"text_key": "repeated_key", "spans": "repeated_spans"})

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, spans, strict=True):
            data = as_bytes(text)
            bounds = np.array(sorted((s["begin"], s["end"]) for s in own) if own is not None else [], np.int64).reshape(-1, 2)
            gone = joined_spans(bounds[:, 0], bounds[:, 1] - bounds[:, 0])
            keep = np.ones(len(data), bool)
            for begin, end in gone:
                keep[begin:end] = False
            kept = data[keep].tobytes()
            out.append(([{"begin": int(b), "end": int(e)} for b, e in gone], kept, kept.decode("utf-8", "ignore")))
        return pd.DataFrame(out, columns=["removed", "kept", "text"])

    # declared nondeterministic, or each use of a field would run it again
    cut = F.pandas_udf(cut, "removed array<struct<begin: long, end: long>>, kept binary, text string").asNondeterministic()
    keyed = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), F.unhex(F.md5(rows[text_col].cast("binary"))).alias("key"))
    # only rows that may lose something are shuffled to meet their spans
    some = likely_among(keyed, "key", found, "repeated_key").join(found, F.col("key") == F.col("repeated_key"), "left")
    none = likely_among(keyed, "key", found, "repeated_key", among=False).withColumn(
        "repeated_spans", F.lit(None).cast(found.schema["repeated_spans"].dataType))
    both = some.select("row", "repeated_spans").union(none.select("row", "repeated_spans"))
    return both.select("row.*", cut(F.col("row")[text_col], F.col("repeated_spans")).alias(into))


def corpus_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses, and a digest of what stays."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    size = F.aggregate("repeats.removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"])
    return remove_repeated(docs, "text").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("repeats.removed").cast("long").alias("n_spans"), F.sha2("repeats.kept", 256).alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with what is left of their texts, without those of which nothing is left.

    ``n_chars`` is counted anew if present.
    """
    into = "repeats" + "_" * max(map(len, docs.columns))  # no column of the documents has this name
    changed = F.size(f"{into}.removed") > 0
    left = remove_repeated(docs, "text", into=into).withColumn(
        "text", F.when(changed, F.col(f"{into}.text")).otherwise(F.col("text")))
    left = left.filter(~changed | (F.col("text") != ""))
    if "n_chars" in docs.columns:
        n_chars = F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)
