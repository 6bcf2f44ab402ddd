"""Toxicity scores for whole texts from a recurrent network over overlapping windows of words.

Each word enters the network as a whole and by its characters, its beginning and any five
letters within it, so that inflected and compounded forms are recognised too.  The inputs say
how strongly each goes with toxic documents among the labelled ones.  A text scores as its
worst window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches
from cellwright.llm.recurrent import Weights, logits, train
from cellwright.llm.text import LETTERS_AND_DIGITS, as_bytes, lower_ascii, prefix_hashes, run_hashes, span_hashes, word_spans
from cellwright.session import table_path

#: Words in a window, and words between the beginnings of two windows.
WINDOW, STRIDE = 32, 16
#: Bytes in the beginning of a word, and in a piece from anywhere within it.
BEGINNING, PIECE = 8, 5
#: Inputs of a word: itself, its beginning, its most telling piece.
INPUTS = 3
#: Entries of the table of each input, by hash.
BUCKETS = 1 << 18
#: A window without any sign.
NEUTRAL = np.zeros((WINDOW, INPUTS), np.float32)
#: Labelled texts of each kind that the model is fitted on, at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 3000, 6000
#: Parts of these texts, each seen by tables from the others.
PARTS = 5
#: Score from which a text counts as toxic.
THRESHOLD = 0.7
#: Documents that take no part in fitting, so that accuracy can be measured on them.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)"


@dataclass
class ToxicityModel:
    """Input tables, network weights and what turns the worst window's logit into that of the text."""

    tables: np.ndarray
    network: Weights | None = None
    slope: float = 1.0
    shift: float = 0.0

    def inputs(self, text: str | None) -> np.ndarray:
        """The inputs of every word of a text."""
        (words, beginnings, pieces), holders = _buckets(text)
        by_piece = np.zeros(len(words), np.float32)
        heads = np.flatnonzero(np.diff(holders, prepend=-1))
        if len(heads):
            by_piece[holders[heads]] = np.maximum.reduceat(self.tables[2, pieces], heads)
        return np.stack([self.tables[0, words], self.tables[1, beginnings], by_piece], axis=1)

    def worst_windows(self, texts: list[str | None]) -> np.ndarray:
        """Highest logit among each text's windows."""
        if self.network is None:
            return np.full(len(texts), -3.0)
        worst = np.full(len(texts), float(logits(self.network, NEUTRAL[:, None])[0][0]))
        found = [(i, window) for i, text in enumerate(texts) for window in telling_windows(self.inputs(text))]
        for at in range(0, len(found), 8192):
            owners, windows = zip(*found[at:at + 8192], strict=True)
            np.maximum.at(worst, list(owners), logits(self.network, np.stack(windows, axis=1))[0])
        return worst

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Score from 0 to 1 of each text."""
        return 1 / (1 + np.exp(-self.slope * self.worst_windows(texts) - self.shift))


def _buckets(text: str | None) -> tuple[list[np.ndarray], np.ndarray]:
    """Table entries of a text's words, their beginnings and their pieces, and the word each piece is in."""
    data = lower_ascii(as_bytes(text))
    starts, ends = word_spans(data, LETTERS_AND_DIGITS)
    running = prefix_hashes(data)
    counts = np.maximum(ends - starts - PIECE + 1, 0)
    holders = np.repeat(np.arange(len(starts)), counts)
    at = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    spans = (starts, ends), (starts, np.minimum(ends, starts + BEGINNING)), (at, at + PIECE)
    return [(span_hashes(running, a, b) & np.uint64(BUCKETS - 1)).astype(np.int64) for a, b in spans], holders


def telling_windows(inputs: np.ndarray) -> list[np.ndarray]:
    """All overlapping windows with any input above 0; the others are alike and share the neutral score.

    The last window is filled up with neutral words.
    """
    marked = np.flatnonzero(inputs.any(axis=1))
    if not len(marked):
        return []
    last = max(0, -(-(len(inputs) - WINDOW) // STRIDE))
    begins = np.unique(np.concatenate([marked // STRIDE - i for i in range(WINDOW // STRIDE)]))
    padded = np.concatenate([inputs, np.zeros((WINDOW + STRIDE, inputs.shape[1]), np.float32)])
    return [padded[b * STRIDE:b * STRIDE + WINDOW] for b in begins if 0 <= b <= last]


def _association(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Per table entry, how much likelier it is in toxic texts, on a log scale; 0 unless clearly so.

    ``counts`` has the clean and the toxic texts with each entry, ``totals`` those there are.
    """
    (clean, toxic), (n_clean, n_toxic) = counts, totals
    share = (clean + toxic + 0.5) / (n_clean + n_toxic + 1)
    error = np.sqrt(share * (1 - share).clip(1e-9) * (1 / n_clean + 1 / n_toxic))
    sure = toxic / n_toxic - clean / n_clean > 4 * error
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.where(sure, np.clip((ratio - 2) / 2, 0, 3), 0).astype(np.float32)


def _without_copies(texts: list[str | None], toxic: np.ndarray) -> tuple[list[str | None], np.ndarray]:
    """The first text of each group of copies, near ones included: those that share an extreme word-run hash."""
    seen: set[int] = set()
    kept = []
    for i, text in enumerate(texts):
        words = _buckets(text)[0][0]
        runs = run_hashes(words.astype(np.uint64), min(3, len(words))) if len(words) else words
        if len(runs) and not seen & (ends := {int(runs.min()), int(runs.max())}):
            seen |= ends
            kept.append(i)
    return [texts[i] for i in kept], toxic[kept]


def _calibrated(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that fits the labels best, from a grid around the plain one."""
    grid = [(slope, shift) for slope in np.linspace(0.1, 2, 20) for shift in np.linspace(-12, 6, 73)]
    signs = np.where(toxic, -1.0, 1.0)
    losses = [np.logaddexp(0, signs * (slope * worst + shift)).mean() for slope, shift in grid]
    slope, shift = grid[int(np.argmin(losses))]
    return float(slope), float(shift)


def fit_toxicity(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Fit the input tables and the network; without enough texts of both kinds every score is low and alike.

    The network sees each text by tables from the other parts of the texts, so that it learns
    how far they can be trusted on unseen ones.  Each text gives its strongest window, and
    each clean one also a window without any sign.
    """
    texts, labels = _without_copies(texts, np.array(toxic, dtype=bool))
    part = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % PARTS  # parts have their share of either kind
    totals = np.array([[np.count_nonzero((part == p) & (labels == kind)) for kind in (False, True)] for p in range(PARTS)]).reshape(-1, 2)
    if not totals.all():
        return ToxicityModel(np.zeros((INPUTS, BUCKETS), np.float32))
    counts = np.zeros((PARTS, INPUTS, 2, BUCKETS), np.float32)  # by part, input and label
    for text, p, label in zip(texts, part, labels.astype(int), strict=True):
        for kind, entries in enumerate(_buckets(text)[0]):
            counts[p, kind, label, np.unique(entries)] += 1
    whole, everyone = counts.sum(axis=0), totals.sum(axis=0)
    crossed = [ToxicityModel(np.stack([_association(c, everyone - totals[p]) for c in whole - counts[p]])) for p in range(PARTS)]
    x, y = [NEUTRAL], [0]
    for text, p, label in zip(texts, part, labels, strict=True):
        windows = telling_windows(crossed[p].inputs(text))
        if windows:
            x.append(max(windows, key=lambda w: float(w.sum())))
            y.append(int(label))
        if not label:
            x.append(NEUTRAL)
            y.append(0)
    model = ToxicityModel(np.stack([_association(c, everyone) for c in whole]))
    if any(y):
        model.network = train(np.stack(x, axis=1), np.array(y, dtype=np.float32))
        worst = np.zeros(len(texts))
        for p in range(PARTS):
            own = np.flatnonzero(part == p)
            worst[own] = replace(crossed[p], network=model.network).worst_windows([texts[i] for i in own])
        model.slope, model.shift = _calibrated(worst, labels)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str | None], list[int]]:
    """Texts and labels to fit on: a bounded sample of each kind, leaving the held-out third alone."""
    known = labels.filter("toxic is not null").filter(f"not {HELD_OUT}").select(F.col("doc_id").alias("label_id"), "toxic").distinct()
    chosen = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("label_id"), "label_id").limit(n)
              for kind, n in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    picked = chosen[0].union(chosen[1])
    rows = docs.select("doc_id", "text").join(picked, F.col("doc_id") == F.col("label_id")).orderBy(F.desc("toxic"), "doc_id", "text").select("text", "toxic").collect()
    return [row.text for row in rows], [int(row.toxic) for row in rows]


def score_toxicity(df: DataFrame, id_col: str, text_col: str, model: ToxicityModel) -> DataFrame:
    """Per row: ``doc_id`` and ``score``; null and empty texts get the score of a text without any sign."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield {"doc_id": part.column(0), "score": model.score(part.column(1).to_pylist())}

    return map_batches(df.select(id_col, text_col), run, f"doc_id {dict(df.dtypes)[id_col]}, score double")


def corpus_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score of every document by a model fitted on two thirds of the labelled ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit_toxicity(*labelled_sample(docs, spark.read.parquet(table_path(sf_dir, "labels"))))
    return score_toxicity(docs, "doc_id", "text", model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that score below the threshold."""

    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(texts.iloc[at:at + 256].tolist()) for at in range(0, len(texts), 256)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.filter(F.pandas_udf(score, "double")("text") < THRESHOLD)
