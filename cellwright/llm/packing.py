"""Packing token sequences of documents or instruction examples into training sequences.

Vector bin packing: every sequence has limits on tokens, on segments and on tokens that
bear loss.  The next piece placed is the one whose demands point most in the direction of
what is left, measured by their dot product.  What no whole piece fits is filled by cutting one.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches
from cellwright.llm.encoding import text_encoder, tokenizer_path
from cellwright.session import table_path


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and the smallest gap worth cutting a piece for."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048
    smallest_cut: int = 16


class Pool:
    """Pieces waiting for a sequence: document, first token, length, and where its document's loss begins."""

    def __init__(self, limits: Limits) -> None:
        self.limits = limits
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.pieces = np.zeros((0, 4), dtype=np.int64)

    def add(self, documents: list[tuple[int, int, int]]) -> None:
        """Add documents given as (number, tokens, tokens before the first that bears loss)."""
        new = [(doc, 0, tokens, loss_from) for doc, tokens, loss_from in documents]
        self.pieces = np.concatenate([self.pieces, np.array(new, dtype=np.int64).reshape(-1, 4)])

    def tokens(self) -> int:
        return int(self.pieces[:, 2].sum())

    def _demands(self) -> np.ndarray:
        _, start, length, loss_from = self.pieces.T
        loss = np.clip(start + length - np.maximum(start, loss_from), 0, None)
        return np.stack([length, np.ones_like(length), loss], axis=1)

    def _longest_head(self, piece: np.ndarray, left: np.ndarray) -> int:
        """How many tokens of a piece's beginning fit."""
        free_of_loss = max(0, piece[3] - piece[1])
        return int(min(piece[2], left[0], free_of_loss + left[2]))

    def next_sequence(self) -> list[tuple[int, int, int]]:
        """Fill one sequence and return its pieces as (document, first token, length)."""
        left, placed = self.capacity.copy(), []
        demands = self._demands()
        weights = demands.mean(axis=0) / self.capacity.astype(float) ** 2
        waiting = np.ones(len(demands), dtype=bool)
        while left[0] and left[1]:
            fits = np.flatnonzero(waiting & (demands <= left).all(axis=1))
            if len(fits):
                best = fits[np.argmax(demands[fits] @ (weights * left))]
                placed.append(tuple(self.pieces[best, :3]))
                left -= demands[best]
                waiting[best] = False
                continue
            rest = np.flatnonzero(waiting)
            if not len(rest) or (placed and left[0] < self.limits.smallest_cut):
                break
            longest = rest[np.argmax(self.pieces[rest, 2])]
            head = self._longest_head(self.pieces[longest], left)
            if not head or (placed and head < self.limits.smallest_cut):
                break
            placed.append((self.pieces[longest, 0], self.pieces[longest, 1], head))
            self.pieces[longest, 1:3] += (head, -head)
            break
        self.pieces = self.pieces[waiting]
        return [tuple(map(int, piece)) for piece in placed]


#: Sequences' worth of tokens that a task gathers before it fills any, and keeps back until its last rows.
GATHERED, KEPT = 400, 100


def pack_documents(df: DataFrame, id_col: str, text_col: str, vocabulary: str, end_id: int,
                   limits: Limits = Limits(), prompt_col: str | None = None) -> DataFrame:
    """Encode documents and pack them; every token, the closing ``end_id`` included, lies in one piece.

    ``prompt_col`` names text that comes first and bears no loss.  Null texts are empty.
    Each task packs its own rows, so nothing is shuffled and only a task's last sequences
    stay part empty.  Returns one row per piece: ``doc_id``, ``start``, ``doc_tokens``,
    ``sequence_id``, ``offset``, ``ids`` (little-endian unsigned 32-bit) and ``loss_tokens``.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoder, end = text_encoder(vocabulary), struct.pack("<I", end_id)
        pool, docs, added, sequence = Pool(limits), {}, 0, TaskContext.get().partitionId() << 33

        def fill(until: int) -> Columns:
            nonlocal sequence, docs
            rows = []
            while len(pool.pieces) and pool.tokens() > until:
                offset = 0
                for doc, start, length in pool.next_sequence():
                    doc_id, ids, loss_from = docs[doc]
                    loss = max(0, start + length - max(start, loss_from))
                    rows.append((doc_id, start, len(ids) // 4, sequence, offset, ids[4 * start:4 * (start + length)], loss))
                    offset += length
                sequence += 1
            docs = {doc: docs[doc] for doc in set(pool.pieces[:, 0].tolist())}
            names = ("doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids", "loss_tokens")
            return dict(zip(names, zip(*rows, strict=True) if rows else [[]] * 7, strict=True))

        for batch in batches:
            fresh, gathered = [], pool.tokens()
            for doc_id, text, prompt in zip(*(batch.column(i) for i in range(3)), strict=True):
                before = encoder.encode(prompt.as_py())
                ids = before + encoder.encode(text.as_py()) + end
                docs[added] = doc_id.as_py(), ids, len(before) // 4
                fresh.append((added, len(ids) // 4, len(before) // 4))
                added, gathered = added + 1, gathered + len(ids) // 4
                if gathered > GATHERED * limits.tokens:
                    pool.add(fresh)
                    yield fill(KEPT * limits.tokens)
                    fresh, gathered = [], pool.tokens()
            pool.add(fresh)
        yield fill(0)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None)
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), prompt.cast("string").alias("prompt"))
    return map_batches(rows, run, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, "
                                  "ids binary, loss_tokens long")


def packed_sequences(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack documents into sequences of 2048 tokens; one row per piece with a checksum of its ids."""
    return pack_documents(docs, "doc_id", "text", vocabulary, end_id=1).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the whole corpus into training sequences."""
    return packed_sequences(spark.read.parquet(table_path(sf_dir, "documents")), tokenizer_path("word_bpe_49k.json"))
