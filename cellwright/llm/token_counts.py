"""Token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks.  Two chunks are joined where both put a token
boundary at the same edge of a word, with equal tokens on both sides: from there on the result
does not depend on what came before.  Where an overlap shows no such place, it is widened
until it does or the chunk reaches the end of the text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches
from cellwright.llm.encoding import text_encoder, tokenizer_path
from cellwright.session import table_path

#: Ids of a piece of text and the character at which each begins.
Offsets = tuple[list[int], list[int]]

#: Equal tokens wanted on both sides of a boundary before it counts as stable.
AGREEING = 4


def _encode_pieces(processor) -> Callable[[str], Offsets]:
    def encode(text: str) -> Offsets:
        pieces = processor.encode(text, out_type="proto").pieces  # with offsets in bytes
        before = list(accumulate((len(c.encode()) for c in text), initial=0))
        return [p.id for p in pieces], [bisect_left(before, p.begin) for p in pieces]

    return encode


class TokenCounter:
    """Counts tokens as the vocabulary's own library gives them for the whole text."""

    def __init__(self, path: str, chunk: int = 1 << 15, overlap: int = 256) -> None:
        self.chunk, self.overlap = chunk, overlap
        if path.endswith(".model"):
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_file=path)
            self.count_whole = lambda text: len(processor.encode(text))
            self.with_offsets = _encode_pieces(processor)
        else:
            encoder = text_encoder(path)

            def with_offsets(text: str) -> Offsets:
                encoding = encoder.tokenizer.encode(text, add_special_tokens=False)
                return encoding.ids, [begin for begin, _ in encoding.offsets]

            self.count_whole = lambda text: len(encoder.encode(text)) // 4
            self.with_offsets = with_offsets

    def count(self, text: str | None) -> int:
        """Number of tokens; a null text has none."""
        if not text:
            return 0
        if len(text) <= self.chunk:
            return self.count_whole(text)
        total, begin, first = 0, 0, 0
        ids, starts = self._encoded(text, 0, self.chunk + self.overlap)
        while begin + self.chunk < len(text):
            following, width = begin + self.chunk, self.overlap
            next_ids, next_starts = self._encoded(text, following, following + self.chunk + self.overlap)
            while (joint := self._joint(text, ids, starts, next_ids, next_starts)) is None:
                if following + width >= len(text):
                    return total + len(ids) - first
                width *= 4
                ids, starts = self._encoded(text, begin, following + width)
                if width > self.chunk:
                    next_ids, next_starts = self._encoded(text, following, following + width + self.chunk)
            total += joint[0] - first
            begin, first, ids, starts = following, joint[1], next_ids, next_starts
        return total + len(ids) - first

    def _encoded(self, text: str, begin: int, end: int) -> tuple[list[int], list[int]]:
        """Ids of a chunk and the place in the text where each begins."""
        ids, starts = self.with_offsets(text[begin:end])
        return ids, [begin + start for start in starts]

    @staticmethod
    def _joint(text: str, ids: list[int], starts: list[int], next_ids: list[int], next_starts: list[int]) -> tuple[int, int] | None:
        """Indices of the first stable boundary in a chunk and in the next one, or None."""
        places: dict[int, int] = {}
        for k in range(bisect_left(starts, next_starts[0]) if next_starts else len(starts), len(starts)):
            places.setdefault(starts[k], k)
        for j in range(AGREEING, len(next_starts) - AGREEING):
            at = next_starts[j]
            if not starts or at > starts[-1] or at == len(text):
                return None
            i = places.get(at, 0)
            if i < AGREEING or text[at].isspace() == text[at - 1].isspace():
                continue
            if ids[i - AGREEING:i + AGREEING] == next_ids[j - AGREEING:j + AGREEING]:
                return i, j
        return None


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per worker process and vocabulary."""
    return TokenCounter(path)


def count_tokens(df: DataFrame, id_col: str, text_col: str, vocabulary: str, limit: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counter = token_counter(vocabulary)
        for batch in batches:
            yield {"id": batch.column(0), "n_bytes": batch.column(1),
                   "n_tokens": [counter.count(text.as_py()) for text in batch.column(2)]}

    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    rows = df.select(F.col(id_col).cast("long"), n_bytes, F.col(text_col))
    counted = map_batches(rows, run, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def corpus_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2048 tokens."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return count_tokens(docs, "doc_id", "text", tokenizer_path("word_bpe_49k.json"), limit=2048)
