"""Quality rules over whole texts, run as a short-circuit cascade.

Every rule rejects a text for one measured fault.  What a rule costs and how much it rejects
is measured on a sample first; rules then run in order of rejections per second, and a text
leaves at the first that rejects it.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches
from cellwright.llm.text import NON_BLANK, as_bytes, prefix_hashes, run_hashes, span_hashes, word_spans
from cellwright.session import table_path

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_BLANKS = " \t\n\v\f\r"


class Measures:
    """Measures of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def data(self) -> np.ndarray:
        return as_bytes(self.text)

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        return word_spans(self.data, NON_BLANK)

    @cached_property
    def n_words(self) -> int:
        return len(self.spans[0])

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return int(np.count_nonzero((_CHARACTER & NON_BLANK)[self.data]))

    @cached_property
    def n_symbols(self) -> int:
        return int(np.count_nonzero(_SYMBOL[self.data]))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that have a word."""
        return [line for line in self.text.split("\n") if line.strip(_BLANKS)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in three-word windows that the text has twice or more."""
        hashes = run_hashes(span_hashes(prefix_hashes(self.data), *self.spans), 3)
        if not len(hashes):
            return 0
        order = np.argsort(hashes)
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(self.n_words, dtype=bool)
        starts = np.concatenate([order[1:][same], order[:-1][same]])
        for i in range(3):
            repeated[starts + i] = True
        return int(np.count_nonzero(repeated))


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[Measures], bool]


#: Rules that every text must pass first: enough words, and no more than half of them in repeated windows.
BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repetitive", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 20 * m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > len(m.lines)),
)

#: Texts on which the rules' cost and selectivity are measured.
SAMPLE = 500


def order_rules(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejections per second on the given texts, best first."""
    worth = {}
    for rule in rules:
        measures = [Measures(text) for text in texts]
        began = time.perf_counter()
        rejected = sum(rule.rejects(m) for m in measures)
        worth[rule.name] = rejected / max(time.perf_counter() - began, 1e-9)
    return tuple(sorted(rules, key=lambda rule: -worth[rule.name]))


def judge(measures: Measures, rules: tuple[Rule, ...]) -> str | None:
    """Name of the first rule that rejects the text, or None."""
    return next((rule.name for rule in rules if rule.rejects(measures)), None)


def apply_quality_rules(df: DataFrame, id_col: str, text_col: str, rules: tuple[Rule, ...] = RULES,
                        measures: tuple[str, ...] = ()) -> DataFrame:
    """Per row: ``doc_id``, ``rejected_by`` (null for kept texts) and the named ``measures``.

    Null texts are judged as empty ones.  The cascade's order comes from the first
    ``SAMPLE`` rows that Spark finds; which of several failing rules is named depends on it.
    """
    sample = [row[0] for row in df.select(text_col).limit(SAMPLE).collect()]
    ordered = order_rules(sample, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            columns: Columns = {"doc_id": batch.column(0), "rejected_by": []} | {name: [] for name in measures}
            for text in batch.column(1):
                measured = Measures(text.as_py())
                columns["rejected_by"].append(judge(measured, ordered))
                for name in measures:
                    columns[name].append(getattr(measured, name))
            yield columns

    kind = dict(df.dtypes)[id_col]
    wanted = "".join(f", {name} long" for name in measures)
    return map_batches(df.select(id_col, text_col), run, f"doc_id {kind}, rejected_by string{wanted}")


def corpus_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = apply_quality_rules(spark.read.parquet(table_path(sf_dir, "documents")), "doc_id", "text", measures=(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), F.col("rejected_by").isNull().alias("kept"), "rejected_by")
