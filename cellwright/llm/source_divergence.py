"""Comparing the sources of each language by the terms they use.

Every two sources of a language are compared over all its terms.  That work is a cube: its cells
are a block of sources, another block of sources and a block of terms, and each is one group of
rows.  A source's counts are cut into slices by term block, and each slice is copied to the cells
that need it.  A cell returns what its terms add to each divergence, and these parts are added
up along the terms.  However many sources or terms there are, a cell stays small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches, record_batch
from cellwright.operators.ranks import numbered
from cellwright.session import new_output_path, table_path

#: Runs of letters and non-ASCII characters, once A-Z are in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Sources and terms along the sides of a cell, about.
SOURCES, TERMS = 32, 8192
#: Distinct terms that a counting task holds before it passes them on.
HELD = 1_000_000
#: All probability there is.
UNIT = 10**9


def _term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of terms and documents with them, by language and source, added up within each task.

    Every source also gives a row without a term, so that those without any are known.
    """

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[Columns]:
        for (lang, source), (found, docs_with) in counts.items():
            terms = list(found)
            yield {"lang": [lang] * (len(terms) + 1), "source": [source] * (len(terms) + 1), "term": [None, *terms],
                   "found": [0, *found.values()], "docs": [0, *(docs_with[t] for t in terms)]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        held = 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns, strict=True):
                terms = Counter(TERM.findall(text.as_py().encode().lower()))
                found, docs_with = counts.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                held -= len(found)
                found.update(terms)
                docs_with.update(terms.keys())
                held += len(found)
                if held > HELD:
                    yield from rows(counts)
                    counts, held = {}, 0
        yield from rows(counts)

    read = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return map_batches(read, run, "lang string, source string, term string, found long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("found").alias("found"), F.sum("docs").alias("docs"))


def probability(found: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole parts of ``UNIT``, never 0; exact for counts of any size."""
    product = F.lit(UNIT).cast("decimal(10,0)") * (found + 1).cast("decimal(20,0)")
    return F.coalesce(F.call_function("div", product, F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)")), F.lit(0)) + 1


def divergence(p: Column, q: Column) -> Column:
    """What a term adds to the chi-squared divergence of p from q, in whole numbers."""
    return F.call_function("div", (p - q) * (p - q), q)


def _cell_parts(cells: DataFrame) -> DataFrame:
    """Per ordered pair of sources that meet in a cell: the divergence over its terms, and their number.

    ``cells`` has ``lang``, ``a``, ``b`` and ``t``, which name the cell, and ``number``, ``block``, ``term`` and
    ``p``; the row without a term says what p a source has for all terms that it lacks.
    """
    schema = pa.schema([("number", pa.int64()), ("other", pa.int64()), ("value", pa.int64()), ("seen", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        known = table["term"].combine_chunks().dictionary_encode()
        codes = known.indices.to_numpy(zero_copy_only=False)
        lacking = np.isnan(codes) if known.null_count else np.zeros(len(codes), dtype=bool)
        number, block, p = (table[c].to_numpy() for c in ("number", "block", "p"))
        sources, firsts = np.unique(number[lacking], return_index=True)
        shares = np.repeat(p[lacking][firsts][:, None], len(known.dictionary), axis=1)
        shares[np.searchsorted(sources, number[~lacking]), codes[~lacking].astype(np.int64)] = p[~lacking]
        blocks = block[lacking][firsts]
        rows, columns = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks == blocks.max())
        parts = []
        for i in rows:
            squares = (shares[columns] - shares[i])**2
            parts.append((np.full(len(columns), sources[i]), sources[columns], (squares // shares[columns]).sum(axis=1)))
            if blocks.min() != blocks.max():
                parts.append((sources[columns], np.full(len(columns), sources[i]), (squares // shares[i]).sum(axis=1)))
        one, other, value = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pa.Table.from_batches([record_batch({"number": one, "other": other, "value": value, "seen": np.full(len(one), shares.shape[1])}, schema)])

    return cells.groupBy("lang", "a", "b", "t").applyInArrow(compare, "number long, other long, value long, seen long")


def compare_sources(df: DataFrame, lang_col: str, source_col: str, text_col: str, min_docs: int = 3, top: int = 200) -> DataFrame:
    """How far every source of a language is from each other one, and which terms set it apart.

    Terms are runs of letters, A-Z in lower case; each language keeps those in at least ``min_docs``
    of its documents.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    "pair" the item is another source of the language and the value the divergence from it over
    all terms kept; in part "term" it is a term more frequent in the source than in the
    language, and what it adds to the divergence from the language, for the ``top`` first.  Nulls
    are read as empty.  Sources without terms count as using all terms alike.
    """
    spark, folder = df.sparkSession, new_output_path(df.sparkSession, "source-divergence")
    _term_counts(df.select(F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    by_term = counts.filter("term is not null").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("found").alias("lang_found"))
    by_term.filter(F.col("docs") >= min_docs).drop("docs").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "found", "lang_found").write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_found").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("found").alias("total"))
    sources = counts.filter("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    numbered(sources, [F.col("lang"), F.col("source")]).withColumns({
        "block": F.floor(F.col("number") / SOURCES), "lacking": probability(F.lit(0), F.col("total"), F.col("terms")),
        "term_blocks": F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS))}).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    reach = sources.groupBy("lang").agg(F.min("block").alias("low"), F.max("block").alias("high"))
    placed = sources.join(reach, "lang")
    shares = kept.join(placed, ["lang", "source"]).withColumn("p", probability(F.col("found"), F.col("total"), F.col("terms")))

    t = F.pmod(F.xxhash64("term"), F.col("term_blocks"))
    slices = shares.select("lang", "number", "block", "low", "high", t.alias("t"), "term", "p").union(placed.select(
        "lang", "number", "block", "low", "high", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)), F.lit(None), "lacking"))
    copies = slices.withColumn("with", F.explode(F.sequence("low", "high")))
    cells = copies.select("lang", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "t", "number", "block", "term", "p")
    parts = _cell_parts(cells).filter("number <> other").groupBy("number", "other").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    one = sources.select("number", "lang", "source", "terms", F.col("lacking").alias("p"))
    other = sources.select(F.col("number").alias("other"), F.col("source").alias("item"), F.col("lacking").alias("q"))
    pairs = parts.join(one, "number").join(other, "other").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.col("value") + (F.col("terms") - F.col("seen")) * divergence(F.col("p"), F.col("q"))).alias("value"))

    q = probability(F.col("lang_found"), F.col("lang_total"), F.col("terms"))
    telling = shares.withColumn("q", q).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(telling.select("*", rank).filter(F.col("rank") <= top))


def compare_corpus_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divergences between the sources of every language in the corpus, and the terms that set each apart."""
    return compare_sources(spark.read.parquet(table_path(sf_dir, "documents")), "lang", "source", "text")
