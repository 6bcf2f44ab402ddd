"""Mixing sources to target weights: how many words of every document a training mix takes.

Targets are found by capped water-filling: the words wanted are shared by weight, sources that
would have to be repeated more often than allowed are held at that limit, and what they leave
is shared among the others until none is above.  A source is then taken in whole repetitions
and a last, fractional one.  That one takes documents in a seeded random order up to the exact
word at which the target is met, so only the document there is taken in part.

The place in the order is found digit by digit from sums over ranges of the order, so neither
a source nor the list of sources ever has to be in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwright.operators.ranks import numbered
from cellwright.session import new_output_path, table_path

#: What separates words: the blank and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the 64-bit random order that one pass settles.
DIGIT = 16


def water_levels(sources: DataFrame, wanted: float, max_epochs: float) -> DataFrame:
    """``sources`` with ``target``, each one's share of the ``wanted`` words.

    ``sources`` has ``source_size`` and ``weight``.  No target exceeds ``max_epochs`` times its
    source's size; if so many words can't be had, all targets stand at that limit.
    """
    limit, level, held = F.col("source_size") * F.lit(float(max_epochs)), 0.0, None
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        count, taken, weights = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if count == held or not weights:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        # the level only rises, so a source that was held at its limit stays there
        held, level = count, max(level, (wanted - (taken or 0.0)) / weights)


def _ends(docs: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """Where in the random order the last repetition of each source ends.

    Returns ``number``, ``end`` and ``part``, the share of the words exactly there that is taken.
    """
    spark = docs.sparkSession
    rest = F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")
    ends = sources.filter("source_size > 0").select("number", F.lit(0).cast("long").alias("end"), rest.alias("rest"))
    for shift in range(64 - DIGIT, -1, -DIGIT):
        within = F.shiftright("order", shift + DIGIT) == F.shiftright("end", shift + DIGIT) if shift + DIGIT < 64 else F.lit(True)
        digit = F.shiftright("order", shift).bitwiseAND(F.lit((1 << DIGIT) - 1))
        sums = docs.filter("size > 0").join(ends, "number").filter(within).groupBy("number", "end", "rest", digit.alias("digit")).agg(F.sum("size").alias("there"))
        # at most 2^DIGIT ranges of a source meet here
        earlier = Window.partitionBy("number").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        reached = sums.withColumn("rest", F.col("rest") - F.coalesce(F.sum("there").over(earlier), F.lit(0))).filter("rest >= 0")
        last = reached.groupBy("number").agg(F.max_by(F.struct("digit", "end", "rest", "there"), "digit").alias("s"))
        last.select("number", F.col("s.end").bitwiseOR(F.shiftleft(F.col("s.digit"), shift)).alias("end"), "s.rest", "s.there").write.parquet(f"{folder}/{shift}")
        found = spark.read.parquet(f"{folder}/{shift}")
        ends = found.drop("there")
    return found.select("number", "end", F.least(F.lit(1.0), F.col("rest") / F.col("there")).alias("part"))


def mix_sources(df: DataFrame, id_col: str, text_col: str, source_col: str, weight: Column, share: float,
                max_epochs: float, seed: int = 0) -> DataFrame:
    """Per row: ``doc_id``, ``size`` in words, ``source``, ``source_size``, ``target`` and ``taken``.

    The mix takes ``share`` times all words there are, shared among the sources by ``weight``, a
    function of ``number``, a source's place from 0 in the order of names with null last.
    ``taken`` counts a document's words in the mix, repeats included.  A null text has no words.
    Rows equal in id and text are taken alike.
    """
    spark, folder = df.sparkSession, new_output_path(df.sparkSession, "source-mix")
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), id_col, text_col).bitwiseAND(F.lit(2**63 - 1))
    df.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), order.alias("order")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered(sums, [F.col("source").asc_nulls_last()]).withColumn("weight", weight.cast("double")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    water_levels(sources, wanted, max_epochs).withColumnRenamed("source", "name").write.parquet(f"{folder}/targets")
    sources = spark.read.parquet(f"{folder}/targets")
    docs = sizes.join(sources, sizes["source"].eqNullSafe(sources["name"]))

    ends = _ends(docs.select("number", "size", "order"), sources, f"{folder}/ends")
    last = F.when(F.col("order") < F.col("end"), F.col("size")).when(F.col("order") == F.col("end"), F.round(F.col("size") * F.col("part"))).otherwise(0)
    taken = F.floor(F.col("target") / F.nullif("source_size", F.lit(0))) * F.col("size") + last
    return docs.join(ends, "number", "left").select(
        "doc_id", "size", "source", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def mix_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A mix half again as large as the corpus, its sources weighing 3, 1, 2 and so on, none taken more than twice."""
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("number") % 3 + 1).cast("int"))
    return mix_sources(spark.read.parquet(table_path(sf_dir, "documents")), "doc_id", "text", "source", weight, share=1.5, max_epochs=2)
