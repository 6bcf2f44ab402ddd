"""Finding texts within a few edits of each other, for whole tables of them.

Edits are insertions, deletions, substitutions and swaps of two neighbours, with no part edited
twice.  Texts that few edits apart become equal when each loses as many characters, so short
texts are joined on all that is left of them after such losses.  Long texts have too many of
these; they are cut into so many pieces that the edits must leave one whole.  Both joins only
propose pairs, whose distance is then counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most edits that are ever allowed.
MOST = 2
#: Texts up to this length are joined on what is left after deletions, longer ones on pieces.
SHORT = 24


def allowed_edits(term: Column) -> Column:
    """Edits that a text may differ by: 0 up to 2 characters, 1 up to 5, else 2."""
    return F.when(F.length(term) <= 2, 0).when(F.length(term) <= 5, 1).otherwise(MOST)


def edit_distance(a: Column, b: Column, most: int = MOST) -> Column:
    """Edits between two texts, null if more than ``most``; takes time in proportion to their length.

    Only places up to ``most`` from the diagonal are visited, so a row has 2 * most + 1 numbers.
    """
    x, y = F.split(a, ""), F.split(b, "")
    width = F.sequence(F.lit(0), F.lit(2 * most))

    def row(rows: Column, i: Column) -> Column:
        above, before_that = rows["last"], rows["earlier"]

        def cell(done: Column, d: Column) -> Column:
            j = i + d - most
            same = F.get(x, i - 1) == F.get(y, j - 1)
            swapped = (i > 1) & (j > 1) & (F.get(x, i - 1) == F.get(y, j - 2)) & (F.get(x, i - 2) == F.get(y, j - 1))
            steps = F.least(F.get(above, d + 1) + 1, F.get(done, d - 1) + 1, F.get(above, d) + F.when(same, 0).otherwise(1),
                            F.when(swapped, F.get(before_that, d) + 1))
            return F.concat(done, F.array(F.when((j < 0) | (j > F.length(b)), F.lit(None)).when(j == 0, i).otherwise(steps).cast("int")))

        return F.struct(above.alias("earlier"), F.aggregate(width, F.array().cast("array<int>"), cell).alias("last"))

    start = F.struct(F.array().cast("array<int>").alias("earlier"),
                     F.transform(width, lambda d: F.when(d >= most, d - most).cast("int")).alias("last"))
    rows = F.aggregate(F.sequence(F.lit(1), F.length(a)), start, row)
    found = F.get(rows["last"], F.length(b) - F.length(a) + most)
    found = F.when(a == "", F.length(b)).when(b == "", F.length(a)).otherwise(found)
    return F.when(found <= most, found)


def _left_after_deletions(text: Column) -> Column:
    """Hashes of what is left of a text after up to as many deletions as it may have edits."""
    places = F.sequence(F.lit(1), F.length(text))

    def without(i: Column, j: Column) -> Column:
        return F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, j - i - 1), F.substr(text, j + 1)))

    end = F.length(text) + 1
    one = F.transform(places, lambda i: without(i, end))
    two = F.flatten(F.transform(places, lambda i: F.transform(F.filter(places, lambda j: j > i), lambda j: without(i, j))))
    edits = allowed_edits(text)
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(edits > 0, one).otherwise(F.array()), F.when(edits > 1, two).otherwise(F.array())))


def _pieces(text: Column, length: Column, shift: Column) -> Column:
    """Hashes of the pieces that a text of some length is cut into, read from ``text`` a few places further on."""
    count = 2 * MOST + 1
    return F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda s: F.xxhash64(length, s, F.substr(
        text, F.floor(length * s / count).cast("int") + shift + 1, (F.floor(length * (s + 1) / count) - F.floor(length * s / count)).cast("int"))))


def close_texts(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """All pairs of a ``term`` and a text of the vocabulary within the term's allowed edits.

    Both tables have one column of distinct texts without nulls.  Returns ``term``, ``found`` and
    ``distance``.
    """
    term, found = F.col(terms.columns[0]).alias("term"), F.col(vocabulary.columns[0]).alias("found")
    terms, vocabulary = terms.select(term), vocabulary.select(found)
    short = terms.filter(F.length("term") <= SHORT).select("term", F.explode(_left_after_deletions(F.col("term"))).alias("key")).join(
        vocabulary.filter(F.length("found") <= SHORT + MOST).select("found", F.explode(_left_after_deletions(F.col("found"))).alias("key")), "key")
    around = F.sequence(F.lit(-MOST), F.lit(MOST))
    whole = F.col("found")
    shifted = F.flatten(F.transform(around, lambda more: F.flatten(F.transform(around, lambda shift: _pieces(whole, F.length(whole) + more, shift)))))
    long = terms.filter(F.length("term") > SHORT).select("term", F.explode(_pieces(F.col("term"), F.length("term"), F.lit(0))).alias("key")).join(
        vocabulary.filter(F.length("found") > SHORT - MOST).select("found", F.explode(F.array_distinct(shifted)).alias("key")), "key")
    near = F.abs(F.length("term") - F.length("found")) <= allowed_edits(F.col("term"))
    pairs = short.union(long).filter(near).select("term", "found").distinct()
    return pairs.withColumn("distance", edit_distance(F.col("term"), F.col("found"))).filter(F.col("distance") <= allowed_edits(F.col("term")))
