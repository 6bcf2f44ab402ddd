"""Projections, filters, joins, flags and counts used to enrich entity records.

All joins are equi-joins that Spark plans itself: with adaptive execution on,
a side whose measured size is under ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast and anything larger is shuffled, and skewed partitions of the big
side are split.  No side is broadcast on trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwright.functions.numbers import lenient_integer


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Rows whose ``col`` equals ``value``."""
    return df.filter(F.col(col) == F.lit(value))


def split_on_null(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(rows with ``col`` set, rows with ``col`` NULL)."""
    return df.filter(F.col(col).isNotNull()), df.filter(F.col(col).isNull())


def exists_flag(df: DataFrame, keys: DataFrame, left_key: str, key_col: str, flag: str = "flag") -> DataFrame:
    """``flag`` = 1 when some row of ``keys`` holds the row's key, else 0 (bigint).

    Keys are reduced to distinct non-NULL values first, so the join never fans out
    and a hot key costs one row.
    """
    k = keys.select(F.col(key_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    joined = df.join(k, df[left_key] == k["_k"], "left")
    return joined.withColumn(flag, F.when(F.col("_k").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long")).drop("_k")


def lookup_override(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str, target: str, source: str) -> DataFrame:
    """Replace ``target`` with the lookup's ``source`` for the same key, even when that is NULL."""
    joined = df.join(lookup, df[key] == lookup[lookup_key], "left")
    return joined.withColumn(target, F.col(source)).drop(source)


def null_key_bypass_join(df: DataFrame, side: DataFrame, left_key: str, right_key: str,
                         flag: str, matched: Column) -> DataFrame:
    """Left join only rows with a key and reunite them with the keyless rows (flag 0).

    Same rows as one left join, but NULL keys never meet in one hot partition.
    """
    with_key, without_key = split_on_null(df, left_key)
    joined = with_key.join(side, with_key[left_key] == side[right_key], "left")
    joined = joined.withColumn(flag, F.when(matched, 1).otherwise(0).cast("int")).drop(*side.columns)
    return joined.unionByName(without_key.withColumn(flag, F.lit(0).cast("int")))


def keys_exist(requests: DataFrame, docs: DataFrame, key: str = "_id") -> DataFrame:
    """One row per distinct non-NULL requested key with ``exists``; bodies are never read."""
    req = requests.select(key).filter(F.col(key).isNotNull()).distinct()
    present = docs.select(F.col(key).alias("_hit")).distinct()
    return (
        req.join(present, req[key] == present["_hit"], "left")
        .select(key, F.col("_hit").isNotNull().alias("exists"))
    )


def multi_get(requests: DataFrame, docs: DataFrame, key: str = "_id") -> DataFrame:
    """One answer per request row, misses included, with a ``found`` flag.

    NULL keys bypass the join, so a batch of keyless requests does not pile up in
    one partition.
    """
    d = docs.withColumnRenamed(key, "_doc_key").withColumn("_found", F.lit(True))
    with_key, without_key = split_on_null(requests, key)
    hit = with_key.join(d, with_key[key] == d["_doc_key"], "left").drop("_doc_key")
    miss = without_key
    for f in d.schema.fields:
        if f.name != "_doc_key":
            miss = miss.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = hit.unionByName(miss)
    return out.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def count_reconcile(before: DataFrame, after: DataFrame) -> DataFrame:
    """Row counts before and after a join, as one row (exposes fan-out)."""
    b = before.select(F.lit(1).alias("_b"), F.lit(0).alias("_a"))
    a = after.select(F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    return b.unionByName(a).agg(
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("rows_before"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("long").alias("rows_after"),
    )


def max_metric(df: DataFrame, value: Column, name: str = "max_value") -> DataFrame:
    """Maximum of a numeric column as a double; NULL on empty input."""
    return df.agg(F.max(value.cast("double")).alias(name))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 200) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def is_one(text: Column) -> Column:
    """Text that reads as the integer 1 under the lenient cast (``'1'``, ``' 1'``, ``'1.0'``)."""
    return F.coalesce(lenient_integer(text, "int") == 1, F.lit(False))


def hot_key_join(df: DataFrame, side: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``df.join(side, key, how)`` in a form that Spark can split where one key has very many rows.

    Adaptive execution splits an overfull partition only if both sides were shuffled for the join.
    A side just aggregated by the same key was not: its partitions are reused as they are.  A key
    wrapped in a struct is a new one to Spark, so both sides are shuffled.  Null keys match nothing.
    """
    wrapped = F.when(F.col(key).isNotNull(), F.struct(key))
    left, right = df.withColumn("_hot_key", wrapped), side.withColumn("_hot_key", wrapped).drop(key)
    return left.join(right, "_hot_key", how).drop("_hot_key")


#: Bits of the filter of ``likely_among``, and in each of its rows.
FILTER_BITS, ROW_BITS = 1 << 25, 1 << 15


def likely_among(df: DataFrame, key: str, others: DataFrame, other_key: str, among: bool = True) -> DataFrame:
    """Rows of ``df`` whose key is in the other table, and few more: a filter to put before a join.

    Wide rows that find no partner then need not be shuffled.  The other table's keys are hashed
    into a bitmap, which is broadcast and takes 4 MB at most however many keys there are; with
    very many it lets more rows through, but never drops one that has a partner.  With ``among``
    false, exactly the other rows are returned: they surely have no partner.
    """
    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name)), F.lit(FILTER_BITS))

    marks = others.select(bit(other_key).alias("_bit")).groupBy(F.expr(f"_bit div {ROW_BITS}").alias("_bits_from")).agg(
        F.bitmap_construct_agg(F.col("_bit") % ROW_BITS).alias("_bits"))
    marked = df.withColumn("_bit", bit(key)).join(F.broadcast(marks), F.expr(f"_bit div {ROW_BITS}") == F.col("_bits_from"),
                                                    "inner" if among else "left")
    byte = F.conv(F.hex(F.substring("_bits", F.expr(f"cast(_bit % {ROW_BITS} div 8 + 1 as int)"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
    return marked.filter(found if among else ~found).select(*(df[c] for c in df.columns))
