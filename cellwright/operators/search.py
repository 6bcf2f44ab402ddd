"""Filtered and ranked search over a table of documents, computed by Spark.

Documents are rows with a key column and text columns.  ``tokens`` lower-cases
text and splits it into Han characters and runs of other letters and digits.
Relevance is BM25 (k1 = 1.2, b = 0.75) with per-field statistics taken over the
whole table before any filter: ``N`` documents with a token in the field,
``n`` of them holding the term, ``avgdl`` their mean token count.  Statistics
are one aggregate, attached to every row as a scalar subquery, so no table is
broadcast or cross-joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwright.functions.text import like_pattern, tokens
from cellwright.operators.fuzzy import edit_distance
from cellwright.session import new_output_path

K1 = 1.2
B = 0.75


def query_tokens(spark: SparkSession, text: str) -> list[str]:
    """Distinct tokens of a query string, using the same tokenizer as the documents."""
    row = spark.range(1).select(F.array_distinct(tokens(F.lit(text))).alias("t")).first()
    return list(row["t"] or [])


def _tf(toks: Column, term: str) -> Column:
    return F.size(F.filter(toks, lambda x: x == F.lit(term)))


def term_score(n_docs: Column, avgdl: Column, n: Column, tf: Column, length: Column) -> Column:
    """What a term that is in ``n`` documents adds to the BM25 score of one that holds it ``tf`` times."""
    idf = F.log(1 + (n_docs - n + 0.5) / (n + 0.5))
    return idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / avgdl))


def bm25_scores(docs: DataFrame, fields: Sequence[str], terms: Sequence[str] | None = None,
                per_field: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Add ``_tok_<f>`` token arrays and ``_bm25_<f>`` scores (0 when no term matches).

    ``terms`` are distinct query tokens used for every field, or ``per_field`` gives
    each field its own; scores sum over them.  All fields' statistics come from one
    aggregate.
    """
    field_terms = dict(per_field) if per_field is not None else {f: list(terms or []) for f in fields}
    toks = {f: f"_tok_{f}" for f in fields}
    d = docs.withColumns({toks[f]: F.coalesce(tokens(F.col(f)), F.array().cast("array<string>")) for f in fields})
    if not any(field_terms.values()):
        return d.withColumns({f"_bm25_{f}": F.lit(0.0) for f in fields})
    stat_cols = []
    for f in fields:
        terms = field_terms[f]
        t = F.col(toks[f])
        has = F.size(t) > 0
        stat_cols += [F.count(F.when(has, 1)).alias(f"N_{f}"), F.sum(F.when(has, F.size(t))).alias(f"L_{f}")]
        stat_cols += [F.count(F.when(F.array_contains(t, F.lit(q)), 1)).alias(f"n_{f}_{i}") for i, q in enumerate(terms)]
    stats = d.agg(*stat_cols)
    s = stats.select(F.struct(*stats.columns).alias("s")).scalar()
    scores = {}
    for f in fields:
        terms = field_terms[f]
        if not terms:
            scores[f"_bm25_{f}"] = F.lit(0.0)
            continue
        t = F.col(toks[f])
        n_docs = s[f"N_{f}"].cast("double")
        avgdl = s[f"L_{f}"].cast("double") / n_docs
        parts = []
        for i, q in enumerate(terms):
            tf = _tf(t, q)
            score = term_score(n_docs, avgdl, s[f"n_{f}_{i}"].cast("double"), tf, F.size(t))
            parts.append(F.when(tf > 0, score).otherwise(F.lit(0.0)))
        scores[f"_bm25_{f}"] = sum(parts[1:], parts[0])
    return d.withColumns(scores)


def _matches(toks: Column, terms: Sequence[str]) -> Column:
    if not terms:
        return F.lit(False)
    return F.arrays_overlap(toks, F.array(*[F.lit(t) for t in terms]))


def _hits(df: DataFrame, cond: Column, score: Column, key: str, keep: Sequence[str] = ()) -> DataFrame:
    return df.filter(cond).select(key, score.cast("double").alias("_score"), *keep)


def match_all(docs: DataFrame, key: str = "_id") -> DataFrame:
    """Every document with score 1.0."""
    return docs.select(key, F.lit(1.0).alias("_score"))


def match(spark: SparkSession, docs: DataFrame, field: str, text: str, key: str = "_id",
          keep: Sequence[str] = ()) -> DataFrame:
    """Documents whose field shares a token with ``text``, scored by BM25 (``keep`` columns ride along)."""
    terms = query_tokens(spark, text)
    d = bm25_scores(docs, [field], terms)
    return _hits(d, _matches(F.col(f"_tok_{field}"), terms), F.col(f"_bm25_{field}"), key, keep)


def multi_match(spark: SparkSession, docs: DataFrame, fields: Sequence[str], text: str, key: str = "_id",
                keep: Sequence[str] = ()) -> DataFrame:
    """Documents where any field shares a token with ``text``; the best field's BM25 counts."""
    terms = query_tokens(spark, text)
    d = bm25_scores(docs, fields, terms)
    cond = F.lit(False)
    for f in fields:
        cond = cond | _matches(F.col(f"_tok_{f}"), terms)
    best = F.greatest(*[F.col(f"_bm25_{f}") for f in fields]) if len(fields) > 1 else F.col(f"_bm25_{fields[0]}")
    return _hits(d, cond, best, key, keep)


def terms_match(docs: DataFrame, field: str, terms: Sequence[str], key: str = "_id") -> DataFrame:
    """Documents whose field has a token equal to one of ``terms`` (terms are not analysed)."""
    wanted = sorted(set(terms))
    cond = _matches(tokens(F.col(field)), wanted) if wanted else F.lit(False)
    return _hits(docs, F.coalesce(cond, F.lit(False)), F.lit(1.0), key)


def range_match(docs: DataFrame, value: Column, lo=None, hi=None, key: str = "_id") -> DataFrame:
    """Documents whose value lies in the inclusive range; either bound may be open."""
    cond = value.isNotNull()
    if lo is not None:
        cond = cond & (value >= F.lit(lo))
    if hi is not None:
        cond = cond & (value <= F.lit(hi))
    return _hits(docs, F.coalesce(cond, F.lit(False)), F.lit(1.0), key)


def wildcard_match(docs: DataFrame, field: str, pattern: str, key: str = "_id") -> DataFrame:
    """Documents with a token matched in full by a ``*``/``?`` pattern."""
    like = like_pattern(pattern)
    cond = F.exists(tokens(F.col(field)), lambda t: t.like(like))
    return _hits(docs, F.coalesce(cond, F.lit(False)), F.lit(1.0), key)


def prefix_match(docs: DataFrame, field: str, prefix: str, key: str = "_id") -> DataFrame:
    """Documents with a token starting with ``prefix`` (compared as given)."""
    cond = F.exists(tokens(F.col(field)), lambda t: t.startswith(F.lit(prefix)))
    return _hits(docs, F.coalesce(cond, F.lit(False)), F.lit(1.0), key)


def allowed_edits(term: str) -> int:
    """Edits a fuzzy term may differ by: 0 up to 2 characters, 1 up to 5, else 2."""
    n = len(term)
    return 0 if n <= 2 else (1 if n <= 5 else 2)


def fuzzy_match(docs: DataFrame, field: str, term: str, key: str = "_id") -> DataFrame:
    """Documents with a token within the allowed edits of ``term``; closer scores higher.

    The distinct vocabulary of the field is narrowed with Spark's ``levenshtein``
    (a swap costs it two edits, so ``2k`` bounds it), and only those candidates
    get the exact distance.
    """
    k = allowed_edits(term)
    exploded = docs.select(key, F.explode(F.array_distinct(tokens(F.col(field)))).alias("_t"))
    vocab = exploded.select("_t").distinct()
    cand = vocab.filter(
        (F.abs(F.length("_t") - len(term)) <= k) & (F.levenshtein(F.col("_t"), F.lit(term), 2 * k) >= 0)
    )

    close = cand.select("_t", edit_distance(F.col("_t"), F.lit(term)).alias("_d")).filter(F.col("_d") <= k)
    hits = exploded.join(close, "_t").groupBy(key).agg(F.min("_d").alias("_d"))
    return hits.select(key, (F.lit(1.0) / (F.col("_d") + 1)).alias("_score"))


def ids_match(docs: DataFrame, keys: DataFrame, key: str = "_id") -> DataFrame:
    """Documents whose key is in ``keys`` (misses are omitted)."""
    k = keys.select(key).filter(F.col(key).isNotNull()).distinct()
    return docs.join(k, key, "left_semi").select(key, F.lit(1.0).alias("_score"))


def required_excluded(spark: SparkSession, docs: DataFrame, fields: Sequence[str], required: str,
                      excluded: str = "", key: str = "_id") -> DataFrame:
    """Documents with a required token in some field and no excluded token in any field.

    Scored by the sum over fields of BM25 of the required text.
    """
    req = query_tokens(spark, required)
    exc = query_tokens(spark, excluded) if excluded else []
    d = bm25_scores(docs, fields, req)
    hit = F.lit(False)
    miss = F.lit(True)
    for f in fields:
        t = F.col(f"_tok_{f}")
        hit = hit | _matches(t, req)
        miss = miss & ~_matches(t, exc)
    total = sum([F.col(f"_bm25_{f}") for f in fields[1:]], F.col(f"_bm25_{fields[0]}"))
    return _hits(d, hit & miss, total, key)


def bool_search(spark: SparkSession, docs: DataFrame, must: tuple[str, str], must_not: tuple[str, str],
                should: tuple[str, str], filter_min: tuple[str, str], key: str = "_id") -> DataFrame:
    """``must`` and ``filter`` are required, ``must_not`` excludes, ``should`` only adds score.

    Each clause is a (field, text) pair; the filter keeps documents with a token of
    its field at or above the given text in code-point order.  The score is the
    BM25 of ``must`` plus that of ``should``.
    """
    (mf, mt), (nf, nt), (sf, st), (ff, fv) = must, must_not, should, filter_min
    m_terms, n_terms, s_terms = query_tokens(spark, mt), query_tokens(spark, nt), query_tokens(spark, st)
    if mf == sf:
        d = bm25_scores(docs, [mf], m_terms).withColumnRenamed(f"_bm25_{mf}", "_m")
        d = bm25_scores(d.drop(f"_tok_{mf}"), [sf], s_terms).withColumnRenamed(f"_bm25_{sf}", "_s")
    else:
        d = bm25_scores(docs, [mf, sf], per_field={mf: m_terms, sf: s_terms})
        d = d.withColumnRenamed(f"_bm25_{mf}", "_m").withColumnRenamed(f"_bm25_{sf}", "_s")
    must_ok = _matches(tokens(F.col(mf)), m_terms)
    not_ok = F.coalesce(~_matches(tokens(F.col(nf)), n_terms), F.lit(True))
    filt = F.exists(tokens(F.col(ff)), lambda t: t >= F.lit(fv))
    cond = F.coalesce(must_ok, F.lit(False)) & not_ok & F.coalesce(filt, F.lit(False))
    return _hits(d, cond, F.col("_m") + F.col("_s"), key)


def top_hits(hits: DataFrame, offset: int = 0, size: int = 10, key: str = "_id", decimals: int = 6) -> DataFrame:
    """One page of hits ordered by rounded score (descending) then key, with a 1-based ``rank``.

    Only ``offset + size`` rows are kept (a top-k), so ranking them is cheap.
    """
    order = [F.round("_score", decimals).desc(), F.col(key).asc()]
    top = hits.orderBy(*order).limit(offset + size)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.filter(F.col("rank") > offset)


def match_many(docs: DataFrame, field: str, queries: DataFrame, size: int = 10, key: str = "_id", keep: Sequence[str] = (),
               decimals: int = 6) -> DataFrame:
    """The first page of hits of every query in a table, as ``match`` and ``top_hits`` give them for one.

    ``queries`` has ``query_id`` and ``text``.  Queries of the same tokens are run once.  The documents
    are read and split into tokens once and joined with the queries on the tokens.  Returns
    ``query_id``, ``rank``, the key, ``_score`` and the ``keep`` columns; queries without hits give no row.
    """
    spark, folder = docs.sparkSession, new_output_path(docs.sparkSession, "searches")
    # written, so that every later reading finds the same row numbers
    docs.select(key, *keep, tokens(F.col(field)).alias("_tokens")).filter(F.size("_tokens") > 0).withColumn(
        "_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    asked = queries.select("query_id", F.array_join(F.array_distinct(tokens(F.col("text"))), " ").alias("_search")).filter("_search <> ''")
    terms = asked.select("_search").distinct().select(
        "_search", F.size(F.split("_search", " ")).alias("_terms"), F.posexplode(F.split("_search", " ")).alias("_place", "_term"))

    found = F.transform(F.array_distinct("_tokens"), lambda t: F.struct(t.alias("_term"), F.size(F.filter("_tokens", lambda x: x == t)).alias("tf")))
    postings = rows.select(F.col(key), "_row", F.size("_tokens").alias("length"), F.inline(found))
    frequency = postings.join(terms.select("_term").distinct(), "_term", "left_semi").groupBy("_term").agg(F.count("*").cast("double").alias("n"))
    n_docs, avgdl = (rows.agg(x).scalar() for x in (F.count("*").cast("double"), F.sum(F.size("_tokens")).cast("double") / F.count("*").cast("double")))
    score = term_score(n_docs, avgdl, F.col("n"), F.col("tf"), F.col("length"))
    parts = postings.join(terms.join(frequency, "_term"), "_term").select("_search", "_terms", F.col(key), "_row", "_place", score.alias("_score"))

    one = parts.filter("_terms = 1").select("_search", key, "_row", "_score")
    # added up in the order of the tokens, as for a single query, so that no digit differs
    in_order = F.aggregate(F.sort_array(F.collect_list(F.struct("_place", "_score"))), F.lit(0.0), lambda total, part: total + part["_score"])
    several = parts.filter("_terms > 1").groupBy("_search", key, "_row").agg(in_order.alias("_score"))
    # Spark keeps the best of each task before it brings those of a search together
    rank = F.row_number().over(Window.partitionBy("_search").orderBy(F.round("_score", decimals).desc(), F.col(key), "_row"))
    best = one.union(several).withColumn("rank", rank).filter(F.col("rank") <= size)
    page = best.join(rows.select("_row", *keep), "_row")
    return asked.join(page, "_search").select("query_id", "rank", key, "_score", *keep)
