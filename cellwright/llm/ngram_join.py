"""Groups of documents whose word shingles overlap almost wholly, found exactly.

Shingles are ordered from rare to frequent.  Two sets as similar as asked differ in so few
shingles that short prefixes of this order must share something: a rare shingle, or at least
two frequent ones of the same small class.  Prefixes are made long enough for that, rare
shingles are indexed alone and frequent ones in pairs.  Sets that meet in the index, directly
or over others, form candidate groups; within these every link is verified on the whole sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwright.llm.batches import Columns, map_batches, record_batch, slices
from cellwright.llm.text import mix, shingle_set
from cellwright.operators.components import connected_components
from cellwright.operators.enrich import hot_key_join, likely_among
from cellwright.session import new_output_path, scratch_folder, table_path

#: Shingles in more sets than this are indexed in pairs.
FREQUENT = 16
#: Most frequent shingles that are counted apart from the others.
HOT_TOKENS = 2500
#: Rows whose shingles a task holds at a time.
ROWS = 1000
#: Shingles of a candidate group that one task verifies; larger groups are verified in pairs of blocks.
BLOCK_SHINGLES = 2_000_000


def spare(n: int, percent: int) -> int:
    """How many of a set's ``n`` shingles a set that is similar enough may lack."""
    return n - -(-n * percent // 100)


def class_counts(n: int, percent: int) -> list[int]:
    """Numbers of frequent classes in use around set size ``n``; similar sets have one in common."""
    sizes = (n * percent // 100, n, -(-n * 100 // percent))
    return sorted({max(1, (1 << size.bit_length()) // 64) for size in sizes})


def _surplus(classes: np.ndarray) -> np.ndarray:
    """1 for every member of a class but its first, which alone makes no pair."""
    surplus = np.ones(len(classes), dtype=np.int64)
    surplus[np.unique(classes, return_index=True)[1]] = 0
    return surplus


def _end_of_first_part(percent: int) -> np.uint64:
    """Shingles with hashes below this come first; prefixes seldom need others."""
    return np.uint64(int(min(1.0, 0.1 + 1.25 * (100 - percent) / 100) * (2**64 - 1)))


def _head(shingles: np.ndarray, percent: int) -> int:
    """How many of the set's lowest hashes are enough for its prefix, however frequent they are."""
    head = int(np.searchsorted(shingles, _end_of_first_part(percent)))
    enough = all(_surplus(shingles[:head] % np.uint64(c)).sum() > spare(len(shingles), percent)
                 for c in class_counts(len(shingles), percent))
    return head if enough else len(shingles)


def prefix_keys(n: int, percent: int, unique: tuple[int, int], tokens: np.ndarray, counts: np.ndarray,
                low: np.ndarray) -> np.ndarray:
    """Index keys of one set.

    ``tokens`` are those of its indexed shingles that other sets have too, ``counts`` in how
    many sets they are and ``low`` whether they are in the part of the hash range that comes
    first; ``unique`` counts the set's own shingles within that part and after it.
    """
    wanted = spare(n, percent) + 1 - unique[0]
    if wanted <= 0:
        return np.zeros(0, dtype=np.uint64)
    order = np.lexsort((tokens, counts, ~low))
    tokens, frequent, low = tokens[order], counts[order] > FREQUENT, low[order]
    keys: set[int] = set()
    for classes in class_counts(n, percent):
        gain = np.ones(len(tokens), dtype=np.int64)
        group = tokens % np.uint64(classes)
        gain[frequent] = _surplus(group[frequent])
        reached = np.cumsum(gain) + np.where(low, 0, unique[1])
        end = int(np.argmax(reached >= wanted)) + 1 if (reached >= wanted).any() else len(tokens)
        keys.update(tokens[:end][~frequent[:end]].tolist())
        members: dict[int, list[int]] = {}
        for token, g in zip(tokens[:end][frequent[:end]].tolist(), group[:end][frequent[:end]].tolist(), strict=True):
            members.setdefault(g, []).append(token)
        for same in members.values():
            pairs = np.array(list(combinations(sorted(same), 2)), dtype=np.uint64).reshape(-1, 2)
            keys.update(mix(pairs[:, 0] * np.uint64(3) + pairs[:, 1]).tolist())
    return np.fromiter(keys, dtype=np.uint64, count=len(keys))


def _sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: size of its set, a key equal for equal sets, and the shingles its prefix can reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, ROWS):
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), words)
                rows.append((len(shingles), hashlib.md5(shingles.tobytes()).digest(),
                             shingles[:_head(shingles, percent)].view(np.int64)))
            sizes, keys, tokens = zip(*rows, strict=True) if rows else ([], [], [])
            offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            values = np.concatenate([np.zeros(0, dtype=np.int64), *tokens])
            yield {"doc_id": batch.column(0), "n": sizes, "set_key": keys,
                   "tokens": pa.ListArray.from_arrays(offsets, pa.array(values))}

    return map_batches(docs, run, "doc_id long, n int, set_key binary, tokens array<long>")


def _shared_tokens(rows: DataFrame) -> DataFrame:
    """The rows (rep, token) whose token more than one set has, with the number of these ``sets``.

    Tokens are mostly met once, so rows are brought together by token and counted there, in one
    shuffle.  The few tokens that very many sets share are found first, by a summary of fixed size,
    and counted apart, so that none fills a task.
    """
    top = rows.agg(F.expr(f"approx_top_k(token, {HOT_TOKENS}, {4 * HOT_TOKENS})").alias("top")).select(F.explode("top.item").alias("token"))
    hot = F.broadcast(top)
    counted = rows.join(hot, "token", "left_semi").groupBy("token").agg(F.count("*").alias("sets"))
    often = rows.join(F.broadcast(counted), "token")
    rest = rows.join(hot, "token", "left_anti").withColumn("sets", F.count("*").over(Window.partitionBy("token")))
    return often.select("rep", "token", "sets").union(rest.select("rep", "token", "sets")).filter("sets > 1")


def _index_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (rep, index key) of all distinct sets that can have a partner."""
    bound = int(_end_of_first_part(percent)) - 2**63
    flipped = F.col("token").bitwiseXOR(F.lit(-2**63))  # signed order of these is unsigned order of tokens
    shared = _shared_tokens(sets.select("rep", F.explode("tokens").alias("token")))
    lows = F.size(F.filter("tokens", lambda t: t.bitwiseXOR(F.lit(-2**63)) < bound))
    per_set = sets.select("rep", "n", lows.alias("n_low"), F.size("tokens").alias("n_all"))
    met = shared.groupBy("rep").agg(F.collect_list(F.struct("token", "sets", (flipped < bound).alias("low"))).alias("shared"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, ROWS):
            reps, keys = [], [np.zeros(0, dtype=np.uint64)]
            for rep, n, n_low, n_all, shared in zip(*batch.columns, strict=True):
                values = shared.values
                tokens = values.field("token").to_numpy().view(np.uint64)
                first = values.field("low").to_numpy(zero_copy_only=False)
                unique = n_low.as_py() - int(first.sum()), (n_all.as_py() - n_low.as_py()) - int((~first).sum())
                keys.append(prefix_keys(n.as_py(), percent, unique, tokens, values.field("sets").to_numpy(), first))
                reps.append(np.full(len(keys[-1]), rep.as_py()))
            yield {"rep": np.concatenate([np.zeros(0, dtype=np.int64), *reps]), "key": np.concatenate(keys).view(np.int64)}

    enough = F.col("n_low") - F.size(F.filter("shared", lambda s: s["low"])) <= F.col("n") - F.ceil(F.col("n") * percent / 100)
    return map_batches(per_set.join(met, "rep").filter(enough), run, "rep long, key long")


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the lowest index reachable over links; every pair of sets is judged exactly."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    holders, begins = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
    ends, label = np.cumsum(sizes), np.arange(len(sets))
    for i in range(len(sets)):
        own = token[ends[i] - sizes[i]:ends[i]]
        lengths = begins[own + 1] - begins[own]
        at = np.arange(lengths.sum()) + np.repeat(begins[own] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(holders[at], minlength=len(sets))
        partners = label[100 * common >= percent * (sizes + sizes[i] - common)]
        if (partners != label[i]).any():
            label[np.isin(label, partners)] = partners.min()
        if not label.any():
            break
    return label


def _verified_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges that span the true groups within the candidate groups (``node``, ``component``, ``n``)."""
    weight = groups.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = groups.join(weight, "component").withColumn("own", own)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, ROWS):
            yield {"node": batch.column(0), "component": batch.column(1), "own": batch.column(2), "blocks": batch.column(3),
                   "shingles": [shingle_set(text.as_py(), words).tobytes() for text in batch.column(4)]}

    likely = likely_among(docs, "doc_id", groups, "node")
    texts = placed.join(likely, placed["node"] == likely["doc_id"]).select("node", "component", "own", "blocks", "text")
    members = map_batches(texts, sets, "node long, component long, own int, blocks int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = members.withColumn("other", other).select(
        "node", "shingles", "component", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def verify(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        by_id = np.argsort(nodes, kind="stable")
        found = linked([np.frombuffer(table["shingles"][int(i)].as_py(), dtype=np.uint64) for i in by_id], percent)
        return pa.Table.from_batches([record_batch({"u": nodes[by_id], "v": nodes[by_id][found]}, schema)])

    return pairs.groupBy("component", "a", "b").applyInArrow(verify, "u long, v long").filter("u <> v")


def similar_groups(df: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents over links of Jaccard similarity of at least ``percent`` per cent.

    A document's set holds its distinct shingles of ``words`` words, A-Z in lower case; a text
    of fewer words is one shingle.  Returns ``doc_id``, ``n_shingles`` and ``component_id``,
    the least id that links reach.  Texts without words link with nothing.  Rows that share
    an id count as linked; rows without an id get no group.
    """
    spark, found = df.sparkSession, new_output_path(df.sparkSession, "ngram-join")
    docs = df.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    with scratch_folder(spark, "shingle-sets") as folder:
        _sketch(docs, words, percent).write.parquet(f"{folder}/sketch")
        sketch = spark.read.parquet(f"{folder}/sketch")
        filled = sketch.filter("n > 0 and doc_id is not null")
        # one set's first document stands for all its copies, which are reduced before they are shuffled
        firsts = filled.groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.min_by(F.struct("n", "tokens"), "doc_id").alias("own"))
        firsts.select("set_key", "rep", "own.*").write.parquet(f"{folder}/firsts")
        firsts = spark.read.parquet(f"{folder}/firsts")
        _index_keys(firsts, percent).write.parquet(f"{folder}/index")
        index = spark.read.parquet(f"{folder}/index")
        heads = index.groupBy("key").agg(F.min("rep").alias("v"), F.count("*").alias("reps")).filter("reps > 1")
        met = connected_components(hot_key_join(index, heads, "key").select(F.col("rep").alias("u"), "v").distinct())
        sizes = filled.groupBy("doc_id").agg(F.max("n").alias("n"))
        groups = met.join(sizes, met["node"] == sizes["doc_id"]).select("node", "component", "n")
        links = _verified_links(docs, groups, words, percent)
        components = connected_components(links)
        named = firsts.join(components, firsts["rep"] == components["node"], "left").select(
            F.col("set_key").alias("key"), F.coalesce("component", "rep").alias("component_id"))
        own = F.when(F.col("doc_id").isNotNull() & (F.col("n") > 0), F.col("set_key"))
        hot_key_join(sketch.select("doc_id", "n", own.alias("key")), named, "key", "left").select(
            "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")).write.parquet(found)
    return spark.read.parquet(found)


def corpus_similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(spark.read.parquet(table_path(sf_dir, "documents")), "doc_id", "text", words=3, percent=90)


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One document of each group of equal or similar texts: that with the lowest id, if any has one.

    Ids may be missing or repeated.  Documents without a text all stay.
    """
    spark, folder = docs.sparkSession, new_output_path(docs.sparkSession, "distinct-documents")
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    by_id = F.struct(docs["doc_id"].isNull(), docs["doc_id"])
    texts = docs.filter(docs["text"].isNotNull()).groupBy(F.md5(docs["text"].cast("binary"))).agg(F.min_by(whole, by_id).alias("doc"))
    rows = texts.select("doc").union(docs.filter(docs["text"].isNull()).select(whole))
    # written, so that every later reading finds the same numbers
    rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    groups = similar_groups(rows.select("row", "doc.text"), "row", "text").select(F.col("doc_id").alias("row"), "component_id")
    lowest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(lowest.alias("lowest")).select("lowest.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
