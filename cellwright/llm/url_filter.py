"""Allowing or blocking pages by URL rules and, where no rule fits, by the company their hosts keep.

Hosts with allowed pages pass trust along their links, hosts with blocked pages pass distrust
back to whoever links to them; both fade with every step.  A host is blocked when distrust of
it outweighs trust.  Everything here is DataFrame operations on host-to-host links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwright.session import new_output_path, table_path

#: A verdict and what it is for: a host with all its subdomains, and the beginning of a path.
Rule = tuple[str, str]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: All trust, and all distrust, that there is.
UNIT = 10**12
#: Share of a host's score that its links pass on.
PASSED_ON = 0.85
#: Steps after which the scores are written to the shared folder and compared with those before.
WRITE_EVERY = 4
#: Scores are settled when none changes by more than this part of itself between two comparisons.
TOLERANCE = 1e-9


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next of ``/ ? #``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to the next of ``? #``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``length``, ``rule`` and ``verdict`` of the longest fitting rule, or null."""
    found = []
    for verdict, rule in rules:
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*found))


def host_links(pages: DataFrame, html_col: str) -> DataFrame:
    """Links between different hosts, ``source``, ``target`` and their number, from pages with a ``host``."""
    target = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(r"(?i)\shref\s*=\s*[\"']?((?:\w+:)?//[^\"'\s>]+)"), F.lit(1)))
    whole = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    return pages.filter("host <> ''").select(F.col("host").alias("source"), target.alias("url")).select(
        "source", url_host(whole).alias("target")).filter("target <> '' and source <> target").groupBy(
        "source", "target").agg(F.count("*").alias("links"))


def spread_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of ``kind`` trust along links and of distrust against them.

    ``seeds`` has ``host``, ``kind`` and ``pages``, whose share is the host's part of all
    that is given out anew each step.  Steps are repeated until all hosts in reach have a
    settled score.  Returns ``host``, ``kind`` and ``score``.
    """
    spark, folder = links.sparkSession, new_output_path(links.sparkSession, "host-scores")
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    totals = ways.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    ways.join(totals, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("all_links")).alias("share")).write.parquet(f"{folder}/ways")
    ways = spark.read.parquet(f"{folder}/ways")
    given = seeds.join(seeds.groupBy("kind").agg(F.sum("pages").alias("all_pages")), "kind").select(
        "host", "kind", (F.col("pages") / F.col("all_pages") * UNIT).alias("score"))
    given.write.parquet(f"{folder}/seeds")
    given = scores = spark.read.parquet(f"{folder}/seeds")
    anew = given.select("host", "kind", (F.col("score") * (1 - PASSED_ON)).alias("score"))
    turn, moving = 0, True
    while moving:
        before = scores
        for _ in range(WRITE_EVERY):
            passed = ways.join(scores, ["kind", "host"]).select(
                F.col("to").alias("host"), "kind", (F.col("score") * F.col("share") * PASSED_ON).alias("score"))
            scores = passed.union(anew).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        scores.write.parquet(f"{folder}/{turn}")
        scores, turn = spark.read.parquet(f"{folder}/{turn}"), turn + 1
        old = before.withColumnRenamed("score", "old")
        change = F.abs(F.col("score") - F.coalesce("old", F.lit(0.0)))
        moving = not scores.join(old, ["host", "kind"], "left").filter(change > TOLERANCE * F.col("score")).isEmpty()
    return scores


def judge_urls(df: DataFrame, id_col: str, url_col: str, html_col: str, rules: list[Rule], threshold: float = 1.0) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of its host.

    Pages that no rule fits are blocked if distrust of their host exceeds ``threshold`` times
    trust in it.  Null URLs and those without ``://`` have no host and are allowed.
    """
    pages = df.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                      F.col(html_col).alias("html"))
    judged = pages.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = judged.filter("found is not null").groupBy("host", kind).agg(F.count("*").alias("pages"))
    scores = spread_scores(host_links(pages, "html"), seeds)
    by_host = scores.groupBy(F.col("host").alias("scored")).agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")))
    # scores closer than they are settled count as equal
    blocked = F.coalesce(F.col("distrust") > threshold * F.col("trust") * (1 + 10 * TOLERANCE), F.lit(False))
    return judged.join(by_host, judged["host"] == by_host["scored"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust")


#: The site rules of the corpus.
SITE_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def judge_corpus_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict for every page of the corpus."""
    return judge_urls(spark.read.parquet(table_path(sf_dir, "pages")), "page_id", "url", "html", SITE_RULES)
