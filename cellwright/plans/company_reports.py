"""Reports over the company, person, e-mail and phone stores: contacts, groups, employers, field profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellwright.functions.dates import parse_date_time_text
from cellwright.functions.numbers import lenient_integer
from cellwright.functions.text import strip_controls, utf8_text
from cellwright.operators import cells as C
from cellwright.operators.components import connected_components
from cellwright.operators.enrich import hot_key_join, is_one, likely_among
from cellwright.operators.fuzzy import close_texts
from cellwright.session import new_output_path
from cellwright.sources.lines import delimited_ingest
from cellwright.sources.sinks import write_overwrite
from cellwright.sources.tables import read_table

SITE_QUALIFIERS = ["c_url", "c_url2", "c_url_new"]


def company_contact_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every way to reach each known company, and how many records give it.

    Contacts are counted before they meet the companies, so a company named by very many
    people costs no more than its distinct contacts.
    """
    company = C.cells_to_table(read_table(spark, tables_dir, "company_cells"), ["obj_name", "email"])
    phones = C.cells_to_table(read_table(spark, tables_dir, "phone_cells"), ["tel"], only_with_cells=True)
    people = C.cells_to_table(read_table(spark, tables_dir, "person_cells"), ["company_id", "email", "phone"], only_with_cells=True)
    checks = C.cells_to_table(read_table(spark, tables_dir, "email_cells"), ["company_id", "email", "is_valid"], only_with_cells=True)

    def contacts(df: DataFrame, key: str, **kinds: str) -> DataFrame:
        listed = F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), strip_controls(F.col(c)).alias("contact")) for kind, c in kinds.items()]))
        return df.select(F.col(key).alias("row_key"), listed).filter("contact <> ''")

    given = (
        contacts(phones, "row_key", company_phone="tel")
        .union(contacts(company, "row_key", company_email="email"))
        .union(contacts(people, "company_id", person_email="email", person_phone="phone"))
        .union(contacts(checks.filter(is_one(F.col("is_valid"))), "company_id", checked_email="email"))
    )
    counted = given.groupBy("row_key", "kind", "contact").agg(F.count("*").alias("n_sources"))
    return counted.join(company.select("row_key", "obj_name"), "row_key").select("row_key", "obj_name", "kind", "contact", "n_sources")


def company_groups_by_website(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each company that shares a website with others, directly or through a chain.

    Each company is linked to the first company of each of its sites, never to all others.
    """
    company = C.cells_to_table(read_table(spark, tables_dir, "company_cells"), SITE_QUALIFIERS)
    sites = F.array_distinct(F.array_compact(F.array(*[strip_controls(F.lower(q)) for q in SITE_QUALIFIERS])))
    listed = company.select("row_key", F.explode(sites).alias("site")).filter("site <> ''")
    first = listed.groupBy("site").agg(F.min("row_key").alias("first"))
    groups = connected_components(hot_key_join(listed, first, "site").select(F.col("row_key").alias("u"), F.col("first").alias("v")))
    member = company.select("row_key").join(groups, F.col("row_key") == F.col("node"), "left").select(
        "row_key", F.coalesce("component", "row_key").alias("group_id"))
    sizes = member.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return member.join(sizes, "group_id").select("row_key", "group_id", "group_size")


def merged_fields(cells: DataFrame, members: DataFrame) -> DataFrame:
    """The latest filled value of every field of each group, from company cells and each company's ``group_id``.

    The fields of a company in a group of its own are its record already, so only companies that
    share a group are shuffled to it.
    """
    joined = members.filter("row_key <> group_id")
    grouped = joined.select("row_key").union(joined.select("group_id").distinct())
    cells = cells.filter("family = 'info' AND row_key IS NOT NULL")
    text = utf8_text(F.col("value"))

    def filled(among: bool) -> DataFrame:
        current = C.latest_cells(likely_among(cells, "row_key", grouped, "row_key", among))
        return current.filter(strip_controls(text) != "").select("row_key", "qualifier", "value", "ts")

    alone = filled(among=False).select(
        F.col("row_key").alias("group_id"), "qualifier", text.alias("value"), "ts", F.col("row_key").alias("source"), F.lit(1).cast("long").alias("n_values"))
    # equal values first, each with its latest time and the first company that has it from then
    values = filled(among=True).join(members, "row_key").groupBy("group_id", "qualifier", "value").agg(
        F.max("ts").alias("ts"), F.min_by("row_key", F.struct(-F.col("ts"), F.col("row_key"))).alias("source"))
    merged = values.groupBy("group_id", "qualifier").agg(
        F.max(F.struct("ts", "value", "source")).alias("latest"), F.count_distinct(text).alias("n_values"))
    return alone.union(merged.select("group_id", "qualifier", utf8_text(F.col("latest.value")).alias("value"), "latest.ts", "latest.source", "n_values"))


def merged_company_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One record for each group of companies that share a website, with the latest filled value of every field.

    The records are written to ``records`` and the group that replaces each row key to ``members``,
    so that links can follow.  An empty text never replaces a filled one.
    """
    out = out_dir or new_output_path(spark, "merged_companies")
    write_overwrite(company_groups_by_website(spark, tables_dir).select("row_key", "group_id"), f"{out}/members")
    records = merged_fields(read_table(spark, tables_dir, "company_cells"), spark.read.parquet(f"{out}/members"))
    write_overwrite(records, f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def match_contacts_to_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known person's name closest to each name of the contact feed, within the edits that its length allows.

    Names are compared in lower case, without spaces around them.
    """
    def counted(df: DataFrame, count: str) -> DataFrame:
        return df.select(strip_controls(F.lower("name")).alias("name")).filter("name <> ''").groupBy("name").agg(F.count("*").alias(count))

    contacts = counted(delimited_ingest(read_table(spark, tables_dir, "contact_lines"), ",", ["key", "name", "age"]), "n_lines")
    people = counted(C.cells_to_table(read_table(spark, tables_dir, "person_cells"), ["name"], only_with_cells=True), "n_people")
    same = contacts.join(people, "name", "left")
    unknown = same.filter("n_people is null").select("name")
    closest = close_texts(unknown, people.select("name")).groupBy("term").agg(F.min(F.struct("distance", "found")).alias("s")).select(
        "term", F.col("s.found").alias("match"), "s.distance")
    near = closest.join(people.withColumnRenamed("name", "match"), "match").withColumnRenamed("n_people", "n_near")
    known = F.col("n_people").isNotNull()
    return same.join(near, same["name"] == near["term"], "left").select(
        "name", "n_lines", F.when(known, F.col("name")).otherwise(F.col("match")).alias("match"),
        F.when(known, 0).otherwise(F.col("distance")).alias("distance"), F.coalesce("n_people", "n_near", F.lit(0)).cast("long").alias("n_people"))


def person_employment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's employers in turn, from the stored versions of the person's company link."""
    links = read_table(spark, tables_dir, "person_cells").filter("family = 'info' AND qualifier = 'company_id'")
    versions = links.groupBy("row_key", "ts").agg(F.max("value").alias("value")).select(
        "row_key", "ts", utf8_text(F.col("value")).alias("company_id"))
    in_time = Window.partitionBy("row_key").orderBy("ts")
    before = F.lag("company_id").over(in_time)
    stays = versions.withColumn("_new", ~F.equal_null(before, F.col("company_id"))).filter("_new").select(
        "row_key", "company_id", F.col("ts").alias("from_ts"), F.lead("ts").over(in_time).alias("to_ts"))
    names = C.cells_to_table(read_table(spark, tables_dir, "company_cells"), ["obj_name"], key="company_id", only_with_cells=True)
    return stays.join(names, "company_id", "left").select("row_key", "company_id", "from_ts", "to_ts", "obj_name")


def company_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How filled and varied every company field is, and how often it holds a number or a date.

    Equal texts of a field are counted first, so each distinct text is examined once.
    """
    cells = read_table(spark, tables_dir, "company_cells")
    companies = cells.agg(F.count_distinct("row_key").alias("n")).scalar()
    current = C.latest_cells(cells.filter(F.col("family") == "info"))
    texts = current.groupBy("qualifier", utf8_text(F.col("value")).alias("text")).agg(F.count("*").alias("n"))
    text = F.col("text")

    def cells_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    profile = texts.groupBy("qualifier").agg(
        F.sum("n").alias("n_companies"),
        cells_where(strip_controls(text) == "").alias("n_empty"),
        F.count("*").alias("n_distinct"),
        F.max(F.length(text)).cast("long").alias("max_length"),
        cells_where(lenient_integer(text, "long").isNotNull()).alias("n_integer"),
        cells_where(parse_date_time_text(strip_controls(text)).isNotNull()).alias("n_date"),
    )
    return profile.select("qualifier", "n_companies", (F.col("n_companies") / companies).alias("fill_rate"),
                          "n_empty", "n_distinct", "max_length", "n_integer", "n_date")
