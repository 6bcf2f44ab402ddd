"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and works on all that the one before it
kept.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwright.llm import decontaminate, ngram_join, packing, suffix_dedup, toxicity
from cellwright.llm.encoding import tokenizer_path
from cellwright.session import new_output_path, table_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the labelled documents of the folder."""
    labelled = spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(*toxicity.labelled_sample(*labelled)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return ngram_join.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that stand more than once in what is left."""
    return suffix_dedup.drop_repeated_passages(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all remaining documents into training sequences."""
    return packing.packed_sequences(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing what each returns for the next to read."""
    folder = new_output_path(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
