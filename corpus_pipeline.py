"""From raw documents to token ids: the stages that a training corpus goes through.

Each stage takes (spark, docs, location) and returns the documents that it keeps,
with their own columns; the last returns what is trained on. ``run`` applies them
in order and writes each result to the shared folder, so a later stage never
repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.byte_bpe import add_tokens, read_ranks
from shopledger.llm.decontamination import add_contamination
from shopledger.llm.language_id import add_language
from shopledger.llm.quality_rules import TRAINING, add_ledger, passes
from shopledger.llm.queries import byte_vocabulary
from shopledger.llm.simhash_dedup import near_duplicates
from shopledger.llm.texts import free_name
from shopledger.session import scratch_location


def quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that pass every rule of the training policy."""
    ledger = free_name(docs, "ledger")
    return add_ledger(docs, ledger).where(passes(F.col(f"{ledger}.failed"), TRAINING)).drop(ledger)


def language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents whose language is known; their source stands for the host."""
    suffix, found = free_name(docs, "suffix"), free_name(docs, "language")
    known = add_language(docs.withColumn(suffix, F.lit("")), found, declared="lang", host="source", suffix=suffix)
    return known.where(f"{found}.known").drop(suffix, found)


def one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Repeated rows leave one.

    A document is told apart by its id and text. So one without an id counts like any other, and is kept if its group
    has no id at all; different texts under one id are different documents.
    """
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", row))
    kept = near_duplicates(keyed, row, also=("doc_id",)).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return keyed.join(kept, row, "left_semi").dropDuplicates([row, "doc_id", "text"]).select(docs.columns)


def no_benchmarks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that are not contaminated with benchmark texts."""
    found = free_name(docs, "contamination")
    marked = add_contamination(docs, spark.read.parquet(f"{location}/benchmark.parquet"), found)
    return marked.where(f"NOT {found}.contaminated").drop(found)


def tokens(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers."""
    encoded = add_tokens(docs.select("doc_id", "text"), read_ranks(spark, byte_vocabulary()))
    return encoded.select("doc_id", F.expr("octet_length(encoded.ids) div 4").alias("n_tokens"), F.col("encoded.ids").alias("token_ids"))


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("near duplicates", one_of_each_group),
    ("benchmark texts", no_benchmarks),
    ("token ids", tokens),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{location}/documents.parquet")
    folder = scratch_location(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
