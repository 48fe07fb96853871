"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of the session, the documents that the stage before kept and
the folder of tables. ``run`` writes what a stage returns as Parquet to the checkpoint folder and
reads it again for the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.llm import exact_dedup, packing, pii, quality_rules, simhash
from ferry.llm.queries import table, tokenizer_file
from ferry.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.good_documents(docs, table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.distinct_documents(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of personal data."""
    return pii.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences: one row with token ids for each piece."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        stage(spark, docs, tables_dir).write.parquet(path := fresh_dir(spark, "corpus"))
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, tables_dir)
