"""The corpus operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import (byte_bpe, exact_dedup, html_text, language_id, line_dedup, packing, pii, quality_rules,
                       repeated_passages, simhash, toxicity)
from ferry.llm.samples import fold


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unshared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_dedup.without_boilerplate(table(spark, tables_dir, "documents"))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them."""
    return byte_bpe.round_trip(table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = (fold(4) == 2).alias("held_out")
    found = language_id.identify(docs, docs.where(~held_out).select("doc_id", "lang"))
    return found.select("doc_id", held_out, "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and its toxic spans, learnt from two thirds of the labelled ones."""
    held_out = (fold(3) == 1).alias("held_out")
    labels = table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    found = toxicity.toxic_spans(table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held_out, "score",
                        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"), "spans")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether it is good enough to train on."""
    return quality_rules.judge(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    return exact_dedup.duplicate_groups(table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract(table(spark, tables_dir, "pages"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and all spans as ``kind:start:end``."""
    found = pii.personal_data(table(spark, tables_dir, "documents"))
    base = ", ".join(f"'{kind}'" for kind in pii.BASE_KINDS)
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}")
          for kind in pii.BASE_KINDS],
        F.expr(f"sha2({written.format(f'filter(spans, s -> s.kind IN ({base}))')}, 256)").alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def unrepeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in a passage of an earlier one, with a digest of the rest."""
    found = repeated_passages.without_repeats(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
