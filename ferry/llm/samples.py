"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int, limit: int) -> list[tuple[str, object]]:
    """Whole texts with their label: ``per_label`` documents of each, ``limit`` in all, at most.

    ``labels`` holds ``doc_id`` and the label. Ids with the lowest hashes are chosen, so the
    same tables give the same sample. Hashes are spread evenly, so those far above what a label
    needs are left out before any ids are ranked: no task ranks more than about twice the sample.
    Only the chosen ids are broadcast; a text leaves its partition only when chosen, and once.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("hash")))
    sizes = (known.groupBy("label").agg(F.approx_count_distinct("doc_id").alias("n"))
             .orderBy(F.desc("n"), "label").limit(limit))
    low = (known.join(F.broadcast(sizes), "label")
           .where((F.col("hash") / 2.0 ** 64 + 0.5) * F.col("n") <= 2 * per_label + 100)
           .groupBy("doc_id", "hash").agg(F.min("label").alias("label")))
    chosen = (low.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("hash", "doc_id")))
              .where(F.col("place") <= per_label).orderBy("place", "hash", "doc_id").limit(limit))
    texts = one_text(docs, chosen).select("place", "hash", "doc_id", "text", "label").collect()
    return [(r["text"] or "", r["label"]) for r in sorted(texts, key=lambda r: (r["place"], r["hash"], r["doc_id"]))]


def one_text(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """A bounded number of chosen ids with one text each, however often an id is repeated in ``docs``."""
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .groupBy(*chosen.columns).agg(F.min("text").alias("text")))


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds
