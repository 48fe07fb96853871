"""Quality rules: which documents read like the trusted ones.

Plain rules come first: a document needs 50 words, and at most half of them may lie in
repeated three-word windows. Then each n-gram of three bytes is hashed to a bucket, and
a document's score is the mean log-likelihood ratio of its n-grams between two
multinomials over the buckets: one of all trusted documents (those labelled good) and one
of the whole raw corpus. A document stays if its score reaches the threshold that best
parts all documents labelled good from those labelled bad; nothing is drawn at random, so the same document always gets the same verdict.

A null text has no words and fails the rules. Repeated rows get the same verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.bitmaps import marked
from ferry.llm.batches import portions, utf8

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
REPEATED_PERCENT = 50
BUCKETS = 1 << 16
#: Scores are counted in steps of this size, which bounds how many counts the threshold is found from.
SCORE_STEP = 1e-4
SMOOTHING = 0.5
#: Bitmaps of 4 kB, for 32,768 ids each, that are sent to every executor at most.
MOST_BITMAPS = 1 << 14


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words which the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    numbers: dict[tuple, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in windows), np.int64, len(windows))
    starts = np.bincount(codes)[codes] > 1
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i:len(starts) + i] |= starts
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def buckets(text: bytes) -> np.ndarray:
    """The bucket of each n-gram of three bytes."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def bucket_counts(docs: DataFrame, column: str) -> DataFrame:
    """How many n-grams of the whole corpus fall in each ``bucket``; one row for each bucket leaves a task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in portions(batches):
            for text in utf8(batch["text"]):
                total += np.bincount(buckets(text), minlength=BUCKETS) if len(text) > BUCKETS else 0
                if len(text) <= BUCKETS:
                    np.add.at(total, buckets(text), 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", column])

    return (docs.select("text").mapInArrow(counted, f"bucket BIGINT, {column} BIGINT")
            .groupBy("bucket").agg(F.sum(column).alias(column)))


def log_shares(counts: DataFrame) -> np.ndarray:
    """The smoothed log share of each bucket; there are ``BUCKETS`` rows at most."""
    total = np.full(BUCKETS, SMOOTHING)
    for bucket, count in counts.collect():
        total[bucket] += count
    return np.log(total / total.sum())


def score(text: bytes, ratios: np.ndarray) -> float:
    """The mean log-likelihood ratio of a text's n-grams, 0 if it has none."""
    return float(ratios[buckets(text)].mean()) if len(text) > 2 else 0.0


def score_counts(docs: DataFrame, known: DataFrame, ratios: np.ndarray) -> DataFrame:
    """How many labelled documents that pass the plain rules are ``good`` and ``bad`` at each ``step`` of the score."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            steps = [None if fails(len(w := t.split()), repeated_words(w)) else round(score(t, ratios) / SCORE_STEP)
                     for t in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(steps, pa.int64())], ["doc_id", "step"])

    steps = docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(scored, "doc_id BIGINT, step BIGINT")
    return (steps.where("step IS NOT NULL").join(known, "doc_id").groupBy("step")
            .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")))


def best_threshold(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The score that best parts good from bad, in the middle of the gap it falls in.

    ``good`` and ``bad`` count the documents at each of the ascending ``scores``.
    """
    if not good.sum() or not bad.sum():
        return -np.inf
    middles = np.concatenate([[scores[0] - 1], (scores[1:] + scores[:-1]) / 2])
    lost, caught = ((np.cumsum(n) - n) / n.sum() for n in (good, bad))
    return float(middles[np.argmax(caught - 2 * lost)])


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is among ``ids``, as a semi join finds them.

    Ids close to each other are sent to the documents as bitmaps, one bit for each, so no text is
    shuffled. Ids too scattered for that are left to Spark's own choice of a join.
    """
    whole = F.col("doc_id").cast("bigint")
    if ids.select(F.bitmap_bucket_number(whole)).distinct().count() > MOST_BITMAPS:
        return docs.join(ids, "doc_id", "left_semi")
    return marked(docs, whole, ids, whole, "_among").where("_among").drop("_among")


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The log ratio of each bucket and the least score of a document that stays, from all labelled documents."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
    trusted = with_ids(docs, known.where("quality = 1").select("doc_id"))
    ratios = (log_shares(bucket_counts(trusted, "n")) - log_shares(bucket_counts(docs, "n"))).astype(np.float32)
    counts = np.array(score_counts(docs, known, ratios).orderBy("step").collect(), np.int64).reshape(-1, 3)
    return ratios, best_threshold(counts[:, 0] * SCORE_STEP, counts[:, 1], counts[:, 2])


def fails(n_words: int, n_repeated: int) -> bool:
    return n_words < LEAST_WORDS or 100 * n_repeated > REPEATED_PERCENT * n_words


def measures(text: bytes, ratios: np.ndarray, threshold: float) -> dict:
    """The counts, rules, score and verdict of one text."""
    words = text.split()
    continued = int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))
    solid = text.translate(None, SPACE)
    repeated = repeated_words(words)
    failed, found = fails(len(words), repeated), score(text, ratios)
    return {"n_words": len(words), "word_chars": len(solid) - continued,
            "n_symbols": len(solid) - len(solid.translate(None, SYMBOLS)), "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated, "base_failed": failed, "kept": not failed and found >= threshold,
            "score": found}


MEASURES = ("n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
            "base_failed BOOLEAN, kept BOOLEAN, score DOUBLE")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of each document, with the verdict in ``kept``."""
    ratios, threshold = fit(docs, labels)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = [measures(t, ratios, threshold) for t in utf8(batch["text"])]
            found = pa.Table.from_pylist(rows or [{}]).slice(0, len(rows)).combine_chunks().to_batches()
            yield from (pa.RecordBatch.from_arrays([batch["doc_id"], *b.columns], ["doc_id", *b.schema.names])
                        for b in found)

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(judged, f"doc_id BIGINT, {MEASURES}")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    ratios, threshold = fit(docs, labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            stay = [measures(t, ratios, threshold)["kept"] for t in utf8(batch["text"])]
            yield batch.filter(pa.array(stay, pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
