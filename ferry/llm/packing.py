"""Pack documents into training sequences with a controlled mixture of sources.

Every source is a queue of tokens. Windows of many sequences are filled by deficit
round-robin: in each window a queue earns its share of tokens as credit, and a visit
takes as many tokens as the credit allows; the rest is carried on. A queue whose share
is small saves its credit over several windows, so documents are not cut into crumbs.
The credit of a queue at any window follows from its share alone, so every partition
starts with the right deficits without waiting for those before it.

Windows are laid end to end and cut into sequences, so only the last one needs padding.
Each document ends with ``end_id``. A null text is a document of that id alone; a null
source shares a queue with the empty one. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.batches import portions, tokenizer, utf8
from ferry.llm.byte_bpe import byte_characters
from ferry.session import fresh_dir

SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 32 * SEQUENCE_TOKENS
LEAST_RUN = 512
END_ID = 1
REMEMBERED = 600_000
LONGEST_REMEMBERED = 64

# Words of printable ASCII and Latin letters whose lower case is a single letter. Composing
# characters changes nothing in them, so they can be lower-cased and split here.
PLAIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
PART = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")


class WordEncoder:
    """Ids by a tokenizer that lower-cases and drops white space, so each word is encoded by itself.

    Plain words are cut into the same parts that the tokenizer would cut, and only parts not met
    before go to its model. All other words take the tokenizer's whole way.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizer(definition)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = self.kind.char
        self.spell = byte_characters()
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def part(self, text: str) -> bytes:
        if (ids := self.parts.get(text)) is None:
            # Printable ASCII stands for itself among the characters of bytes.
            spelled = text if text.isascii() else "".join([self.spell[b] for b in text.encode()])
            ids = array(self.code, [token.id for token in self.model.tokenize(spelled)]).tobytes()
            if len(text) <= LONGEST_REMEMBERED:
                self.parts[text] = ids
        return ids

    def word(self, word: bytes) -> bytes:
        text = word.decode()
        if LETTERS.fullmatch(text):
            return self.part(text.lower())
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.part, PART.findall(text.lower())))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian integers of ``kind``."""
        for known in (self.words, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
        own, known = text.split(), self.words
        long = {}
        for word in set(own).difference(known):
            (known if len(word) <= LONGEST_REMEMBERED else long)[word] = self.word(word)
        if not long:
            return b"".join(map(known.__getitem__, own))
        return b"".join([known[w] if w in known else long[w] for w in own])


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def tokens(docs: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, with ``before``: how many tokens its queue has earlier in the partition."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        end = np.array([end_id], own.kind).tobytes()
        member, filled = TaskContext.get().partitionId() << 33, {}
        for batch in portions(batches):
            ids = [own.encode(text) + end for text in utf8(batch["text"])]
            lengths = [len(i) // own.kind.itemsize for i in ids]
            before = []
            for queue, n in zip(batch["queue"].to_pylist(), lengths):
                before.append(filled.get(queue, 0))
                filled[queue] = before[-1] + n
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(member, member + len(ids)), pa.int64()), batch["doc_id"], batch["queue"],
                 pa.array(lengths, pa.int64()), pa.array(before, pa.int64()), pa.array(ids, pa.binary())],
                ["member", "doc_id", "queue", "n", "before", "ids"])
            member += len(ids)

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text", "coalesce(CAST(source AS STRING), '') queue").mapInArrow(
        encoded, "member BIGINT, doc_id BIGINT, queue STRING, n BIGINT, before BIGINT, ids BINARY")


def visits(encoded: DataFrame, shares: Mapping[str, float] | None, window_tokens: int, least_run: int) -> DataFrame:
    """The runs of tokens that each window takes: ``member``, ``start`` in the document, ``length``, ``window``, and their order there."""
    spark = encoded.sparkSession
    parts = encoded.withColumn("part", F.shiftright("member", 33))
    sums = parts.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    wanted = spark.createDataFrame([(k, float(v)) for k, v in (shares or {}).items()], "queue STRING, share DOUBLE")
    queues = sums.groupBy("queue").agg(F.sum("tokens").alias("all")).join(wanted, "queue", "left")
    total, others, named = (n or 0 for n in queues.agg(
        F.sum("all"), F.sum(F.when(F.col("share").isNull(), F.col("all"))), F.sum("share")).first())
    # The other sources divide what the named ones leave.
    left = 1 - named if named < 1 - 1e-9 else 0
    credit = (queues.withColumn("share", F.coalesce(F.col("share") / max(named, 1), F.col("all") / (others or 1) * left))
              .withColumn("quantum", F.when(F.col("share") > 0, F.col("share")).otherwise(F.col("all") / (total or 1)) * window_tokens)
              # A visit every so many windows, when the credit is worth it, but at least one before the queue would be over.
              .withColumn("every", F.greatest(F.lit(1), F.least(F.ceil(least_run / F.col("quantum")),
                                                                F.ceil(F.col("all") / F.col("quantum")))))
              .withColumn("credit", F.col("quantum") * F.col("every"))
              # Queues with equal pauses start evenly spread, so that each window gets its part of them.
              .withColumn("first", F.floor(F.cume_dist().over(Window.partitionBy("every").orderBy(F.xxhash64("queue"), "queue"))
                                           * F.col("every")) % F.col("every")))
    if shares:
        # Sources without any share follow when those with one are over.
        over = credit.where("share > 0").agg(F.max(F.col("first") + F.col("every") * F.ceil(F.col("all") / F.col("credit")))).first()[0]
        credit = credit.withColumn("first", F.col("first") + F.when(F.col("share") > 0, 0).otherwise(over or 0))
    credit = credit.select("queue", "every", "credit", "first")
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    placed = (parts.select("member", "queue", "part", "n", "before").join(bases, ["queue", "part"])
              .join(credit, "queue").withColumn("at", F.col("base") + F.col("before")))
    # The visit before and after are tried as well, as a quotient may be rounded over a whole number.
    return (placed.withColumn("visit", F.explode(F.expr(
                "sequence(greatest(0, CAST(floor(at / credit) AS BIGINT) - 1), CAST(floor((at + n) / credit) AS BIGINT) + 1)")))
            .withColumn("from", F.expr("greatest(at, CAST(floor(credit * visit) AS BIGINT))"))
            .withColumn("to", F.expr("least(at + n, CAST(floor(credit * (visit + 1)) AS BIGINT))"))
            .where("to > from")
            .selectExpr("member", "from - at AS start", "to - from AS length", "visit * every + first AS window",
                        "queue", "from AS place"))


def laid_out(runs: DataFrame, sequence_tokens: int) -> DataFrame:
    """The runs cut into pieces, each with its ``sequence_id`` and the ``offset`` there."""
    block = F.expr("window div 1024")
    sizes = runs.groupBy("window").agg(F.sum("length").alias("size")).withColumn("block", block)
    earlier = Window.unboundedPreceding, -1
    # One row for each 1,024 windows remains for the only sum that runs over everything.
    blocks = sizes.groupBy("block").agg(F.sum("size").alias("size")).select(
        "block", F.coalesce(F.sum("size").over(Window.orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("base"))
    within = Window.partitionBy("block").orderBy("window").rowsBetween(*earlier)
    starts = sizes.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(blocks, "block").select(
        "window", (F.col("base") + F.col("inner")).alias("window_start"))
    in_window = Window.partitionBy("window").orderBy("queue", "place").rowsBetween(*earlier)
    return (runs.withColumn("inner", F.coalesce(F.sum("length").over(in_window), F.lit(0))).join(starts, "window")
            .withColumn("at", F.col("window_start") + F.col("inner"))
            .withColumn("sequence_id", F.explode(F.expr(
                f"sequence(at div {sequence_tokens}, (at + length - 1) div {sequence_tokens})")))
            .withColumn("from", F.expr(f"greatest(at, sequence_id * {sequence_tokens})"))
            .withColumn("to", F.expr(f"least(at + length, (sequence_id + 1) * {sequence_tokens})"))
            .selectExpr("member", "start + from - at AS start", "to - from AS length", "sequence_id",
                        f"from - sequence_id * {sequence_tokens} AS offset"))


def pack(docs: DataFrame, tokenizer_path: str, shares: Mapping[str, float] | None = None,
         sequence_tokens: int = SEQUENCE_TOKENS, window_tokens: int = WINDOW_TOKENS, least_run: int = LEAST_RUN,
         end_id: int = END_ID) -> DataFrame:
    """One row for each piece of a document: where it lies and its ``ids`` (little-endian unsigned 32-bit integers).

    ``shares`` gives the share of tokens that sources are to have in each window while
    they last; others divide the rest as in the corpus, or follow if there is none. The ids are written
    once to the checkpoint folder and only moved together with their finished pieces.
    """
    spark = docs.sparkSession
    definition = "\n".join(r.value for r in spark.read.text(tokenizer_path, wholetext=True).collect())
    tokens(docs, definition, end_id).write.option("compression", "zstd").parquet(path := fresh_dir(spark, "packing"))
    encoded = spark.read.parquet(path)
    kind = encoder(definition).kind
    pieces = (laid_out(visits(encoded, shares, window_tokens, least_run), sequence_tokens)
              .groupBy("member").agg(F.sort_array(F.collect_list(
                  F.struct("start", "length", "sequence_id", "offset"))).alias("pieces")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, n, ids, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "n", "ids", "pieces"))):
                wide = np.frombuffer(ids, kind).astype("<u4")
                rows += [{"doc_id": doc_id, **p, "doc_tokens": n, "ids": wide[p["start"]:p["start"] + p["length"]].tobytes()}
                         for p in own]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [*((c, pa.int64()) for c in ("doc_id", "start", "length", "sequence_id", "offset", "doc_tokens")),
                 ("ids", pa.binary())]))

    return encoded.select("member", "doc_id", "n", "ids").join(pieces, "member").drop("member").mapInArrow(
        cut, "doc_id BIGINT, start BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, doc_tokens BIGINT, ids BINARY")
