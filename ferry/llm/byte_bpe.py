"""Byte-level BPE: whole texts to token ids with character offsets, and back to their bytes.

The vocabulary comes from a file of base64 tokens with their ranks. A byte-level
model of the ``tokenizers`` library works on characters, so every byte stands for one
printable character. Decoding reverses that table and joins the bytes of all tokens
before reading them as UTF-8, so a character split over several tokens is whole again.

A null text counts as empty and has no tokens. Repeated rows give repeated results,
and other columns of the input are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ferry.llm.batches import portions, strings, tokenizer

# White space in the sense of Unicode's White_Space property.
SPACE = "\t-\r \x85\xa0  -     　"
# No token crosses from other characters to white space, so a text may be cut there.
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
REMEMBERED_CHUNKS = 400_000
LONGEST_REMEMBERED = 64


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_definition(spark, ranks_path: str) -> str:
    """The tokenizer definition (JSON) of a rank file, which only Spark needs to be able to read.

    Two neighbours merge whenever they form a token together, lowest rank first, so
    every split of a token into two tokens is a merge of that token's rank.
    """
    from tokenizers import Tokenizer, decoders, models, pre_tokenizers

    spell = byte_characters()
    lines = [r.value.split() for r in spark.read.text(ranks_path).collect()]
    ranked = sorted((int(rank), "".join(spell[b] for b in base64.b64decode(token))) for token, rank in lines)
    vocabulary = {token: rank for rank, token in ranked}
    merges = [(token[:i], token[i:]) for _, token in ranked for i in range(1, len(token))
              if token[:i] in vocabulary and token[i:] in vocabulary]
    model = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    model.decoder = decoders.ByteLevel()
    return model.to_str()


class Codec:
    """Encodes and decodes texts, remembering the ids of short chunks it has met."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizer(definition)
        byte_of = {character: b for b, character in enumerate(byte_characters())}
        vocabulary = self.tokenizer.get_vocab()
        self.spelled = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, number in vocabulary.items():
            self.spelled[number] = bytes(byte_of[c] for c in token)
        self.lengths = np.array([len(token) for token in self.spelled], np.int32)
        self.known: dict[str, bytes] = {}

    def _chunks(self, texts: list[str]) -> tuple[list[list[str]], dict[str, bytes]]:
        """The chunks of each text, and the ids of all of them."""
        chunks = [CHUNK.findall(text) for text in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        new = list({c for own in chunks for c in own if c not in self.known})
        encoded = {c: np.array(e.ids, "<u4").tobytes()
                   for i in range(0, len(new), 10_000)
                   for c, e in zip(new[i:i + 10_000],
                                   self.tokenizer.encode_batch_fast(new[i:i + 10_000], add_special_tokens=False))}
        self.known.update((c, ids) for c, ids in encoded.items() if len(c) <= LONGEST_REMEMBERED)
        long = {c: ids for c, ids in encoded.items() if len(c) > LONGEST_REMEMBERED}
        return chunks, long

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        chunks, long = self._chunks(texts)
        if not long:
            return [b"".join(map(self.known.__getitem__, own)) for own in chunks]
        return [b"".join([self.known[c] if c in self.known else long[c] for c in own]) for own in chunks]

    def offsets(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end (exclusive) of the characters that each of a text's ids covers; ids of one character share it.

        The bytes of all tokens make up the text, so their lengths tell where each one lies.
        """
        lengths = self.lengths[np.frombuffer(ids, "<u4")]
        ends = np.cumsum(lengths, dtype=np.int32)
        starts = ends - lengths
        if text.isascii():
            return starts, ends
        first_bytes = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(first_bytes, dtype=np.int32)
        return character[starts] - 1, character[ends - 1]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids (little-endian unsigned 32-bit integers) stand for."""
        return b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    return Codec(definition)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and, for each id, ``starts`` and ``ends`` of the characters it covers."""
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in portions(batches):
            texts = strings(batch["text"])
            ids = own.encode(texts)
            spans = list(map(own.offsets, texts, ids))
            lists = ([np.frombuffer(i, "<i4") for i in ids], [a for a, _ in spans], [b for _, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(values, pa.list_(pa.int32())) for values in lists]],
                ["doc_id", "ids", "starts", "ends"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(
        encoded, "doc_id BIGINT, ids ARRAY<INT>, starts ARRAY<INT>, ends ARRAY<INT>")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the ``text`` of its ``ids``; bytes that are no UTF-8 become U+FFFD."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_definition(tokens.sparkSession, ranks_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            texts = [own.decode(np.array(ids or [], "<u4").tobytes()).decode("utf-8", "replace")
                     for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decoded, "doc_id BIGINT, text STRING")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document the number of its tokens and digests of its ids, of the bytes decoded from them and of their offsets.

    The offsets are digested as 32-bit integers, all starts before all ends. Encoding and decoding share a
    task, so the ids of a large corpus are never stored or moved only to compare digests.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(docs.sparkSession, ranks_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in portions(batches):
            texts = strings(batch["text"])
            ids = own.encode(texts)
            spans = (np.concatenate(own.offsets(t, i)).astype("<i4") for t, i in zip(texts, ids))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                 pa.array([hashlib.sha256(own.decode(i)).hexdigest() for i in ids], pa.string()),
                 pa.array([hashlib.sha256(s).hexdigest() for s in spans], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "offsets_sha256"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "text").mapInArrow(
        digests, "doc_id BIGINT, n_tokens BIGINT, ids_sha256 STRING, decoded_sha256 STRING, offsets_sha256 STRING")
