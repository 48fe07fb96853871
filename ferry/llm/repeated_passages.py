"""Remove passages of 50 words or more that stand in another document before, by relative Lempel-Ziv parsing.

A window is a row of ``WINDOW`` words. A word goes if a window that covers it also stands in
a document with a smaller ``doc_id``. To find such windows, documents are factored against reference blocks:

1. Every window is filed under the least hash of the short word rows in it. Consecutive
   windows mostly share that hash, and together make a piece of text. Equal windows always share it, so
   all text that can match a piece lies in one block, that of its hash.
2. Each task sends a piece to its block once, with the smallest and the greatest ``doc_id`` that it has there.
3. In a block, pieces are parsed from the smallest ``doc_id`` on: each is cut greedily into the longest factors that the
   text indexed so far holds. A block holds windows, so every factor has at least ``WINDOW`` words; after
   one ends, parsing goes on with the next window, which still covers the border. What no factor
   covers joins the index.

A short row of words that stands in very many different surroundings would make a huge block. Its
windows are filed one by one, each under its own hash.

A null text counts as empty. Documents without a ``doc_id`` come last: they lose passages but take none away,
not even from each other. Repeated rows and rows that share a ``doc_id`` leave each other alone. Other
columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import portions, utf8

WINDOW = 50
#: Length of the word rows that windows are filed under.
KEY_WORDS = 16
#: A hash with more different pieces than this has its windows filed one by one. These are the
#: largest hashes, so many at most: any other one then has less than that part of all pieces.
LARGEST_BLOCK = 2_000
MOST_LARGE = 100_000
#: So much of a window's hash is sent: windows are only compared within a block, where the hash of a row of words agrees already.
SENT_BYTES = 6
REMEMBERED_WORDS = 1_000_000
REMEMBERED_PIECES = 300_000
BASE = 0x9E3779B97F4A7C13
LAST = (1 << 63) - 1
NAMED = f"coalesce(CAST(doc_id AS BIGINT), {LAST}) doc"


class WordHashes(dict):
    """The hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def scattered(values: np.ndarray) -> np.ndarray:
    """Hashes whose order says nothing about their making (the last steps of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RowHashes:
    """Hashes of any rows of consecutive words, from running sums over all of them."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, BASE, np.uint64)
        powers[0] = 1
        self.sums = np.append(np.uint64(0), np.cumsum(words * np.multiply.accumulate(powers)[:-1], dtype=np.uint64))
        powers[1:] = pow(BASE, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(powers)

    def of(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return scattered((self.sums[starts + length] - self.sums[starts]) * self.inverse[starts])


def least_of_next(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[:-step], values[step:]), done + step
    return values


def cut(documents: list[bytes], known: WordHashes, large: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces of some documents, and the hash of each window of all of them.

    For each piece: its document's place, its first word there, where its windows start and end among all windows, the
    hash it is filed under and that of all its words.
    """
    words = [text.split() for text in documents]
    lengths = np.array([len(w) for w in words])
    rows = RowHashes(np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.uint64, lengths.sum()))
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    first = np.cumsum(lengths) - lengths
    n_windows = np.maximum(lengths - WINDOW + 1, 0)
    document = np.repeat(np.arange(len(words)), n_windows)
    offset = np.arange(len(document)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    starts = first[document] + offset
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none, none
    windows = rows.of(starts, WINDOW)
    keys = rows.of(np.arange(lengths.sum() - KEY_WORDS + 1), KEY_WORDS)
    key = least_of_next(keys, WINDOW - KEY_WORDS + 1)[starts]
    if len(large):
        alone = large[np.minimum(np.searchsorted(large, key), len(large) - 1)] == key
        key = np.where(alone, windows, key)
    begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (document[1:] != document[:-1])))
    ends = np.append(begins[1:], len(key))
    piece = rows.of(starts[begins], ends - begins + WINDOW - 1) + (ends - begins).astype(np.uint64)
    return document[begins], offset[begins], begins, ends, key[begins].view(np.int64), piece.view(np.int64), windows


def short(windows: np.ndarray) -> bytes:
    return windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()


def numbers(windows: bytes) -> list[int]:
    """The hashes that ``short`` wrote."""
    full = np.zeros((len(windows) // SENT_BYTES, 8), np.uint8)
    full[:, :SENT_BYTES] = np.frombuffer(windows, np.uint8).reshape(-1, SENT_BYTES)
    return full.view("<u8").ravel().tolist()


def places(docs: DataFrame, large: np.ndarray) -> DataFrame:
    """Where each ``piece`` of each document stands: ``key``, ``doc``, ``content`` (hash of the whole text), ``start``, ``n_windows``."""

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in portions(batches):
            document, offset, begins, ends, key, piece, _ = cut(utf8(batch["text"]), known, large)
            document = pa.array(document)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(piece), batch["doc"].take(document), batch["content"].take(document),
                 pa.array(offset), pa.array(ends - begins)], ["key", "piece", "doc", "content", "start", "n_windows"])

    return docs.selectExpr(NAMED, "hash(text) content", "text").mapInArrow(
        filed, "key BIGINT, piece BIGINT, doc BIGINT, content INT, start BIGINT, n_windows BIGINT")


def large_keys(docs: DataFrame) -> np.ndarray:
    """The hashes that too many different pieces share, in ascending order."""
    sizes = (places(docs, np.zeros(0, np.uint64)).select("key", "piece").distinct().groupBy("key").agg(F.count("*").alias("n"))
             .where(F.col("n") > LARGEST_BLOCK).orderBy(F.desc("n"), "key").limit(MOST_LARGE))
    return np.sort(np.array([r["key"] for r in sizes.collect()], np.int64).view(np.uint64))


def reference_pieces(docs: DataFrame, large: np.ndarray) -> DataFrame:
    """Each different piece of a task with its ``windows``, the ``first`` and the ``last`` document it stands in there.

    When a piece is met again, only its documents are noted; they follow in a row without windows.
    """

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, met = WordHashes(), {}

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * 5
            return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                              ["key", "piece", "first", "last", "windows"])

        def met_again() -> pa.RecordBatch:
            rows = [(k, p, *own, None) for (k, p), own in met.items() if len(own) > 1]
            met.clear()
            return batch_of(rows)

        for batch in portions(batches):
            document, _, begins, ends, key, piece, windows = cut(utf8(batch["text"]), known, large)
            ids, held, new = batch["doc"].to_numpy()[document].tolist(), short(windows), []
            for k, p, doc, a, b in zip(key.tolist(), piece.tolist(), ids, (begins * SENT_BYTES).tolist(), (ends * SENT_BYTES).tolist()):
                if own := met.get((k, p)):
                    met[k, p] = min(own[0], doc), max(own[-1], doc)
                else:
                    met[k, p] = (doc,)
                    new.append((k, p, doc, doc, held[a:b]))
                if len(new) == 20_000:
                    yield batch_of(new)
                    new = []
            yield batch_of(new)
            if len(met) > REMEMBERED_PIECES:
                yield met_again()
        yield met_again()

    return docs.selectExpr(NAMED, "text").mapInArrow(
        filed, "key BIGINT, piece BIGINT, first BIGINT, last BIGINT, windows BINARY")


class Block:
    """Windows of the reference text, and where each stands first."""

    def __init__(self) -> None:
        self.text: list[int] = []
        self.places: dict[int, int] = {}

    def factors(self, windows: list[int]) -> list[tuple[int, int]]:
        """The longest rows of windows that the reference holds, from left to right: first and end."""
        found, at, n = [], 0, len(windows)
        while at < n:
            place = self.places.get(windows[at])
            if place is None:
                at += 1
                continue
            end, place = at + 1, place + 1
            while end < n and place < len(self.text) and self.text[place] == windows[end]:
                end, place = end + 1, place + 1
            found.append((at, end))
            at = end
        return found

    def add(self, windows: list[int], factors: list[tuple[int, int]]) -> None:
        """Index what no factor covers."""
        at = 0
        for start, end in [*factors, (len(windows), len(windows))]:
            for window in windows[at:start]:
                self.places.setdefault(window, len(self.text))
                self.text.append(window)
            at = end


def parse(found: dict[int, list]) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
    """The pieces of one key that stand in several documents or share text with a smaller one.

    ``found`` holds the first and last document and the windows of each. Pieces that begin in the same
    document are parsed before any of them is indexed, so no document loses text to itself.
    """
    block = Block()
    for first, together in groupby(sorted(found.items(), key=lambda item: item[1][0]), key=lambda item: item[1][0]):
        new = []
        for piece, (_, last, windows) in together:
            held = numbers(windows) if len(found) > 1 else []
            factors = block.factors(held)
            new.append((held, factors))
            if factors or last > first:
                yield piece, first, factors
        for held, factors in new:
            block.add(held, factors)


def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``parse`` for every key; rows come sorted by key."""
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    out: list[tuple] = []

    def written() -> pa.RecordBatch:
        columns = list(zip(*out)) or [()] * 4
        out.clear()
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]),
             pa.array([[{"start": a, "end": b} for a, b in own] for own in columns[3]], spans)],
            ["key", "piece", "first", "spans"])

    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    for key, own in groupby(rows, key=itemgetter(0)):
        found: dict[int, list] = {}
        for _, piece, first, last, windows in own:
            if piece in found:
                a, b, held = found[piece]
                found[piece] = [min(a, first), max(b, last), held or windows]
            else:
                found[piece] = [first, last, windows]
        out += [(key, *row) for row in parse(found)]
        if len(out) > 10_000:
            yield written()
    yield written()


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc``, ``content`` and ``spans``: rows of windows (``start``, ``end``) that a smaller document has too."""
    large = large_keys(docs)
    found = (reference_pieces(docs, large).repartition("key").sortWithinPartitions("key")
             .mapInArrow(parsed, "key BIGINT, piece BIGINT, first BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"))
    return (places(docs, large).join(found, ["key", "piece"]).selectExpr(
        "doc", "content", """explode(IF(doc > first, array(struct(start, start + n_windows AS end)),
                                        transform(spans, s -> struct(start + s.start AS start, start + s.end AS end)))) span""")
            .groupBy("doc", "content").agg(F.collect_list("span").alias("spans")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left, its words joined by one space."""

    def trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            totals, removed, texts = [], [], []
            for text, spans in zip(utf8(batch["text"]), batch["spans"].to_pylist()):
                words = text.split()
                totals.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [s["start"] for s in spans], 1)
                    np.add.at(edges, [s["end"] + WINDOW - 1 for s in spans], -1)
                    stays = np.cumsum(edges)[:-1] == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(totals[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    own = docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", NAMED, "hash(text) content", "text")
    return own.join(repeated_windows(docs), ["doc", "content"], "left").select("doc_id", "text", "spans").mapInArrow(
        trimmed, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING")
