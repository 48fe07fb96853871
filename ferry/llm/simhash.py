"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint has a 1 in each bit that is set in over half of the hashes of a text's
word shingles. Texts are linked when their fingerprints differ in at most ``max_bits``
bits, and a document belongs with all that a chain of links reaches.

Distances between 64-bit fingerprints bunch around 32, which leaves a tree little to
prune. So the bits are cut into sections: two fingerprints within ``max_bits`` bits lie
within ``max_bits // sections`` bits in at least one of them. Each section has a tree
of vantage points, built from one fingerprint in ``SHARD_ROWS / LEAF_SAMPLE`` or more; its
leaves are the shards. More fingerprints make more shards, not larger ones. A fingerprint
lives in one shard and is also sent to every shard that the triangle bound cannot
exclude. A task cuts a large shard further by a tree of its own. Within the leaves all pairs are
compared over the full 64 bits, and only a spanning forest of the links leaves them, never all pairs.

A text without words has fingerprint zero, which links like any other. Rows without a
``doc_id`` take part but never name a component. Repeated rows share a component, and so do
different texts under one ``doc_id`` only if links connect them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.llm.batches import portions, utf8
from ferry.session import fresh_dir, shuffle_partitions

SHINGLE_WORDS = 3
MAX_BITS = 3
SECTIONS = 2
SAMPLE = 40_000
LEAF_SAMPLE = 300
COMPARED = 8_000
SHARD_ROWS = 1_000_000
WORTH_SPLITTING = 0.85
BLOCK = 1 << 22
HASH_SEED = 42
VOTE_ROWS = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text; ``bytes`` lower-cases A-Z only and splits at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", len(words) - width + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VOTE_ROWS):
        bits = np.unpackbits(hashes[start:start + VOTE_ROWS].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``content`` (a hash of the text) and ``fingerprint`` (64 bits as a signed number) of each document."""

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            marks = np.array([fingerprint(t, shingle_words) for t in utf8(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["content"], pa.array(marks.view(np.int64))],
                                             ["doc_id", "content", "fingerprint"])

    return docs.selectExpr("CAST(doc_id AS BIGINT) doc_id", "xxhash64(text) content", "text").mapInArrow(
        made, "doc_id BIGINT, content BIGINT, fingerprint BIGINT")


class VantageTree:
    """A tree of vantage points over one section of the bits.

    Fingerprints within ``bound`` of a node's vantage point go left, others right. The sample is
    split with those sent across, so bounds even out what the leaves hold and not only what lives there.
    """

    def __init__(self, sample: np.ndarray, mask: int, radius: int, leaf_size: int):
        self.mask, self.radius = np.uint64(mask), radius
        self.points: list[int] = []
        self.bounds: list[int] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.root = self._grow(sample & self.mask, np.ones(len(sample), bool), leaf_size, np.random.default_rng(0))

    def _grow(self, sample: np.ndarray, lives: np.ndarray, leaf_size: int, chance: np.random.Generator) -> int:
        """The number of the node over a sample; leaves have negative numbers."""
        if len(sample) > leaf_size and lives.any():
            point = sample[chance.integers(len(sample))]
            distance = np.bitwise_count(sample ^ point).astype(np.int64)
            bounds = np.arange(64)
            home = np.cumsum(np.bincount(distance[lives], minlength=65))
            sent = np.cumsum(np.bincount(distance[~lives], minlength=65))
            left = home[bounds] + sent[bounds + np.minimum(self.radius, 64 - bounds)]
            right = len(sample) - np.where(bounds < self.radius, 0, (home + sent)[bounds - self.radius])
            bound = int(np.argmin(np.maximum(left, right)))
            compared = home[bound] * left[bound] + (home[-1] - home[bound]) * right[bound]
            if compared < WORTH_SPLITTING * home[-1] * len(sample):
                node = len(self.points)
                self.points.append(int(point))
                self.bounds.append(bound)
                self.children.append([])
                self.children[node] = [self._grow(sample[side], at_home[side], leaf_size, chance)
                                       for side, at_home in self._sides(distance, bound, lives)]
                return node
        self.leaves += 1
        return -self.leaves

    def _sides(self, distance: np.ndarray, bound: int, lives: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Which fingerprints go left and right of a bound, each with whether they live there.

        Of two near fingerprints on either side, the inner one is sent across. One that does not live here
        goes wherever a near one could live.
        """
        inside = distance <= bound
        return [(inside | (~lives & (distance - self.radius <= bound)), lives & inside),
                (~inside | (distance + self.radius > bound), lives & ~inside)]

    def shards(self, marks: np.ndarray, lives: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(leaf, fingerprints, whether each lives there)`` for all leaves that they go to."""
        waiting = [(self.root, marks, np.ones(len(marks), bool) if lives is None else lives)]
        while waiting:
            node, here, lives = waiting.pop()
            if not len(here):
                continue
            if node < 0:
                yield -node, here, lives
                continue
            distance = np.bitwise_count((here & self.mask) ^ np.uint64(self.points[node])).astype(np.int64)
            for child, (side, at_home) in zip(self.children[node], self._sides(distance, self.bounds[node], lives)):
                waiting.append((child, here[side], at_home[side]))


def section_masks(sections: int) -> list[int]:
    """The 64 bits cut into equal sections."""
    edges = [64 * i // sections for i in range(sections + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def spanning_links(marks: np.ndarray, lives: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within a shard: each fingerprint that has a near one, with the first of those it is connected to.

    Marks that were only sent here are compared with those that live here. What is near
    a mark is looked for once, among those not yet reached, so a dense group of n
    costs n rows, not n squared.
    """
    home = marks[lives]
    near, met = np.zeros(len(marks), bool), np.zeros(len(home), np.int64)
    for start in range(0, len(marks), step := max(1, BLOCK // max(1, len(home)))):
        hit = np.bitwise_count(marks[start:start + step, None] ^ home[None, :]) <= max_bits
        near[start:start + step] = hit.any(axis=1)
        met += hit.sum(axis=0)
    near[lives] = met > 1  # each one that lives here has met itself
    rest, rest_lives = marks[near], lives[near]
    ends, roots = [], []
    while len(rest):
        root, reached = rest[0], [(rest[0], rest_lives[0])]
        rest, rest_lives = rest[1:], rest_lives[1:]
        while reached and len(rest):
            mark, at_home = reached.pop()
            hit = np.bitwise_count(rest ^ mark) <= max_bits
            if not at_home:
                hit &= rest_lives
            if hit.any():
                reached += zip(rest[hit], rest_lives[hit])
                ends.append(rest[hit])
                roots.append(np.full(hit.sum(), root))
                rest, rest_lives = rest[~hit], rest_lives[~hit]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *ends]), np.concatenate([none, *roots])


def shard_links(marks: np.ndarray, lives: np.ndarray, mask: int, radius: int,
                max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within a shard of any size, which a tree over the shard itself cuts into parts of about ``COMPARED``."""
    if len(marks) > 2 * COMPARED:
        drawn = np.random.default_rng(0).choice(marks, min(len(marks), SAMPLE), replace=False)
        tree = VantageTree(drawn, mask, radius, max(1, COMPARED * len(drawn) // len(marks)))
        if tree.leaves > 1:
            parts = [spanning_links(here, lives_here, max_bits) for _, here, lives_here in tree.shards(marks, lives)]
            return np.concatenate([a for a, _ in parts]), np.concatenate([b for _, b in parts])
    return spanning_links(marks, lives, max_bits)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, sections: int = SECTIONS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``max_bits`` bits."""
    count = distinct.count()
    one_in = max(1, min(count // SAMPLE, SHARD_ROWS // LEAF_SAMPLE))
    sample = distinct.select("fingerprint").where(F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0)
    drawn = np.sort(sample.toArrow()["fingerprint"].to_numpy()).view(np.uint64)
    leaf_size = max(LEAF_SAMPLE, COMPARED * len(drawn) // max(1, count))
    radius, masks = max_bits // sections, section_masks(sections)
    trees = distinct.sparkSession.sparkContext.broadcast(
        [VantageTree(drawn, mask, radius, leaf_size) for mask in masks])

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch["fingerprint"].to_numpy().view(np.uint64)
            for section, tree in enumerate(trees.value):
                leaves, here, lives = zip(*tree.shards(marks), strict=True)
                shard = np.repeat(np.array(leaves) * sections + section, list(map(len, here)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(np.concatenate(here).view(np.int64)), pa.array(np.concatenate(lives))],
                    ["shard", "fingerprint", "lives"])

    def linked(shard: pa.Table) -> pa.Table:
        marks = shard["fingerprint"].to_numpy().view(np.uint64)
        mask = masks[shard["shard"][0].as_py() % sections]
        a, b = shard_links(marks, shard["lives"].to_numpy(), mask, radius, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (distinct.select("fingerprint").mapInArrow(routed, "shard BIGINT, fingerprint BIGINT, lives BOOLEAN")
            .groupBy("shard").applyInArrow(linked, "a BIGINT, b BIGINT").distinct())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``a``-``b`` links.

    Each round points the larger neighbours of a node at its smallest one, then the
    smaller ones, until every component is a star. The links of each round are written to the
    checkpoint folder, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession

    def written(frame: DataFrame) -> DataFrame:
        frame.write.parquet(path := fresh_dir(spark, "simhash-links"))
        return spark.read.parquet(path)

    stars = written(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    known = None
    while True:
        # All edges are a > b. Large star: each larger neighbour joins the smallest neighbour.
        both = stars.union(stars.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").selectExpr("b a", "m b").where("a <> b").distinct()
        # Small star: each smaller neighbour joins the smallest one, and so does the node.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").selectExpr("b a", "m b").union(least.selectExpr("a", "m b"))
        stars = written(small.distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == known:
            return stars.selectExpr("a node", "b root").union(stars.selectExpr("b node", "b root").distinct())
        known = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``content``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` that links reach.

    ``stays`` marks the document that stands for its component: the one with that
    ``doc_id``, or any one where no document has an id.
    """
    spark = docs.sparkSession
    fingerprints(docs, shingle_words).write.parquet(path := fresh_dir(spark, "simhash"))
    marked = spark.read.parquet(path)
    distinct = marked.groupBy("fingerprint").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "content")).alias("first"))
    roots = connected(near_links(distinct, max_bits))
    placed = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    named = placed.where("root IS NOT NULL").groupBy("root").agg(F.min("first").alias("component"))
    component = (placed.join(named, "root", "left")
                 .select("fingerprint", F.coalesce("component", "first").alias("component")))
    return marked.join(component, "fingerprint").selectExpr(
        "doc_id", "content", "fingerprint", "component.doc_id AS component_id",
        "doc_id <=> component.doc_id AND content = component.content AS stays")


def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with all its columns. Rows repeated as a whole share its fate."""
    dropped = near_duplicates(docs, shingle_words, max_bits).where("NOT stays").select(
        F.col("doc_id").alias("dropped_id"), F.col("content").alias("dropped_content")).distinct()
    return docs.join(dropped, docs["doc_id"].cast("bigint").eqNullSafe(dropped["dropped_id"])
                     & (F.xxhash64(docs["text"]) == dropped["dropped_content"]), "left_anti")
