"""Exact deduplication of whole texts by Grace hashing.

Texts are equal when they are identical without white space. Each task keeps the
distinct texts it meets in an open-addressing table that compares complete contents.
Once the table is full, records that match none of its texts go to spill files, dealt
by the next byte of their digest, and each file is worked through in the same way.

The work runs twice: over the input partitions as they are, so that a text with any
number of copies leaves a partition once, and then over the texts that remain,
shuffled by digest. Spill files live in the task's own scratch folder and are gone when
the task ends; a lost task starts afresh from its input.

Of equal texts the row with the most characters stays, then the smallest ``doc_id``
(null last), then the first row read. A null text counts as empty. Repeated rows are copies
like any others. Other columns may have any name.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from ferry.session import fresh_dir, shuffle_partitions

SPACE = b" \t\n\x0b\x0c\r"
TABLE_BYTES = 48 << 20
FAN_OUT = 16
BATCH_ROWS = 2_000
BATCH_BYTES = 16 << 20


def normalised(text: str | None) -> bytes:
    return (text or "").encode().translate(None, SPACE)


@dataclass
class Group:
    """Equal texts: the best row so far, how many there are and, if wanted, which."""

    digest: bytes
    content: bytes
    best: tuple
    row: dict
    size: int = 0
    members: list[int] = field(default_factory=list)


class ContentTable:
    """Open addressing with linear probing; a match needs the same digest and the same content."""

    def __init__(self) -> None:
        self.slots: list[Group | None] = [None] * 1024
        self.groups: list[Group] = []
        self.bytes = 0

    def slot(self, digest: bytes, content: bytes) -> int:
        """The slot of an equal text, or the free one where it belongs."""
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (group := self.slots[at]) is not None and not (group.digest == digest and group.content == content):
            at = (at + 1) & mask
        return at

    def add(self, group: Group, at: int) -> None:
        self.slots[at] = group
        self.groups.append(group)
        self.bytes += 2 * len(group.content) + 1_000
        if 2 * len(self.groups) > len(self.slots):
            self.slots = [None] * (2 * len(self.slots))
            for old in self.groups:
                self.slots[self.slot(old.digest, old.content)] = old


class SpillFiles:
    """Records set aside, dealt to files by one byte of their digest."""

    def __init__(self, folder: str, schema: pa.Schema, depth: int):
        self.folder, self.schema, self.depth = folder, schema, depth
        self.files: dict[int, tuple] = {}
        self.waiting: dict[int, list[dict]] = {}
        self.sizes: dict[int, int] = {}

    def add(self, row: dict, digest: bytes, size: int) -> None:
        bucket = digest[self.depth % len(digest)] % FAN_OUT
        self.waiting.setdefault(bucket, []).append(row)
        self.sizes[bucket] = self.sizes.get(bucket, 0) + size + 200
        if self.sizes[bucket] > BATCH_BYTES // FAN_OUT:
            self.flush(bucket)

    def flush(self, bucket: int) -> None:
        if bucket not in self.files:
            file = tempfile.TemporaryFile(dir=self.folder)
            self.files[bucket] = file, pa.ipc.new_stream(file, self.schema)
        self.files[bucket][1].write_batch(pa.RecordBatch.from_pylist(self.waiting.pop(bucket), self.schema))
        self.sizes[bucket] = 0

    def read(self) -> Iterator[Iterator[dict]]:
        """The records of one file after the other; a file is gone after its turn."""
        for bucket in list(self.waiting):
            self.flush(bucket)
        for file, writer in self.files.values():
            writer.close()
            file.seek(0)
            with file, pa.ipc.open_stream(file) as batches:
                yield (row for batch in batches for row in batch.to_pylist())


def grace_groups(rows: Iterable[dict], schema: pa.Schema, digest=lambda content: hashlib.sha256(content).digest(),
                 table_bytes: int = TABLE_BYTES, depth: int = 0) -> Iterator[Group]:
    """The groups of equal texts among rows with ``doc``, ``best``, ``size`` and ``member``.

    ``best`` is a list that orders the rows of a group, smallest first.
    """
    table = ContentTable()
    with tempfile.TemporaryDirectory() as folder:
        spilled = SpillFiles(folder, schema, depth)
        for row in rows:
            content = normalised(row["doc"]["text"])
            key = digest(content)
            at = table.slot(key, content)
            group = table.slots[at]
            if group is None:
                if table.bytes > table_bytes:
                    spilled.add(row, key, len(content))
                    continue
                group = Group(key, content, tuple(row["best"]), row)
                table.add(group, at)
            elif tuple(row["best"]) < group.best:
                group.best, group.row = tuple(row["best"]), row
            group.size += row["size"]
            group.members.append(row["member"])
        yield from table.groups
        del table
        for bucket in spilled.read():
            yield from grace_groups(bucket, schema, digest, table_bytes, depth + 1)


def _record_schema(doc: pa.Schema) -> pa.Schema:
    return pa.schema([("best", pa.list_(pa.int64())), ("size", pa.int64()), ("member", pa.int64()),
                      ("doc", pa.struct(list(doc)))])


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len((row.get("doc") or row).get("text") or "")
        if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _records(batches: Iterator[pa.RecordBatch], first: list[pa.Schema]) -> Iterator[dict]:
    """Each row as a record of one copy. ``first`` gets the schema of the rows."""
    number = (TaskContext.get().partitionId() << 33)
    for batch in batches:
        if not first:
            first.append(batch.schema)
        for start in range(0, batch.num_rows, BATCH_ROWS):
            for row in batch.slice(start, BATCH_ROWS).to_pylist():
                doc_id = row["doc_id"]
                yield {"best": [-len(row["text"] or ""), int(doc_id is None), doc_id or 0, number], "size": 1,
                       "member": number, "doc": row}
                number += 1


def _peeked(rows: Iterator[dict]) -> Iterator[dict] | None:
    """The same rows, or None if there are none."""
    for row in rows:
        return (r for part in ([row], rows) for r in part)
    return None


def _partition_groups(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Schema, Iterator[Group]] | None:
    """The groups within one partition, with the schema of its records."""
    first: list[pa.Schema] = []
    rows = _peeked(_records(batches, first))
    if rows is None:
        return None
    schema = _record_schema(first[0])
    return schema, grace_groups(rows, schema)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    record = StructType.fromDDL("best ARRAY<BIGINT>, size BIGINT, member BIGINT")
    record = StructType([StructField("digest", BinaryType()), *record.fields, StructField("doc", docs.schema)])

    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := _partition_groups(batches):
            schema, groups = found
            rows = ({"digest": g.digest, **g.row, "size": g.size} for g in groups)
            yield from _in_batches(rows, pa.schema([("digest", pa.binary()), *schema]))

    def across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([f for f in first.schema if f.name != "digest"])
            rows = (row for part in ([first], batches) for batch in part
                    for start in range(0, batch.num_rows, BATCH_ROWS)
                    for row in batch.select(schema.names).slice(start, BATCH_ROWS).to_pylist())
            yield from _in_batches((g.row["doc"] for g in grace_groups(rows, schema)),
                                   pa.schema(list(schema.field("doc").type)))

    return (docs.mapInArrow(within_partition, record)
            .repartition(shuffle_partitions(docs.sparkSession), "digest")
            .mapInArrow(across_partitions, docs.schema))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """For each row its group: ``doc_id``, ``keep_id`` (of the row that stays), ``group_size``, ``kept``, ``text_sha256``.

    The groups of each partition are written once to the checkpoint folder: a small row
    for each document, and the text once for each group. Only the latter are compared
    across partitions, so no task ever holds the members of a large group.
    """
    spark = docs.sparkSession
    both = pa.schema([("member", pa.int64()), ("group", pa.int64()), ("doc_id", pa.int64()), ("digest", pa.binary()),
                      ("size", pa.int64()), ("best", pa.list_(pa.int64())), ("text", pa.string())])

    def within_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[int, int | None] = {}

        def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = TaskContext.get().partitionId() << 33
            for batch in batches:
                ids.update(enumerate(batch["doc_id"].to_pylist(), number))
                number += batch.num_rows
                yield batch

        def rows(groups: Iterator[Group]) -> Iterator[dict]:
            for g in groups:
                yield {"group": g.members[0], "digest": g.digest, "size": g.size, "best": g.best,
                       "text": g.row["doc"]["text"] or ""}
                for member in g.members:
                    yield {"member": member, "group": g.members[0], "doc_id": ids[member], "digest": g.digest}

        if found := _partition_groups(noted(batches)):
            yield from _in_batches(rows(found[1]), both)

    def across_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for start in range(0, batch.num_rows, BATCH_ROWS)
                for row in batch.slice(start, BATCH_ROWS).to_pylist())
        schema = _record_schema(pa.schema([("text", pa.string())]))
        found = ({"group": member, "keep_id": None if g.best[1] else g.best[2], "keep_member": g.best[3],
                  "group_size": g.size} for g in grace_groups(rows, schema) for member in g.members)
        yield from _in_batches(found, pa.schema(
            [(c, pa.int64()) for c in ("group", "keep_id", "keep_member", "group_size")]))

    path = fresh_dir(spark, "exact-dedup")
    docs.select(F.col("doc_id").cast(LongType()).alias("doc_id"), "text").mapInArrow(
        within_partition, "member BIGINT, group BIGINT, doc_id BIGINT, digest BINARY, size BIGINT, "
        "best ARRAY<BIGINT>, text STRING").write.parquet(path)
    written = spark.read.parquet(path)
    groups = (written.where("size IS NOT NULL")
              .repartition(shuffle_partitions(spark), "digest")
              .selectExpr("best", "size", "group AS member", "struct(text) AS doc")
              .mapInArrow(across_partitions, "group BIGINT, keep_id BIGINT, keep_member BIGINT, group_size BIGINT"))
    return (written.where("member IS NOT NULL").select("member", "group", "doc_id", "digest")
            .join(groups, "group")
            .selectExpr("doc_id", "keep_id", "group_size", "member = keep_member AS kept",
                        "lower(hex(digest)) AS text_sha256"))
