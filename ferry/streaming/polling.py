"""Follow a table that keeps changing as a stream, by polling past a (change time, key) cursor.

The table is a folder of Parquet files, or one that gets a new subfolder with each of its
states; the last one in name order that is complete (``_SUCCESS``) counts. Every poll reads the rows after the cursor
``(t, k)``: changed later than ``t``, or at ``t`` with a greater key. The cursors are the stream's
offsets, so Spark's checkpoint keeps them and a restart resumes right after the last committed row,
even amid rows of one change time. A version replaced between two polls is never seen, nor is a row
that lands at or behind the cursor; rows without a change time are never read.

A poll finds the table's last row from the statistics in the Parquet footers and reads keys only where
the last change time occurs. The rows themselves are read by Spark's tasks, one for each row group that may
hold some. Executors need this package and must reach the table's path through pyarrow.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

TIME = pa.timestamp("us")
START = {"time": None, "key": None}


def _position(offset: dict) -> tuple:
    """Offsets in reading order; the start comes first."""
    return (offset["time"] is not None, offset["time"], offset["key"])


@dataclass
class RowGroup(InputPartition):
    """One row group and the cursors between which its rows are wanted."""

    path: str
    number: int
    start: dict
    end: dict


class ChangingTable(DataSource):
    """Stream source ``changing_table``: options ``path``, ``time`` and ``key`` name the folder and the cursor's columns."""

    @classmethod
    def name(cls) -> str:
        return "changing_table"

    def streamReader(self, schema: StructType) -> CursorReader:
        return CursorReader(self.options["path"], self.options["time"], self.options["key"], schema.names)


class CursorReader(DataSourceStreamReader):
    """Reads the rows between two cursors."""

    def __init__(self, path: str, time: str, key: str, columns: list[str]):
        self.path, self.time, self.key, self.columns = re.sub("^file:/+", "/", path), time, key, columns
        self.reached = START

    def initialOffset(self) -> dict:
        return START

    def latestOffset(self) -> dict:
        """The cursor of the table's last row, or the one reached before if that is later."""
        self.reached = max(self.reached, self._last_row(), key=_position)
        return self.reached

    def partitions(self, start: dict, end: dict) -> list[RowGroup]:
        if _position(end) < _position(start):
            raise ValueError(f"The table lost its last rows while the stream stood still: it ends at {end}, "
                             f"before the cursor {start}. Start the stream again once it holds a later change.")
        self.reached = max(self.reached, end, key=_position)
        return [RowGroup(piece.path, piece.row_groups[0].id, start, end)
                for piece in self._row_groups(self._between(start, end))]

    def read(self, partition: RowGroup) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(self.path)
        piece = ds.ParquetFileFormat().make_fragment(partition.path, files, row_groups=[partition.number])
        yield from piece.to_batches(columns=self.columns, filter=self._between(partition.start, partition.end))

    def _between(self, start: dict, end: dict) -> pc.Expression:
        time, key = pc.field(self.time), pc.field(self.key)
        last = pa.scalar(end["time"], TIME)
        wanted = (time < last) | ((time == last) & (key <= end["key"]))
        if start["time"] is None:
            return wanted
        first = pa.scalar(start["time"], TIME)
        return wanted & ((time > first) | ((time == first) & (key > start["key"])))

    def _row_groups(self, wanted: pc.Expression | None = None) -> list[ds.ParquetFileFragment]:
        """The row groups of the table's present state that may hold wanted rows, by their statistics."""
        files, path = fs.FileSystem.from_uri(self.path)
        found = files.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
        states = [f.path.removesuffix("/_SUCCESS") for f in found if f.base_name == "_SUCCESS"]
        if not states:
            return []
        table = ds.dataset(max(states), filesystem=files, format="parquet")
        return [piece for file in table.get_fragments(wanted) for piece in file.split_by_row_group(wanted)]

    def _last_row(self) -> dict:
        tops = []
        for piece in self._row_groups():
            known = (piece.row_groups[0].statistics or {}).get(self.time)
            tops.append((known and pa.scalar(known["max"], TIME), piece))
        newest = max((top.value for top, _ in tops if top), default=None)
        last = START
        for top, piece in tops:
            if top and top.value < newest:
                continue
            rows = piece.to_table(columns=[self.time, self.key], filter=pc.field(self.key).is_valid())
            time = pc.max(rows[self.time])
            if time.is_valid:
                key = pc.max(rows.filter(pc.equal(rows[self.time], time))[self.key])
                last = max(last, {"time": time.cast(TIME).value, "key": key.as_py()}, key=_position)
        return last


def follow_table(spark: SparkSession, path: str, schema: StructType | str, time: str, key: str,
                 write: Callable[[DataFrame, int], None], checkpoint: str, seconds: float = 30) -> StreamingQuery:
    """Poll a changing table every so many seconds and hand each batch of changed rows to ``write`` with its number.

    After a crash the last batch can come again under its old number, so ``write`` should replace what that number wrote.
    """
    spark.dataSource.register(ChangingTable)
    rows = (spark.readStream.format("changing_table").schema(schema)
            .options(time=time, key=key).load(path))
    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{int(seconds * 1000)} milliseconds").start())
