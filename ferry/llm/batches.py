"""Small helpers shared by the operators that work on Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc


PORTION_BYTES = 4 << 20
PORTION_ROWS = 1_000


def portions(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text, or of a single longer one."""
    for batch in batches:
        start, size = 0, 0
        for row, length in enumerate(pc.binary_length(batch[column]).to_pylist()):
            size += length or 0
            if size > PORTION_BYTES and row > start or row - start == PORTION_ROWS:
                yield batch.slice(start, row - start)
                start, size = row, length or 0
        yield batch.slice(start)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8, null as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """The texts of a column, null as empty."""
    return [value or "" for value in column.to_pylist()]


@lru_cache(maxsize=4)
def tokenizer(definition: str):
    """A tokenizer from its JSON definition, kept for the later tasks of a Python worker.

    Texts are encoded one after the other: Spark already runs a task on every core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)
