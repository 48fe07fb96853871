"""Cursor predicates.

The delta after a cursor ``(t, k)`` is written in the expanded OR form
``wm > t OR (wm = t AND pk > k)``. Spark pushes this form to Parquet row-group
statistics and to JDBC sources, while a struct comparison is not pushed.
A NULL change timestamp makes the predicate NULL, so such rows never qualify.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ferry.spec import Cursor, literal_text


def quoted(name: str) -> Column:
    """A column reference that treats ``name`` literally (dots, dashes, spaces)."""
    return F.col("`" + name.replace("`", "``") + "`")


def typed_lit(value: Any, dtype: DataType) -> Column:
    """A literal cast to ``dtype``, so a text cursor compares in the column's type."""
    if value is None:
        return F.lit(None).cast(dtype)
    return F.lit(literal_text(value)).cast(dtype)


def _cursor_literals(df: DataFrame, wm: str, pk: str, cursor: Cursor):
    schema = df.schema
    return typed_lit(cursor.ts, schema[wm].dataType), typed_lit(cursor.key, schema[pk].dataType)


def after_cursor(df: DataFrame, wm: str, pk: str, cursor: Cursor | None) -> Column:
    """Rows strictly after ``cursor`` in ``(wm, pk)`` order; all non-null ``wm`` rows if none."""
    w, k = quoted(wm), quoted(pk)
    if cursor is None or cursor.ts is None:
        return w.isNotNull()
    t, key = _cursor_literals(df, wm, pk, cursor)
    if cursor.key is None:
        return w >= t
    return (w > t) | ((w == t) & (k > key))


def at_or_before_cursor(df: DataFrame, wm: str, pk: str, cursor: Cursor) -> Column:
    """Rows at or behind ``cursor``: ``wm < t OR (wm = t AND pk <= k)``."""
    w, k = quoted(wm), quoted(pk)
    t, key = _cursor_literals(df, wm, pk, cursor)
    return (w < t) | ((w == t) & (k <= key))


def after_collated_cursor(df: DataFrame, wm: str, pk: str, cursor: Cursor, collation: str = "UNICODE_CI_AI") -> Column:
    """Rows after ``cursor`` where keys compare under ``collation``, and by their bytes if equal there.

    A collated comparison is not pushed to the source, so ``wm >= t`` stands before it for the scan to use.
    """
    w, k = quoted(wm), quoted(pk)
    t, key = _cursor_literals(df, wm, pk, cursor)
    ck, ckey = F.collate(k, collation), F.collate(key, collation)
    return (w >= t) & ((w > t) | (ck > ckey) | ((ck == ckey) & (k > key)))
