"""Extraction: projection, filters, the keyset delta, pages and the cursor.

These are the steps of one poll of a source table: keep the rows after the
job's cursor that pass its filters, take them in ``(change timestamp, key)``
order, cut them into pages of ``batch_size`` rows and move the cursor to the
last row copied.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.keyset import after_cursor, quoted, typed_lit
from ferry.operators.scan import global_row_number
from ferry.spec import Cursor


class SpecError(ValueError):
    """A job spec that cannot run against its source."""


def project_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Keep ``columns`` in the listed order; an empty list keeps every column.

    Names are matched exactly against the schema; an unknown name is an error.
    """
    if not columns:
        return df
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise SpecError(f"columns not in source: {missing}")
    return df.select(*[quoted(c) for c in columns])


def apply_filters(df: DataFrame, filters: Sequence[str | None] | None) -> DataFrame:
    """AND the filters, each parsed on its own so ``a OR b`` stays one conjunct.

    Blank filters are skipped. A NULL result drops the row. Filters may name
    columns that a later projection removes, so apply them first.
    """
    for text in filters or ():
        if text is None or not text.strip():
            continue
        df = df.where(F.expr(text))
    return df


def keyset_delta(df: DataFrame, wm: str, pk: str, cursor: Cursor | None) -> DataFrame:
    """Rows strictly after ``cursor`` in ``(wm, pk)`` order; NULL ``wm`` never qualifies."""
    return df.where(after_cursor(df, wm, pk, cursor))


def pending_rows(df: DataFrame, wm: str, pk: str, cursor: Cursor | None,
                 filters: Sequence[str | None] | None = ()) -> DataFrame:
    """The delta after ``cursor`` that passes ``filters`` (filters before any projection)."""
    return apply_filters(keyset_delta(df, wm, pk, cursor), filters)


def keyset_page(df: DataFrame, wm: str, pk: str, cursor: Cursor | None,
                filters: Sequence[str | None] | None, batch_size: int,
                columns: Sequence[str] | None = None, position: str | None = "pos") -> DataFrame:
    """The next page a poll returns: the first ``batch_size`` pending rows in order.

    Planned as a top-k (``TakeOrderedAndProject``), so only ``batch_size`` rows
    per task travel. ``position`` names an optional 1-based position column.
    """
    page = pending_rows(df, wm, pk, cursor, filters).orderBy(quoted(wm), quoted(pk)).limit(batch_size)
    if position:
        # The page holds at most batch_size rows, so one ordered window is bounded.
        page = page.withColumn(position, F.row_number().over(Window.orderBy(quoted(wm), quoted(pk))))
    if columns:
        keep = list(columns) + ([position] if position else [])
        page = page.select(*[quoted(c) for c in keep])
    return page


def keyset_pages(delta: DataFrame, wm: str, pk: str, batch_size: int) -> DataFrame:
    """Cut a whole backlog into the pages that successive polls would return.

    Rows are numbered in ``(wm, pk)`` order with a range-split running count,
    so a timestamp shared by millions of rows spreads over many tasks and pages.
    Returns ``page_no, n_rows, end_ts, end_key``: the last row of each page is
    the cursor the following poll starts from.
    """
    if batch_size < 1:
        raise SpecError("batch_size must be at least 1")
    ranked = global_row_number(delta.select(quoted(wm).alias("_wm"), quoted(pk).alias("_pk")),
                               ["_wm", "_pk"], name="_rank")
    paged = ranked.withColumn("page_no", F.floor((F.col("_rank") - 1) / F.lit(batch_size)) + 1)
    return (
        paged.groupBy("page_no")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(F.struct("_wm", "_pk")).alias("_end"))
        .select(
            F.col("page_no").cast("bigint").alias("page_no"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("_end._wm").alias("end_ts"),
            F.col("_end._pk").alias("end_key"),
        )
    )


def collated_keyset_pages(delta: DataFrame, wm: str, pk: str, batch_size: int, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Like :func:`keyset_pages` for a source whose keys compare under ``collation``.

    Keys that are equal there follow each other in the order of their bytes, so none is skipped at a page border.
    """
    rows = delta.select(quoted(wm).alias("end_ts"), quoted(pk).alias("end_key"))
    ranked = global_row_number(rows, ["end_ts", F.collate("end_key", collation), "end_key"], name="rank")
    paged = ranked.withColumn("page_no", F.floor((F.col("rank") - 1) / batch_size) + 1)
    return (paged.groupBy("page_no").agg(F.count("*").alias("n_rows"), F.max_by(F.struct("end_ts", "end_key"), "rank").alias("last"))
            .selectExpr("CAST(page_no AS BIGINT) page_no", "n_rows", "last.end_ts", "last.end_key"))


def advance_cursor(batch: DataFrame, wm: str, pk: str, previous: Cursor | None) -> DataFrame:
    """One row ``(cursor_ts, cursor_key)``: the greatest ``(wm, pk)`` pair of the batch.

    Both values come from the same row (a max over the pair, never two separate
    maxima) and keep the source's types. An empty batch gives ``previous``.
    """
    schema = batch.schema
    last = batch.agg(F.max(F.struct(quoted(wm).alias("ts"), quoted(pk).alias("key"))).alias("m"))
    prev_ts = typed_lit(previous.ts if previous else None, schema[wm].dataType)
    prev_key = typed_lit(previous.key if previous else None, schema[pk].dataType)
    return last.select(
        F.when(F.col("m").isNull(), prev_ts).otherwise(F.col("m.ts")).alias("cursor_ts"),
        F.when(F.col("m").isNull(), prev_key).otherwise(F.col("m.key")).alias("cursor_key"),
    )
