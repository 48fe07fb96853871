"""Running change counts per group and change day, maintained from a stream.

Two streams share the change files. The first counts each micro-batch's
rows without exact repeats per ``(group, day)`` and adds them to a versioned
counts table, skipping batch ids already published. The second is a native
streaming aggregation: it keeps each ``(group, day, key)`` once in Spark's
state store and emits running distinct-key counts in update mode, which
replace the stored ones. Checkpoints carry both across restarts, and a
replayed batch neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.functions.keyset import quoted
from ferry.operators import merge
from ferry.sources.store import VersionedTable

GROUP_DAY = "_ferry_group_day"


def _with_day(changes: DataFrame, group: str, wm: str) -> DataFrame:
    return changes.where(quoted(wm).isNotNull()).withColumn("day", F.to_date(quoted(wm)))


def batch_change_counts(batch: DataFrame, group: str = "booth_id", wm: str = "updated_at") -> DataFrame:
    """``(group, day, n_changes)`` of one micro-batch without exact repeats.

    Every row carries the name of the file it arrived in, so exact repeats
    share a file, and a file is never split across micro-batches: removing
    repeats within the batch removes them from the whole stream, with no state.
    """
    return _with_day(batch.distinct(), group, wm).groupBy(quoted(group).alias(group), "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_changes"))


def distinct_key_counts(changes: DataFrame, group: str = "booth_id", key: str = "id",
                        wm: str = "updated_at") -> DataFrame:
    """Streaming ``(group, day, n_ids)``: distinct keys per group and change day."""
    firsts = _with_day(changes, group, wm).dropDuplicates([group, "day", key])
    return firsts.groupBy(quoted(group).alias(group), "day").agg(F.count(F.lit(1)).cast("bigint").alias("n_ids"))


def _keyed(df: DataFrame, group: str) -> DataFrame:
    """Add a NULL-safe text key for ``(group, day)`` so NULL groups merge like any other."""
    return df.withColumn(GROUP_DAY, F.concat_ws("|", F.coalesce(quoted(group), F.lit("\u0000")),
                                              F.col("day").cast("string")))


def _add_counts(column: str):
    def combine(old: DataFrame, delta: DataFrame) -> DataFrame:
        stored = old.select(GROUP_DAY, F.col(column).alias("_ferry_old"))
        summed = delta.join(stored, on=GROUP_DAY, how="left").withColumn(
            column, (F.coalesce(F.col("_ferry_old"), F.lit(0)) + F.col(column)).cast("bigint")).drop("_ferry_old")
        return merge.upsert(old, summed, GROUP_DAY)
    return combine


class CountsSink:
    """Writes ``(group, day)`` counts to a versioned table, once per batch id.

    ``add=True`` adds each batch's counts to the stored ones (for per-batch
    counts); otherwise the batch's values replace them (for update-mode
    aggregates, which emit running totals).
    """

    def __init__(self, table: VersionedTable, job: str, group: str, column: str, add: bool = False,
                 prepare=None):
        self.table, self.job, self.group, self.column, self.add = table, job, group, column, add
        self.prepare = prepare

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.table.last_batch_id(self.job)
        if done is not None and batch_id <= done:
            return
        rows = self.prepare(batch) if self.prepare else batch
        rows = _keyed(rows, self.group)
        combine = _add_counts(self.column) if self.add else (lambda old, d: merge.upsert(old, d, GROUP_DAY))
        self.table.merge(rows, GROUP_DAY, combine=combine, job=self.job, batch_id=batch_id)


def start_counts(stream: DataFrame, sink: CountsSink, checkpoint: str, trigger: dict | None = None,
                 update_mode: bool = False) -> StreamingQuery:
    writer = stream.writeStream
    if update_mode:
        writer = writer.outputMode("update")
    return (writer.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_change_volume(changes: DataFrame, changes_table: VersionedTable, ids_table: VersionedTable,
                        checkpoint: str, group: str = "booth_id", key: str = "id", wm: str = "updated_at",
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Start both count streams over the same change files; returns the two queries."""
    per_batch = CountsSink(changes_table, "n_changes", group, "n_changes", add=True,
                           prepare=lambda b: batch_change_counts(b, group, wm))
    running = CountsSink(ids_table, "n_ids", group, "n_ids")
    return [
        start_counts(changes, per_batch, f"{checkpoint}/changes", trigger),
        start_counts(distinct_key_counts(changes, group, key, wm), running, f"{checkpoint}/ids", trigger,
                     update_mode=True),
    ]


def combined_counts(changes_table: DataFrame, ids_table: DataFrame, group: str = "booth_id") -> DataFrame:
    """The final ``(group, day, n_changes, n_ids)`` from the two count tables."""
    a = changes_table.drop(GROUP_DAY)
    b = ids_table.select(GROUP_DAY, "n_ids")
    return _keyed(a, group).join(b, on=GROUP_DAY, how="left").select(
        group, "day", "n_changes", F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"))
