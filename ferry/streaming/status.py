"""Per-job status kept live from a stream of status transitions.

Each micro-batch is reduced to one row per job by aggregates that Spark combines before the shuffle, however many
marks one job has in it, and that row is joined with the job's stored status. The rules are those of
:func:`ferry.operators.runs.status_rollup`; an error streak continues across micro-batches and restarts. Marks
with a ``seq`` already counted are skipped, which makes repeated rows harmless, and a replayed batch is
skipped as a whole. Transitions of one job must arrive in ``seq`` order across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.operators.runs import STATUS_SCHEMA, distinct_transitions
from ferry.sources.store import VersionedTable

STATUS_COLUMNS = [c.split()[0] for c in STATUS_SCHEMA.split(", ")]
#: A job that has not run yet is stored too, without a status, so that its marks are not counted later.
STATE_SCHEMA = STATUS_SCHEMA + ", last_seq bigint"
JOB = "status"


def next_status(stored: DataFrame, transitions: DataFrame) -> DataFrame:
    """The status of every job in ``transitions`` after them; ``stored`` has what earlier calls returned."""
    before = stored.select("table_name", F.struct(*[c for c in stored.columns if c != "table_name"]).alias("old"))
    new = distinct_transitions(transitions).join(before, "table_name", "left").where(
        F.col("old").isNull() | (F.col("seq") > F.col("old.last_seq")))
    kind, seq, running = F.col("kind"), F.col("seq"), F.col("old.status").isNotNull()
    marks = new.groupBy("table_name").agg(
        F.min(F.when(kind == "running", seq)).alias("first_run"), F.max(F.when(kind == "success", seq)).alias("last_ok"))
    # Marks before a job's first run count for nothing but the position.
    live = new.join(marks, "table_name").withColumn("live", running | (seq >= F.col("first_run")))
    is_ok, is_error = F.col("live") & (kind == "success"), F.col("live") & (kind == "error")
    found = live.groupBy("table_name").agg(
        F.any_value("old").alias("old"), F.max("seq").alias("last_seq"),
        F.max_by("kind", F.when(F.col("live"), seq)).alias("kind"),
        F.min_by("event_at", F.when(F.col("live"), seq)).alias("started_at"),
        F.max_by(F.struct("seq", "event_at", "n_rows", "duration_ms"), F.when(is_ok, seq)).alias("ok"),
        F.max_by(F.struct("seq", "event_at", "error"), F.when(is_error, seq)).alias("failed"),
        F.sum(F.when(is_ok, F.col("n_rows"))).alias("n_rows"),
        F.count_if(is_error & (seq > F.coalesce("last_ok", F.lit(-1)))).alias("streak"))
    return found.selectExpr(
        "table_name",
        "IF(kind IN ('success', 'idle'), 'idle', kind) status",
        "coalesce(ok.event_at, old.last_sync_at, started_at) last_sync_at",
        "IF(ok IS NULL, old.last_sync_duration_ms, ok.duration_ms) last_sync_duration_ms",
        "IF(ok IS NULL, old.last_sync_rows, ok.n_rows) last_sync_rows",
        "CASE WHEN failed.seq > coalesce(ok.seq, -1) THEN failed.error WHEN ok IS NULL THEN old.last_error END last_error",
        "coalesce(failed.event_at, old.last_error_at) last_error_at",
        "IF(ok IS NULL, coalesce(old.consecutive_errors, 0), 0) + streak consecutive_errors",
        "coalesce(old.total_rows_synced, 0) + coalesce(n_rows, 0) total_rows_synced",
        "last_seq")


class StatusKeeper:
    """The per-batch work: merges each batch's statuses into a table keyed by job, once per batch id."""

    def __init__(self, table: VersionedTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.table.last_batch_id(JOB)
        if done is not None and batch_id <= done:
            return
        new = next_status(self.stored(batch.sparkSession), batch).checkpoint()
        self.table.merge(new, "table_name", job=JOB, batch_id=batch_id)

    def stored(self, spark) -> DataFrame:
        return self.table.read() if self.table.exists() else spark.createDataFrame([], STATE_SCHEMA)


def live_status(table: VersionedTable) -> DataFrame:
    """The current status of every job that has run."""
    return table.read().where("status IS NOT NULL").select(*STATUS_COLUMNS)


def start_status_stream(transitions: DataFrame, table: VersionedTable, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the live-status stream writing into ``table``."""
    return (transitions.writeStream.foreachBatch(StatusKeeper(table)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
