"""A stored run history that stays short: each job keeps its newest runs up to its last success, and later errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ferry.operators.runs import RUN_COLUMNS, retained_runs
from ferry.sources.store import VersionedTable


class RunHistory:
    """Run-log rows in ``table``, trimmed to ``keep`` runs of a job at each of its successes.

    Recording is idempotent, also for runs that were trimmed since: they would be trimmed again at once. So outcomes may
    be recorded in any batches, and a batch may be repeated after a crash.
    """

    def __init__(self, table: VersionedTable, keep: int = 10):
        self.table = table
        self.keep = keep

    def record(self, outcomes: DataFrame) -> None:
        """Append ``outcomes`` and apply the retention; both become visible together."""

        def appended(stored: DataFrame, new: DataFrame) -> DataFrame:
            return retained_runs(stored.unionByName(new).dropDuplicates(["table_name", "run_id"]), self.keep)

        distinct = outcomes.select(*RUN_COLUMNS).dropDuplicates(["table_name", "run_id"])
        self.table.merge(retained_runs(distinct, self.keep), "table_name", appended)

    def read(self) -> DataFrame:
        return self.table.read()
