"""Keep every version of each record from a stream of change files.

Each micro-batch adds the versions it brings and sets the periods of the records it touches anew, so a version
that arrives late takes its place between older and newer ones. The batch id is published with the result: a batch
that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.operators.history import versions, with_end
from ferry.sources.store import VersionedTable

JOB = "version history"


class HistoryKeeper:
    """The per-batch work: ``valid_from`` is the change time ``wm``, and ``valid_to`` the next one of the same key."""

    def __init__(self, table: VersionedTable, key: str, wm: str, order: Sequence[str]):
        self.table = table
        self.key = key
        self.wm = wm
        self.order = list(order)

    def combine(self, stored: DataFrame, new: DataFrame) -> DataFrame:
        all_versions = stored.unionByName(new).drop("valid_to").withColumnRenamed("valid_from", self.wm)
        chosen = versions(all_versions, self.key, self.wm, self.order).withColumnRenamed(self.wm, "valid_from")
        return with_end(chosen, self.key, "valid_from", "valid_to")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = self.table.last_batch_id(JOB)
        if done is not None and batch_id <= done:
            return
        new = versions(batch, self.key, self.wm, self.order).withColumnRenamed(self.wm, "valid_from")
        new = new.withColumn("valid_to", F.lit(None).cast(new.schema["valid_from"].dataType)).checkpoint()
        self.table.merge(new, self.key, self.combine, job=JOB, batch_id=batch_id)


def start_history(changes: DataFrame, keeper: HistoryKeeper, checkpoint: str) -> StreamingQuery:
    """Process what is available and stop; the next start goes on after it."""
    return (changes.writeStream.foreachBatch(keeper).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
