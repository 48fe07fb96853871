"""ferry: incremental table replication and run-log analytics on Spark.

The library copies the rows of a source table that changed after a
``(change timestamp, key)`` cursor, merges them by key into a destination and
keeps a run log and per-job status, all as DataFrame operations.

Subpackages:

* ``ferry.functions`` - column expressions (cursor predicates, backoff, text rules)
* ``ferry.operators`` - DataFrame -> DataFrame operators (extract, merge, runs, quality)
* ``ferry.sources``   - named sources, JDBC reads and writes, versioned file destinations
* ``ferry.plans``     - whole jobs: replication cycles, drains, reports over the tables
* ``ferry.streaming`` - Structured Streaming replication and live status
"""

from ferry.spec import Cursor, SyncSpec

__all__ = ["Cursor", "SyncSpec"]
