"""Replication between databases: pages cut by the source, balanced reads, destinations and MySQL's statements."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from ferry.sources.store import ConcurrentWriteError, VersionedTable
from ferry.spec import SyncSpec

START = dt.datetime(2026, 1, 1)


SPEC = SyncSpec("people", "main", "people", "people__copy", filters=("city = 'x' OR n > 50", " "), batch_size=7)


def test_a_rejected_writer_can_write_again(spark, tmp_path):
    first = VersionedTable(spark, str(tmp_path / "t"), n_buckets=2)
    first.create(spark.createDataFrame([("a", 1)], "id string, v int"), "id")
    second = VersionedTable(spark, str(tmp_path / "t"), n_buckets=2)
    second.merge(spark.createDataFrame([("b", 2)], "id string, v int"), "id")
    late = spark.createDataFrame([("c", 3)], "id string, v int")
    with pytest.raises(ConcurrentWriteError):
        first.merge(late, "id")
    first.merge(late, "id")
    assert sorted(r.id for r in first.read().collect()) == ["a", "b", "c"]
