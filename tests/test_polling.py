"""Polling a changing table as a stream: cursors, ties of change times, restarts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ferry.streaming.polling import follow_table

SCHEMA = "id STRING, changed TIMESTAMP_NTZ, value INT"


def at(second):
    return None if second is None else dt.datetime(2026, 5, 1, 12, 0, second)


@pytest.fixture
def polled(spark, tmp_path):
    """A function that gives the table a new state, polls it from a restarted stream and returns what was read."""
    read, states = [], iter(range(100))

    def write(rows, batch):
        read.extend((r.id, r.changed.second, r.value) for r in rows.collect())

    def poll(rows=None):
        if rows is not None:
            frame = spark.createDataFrame([(i, at(t), v) for i, t, v in rows], SCHEMA)
            frame.repartition(3).write.parquet(str(tmp_path / "table" / f"{next(states):03}"))
        read.clear()
        stream = follow_table(spark, str(tmp_path / "table"), SCHEMA, "changed", "id", write, str(tmp_path / "checkpoint"), 0)
        try:
            stream.processAllAvailable()
        finally:
            stream.stop()
        return sorted(read)

    return poll


def test_each_poll_reads_the_rows_after_the_cursor(polled):
    assert polled() == []
    assert polled([]) == []
    assert polled([("a", None, 0)]) == []
    first = [("b", 5, 1), ("d", 5, None), ("a", 3, 1), ("n", None, 1)]
    assert polled(first) == [("a", 3, 1), ("b", 5, 1), ("d", 5, None)]
    assert polled() == []
    # Within the tie only greater keys are new; c and an older row land behind the cursor, a has a new version.
    second = [*first[:2], ("a", 6, 2), ("c", 5, 1), ("e", 5, 1), ("z", 2, 1), ("é", 5, 3)]
    assert polled(second) == [("a", 6, 2), ("e", 5, 1), ("é", 5, 3)]
    assert polled([*second, ("Z", 6, 1), ("b2", 6, 1), ("b2", 6, 1)]) == [("b2", 6, 1), ("b2", 6, 1)]


def test_the_cursor_stays_when_a_table_loses_its_last_rows(polled):
    assert polled([("a", 1, 1), ("b", 9, 1)]) == [("a", 1, 1), ("b", 9, 1)]
    assert polled([("a", 1, 1), ("c", 4, 1)]) == []
    assert polled([("a", 1, 1), ("c", 4, 1), ("d", 10, 1)]) == [("d", 10, 1)]
