"""Stored histories and repairs: any batches give the same result, and repeats change nothing."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from ferry.operators.history import field_changes
from ferry.operators.runs import RUN_LOG_SCHEMA
from ferry.plans.repair_jobs import repair
from ferry.sources.run_history import RunHistory
from ferry.sources.store import VersionedTable
from ferry.spec import Cursor
from ferry.streaming.history import HistoryKeeper

START = dt.datetime(2026, 1, 1)


def test_run_history_equals_a_replay_of_single_cycles(spark, tmp_path):
    kinds = {"mixed": "sseesesssssesssssee", "failing": "e" * 13, "short": "ses"}
    runs = [(i, job, {"s": "success", "e": "error"}[kind], i, i, None, START, START + dt.timedelta(minutes=i // 2))
            for job, log in kinds.items() for i, kind in enumerate(log)]
    expected = set()
    for job in kinds:
        kept: list[int] = []
        for run in (r for r in runs if r[1] == job):
            kept.append(run[0])
            if run[2] == "success":
                kept = kept[-4:]
        expected |= {(job, i) for i in kept}
    histories = []
    for name, batches in {"whole": [runs], "parts": [runs[i:i + 7] for i in range(0, len(runs), 7)], "again": [runs, runs[:5], runs[20:30]]}.items():
        history = RunHistory(VersionedTable(spark, str(tmp_path / name), n_buckets=2), keep=4)
        for batch in batches:
            history.record(spark.createDataFrame(batch, RUN_LOG_SCHEMA))
        histories.append({(r.table_name, r.run_id) for r in history.read().collect()})
        assert history.read().count() == len(expected)
    assert histories == [expected] * 3


CHANGES = [("f1", 1, "a", 10, "x"), ("f1", 1, "a", 10, "x"), ("f2", 2, "a", 30, None), ("f2", 3, "b", 5, "q"), ("f3", 4, "a", 20, "y"),
           ("f3", 5, "a", 30, "z"), ("f3", 6, "a", None, "lost"), ("f4", 7, "a", 5, "w"), ("f4", 5, "a", 30, "a")]
PERIODS = {("a", 5, 10, "w"), ("a", 10, 20, "x"), ("a", 20, 30, "y"), ("a", 30, None, "z"), ("b", 5, None, "q")}


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)])
def test_late_versions_take_their_place(spark, tmp_path, order):
    """The value at 30 is that of the latest arrival; of two equal arrivals the greater file name wins."""
    def at(n):
        return None if n is None else START + dt.timedelta(days=n)

    rows = [(f, at(arrived), key, at(changed), v) for f, arrived, key, changed, v in CHANGES]
    files = [[r for r in rows if r[0] == f"f{i + 1}"] for i in order]
    table = VersionedTable(spark, str(tmp_path / "h"), n_buckets=2)
    keeper = HistoryKeeper(table, "id", "changed", ["arrived"])
    schema = "file string, arrived timestamp_ntz, id string, changed timestamp_ntz, v string"
    for batch_id, batch in enumerate(files):
        keeper(spark.createDataFrame(batch, schema), batch_id)
    keeper(spark.createDataFrame([("f9", at(9), "c", at(1), "no")], schema), 2)  # batch 2 again
    expected = {(k, at(a), at(b), "a" if (k, a) == ("a", 30) else v) for k, a, b, v in PERIODS}
    assert {(r.id, r.valid_from, r.valid_to, r.v) for r in table.read().collect()} == expected and table.read().count() == 5
    changes = field_changes(table.read(), "id", "valid_from", "valid_to", ["v"]).orderBy("changed_at").collect()
    assert [(r.old_value, r.new_value) for r in changes] == list(itertools.pairwise("wxya"))


def test_a_second_repair_finds_nothing_to_do(spark, tmp_path):
    schema = "id string, v int, updated_at timestamp_ntz"
    source = spark.createDataFrame([(f"k{i}", i, START) for i in range(50)] + [("null", 1, None), ("odd", -1, START)], schema)
    table = VersionedTable(spark, str(tmp_path / "t"), n_buckets=4)
    table.create(spark.createDataFrame([(f"k{i}", i if i % 9 else None, START) for i in range(40)] + [("gone", 1, START), ("odd", -1, START)], schema),
                 "id", job="j", cursor=Cursor("2026-01-01 00:00:00", "k3"))
    counts = []
    for _ in range(2):
        found = repair(table, source, "id", "updated_at", ["v >= 0"], str(tmp_path / "removed"))
        counts.append({r.action: r["count"] for r in found.groupBy("action").count().collect()})
    assert counts == [{"added": 10, "updated": 5, "kept": 35, "removed": 2}, {"kept": 50}]
    assert sorted((r.id, r.v) for r in table.read().collect()) == sorted((f"k{i}", i) for i in range(50))
    assert {r.id for r in spark.read.parquet(str(tmp_path / "removed")).collect()} == {"gone", "odd"}
    assert table.cursor("j") == Cursor("2026-01-01 00:00:00", "k3")
