"""Operators on small hand-built rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ferry.functions.backoff import backoff_interval
from ferry.functions.keyset import after_cursor
from ferry.functions.text import error_pattern
from ferry.operators import merge
from ferry.operators.scan import global_row_number, running_totals
from ferry.spec import Cursor

T0 = dt.datetime(2026, 8, 14, 3, 30, 0)


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # Few distinct timestamps, so ties are common; some are NULL.
        ts = None if rnd.random() < 0.1 else T0 + dt.timedelta(seconds=rnd.randint(-3, 3))
        out.append((f"K{rnd.randint(0, 40):03d}" + (" " if rnd.random() < 0.05 else ""), ts, i))
    return out


def test_after_cursor_matches_brute_force(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "id string, updated_at timestamp_ntz, n int")
    for cursor in [None, Cursor(T0, "K020"), Cursor(T0, None), Cursor(T0 + dt.timedelta(seconds=9), "A")]:
        got = sorted(r["n"] for r in df.where(after_cursor(df, "updated_at", "id", cursor)).collect())
        if cursor is None:
            want = [n for k, t, n in rows if t is not None]
        elif cursor.key is None:
            want = [n for k, t, n in rows if t is not None and t >= cursor.ts]
        else:
            want = [n for k, t, n in rows if t is not None and (t > cursor.ts or (t == cursor.ts and k > cursor.key))]
        assert got == sorted(want)


def test_numeric_key_cursor_compares_as_number(spark):
    df = spark.createDataFrame([(9, T0), (10, T0), (100, T0)], "post_id bigint, updated_at timestamp_ntz")
    got = sorted(r[0] for r in df.where(after_cursor(df, "updated_at", "post_id", Cursor(str(T0), "9"))).collect())
    assert got == [10, 100]


def test_running_totals_match_brute_force_with_a_hot_group(spark):
    rnd = random.Random(3)
    # One group holds most rows, as a busy job would.
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", i, rnd.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, o int, v int")
    out = running_totals(df, ["g"], ["o"], sums={"s": F.col("v")}, exclusive_maxes={"m": F.col("v")}, num_chunks=5)
    got = {(r["g"], r["o"]): (r["s"], r["m"]) for r in out.collect()}
    want, sums, maxes = {}, {}, {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        sums[g] = sums.get(g, 0) + v
        want[(g, o)] = (sums[g], maxes.get(g))
        maxes[g] = v if maxes.get(g) is None else max(maxes[g], v)
    assert got == want


def test_global_row_number_is_a_permutation_in_order(spark):
    rows = [(f"k{i:04d}",) for i in random.Random(5).sample(range(1000), 400)]
    out = global_row_number(spark.createDataFrame(rows, "k string"), ["k"], num_chunks=6).collect()
    got = sorted((r["rank"], r["k"]) for r in out)
    assert [k for _, k in got] == sorted(k for (k,) in rows)
    assert [r for r, _ in got] == list(range(1, 401))


def test_latest_per_key_takes_the_last_version(spark):
    rows = [("a", T0, 1, "x"), ("a", T0 + dt.timedelta(1), 0, "y"), ("a", T0 + dt.timedelta(1), 2, "z"),
            ("b", T0, 0, "p"), (None, T0, 9, "q")]
    df = spark.createDataFrame(rows, "id string, updated_at timestamp_ntz, arrived int, v string")
    got = {r["id"]: r["v"] for r in merge.latest_per_key(df, "id", ["updated_at", "arrived"]).collect()}
    assert got == {"a": "z", "b": "p"}


def test_upsert_overwrites_listed_columns_with_nulls_and_defaults_new_keys(spark):
    dest = spark.createDataFrame([("a", "old", 5, 1), ("b", "keep", 6, 1)], "id string, s string, c int, f int")
    delta = spark.createDataFrame([("a", None), ("c", "new"), (None, "skip")], "id string, s string")
    out = merge.upsert(dest, delta, "id", ["id", "s"], {"f": 0})
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("a", None, 5, 1), ("b", "keep", 6, 1), ("c", "new", None, 0)]
    again = merge.upsert(out, delta, "id", ["id", "s"], {"f": 0})
    assert sorted(tuple(r) for r in again.collect()) == got


def test_insert_ignore_only_adds_missing_keys(spark):
    dest = spark.createDataFrame([("a", "old")], "id string, s string")
    delta = spark.createDataFrame([("a", "new"), ("b", "new"), ("b", "new")], "id string, s string")
    got = sorted(tuple(r) for r in merge.insert_ignore(dest, delta, "id").collect())
    assert got == [("a", "old"), ("b", None)]


@pytest.mark.parametrize("streak,base,threshold,mult,cap", [
    (0, 30, 2, 2, 600), (1, 30, 2, 2, 600), (2, 30, 2, 2, 600), (5, 30, 2, 2, 600),
    (80, 30, 2, 2, 600), (3, 900, 5, 2, 600), (7, 10, 0, 3, 100000)])
def test_backoff_interval_matches_formula(spark, streak, base, threshold, mult, cap):
    df = spark.createDataFrame([(streak, base, threshold, mult, cap)], "n int, b int, t int, m int, c int")
    got = df.select(backoff_interval(F.col("n"), F.col("b"), F.col("t"), F.col("m"), F.col("c"))).first()[0]
    want = base if streak < threshold else int(min(base * float(mult) ** (streak - threshold), cap))
    assert got == want


def test_error_pattern_masks_digits_and_keeps_the_first_line(spark):
    # Made-up failure messages for the test.
    msgs = [("Timeout after 30s on host db-12\nstack trace 99",), ("  Deadlock   found: txn 4411 ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(msgs, "m string").select(error_pattern(F.col("m"))).collect()]
    assert got == ["Timeout after #s on host db-#", "Deadlock found: txn #", None]


def test_status_over_any_batches_equals_the_rollup(spark):
    """Batches of any size, repeated marks among them; each job's status after the last one is that of the rollup."""
    from ferry.operators.runs import TRANSITION_SCHEMA, status_rollup
    from ferry.streaming.status import STATE_SCHEMA, STATUS_COLUMNS, next_status

    rnd = random.Random(11)
    kinds = ["idle", "running", "success", "error", "running", "success", "running", "error"]
    rows = []
    for job in ("a", "b", "c", "d", "e", "never"):
        for seq in range(1, 25):
            kind = rnd.choice(kinds) if job != "never" else "error"
            ok = kind == "success"
            rows.append((job, seq, kind, rnd.choice([None, rnd.randint(0, 50)]) if ok else None, rnd.randint(1, 999) if ok else None,
                         f"failure {seq}" if kind == "error" else None, T0 + dt.timedelta(minutes=seq)))
    want = {r["table_name"]: r for r in status_rollup(spark.createDataFrame(rows, TRANSITION_SCHEMA)).collect()}
    stored, start = {}, 0
    while start < 24:
        stop = start + rnd.randint(1, 8)
        batch = [r for r in rows if max(0, start - 2) < r[1] <= stop]  # the last marks come again
        state = spark.createDataFrame(list(stored.values()), STATE_SCHEMA)
        stored |= {r["table_name"]: r for r in next_status(state, spark.createDataFrame(batch + batch[:5], TRANSITION_SCHEMA)).collect()}
        start = stop
    assert {j for j, r in stored.items() if r["status"]} == set(want) and "never" not in want
    for job, status in want.items():
        assert {c: stored[job][c] for c in STATUS_COLUMNS} == status.asDict()


def test_running_totals_keep_rows_of_the_null_group(spark):
    rows = spark.createDataFrame([("a", 1), (None, 1), (None, 2)], "g string, n int")
    found = running_totals(rows, ["g"], ["n"], sums={"total": F.col("n")}).collect()
    assert sorted((r.g or "", r.total) for r in found) == [("", 1), ("", 3), ("a", 1)]
