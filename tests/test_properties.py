"""Properties over generated rows: paging, idempotent merges, and reports equal to a step-by-step replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ferry.operators import merge, runs
from ferry.operators.extract import keyset_pages

T0 = dt.datetime(2026, 8, 14, 3, 30, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.text(alphabet="AB ab", min_size=1, max_size=3)
stamps = st.sampled_from([T0, T0 + dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=2)])


@SETTINGS
@given(rows=st.dictionaries(keys, stamps, min_size=1, max_size=40), batch=st.integers(1, 7))
def test_pages_partition_the_delta_exactly(spark, rows, batch):
    df = spark.createDataFrame(list(rows.items()), "id string, updated_at timestamp_ntz")
    got = sorted((r["page_no"], r["n_rows"], r["end_ts"], r["end_key"])
                 for r in keyset_pages(df, "updated_at", "id", batch).collect())
    ordered = sorted(rows.items(), key=lambda kv: (kv[1], kv[0].encode()))
    want = []
    for i in range(0, len(ordered), batch):
        chunk = ordered[i:i + batch]
        want.append((i // batch + 1, len(chunk), chunk[-1][1], chunk[-1][0]))
    assert got == want


@SETTINGS
@given(dest=st.dictionaries(keys, st.one_of(st.none(), st.integers(0, 9)), max_size=12),
       delta=st.dictionaries(keys, st.one_of(st.none(), st.integers(0, 9)), max_size=12))
def test_upsert_twice_equals_once_and_matches_a_dict_merge(spark, dest, delta):
    schema = "id string, v int"
    d = spark.createDataFrame(list(dest.items()), schema)
    x = spark.createDataFrame(list(delta.items()), schema)
    once = merge.upsert(d, x, "id")
    twice = merge.upsert(once, x, "id")
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(tuple(r) for r in twice.collect())
    assert got == sorted({**dest, **delta}.items(), key=lambda kv: kv[0])


run_events = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["success", "error"]),
                                st.integers(0, 2)), min_size=1, max_size=30)


def _runs_frame(spark, events):
    rows = []
    for i, (job, status, n) in enumerate(events):
        done = T0 + dt.timedelta(minutes=i)
        rows.append((i + 1, job, status, n if status == "success" else 0, 10, None, done, done))
    cols = "run_id bigint, table_name string, status string, rows_synced bigint, duration_ms bigint, " \
           "error_message string, started_at timestamp_ntz, completed_at timestamp_ntz"
    return spark.createDataFrame(rows, cols)


@SETTINGS
@given(events=run_events, keep=st.integers(1, 4))
def test_retention_equals_a_sequential_replay(spark, events, keep):
    kept: dict[str, list[int]] = {}
    for i, (job, status, _) in enumerate(events):
        kept.setdefault(job, []).append(i + 1)
        if status == "success":
            kept[job] = kept[job][-keep:]
    want = sorted(r for ids in kept.values() for r in ids)
    got = sorted(r["run_id"] for r in runs.prune_runs(_runs_frame(spark, events), keep).collect())
    assert got == want


@SETTINGS
@given(events=run_events)
def test_empty_poll_streak_equals_a_sequential_replay(spark, events):
    streak: dict[str, int] = {}
    for job, status, n in events:
        if status == "success":
            streak[job] = 0 if n > 0 else streak.get(job, 0) + 1
        else:
            streak.setdefault(job, 0)
    jobs = spark.createDataFrame(
        [("a", 30, 2, 2, 600), ("b", 10, 0, 3, 100)],
        "table_name string, poll_interval int, no_data_threshold int, backoff_multiplier int, max_poll_interval int")
    got = {r["table_name"]: (r["empty_streak"], r["next_interval_s"])
           for r in runs.idle_backoff(_runs_frame(spark, events), jobs).collect()}
    settings_of = {"a": (30, 2, 2, 600), "b": (10, 0, 3, 100)}
    for job, n in streak.items():
        base, threshold, mult, cap = settings_of[job]
        interval = base if n < threshold else int(min(base * float(mult) ** (n - threshold), cap))
        assert got[job] == (n, interval)
