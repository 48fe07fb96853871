"""Reports without an exact reference: estimates against exact counts, merges and counts against brute force."""

from __future__ import annotations

import os

import duckdb
import pytest

from ferry.plans import feed_reports as fd
from ferry.plans import run_reports as rr


def _duck(tables_dir: str):
    con = duckdb.connect()
    for name in ("booth_voter", "booth_voter_replica", "voter_change_feed", "sync_runs", "sync_jobs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_keys_estimate_is_close(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["day"]: (r["n_rows"], r["approx_ids"]) for r in fd.distinct_keys_approx(spark, tables).collect()}
    exact = dict(((d, (n, k)) for d, n, k in _duck(tables).execute(
        "SELECT CAST(arrived_at AS DATE), count(*), count(DISTINCT id) FROM voter_change_feed GROUP BY 1").fetchall()))
    assert got.keys() == exact.keys()
    for day, (n, k) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - k) <= 0.05 * k


def test_duration_percentiles_fall_inside_the_exact_rank_band(spark, small_dir):
    got = {r["table_name"]: r for r in rr.duration_percentiles_approx(spark, small_dir).collect()}
    con = _duck(small_dir)
    rows = con.execute("""
        SELECT table_name, count(*), quantile_disc(duration_ms, 0.49), quantile_disc(duration_ms, 0.51),
               quantile_disc(duration_ms, 0.94), quantile_disc(duration_ms, 0.96)
        FROM (SELECT DISTINCT ON (run_id) * FROM sync_runs) WHERE status = 'success' AND rows_synced > 0
        GROUP BY 1""").fetchall()
    assert set(got) == {r[0] for r in rows}
    for name, n, lo50, hi50, lo95, hi95 in rows:
        assert got[name]["n_runs"] == n
        assert lo50 <= got[name]["p50_ms"] <= hi50
        assert lo95 <= got[name]["p95_ms"] <= hi95
