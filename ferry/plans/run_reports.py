"""Reports over the run log, the status transitions and the spec table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import runs as R
from ferry.plans.tables import AGE_AS_OF, read_table
from ferry.session import fresh_dir
from ferry.sources.control import ControlTables
from ferry.sources.run_history import RunHistory
from ferry.sources.store import VersionedTable


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "sync_runs")


def _jobs(spark, tables_dir):
    return read_table(spark, tables_dir, "sync_jobs")


def _transitions(spark, tables_dir):
    return read_table(spark, tables_dir, "status_events")


def _appended(spark: SparkSession, runs: DataFrame, log_dir: str | None) -> DataFrame:
    """The run log under ``log_dir`` (default: a new one) after ``runs`` were appended to it."""
    log = ControlTables(spark, log_dir or fresh_dir(spark, "run-log"), new=log_dir is None)
    log.append_runs(runs, fresh_ids=log_dir is None, files=None)
    return log.runs()


# Distinct runs and distinct transitions, in SQL.
RUNS_CTE = "r AS (SELECT DISTINCT ON (run_id) * FROM sync_runs)"
TRANSITIONS_CTE = "t AS (SELECT DISTINCT ON (table_name, seq) * FROM status_events)"


def run_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The run log after the cycles of all success and error transitions were appended to it.

    Cycles that the log under ``log_dir`` holds already are skipped, so a rerun adds nothing.
    """
    return _appended(spark, R.run_log(_transitions(spark, tables_dir)), log_dir)


RUN_LOG_SQL = f"""
WITH {TRANSITIONS_CTE}
SELECT CAST(seq AS BIGINT) AS run_id, table_name, kind AS status,
       CAST(CASE WHEN kind = 'success' THEN coalesce(n_rows, 0) ELSE 0 END AS BIGINT) AS rows_synced,
       CAST(CASE WHEN kind = 'success' THEN coalesce(duration_ms, 0) ELSE 0 END AS BIGINT) AS duration_ms,
       CASE WHEN kind = 'success' THEN NULL ELSE error END AS error_message,
       CASE WHEN kind = 'success'
            THEN event_at - to_seconds(CAST(coalesce(duration_ms, 0) // 1000 AS BIGINT))
            ELSE event_at END AS started_at,
       event_at AS completed_at
FROM t WHERE kind IN ('success', 'error')
"""


def status_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every job that has started, newest sync first."""
    return R.listed_by_last_sync(R.status_rollup(_transitions(spark, tables_dir)))


STATUS_CTE = f"""{TRANSITIONS_CTE},
f AS (SELECT table_name, min(seq) FILTER (WHERE kind = 'running') AS first_seq FROM t GROUP BY 1),
l AS (SELECT t.* FROM t JOIN f ON t.table_name = f.table_name
      WHERE f.first_seq IS NOT NULL AND t.seq >= f.first_seq),
s AS (
  SELECT table_name,
         arg_max(kind, seq) AS last_kind,
         max(seq) FILTER (WHERE kind = 'success') AS ok_seq,
         max(seq) FILTER (WHERE kind = 'error') AS err_seq,
         arg_max({{'at': event_at, 'n': n_rows, 'ms': duration_ms}}, seq) FILTER (WHERE kind = 'success') AS ok,
         arg_max({{'at': event_at, 'msg': error}}, seq) FILTER (WHERE kind = 'error') AS err,
         arg_min(event_at, seq) AS first_at,
         sum(n_rows) FILTER (WHERE kind = 'success') AS total
  FROM l GROUP BY 1
),
st AS (
  SELECT s.table_name,
         CASE s.last_kind WHEN 'running' THEN 'running' WHEN 'error' THEN 'error' ELSE 'idle' END AS status,
         coalesce(s.ok.at, s.first_at) AS last_sync_at,
         CAST(s.ok.ms AS BIGINT) AS last_sync_duration_ms,
         CAST(s.ok.n AS BIGINT) AS last_sync_rows,
         CASE WHEN s.err_seq IS NOT NULL AND (s.ok_seq IS NULL OR s.err_seq > s.ok_seq) THEN s.err.msg END AS last_error,
         s.err.at AS last_error_at,
         CAST((SELECT count(*) FROM l WHERE l.table_name = s.table_name AND l.kind = 'error'
               AND l.seq > coalesce(s.ok_seq, -1)) AS BIGINT) AS consecutive_errors,
         CAST(coalesce(s.total, 0) AS BIGINT) AS total_rows_synced
  FROM s
)"""

STATUS_ROLLUP_SQL = f"WITH {STATUS_CTE}\nSELECT * FROM st"


def health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-job health listing: status, streak, totals and a healthy flag."""
    return R.health_report(R.status_rollup(_transitions(spark, tables_dir)))


HEALTH_REPORT_SQL = f"""WITH {STATUS_CTE}
SELECT table_name, status, consecutive_errors, total_rows_synced, last_sync_at,
       NOT (consecutive_errors >= 3 OR status = 'error') AS healthy
FROM st
"""


def health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overall health: job counts and ``ok`` or ``degraded``."""
    return R.health_summary(R.status_rollup(_transitions(spark, tables_dir)))


HEALTH_SUMMARY_SQL = f"""WITH {STATUS_CTE},
h AS (SELECT CAST(count(*) AS BIGINT) AS total_tables,
             CAST(count(*) FILTER (WHERE consecutive_errors >= 3 OR status = 'error') AS BIGINT) AS unhealthy
      FROM st)
SELECT total_tables, CAST(total_tables - unhealthy AS BIGINT) AS healthy, unhealthy,
       CASE WHEN unhealthy > 0 THEN 'degraded' ELSE 'ok' END AS overall
FROM h
"""


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten newest runs of every job."""
    return R.recent_runs(_runs(spark, tables_dir), 10)


RECENT_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT run_id, table_name, status, rows_synced, duration_ms, error_message, started_at, completed_at
FROM (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY completed_at DESC, run_id DESC) AS rn FROM r)
WHERE rn <= 10
"""


def prune_runs(spark: SparkSession, tables_dir: str, pruned_dir: str | None = None) -> DataFrame:
    """The run log after retention keeps ten runs up to each job's last success.

    It is written as a log of its own, under ``pruned_dir`` if given; the full log stays as it is.
    """
    return _appended(spark, R.prune_runs(_runs(spark, tables_dir), 10), pruned_dir)


PRUNE_RUNS_SQL = f"""WITH {RUNS_CTE},
x AS (SELECT *, sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY table_name ORDER BY completed_at DESC, run_id DESC ROWS UNBOUNDED PRECEDING) AS oks
      FROM r),
y AS (SELECT *, row_number() OVER (PARTITION BY table_name, oks > 0 ORDER BY completed_at DESC, run_id DESC) AS rn
      FROM x)
SELECT run_id, table_name, status, rows_synced, duration_ms, error_message, started_at, completed_at
FROM y WHERE oks = 0 OR rn <= 10
"""


def keep_run_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """The stored run history after the outcomes of all finished cycles were recorded in it.

    Each success trims its job to the newest ten runs. A rerun over the same ``history_dir`` changes nothing.
    """
    history = RunHistory(VersionedTable(spark, history_dir or fresh_dir(spark, "run-history"), new=history_dir is None))
    history.record(R.run_log(_transitions(spark, tables_dir)))
    return history.read()


KEEP_RUN_HISTORY_SQL = f"""WITH r AS ({RUN_LOG_SQL}),
x AS (SELECT *, sum(CASE WHEN status = 'success' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY table_name ORDER BY completed_at DESC, run_id DESC ROWS UNBOUNDED PRECEDING) AS oks
      FROM r),
y AS (SELECT *, row_number() OVER (PARTITION BY table_name, oks > 0 ORDER BY completed_at DESC, run_id DESC) AS rn
      FROM x)
SELECT run_id, table_name, status, rows_synced, duration_ms, error_message, started_at, completed_at
FROM y WHERE oks = 0 OR rn <= 10
"""

_SETTINGS_SQL = """coalesce(j.poll_interval, 30) AS base, coalesce(j.no_data_threshold, 2) AS thr,
       coalesce(j.backoff_multiplier, 2) AS mult, coalesce(j.max_poll_interval, 600) AS cap"""
_INTERVAL_SQL = "CAST(CASE WHEN streak < thr THEN base ELSE least(base * pow(mult, streak - thr), cap) END AS BIGINT)"


def idle_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's current empty-poll streak and next poll interval."""
    return R.idle_backoff(_runs(spark, tables_dir), _jobs(spark, tables_dir))


IDLE_BACKOFF_SQL = f"""WITH {RUNS_CTE},
x AS (SELECT *, sum(CASE WHEN status = 'success' AND rows_synced > 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY table_name ORDER BY completed_at DESC, run_id DESC ROWS UNBOUNDED PRECEDING) AS later_resets
      FROM r),
s AS (SELECT table_name,
             count(*) FILTER (WHERE later_resets = 0 AND status = 'success' AND rows_synced = 0) AS streak
      FROM x GROUP BY 1),
k AS (SELECT s.table_name, s.streak, {_SETTINGS_SQL} FROM s LEFT JOIN sync_jobs j ON s.table_name = j.table_name)
SELECT table_name, CAST(streak AS BIGINT) AS empty_streak, {_INTERVAL_SQL} AS next_interval_s FROM k
"""

_STREAK_CTE = f"""{RUNS_CTE},
x AS (SELECT *, sum(CASE WHEN status = 'success' AND rows_synced > 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY table_name ORDER BY completed_at, run_id ROWS UNBOUNDED PRECEDING) AS seg
      FROM r),
y AS (SELECT *, sum(CASE WHEN status = 'success' AND rows_synced = 0 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY table_name, seg ORDER BY completed_at, run_id ROWS UNBOUNDED PRECEDING) AS streak
      FROM x)"""


def backoff_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run: the empty-poll streak after it and the wait before the next poll."""
    return R.backoff_schedule(_runs(spark, tables_dir), _jobs(spark, tables_dir))


BACKOFF_SCHEDULE_SQL = f"""WITH {_STREAK_CTE},
k AS (SELECT y.run_id, y.table_name, y.streak, {_SETTINGS_SQL} FROM y LEFT JOIN sync_jobs j ON y.table_name = j.table_name)
SELECT run_id, table_name, CAST(streak AS BIGINT) AS empty_streak, {_INTERVAL_SQL} AS interval_s FROM k
"""


def empty_poll_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's longest and current empty-poll streak."""
    return R.empty_poll_streaks(_runs(spark, tables_dir))


EMPTY_POLL_STREAKS_SQL = f"""WITH {_STREAK_CTE}
SELECT table_name, CAST(max(streak) AS BIGINT) AS longest_empty_streak,
       CAST(last(streak ORDER BY completed_at, run_id) AS BIGINT) AS current_empty_streak
FROM y GROUP BY 1
"""


def error_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stretch of consecutive failures per job."""
    return R.error_streaks(_runs(spark, tables_dir))


ERROR_STREAKS_SQL = f"""WITH {RUNS_CTE},
x AS (SELECT *, sum(CASE WHEN status <> 'error' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY table_name ORDER BY completed_at, run_id ROWS UNBOUNDED PRECEDING) AS seg
      FROM r)
SELECT table_name, first(run_id ORDER BY completed_at, run_id) AS first_run_id,
       last(run_id ORDER BY completed_at, run_id) AS last_run_id,
       CAST(count(*) AS BIGINT) AS n_errors, min(completed_at) AS started, max(completed_at) AS ended
FROM x WHERE status = 'error' GROUP BY table_name, seg
"""


def source_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over time, how many jobs of each source database were failing at once."""
    return R.source_outages(_runs(spark, tables_dir), _jobs(spark, tables_dir))


SOURCE_OUTAGES_SQL = f"""WITH {RUNS_CTE},
k AS (SELECT r.*, j.source_name FROM r JOIN sync_jobs j USING (table_name)),
s AS (SELECT *, lag(status) OVER w AS previous,
             min(CASE WHEN status = 'success' THEN (completed_at, run_id) END)
               OVER (PARTITION BY table_name ORDER BY completed_at, run_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ok
      FROM k WINDOW w AS (PARTITION BY table_name ORDER BY completed_at, run_id)),
d AS (SELECT source_name, completed_at AS a, next_ok[1] AS b FROM s WHERE status = 'error' AND previous IS DISTINCT FROM 'error'),
t AS (SELECT source_name, a AS t FROM d UNION SELECT source_name, b FROM d WHERE b IS NOT NULL),
n AS (SELECT t.source_name, t.t, count(d.a) AS n FROM t LEFT JOIN d ON d.source_name = t.source_name AND d.a <= t.t AND (d.b IS NULL OR d.b > t.t)
      GROUP BY ALL),
c AS (SELECT * FROM (SELECT *, lag(n, 1, 0) OVER (PARTITION BY source_name ORDER BY t) AS before FROM n) WHERE n <> before),
e AS (SELECT *, lead(t) OVER (PARTITION BY source_name ORDER BY t) AS ended FROM c)
SELECT source_name, t AS started, ended, CAST(n AS BIGINT) AS down_jobs,
       (SELECT count(DISTINCT table_name) FROM k WHERE k.source_name = e.source_name) AS total_jobs
FROM e WHERE n > 0
"""


def error_rate_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure share per job."""
    return R.error_rate_by_job(_runs(spark, tables_dir))


ERROR_RATE_BY_JOB_SQL = f"""WITH {RUNS_CTE}
SELECT table_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE status = 'error') AS DOUBLE) / count(*) AS error_rate
FROM r GROUP BY 1
"""


def error_message_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure messages grouped into recurring patterns."""
    return R.error_message_groups(_runs(spark, tables_dir))


ERROR_MESSAGE_GROUPS_SQL = f"""WITH {RUNS_CTE},
e AS (SELECT *, trim(regexp_replace(regexp_replace(regexp_extract(error_message, '^([^\\r\\n]*)', 1),
                                                   '[0-9]+', '#', 'g'), '\\s+', ' ', 'g')) AS pattern
      FROM r WHERE status = 'error' AND error_message IS NOT NULL)
SELECT pattern, CAST(count(*) AS BIGINT) AS n_runs, CAST(count(DISTINCT table_name) AS BIGINT) AS n_jobs,
       min(completed_at) AS first_seen, max(completed_at) AS last_seen
FROM e GROUP BY 1
"""


def dedupe_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run id, flagging retries logged twice under new ids."""
    return R.dedupe_run_log(_runs(spark, tables_dir))


DEDUPE_RUN_LOG_SQL = f"""WITH {RUNS_CTE}
SELECT run_id, table_name, EXISTS (
  SELECT 1 FROM r AS o WHERE o.table_name = r.table_name AND o.run_id < r.run_id
    AND o.status = r.status AND o.rows_synced = r.rows_synced AND o.duration_ms = r.duration_ms
    AND o.error_message IS NOT DISTINCT FROM r.error_message
    AND o.started_at = r.started_at AND o.completed_at = r.completed_at) AS retry_copy
FROM r
"""


def lifetime_rows_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime totals per job from the run log."""
    return R.lifetime_rows_by_job(_runs(spark, tables_dir))


LIFETIME_ROWS_BY_JOB_SQL = f"""WITH {RUNS_CTE}
SELECT table_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       CAST(coalesce(sum(rows_synced), 0) AS BIGINT) AS total_rows,
       min(completed_at) AS first_completed_at, max(completed_at) AS last_completed_at
FROM r GROUP BY 1
"""


def daily_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job and day: cycles, failures, rows and time spent."""
    return R.daily_run_stats(_runs(spark, tables_dir))


DAILY_RUN_STATS_SQL = f"""WITH {RUNS_CTE}
SELECT table_name, CAST(completed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       CAST(coalesce(sum(rows_synced), 0) AS BIGINT) AS rows_synced,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_duration_ms,
       CAST(max(duration_ms) AS BIGINT) AS max_duration_ms
FROM r GROUP BY 1, 2
"""


def hourly_run_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replication activity per clock hour."""
    return R.hourly_run_volume(_runs(spark, tables_dir))


HOURLY_RUN_VOLUME_SQL = f"""WITH {RUNS_CTE}
SELECT date_trunc('hour', completed_at) AS hour, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS errors,
       CAST(coalesce(sum(rows_synced), 0) AS BIGINT) AS rows_synced,
       CAST(count(DISTINCT table_name) AS BIGINT) AS jobs
FROM r GROUP BY 1
"""


def run_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest silence between consecutive cycles of each job."""
    return R.run_gaps(_runs(spark, tables_dir))


RUN_GAPS_SQL = f"""WITH {RUNS_CTE},
g AS (SELECT table_name, completed_at,
             lag(completed_at) OVER (PARTITION BY table_name ORDER BY completed_at, run_id) AS prev
      FROM r)
SELECT table_name, CAST(max(date_diff('second', prev, completed_at)) AS BIGINT) AS max_gap_s,
       first(prev ORDER BY date_diff('second', prev, completed_at) DESC, prev) AS gap_after
FROM g WHERE prev IS NOT NULL GROUP BY 1
"""


def job_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per second of working time per job."""
    return R.job_throughput(_runs(spark, tables_dir))


JOB_THROUGHPUT_SQL = f"""WITH {RUNS_CTE}
SELECT table_name, CAST(coalesce(sum(rows_synced), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS busy_ms,
       CASE WHEN coalesce(sum(duration_ms), 0) = 0 THEN NULL
            ELSE CAST(sum(rows_synced) AS DOUBLE) * 1000 / sum(duration_ms) END AS rows_per_s
FROM r WHERE status = 'success' GROUP BY 1
"""


def duration_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of non-empty cycle durations per job."""
    return R.duration_percentiles_approx(_runs(spark, tables_dir))


def page_fill_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each job's successful cycles return a full page."""
    return R.page_fill_ratio(_runs(spark, tables_dir), _jobs(spark, tables_dir))


PAGE_FILL_RATIO_SQL = f"""WITH {RUNS_CTE}
SELECT r.table_name, CAST(count(*) FILTER (WHERE status = 'success') AS BIGINT) AS successes,
       CAST(count(*) FILTER (WHERE status = 'success' AND rows_synced >= j.batch_size) AS BIGINT) AS full_pages,
       CASE WHEN count(*) FILTER (WHERE status = 'success') = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE status = 'success' AND rows_synced >= j.batch_size) AS DOUBLE)
                 / count(*) FILTER (WHERE status = 'success') END AS full_ratio
FROM r JOIN sync_jobs j ON r.table_name = j.table_name GROUP BY 1
"""


def rows_by_source_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows replicated per source database and day."""
    return R.rows_by_source_daily(_runs(spark, tables_dir), _jobs(spark, tables_dir))


ROWS_BY_SOURCE_DAILY_SQL = f"""WITH {RUNS_CTE}
SELECT j.source_name, CAST(r.completed_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE r.status = 'error') AS BIGINT) AS errors,
       CAST(coalesce(sum(r.rows_synced), 0) AS BIGINT) AS rows_synced
FROM r LEFT JOIN sync_jobs j ON r.table_name = j.table_name GROUP BY 1, 2
"""


def job_last_run_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long before the report instant each enabled job last finished a cycle."""
    return R.job_last_run_age(_jobs(spark, tables_dir), _runs(spark, tables_dir), AGE_AS_OF)


JOB_LAST_RUN_AGE_SQL = """
WITH m AS (SELECT table_name, max(completed_at) AS last_completed_at FROM sync_runs GROUP BY 1)
SELECT j.table_name, m.last_completed_at,
       CAST(date_diff('second', m.last_completed_at, TIMESTAMP '2026-10-01 00:00:00') AS BIGINT) AS age_s,
       j.poll_interval
FROM sync_jobs j LEFT JOIN m ON j.table_name = m.table_name WHERE j.enabled
"""


def status_vs_log_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime rows per job from status against the run log."""
    return R.status_vs_log_totals(_transitions(spark, tables_dir), _runs(spark, tables_dir))


STATUS_VS_LOG_TOTALS_SQL = f"""WITH {STATUS_CTE}, {RUNS_CTE},
lg AS (SELECT table_name, CAST(coalesce(sum(rows_synced), 0) AS BIGINT) AS log_total FROM r GROUP BY 1)
SELECT coalesce(st.table_name, lg.table_name) AS table_name, st.total_rows_synced AS status_total,
       lg.log_total, CAST(lg.log_total - st.total_rows_synced AS BIGINT) AS diff
FROM st FULL OUTER JOIN lg ON st.table_name = lg.table_name
"""


def jobs_without_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enabled jobs that have never recorded a cycle."""
    return R.jobs_without_runs(_jobs(spark, tables_dir), _runs(spark, tables_dir))


JOBS_WITHOUT_RUNS_SQL = """
SELECT table_name, source_name, source_table FROM sync_jobs j
WHERE enabled AND NOT EXISTS (SELECT 1 FROM sync_runs r WHERE r.table_name = j.table_name)
"""


def orphan_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-log entries of jobs without a spec."""
    return R.orphan_runs(_jobs(spark, tables_dir), _runs(spark, tables_dir))


ORPHAN_RUNS_SQL = f"""WITH {RUNS_CTE}
SELECT table_name, CAST(count(*) AS BIGINT) AS n_runs, max(completed_at) AS last_completed_at
FROM r WHERE table_name NOT IN (SELECT table_name FROM sync_jobs) GROUP BY 1
"""


def shared_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination tables written by more than one enabled job."""
    jobs = _jobs(spark, tables_dir).where(F.col("enabled"))
    return (
        jobs.groupBy("dest_table")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
             F.array_sort(F.collect_list("table_name")).alias("jobs"))
        .where(F.col("n_jobs") >= 2)
    )


SHARED_DESTINATIONS_SQL = """
SELECT dest_table, CAST(count(*) AS BIGINT) AS n_jobs, list_sort(list(table_name)) AS jobs
FROM sync_jobs WHERE enabled GROUP BY 1 HAVING count(*) >= 2
"""


def cursor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's stored cursors over time, to spot those that stall inside a timestamp tie."""
    return R.cursor_history(read_table(spark, tables_dir, "cursor_log"), _runs(spark, tables_dir))


CURSOR_HISTORY_SQL = f"""WITH {RUNS_CTE},
c AS (SELECT DISTINCT ON (run_id) * FROM cursor_log),
p AS (SELECT *, lag(last_synced_at) OVER w AS prev_ts, lag(last_record_id) OVER w AS prev_key,
             row_number() OVER w AS pos
      FROM c WINDOW w AS (PARTITION BY table_name ORDER BY saved_at, run_id)),
q AS (SELECT *, max(CASE WHEN pos = 1 OR prev_ts IS DISTINCT FROM last_synced_at THEN pos END)
                  OVER (PARTITION BY table_name ORDER BY pos) AS since
      FROM p)
SELECT q.run_id, q.table_name, saved_at, last_synced_at, last_record_id, r.rows_synced,
       date_sub('second', prev_ts, last_synced_at) AS moved_s,
       coalesce(prev_ts = last_synced_at AND prev_key IS DISTINCT FROM last_record_id, false) AS in_tie,
       CAST(pos - since + 1 AS BIGINT) AS stall_cycles
FROM q LEFT JOIN r ON q.run_id = r.run_id
"""
