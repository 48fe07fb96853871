"""Run-log and status analytics.

The run log has one row per finished cycle; status transitions have one row
per ``running``/``success``/``error``/``idle`` mark. Rows that repeat a
``run_id`` (or a ``(table_name, seq)``) are copies and count once.

"Current state" reports (status, streaks, retention, backoff) are written as
aggregates relative to a job's last reset event, so they combine partially
before the shuffle and a job with a third of all runs never sits in one task.
Reports that need every position of a job's sequence (streak boundaries,
gaps) use :func:`ferry.operators.scan.running_totals`, which splits each job
into ordered ranges. Per-run order is ``(completed_at, run_id)``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.backoff import backoff_interval
from ferry.functions.text import error_pattern
from ferry.operators.history import with_end
from ferry.operators.scan import running_totals
from ferry.spec import (DEFAULT_BACKOFF_MULTIPLIER, DEFAULT_MAX_POLL_INTERVAL,
                        DEFAULT_NO_DATA_THRESHOLD, DEFAULT_POLL_INTERVAL)

RUN_LOG_SCHEMA = (
    "run_id bigint, table_name string, status string, rows_synced bigint, duration_ms bigint, "
    "error_message string, started_at timestamp_ntz, completed_at timestamp_ntz"
)
TRANSITION_SCHEMA = (
    "table_name string, seq bigint, kind string, n_rows bigint, duration_ms bigint, "
    "error string, event_at timestamp_ntz"
)
STATUS_SCHEMA = (
    "table_name string, status string, last_sync_at timestamp_ntz, last_sync_duration_ms bigint, "
    "last_sync_rows bigint, last_error string, last_error_at timestamp_ntz, "
    "consecutive_errors bigint, total_rows_synced bigint"
)
RUN_COLUMNS = ["run_id", "table_name", "status", "rows_synced", "duration_ms", "error_message",
               "started_at", "completed_at"]

RUN_ORDER = ["completed_at", "run_id"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per ``run_id``; rows sharing a ``run_id`` are copies."""
    return runs.dropDuplicates(["run_id"])


def distinct_transitions(transitions: DataFrame) -> DataFrame:
    """One row per ``(table_name, seq)``; repeated marks are copies."""
    return transitions.dropDuplicates(["table_name", "seq"])


def _run_pos() -> Column:
    return F.struct("completed_at", "run_id")


def _is_success() -> Column:
    return F.col("status") == "success"


def _is_error() -> Column:
    return F.col("status") == "error"


def _is_reset() -> Column:
    """A success that copied rows: it ends an empty-poll streak."""
    return _is_success() & (F.col("rows_synced") > 0)


def _is_empty() -> Column:
    """A success that found nothing: it lengthens an empty-poll streak."""
    return _is_success() & (F.col("rows_synced") == 0)


# ---------------------------------------------------------------- run log rows

def run_log(transitions: DataFrame) -> DataFrame:
    """Run-log rows from cycle outcomes: one per distinct success or error mark.

    ``run_id`` is the mark's ``seq`` and ``completed_at`` its time. A success
    starts ``floor(duration_ms / 1000)`` seconds before it completes; an error
    has zero rows and duration and starts when it completes.
    """
    t = distinct_transitions(transitions).where(F.col("kind").isin("success", "error"))
    ok = F.col("kind") == "success"
    duration = F.coalesce(F.col("duration_ms"), F.lit(0)).cast("bigint")
    back = F.floor(duration / 1000).cast("int")
    return t.select(
        F.col("seq").cast("bigint").alias("run_id"),
        "table_name",
        F.col("kind").alias("status"),
        F.when(ok, F.coalesce(F.col("n_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_synced"),
        F.when(ok, duration).otherwise(F.lit(0)).cast("bigint").alias("duration_ms"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("error")).alias("error_message"),
        F.when(ok, F.timestamp_add("SECOND", -back, F.col("event_at"))).otherwise(F.col("event_at"))
        .cast("timestamp_ntz").alias("started_at"),
        F.col("event_at").cast("timestamp_ntz").alias("completed_at"),
    )


# ---------------------------------------------------------------- status

def status_rollup(transitions: DataFrame) -> DataFrame:
    """Current status per job from its transitions, in ``seq`` order.

    A job's row starts at its first ``running``; earlier marks are ignored and
    jobs that never ran are absent. ``success`` sets status ``idle``, the last
    run figures and clears ``last_error``; ``error`` sets status ``error``,
    ``last_error(_at)`` and lengthens the error streak; a later ``running`` or
    an ``idle`` cancel only set the status. Everything is two aggregates and
    one join on the per-job start, so no job is sorted in one task.
    """
    t = distinct_transitions(transitions)
    kind, seq = F.col("kind"), F.col("seq")
    starts = (
        t.groupBy("table_name")
        .agg(F.min(F.when(kind == "running", seq)).alias("_first_seq"),
             F.max(F.when(kind == "success", seq)).alias("_last_ok_seq"))
        .where(F.col("_first_seq").isNotNull())
    )
    live = t.join(starts, on="table_name", how="inner").where(seq >= F.col("_first_seq"))
    is_ok, is_err = kind == "success", kind == "error"
    agg = live.groupBy("table_name").agg(
        F.max_by(kind, seq).alias("_last_kind"),
        F.min_by(F.col("event_at"), seq).alias("_started_at"),
        F.max_by(F.struct(seq.alias("seq"), F.col("event_at").alias("at"), F.col("n_rows").alias("rows"),
                          F.col("duration_ms").alias("ms")),
                 F.when(is_ok, seq)).alias("_ok"),
        F.max_by(F.struct(seq.alias("seq"), F.col("event_at").alias("at"), F.col("error").alias("msg")),
                 F.when(is_err, seq)).alias("_err"),
        F.sum(F.when(is_ok, F.coalesce(F.col("n_rows"), F.lit(0)))).alias("_total"),
        F.count_if(is_err & (seq > F.coalesce(F.col("_last_ok_seq"), F.lit(-1)))).alias("_streak"),
    )
    status = (
        F.when(F.col("_last_kind") == "running", "running")
        .when(F.col("_last_kind") == "error", "error")
        .otherwise("idle")
    )
    error_open = F.col("_err").isNotNull() & (
        F.col("_ok").isNull() | (F.col("_err.seq") > F.col("_ok.seq")))
    return agg.select(
        "table_name",
        status.alias("status"),
        F.coalesce(F.col("_ok.at"), F.col("_started_at")).cast("timestamp_ntz").alias("last_sync_at"),
        F.col("_ok.ms").cast("bigint").alias("last_sync_duration_ms"),
        F.col("_ok.rows").cast("bigint").alias("last_sync_rows"),
        F.when(error_open, F.col("_err.msg")).alias("last_error"),
        F.col("_err.at").cast("timestamp_ntz").alias("last_error_at"),
        F.col("_streak").cast("bigint").alias("consecutive_errors"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_rows_synced"),
    )


def listed_by_last_sync(status: DataFrame) -> DataFrame:
    """The status listing order: most recently synced first, never-synced last."""
    return status.orderBy(F.col("last_sync_at").desc_nulls_last(), F.col("table_name"))


def is_unhealthy(status: DataFrame | None = None) -> Column:
    """A job is unhealthy with three or more errors in a row, or status ``error``."""
    return (F.col("consecutive_errors") >= 3) | (F.col("status") == "error")


def health_report(status: DataFrame) -> DataFrame:
    """Each job's status with a ``healthy`` flag, newest sync first."""
    return listed_by_last_sync(status.select(
        "table_name", "status", "consecutive_errors", "total_rows_synced", "last_sync_at",
        (~is_unhealthy()).alias("healthy"),
    ))


def health_summary(status: DataFrame) -> DataFrame:
    """One row: total, healthy and unhealthy jobs, and ``ok`` or ``degraded``."""
    counted = status.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_tables"),
        F.count_if(is_unhealthy()).cast("bigint").alias("unhealthy"),
    )
    return counted.select(
        "total_tables",
        (F.col("total_tables") - F.col("unhealthy")).cast("bigint").alias("healthy"),
        "unhealthy",
        F.when(F.col("unhealthy") > 0, "degraded").otherwise("ok").alias("overall"),
    )


# ---------------------------------------------------------------- history and retention

def recent_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """The newest ``limit`` runs per job by ``(completed_at, run_id)``, copies counted once."""
    return newest_runs(distinct_runs(runs), limit)


def newest_runs(runs: DataFrame, limit: int) -> DataFrame:
    """The newest ``limit`` of distinct runs per job.

    Planned with a per-group limit before the shuffle, so each task sends at
    most ``limit`` rows per job.
    """
    newest_first = Window.partitionBy("table_name").orderBy(F.col("completed_at").desc(),
                                                           F.col("run_id").desc())
    return (
        runs.withColumn("_ferry_rn", F.row_number().over(newest_first))
        .where(F.col("_ferry_rn") <= limit)
        .select(*RUN_COLUMNS)
    )


def prune_runs(runs: DataFrame, keep: int = 10) -> DataFrame:
    """Retention as applied by every success: trim the job to its newest ``keep`` runs.

    Errors prune nothing, so the survivors are the newest ``keep`` runs at or
    before the job's last success plus every later run; a job that never
    succeeded keeps everything. Pruning the result again changes nothing.
    """
    return retained_runs(distinct_runs(runs), keep)


def retained_runs(r: DataFrame, keep: int = 10) -> DataFrame:
    """What retention leaves of distinct runs, each told by its job and ``run_id``.

    Runs that it drops from a part of the log would also be dropped from the whole, so a log
    may be retained part by part, in any order.
    """
    last_ok = r.where(_is_success()).groupBy("table_name").agg(F.max(_run_pos()).alias("_ferry_ok"))
    marked = r.join(last_ok, on="table_name", how="left")
    after = marked.where(F.col("_ferry_ok").isNull() | (_run_pos() > F.col("_ferry_ok")))
    upto = marked.where(F.col("_ferry_ok").isNotNull() & (_run_pos() <= F.col("_ferry_ok")))
    return after.select(*RUN_COLUMNS).unionByName(newest_runs(upto.select(*RUN_COLUMNS), keep))


# ---------------------------------------------------------------- adaptive polling

def backoff_settings(jobs: DataFrame) -> DataFrame:
    """Per job: ``base, threshold, multiplier, cap`` with the service defaults for NULLs.

    A stored threshold of 0 is honoured.
    """
    return jobs.select(
        "table_name",
        F.coalesce(F.col("poll_interval"), F.lit(DEFAULT_POLL_INTERVAL)).cast("bigint").alias("_base"),
        F.coalesce(F.col("no_data_threshold"), F.lit(DEFAULT_NO_DATA_THRESHOLD)).cast("bigint").alias("_threshold"),
        F.coalesce(F.col("backoff_multiplier"), F.lit(DEFAULT_BACKOFF_MULTIPLIER)).cast("bigint").alias("_multiplier"),
        F.coalesce(F.col("max_poll_interval"), F.lit(DEFAULT_MAX_POLL_INTERVAL)).cast("bigint").alias("_cap"),
    )


def _with_interval(df: DataFrame, jobs: DataFrame, streak: str, out: str) -> DataFrame:
    joined = df.join(backoff_settings(jobs), on="table_name", how="left")
    return joined.withColumn(out, backoff_interval(
        F.col(streak),
        F.coalesce(F.col("_base"), F.lit(DEFAULT_POLL_INTERVAL)),
        F.coalesce(F.col("_threshold"), F.lit(DEFAULT_NO_DATA_THRESHOLD)),
        F.coalesce(F.col("_multiplier"), F.lit(DEFAULT_BACKOFF_MULTIPLIER)),
        F.coalesce(F.col("_cap"), F.lit(DEFAULT_MAX_POLL_INTERVAL)),
    ))


def idle_backoff(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job in the run log: the current empty-poll streak and the next poll interval.

    The streak counts empty successes after the last success that copied rows;
    errors neither count nor reset it. Jobs without a spec use the defaults.
    """
    r = distinct_runs(runs)
    last_reset = r.where(_is_reset()).groupBy("table_name").agg(F.max(_run_pos()).alias("_ferry_reset"))
    streaks = (
        r.join(last_reset, on="table_name", how="left")
        .groupBy("table_name")
        .agg(F.count_if(_is_empty() & (F.col("_ferry_reset").isNull() | (_run_pos() > F.col("_ferry_reset"))))
             .cast("bigint").alias("empty_streak"))
    )
    return _with_interval(streaks, jobs, "empty_streak", "next_interval_s").select(
        "table_name", "empty_streak", "next_interval_s")


def backoff_schedule(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """For every run: the empty-poll streak after it and the wait before the next poll.

    Running counts of resets (``_seg``) and empties are range-split per job;
    the streak is the empties so far minus those before the run's segment.
    """
    r = running_totals(
        distinct_runs(runs), ["table_name"], RUN_ORDER,
        sums={"_seg": _is_reset().cast("bigint"), "_empties": _is_empty().cast("bigint")},
    )
    base = r.groupBy("table_name", "_seg").agg(
        F.min(F.col("_empties") - _is_empty().cast("bigint")).alias("_before"))
    streaks = r.join(base, on=["table_name", "_seg"], how="inner").withColumn(
        "empty_streak", (F.col("_empties") - F.col("_before")).cast("bigint"))
    return _with_interval(streaks, jobs, "empty_streak", "interval_s").select(
        "run_id", "table_name", "empty_streak", "interval_s")


def empty_poll_streaks(runs: DataFrame) -> DataFrame:
    """Per job: the longest empty-poll streak reached and the streak after the last run."""
    r = running_totals(distinct_runs(runs), ["table_name"], RUN_ORDER,
                       sums={"_seg": _is_reset().cast("bigint")})
    segments = r.groupBy("table_name", "_seg").agg(F.count_if(_is_empty()).alias("_n"))
    return segments.groupBy("table_name").agg(
        F.max("_n").cast("bigint").alias("longest_empty_streak"),
        F.max_by("_n", "_seg").cast("bigint").alias("current_empty_streak"),
    )


# ---------------------------------------------------------------- failures

def error_streaks(runs: DataFrame) -> DataFrame:
    """Every maximal run of consecutive failed cycles per job; open streaks included."""
    r = running_totals(distinct_runs(runs), ["table_name"], RUN_ORDER,
                       sums={"_seg": (~_is_error()).cast("bigint")})
    return (
        r.where(_is_error())
        .groupBy("table_name", "_seg")
        .agg(F.min_by("run_id", _run_pos()).alias("first_run_id"),
             F.max_by("run_id", _run_pos()).alias("last_run_id"),
             F.count(F.lit(1)).cast("bigint").alias("n_errors"),
             F.min("completed_at").alias("started"),
             F.max("completed_at").alias("ended"))
        .select("table_name", "first_run_id", "last_run_id", "n_errors", "started", "ended")
    )


def source_outages(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per source, the spans of time in which the same number of its jobs (at least one) was failing.

    A job is down from the first error after a success until the next success. Where several jobs of a source
    are down at once, the source itself is the likely cause.
    """
    known = distinct_runs(runs).join(jobs.select("table_name", "source_name"), "table_name")
    counted = running_totals(known.select("table_name", "source_name", "status", *RUN_ORDER), ["table_name"], RUN_ORDER,
                             sums={"successes": F.when(_is_success(), 1).otherwise(0)})
    down = counted.where(_is_error()).groupBy("source_name", "table_name", "successes").agg(F.min("completed_at").alias("down_at"))
    back = counted.where(_is_success()).select("table_name", (F.col("successes") - 1).alias("successes"),
                                               F.col("completed_at").alias("up_at"))
    edges = down.join(back, ["table_name", "successes"], "left").select("source_name", F.inline(F.array(
        F.struct(F.col("down_at").alias("started"), F.lit(1).alias("change")),
        F.struct(F.col("up_at").alias("started"), F.lit(-1).alias("change"))))).where("started IS NOT NULL")
    changes = edges.groupBy("source_name", "started").agg(F.sum("change").alias("change")).where("change <> 0")
    levels = running_totals(changes, ["source_name"], ["started"], sums={"down_jobs": F.col("change")})
    totals = known.groupBy("source_name").agg(F.count_distinct("table_name").alias("total_jobs"))
    return (with_end(levels, "source_name", "started", "ended").where("down_jobs > 0").join(totals, "source_name")
            .select("source_name", "started", "ended", "down_jobs", "total_jobs"))


def error_rate_by_job(runs: DataFrame) -> DataFrame:
    """Runs, failures and the failure share per job."""
    return distinct_runs(runs).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(_is_error()).cast("bigint").alias("errors"),
    ).withColumn("error_rate", (F.col("errors") / F.col("runs")).cast("double"))


def error_message_groups(runs: DataFrame) -> DataFrame:
    """Failure messages reduced to patterns, with how often and where each recurs."""
    errors = distinct_runs(runs).where(_is_error() & F.col("error_message").isNotNull())
    return errors.groupBy(error_pattern(F.col("error_message")).alias("pattern")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.countDistinct("table_name").cast("bigint").alias("n_jobs"),
        F.min("completed_at").alias("first_seen"),
        F.max("completed_at").alias("last_seen"),
    )


def dedupe_run_log(runs: DataFrame) -> DataFrame:
    """One row per ``run_id``, flagging cycles a retry logged again under a new id.

    A run is a retry copy when a smaller ``run_id`` of the same job has the same
    outcome (status, rows, duration, message, start and end; NULLs equal).
    """
    r = distinct_runs(runs)
    outcome = F.struct("status", "rows_synced", "duration_ms", "error_message", "started_at", "completed_at")
    signed = r.withColumn("_ferry_sig", outcome)
    firsts = signed.groupBy(F.col("table_name").alias("_ferry_t"), F.col("_ferry_sig").alias("_ferry_s")) \
        .agg(F.min("run_id").alias("_ferry_first"))
    joined = signed.join(firsts, (signed["table_name"] == firsts["_ferry_t"])
                         & signed["_ferry_sig"].eqNullSafe(firsts["_ferry_s"]), "inner")
    return joined.select("run_id", "table_name",
                         (F.col("run_id") > F.col("_ferry_first")).alias("retry_copy"))


# ---------------------------------------------------------------- volumes and timing

def lifetime_rows_by_job(runs: DataFrame) -> DataFrame:
    """Lifetime runs, successes, errors, rows and first/last completion per job."""
    return distinct_runs(runs).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(_is_success()).cast("bigint").alias("successes"),
        F.count_if(_is_error()).cast("bigint").alias("errors"),
        F.coalesce(F.sum("rows_synced"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.min("completed_at").alias("first_completed_at"),
        F.max("completed_at").alias("last_completed_at"),
    )


def daily_run_stats(runs: DataFrame) -> DataFrame:
    """Per job and calendar day of completion: cycles, failures, rows and time spent."""
    return distinct_runs(runs).groupBy("table_name", F.to_date("completed_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(_is_error()).cast("bigint").alias("errors"),
        F.coalesce(F.sum("rows_synced"), F.lit(0)).cast("bigint").alias("rows_synced"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        F.max("duration_ms").cast("bigint").alias("max_duration_ms"),
    )


def hour_of(ts: Column) -> Column:
    """A wall-clock timestamp truncated to its hour, without a time-zone shift."""
    return F.date_trunc("HOUR", ts).cast("timestamp_ntz")


def hourly_run_volume(runs: DataFrame) -> DataFrame:
    """Per clock hour: cycles, failures, rows and the number of active jobs."""
    return distinct_runs(runs).groupBy(hour_of(F.col("completed_at")).alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(_is_error()).cast("bigint").alias("errors"),
        F.coalesce(F.sum("rows_synced"), F.lit(0)).cast("bigint").alias("rows_synced"),
        F.countDistinct("table_name").cast("bigint").alias("jobs"),
    )


def run_gaps(runs: DataFrame) -> DataFrame:
    """Per job with two or more runs: the longest silence between consecutive cycles.

    ``gap_after`` is the completion of the run that opens the earliest longest gap.
    """
    r = running_totals(distinct_runs(runs), ["table_name"], RUN_ORDER,
                       exclusive_maxes={"_prev": F.col("completed_at")})
    gaps = r.where(F.col("_prev").isNotNull()).withColumn(
        "_gap", F.expr("timestampdiff(SECOND, _prev, completed_at)").cast("bigint"))
    return gaps.groupBy("table_name").agg(
        F.max("_gap").alias("max_gap_s"),
        F.min_by("_prev", F.struct(-F.col("_gap"), F.col("_prev"))).alias("gap_after"),
    )


def job_throughput(runs: DataFrame) -> DataFrame:
    """Rows per second of working time over each job's successful cycles."""
    ok = distinct_runs(runs).where(_is_success())
    return ok.groupBy("table_name").agg(
        F.coalesce(F.sum("rows_synced"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("busy_ms"),
    ).withColumn("rows_per_s", F.when(F.col("busy_ms") != 0,
                                      (F.col("total_rows") * 1000 / F.col("busy_ms")).cast("double")))


def duration_percentiles_approx(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of non-empty cycle durations per job.

    ``percentile_approx`` keeps a bounded sketch per job and merges partial
    sketches, so the rank error is about ``n / accuracy``.
    """
    busy = distinct_runs(runs).where(_is_success() & (F.col("rows_synced") > 0))
    q = busy.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.percentile_approx("duration_ms", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("table_name", "n_runs", F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p95_ms"))


# ---------------------------------------------------------------- runs against specs

def page_fill_ratio(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """How often each job's successful cycles return a full page."""
    sized = distinct_runs(runs).join(jobs.select("table_name", "batch_size"), on="table_name", how="inner")
    return sized.groupBy("table_name").agg(
        F.count_if(_is_success()).cast("bigint").alias("successes"),
        F.count_if(_is_success() & (F.col("rows_synced") >= F.col("batch_size"))).cast("bigint").alias("full_pages"),
    ).withColumn("full_ratio", F.when(F.col("successes") > 0,
                                      (F.col("full_pages") / F.col("successes")).cast("double")))


def rows_by_source_daily(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows replicated per source database and day; runs without a spec form a NULL source."""
    sourced = distinct_runs(runs).join(jobs.select("table_name", "source_name"), on="table_name", how="left")
    return sourced.groupBy("source_name", F.to_date("completed_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"),
        F.count_if(_is_error()).cast("bigint").alias("errors"),
        F.coalesce(F.sum("rows_synced"), F.lit(0)).cast("bigint").alias("rows_synced"),
    )


def job_last_run_age(jobs: DataFrame, runs: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """For each enabled job: its last completion and its age in seconds at ``as_of``."""
    last = runs.groupBy("table_name").agg(F.max("completed_at").alias("last_completed_at"))
    ref = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return (
        jobs.where(F.col("enabled"))
        .select("table_name", "poll_interval")
        .join(last, on="table_name", how="left")
        .select("table_name", "last_completed_at",
                F.timestamp_diff("SECOND", F.col("last_completed_at"), ref).cast("bigint").alias("age_s"),
                "poll_interval")
    )


def jobs_without_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Enabled jobs whose name matches no run exactly."""
    return (
        jobs.where(F.col("enabled"))
        .join(runs.select("table_name").distinct(), on="table_name", how="left_anti")
        .select("table_name", "source_name", "source_table")
    )


def orphan_runs(jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Run-log entries of jobs that no longer have a spec."""
    return (
        distinct_runs(runs)
        .join(jobs.select("table_name"), on="table_name", how="left_anti")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_runs"),
             F.max("completed_at").alias("last_completed_at"))
    )


def status_vs_log_totals(transitions: DataFrame, runs: DataFrame) -> DataFrame:
    """Lifetime rows per job from live status against the run log, side by side."""
    status = status_rollup(transitions).select("table_name",
                                                F.col("total_rows_synced").alias("status_total"))
    logged = distinct_runs(runs).groupBy("table_name").agg(
        F.coalesce(F.sum("rows_synced"), F.lit(0)).cast("bigint").alias("log_total"))
    return status.join(logged, on="table_name", how="full_outer").select(
        "table_name", "status_total", "log_total",
        (F.col("log_total") - F.col("status_total")).cast("bigint").alias("diff"))


# ---------------------------------------------------------------- stored cursors

def cursor_history(cursors: DataFrame, runs: DataFrame) -> DataFrame:
    """Every stored cursor with how far it moved since the job's one before.

    ``stall_cycles`` counts the cursors in a row that hold the same change time;
    ``in_tie`` marks those where only the key moved. Copies (equal ``run_id``) count once.
    """
    same_time = F.col("_prev.last_synced_at").eqNullSafe(F.col("last_synced_at"))
    # The struct starts with the order columns, so the greatest earlier one is the previous row.
    row = F.struct("saved_at", "run_id", "last_synced_at", "last_record_id")
    placed = running_totals(cursors.dropDuplicates(["run_id"]), ["table_name"], ["saved_at", "run_id"],
                            sums={"_pos": F.lit(1).cast("bigint")}, exclusive_maxes={"_prev": row})
    moved = F.when(F.col("_prev").isNull() | ~same_time, F.col("_pos"))
    stalls = running_totals(placed, ["table_name"], ["saved_at", "run_id"], exclusive_maxes={"_since": moved})
    rows = runs.groupBy("run_id").agg(F.max("rows_synced").alias("rows_synced"))
    return stalls.join(rows, "run_id", "left").select(
        "run_id", "table_name", "saved_at", "last_synced_at", "last_record_id", "rows_synced",
        F.timestamp_diff("SECOND", F.col("_prev.last_synced_at"), F.col("last_synced_at")).alias("moved_s"),
        F.coalesce((F.col("_prev.last_synced_at") == F.col("last_synced_at"))
                   & ~F.col("_prev.last_record_id").eqNullSafe(F.col("last_record_id")), F.lit(False)).alias("in_tie"),
        (F.col("_pos") - F.coalesce(moved, "_since") + 1).alias("stall_cycles"))
