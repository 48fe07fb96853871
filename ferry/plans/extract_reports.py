"""Extraction reports over the voter roll and the spec table.

Each function reads the tables it needs from ``tables_dir`` and returns the
rows a poll, a page split, a cursor move or a spec check produces. The SQL
constants beside them state the same results in plain SQL over the same
tables and serve as test references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.keyset import after_collated_cursor, quoted
from ferry.operators import extract, quality, specs
from ferry.plans.tables import REPORT_CURSOR, VOTER_FILTERS, VOTER_KEY, VOTER_WM, read_table
from ferry.session import fresh_dir
from ferry.spec import Cursor

VOTER_COLUMNS_SHORT = ["id", "booth_id", "voter_id", "sir_verified", "updated_at"]

# The delta predicate of the reports, in SQL.
AFTER_REPORT_CURSOR_SQL = (
    "(updated_at > TIMESTAMP '2026-08-14 03:30:00' OR "
    "(updated_at = TIMESTAMP '2026-08-14 03:30:00' AND id > '01KP0000000000000000000000'))"
)


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five columns a narrow voter job copies, in its listed order."""
    return extract.project_columns(read_table(spark, tables_dir, "booth_voter"), VOTER_COLUMNS_SHORT)


PROJECT_COLUMNS_SQL = "SELECT id, booth_id, voter_id, sir_verified, updated_at FROM booth_voter"

REPORT_FILTERS = ["sir_verified = 1", "  ", "sir_status = 'VERIFIED' OR positive = 1"]


def apply_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter rows passing a filter list with a blank entry and an ``OR`` filter."""
    df = extract.apply_filters(read_table(spark, tables_dir, "booth_voter"), REPORT_FILTERS)
    return df.select("id", "sir_status")


APPLY_FILTERS_SQL = """
SELECT id, sir_status FROM booth_voter
WHERE (sir_verified = 1) AND (sir_status = 'VERIFIED' OR positive = 1)
"""


def keyset_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every voter row strictly after the report cursor, unfiltered."""
    df = read_table(spark, tables_dir, "booth_voter")
    return extract.keyset_delta(df, VOTER_WM, VOTER_KEY, REPORT_CURSOR).select("id", "updated_at")


KEYSET_DELTA_SQL = f"SELECT id, updated_at FROM booth_voter WHERE {AFTER_REPORT_CURSOR_SQL}"


def keyset_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next 500 verified voter rows after the report cursor, with their positions."""
    df = read_table(spark, tables_dir, "booth_voter")
    return extract.keyset_page(df, VOTER_WM, VOTER_KEY, REPORT_CURSOR, VOTER_FILTERS, 500,
                               columns=["id", "updated_at"], position="pos")


KEYSET_PAGE_SQL = f"""
SELECT id, updated_at, CAST(row_number() OVER (ORDER BY updated_at, id) AS INTEGER) AS pos
FROM booth_voter
WHERE {AFTER_REPORT_CURSOR_SQL} AND sir_verified = 1
ORDER BY updated_at, id
LIMIT 500
"""


def keyset_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500-row pages the verified backlog after the report cursor splits into."""
    df = read_table(spark, tables_dir, "booth_voter")
    delta = extract.pending_rows(df, VOTER_WM, VOTER_KEY, REPORT_CURSOR, VOTER_FILTERS)
    return extract.keyset_pages(delta, VOTER_WM, VOTER_KEY, 500)


KEYSET_PAGES_SQL = f"""
WITH d AS (
  SELECT updated_at, id, row_number() OVER (ORDER BY updated_at, id) AS rn
  FROM booth_voter WHERE {AFTER_REPORT_CURSOR_SQL} AND sir_verified = 1
)
SELECT CAST((rn - 1) // 500 + 1 AS BIGINT) AS page_no, CAST(count(*) AS BIGINT) AS n_rows,
       arg_max(updated_at, rn) AS end_ts, arg_max(id, rn) AS end_key
FROM d GROUP BY 1
"""


def advance_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the cursor moves after copying the whole verified delta."""
    df = read_table(spark, tables_dir, "booth_voter")
    batch = extract.pending_rows(df, VOTER_WM, VOTER_KEY, REPORT_CURSOR, VOTER_FILTERS)
    return extract.advance_cursor(batch, VOTER_WM, VOTER_KEY, REPORT_CURSOR)


ADVANCE_CURSOR_SQL = f"""
SELECT updated_at AS cursor_ts, id AS cursor_key FROM booth_voter
WHERE {AFTER_REPORT_CURSOR_SQL} AND sir_verified = 1
ORDER BY updated_at DESC, id DESC LIMIT 1
"""

NUMERIC_CURSOR = Cursor(REPORT_CURSOR.ts, 9)


def keyset_page_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next 500 posts after a cursor whose key is compared as a number."""
    df = read_table(spark, tables_dir, "feed_posts")
    return extract.keyset_page(df, "updated_at", "post_id", NUMERIC_CURSOR, (), 500,
                               columns=["post_id", "updated_at"], position="pos")


KEYSET_PAGE_NUMERIC_SQL = """
SELECT post_id, updated_at, CAST(row_number() OVER (ORDER BY updated_at, post_id) AS INTEGER) AS pos
FROM feed_posts
WHERE updated_at > TIMESTAMP '2026-08-14 03:30:00'
   OR (updated_at = TIMESTAMP '2026-08-14 03:30:00' AND post_id > 9)
ORDER BY updated_at, post_id
LIMIT 500
"""


def timestamp_tie_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change timestamps shared by several voter rows."""
    from ferry.operators.quality import timestamp_tie_groups as ties
    return ties(read_table(spark, tables_dir, "booth_voter"), VOTER_WM, 500)


TIMESTAMP_TIE_GROUPS_SQL = """
SELECT updated_at, CAST(count(*) AS BIGINT) AS n_rows, CAST(ceil(count(*) / 500.0) AS BIGINT) AS pages_500
FROM booth_voter WHERE updated_at IS NOT NULL GROUP BY updated_at HAVING count(*) >= 2
"""

CHECKED_SOURCES = ("booth_voter", "feed_posts")


def _source_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = {t: read_table(spark, tables_dir, t).columns for t in CHECKED_SOURCES}
    return specs.source_columns_frame(spark, cols)


def validate_spec_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spec over a provided source, checked against that source's columns."""
    jobs = read_table(spark, tables_dir, "sync_jobs")
    return specs.validate_spec_columns(jobs, _source_columns(spark, tables_dir))


VALIDATE_SPEC_COLUMNS_SQL = """
WITH src AS (
  SELECT table_name AS source_table, list(column_name) AS cols
  FROM information_schema.columns WHERE table_name IN ('booth_voter', 'feed_posts')
  GROUP BY table_name
), j AS (
  SELECT s.table_name, s.primary_key, coalesce(s.columns, []) AS listed, src.cols
  FROM sync_jobs s JOIN src ON s.source_table = src.source_table
)
SELECT table_name,
       list_sort(list_distinct(list_filter(listed, lambda c: NOT list_contains(cols, c)))) AS missing_columns,
       (len(listed) = 0 OR list_contains(listed, primary_key)) AS key_listed,
       (len(list_filter(listed, lambda c: NOT list_contains(cols, c))) = 0
        AND (len(listed) = 0 OR list_contains(listed, primary_key))) AS valid
FROM j
"""


def load_job_specs(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """The spec table normalized, with defaults and a validity flag.

    Invalid specs are also written to ``rejected_dir`` (default: a new folder) with the rules they break.
    """
    jobs = read_table(spark, tables_dir, "sync_jobs")
    _, rejected = specs.split_specs(jobs)
    rejected.write.parquet(rejected_dir or fresh_dir(spark, "rejected-specs"))
    return specs.load_job_specs(jobs)


LOAD_JOB_SPECS_SQL = """
SELECT table_name, source_name, source_table, dest_table, enabled, watermark_column, primary_key,
       coalesce(columns, []) AS columns,
       list_filter(coalesce(filters, []), lambda f: f IS NOT NULL AND regexp_matches(f, '\\S')) AS filters,
       batch_size, poll_interval,
       CAST(coalesce(no_data_threshold, 2) AS INTEGER) AS no_data_threshold,
       CAST(coalesce(backoff_multiplier, 2) AS INTEGER) AS backoff_multiplier,
       CAST(coalesce(max_poll_interval, 600) AS INTEGER) AS max_poll_interval,
       coalesce(batch_size >= 1 AND poll_interval >= 1 AND coalesce(no_data_threshold, 2) >= 0
                AND coalesce(backoff_multiplier, 2) >= 1 AND coalesce(max_poll_interval, 600) >= 1,
                false) AS valid
FROM sync_jobs
"""


def replication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each enabled job's stored cursor trails the newest change in its source."""
    jobs = read_table(spark, tables_dir, "sync_jobs").where(
        F.col("enabled") & F.col("source_table").isin(*CHECKED_SOURCES))
    pairs = sorted({(r["source_table"], r["watermark_column"])
                    for r in jobs.select("source_table", "watermark_column").distinct().collect()})
    maxima = None
    for table, wm in pairs:
        m = read_table(spark, tables_dir, table).agg(F.max(quoted(wm)).cast("timestamp_ntz").alias("source_max_ts")) \
            .select(F.lit(table).alias("source_table"), F.lit(wm).alias("watermark_column"), "source_max_ts")
        maxima = m if maxima is None else maxima.unionByName(m)
    if maxima is None:
        maxima = spark.createDataFrame([], "source_table string, watermark_column string, source_max_ts timestamp_ntz")
    joined = jobs.join(maxima, on=["source_table", "watermark_column"], how="left")
    return joined.select(
        "table_name", "source_max_ts", F.col("last_synced_at").alias("cursor_ts"),
        F.timestamp_diff("SECOND", F.col("last_synced_at"), F.col("source_max_ts")).cast("bigint").alias("lag_s"))


REPLICATION_LAG_SQL = """
WITH m AS (
  SELECT 'booth_voter' AS source_table, max(updated_at) AS source_max_ts FROM booth_voter
  UNION ALL SELECT 'feed_posts', max(updated_at) FROM feed_posts
)
SELECT j.table_name, m.source_max_ts, j.last_synced_at AS cursor_ts,
       CAST(date_diff('second', j.last_synced_at, m.source_max_ts) AS BIGINT) AS lag_s
FROM sync_jobs j JOIN m ON j.source_table = m.source_table
WHERE j.enabled
"""


def collated_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The voter job's backlog in pages, with keys in the order of a source that ignores case and accents."""
    voters = read_table(spark, tables_dir, "booth_voter")
    pending = extract.apply_filters(voters.where(after_collated_cursor(voters, VOTER_WM, VOTER_KEY, REPORT_CURSOR)), VOTER_FILTERS)
    return extract.collated_keyset_pages(pending, VOTER_WM, VOTER_KEY, 500)


# The keys hold letters, digits and blanks, whose collated order is that of their bytes in lower case without accents.
COLLATED_PAGES_SQL = """
WITH k AS (SELECT updated_at, id, lower(strip_accents(id)) AS ck FROM booth_voter WHERE sir_verified = 1),
d AS (SELECT *, row_number() OVER (ORDER BY updated_at, ck, id) AS rn FROM k
      WHERE updated_at > TIMESTAMP '2026-08-14 03:30:00' OR updated_at = TIMESTAMP '2026-08-14 03:30:00'
        AND (ck > '01kp0000000000000000000000' OR ck = '01kp0000000000000000000000' AND id > '01KP0000000000000000000000'))
SELECT CAST((rn - 1) // 500 + 1 AS BIGINT) AS page_no, CAST(count(*) AS BIGINT) AS n_rows,
       arg_max(updated_at, rn) AS end_ts, arg_max(id, rn) AS end_key
FROM d GROUP BY 1
"""


def verification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far verification of the voter roll has come, per booth, assembly, parliament seat and overall."""
    return quality.progress(read_table(spark, tables_dir, "booth_voter"), ["parliament_id", "assembly_id", "booth_id"],
                            ["all", "parliament", "assembly", "booth"], F.col("sir_verified") == 1)


VERIFICATION_REPORT_SQL = "\nUNION ALL\n".join(f"""SELECT '{level}' AS level, {parliament} AS parliament_id, {assembly} AS assembly_id, {booth} AS booth_id,
       count(*) AS n_entries, count(*) FILTER (v) AS n_verified, count(DISTINCT voter_id) FILTER (v) AS n_voters,
       count(DISTINCT sir_verified_by) FILTER (v) AS n_verifiers, max(updated_at) FILTER (v) AS last_verified_at
FROM (SELECT *, coalesce(sir_verified = 1, false) AS v FROM booth_voter) {group}"""
    for level, parliament, assembly, booth, group in (
        ("all", "NULL::INTEGER", "NULL::INTEGER", "NULL::VARCHAR", ""),
        ("parliament", "parliament_id", "NULL", "NULL", "GROUP BY parliament_id"),
        ("assembly", "parliament_id", "assembly_id", "NULL", "GROUP BY parliament_id, assembly_id"),
        ("booth", "parliament_id", "assembly_id", "booth_id", "GROUP BY parliament_id, assembly_id, booth_id")))
