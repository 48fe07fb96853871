"""Reports over the received change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import feed, history
from ferry.plans.merge_reports import GREATEST_CHANGE_SQL
from ferry.plans.tables import read_table


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "voter_change_feed")


def dedupe_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without exact repeated rows."""
    return feed.dedupe_exact(_feed(spark, tables_dir))


DEDUPE_CHANGE_FEED_SQL = "SELECT DISTINCT * FROM voter_change_feed"


def late_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions that arrived after a newer version of the same voter."""
    return feed.late_versions(_feed(spark, tables_dir))


LATE_CHANGE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM voter_change_feed WHERE updated_at IS NOT NULL),
w AS (SELECT *, max(updated_at) OVER (PARTITION BY id ORDER BY arrived_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_updated_at
      FROM d)
SELECT id, arrived_at, updated_at, file_name, newer_updated_at FROM w WHERE newer_updated_at > updated_at
"""


def feed_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per received file: rows, keys, time ranges and rows without a change time."""
    return feed.file_manifest(_feed(spark, tables_dir))


FEED_FILE_MANIFEST_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT id) AS BIGINT) AS n_ids,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
       CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_updated_at
FROM voter_change_feed GROUP BY 1
"""


def distinct_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: rows and an estimate of distinct voters changed."""
    return feed.distinct_keys_per_day(_feed(spark, tables_dir))


def heavy_hitter_booths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booths with at least 2% of all change rows."""
    return feed.heavy_hitters(_feed(spark, tables_dir), "booth_id", 0.02)


HEAVY_HITTER_BOOTHS_SQL = """
WITH c AS (SELECT booth_id, count(*) AS n FROM voter_change_feed GROUP BY 1),
t AS (SELECT sum(n) AS total FROM c)
SELECT booth_id, CAST(n AS DOUBLE) / total AS share FROM c, t
WHERE booth_id IS NOT NULL AND CAST(n AS DOUBLE) / total >= 0.02
"""


def arrival_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: delay from change to arrival of distinct voter changes, late and early counts."""
    return feed.arrival_delay(_feed(spark, tables_dir))


ARRIVAL_DELAY_DAILY_SQL = """
WITH d AS (SELECT DISTINCT * FROM voter_change_feed WHERE updated_at IS NOT NULL),
x AS (SELECT CAST(arrived_at AS DATE) AS day, epoch_us(arrived_at) - epoch_us(updated_at) AS us FROM d)
SELECT day, CAST(count(*) AS BIGINT) AS n_changes, avg(us) / 1000000.0 AS mean_delay_s,
       CAST(floor(max(us) / 1000000) AS BIGINT) AS max_delay_s,
       CAST(count(*) FILTER (WHERE us > 3600000000) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE us < 0) AS BIGINT) AS n_early
FROM x GROUP BY 1
"""


HISTORY_COLUMNS = ["id", "valid_from", "valid_to", "booth_id", "voter_id", "sir_verified", "sir_verified_by", "sir_status",
                   "positive", "file_path", "created_at"]
AUDITED_FIELDS = ["booth_id", "voter_id", "sir_verified", "sir_verified_by", "sir_status", "positive", "file_path"]


def field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of the voter roll: every field that a received version changed, with both values."""
    feed = read_table(spark, tables_dir, "voter_change_feed")
    found = history.versions(feed, "id", "updated_at", ["arrived_at"])
    return history.field_changes(history.with_end(found, "id", "updated_at", "valid_to"), "id", "updated_at", "valid_to", AUDITED_FIELDS)


VERSION_HISTORY_SQL = f"""
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       {", ".join(HISTORY_COLUMNS[3:])}
FROM (SELECT *, row_number() OVER (PARTITION BY id, updated_at ORDER BY arrived_at DESC, {GREATEST_CHANGE_SQL}) AS rn
      FROM voter_change_feed WHERE updated_at IS NOT NULL)
WHERE rn = 1
"""

FIELD_CHANGES_SQL = f"WITH v AS ({VERSION_HISTORY_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT n.id, n.valid_from AS changed_at, o.valid_from AS previous_at, '{field}' AS field,
       CAST(o.{field} AS VARCHAR) AS old_value, CAST(n.{field} AS VARCHAR) AS new_value
FROM v AS o JOIN v AS n ON n.id = o.id AND n.valid_from = o.valid_to WHERE o.{field} IS DISTINCT FROM n.{field}"""
    for field in AUDITED_FIELDS)
