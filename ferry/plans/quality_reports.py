"""Checks of the voter roll against its destination copy, and row validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import quality
from ferry.plans.tables import VOTER_FILTERS, VOTER_KEY, VOTER_WM, read_table
from ferry.session import fresh_dir
from ferry.spec import Cursor

# Qualifying voter rows (job filter, change time present), in SQL.
QUALIFYING_CTE = "q AS (SELECT * FROM booth_voter WHERE updated_at IS NOT NULL AND sir_verified = 1)"


def _source(spark, tables_dir):
    return read_table(spark, tables_dir, "booth_voter")


def _replica(spark, tables_dir):
    return read_table(spark, tables_dir, "booth_voter_replica")


def reconcile_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids missing from, extra in, stale in or drifted in the destination copy."""
    return quality.reconcile_replica(_source(spark, tables_dir), _replica(spark, tables_dir),
                                     VOTER_KEY, VOTER_WM, VOTER_FILTERS)


def _differs_sql(cols):
    return " OR ".join(f"s.{c} IS DISTINCT FROM p.{c}" for c in cols)


def reconcile_replica_sql(columns) -> str:
    """Reference SQL of the reconciliation over the given columns."""
    return f"""
WITH s AS (SELECT *, (updated_at IS NOT NULL AND coalesce(sir_verified = 1, false)) AS ok FROM booth_voter)
SELECT coalesce(s.id, p.id) AS id,
       CASE WHEN p.id IS NULL AND s.ok THEN 'missing'
            WHEN s.id IS NULL THEN 'extra'
            WHEN p.id IS NOT NULL AND s.ok AND ({_differs_sql(columns)}) THEN 'stale'
            WHEN p.id IS NOT NULL AND NOT s.ok AND ({_differs_sql(columns)}) THEN 'drift' END AS state
FROM s FULL OUTER JOIN booth_voter_replica p ON s.id = p.id
WHERE CASE WHEN p.id IS NULL AND s.ok THEN 'missing'
           WHEN s.id IS NULL THEN 'extra'
           WHEN p.id IS NOT NULL AND s.ok AND ({_differs_sql(columns)}) THEN 'stale'
           WHEN p.id IS NOT NULL AND NOT s.ok AND ({_differs_sql(columns)}) THEN 'drift' END IS NOT NULL
"""


def _stored_cursor(spark, tables_dir, job: str) -> Cursor:
    row = read_table(spark, tables_dir, "sync_jobs").where(F.col("table_name") == job) \
        .select("last_synced_at", "last_record_id").first()
    if row is None or row["last_synced_at"] is None:
        raise ValueError(f"job {job!r} has no stored cursor")
    return Cursor(row["last_synced_at"], row["last_record_id"])


def missed_behind_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verified changes at or behind job booth_voter's cursor that never reached the copy."""
    cursor = _stored_cursor(spark, tables_dir, "booth_voter")
    return quality.missed_behind_cursor(_source(spark, tables_dir), _replica(spark, tables_dir),
                                        VOTER_KEY, VOTER_WM, VOTER_FILTERS, cursor)


MISSED_BEHIND_CURSOR_SQL = f"""
WITH {QUALIFYING_CTE},
c AS (SELECT last_synced_at AS ts, last_record_id AS k FROM sync_jobs WHERE table_name = 'booth_voter')
SELECT q.id, q.updated_at, p.updated_at AS replica_updated_at
FROM q CROSS JOIN c LEFT JOIN booth_voter_replica p ON q.id = p.id
WHERE (q.updated_at < c.ts OR (q.updated_at = c.ts AND q.id <= c.k))
  AND q.updated_at IS DISTINCT FROM p.updated_at
"""


def filter_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy rows whose source row no longer passes the job filter."""
    return quality.filter_drift(_source(spark, tables_dir), _replica(spark, tables_dir), VOTER_KEY,
                                VOTER_FILTERS, ["sir_verified"])


FILTER_DRIFT_SQL = """
SELECT p.id, p.sir_verified AS replica_sir_verified, s.sir_verified AS source_sir_verified
FROM booth_voter_replica p JOIN booth_voter s ON p.id = s.id
WHERE NOT coalesce(s.sir_verified = 1, false)
"""


def booth_count_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booth: qualifying source rows against copy rows."""
    src = quality.qualifying(_source(spark, tables_dir), VOTER_WM, VOTER_FILTERS)
    return quality.group_count_compare(src, _replica(spark, tables_dir), "booth_id")


BOOTH_COUNT_COMPARE_SQL = f"""
WITH {QUALIFYING_CTE},
a AS (SELECT booth_id, count(*) AS n FROM q GROUP BY 1),
b AS (SELECT booth_id, count(*) AS n FROM booth_voter_replica GROUP BY 1)
SELECT CASE WHEN a.n IS NOT NULL THEN a.booth_id ELSE b.booth_id END AS booth_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS source_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS replica_rows,
       CAST(coalesce(a.n, 0) - coalesce(b.n, 0) AS BIGINT) AS diff
FROM a FULL OUTER JOIN b ON a.booth_id IS NOT DISTINCT FROM b.booth_id
"""


def validated_voters(spark: SparkSession, tables_dir: str, side_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` voter rows.

    Quarantined rows are written, whole and with their reason, to the side table ``side_dir``
    (default: a new folder). Clean rows are passed on unchanged, without a copy of them.
    """
    clean, bad = quality.split_quarantine(_source(spark, tables_dir))
    bad.write.parquet(side_dir := side_dir or fresh_dir(spark, "quarantine"))
    return clean, spark.read.schema(bad.schema).parquet(side_dir)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter rows a job cannot copy or key safely, with the first rule each breaks, from the side table."""
    return validated_voters(spark, tables_dir)[1].select("id", "reason")


QUARANTINE_BAD_ROWS_SQL = """
SELECT id, CASE WHEN updated_at IS NULL THEN 'null_updated_at'
                WHEN updated_at < created_at THEN 'updated_before_created'
                WHEN NOT regexp_full_match(id, '[0-9A-Z]{26}') THEN 'key_not_canonical'
                WHEN sir_verified IS NOT NULL AND sir_verified NOT IN (0, 1) THEN 'bad_verified_flag' END AS reason
FROM booth_voter
WHERE updated_at IS NULL OR updated_at < created_at OR NOT regexp_full_match(id, '[0-9A-Z]{26}')
   OR (sir_verified IS NOT NULL AND sir_verified NOT IN (0, 1))
"""


def replica_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booth: newest verified change in the roll and in the copy, the lag and the rows behind."""
    return quality.group_freshness(_source(spark, tables_dir), _replica(spark, tables_dir),
                                   VOTER_KEY, VOTER_WM, "booth_id", VOTER_FILTERS)


REPLICA_FRESHNESS_SQL = f"""
WITH {QUALIFYING_CTE},
s AS (SELECT booth_id AS g, max(updated_at) AS source_latest FROM q GROUP BY 1),
r AS (SELECT booth_id AS g, max(updated_at) AS replica_latest FROM booth_voter_replica GROUP BY 1),
p AS (SELECT q.booth_id AS g, count(*) AS n FROM q LEFT JOIN booth_voter_replica c ON q.id = c.id
      WHERE c.id IS NULL OR c.updated_at IS NULL OR c.updated_at < q.updated_at GROUP BY 1),
j AS (SELECT coalesce(s.g, r.g) AS booth_id, s.source_latest, r.replica_latest
      FROM s FULL OUTER JOIN r ON s.g IS NOT DISTINCT FROM r.g)
SELECT j.booth_id, j.source_latest, j.replica_latest,
       CAST(floor((epoch_us(j.source_latest) - epoch_us(j.replica_latest)) / 1000000) AS BIGINT) AS lag_seconds,
       CAST(coalesce(p.n, 0) AS BIGINT) AS pending_rows
FROM j LEFT JOIN p ON j.booth_id IS NOT DISTINCT FROM p.g
"""
