"""Bring a destination fully in line with its source, mending what polling never does."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.quality import qualifying
from ferry.operators.repair import MOST_PARTS, ROWS_PER_PART, differing_parts, part_of, row_actions
from ferry.plans.tables import VOTER_FILTERS, VOTER_KEY, VOTER_WM, read_table
from ferry.session import fresh_dir
from ferry.sources.store import VersionedTable


def repair(table: VersionedTable, source: DataFrame, key: str, wm: str, filters: Sequence[str], removed_dir: str) -> DataFrame:
    """Make ``table`` hold exactly the qualifying rows of ``source``; returns every row with what was done to it.

    Removed rows are appended to the Parquet folder ``removed_dir`` before the repaired version is published, as a
    whole. Stored cursors stay as they are. Only parts of the keys whose digests differ are compared row by row.
    """
    spark, before = source.sparkSession, table.read()
    columns = before.columns
    wanted = qualifying(source, wm, filters).select(*columns)
    n_parts = min(MOST_PARTS, 1 + before.count() // ROWS_PER_PART)
    parts = F.broadcast(differing_parts(wanted, before, key, columns, n_parts))

    def differing(rows: DataFrame, how: str) -> DataFrame:
        return rows.withColumn("part", part_of(key, n_parts)).join(parts, "part", how).drop("part")

    actions = row_actions(differing(wanted, "left_semi"), differing(before, "left_semi"), key, columns)
    actions.write.parquet(path := fresh_dir(spark, "repair"))
    actions = spark.read.parquet(path)
    changed = actions.where("action <> 'kept'")
    removed = actions.where("action = 'removed'").drop("action")

    def combined(stored: DataFrame, delta: DataFrame) -> DataFrame:
        return stored.join(delta.select(key), key, "left_anti").select(*columns).unionByName(
            delta.join(removed.select(key), key, "left_anti").select(*columns))

    same = differing(before, "left_anti").withColumn("action", F.lit("kept"))
    if not changed.isEmpty():
        removed.write.mode("append").parquet(removed_dir)
        table.merge(changed.drop("action"), key, combined)
    return same.unionByName(actions)


def repair_replica(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The destination copy of the voter roll repaired, each row with what was done to it."""
    work = fresh_dir(spark, "repair-replica")
    table = VersionedTable(spark, f"{work}/copy", new=True)
    table.create(read_table(spark, tables_dir, "booth_voter_replica"), VOTER_KEY)
    return repair(table, read_table(spark, tables_dir, "booth_voter"), VOTER_KEY, VOTER_WM, VOTER_FILTERS, f"{work}/removed")


REPAIR_REPLICA_SQL = """
WITH q AS (SELECT * FROM booth_voter WHERE updated_at IS NOT NULL AND sir_verified = 1)
SELECT q.*, CASE WHEN r.id IS NULL THEN 'added' WHEN q IS DISTINCT FROM r THEN 'updated' ELSE 'kept' END AS action
FROM q LEFT JOIN booth_voter_replica r ON r.id = q.id
UNION ALL
SELECT r.*, 'removed' FROM booth_voter_replica r ANTI JOIN q ON q.id = r.id
"""
