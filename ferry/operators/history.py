"""Every version of a record with the period in which it was valid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.keyset import quoted
from ferry.operators.scan import running_totals

FIRST_INSTANT = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def versions(changes: DataFrame, key: str, wm: str, order: Sequence[str]) -> DataFrame:
    """One row per key and change time: the greatest of the rows that share both, by ``order`` and then by all columns.

    Rows without a change time are left out. The choice does not depend on how the changes are split up before.
    """
    others = [c for c in changes.columns if c not in (key, wm)]
    row = F.struct(*map(quoted, others))
    return (changes.where(quoted(wm).isNotNull() & quoted(key).isNotNull()).groupBy(quoted(key).alias(key), quoted(wm).alias(wm))
            .agg(F.max(F.struct(*map(quoted, order), row.alias("row"))).alias("greatest")).select(key, wm, "greatest.row.*"))


def with_end(found: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Add ``end``, the next greater ``start`` of the same key, null for the newest version.

    A key may have any number of versions; its rows are spread over several tasks.
    """
    since = F.expr(f"timestampdiff(MICROSECOND, {FIRST_INSTANT}, `{start}`)")
    # From the newest version on, the greatest of the negated times met so far is that of the next newer version.
    numbered = running_totals(found, [key], [quoted(start).desc()], exclusive_maxes={"later": -since})
    return numbered.withColumn(end, F.expr(f"timestampadd(MICROSECOND, -later, {FIRST_INSTANT})")).drop("later")


def field_changes(periods: DataFrame, key: str, start: str, end: str, fields: Sequence[str]) -> DataFrame:
    """One row per field that differs between a version and the one before it.

    A version ends when the next one starts, so the two are found by an equal join, without ordering a key's versions.
    """
    before = periods.where(quoted(end).isNotNull()).select(
        quoted(key), quoted(end).alias("changed_at"), quoted(start).alias("previous_at"),
        F.struct(*[quoted(f).cast("string").alias(f) for f in fields]).alias("old"))
    after = periods.select(quoted(key), quoted(start).alias("changed_at"),
                           F.struct(*[quoted(f).cast("string").alias(f) for f in fields]).alias("new"))
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col("old")[f].alias("old_value"), F.col("new")[f].alias("new_value"))
                      for f in fields])
    return (before.join(after, [key, "changed_at"])
            .select(key, "changed_at", "previous_at", F.inline(F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"])))))
