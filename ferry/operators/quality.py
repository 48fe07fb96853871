"""Source/destination checks: reconciliation, rows a cursor cannot reach, bad rows.

Every check compares keys by exact bytes unless it says otherwise, and treats
a filter that evaluates to NULL as not passing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.keyset import at_or_before_cursor, quoted
from ferry.functions.text import is_canonical_key, loose_key
from ferry.operators.extract import apply_filters
from ferry.spec import Cursor


def passes(filters: Sequence[str | None]) -> Column:
    """True only where every non-blank filter is true (NULL counts as false)."""
    cond = F.lit(True)
    for text in filters:
        if text is not None and text.strip():
            cond = cond & F.coalesce(F.expr(text), F.lit(False))
    return cond


def qualifying(source: DataFrame, wm: str, filters: Sequence[str | None]) -> DataFrame:
    """Rows a job can ever copy: change timestamp present and every filter true."""
    return apply_filters(source.where(quoted(wm).isNotNull()), filters)


def rows_differ(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when any of ``columns`` differs between the two aliases, NULLs equal to NULLs."""
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`"))
    return ~same


def reconcile_replica(source: DataFrame, replica: DataFrame, key: str, wm: str,
                      filters: Sequence[str | None]) -> DataFrame:
    """Row-level differences between a source and its copy, one row per reported key.

    ``missing``: a qualifying source key absent from the copy. ``extra``: a copy
    key absent from the source. ``stale``: in both, qualifying, values differ.
    ``drift``: in both, not qualifying, values differ.
    """
    cols = [c for c in replica.columns if c in source.columns]
    ok = (quoted(wm).isNotNull() & passes(filters))
    s = source.select(*[quoted(c) for c in cols], ok.alias("_ferry_ok")).alias("s")
    r = replica.select(*[quoted(c) for c in cols]).alias("r")
    joined = s.join(r, F.col(f"s.`{key}`") == F.col(f"r.`{key}`"), "full_outer")
    in_s, in_r = F.col(f"s.`{key}`").isNotNull(), F.col(f"r.`{key}`").isNotNull()
    differ = rows_differ("s", "r", cols)
    state = (
        F.when(in_s & ~in_r & F.col("_ferry_ok"), "missing")
        .when(in_r & ~in_s, "extra")
        .when(in_s & in_r & F.col("_ferry_ok") & differ, "stale")
        .when(in_s & in_r & ~F.col("_ferry_ok") & differ, "drift")
    )
    return joined.select(F.coalesce(F.col(f"s.`{key}`"), F.col(f"r.`{key}`")).alias(key),
                         state.alias("state")).where(F.col("state").isNotNull())


def missed_behind_cursor(source: DataFrame, replica: DataFrame, key: str, wm: str,
                         filters: Sequence[str | None], cursor: Cursor) -> DataFrame:
    """Qualifying source rows at or behind the cursor whose change never reached the copy.

    Batch polling only reads ahead of the cursor, so these rows (late commits,
    same-second updates to lower keys) stay missing until a full reload.
    """
    behind = qualifying(source, wm, filters)
    behind = behind.where(at_or_before_cursor(behind, wm, key, cursor)).select(quoted(key), quoted(wm))
    copy = replica.select(quoted(key), quoted(wm).alias(f"replica_{wm}"))
    joined = behind.join(copy, on=key, how="left")
    return joined.where(~F.col(wm).eqNullSafe(F.col(f"replica_{wm}"))).select(
        key, wm, f"replica_{wm}")


def filter_drift(source: DataFrame, replica: DataFrame, key: str,
                 filters: Sequence[str | None], compare: Sequence[str]) -> DataFrame:
    """Copy rows whose source row no longer passes the job filter; replication never removes them."""
    s = source.where(~passes(filters)).select(quoted(key), *[quoted(c).alias(f"source_{c}") for c in compare])
    r = replica.select(quoted(key), *[quoted(c).alias(f"replica_{c}") for c in compare])
    out = r.join(s, on=key, how="inner")
    return out.select(key, *[f"replica_{c}" for c in compare], *[f"source_{c}" for c in compare])


def group_count_compare(source: DataFrame, replica: DataFrame, group: str) -> DataFrame:
    """Per group value: source rows against copy rows; NULL is its own group."""
    s = source.groupBy(quoted(group).alias("_g")).agg(F.count(F.lit(1)).alias("source_rows"))
    r = replica.groupBy(quoted(group).alias("_g2")).agg(F.count(F.lit(1)).alias("replica_rows"))
    joined = s.join(r, s["_g"].eqNullSafe(r["_g2"]), "full_outer")
    src = F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint")
    rep = F.coalesce(F.col("replica_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.when(F.col("source_rows").isNotNull(), F.col("_g")).otherwise(F.col("_g2")).alias(group),
        src.alias("source_rows"), rep.alias("replica_rows"), (src - rep).alias("diff"))


def group_freshness(source: DataFrame, replica: DataFrame, key: str, wm: str, group: str,
                    filters: Sequence[str | None]) -> DataFrame:
    """Per group: newest qualifying source change, newest copy change, the lag and the rows behind.

    ``pending_rows`` counts qualifying source rows that the copy lacks or
    holds with an older (or NULL) change time. Both sides are aggregated per
    group before the group join; only the row-level pending check joins on
    the key.
    """
    q = qualifying(source, wm, filters).select(quoted(key).alias("_k"), quoted(group).alias("_g"),
                                               quoted(wm).alias("_w"))
    r = replica.select(quoted(key).alias("_k"), quoted(wm).alias("_rw"))
    behind = (q.join(r, on="_k", how="left")
              .where(F.col("_rw").isNull() | (F.col("_rw") < F.col("_w"))))
    src = q.groupBy("_g").agg(F.max("_w").alias("source_latest"))
    pend = behind.groupBy(F.col("_g").alias("_pg")).agg(F.count(F.lit(1)).alias("_pending"))
    rep = replica.groupBy(quoted(group).alias("_g2")).agg(F.max(quoted(wm)).alias("replica_latest"))
    joined = (src.join(rep, src["_g"].eqNullSafe(rep["_g2"]), "full_outer")
              .withColumn("_gk", F.coalesce(F.col("_g"), F.col("_g2")))
              .withColumn("_gnull", F.col("_g").isNull() & F.col("_g2").isNull()))
    out = joined.join(pend, joined["_gk"].eqNullSafe(pend["_pg"]), "left")
    out = out.select(
        F.col("_gk").alias(group),
        F.col("source_latest").cast("timestamp_ntz").alias("source_latest"),
        F.col("replica_latest").cast("timestamp_ntz").alias("replica_latest"),
        F.coalesce(F.col("_pending"), F.lit(0)).cast("bigint").alias("pending_rows"),
    )
    # On timestamp_ntz the difference does not depend on the session time zone.
    lag = F.expr("timestampdiff(MICROSECOND, replica_latest, source_latest)")
    return out.select(group, "source_latest", "replica_latest",
                      F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"), "pending_rows")


# Row rules checked before replication, in order; a row reports the first it breaks.
def quarantine_reasons(key: str = "id", wm: str = "updated_at", created: str = "created_at",
                       flag: str = "sir_verified") -> list[tuple[str, Column]]:
    return [
        ("null_updated_at", quoted(wm).isNull()),
        ("updated_before_created", quoted(wm) < quoted(created)),
        ("key_not_canonical", ~F.coalesce(is_canonical_key(quoted(key)), F.lit(False))),
        ("bad_verified_flag", quoted(flag).isNotNull() & ~quoted(flag).isin(0, 1)),
    ]


def with_quarantine_reason(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Add ``reason``: the first rule the row breaks, or NULL."""
    rules = rules or quarantine_reasons()
    reason = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return df.withColumn("reason", reason)


def split_quarantine(df: DataFrame, rules: list[tuple[str, Column]] | None = None
                     ) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: clean rows unchanged, quarantined rows with their reason."""
    tagged = with_quarantine_reason(df, rules)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def loose_key_conflicts(source: DataFrame, key: str) -> DataFrame:
    """Keys distinct as bytes but equal once trailing spaces and letter case are ignored."""
    ids = source.select(quoted(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (
        ids.groupBy(loose_key(F.col("_k")).alias("norm_key"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_ids"), F.array_sort(F.collect_list("_k")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def timestamp_tie_groups(source: DataFrame, wm: str, page: int = 500) -> DataFrame:
    """Change timestamps held by two or more rows, with the pages of ``page`` rows they span."""
    return (
        source.where(quoted(wm).isNotNull())
        .groupBy(quoted(wm).alias(wm))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .withColumn(f"pages_{page}", F.ceil(F.col("n_rows") / F.lit(page)).cast("bigint"))
    )


def progress(rows: DataFrame, nested: Sequence[str], levels: Sequence[str], verified: Column) -> DataFrame:
    """Entries, verified ones, and their distinct voters and verifiers at each level of nested groups.

    ``levels`` names the groupings by none, one, two, ... of the ``nested`` columns; unused columns are null. Each distinct
    count is an aggregate of its own keys, so no task holds all voters of a large group.
    """
    done = F.coalesce(verified, F.lit(False))
    marked = rows.select(*nested, done.alias("done"), F.when(done, F.col("voter_id")).alias("voter"),
                         F.when(done, F.col("sir_verified_by")).alias("verifier"), F.when(done, F.col("updated_at")).alias("at"))
    sets = [[F.col(c) for c in nested[:n]] for n in range(len(levels))]
    # The grouping id has a 1 for each unused column, so it tells a level from a group of null ids.
    level = F.element_at(F.array(*map(F.lit, levels)), F.lit(len(levels)) - F.bit_count(F.col("unused")).cast("int"))
    counted = marked.groupingSets(sets, *nested).agg(
        F.grouping_id().alias("unused"), F.count("*").alias("n_entries"), F.count_if("done").alias("n_verified"),
        F.count_distinct("voter").alias("n_voters"), F.count_distinct("verifier").alias("n_verifiers"),
        F.max("at").alias("last_verified_at"))
    return counted.select(level.alias("level"), *nested, "n_entries", "n_verified", "n_voters", "n_verifiers", "last_verified_at")
