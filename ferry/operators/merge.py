"""Keyed merges of a delta into a destination.

``upsert`` inserts new keys and overwrites the listed columns of existing
keys, even with NULL; unlisted columns keep their value on update and take
their default on insert. ``insert_ignore`` adds only absent keys. Both are
idempotent: applying the same delta twice equals applying it once.

The destination is scanned with a left join against the delta, and its keys
are semi-joined against the delta keys to find which delta keys are new, so
when the delta is small (the usual poll) Spark's size-checked broadcast of
the delta keeps the destination from being shuffled or broadcast at all.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferry.functions.keyset import quoted

_NEW = "_ferry_new"


def _prefixed(name: str) -> str:
    return f"_ferry_n_{name}"


def default_column(name: str, schema: StructType, defaults: Mapping[str, Any] | None) -> Column:
    """The insert value of an unlisted column: its default, else NULL, in the column's type."""
    dtype = schema[name].dataType
    value = (defaults or {}).get(name)
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, Column):
        return value.cast(dtype)
    return F.lit(value).cast(dtype)


def existing_keys(dest: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The delta keys (one column of ``keys``) that ``dest`` holds, as column ``_ferry_k``.

    The destination is semi-joined against the delta keys, so the side Spark
    may broadcast is the delta, never the destination; the result is no
    larger than the delta, and the anti join that finds new keys then joins
    two delta-sized inputs.
    """
    k = keys.columns[0]
    return (dest.select(quoted(key).alias("_ferry_k"))
            .join(keys, F.col("_ferry_k") == F.col(k), "left_semi"))


def upsert(dest: DataFrame, delta: DataFrame, key: str, columns: Sequence[str] | None = None,
           defaults: Mapping[str, Any] | None = None, newer_only: Sequence[str] = ()) -> DataFrame:
    """Merge ``delta`` into ``dest`` by ``key``.

    ``columns`` lists the delta columns written (the key included); ``None``
    means every delta column. Matched keys take the listed values, NULLs
    included; other columns keep the destination's values. New keys get the
    listed values and ``defaults`` (else NULL) elsewhere. With ``newer_only``
    naming the change-timestamp column and any columns that decide between equal
    timestamps, a matched row is replaced only when its stored values, compared in
    that order, are not greater than the delta's; a stored NULL counts as least. Delta keys
    must be unique (see :func:`latest_per_key`); NULL keys are never written.
    """
    listed = list(columns) if columns else list(delta.columns)
    if key not in listed:
        listed = [key] + listed
    schema = dest.schema
    unknown = [c for c in listed if c not in schema.names]
    if unknown:
        raise ValueError(f"delta columns not in destination: {unknown}")

    incoming = delta.where(quoted(key).isNotNull()).select(
        *[quoted(c).cast(schema[c].dataType).alias(_prefixed(c)) for c in listed],
        F.lit(True).alias(_NEW),
    )
    joined = dest.join(incoming, quoted(key) == F.col(_prefixed(key)), "left")
    take_new = F.col(_NEW).isNotNull()
    if newer_only:
        # Structs compare field by field, NULL first.
        stored = F.struct(*[quoted(c).alias(c) for c in newer_only])
        take_new = take_new & (F.struct(*[F.col(_prefixed(c)).alias(c) for c in newer_only]) >= stored)
    kept = joined.select(*[
        F.when(take_new, F.col(_prefixed(c))).otherwise(quoted(c)).alias(c)
        if c in listed and c != key else quoted(c)
        for c in schema.names
    ])

    matched = existing_keys(dest, incoming.select(F.col(_prefixed(key))), key)
    added = incoming.join(matched, F.col(_prefixed(key)) == F.col("_ferry_k"), "left_anti").select(*[
        F.col(_prefixed(c)).alias(c) if c in listed else default_column(c, schema, defaults).alias(c)
        for c in schema.names
    ])
    return kept.unionByName(added)


def upsert_in_steps(dest: DataFrame, delta: DataFrame, key: str, step: str,
                    defaults: Mapping[str, Any] | None = None, since: Mapping[str, int] | None = None) -> DataFrame:
    """The rows that upserts of the same ``delta`` rows change in ``dest``, each with the ``step`` that changes it.

    In ``delta``, ``step`` is a struct with the number of the first upsert that writes a column of the row
    (NULL: none does), by column. A row comes once for every upsert that writes more of it than those before, so
    at most once per column however many upserts there are. Columns not written yet keep the destination's value. In new
    rows they take their default if the destination had them when the row was added: ``since`` names the
    upserts that brought new columns.
    """
    schema, since = dest.schema, since or {}
    stored = dest.select(*[quoted(c).alias(_prefixed(c)) for c in schema.names if c != step], F.lit(True).alias(_NEW))
    rows = delta.where(quoted(key).isNotNull()).join(stored, quoted(key) == F.col(_prefixed(key)), "left")
    first = {c: F.col(step).getField(c) for c in delta.columns if c != step}
    rows = rows.withColumn("_ferry_at", F.explode(F.array_distinct(F.array_compact(F.array(*first.values())))))

    def value(c: str) -> Column:
        before = F.when(F.col(_NEW), F.col(_prefixed(c))).when(first[key] >= since.get(c, 0), default_column(c, schema, defaults))
        if c in first:
            return F.when(first[c] <= F.col("_ferry_at"), quoted(c).cast(schema[c].dataType)).otherwise(before)
        return before

    return rows.select(*[value(c).alias(c) for c in schema.names if c != step], F.col("_ferry_at").cast("bigint").alias(step))


def insert_ignore(dest: DataFrame, delta: DataFrame, key: str,
                  defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Add the delta keys that ``dest`` lacks, once each; existing rows stay as they are.

    New rows carry only the key; other columns take ``defaults`` (else NULL).
    """
    schema = dest.schema
    keys = delta.where(quoted(key).isNotNull()).select(quoted(key).cast(schema[key].dataType).alias(key)).distinct()
    matched = existing_keys(dest, keys, key)
    new_keys = keys.join(matched, F.col(key) == F.col("_ferry_k"), "left_anti")
    added = new_keys.select(*[
        quoted(c) if c == key else default_column(c, schema, defaults).alias(c) for c in schema.names
    ])
    return dest.unionByName(added)


def latest_per_key(changes: DataFrame, key: str, order: Sequence[str],
                   values: Sequence[str] | None = None) -> DataFrame:
    """The net effect of applying changes in ``order``: the last version of each key.

    A ``max_by`` aggregate, so it combines partially before the shuffle and a
    key with many versions does not load one task with all of them.
    """
    vals = list(values) if values is not None else [c for c in changes.columns if c != key]
    version = F.struct(*[quoted(c) for c in vals])
    # Versions equal in ``order`` are normally exact repeats; if they are not,
    # the greater value wins so the choice never depends on arrival order.
    return (
        changes.where(quoted(key).isNotNull())
        .groupBy(quoted(key).alias(key))
        .agg(F.max_by(version, F.struct(*[quoted(c) for c in order], version)).alias("_ferry_v"))
        .select(key, *[F.col("_ferry_v")[c].alias(c) for c in vals])
    )


def merge_counts(dest: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """How a merge changes ``dest``: keys updated, inserted and untouched, and the total after.

    Works on the key columns only; a key counts as updated even if its values are equal.
    """
    delta_keys = delta.where(quoted(key).isNotNull()).select(quoted(key).alias("k")).distinct() \
        .withColumn("_in_delta", F.lit(True))
    dest_keys = dest.select(quoted(key).alias("k")).withColumn("_in_dest", F.lit(True))
    both = dest_keys.join(delta_keys, on="k", how="full_outer")
    d, e = F.col("_in_delta").isNotNull(), F.col("_in_dest").isNotNull()
    return both.agg(
        F.count_if(d & e).cast("bigint").alias("updated"),
        F.count_if(d & ~e).cast("bigint").alias("inserted"),
        F.count_if(e & ~d).cast("bigint").alias("untouched"),
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
    )


def collated_upsert(dest: DataFrame, delta: DataFrame, key: str, order: Sequence[str],
                    collation: str = "UNICODE_CI_AI_RTRIM") -> DataFrame:
    """Upsert where keys compare under ``collation``, as a collated source database does.

    Delta rows apply one at a time in ``order``. The last delta row of a
    collated key supplies the values; matching destination rows keep their
    stored key spelling. A collated key absent from the destination is added
    with the spelling of its first delta row. Grouping and joining on the
    collated key are Spark's own collation-aware operations.
    """
    others = [c for c in dest.columns if c != key]
    ordering = F.struct(*[quoted(c) for c in order])
    winners = (
        delta.where(quoted(key).isNotNull())
        .withColumn("_ferry_ck", F.collate(quoted(key), collation))
        .groupBy("_ferry_ck")
        .agg(F.min_by(quoted(key), ordering).alias("_ferry_first"),
             F.max_by(F.struct(*[quoted(c) for c in others]), ordering).alias("_ferry_v"))
    )
    stored = dest.withColumn("_ferry_ck", F.collate(quoted(key), collation))
    joined = stored.join(winners, on="_ferry_ck", how="left")
    kept = joined.select(
        quoted(key),
        *[F.when(F.col("_ferry_first").isNotNull(), F.col("_ferry_v")[c]).otherwise(quoted(c)).alias(c)
          for c in others],
    )
    # The keys found in both are at most as many as the delta's, so the destination is never the side that is held.
    matched = stored.select("_ferry_ck").join(winners.select("_ferry_ck"), on="_ferry_ck", how="left_semi").distinct()
    added = winners.join(matched, on="_ferry_ck", how="left_anti").select(
        F.col("_ferry_first").alias(key), *[F.col("_ferry_v")[c].alias(c) for c in others]
    )
    schema = dest.schema
    return kept.unionByName(added).select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in dest.columns])
