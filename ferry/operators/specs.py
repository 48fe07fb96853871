"""Job-spec normalization and validation, as DataFrame operations over the spec table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.spec import (DEFAULT_BACKOFF_MULTIPLIER, DEFAULT_MAX_POLL_INTERVAL,
                        DEFAULT_NO_DATA_THRESHOLD)

SPEC_COLUMNS = [
    "table_name", "source_name", "source_table", "dest_table", "enabled", "watermark_column",
    "primary_key", "columns", "filters", "batch_size", "poll_interval", "no_data_threshold",
    "backoff_multiplier", "max_poll_interval",
]

# Each rule is (description, predicate that must hold after defaults).
SPEC_RULES: list[tuple[str, str]] = [
    ("batch_size >= 1", "batch_size >= 1"),
    ("poll_interval >= 1", "poll_interval >= 1"),
    ("no_data_threshold >= 0", "no_data_threshold >= 0"),
    ("backoff_multiplier >= 1", "backoff_multiplier >= 1"),
    ("max_poll_interval >= 1", "max_poll_interval >= 1"),
]


def _non_blank(items: Column) -> Column:
    """Drop NULL entries and entries that are empty after trimming white space."""
    return F.filter(items, lambda f: f.isNotNull() & f.rlike(r"\S"))


def normalize_specs(jobs: DataFrame) -> DataFrame:
    """Specs with defaults applied: lists never NULL, blank filters dropped, NULL settings defaulted.

    An empty column list means every column. A stored threshold of 0 stays 0.
    The stored time-zone offset is never applied, so it is dropped.
    """
    empty = F.array().cast("array<string>")
    return jobs.select(
        "table_name", "source_name", "source_table", "dest_table", "enabled", "watermark_column",
        "primary_key",
        F.coalesce(F.col("columns"), empty).alias("columns"),
        _non_blank(F.coalesce(F.col("filters"), empty)).alias("filters"),
        "batch_size", "poll_interval",
        F.coalesce(F.col("no_data_threshold"), F.lit(DEFAULT_NO_DATA_THRESHOLD)).cast("int").alias("no_data_threshold"),
        F.coalesce(F.col("backoff_multiplier"), F.lit(DEFAULT_BACKOFF_MULTIPLIER)).cast("int").alias("backoff_multiplier"),
        F.coalesce(F.col("max_poll_interval"), F.lit(DEFAULT_MAX_POLL_INTERVAL)).cast("int").alias("max_poll_interval"),
        *[c for c in ("last_synced_at", "last_record_id") if c in jobs.columns],
    )


def _broken_rules(normalized: DataFrame) -> Column:
    checks = [F.when(~F.coalesce(F.expr(pred), F.lit(False)), F.lit(name)) for name, pred in SPEC_RULES]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def load_job_specs(jobs: DataFrame) -> DataFrame:
    """Normalized specs with ``valid`` telling whether all setting bounds hold."""
    n = normalize_specs(jobs)
    return n.withColumn("valid", F.size(_broken_rules(n)) == 0).select(*SPEC_COLUMNS, "valid")


def split_specs(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rejected specs carry ``broken_rules``, the bounds they violate."""
    n = normalize_specs(jobs).withColumn("broken_rules", _broken_rules(normalize_specs(jobs)))
    valid = n.where(F.size("broken_rules") == 0).drop("broken_rules")
    rejected = n.where(F.size("broken_rules") > 0)
    return valid, rejected


def source_columns_frame(spark: SparkSession, schemas: Mapping[str, Sequence[str]]) -> DataFrame:
    """``(source_table, source_columns)`` rows from the column names of each readable source."""
    rows = [(table, list(cols)) for table, cols in schemas.items()]
    return spark.createDataFrame(rows, "source_table string, source_columns array<string>")


def validate_spec_columns(jobs: DataFrame, source_columns: DataFrame) -> DataFrame:
    """Check each job's listed columns against its source table's columns.

    ``missing_columns`` are the distinct listed names absent from the source,
    compared exactly and sorted; ``key_listed`` is true when every column is
    copied or the key is listed.
    """
    listed = F.coalesce(F.col("columns"), F.array().cast("array<string>"))
    joined = jobs.join(source_columns, on="source_table", how="inner")
    missing = F.array_sort(F.array_distinct(
        F.filter(listed, lambda c: ~F.array_contains(F.col("source_columns"), c))))
    key_listed = (F.size(listed) == 0) | F.array_contains(listed, F.col("primary_key"))
    return joined.select(
        "table_name",
        missing.alias("missing_columns"),
        F.coalesce(key_listed, F.lit(False)).alias("key_listed"),
    ).withColumn("valid", (F.size("missing_columns") == 0) & F.col("key_listed"))
