"""Change-feed analytics: repeats, late versions, per-file manifests and volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.keyset import quoted
from ferry.operators.scan import running_totals


def dedupe_exact(feed: DataFrame) -> DataFrame:
    """Each distinct row once, comparing every column with NULLs equal.

    Rows re-sent in a later file differ in their arrival columns and stay.
    """
    return feed.distinct()


def late_versions(feed: DataFrame, key: str = "id", wm: str = "updated_at",
                  arrival: str = "arrived_at") -> DataFrame:
    """Versions that arrived after a newer version of the same key had arrived.

    Over distinct rows with a change timestamp, in arrival order per key,
    ``newer_<wm>`` is the greatest change timestamp among earlier arrivals; a
    version is late when that is strictly greater than its own. The running
    maximum is range-split, so a key with very many versions is not one task.
    """
    versions = feed.where(quoted(wm).isNotNull()).distinct()
    scanned = running_totals(versions, [key], [arrival, wm, "file_name"],
                             exclusive_maxes={f"newer_{wm}": F.col(wm)})
    return scanned.where(F.col(f"newer_{wm}") > F.col(wm)).select(
        key, arrival, wm, "file_name", f"newer_{wm}")


def file_manifest(feed: DataFrame, key: str = "id", wm: str = "updated_at",
                  arrival: str = "arrived_at") -> DataFrame:
    """Per received file: rows, distinct keys, arrival and change-time ranges, NULL change times."""
    return feed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.countDistinct(quoted(key)).cast("bigint").alias("n_ids"),
        F.min(arrival).alias("first_arrival"),
        F.max(arrival).alias("last_arrival"),
        F.min(wm).alias(f"min_{wm}"),
        F.max(wm).alias(f"max_{wm}"),
        F.count_if(quoted(wm).isNull()).cast("bigint").alias(f"null_{wm}"),
    )


def arrival_delay(feed: DataFrame, wm: str = "updated_at", arrival: str = "arrived_at",
                  late_after_s: int = 3600) -> DataFrame:
    """Per arrival day: how long distinct changes took to arrive after their change time.

    ``mean_delay_s`` and ``max_delay_s`` are seconds from change to arrival;
    ``n_late`` counts changes that arrived more than ``late_after_s`` seconds
    after their change time and ``n_early`` those stamped after their arrival
    (clock skew at the source). One partial aggregate per day.
    """
    delay_us = F.expr(f"timestampdiff(MICROSECOND, `{wm}`, `{arrival}`)")
    d = (feed.where(quoted(wm).isNotNull()).distinct()
         .select(F.to_date(quoted(arrival)).alias("day"), delay_us.alias("_us")))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_changes"),
        (F.avg("_us") / F.lit(1_000_000.0)).alias("mean_delay_s"),
        F.floor(F.max("_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
        F.count_if(F.col("_us") > F.lit(late_after_s * 1_000_000)).cast("bigint").alias("n_late"),
        F.count_if(F.col("_us") < 0).cast("bigint").alias("n_early"),
    )


def distinct_keys_per_day(feed: DataFrame, key: str = "id", day_of: str = "arrived_at",
                          log2_registers: int = 14) -> DataFrame:
    """Per arrival day: exact row count and a HyperLogLog estimate of distinct keys."""
    return feed.groupBy(F.to_date(day_of).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(quoted(key), F.lit(log2_registers))), F.lit(0))
        .cast("bigint").alias("approx_ids"),
    )


def heavy_hitters(feed: DataFrame, column: str, min_share: float = 0.02) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows, with their share.

    Counting is a partial aggregate (map-side combine), so the busiest value
    costs no more than any other. The total counts NULLs, which are never reported.
    """
    counts = feed.groupBy(quoted(column).alias(column)).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return (
        counts.where(F.col(column).isNotNull())
        .select(column, (F.col("_n") / total).cast("double").alias("share"))
        .where(F.col("share") >= min_share)
    )
