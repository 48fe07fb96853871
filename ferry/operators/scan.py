"""Running totals over an ordered group without putting a group in one task.

A window ``PARTITION BY g ORDER BY o`` sends every row of a group to one task,
so one busy job (or one hot key) becomes a straggler. Here each group is cut
into contiguous ranges of its order instead:

1. ``repartitionByRange`` on ``(group, order)`` gives balanced partitions in
   which every group occupies a contiguous run; the partition id is the range
   ("chunk") id, so chunks of a group ascend with the order.
2. A window partitioned by ``(group, chunk)`` gives running values inside
   each chunk; each such window partition is one bounded range.
3. Only the first and the last group of a chunk can go on in another one. Their totals, at most
   two rows per chunk, are combined with a window over the chunks of each group into the offset
   each chunk starts from.
4. Joining these few offsets back (by broadcast) gives the running value of every row.

Range bounds are sampled, so the tagged rows are checkpointed to the
session's checkpoint folder before both branches read them; the chunk ids
then agree, and survive the loss of an executor. Sums are plain prefix sums; maxima can be taken over the rows
strictly before each row (``exclusive_maxes``), which gives "previous value"
lookups for non-decreasing columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import checkpoint_root, shuffle_partitions

_CHUNK = "_ferry_chunk"


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sums: Mapping[str, Column] | None = None,
    exclusive_maxes: Mapping[str, Column] | None = None,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add running sums (inclusive) and running maxima over earlier rows (exclusive).

    ``sums`` maps output names to numeric expressions; each output is the sum
    of the expression over the rows of the group up to and including the row.
    ``exclusive_maxes`` maps output names to expressions; each output is the
    greatest value over the rows strictly before the row (NULL for the first).
    ``order_cols`` must order the rows of a group totally.
    """
    sums = dict(sums or {})
    maxes = dict(exclusive_maxes or {})
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_chunks or shuffle_partitions(spark)
    groups = list(group_cols)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]

    value_cols = {f"_ferry_s_{k}": v for k, v in sums.items()}
    value_cols.update({f"_ferry_m_{k}": v for k, v in maxes.items()})
    # Range bounds come from sampling, so the tagged rows are written out once:
    # both branches below must see the same chunk ids, and a lost executor
    # must not re-sample them.
    tagged = (
        df.withColumns(value_cols)
        .repartitionByRange(n, *[F.col(g) for g in groups], *order)
        .withColumn(_CHUNK, F.spark_partition_id())
        .checkpoint(eager=True)
    )

    in_chunk = Window.partitionBy(*groups, _CHUNK).orderBy(*order)
    upto_row = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_row = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    inner = tagged.withColumns(
        {**{f"_ferry_is_{k}": F.sum(f"_ferry_s_{k}").over(upto_row) for k in sums},
         **{f"_ferry_im_{k}": F.max(f"_ferry_m_{k}").over(before_row) for k in maxes}}
    )

    crossing = tagged
    if groups:
        group = F.struct(*groups)
        ends = tagged.groupBy(_CHUNK).agg(F.array(F.min(group), F.max(group)).alias("ends")).select(F.inline("ends")).distinct()
        ends = ends.toDF(*[f"_ferry_end_{i}" for i in range(len(groups))])
        crossing = tagged.join(F.broadcast(ends), [tagged[c].eqNullSafe(ends[f"_ferry_end_{i}"]) for i, c in enumerate(groups)],
                               "left_semi")
    chunk_totals = crossing.groupBy(*groups, _CHUNK).agg(
        *[F.sum(f"_ferry_s_{k}").alias(f"_ferry_ts_{k}") for k in sums],
        *[F.max(f"_ferry_m_{k}").alias(f"_ferry_tm_{k}") for k in maxes],
        F.count(F.lit(1)).alias("_ferry_rows"),
    )
    earlier_chunks = Window.partitionBy(*groups).orderBy(_CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = chunk_totals.select(
        *groups,
        _CHUNK,
        *[F.coalesce(F.sum(f"_ferry_ts_{k}").over(earlier_chunks), F.lit(0)).alias(f"_ferry_os_{k}")
          for k in sums],
        *[F.max(f"_ferry_tm_{k}").over(earlier_chunks).alias(f"_ferry_om_{k}") for k in maxes],
    )

    # NULL is a group like any other, so the columns are compared null-safely.
    keys = [*groups, _CHUNK]
    renamed = offsets.withColumnsRenamed({c: f"_ferry_key_{i}" for i, c in enumerate(keys)})
    same = [inner[c].eqNullSafe(renamed[f"_ferry_key_{i}"]) for i, c in enumerate(keys)]
    joined = inner.join(F.broadcast(renamed), on=same, how="left")
    out = joined.withColumns(
        {**{k: F.coalesce(F.col(f"_ferry_os_{k}"), F.lit(0)) + F.col(f"_ferry_is_{k}") for k in sums},
         **{k: F.greatest(F.col(f"_ferry_om_{k}"), F.col(f"_ferry_im_{k}")) for k in maxes}}
    )
    helper = [c for c in out.columns if c.startswith("_ferry_")]
    return out.drop(*helper)


def global_row_number(df: DataFrame, order_cols: Sequence[str | Column], name: str = "rank",
                      num_chunks: int | None = None) -> DataFrame:
    """1-based position of every row in ``order_cols`` order, without a one-partition window."""
    return running_totals(df, [], order_cols, sums={name: F.lit(1).cast("bigint")},
                          num_chunks=num_chunks)
