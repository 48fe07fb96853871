"""Compare a copy with its source by digests, so that only the parts that differ are joined row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.keyset import quoted
from ferry.operators.quality import rows_differ

#: Rows in one part, about; a part with a single difference is compared as a whole.
ROWS_PER_PART = 2_000
MOST_PARTS = 100_000


def part_of(key: str, n_parts: int) -> Column:
    return F.pmod(F.xxhash64(quoted(key)), F.lit(n_parts)).cast("int").alias("part")


def differing_parts(wanted: DataFrame, copy: DataFrame, key: str, columns: Sequence[str], n_parts: int) -> DataFrame:
    """The numbers of those parts of the keys in which the two tables differ.

    A part's digest has its number of rows and the sums of two hashes of them, so it takes one pass in any order.
    """

    def digests(table: DataFrame, name: str) -> DataFrame:
        row = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")) for c in columns]
        hashes = [F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)") for seed in (1, 2)]
        return table.groupBy(part_of(key, n_parts)).agg(F.struct(F.count("*"), *map(F.sum, hashes)).alias(name))

    both = digests(wanted, "a").join(digests(copy, "b"), "part", "full_outer")
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select("part")


def row_actions(wanted: DataFrame, copy: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """What turns ``copy`` into ``wanted``: each row that is ``added``, ``updated``, ``removed`` or ``kept``, as ``action``.

    A removed row has the copy's values. Keys must be unique on both sides.
    """
    joined = wanted.select(*map(quoted, columns)).alias("w").join(
        copy.select(*map(quoted, columns)).alias("c"), F.col(f"w.`{key}`") == F.col(f"c.`{key}`"), "full_outer")
    missing, extra = F.col(f"c.`{key}`").isNull(), F.col(f"w.`{key}`").isNull()
    action = (F.when(missing, "added").when(extra, "removed").when(rows_differ("w", "c", columns), "updated").otherwise("kept"))
    return joined.select(*[F.when(extra, F.col(f"c.`{c}`")).otherwise(F.col(f"w.`{c}`")).alias(c) for c in columns],
                         action.alias("action"))
