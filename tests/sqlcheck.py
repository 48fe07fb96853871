"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables.

The Spark result is written to Parquet first, so values Python's datetime
cannot hold (end-of-time stamps) are compared inside DuckDB, as a multiset
in both directions; doubles are rounded to 9 places.
"""

from __future__ import annotations

import glob
import os
import uuid

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _rounded(df: DataFrame) -> DataFrame:
    return df.select(*[F.round(F.col(f"`{f.name}`"), 9).alias(f.name)
                       if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def _rounded_sql(con, view: str) -> str:
    cols = con.execute(f"DESCRIBE {view}").fetchall()
    return "SELECT " + ", ".join(
        f'round("{c}", 9) AS "{c}"' if t in ("DOUBLE", "FLOAT") else f'"{c}"' for c, t, *_ in cols
    ) + f" FROM {view}"


def differences(df: DataFrame, sql: str, tables_dir: str, scratch: str) -> tuple[int, int, int, int, list, list]:
    """``(spark_rows, sql_rows, only_spark, only_sql, spark_cols, sql_cols)`` of a comparison."""
    out = os.path.join(scratch, uuid.uuid4().hex)
    _rounded(df).write.parquet(out)
    con = duckdb.connect()
    for f in glob.glob(os.path.join(tables_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    con.execute(f"CREATE TEMP VIEW s AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TEMP VIEW o AS {sql}")
    s_cols = [c[0] for c in con.execute("DESCRIBE s").fetchall()]
    o_cols = [c[0] for c in con.execute("DESCRIBE o").fetchall()]
    s, o = _rounded_sql(con, "s"), _rounded_sql(con, "o")
    only_s = con.execute(f"SELECT count(*) FROM (({s}) EXCEPT ALL ({o}))").fetchone()[0]
    only_o = con.execute(f"SELECT count(*) FROM (({o}) EXCEPT ALL ({s}))").fetchone()[0]
    n_s = con.execute("SELECT count(*) FROM s").fetchone()[0]
    n_o = con.execute("SELECT count(*) FROM o").fetchone()[0]
    con.close()
    return n_s, n_o, only_s, only_o, s_cols, o_cols


def assert_matches(df: DataFrame, sql: str, tables_dir: str, scratch: str) -> None:
    n_s, n_o, only_s, only_o, s_cols, o_cols = differences(df, sql, tables_dir, scratch)
    assert s_cols == o_cols, f"columns differ: {s_cols} vs {o_cols}"
    assert (only_s, only_o) == (0, 0), \
        f"{n_s} rows vs {n_o} expected; {only_s} unexpected, {only_o} missing"
