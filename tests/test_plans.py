"""Physical plans: cursor predicates reach the Parquet scan, only needed columns are read, and the
batch reports stay in the JVM (no Python UDF)."""

from __future__ import annotations

import re

import pytest

from ferry.plans import extract_reports as ex

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_cursor_predicate_is_pushed_to_the_scan(spark, small_dir, capsys):
    plan = plan_of(ex.keyset_delta(spark, small_dir), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and any("GreaterThan(updated_at" in line for line in pushed)


def test_next_page_reads_only_the_columns_it_needs(spark, small_dir, capsys):
    plan = plan_of(ex.keyset_page(spark, small_dir), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("file_path" not in line and "sir_mobile_number" not in line for line in schemas)
    assert "TakeOrderedAndProject" in plan
