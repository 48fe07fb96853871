"""Destinations that must never show half a write: versioned files and database tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ferry.operators import merge
from ferry.sources import store
from ferry.sources.store import ConcurrentWriteError, VersionedTable, take_folder
from ferry.spec import Cursor

# Derby, shipped with Spark, runs inside this JVM; nothing listens on a port.
EXACT_KEY = "{a} = {b} AND LENGTH({a}) = LENGTH({b})"


def _table(spark, tmp_path) -> VersionedTable:
    t = VersionedTable(spark, str(tmp_path / "dest"), n_buckets=4, new=True)
    t.create(spark.createDataFrame([(f"k{i}", i) for i in range(20)], "id string, v int"), key="id")
    return t


def test_publish_carries_its_cursor(spark, tmp_path):
    t = _table(spark, tmp_path)
    delta = spark.createDataFrame([("k1", 100), ("new", 5)], "id string, v int")
    t.merge(delta, "id", job="j", cursor=Cursor("2026-01-01 00:00:00", "new"),
            cursor_types=("timestamp_ntz", "string"))
    out = t.read_with_cursor("j").collect()
    assert len(out) == 21 and {r["cursor_key"] for r in out} == {"new"}
    assert {r["v"] for r in out if r["id"] == "k1"} == {100}
    assert t.cursor("j") == Cursor("2026-01-01 00:00:00", "new")


def test_failed_write_leaves_the_previous_version(spark, tmp_path):
    t = _table(spark, tmp_path)
    before = sorted(tuple(r) for r in t.read().collect())
    bad = spark.createDataFrame([(f"k{i}", i) for i in range(20)], "id string, v int").withColumn(
        "v", F.when(F.col("id") == "k7", F.raise_error(F.lit("disk gone"))).otherwise(F.col("v") + 1))
    with pytest.raises(Exception):
        t.merge(bad, "id", job="j", cursor=Cursor("x", "y"))
    assert sorted(tuple(r) for r in t.read().collect()) == before
    assert t.cursor("j") is None


def test_second_writer_of_a_version_is_rejected(spark, tmp_path):
    t = _table(spark, tmp_path)
    other = VersionedTable(spark, str(tmp_path / "dest"), n_buckets=4)
    other.merge(spark.createDataFrame([("k1", 1)], "id string, v int"), "id")
    # ``t`` still believes version 1 is current and publishes version 2 again.
    with pytest.raises(ConcurrentWriteError):
        t.merge(spark.createDataFrame([("k2", 2)], "id string, v int"), "id")


def test_bucket_count_grows_with_the_first_version(spark, tmp_path):
    t = VersionedTable(spark, str(tmp_path / "big"), n_buckets=4, new=True, rows_per_bucket=10)
    v = t.create(spark.range(95).selectExpr("cast(id as string) as id", "id as v"), key="id")
    assert v.n_buckets == 10
    t.merge(spark.createDataFrame([("3", 300)], "id string, v int"), "id")
    got = {r["id"]: r["v"] for r in t.read().collect()}
    assert len(got) == 95 and got["3"] == 300


def test_keys_of_a_narrower_type_reach_their_rows(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "wide"))
    table.create(spark.createDataFrame([(i, "old") for i in range(20)], "id bigint, v string"), "id")
    table.merge(spark.createDataFrame([(i, "new") for i in (3, 4, 50)], "id int, v string"), "id")
    found = {r.id: r.v for r in table.read().collect()}
    assert len(found) == 21 and [found[i] for i in (3, 4, 5, 50)] == ["new", "new", "old", "new"]


def test_a_merge_moves_the_stored_rows_once(spark, tmp_path):
    """The join's own partitions are the buckets, so its result needs no further shuffle to be written."""
    plans = []

    def combine(old, delta):
        plans.append(rows := merge.upsert(old, delta, "id"))
        return rows

    table = VersionedTable(spark, str(tmp_path / "once"), n_buckets=7)
    table.create(spark.range(500).selectExpr("id", "'old' v"), "id")
    table.merge(spark.range(450, 600).selectExpr("id", "'new' v"), "id", combine)
    assert table.read().groupBy("v").count().orderBy("v").collect() == [("new", 150), ("old", 450)]
    assert plans[0].where(store.bucket_of(F.col("id"), 7) != F.spark_partition_id() % 7).count() == 0


def test_a_merge_by_key_joins_only_rows_that_may_change(spark, tmp_path):
    joined = []

    def combine(old, delta):
        joined.append(old.count())
        return merge.upsert(old, delta, "id")

    table = VersionedTable(spark, str(tmp_path / "few"), n_buckets=5)
    rows = [(i, "old") for i in range(2000)] + [(None, "no key"), (7, "twice")]
    table.create(spark.createDataFrame(rows, "id bigint, v string"), "id")
    for value in ("new", "newer"):
        delta = spark.createDataFrame([(i, value) for i in range(0, 40_000, 400)] + [(7, value)], "id bigint, v string")
        table.merge(delta, "id", combine, by_key=True)
    found = sorted(map(tuple, table.read().collect()), key=str)
    kept = [r for r in rows if r[0] is None or r[0] % 400 and r[0] != 7]
    assert found == sorted(kept + [(i, "newer") for i in range(0, 40_000, 400)] + [(7, "newer")] * 2, key=str)
    assert max(joined) < 500


def test_rows_placed_by_an_older_hash_are_placed_anew(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as older:
        older.setattr(store, "PLACED_BY", None)
        older.setattr(store, "bucket_of", lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int"))
        VersionedTable(spark, str(tmp_path / "t")).create(spark.range(200).selectExpr("id", "'old' v"), "id")
    for v in ("new", "newer"):
        VersionedTable(spark, str(tmp_path / "t")).merge(spark.createDataFrame([(3, v), (900, v)], "id bigint, v string"), "id")
    found = {r.id: r.v for r in VersionedTable(spark, str(tmp_path / "t")).read().collect()}
    assert len(found) == 201 and found[3] == found[900] == "newer" and found[4] == "old"


def test_a_version_without_cursor_leaves_the_jobs_cursor(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "mixed"))
    rows = spark.createDataFrame([(1, "a")], "id bigint, v string")
    table.create(rows, "id", job="copy", cursor=Cursor("2026-06-01 00:00:00", "1"))
    table.merge(rows, "id", job="copy", batch_id=0)
    assert table.cursor("copy") == Cursor("2026-06-01 00:00:00", "1")


def test_one_of_two_claims_of_a_version_succeeds(spark, tmp_path):
    """Both writers have written their entry before either publishes."""
    entries = [str(tmp_path / "pending" / w) for w in "ab"]
    for e in entries:
        spark.range(1).write.parquet(e)
    target = str(tmp_path / "manifest" / "version=1")
    assert [take_folder(spark, e, target) for e in entries] == [True, False]
    assert spark.read.parquet(target).count() == 1
