"""Versioned file destinations: data and cursor published together, all or nothing.

A destination folder holds immutable data folders and a manifest of versions::

    <root>/data/<write-id>/ferry_bucket=<b>/part-*.parquet
    <root>/manifest/version=<n>/writer=<write-id>/part-*.parquet

Rows are spread over buckets by a hash of the key; the first version fixes
the number of buckets from its size (see ``rows_per_bucket``). A write
stages its rows, rewrites only the buckets the delta touches into a new data
folder, and then writes one manifest row naming the data folder of every
bucket plus the writing job's cursor. The manifest row is written last:
a reader that picks the newest committed manifest sees the old version or the
new one, never a mix, and the cursor always describes the rows published with
it. A failed write leaves an unreferenced data folder and the previous
version readable. One writer per destination is supported: a manifest entry is
written aside and then renamed to its version number, which the file system
grants once, so of two writers of one version the second fails.

Many small commits that follow each other can share one write (``write_steps``): the rows they
change lie in one folder, each with the step it belongs to, and a version shows the steps up to its own.
The next merge works them into the buckets.

A manifest entry also names the replication cycles its commit made
(:class:`Cycles`), so a run log cut short by a crash can be completed from it.

Cursors are stored as text together with the Spark type of their column and
are cast back to that type before any comparison, so a numeric key keeps
numeric order.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from ferry.functions.bitmaps import marked
from ferry.functions.keyset import quoted
from ferry.operators import merge as merge_ops
from ferry.spec import Cursor

BUCKET = "ferry_bucket"
STEP = "ferry_step"

CYCLES_SCHEMA = ("run_id: bigint, seq: bigint, n_rows: bigint, page_rows: bigint, duration_ms: bigint, "
                 "opens: boolean, completed_at: timestamp_ntz")
MANIFEST_SCHEMA = (
    "paths array<string>, schema_json string, key string, n_buckets int, job string, "
    "cursor_ts string, cursor_ts_type string, cursor_key string, cursor_key_type string, "
    "batch_id bigint, published_at timestamp_ntz, "
    f"cycles struct<{CYCLES_SCHEMA}>, placed_by string, changes string, step bigint"
)
#: The hash that places rows in buckets. Tables from before it was recorded are placed anew by their next merge.
PLACED_BY = "hash"
#: Bits for each delta key in the filter that tells stored rows which no delta key can match, and its greatest size (32 MB).
BITS_PER_KEY = 16
MOST_BITS = 1 << 28
#: Buckets in more files than this, on average, are shuffled as a whole, which leaves one file of each.
FILES_PER_BUCKET = 8


class ConcurrentWriteError(RuntimeError):
    """Another writer published the same destination version."""


@dataclass(frozen=True)
class Cycles:
    """The cycles one commit stands for: ``n_rows`` rows in pages of ``page_rows``.

    Page ``i`` has run id ``run_id + i`` and the transitions ``seq + 2i`` (running) and
    ``seq + 2i + 1`` (success). ``opens`` is false if the first running mark is recorded already.
    """

    run_id: int
    seq: int
    n_rows: int
    page_rows: int
    duration_ms: int
    opens: bool
    completed_at: _dt.datetime

    @property
    def n_pages(self) -> int:
        return max(1, -(-self.n_rows // max(1, self.page_rows)))


def take_folder(spark: SparkSession, folder: str, target: str) -> bool:
    """Rename ``folder`` to ``target`` in one step; false if ``target`` exists."""
    context, fs = spark.sparkContext, spark.sparkContext._jvm.org.apache.hadoop.fs
    files = fs.FileContext.getFileContext(context._jsc.hadoopConfiguration())
    source, dest = fs.Path(folder), fs.Path(target)
    files.mkdir(dest.getParent(), fs.permission.FsPermission.getDirDefault(), True)
    try:
        files.rename(source, dest, context._gateway.new_array(getattr(fs, "Options$Rename"), 0))
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
            return False
        raise
    return True


@dataclass(frozen=True)
class Version:
    version: int
    writer: str
    paths: tuple[str | None, ...]
    schema: StructType
    key: str
    n_buckets: int
    job: str | None
    cursor: Cursor | None
    cursor_types: tuple[str | None, str | None]
    batch_id: int | None
    placed_by: str | None = PLACED_BY
    changes: str | None = None
    step: int | None = None


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def bucket_of(key: Column, n_buckets: int) -> Column:
    """The bucket a key belongs to: the partition that Spark's own hash partitioning puts it in.

    So rows that a merge has partitioned by key for its join are written without another shuffle.
    """
    return F.pmod(F.hash(key), F.lit(n_buckets)).cast("int")


def _type_ddl(dtype: DataType | None) -> str | None:
    return None if dtype is None else dtype.simpleString()


class VersionedTable:
    """A destination table under ``root`` whose versions are published atomically."""

    def __init__(self, spark: SparkSession, root: str, n_buckets: int = 16, new: bool = False,
                 rows_per_bucket: int = 2_000_000):
        """``new`` says ``root`` was just created for this run and holds no table yet.

        ``n_buckets`` is the least number of buckets; a first version with
        more rows gets one bucket per ``rows_per_bucket`` rows, so a merge
        rewrites small buckets however large the table grows.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.default_buckets = n_buckets
        self.rows_per_bucket = max(1, rows_per_bucket)
        self._ready = False
        self._new = new
        self._last: Version | None = None

    # ------------------------------------------------------------ reading

    def _ensure(self) -> None:
        """Create the manifest folder with an empty part, so reads never meet a missing path."""
        if self._ready:
            return
        self.spark.createDataFrame([], MANIFEST_SCHEMA).write.mode("ignore").parquet(
            f"{self.root}/manifest/version=0/writer=empty")
        self._ready = True

    def _manifests(self) -> DataFrame | None:
        self._ensure()
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA + ", version bigint, writer string") \
                .parquet(f"{self.root}/manifest")
        except AnalysisException:
            return None

    def _row_to_version(self, row) -> Version:
        ts_type, key_type = row["cursor_ts_type"], row["cursor_key_type"]
        cursor = None if row["cursor_ts"] is None and row["cursor_key"] is None else \
            Cursor(row["cursor_ts"], row["cursor_key"])
        return Version(
            version=row["version"], writer=row["writer"], paths=tuple(row["paths"]),
            schema=StructType.fromJson(json.loads(row["schema_json"])), key=row["key"],
            n_buckets=row["n_buckets"], job=row["job"], cursor=cursor,
            cursor_types=(ts_type, key_type), batch_id=row["batch_id"], placed_by=row["placed_by"],
            changes=row["changes"], step=row["step"],
        )

    def current(self) -> Version | None:
        """The newest committed version, or ``None`` for a table never published."""
        if self._new and self._last is None:
            return None
        m = self._manifests()
        if m is None:
            return None
        row = m.orderBy(F.col("version").desc()).limit(1).collect()
        return self._row_to_version(row[0]) if row else None

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of ``version`` (default: the newest)."""
        v = version or self.current()
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        paths = [p for p in v.paths if p]
        rows = self.spark.read.schema(v.schema).parquet(*paths) if paths else self.spark.createDataFrame([], v.schema)
        if not v.changes:
            return rows
        changes = self.spark.read.schema(StructType([*v.schema.fields, StructField(STEP, LongType())])) \
            .parquet(v.changes).where(F.col(STEP) <= v.step)
        last = F.max(STEP).over(Window.partitionBy(quoted(v.key)))
        newest = changes.withColumn("_ferry_last", last).where(F.col(STEP) == F.col("_ferry_last"))
        changed = changes.select(quoted(v.key).alias("_ferry_k"))
        return (rows.join(changed, quoted(v.key) == F.col("_ferry_k"), "left_anti")
                .unionByName(newest.drop(STEP, "_ferry_last")))

    def cursor(self, job: str) -> Cursor | None:
        """The cursor ``job`` last published here, as text in its column types."""
        if self._new and self._last is None:
            return None
        m = self._manifests()
        if m is None:
            return None
        row = (m.where((F.col("job") == job) & F.coalesce("cursor_ts", "cursor_key").isNotNull())
               .orderBy(F.col("version").desc()).limit(1).collect())
        if not row:
            return None
        return Cursor(row[0]["cursor_ts"], row[0]["cursor_key"])

    def last_batch_id(self, job: str) -> int | None:
        """The newest stream batch id ``job`` published here."""
        m = self._manifests()
        if m is None:
            return None
        row = m.where((F.col("job") == job) & F.col("batch_id").isNotNull()) \
            .agg(F.max("batch_id").alias("b")).collect()
        return row[0]["b"] if row else None

    def read_with_cursor(self, job: str | None = None) -> DataFrame:
        """The newest rows plus, in every row, the newest cursor of ``job`` or the one published with them."""
        v = self.current()
        if v is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        df = self.read(v)
        ts_type, key_type = v.cursor_types
        cursor = self.cursor(job) if job else v.cursor
        ts, key = (cursor.ts, cursor.key) if cursor else (None, None)
        return df.withColumns({
            "cursor_ts": F.lit(ts).cast(ts_type or "timestamp_ntz"),
            "cursor_key": F.lit(key).cast(key_type or "string"),
        })

    def versions(self) -> DataFrame:
        """Every committed version: its job, cursor, stream batch, buckets in use and publish time."""
        m = self._manifests()
        cols = ("version bigint, job string, cursor_ts string, cursor_key string, batch_id bigint, "
                "n_buckets int, buckets_used int, published_at timestamp_ntz")
        if m is None:
            return self.spark.createDataFrame([], cols)
        used = F.size(F.filter(F.col("paths"), lambda p: p.isNotNull())).cast("int")
        return m.where(F.col("version") > 0).select(
            F.col("version").cast("bigint"), "job", "cursor_ts", "cursor_key", "batch_id", "n_buckets",
            used.alias("buckets_used"), "published_at")

    def cycles(self, job: str) -> DataFrame:
        """The cycles that ``job`` committed here, one row per commit with the fields of :class:`Cycles`."""
        m = None if self._new else self._manifests()
        if m is None:
            m = self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return m.where((F.col("job") == job) & F.col("cycles").isNotNull()).select("cycles.*")

    # ------------------------------------------------------------ writing

    def _publish(self, previous: Version | None, paths: Sequence[str | None], schema: StructType,
                 key: str, n_buckets: int, job: str | None, cursor: Cursor | None,
                 cursor_types: tuple[str | None, str | None], batch_id: int | None,
                 cycles: Callable[[], Cycles] | None = None, changes: str | None = None,
                 step: int | None = None) -> Version:
        version = (previous.version if previous else 0) + 1
        writer = uuid.uuid4().hex
        cursor = None if cursor is None else Cursor(
            None if cursor.ts is None else str(cursor.ts), None if cursor.key is None else str(cursor.key))
        row = [(list(paths), schema.json(), key, n_buckets, job, cursor and cursor.ts, cursor_types[0],
                cursor and cursor.key, cursor_types[1], batch_id, _now(), astuple(cycles()) if cycles else None, PLACED_BY,
                changes, step)]
        entry = f"{self.root}/pending/{writer}"
        self.spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{entry}/writer={writer}")
        if not take_folder(self.spark, entry, f"{self.root}/manifest/version={version}"):
            self._last = None  # the next merge starts from what the other writer published
            raise ConcurrentWriteError(f"{self.root}: version {version} was published by another writer")
        self._new = False
        self._last = Version(version, writer, tuple(paths), schema, key, n_buckets, job, cursor,
                             cursor_types, batch_id, changes=changes, step=step)
        return self._last

    def create(self, rows: DataFrame, key: str, n_buckets: int | None = None,
               job: str | None = None, cursor: Cursor | None = None,
               cursor_types: tuple[str | None, str | None] = (None, None)) -> Version:
        """Publish ``rows`` as the first version (bucketed by ``key``)."""
        if self.current() is not None:
            raise FileExistsError(f"{self.root} already holds a table")
        b = n_buckets or max(self.default_buckets, -(-rows.count() // self.rows_per_bucket))
        paths = self._write_buckets(rows, key, b, list(range(b)))
        return self._publish(None, paths, rows.schema, key, b, job, cursor, cursor_types, None)

    def create_empty(self, schema: StructType, key: str, n_buckets: int | None = None) -> Version:
        """Publish an empty first version with ``schema``."""
        b = n_buckets or self.default_buckets
        return self._publish(None, [None] * b, schema, key, b, None, None, (None, None), None)

    def _write_buckets(self, rows: DataFrame, key: str, n_buckets: int,
                       touched: Sequence[int], in_place: DataFrame | None = None) -> list[str | None]:
        """Write ``rows`` by bucket, and with them the rows ``in_place``, which are not shuffled."""
        from pyspark.sql import Observation

        data = f"{self.root}/data/{uuid.uuid4().hex}"
        seen = Observation("ferry_buckets")
        rows = rows.repartition(n_buckets, quoted(key))
        if in_place is not None:
            rows = rows.unionByName(in_place)
        (rows.withColumn(BUCKET, bucket_of(quoted(key), n_buckets))
         .observe(seen, F.collect_set(BUCKET).alias("b"))
         .write.mode("errorifexists").partitionBy(BUCKET).parquet(data))
        present = set(seen.get.get("b") or [])
        if not present <= set(touched):
            raise RuntimeError(f"{self.root}: rows fell into buckets {sorted(present - set(touched))} that are not rewritten")
        return [f"{data}/{BUCKET}={b}" if b in present else None for b in range(n_buckets)]

    def _target(self, delta: DataFrame, key: str, schema_if_new: StructType | None) -> tuple[Version, StructType, DataFrame]:
        """The version to merge into, its schema with the delta's further columns, and the delta with keys of the table's type."""
        # This writer's own last version; if another writer published since, the next
        # version number is taken and the publish fails.
        prev = self._last or self.current()
        if prev is None:
            prev = self.create_empty(schema_if_new or delta.schema, key)
        extra = [StructField(f.name, f.dataType, True) for f in delta.schema.fields if f.name not in prev.schema.names]
        schema = StructType([*prev.schema.fields, *extra])
        # A hash depends on the type, so delta keys are placed as the table's type.
        return prev, schema, delta.withColumn(key, quoted(key).cast(schema[key].dataType))

    @staticmethod
    def _with_hits(rows: DataFrame, delta: DataFrame, key: str, n: int) -> DataFrame:
        """``rows`` with ``_ferry_hit``: false if surely none of the ``n`` delta rows has the key."""
        bits = min(MOST_BITS, 1 << (BITS_PER_KEY * n).bit_length())
        place = F.pmod(F.xxhash64(quoted(key)), F.lit(bits))
        return marked(rows, place, delta, place, "_ferry_hit")

    def write_steps(self, delta: DataFrame, key: str, n: int, combine: Callable[[DataFrame, DataFrame], DataFrame],
                    schema_if_new: StructType | None = None) -> Version:
        """Write once what ``n`` delta rows change in commits to come, numbered by their column ``ferry_step``.

        ``combine(old_rows, delta)`` is an upsert by key of the delta's columns, the step included. It may return a
        row for each of several steps. Nothing is published yet: pass the result, with the last step to show, to
        :meth:`merge` as ``steps``.
        """
        prev, schema, _ = self._target(delta.drop(STEP), key, schema_if_new)
        self._last = prev  # the steps build on it, so a version of another writer in between is a conflict
        delta = delta.withColumn(key, quoted(key).cast(schema[key].dataType))
        base = prev
        if prev.changes:
            paths = self._write_buckets(self.read(prev), key, prev.n_buckets, range(prev.n_buckets))
            base = replace(prev, paths=tuple(paths), changes=None, step=None)
        base = replace(base, schema=schema)
        old = self._with_hits(self.read(base), delta, key, n).where("_ferry_hit").drop("_ferry_hit")
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        (combine(old.withColumn(STEP, F.lit(None).cast("bigint")), delta).where(F.col(STEP).isNotNull())
         .write.mode("errorifexists").parquet(folder))
        return replace(base, changes=folder)

    def merge(self, delta: DataFrame, key: str,
              combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
              job: str | None = None, cursor: Cursor | None = None,
              cursor_types: tuple[str | None, str | None] = (None, None),
              batch_id: int | None = None, schema_if_new: StructType | None = None,
              cycles: Callable[[], Cycles] | None = None, by_key: bool = False,
              steps: Version | None = None) -> Version:
        """Merge ``delta`` into the newest version and publish the result with ``cursor``.

        ``cycles``, called when the rows are written, tells which cycles the commit stands for.

        ``combine(old_rows, delta)`` returns the new rows of the touched
        buckets (default: upsert of every delta column). Only buckets that
        hold delta keys are read and rewritten. Columns of the delta that the
        table lacks are added as NULL columns first. ``by_key`` says that ``combine``
        leaves rows as they are whose key is not in the delta, as upserts do; such rows
        are then written again without being shuffled. With ``steps``, rows that :meth:`write_steps`
        has written are published up to ``steps.step``, and ``delta`` is not read.
        """
        if steps is not None:
            return self._publish(self._last, steps.paths, steps.schema, key, steps.n_buckets, job, cursor, cursor_types,
                                 batch_id, cycles, steps.changes, steps.step)
        prev, schema, delta = self._target(delta, key, schema_if_new)
        b = prev.n_buckets
        sizes = dict(delta.groupBy(bucket_of(quoted(key), b).alias(BUCKET)).count().collect())
        touched = sorted(sizes)
        if touched and (prev.placed_by != PLACED_BY or prev.changes):
            touched = list(range(b))
        if not touched:
            return self._publish(prev, prev.paths, schema, key, b, job, cursor, cursor_types, batch_id, cycles,
                                 prev.changes, prev.step)
        old_paths = [prev.paths[i] for i in touched if prev.paths[i]]
        # Columns that the stored files lack are read as NULL.
        old = self.read(replace(prev, paths=tuple(old_paths), schema=schema))
        by_key = (by_key or combine is None) and prev.placed_by == PLACED_BY and not prev.changes
        combine = combine or (lambda o, d: merge_ops.upsert(o, d, key))
        in_place = None
        if by_key and old_paths and len(old.inputFiles()) <= FILES_PER_BUCKET * len(old_paths):
            found = self._with_hits(old, delta, key, sum(sizes.values()))
            in_place = found.where("NOT _ferry_hit").drop("_ferry_hit")
            old = found.where("_ferry_hit").drop("_ferry_hit")
        # Partitioned alike by key, both are joined and written where they are.
        new_rows = combine(old.repartition(b, quoted(key)), delta.repartition(b, quoted(key))).select(*[quoted(c) for c in schema.names])
        new_paths = self._write_buckets(new_rows, key, b, touched, in_place)
        paths = list(prev.paths)
        for i in touched:
            paths[i] = new_paths[i]
        return self._publish(prev, paths, schema, key, b, job, cursor, cursor_types, batch_id, cycles)


def stage(spark: SparkSession, df: DataFrame, folder: str, wm: str, pk: str
          ) -> tuple[DataFrame, int, Cursor | None]:
    """Write ``df`` once and return it re-read, its row count and its last ``(wm, pk)``.

    Count and cursor are observed during the same write, so they describe
    exactly the rows staged even if the source changes meanwhile.
    """
    from pyspark.sql import Observation

    obs = Observation("ferry_stage")
    last = F.max(F.struct(quoted(wm).alias("ts"), quoted(pk).alias("key")))
    observed = df.observe(obs, F.count(F.lit(1)).alias("n"),
                          last.getField("ts").cast("string").alias("ts"),
                          last.getField("key").cast("string").alias("key"))
    observed.write.mode("errorifexists").parquet(folder)
    metrics = obs.get
    staged = spark.read.schema(df.schema).parquet(folder)
    n = int(metrics.get("n") or 0)
    cursor = Cursor(metrics.get("ts"), metrics.get("key")) if n else None
    return staged, n, cursor


def cursor_types(df: DataFrame, wm: str, pk: str) -> tuple[str, str]:
    """The Spark types of a table's change-timestamp and key columns."""
    return _type_ddl(df.schema[wm].dataType), _type_ddl(df.schema[pk].dataType)
