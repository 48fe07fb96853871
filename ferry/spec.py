"""Job specs and cursors.

A :class:`SyncSpec` says which source table a job reads, which columns and
filters it applies, which key and change-timestamp column order its rows, and
where it writes. A :class:`Cursor` is the ``(timestamp, key)`` of the last row
a job has copied; rows strictly after it are the job's pending delta.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace
from typing import Any

DEFAULT_BATCH_SIZE = 500
DEFAULT_POLL_INTERVAL = 30
DEFAULT_NO_DATA_THRESHOLD = 2
DEFAULT_BACKOFF_MULTIPLIER = 2
DEFAULT_MAX_POLL_INTERVAL = 600


@dataclass(frozen=True)
class Cursor:
    """Resume position: the change timestamp and key of the last copied row.

    Both values keep the source column's own type. ``key=None`` with a
    timestamp means "every row at or after ``ts``".
    """

    ts: Any
    key: Any = None

    def as_row(self) -> dict:
        return {"cursor_ts": self.ts, "cursor_key": self.key}


@dataclass(frozen=True)
class SyncSpec:
    """One replication job.

    ``columns`` empty means every source column. ``filters`` are Spark SQL
    predicates, each applied as its own conjunct; blank ones are skipped.
    ``cursor`` is the stored start position; ``None`` copies every row whose
    change timestamp is not null.
    """

    table_name: str
    source_name: str
    source_table: str
    dest_table: str
    watermark_column: str = "updated_at"
    primary_key: str = "id"
    columns: tuple[str, ...] = ()
    filters: tuple[str, ...] = ()
    batch_size: int = DEFAULT_BATCH_SIZE
    poll_interval: int = DEFAULT_POLL_INTERVAL
    no_data_threshold: int = DEFAULT_NO_DATA_THRESHOLD
    backoff_multiplier: int = DEFAULT_BACKOFF_MULTIPLIER
    max_poll_interval: int = DEFAULT_MAX_POLL_INTERVAL
    enabled: bool = True
    cursor: Cursor | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def active_filters(self) -> tuple[str, ...]:
        return tuple(f for f in self.filters if f is not None and f.strip())

    def with_cursor(self, cursor: Cursor | None) -> "SyncSpec":
        return replace(self, cursor=cursor)

    @staticmethod
    def from_row(row: dict) -> "SyncSpec":
        """Build a spec from one row of a job-spec table, applying defaults."""

        def pick(name, default):
            value = row.get(name)
            return default if value is None else value

        ts = row.get("last_synced_at")
        key = row.get("last_record_id")
        cursor = None if ts is None else Cursor(ts, key)
        return SyncSpec(
            table_name=row["table_name"],
            source_name=row.get("source_name"),
            source_table=row.get("source_table"),
            dest_table=row.get("dest_table"),
            watermark_column=pick("watermark_column", "updated_at"),
            primary_key=pick("primary_key", "id"),
            columns=tuple(row.get("columns") or ()),
            filters=tuple(row.get("filters") or ()),
            batch_size=pick("batch_size", DEFAULT_BATCH_SIZE),
            poll_interval=pick("poll_interval", DEFAULT_POLL_INTERVAL),
            no_data_threshold=pick("no_data_threshold", DEFAULT_NO_DATA_THRESHOLD),
            backoff_multiplier=pick("backoff_multiplier", DEFAULT_BACKOFF_MULTIPLIER),
            max_poll_interval=pick("max_poll_interval", DEFAULT_MAX_POLL_INTERVAL),
            enabled=bool(pick("enabled", True)),
            cursor=cursor,
        )


def literal_text(value: Any) -> Any:
    """Render a Python cursor value so Spark can cast it to the column's type."""
    if isinstance(value, _dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, _dt.date):
        return value.isoformat()
    return value
