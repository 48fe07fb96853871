"""The project's tables: how to read them and the defaults their destinations declare."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.spec import Cursor


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# Column defaults of the voter-roll destination table: the four flag columns
# and the positive count default to 0, created_at to the time of the write.
BOOTH_VOTER_INSERT_DEFAULTS = {
    "sir_verified": 0,
    "form_submitted_to_blo": 0,
    "blo_digitized": 0,
    "is_enumiration_form_submitted": 0,
    "positive": 0,
}


def booth_voter_defaults(include_verified: bool = True, write_time: bool = True) -> dict:
    """Insert defaults of the voter-roll destination; ``created_at`` is the write time."""
    d = dict(BOOTH_VOTER_INSERT_DEFAULTS)
    if not include_verified:
        d.pop("sir_verified")
    if write_time:
        d["created_at"] = F.localtimestamp()
    return d


# The voter-roll job: its key, change column and filter.
VOTER_KEY = "id"
VOTER_WM = "updated_at"
VOTER_FILTERS = ("sir_verified = 1",)

# The cursor used by the extraction and merge reports: the bulk-update second,
# so the delta starts inside a large timestamp tie.
REPORT_CURSOR = Cursor(_dt.datetime(2026, 8, 14, 3, 30, 0), "01KP0000000000000000000000")

# Reference instant of the job-age report.
AGE_AS_OF = _dt.datetime(2026, 10, 1, 0, 0, 0)

VOTER_SOURCES = {"voters_main", "local"}

# Columns of the voter roll and of its destination copy, in table order.
BOOTH_VOTER_COLUMNS = [
    "id", "booth_id", "assembly_id", "parliament_id", "voter_id", "serial_no", "kss_id",
    "sir_verified", "form_submitted_to_blo", "blo_digitized", "sir_verified_by", "sir_verified_role",
    "sir_caste_category", "sir_political_party_id", "sir_caste_id", "is_enumiration_form_submitted",
    "sir_mobile_number", "sir_latitude", "sir_longitude", "file_path", "sir_status", "created_at",
    "updated_at", "positive",
]

# Columns the change feed carries for each voter version.
FEED_VALUE_COLUMNS = [
    "id", "booth_id", "voter_id", "sir_verified", "sir_verified_by", "sir_status", "positive",
    "file_path", "created_at", "updated_at",
]

FEED_POSTS_COLUMNS = [
    "post_id", "author_id", "title", "body", "lang", "status", "like_count", "is_deleted",
    "created_at", "updated_at",
]

# Declared schemas of the change files and transition files read as streams.
FEED_SCHEMA = (
    "file_name string, arrived_at timestamp_ntz, id string, booth_id string, voter_id string, "
    "sir_verified tinyint, sir_verified_by string, sir_status string, positive int, file_path string, "
    "created_at timestamp_ntz, updated_at timestamp_ntz"
)
