"""Whole jobs over a folder of tables: replication cycles, drains and reports.

Every public function here takes ``(spark, tables_dir)`` where ``tables_dir``
holds one Parquet table per name (``<dir>/<name>.parquet``) and returns a
DataFrame. Functions that replicate write their destinations under the
session's ``spark.checkpoint.dir``.
"""
