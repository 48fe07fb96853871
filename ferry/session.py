"""Where jobs keep their working files.

Every folder the library writes on its own behalf (staged deltas, destination
versions, stream checkpoints) lives under the folder the cluster names in
``spark.checkpoint.dir``, which must be visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster an unset ``spark.checkpoint.dir`` is an error. A local
    session (``local[...]`` master, one machine) that has none gets a fresh
    temporary folder for this run.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ferry-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root, one per call."""
    return f"{checkpoint_root(spark)}/ferry/{purpose}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle parallelism, used to size range splits."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200
