"""Session helpers: UTC time handling and the shared work folder.

All jobs read and write event times in UTC.  Intermediate tables, stream
checkpoints and staged files live under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.  Only a
local-mode session without that setting (a test) gets a fresh folder of its
own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make time parsing, formatting and day boundaries UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def joins_on_partial_keys(spark: SparkSession) -> Iterator[None]:
    """Joins that run meanwhile don't shuffle tables that are both partitioned by some of the join's keys already."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for lineage cuts and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    If the session names none, a local-mode session (a test or a laptop run)
    gets a fresh local folder; on a cluster that would be a folder only one
    machine sees, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
