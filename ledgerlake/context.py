"""Run parameters that replace the wall clock, and the session's work folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunContext:
    """Clock and identity of one refresh run.

    ``run_ts`` stamps ``inserted_timestamp`` / ``modified_timestamp``;
    ``run_id`` is written to ``_invocation_id``; ``as_of`` is the instant
    that lifecycle statuses and freshness checks are evaluated against.
    The defaults reproduce the snapshot the documented examples use; a
    production scheduler passes its own values.
    """

    run_ts: dt.datetime = dt.datetime(2025, 12, 2, 0, 0, 0)
    run_id: str = "run-0001"
    as_of: dt.datetime = dt.datetime(2025, 12, 1, 0, 0, 0)
    native_chain: str = "amuletnet"
    extra: dict = field(default_factory=dict, compare=False)

    def at(self, run_ts: dt.datetime, run_id: str | None = None) -> "RunContext":
        """The same context with another run time (and optionally run id)."""
        return RunContext(run_ts, run_id or self.run_id, self.as_of, self.native_chain)


DEFAULT_CONTEXT = RunContext()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables, stream checkpoints and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh temporary folder, which is then also
    registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "tables and stream checkpoints are written there"
        )
    local = tempfile.mkdtemp(prefix="ledgerlake-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the work folder for one run's output."""
    base = work_dir(spark)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_path(spark: SparkSession, name: str) -> Iterator[str]:
    """A new location under the work folder for rows that only the block needs; removed at its end."""
    path = fresh_path(spark, name)
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
