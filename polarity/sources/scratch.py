"""Shared working space for jobs that write intermediate tables.

Jobs that stage topics, stores, models or stream checkpoints put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so any executor
can read them and a lost executor loses nothing. Only a local-mode session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="polarity-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/polarity-runs/{name}-{uuid.uuid4().hex[:12]}"
