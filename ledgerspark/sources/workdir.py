"""Shared working folders.

Jobs that write intermediate or exported tables need a folder every executor
can reach. The cluster names one in ``spark.checkpoint.dir``; jobs read it
from the session and take a fresh sub-folder per run, so concurrent runs never
share output. A local session without the setting (tests, a laptop) gets a
folder of its own, recorded back into the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder, from ``spark.checkpoint.dir``.

    Only a local-mode session may fall back to a folder of its own; on a
    cluster a machine-local folder would not be visible to executors, so the
    setting is required there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; name a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="ledgerspark-")
    sc.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
