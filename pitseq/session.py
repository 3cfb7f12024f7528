"""Where jobs may write intermediate and demonstration output.

Shared storage is named by the cluster in ``spark.checkpoint.dir``; it is
read from the session. Only a local-mode session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions that lack one)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; it is needed for checkpoints and staging")
        base = tempfile.mkdtemp(prefix="pitseq-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of job ``name``."""
    return f"{shared_folder(spark)}/pitseq/{name}-{uuid.uuid4().hex[:12]}"
