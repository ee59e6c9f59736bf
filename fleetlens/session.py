"""Where jobs keep the tables they write.

Stores, stream checkpoints and staged copies live under the shared folder that
the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; only a local-mode session without it (a laptop, a test) gets a fresh
temporary folder, because on a cluster a machine-local folder would be lost
with its executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def run_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/fleetlens/{purpose}/{uuid.uuid4().hex}"
