"""Scratch space for jobs that write: a folder under the cluster's checkpoint directory.

Jobs never use a machine-local temporary folder on a cluster. The scratch root is the
session's ``spark.checkpoint.dir`` (or the checkpoint directory set on the Spark context).
Only a local-mode session without one gets a fresh local temporary folder, which is then also
registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; jobs keep their "
            "staging and recovery files there"
        )
    root = tempfile.mkdtemp(prefix="barflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def run_id() -> str:
    """A sortable unique name for one run: UTC time, then random hex."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder for one run's files."""
    return f"{scratch_root(spark)}/barflow/{purpose}/{run_id()}"
