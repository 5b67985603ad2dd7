"""Session helpers: table access and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """The shared folder for staging, zones and stream checkpoints.

    It is ``spark.checkpoint.dir`` as the cluster sets it. Only when the session has
    none, and runs in one process, is a fresh local folder created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="quoteflow-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work root, one per run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
