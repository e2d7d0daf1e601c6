"""Where jobs put the tables they write.

Jobs write under the folder named by ``spark.checkpoint.dir``; on a cluster
that must be a shared location every executor can reach.  Only a local-mode
session without that setting (a local run or a test) gets a fresh private
folder, created once per session and registered as its checkpoint folder; a
cluster session without it is refused, since a folder on one machine would
not survive the loss of that machine or be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CONF} to a shared folder (for example on HDFS or S3) "
                             "before running jobs that write tables on a cluster")
        root = tempfile.mkdtemp(prefix="accesslens-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return f"{workspace_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the work folder and read back, so that its steps run once
    even if executors are lost."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
