"""Where jobs keep intermediate and output folders.

Scratch space lives under the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for lineage cuts, so every executor can read
what another wrote.  A session without that setting gets a private folder
only when it runs in local mode (tests and single-machine use); on a
cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for intermediate data"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-checkpoints-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/salesmart/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
