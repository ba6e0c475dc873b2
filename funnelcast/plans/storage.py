"""Where jobs keep intermediate and output data.

Jobs write only below folders they are given or that they create under the
session's shared checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Only a local-mode session without a configured folder gets a fresh
    temporary one; a cluster session must name it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="funnelcast-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/funnelcast/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def refreshed(spark: SparkSession, path: str) -> str:
    """Forget cached listings and data of ``path`` before reading what was just written there.

    A session caches file listings by path; after an overwrite in the same
    session, a new reader could otherwise see the replaced files.
    """
    spark.catalog.refreshByPath(path)
    return path
