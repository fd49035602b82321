"""Session helpers: the shared scratch folder.

Jobs that must write intermediate files (saved models, stream checkpoints,
hand-off text) write them under the folder the cluster names in
``spark.checkpoint.dir``.  Only when a local session names none, as in a
test, is a fresh temporary folder created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Taken from the context or from ``spark.checkpoint.dir``.  When neither
    names one, a local session gets a new temporary folder; a cluster
    session raises, since a machine-local folder is not shared by executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="couponlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for ``name`` under the checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def dealt_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` with all rows of a key in one partition, in as many partitions as the session shuffles to.

    Spark does not join these to larger ones.  Groupings that widen the rows or keep many groups then start
    from a small share of them in each task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
