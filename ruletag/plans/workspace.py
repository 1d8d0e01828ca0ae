"""Shared scratch space for tables a job writes.

Tables go under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage on a cluster), or the warehouse folder when none is named,
in a fresh sub-folder per job run, so reruns never collide and nothing
machine-local is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, else its warehouse folder.

    Both are shared storage on a cluster; the warehouse is where tables live
    by default, so it is the natural home when no checkpoint folder is named.
    """
    root = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not root:
        raise RuntimeError("neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set")
    return root.rstrip("/")


class Workspace:
    """Unique table names and locations for one run."""

    def __init__(self, spark: SparkSession, prefix: str = "ruletag"):
        self.spark = spark
        self.run_id = uuid.uuid4().hex[:12]
        self.root = f"{checkpoint_root(spark)}/{prefix}-{self.run_id}"
        self.prefix = prefix

    def table(self, kind: str) -> tuple[str, str]:
        """A fresh (table name, location) pair for a table of this run."""
        return f"{self.prefix}_{kind}_{self.run_id}", f"{self.root}/{kind}"
