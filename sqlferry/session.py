"""Where jobs keep their outputs and checkpoints.

Everything a job writes for itself (quarantine tables, staged files, stream
checkpoints) goes under the shared folder named by ``spark.checkpoint.dir``.  On
a cluster that setting must point at shared storage, and a job fails clearly
when it is missing.  Only in a local session without it is a fresh temporary
folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class CheckpointFolderMissing(RuntimeError):
    """A cluster session has no shared checkpoint folder configured."""


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise CheckpointFolderMissing(
                    "set spark.checkpoint.dir to a folder on shared storage for this cluster"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="sqlferry-"))
            root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint``, survives executor loss
    (the table lives on shared storage), and also works in sessions that have
    used ``DataFrame.observe``.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def task_slots(spark: SparkSession) -> int:
    """Partitions for stages whose cost is per-row Python rather than bytes.

    At least the configured shuffle partitions, and four per core, so that
    parsing spreads over every core even when the input is small in bytes.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(configured, spark.sparkContext.defaultParallelism * 4)
