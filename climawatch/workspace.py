"""Scratch and table locations for jobs that write output or checkpoints.

Jobs write under the folder that the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster). Only a local session without that
setting gets a fresh temporary folder, so tests and notebooks work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so that "
            "checkpoints and output survive the loss of an executor"
        )
    root = tempfile.mkdtemp(prefix="climawatch-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, purpose: str) -> str:
    """Return a fresh, unused path under the checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a reduced intermediate once to the checkpoint folder and read it back.

    Used where several branches need the same aggregate of a large input:
    the input is scanned and parsed once, and the lineage is cut so a lost
    executor does not send the job back to the raw records.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
