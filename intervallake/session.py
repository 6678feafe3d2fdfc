"""Session settings every entry point relies on, and where jobs keep their files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Days, hours and weekday names are UTC throughout; the session zone decides
# how timestamps are rendered and how dates are cut, so it is pinned here.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library depends on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must materialise intermediate results or keep tables of their own
    write below it, so that a lost executor never takes data with it.  When
    none is set, a session in local mode (one machine) gets a fresh temporary
    folder; any other session must name a shared folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="intervallake-checkpoints-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/intervallake/{name}-{uuid.uuid4().hex[:12]}"


def stage_dir(spark: SparkSession, name: str = "stage") -> str:
    """A fresh folder for one intermediate result, below the checkpoint root."""
    return work_dir(spark, f"_{name}")
