"""Session helpers: where jobs write, and the settings a batch job wants.

Jobs that store tables write below the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder so that reruns
and concurrent runs never touch each other's files.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the checkpoint directory set on the
    context). On a cluster a job never falls back to a machine-local folder,
    because executors on other hosts could not see it; only a local-mode
    session without a setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs on this machine, so a fresh local
        # folder is shared by all of them.
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def run_namespace(job: str) -> str:
    """A fresh catalog namespace name for one run of ``job``."""
    safe = re.sub(r"[^a-z0-9_]", "_", job.lower())
    return f"tw_{safe}_{uuid.uuid4().hex[:12]}"


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a catalog namespace stored at ``location`` unless it exists."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


# Settings for large clusters: adaptive execution sizes shuffle partitions
# from runtime statistics, splits skewed join partitions, and turns joins
# into broadcasts only when the measured side is small.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def apply_settings(spark: SparkSession, settings: dict[str, str] | None = None) -> None:
    """Set runtime SQL options (``CLUSTER_SETTINGS`` by default) on a session."""
    for key, value in (settings or CLUSTER_SETTINGS).items():
        spark.conf.set(key, value)
