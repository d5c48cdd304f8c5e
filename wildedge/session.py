"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime re-planning, skew-join
# splitting, partition coalescing) and Arrow batches for the geometry kernels.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # geometry kernels are CPU-bound on few bytes: let small inputs still
    # spread over every core (large inputs coalesce to the advisory size)
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wildedge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_folder(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def has_checkpoint_root(spark: SparkSession) -> bool:
    """Whether :func:`checkpoint_root` names a folder."""
    return bool(_checkpoint_folder(spark))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Raises when neither is set, since a machine-local folder would not survive
    the loss of an executor on a cluster.
    """
    root = _checkpoint_folder(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "before running jobs that store products")
    return root.rstrip("/")
