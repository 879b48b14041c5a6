"""Session settings and the shared work folder.

Jobs that write side outputs or cut lineage use a folder under the cluster's
``spark.checkpoint.dir``, which must be shared storage. The library never picks
a machine-local folder itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Python stages (ratings, images) are CPU-heavy on few bytes; a smaller
    # floor keeps them spread over cores. Large shuffles never reach it.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Folders of landed files are listed by tasks, by default one for each file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on (UTC, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared checkpoint folder for job outputs."""
    return "/".join([checkpoint_root(spark), "drivesense", *parts])


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package.

    Adds the package's parent folder to the ``PYTHONPATH`` that Spark passes
    to every Python function it runs. On a cluster where the package is
    installed on the executors (wheel or ``--py-files``) this is a no-op in
    effect.
    """
    import os

    import drivesense

    parent = os.path.dirname(os.path.dirname(os.path.abspath(drivesense.__file__)))
    env = spark.sparkContext.environment
    parts = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in parts:
        env["PYTHONPATH"] = os.pathsep.join([*parts, parent])
