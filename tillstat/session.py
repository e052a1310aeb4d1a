"""Spark session settings and the shared work folder.

Jobs that write tables or reports, and jobs that cut a long lineage, need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; the library reads it from the session and never
invents a machine-local one there.  Only a local session without the setting
(tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile

from pyspark.sql import SparkSession

# Settings the analyses are planned for: adaptive execution (runtime partition
# coalescing, skew-join splitting, broadcast conversion), ANSI arithmetic so a
# real overflow raises instead of wrapping, and UTC session time.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tillstat") -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, reports and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a fresh temporary folder, which is then
    also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstat-"))
    return sc.getCheckpointDir().rstrip("/")


def output_path(spark: SparkSession, root: str, *parts: str) -> str:
    """A path below the shared work folder for output made from the tables in ``root``."""
    return work_path(spark, "output", hashlib.sha256(root.encode()).hexdigest()[:12], *parts)


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return posixpath.join(work_root(spark), *parts)
