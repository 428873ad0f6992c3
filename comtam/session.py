"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# The source database runs on Vietnam time (UTC+7, no daylight saving).
LOCAL_TZ = "Asia/Ho_Chi_Minh"

# Settings every job relies on. Event times are stored as local wall-clock
# values, so the session zone must be UTC for them to read back unchanged.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Compressed; a task that sorts and joins needs about ten times as much.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to a session someone else built."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def side_by_side(*calls: Callable[[], object]) -> list:
    """Run independent stages as concurrent Spark jobs; return their results
    in order and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=min(max(len(calls), 1), 8)) as pool:
        futures = [pool.submit(c) for c in calls]
        return [f.result() for f in futures]


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, hpath = fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session with
    no such setting gets a fresh folder of its own, because there the driver
    and the executors share one file system.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (for example on HDFS "
            "or object storage) before running jobs that stage tables"
        )
    folder = tempfile.mkdtemp(prefix="comtam-work-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work dir for one run of a job."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
