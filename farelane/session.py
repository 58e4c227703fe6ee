"""Session helpers: building a session and finding the shared work folder.

Jobs that stage data or write tables need a folder every executor can
reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
the jobs read it from the session and never invent a machine-local one.
Only on a ``local[...]`` master, where the driver's disk is the executors'
disk, is a private temporary folder created when the setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "farelane",
                  shuffle_partitions: int = 8, extra_conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Uses the session's checkpoint folder, or ``spark.checkpoint.dir``. When
    neither is set and the master is local, a fresh private folder is made
    and registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="farelane-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Jobs that run Python on executors (``mapInPandas``) refer to functions of
    this package. The package is zipped once per application and added with
    ``addPyFile``, the same mechanism as ``spark-submit --py-files``; Spark
    copies the archive to every executor.
    """
    import shutil

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="farelane-package-")
    archive = shutil.make_archive(os.path.join(staging, "farelane"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be opened by Python."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(data_dir: str, table: str) -> str:
    """The Parquet file or folder holding ``table`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")
