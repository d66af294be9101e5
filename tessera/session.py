"""Spark session helpers and the shared work folder.

Jobs that store tables, checkpoints or stream state put them under the
folder the cluster names in ``spark.checkpoint.dir``. The folder is read from
the session; only a local-mode session without one gets a private folder,
so that laptops and tests work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Session with AQE, skew-join splitting, footer-answered MIN/MAX/COUNT and UTC time, UI off.

    On a cluster, shuffle partitions keep the cluster's own setting unless given.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.parquet.aggregatePushdown", "true")
    )
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or an already set checkpoint
    folder). A local-mode session without one gets a fresh private folder,
    which is also registered as its checkpoint folder. Elsewhere a missing
    setting is an error, because executors must share the folder.
    """
    root = _configured_dir(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one job run.

    Nothing is created here: Spark's writers make the folders on whatever
    file system the root names (``file:``, ``hdfs://``, ``s3a://`` ...).
    """
    root = shared_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}tessera/{label}-{uuid.uuid4().hex[:12]}"
