"""Table sinks: full reloads, appends, day partitions and lookup layouts.

Parquet folders stand in for catalog tables. A mutation never rewrites the
folder it reads from: callers write a new snapshot folder and read it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None, one_file_per_partition: bool = False) -> None:
    """Write ``df`` as a Parquet table; ``overwrite`` is a repeatable full reload.

    ``one_file_per_partition`` shuffles rows by the partition columns first,
    for small reports with many partitions (one file per folder instead of
    one per task and folder); large tables keep their task layout.
    """
    if partition_by and one_file_per_partition:
        df = df.repartition(*partition_by)
    # A full reload replaces every partition, whatever the session's own mode is.
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``df`` at ``path`` (replacing it) and return what was stored."""
    write_table(df, path, "overwrite", partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """``INSERT INTO t SELECT ...``: add a batch of rows to a stored table."""
    write_table(df, path, "append", partition_by)


def rewrite_changed(updated: DataFrame, path: str, partition_by: str, changed: str) -> None:
    """Store an update of the table at ``path``, rewriting only the partitions with changed rows.

    ``updated`` holds the table's rows after the update and a boolean column ``changed``. Partitions
    that it leaves out, or whose rows are all unchanged, keep their files. The distinct partition
    values of changed rows pass through the driver, never rows.
    """
    touched = [r[0] for r in updated.where(changed).select(partition_by).distinct().collect()]
    if touched:
        # A partition cannot replace itself while it is read, so its new rows are stored first.
        rows = materialize(updated.where(F.col(partition_by).isin(touched)).drop(changed), "updated-partitions")
        (rows.repartition(partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(partition_by).parquet(path))


def write_lookup_layout(df: DataFrame, path: str, key: str, rows_per_file: int = 200_000,
                        files: int | None = None) -> None:
    """Cluster rows by ``key`` so a point lookup reads few files.

    Range partitioning puts each key range in its own files and sorting
    inside them gives tight row-group min/max statistics, so a pushed
    ``key = v`` filter skips every other file and row group. This is the
    columnar counterpart of a B-tree index on ``key``.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(key)).sortWithinPartitions(key)
       .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path))


def store_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` in ``buckets`` files by the hash of ``key`` and return the stored table.

    Tables with the same number of buckets join and group by ``key`` without a shuffle. The session's
    catalog keeps the bucketing under a name of its own; the files stay at ``path``.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite")
       .option("path", path).saveAsTable(name))
    return df.sparkSession.table(name)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and read it back.

    Cuts the lineage like a reliable checkpoint but computes the input only
    once, and a lost executor cannot change what later stages see.
    """
    from tessera.session import work_path
    path = work_path(df.sparkSession, label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
