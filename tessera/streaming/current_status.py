"""Current order status kept up to date from a stream of status rows.

Each micro-batch is reduced to its latest rows per order and written as a
change set of its own (replaced if the batch is replayed after a failure).
``merge_changes`` folds the change sets into the current table, which is split by
ranges of order ids: new statuses mostly belong to recent orders, so most parts
keep their files. An order keeps
the status rows of its latest time, ties included, so a late row, a repeated
row or a repeated merge changes nothing, and the stream needs no state of its
own beside its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.plans.delivery import latest_statuses
from tessera.sources.sinks import rewrite_changed, table_exists

STATUS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("status_dt", T.TimestampNTZType()),
])
STATUS_DDL = "order_id long, status_id int, status_dt timestamp_ntz"
ORDERS_PER_PART = 1_000_000


def start(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str,
          max_files_per_trigger: int | None = None):
    """Start the stream from ``feed_path`` into the change sets of ``table_path``."""
    reader = spark.readStream.schema(STATUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest_statuses(batch).write.mode("overwrite").parquet(f"{table_path}/changes/batch={batch_id}")

    return (reader.parquet(feed_path).writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())


def _newest(spark: SparkSession, path: str, column: str) -> int:
    """The highest number among the folders ``column=N`` of ``path``, -1 without any."""
    if not table_exists(spark, path):
        return -1
    folders = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folders.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(folders)
    names = [f.getPath().getName() for f in files]
    done = [n for n in names if n.startswith(f"{column}=") and table_exists(spark, f"{path}/{n}/_SUCCESS")]
    return max((int(n.split("=")[1]) for n in done), default=-1)


def _changes(spark: SparkSession, table_path: str, merged: int) -> DataFrame:
    """The rows of all change sets after number ``merged``."""
    last = _newest(spark, f"{table_path}/changes", "batch")
    parts = [spark.read.schema(STATUS_SCHEMA).parquet(f"{table_path}/changes/batch={n}") for n in range(merged + 1, last + 1)]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], STATUS_SCHEMA))


def _merged_rows(spark: SparkSession, table_path: str) -> DataFrame | None:
    path = f"{table_path}/merged"
    return spark.read.schema(f"{STATUS_DDL}, part long").parquet(path) if table_exists(spark, path) else None


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The status rows at each order's latest time: the merged table and the change sets after it."""
    merged, stored = _newest(spark, f"{table_path}/done", "upto"), _merged_rows(spark, table_path)
    if stored is not None and merged == _newest(spark, f"{table_path}/changes", "batch"):
        return stored.drop("part")
    changes = _changes(spark, table_path, merged)
    return latest_statuses(changes if stored is None else changes.unionAll(stored.drop("part")))


def merge_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """Fold all change sets into the current table and return it.

    Only the parts whose orders changed are written again. How far the table has come is noted last,
    so a merge that broke off is repeated, which changes nothing.
    """
    merged, last = _newest(spark, f"{table_path}/done", "upto"), _newest(spark, f"{table_path}/changes", "batch")
    if last > merged:
        part = F.floor(F.col("order_id") / ORDERS_PER_PART).alias("part")
        rows = _changes(spark, table_path, merged).select("*", part)
        if (stored := _merged_rows(spark, table_path)) is not None:
            rows = rows.unionAll(stored.join(F.broadcast(rows.select("part").distinct()), "part", "left_semi").select(rows.columns))
        updated = latest_statuses(rows.drop("part")).select("*", part, F.lit(True).alias("_changed"))
        rewrite_changed(updated, f"{table_path}/merged", "part", "_changed")
        spark.range(1).write.mode("overwrite").parquet(f"{table_path}/done/upto={last}")
    return read_current(spark, table_path)


def run(spark: SparkSession, feed_path: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every available status file and return the current-status table."""
    query = start(spark, feed_path, f"{work_dir}/current", f"{work_dir}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return merge_changes(spark, f"{work_dir}/current")
