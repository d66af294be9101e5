"""Rate history as a stream: change rows in, history rows appended.

Each change row carries the old and the new rate, so the job is a
stateless filter (old distinct from new, NULL counting as a value) into a
Parquet file sink. The sink's commit log and the checkpoint make every
change row count exactly once across stops and restarts; ``availableNow``
processes whatever files are present and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("employee_id", T.StringType()),
    T.StructField("old_rate", T.IntegerType()),
    T.StructField("new_rate", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
])


def history_from_changes(changes: DataFrame) -> DataFrame:
    """History rows for real changes: ``employee_id, rate, from_date``."""
    real = changes.where(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
    return real.select("employee_id", F.col("new_rate").alias("rate"), F.to_date("changed_at").alias("from_date"))


def start(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str,
          max_files_per_trigger: int | None = None):
    """Start the streaming query; returns the running ``StreamingQuery``."""
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.parquet(feed_path)
    return (history_from_changes(changes).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_path)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(table_path))


def run(spark: SparkSession, feed_path: str, work_dir: str) -> DataFrame:
    """Process every available change file into ``work_dir/history`` and return the table."""
    query = start(spark, feed_path, f"{work_dir}/history", f"{work_dir}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(T.StructType([
        T.StructField("employee_id", T.StringType()), T.StructField("rate", T.IntegerType()),
        T.StructField("from_date", T.DateType())])).parquet(f"{work_dir}/history")
