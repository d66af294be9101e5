"""Visitor log ingest: a file stream appended to a quarter-partitioned log.

The Parquet file sink records every committed file in its own log and the
checkpoint records which input files each batch read, so a stop and
restart neither repeats nor loses rows; readers of the sink folder see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.delivery import log_quarter
from tessera.sources.tables import SCHEMAS


def start(spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str,
          time_col: str = "ts", max_files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(SCHEMAS["events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    logs = reader.parquet(feed_path).withColumn("log_quarter", log_quarter(time_col))
    writer = (logs.writeStream.format("parquet").partitionBy("log_quarter")
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(table_path)


def read_log(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SCHEMAS["events"].fieldNames(), "log_quarter")


def run(spark: SparkSession, feed_path: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every available file and return the stored log."""
    query = start(spark, feed_path, f"{work_dir}/log", f"{work_dir}/checkpoint",
                  max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return read_log(spark, f"{work_dir}/log")
