"""Percentage rate changes applied as they arrive.

Each employee's current rate is keyed streaming state. The first request for an
employee starts from the stored rate; every later one, in the same file, another
file or after a restart, starts from the rate that the last one left. State and
the file sink's log advance together, so no request is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.workforce import changed_rate

REQUEST_SCHEMA = "seq long, employee_id string, rate_change int"
CHANGE_SCHEMA = "employee_id string, seq long, old_rate int, new_rate int"


def apply_requests(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Change rows of one employee's newly arrived requests, in ``seq`` order."""
    def whole(values: pd.Series) -> list[int | None]:
        return [None if pd.isna(v) else int(v) for v in values]

    requests = pd.concat(parts).sort_values("seq")
    rates = [state.get[0] if state.exists else whole(requests["stored_rate"])[0]]
    for change in whole(requests["rate_change"]):
        rates.append(None if rates[-1] is None else changed_rate(rates[-1], change))
    state.update((rates[-1],))
    yield pd.DataFrame({"employee_id": key[0], "seq": requests["seq"].to_numpy(),
                        "old_rate": pd.array(rates[:-1], "Int32"), "new_rate": pd.array(rates[1:], "Int32")})


def rate_changes(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """One change row per request of a known employee, from a stream of requests."""
    started = requests.join(employees.select(F.col("id").alias("employee_id"), F.col("rate").alias("stored_rate")), "employee_id")
    return started.groupBy("employee_id").applyInPandasWithState(
        apply_requests, CHANGE_SCHEMA, "rate int", "append", GroupStateTimeout.NoTimeout)


def run(spark: SparkSession, feed_path: str, employees: DataFrame, work_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Apply every request file that has arrived since the last run; returns all change rows so far.

    Files are taken in the order of their arrival, ``max_files_per_trigger`` at a time. One employee's
    requests of one such step are held in memory together.
    """
    requests = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_path)
    query = (rate_changes(requests, employees).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start(f"{work_dir}/changes"))
    query.awaitTermination()
    return spark.read.schema(CHANGE_SCHEMA).parquet(f"{work_dir}/changes")


def current_rates(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, name, rate, requests``: each employee after all changes, and how many requests were applied."""
    last = changes.groupBy("employee_id").agg(F.max_by("new_rate", "seq").alias("_rate"), F.count(F.lit(1)).alias("_n"))
    return employees.join(last, employees["id"] == last["employee_id"], "left").select(
        "id", "name", F.when(F.col("_n").isNull(), F.col("rate")).otherwise(F.col("_rate")).cast("int").alias("rate"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("requests"))
