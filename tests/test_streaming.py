"""Streams: the final result equals the batch result, and restarts neither repeat nor lose rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import delivery
from tessera.sources import load
from tessera.sources.sinks import append_rows
from tessera.streaming import current_status, rate_history, rate_updates, visitor_logs


def _write_in_parts(df, path, parts):
    tagged = df.withColumn("_p", (F.monotonically_increasing_id() % parts).cast("int"))
    for i in range(parts):
        tagged.where(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(path)


def test_rate_history_stream_counts_each_change_once(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "a", None, 500, at), (2, "a", 500, 500, at), (3, "a", 500, 600, at), (4, "b", 600, None, at)]
    feed = str(tmp_path / "feed")
    spark.createDataFrame(rows[:2], rate_history.CHANGE_SCHEMA).write.parquet(feed)
    work = str(tmp_path / "work")
    rate_history.run(spark, feed, work)
    spark.createDataFrame(rows[2:], rate_history.CHANGE_SCHEMA).write.mode("append").parquet(feed)
    again = rate_history.run(spark, feed, work)
    got = sorted((r.employee_id, r.rate) for r in again.collect())
    assert got == sorted([("a", 500), ("a", 600), ("b", None)], key=str)


def test_current_status_stream_equals_batch_result(spark, sf0001, tmp_path):
    statuses = load(spark, sf0001, "order_statuses")
    feed = str(tmp_path / "feed")
    _write_in_parts(statuses, feed, 3)
    work = str(tmp_path / "work")
    first = current_status.start(spark, feed, f"{work}/current", f"{work}/checkpoint", max_files_per_trigger=1)
    first.awaitTermination()
    streamed = current_status.run(spark, feed, work, max_files_per_trigger=1)
    batch = delivery.latest_statuses(statuses)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_late_rows_never_replace_later_ones(spark, tmp_path):
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 12)
    feed = str(tmp_path / "feed")
    spark.createDataFrame([(1, 4, t2)], current_status.STATUS_SCHEMA).write.parquet(feed)
    spark.createDataFrame([(1, 1, t1), (1, 5, t2), (1, 4, t2)], current_status.STATUS_SCHEMA) \
        .write.mode("append").parquet(feed)
    got = current_status.run(spark, feed, str(tmp_path / "work"), max_files_per_trigger=1).collect()
    assert sorted((r.order_id, r.status_id) for r in got) == [(1, 4), (1, 5)]


def test_log_ingest_survives_a_restart(spark, sf0001, tmp_path):
    events = load(spark, sf0001, "events")
    feed = str(tmp_path / "feed")
    _write_in_parts(events, feed, 2)
    work = str(tmp_path / "work")
    visitor_logs.run(spark, feed, work, max_files_per_trigger=1)
    again = visitor_logs.run(spark, feed, work, max_files_per_trigger=1)
    assert again.count() == events.count()
    assert again.select("log_quarter").distinct().collect()[0].log_quarter == "2024-Q1"


def test_rates_carry_over_between_files_and_restarts(spark, tmp_path):
    employees = spark.createDataFrame([("a", "A", 1000), ("b", "B", None), ("c", "C", 700)], "id string, name string, rate int")
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    files = [[(2, "a", -10), (1, "a", 10), (3, "b", 5)], [(4, "a", 10), (5, "nobody", 5)], [(6, "a", None), (7, "a", 10)]]
    for rows in files:  # one run per file: each starts from where the last one stopped
        append_rows(spark.createDataFrame(rows, rate_updates.REQUEST_SCHEMA).coalesce(1), feed)
        changes = rate_updates.run(spark, feed, employees, work)
    rate_updates.run(spark, feed, employees, work)
    assert sorted((r.seq, r.employee_id, r.old_rate, r.new_rate) for r in changes.collect()) == [
        (1, "a", 1000, 1100), (2, "a", 1100, 990), (3, "b", None, None), (4, "a", 990, 990), (6, "a", 990, None), (7, "a", None, None)]
    assert sorted(map(tuple, rate_updates.current_rates(employees, changes).collect())) == [
        ("a", "A", None, 5), ("b", "B", None, 1), ("c", "C", 700, 0)]
