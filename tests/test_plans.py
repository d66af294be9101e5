"""Physical plans: filters and column pruning reach the scan, no cartesian products, no Python rows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from tessera.plans import cafes, cars, delivery, workforce
from tessera.sources import load


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_point_lookups_push_their_filter(spark, sf001):
    text = plan(delivery.order_lookup(load(spark, sf001, "food_orders"), 7))
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,7)]" in text
    assert "ReadSchema: struct<order_id:bigint,order_dt:timestamp_ntz>" in text


def test_prefix_and_range_filters_reach_the_scan(spark, sf001):
    assert "StringStartsWith(name,salat)" in plan(delivery.dish_search(load(spark, sf001, "dishes")))
    text = plan(delivery.logs_from_day(load(spark, sf001, "events"), "2024-01-29"))
    assert "GreaterThanOrEqual(ts" in text


def test_quarter_read_prunes_partitions(spark, sf001, tmp_path):
    df = delivery.store_quarters(spark, load(spark, sf001, "events"), str(tmp_path / "q"), "2024-Q1")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(log_quarter" in text


def test_status_layout_lets_a_lookup_skip_files(spark, sf001, tmp_path):
    path = str(tmp_path / "layout")
    stored = delivery.status_lookup_layout(spark, load(spark, sf001, "order_statuses"), path, files=8)
    one = stored.where("order_id = 77").inputFiles()
    assert stored.count() == load(spark, sf001, "order_statuses").count()
    files = spark.read.parquet(path).inputFiles()
    hits = [f for f in files if spark.read.parquet(f).where("order_id = 77").count() > 0]
    assert len(files) >= 4 and len(hits) == 1 and len(one) >= 1


def test_no_cartesian_product_or_python_rows_in_heavy_jobs(spark, sf001):
    jobs = [
        cars.brand_year_price(load(spark, sf001, "car_sales_raw")),
        cafes.top_by_type(load(spark, sf001, "cafe_reports"), load(spark, sf001, "cafe_menus")),
        workforce.best_workers_all(load(spark, sf001, "employees"), load(spark, sf001, "work_logs")),
        delivery.age_preferences(*[load(spark, sf001, t) for t in ["food_orders", "order_items", "dishes",
                                                                    "app_users"]], "2024-01-01"),
        delivery.unpaid_by_city(load(spark, sf001, "food_orders"), load(spark, sf001, "order_statuses")),
    ]
    for df in jobs:
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_single_operator_jobs_keep_filters_at_the_scan_and_limit_before_the_shuffle(spark, sf001):
    from tessera.plans import primitives
    text = plan(primitives.first_quarter_mid_orders(spark, sf001))
    assert "GreaterThanOrEqual(order_dt" in text and "LessThanOrEqual(final_cost" in text
    assert "ReadSchema: struct<order_id:bigint,order_dt:timestamp_ntz,final_cost:decimal(14,2)>" in text
    top = plan(primitives.largest_orders_per_city(spark, sf001))
    assert top.count("WindowGroupLimit (") >= 2
    assert "ReadSchema: struct<order_id:bigint,city_id:int,final_cost:decimal(14,2)>" in top
    assert "ReadSchema: struct<order_id:bigint,order_dt:timestamp_ntz,final_cost:decimal(14,2)>" in plan(
        primitives.order_amounts(spark, sf001))


def test_rate_fold_streams_sorted_rows_without_collecting_a_key(spark):
    from tessera.operators.fold import ordered_fold
    reqs = spark.createDataFrame([("a", 1, 5), ("a", 2, -3)], "k string, seq long, v int")
    init = spark.createDataFrame([("a", 1000)], "k string, s int")
    text = plan(ordered_fold(reqs, "k", "seq", "v", init, "s", lambda cur, v: cur + v))
    assert "MapInArrow" in text or "PythonMapInArrow" in text
    assert "collect_list" not in text


def test_tables_stored_by_order_join_without_a_shuffle(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = delivery.order_units(load(spark, sf001, "food_orders"), load(spark, sf001, "order_items"), str(tmp_path), 4)
        text = plan(df)
        assert "SortMergeJoin" in text and "Exchange" not in text and "Bucketed: true" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
