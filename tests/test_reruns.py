"""Stored tables after a second run with changed input, and values at the edges of a rule."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.operators.spatial import nearest_positions
from tessera.plans import cars, delivery, payments, workforce
from tessera.sources.sinks import write_table

DAY = dt.date(2023, 6, 15)


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_id long, order_dt timestamp_ntz, user_id string")


def test_full_reload_replaces_every_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(20).withColumn("k", F.col("id") % 4), path, partition_by=["k"])
    write_table(spark.range(5).withColumn("k", F.lit(9)), path, partition_by=["k"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]


def test_refreshing_a_day_that_became_empty_removes_its_rows(spark, tmp_path):
    user = "00000000-0000-0000-0000-000000000001"
    users = spark.createDataFrame([(user, "1990-01-01")], "user_id string, birth_date string")
    dishes = spark.createDataFrame([(1, 1, 0, 0)], "object_id long, spicy int, fish int, meat int")
    items = spark.createDataFrame([(1, 1, 2), (2, 1, 3)], "order_id long, item long, count int")
    noon = dt.datetime(2023, 6, 15, 12)
    both = _orders(spark, [(1, noon, user), (2, noon + dt.timedelta(days=1), user)])
    path = str(tmp_path / "store")
    write_table(delivery.age_preferences(both, items, dishes, users, "2024-01-01"), path, partition_by=["day"])
    left = both.where("order_id = 2")
    got = delivery.refresh_age_preferences(spark, left, items, dishes, users, path, "2023-06-15", "2024-01-01")
    assert got.count() == 0
    assert [r.day for r in spark.read.parquet(path).collect()] == [DAY + dt.timedelta(days=1)]


def test_history_seeds_each_employee_once(spark, tmp_path):
    changes = spark.createDataFrame([], "employee_id string, seq long, old_rate int, new_rate int")
    one = spark.createDataFrame([("a", "A", 500)], "id string, name string, rate int")
    two = one.unionByName(spark.createDataFrame([("b", "B", 700)], "id string, name string, rate int"))
    path = str(tmp_path / "history")
    workforce.record_history(spark, workforce.history_rows(one, changes, DAY), path, first_run=True)
    change = spark.createDataFrame([("a", 1, 500, 600)], "employee_id string, seq long, old_rate int, new_rate int")
    workforce.record_history(spark, workforce.history_rows(two, change, DAY), path, first_run=False)
    rows = spark.read.parquet(path).orderBy("id").collect()
    assert [(r.employee_id, r.rate) for r in rows] == [("a", 500), ("b", 700), ("a", 600)]


def test_date_migration_types_the_staging_table(spark, tmp_path):
    path = str(tmp_path / "staging")
    write_table(spark.createDataFrame([(1, "2020-02-29")], "id long, date string"), path)
    assert cars.date_migration(spark, path).count() == 0
    assert spark.read.parquet(path).first().date == dt.date(2020, 2, 29)
    write_table(spark.createDataFrame([(1, "2021-02-29")], "id long, date string"), path)
    assert [r.id for r in cars.date_migration(spark, path).collect()] == [1]
    assert dict(spark.read.parquet(path).dtypes)["date"] == "string"


def test_user_migration_stops_on_a_bad_date(spark, tmp_path):
    row = [("00000000-0000-0000-0000-000000000001", "A", "B", 1, "male", "1990-02-31")]
    source, out = str(tmp_path), str(tmp_path / "out")
    write_table(spark.createDataFrame(row, "user_id string, first_name string, last_name string, city_id int, "
                                           "gender string, birth_date string"), f"{source}/app_users.parquet")
    with pytest.raises(ValueError, match="cannot convert"):
        delivery.users_migration_job(spark, source, out)
    assert spark.read.parquet(f"{out}/failures").count() == 1


def test_mean_prices_keep_the_exact_quotient(spark):
    dishes = spark.createDataFrame([(i, "r", 1, 0, 0) for i in range(3)],
                                   "object_id long, rest_id string, fish int, meat int, spicy int")
    prices = spark.createDataFrame([(i, Decimal(p), DAY, None) for i, p in enumerate(("1.00", "1.00", "2.00"))],
                                   "dishes_id long, price decimal(10,2), date_begin date, date_end date")
    assert delivery.restaurant_avg_price(dishes, prices, "r", DAY).first().avg == pytest.approx(4 / 3, abs=1e-9)
    assert sorted(r.avg for r in delivery.category_avg_price(dishes, prices).collect() if r.avg) == [
        pytest.approx(4 / 3, abs=1e-9)]


def test_nearest_position_across_the_date_line(spark):
    rows = [("g", 179.99, 0.0), ("g", -179.99, 0.0), ("g", 179.0, 0.0), *[("g", float(x), 40.0) for x in range(-170, 170, 5)]]
    near = nearest_positions(spark.createDataFrame(rows, "g string, lon double, lat double"), "g", "lon", "lat")
    found = {r.lon: (r.near_lon, r.dist) for r in near.where("lat = 0").collect()}
    assert found[179.99][0] == -179.99 and found[-179.99][0] == 179.99
    assert found[179.99][1] == pytest.approx(2226.4, abs=1)


RAW_SALE = "id long, auto string, gasoline_consumption float, price double, date string, person_name string, phone string, discount int, brand_origin string"


def _tables(spark, path):
    return {name: sorted(map(tuple, spark.read.parquet(f"{path}/{name}").collect()), key=str) for name in cars.TABLES}


def test_a_later_batch_of_sales_keeps_stored_rows_and_repeats_nothing(spark, tmp_path):
    first = [(1, "Audi A1, red", 5.0, 10.0, "2022-01-01", "Ann", "1", 5, "DE"), (2, "BMW A1, Blue ", None, 20.0, None, None, "2", 0, None)]
    later = [(3, "Audi A1, red", 9.0, 30.0, "2023-01-01", "Ann", "1", 7, "XX"), (3, "Audi A1, red", 9.0, 30.0, "2023-01-01", "Ann", "1", 7, "XX"),
             (4, "Kia Rio, green", 6.0, 40.00005, "2023-01-02", "Bob", None, 7, "KR"), (1, "Kia Ceed, black", 1.0, 1.0, "2023-01-02", "Eve", "9", 0, "KR")]
    path = str(tmp_path)
    cars.load_normalized(spark, spark.createDataFrame(first, RAW_SALE), path)
    before = _tables(spark, path)
    batch = spark.createDataFrame(later, RAW_SALE).drop("discount")
    added = cars.append_sales(spark, batch, path).collect()
    assert sorted((r.sale_id, r.brand, r.model, r.color, r.client_name, r.discount) for r in added) == [
        (3, "Audi", "A1", "red", "Ann", 0), (3, "BMW", "A1", "red", "Ann", 0), (4, "Kia", "Rio", "green", None, 0)]
    after = _tables(spark, path)
    for name in cars.TABLES:
        assert set(before[name]) <= set(after[name])
        if name != "sales":
            assert sorted(r[0] for r in after[name]) == list(range(1, len(after[name]) + 1))
    assert [r[1] for r in after["countries"]] == ["DE", "KR", "XX"]
    assert "Ceed" not in {r[1] for r in after["car_models"]}  # sale 1 is stored, so another row of it brings nothing
    assert cars.append_sales(spark, batch, path).count() == 0
    assert _tables(spark, path) == after


def test_a_staff_list_merges_once(spark, tmp_path):
    people = "id string, name string, rate int"
    employees = spark.createDataFrame([("a", "A", 500), ("b", "B", None), ("c", "C", 700), ("d", "D", 800)], people)
    staff = spark.createDataFrame([("a", "A", 600), ("b", "B", None), ("d", "Dee", 800), ("e", "E", 900), ("e", "E", 900), ("f", "F", None)], people)
    none = spark.createDataFrame([], "employee_id string, seq long, old_rate int, new_rate int")
    history, out = str(tmp_path / "history"), str(tmp_path / "employees")
    workforce.record_history(spark, workforce.history_rows(employees, none, DAY), history, first_run=True)
    merged = workforce.sync_staff(spark, employees, staff, history, out, DAY)
    assert sorted(map(tuple, merged.collect())) == [
        ("a", "A", 600, "updated"), ("b", "B", None, "unchanged"), ("c", "C", 700, "unchanged"), ("d", "Dee", 800, "updated"),
        ("e", "E", 900, "inserted"), ("f", "F", None, "inserted")]
    rows = spark.read.parquet(history).where("id > 4").collect()
    assert sorted((r.employee_id, r.rate, r.from_date) for r in rows) == [("a", 600, DAY), ("e", 900, DAY)]
    again = workforce.sync_staff(spark, merged.drop("change"), staff, history, str(tmp_path / "again"))
    assert {r.change for r in again.collect()} == {"unchanged"} and spark.read.parquet(history).count() == 6
    with pytest.raises(Exception, match="two different rows"):
        workforce.merged_staff(employees, staff.unionByName(staff.withColumn("rate", F.lit(1)))).collect()


def test_old_payments_move_once_and_stored_sales_stay(spark, tmp_path):
    noon = dt.datetime(2023, 6, 15, 12)
    orders = spark.createDataFrame([(1, "u"), (1, "u"), (2, "v"), (3, "w")], "order_id long, user_id string")
    statuses = spark.createDataFrame([(1, 2, noon), (1, 2, noon + dt.timedelta(days=1)), (1, 7, noon), (2, 2, noon), (9, 2, noon)],
                                     "order_id long, status_id int, status_dt timestamp_ntz")
    old = spark.createDataFrame([(1, Decimal("5.00")), (2, None), (3, Decimal("7.00"))], "order_id long, payment_sum decimal(14,2)")
    request = spark.createDataFrame([(1, 3, Decimal("1.005"))], "seq long, order_id long, sum decimal(14,3)")
    path = str(tmp_path / "sales_new")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # times are UTC in any session
    try:
        payments.add_payments_merged(spark, request, orders, str(tmp_path / "statuses"), path, noon)
        moved = payments.backfill_sales(spark, old, orders, statuses, path)
        rows = moved.selectExpr("sale_id", "order_id", "unix_seconds(sale_dt) AS t", "user_id", "amount").orderBy("order_id").collect()
        assert payments.backfill_sales(spark, old, orders, statuses, path).count() == 0
        assert {r.t for r in spark.read.parquet(path).where("sale_id = 1").selectExpr("unix_seconds(sale_dt) AS t").collect()} == {rows[0].t}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    second = int(noon.replace(tzinfo=dt.timezone.utc).timestamp())
    assert [tuple(r)[1:] for r in rows] == [(1, second, "u", Decimal("5.00")), (2, second, "v", None), (3, None, "w", Decimal("7.00"))]
    assert sorted(r.sale_id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_mean_price_of_all_restaurants_equals_that_of_each(spark):
    dishes = spark.createDataFrame([(i, "r") for i in range(17)], "object_id long, rest_id string")
    prices = spark.createDataFrame([(i, Decimal(i * i * 7 + 3) / 100, DAY, None) for i in range(17)],
                                   "dishes_id long, price decimal(10,2), date_begin date, date_end date")
    assert delivery.restaurant_avg_price_all(dishes, prices, DAY).first().avg == delivery.restaurant_avg_price(dishes, prices, "r", DAY).first().avg


def test_price_noise_of_small_prices(spark):
    rows = [(1, "A B, c", None, 0.30000000000000004, None, None, None, 0, None), (2, "A B, c", None, 0.3, None, None, None, 0, None)]
    assert [r.id for r in cars.price_noise(spark.createDataFrame(rows, RAW_SALE)).collect()] == [1]


LOGS = "employee_id string, project_id string, work_date date, work_hours int, required_review boolean, is_paid boolean"


def _files(path):
    return {str(f.relative_to(path)): f.stat().st_mtime_ns for f in path.rglob("*.parquet")}


def test_a_month_is_paid_once_and_other_months_keep_their_files(spark, tmp_path):
    june, july = dt.date(2023, 6, 5), dt.date(2023, 7, 5)
    logs = [("a", "p", june, 100, False, False), ("a", "q", june, 70, False, False), ("a", "p", june, None, False, False),
            ("a", "p", june, 5, True, False), ("a", "p", june, 6, None, False), ("a", "p", june, 7, False, True),
            ("b", "p", june, 8, False, False), ("x", "p", june, 9, False, False), ("a", "p", july, 8, False, False)]
    employees = spark.createDataFrame([("a", "A", 100), ("b", "B", None), ("c", "C", 1)], "id string, name string, rate int")
    stored, payments_path = tmp_path / "logs", str(tmp_path / "payments")
    workforce.store_by_month(spark.createDataFrame(logs, LOGS), str(stored))
    before = _files(stored)
    first = workforce.pay_month(spark, employees, str(stored), payments_path, "2023-06-01", "2023-06-30")
    assert sorted(map(tuple, first.collect())) == [("a", "A", 170, Decimal("17250.00"), 7, 11), ("b", "B", 0, None, 0, 8)]
    after = _files(stored)
    assert {f for f in before if f in after} == {f for f in before if "month=202307" in f}
    rows = spark.read.parquet(str(stored))
    assert rows.count() == len(logs) and rows.where("is_paid").count() == 3
    again = workforce.pay_month(spark, employees, str(stored), payments_path, "2023-06-01", "2023-06-30")
    assert sorted(map(tuple, again.collect())) == [("a", "A", 0, None, 177, 11), ("b", "B", 0, None, 0, 8)]
    assert _files(stored) == after and spark.read.parquet(payments_path).count() == 1


def test_late_orders_are_folded_in_once(spark, tmp_path):
    user = "00000000-0000-0000-0000-000000000001"
    users = spark.createDataFrame([(user, "1990-01-01")], "user_id string, birth_date string")
    dishes = spark.createDataFrame([(1, 1, 0, 0), (2, 0, 1, 0)], "object_id long, spicy int, fish int, meat int")
    items = spark.createDataFrame([(1, 1, 3), (2, 2, 1), (3, 1, 5)], "order_id long, item long, count int")
    noon = dt.datetime(2023, 6, 15, 12)
    orders = _orders(spark, [(1, noon, user), (2, noon, user), (3, noon + dt.timedelta(days=1), user)])
    store = tmp_path / "store"
    delivery.add_preferences(spark, orders.where("order_id <> 2"), items, dishes, users, str(store), "first", "2024-01-01")
    old = _files(store)
    for _ in range(2):
        touched = delivery.add_preferences(spark, orders.where("order_id = 2"), items, dishes, users, str(store), "late", "2024-01-01")
        assert [tuple(r) for r in touched.collect()] == [(DAY, "30-40", 1, 4, 75.0, 25.0, 0.0)]
        assert old.items() <= _files(store).items()


def test_long_days_go_to_review_once(spark, tmp_path):
    logs = [("a", "p", DAY, 10, False, False), ("a", "q", DAY, 7, None, True), ("b", "p", DAY, 16, False, False), ("x", "p", DAY, 17, True, False),
            ("a", "p", dt.date(2023, 7, 1), 9, False, False)]
    employees, path = spark.createDataFrame([("a", "A", 1)], "id string, name string, rate int"), tmp_path / "logs"
    workforce.store_by_month(spark.createDataFrame(logs, LOGS), str(path))
    july = {k: v for k, v in _files(path).items() if "month=202307" in k}
    for newly in (2, 0):
        rows = workforce.review_long_days(spark, employees, str(path)).orderBy("employee_id").collect()
        assert [tuple(r) for r in rows] == [("a", "A", DAY, 17, 2, newly), ("x", None, DAY, 17, 1, 0)]
    assert spark.read.parquet(str(path)).where("required_review").count() == 3 and july.items() <= _files(path).items()


def test_visits_cross_midnight_and_end_after_the_gap(spark):
    def at(minutes):
        return dt.datetime(2024, 1, 1, 23) + dt.timedelta(minutes=minutes)
    rows = [(1, 7, "view", at(m)) for m in (0, 30, 59)] + [(2, 7, "error", at(89)), (2, 7, "error", at(89)), (3, 7, "purchase", at(89)),
            (4, 7, None, at(120)), (5, 7, "view", at(3000)), (6, None, "view", at(0)), (7, 7, "view", None)]
    visits = delivery.visitor_sessions(spark.createDataFrame(rows, "event_id long, user_id long, event_type string, ts timestamp_ntz"))
    assert sorted(map(tuple, visits.collect())) == [
        (7, at(0), at(89), 5, 1, 1), (7, at(120), at(120), 1, 0, 0), (7, at(3000), at(3000), 1, 0, 0)]
