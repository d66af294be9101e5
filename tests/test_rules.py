"""Business rules on small hand-made rows, including the awkward cases.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.plans import cafes, cars, delivery, payments, workforce

D = dt.date
RAW_COLS = ("id bigint, auto string, gasoline_consumption float, price double, date string, "
            "person_name string, phone string, discount int, brand_origin string")


def raw_sales(spark, rows):
    return spark.createDataFrame(rows, RAW_COLS)


def test_auto_text_splits_into_brand_model_colour(spark):
    raw = raw_sales(spark, [(1, "Tesla Model 3, red", None, 100.0, "2022-01-05", "Ann", "+1-1", 0, "USA")])
    row = cars.sales_fact(raw).collect()[0]
    assert (row.brand, row.model, row.color) == ("Tesla", "Model 3", "red")


def test_null_client_keys_never_match_and_capital_colours_find_nothing(spark):
    raw = raw_sales(spark, [
        (1, "Kia Rio, Red", 7.0, 90.0, "2022-01-05", "Ann", "+1-1", 10, "Korea"),
        (2, "Kia Rio, red", 7.0, 90.0, "2022-01-06", None, "+1-1", 10, "Korea"),
    ])
    rows = {r.sale_id: r for r in cars.sales_fact(raw).collect()}
    assert rows[1].color is None and rows[2].color == "red"
    assert rows[1].client_name == "Ann" and rows[2].client_name is None
    tables = cars.build_tables(raw)
    assert sorted(r.name for r in tables["colors"].collect()) == ["red"]
    assert tables["clients"].count() == 2


def test_shared_model_name_fans_out_and_breaks_the_sale_key(spark):
    raw = raw_sales(spark, [
        (1, "Alpha Rio, red", 7.0, 90.0, "2022-01-05", "Ann", "+1-1", 0, None),
        (2, "Beta Rio, blue", 7.0, 90.0, "2022-01-06", "Bob", "+7-1", 0, None),
    ])
    assert cars.sales_fact(raw).count() == 4
    assert {(r.sale_id, r.n) for r in cars.sales_key_violations(raw).collect()} == {(1, 2), (2, 2)}


def test_list_price_undoes_the_discount_and_a_full_discount_fails(spark):
    raw = raw_sales(spark, [(1, "Kia Rio, red", 7.0, 90.0, "2022-01-05", "Ann", "+1-1", 10, "Korea")])
    row = cars.country_list_price(raw).collect()[0]
    assert row.price_max == pytest.approx(100.0)
    broken = raw_sales(spark, [(1, "Kia Rio, red", 7.0, 0.0, "2022-01-05", "Ann", "+1-1", 100, "Korea")])
    with pytest.raises(Exception):
        cars.country_list_price(broken).collect()


def test_loading_twice_gives_the_same_tables(spark, tmp_path):
    raw = raw_sales(spark, [
        (1, "Kia Rio, red", 7.0, 90.0, "2022-01-05", "Ann", "+1-1", 10, "Korea"),
        (2, "Lada Vesta Sport, white", None, 50.0, None, "Bob", None, 0, None),
        (2, "Lada Vesta Sport, white", None, 50.0, None, "Bob", None, 0, None),
    ])
    first = sorted(cars.load_normalized(spark, raw, str(tmp_path / "a")).collect())
    second = sorted(cars.load_normalized(spark, raw, str(tmp_path / "a")).collect())
    assert first == second and len(first) == 2
    ids = sorted(r.id for r in spark.read.parquet(str(tmp_path / "a" / "car_models")).collect())
    assert ids == [1, 2]


def test_date_migration_lists_bad_dates_before_converting(spark, tmp_path):
    raw = raw_sales(spark, [(1, "Kia Rio, red", 7.0, 90.0, "2022-02-30", "Ann", "+1-1", 0, None),
                            (2, "Kia Rio, red", 7.0, 90.0, " 2022-02-03 ", "Ann", "+1-1", 0, None)])
    path = str(tmp_path / "staging")
    raw.write.parquet(path)
    bad = cars.date_migration(spark, path).collect()
    assert [(r.id, r.date) for r in bad] == [(1, "2022-02-30")]


# --- cafes ----------------------------------------------------------------------------------

REPORT_COLS = ("report_date date, cafe_name string, type string, avg_check decimal(12,2), manager string, "
               "manager_phone string, latitude double, longitude double")


def reports(spark, rows):
    return spark.createDataFrame(rows, REPORT_COLS)


def menus(spark, rows):
    return spark.createDataFrame(rows, "cafe_name string, menu string")


def test_tenure_is_half_open_and_year_change_skips_2023(spark):
    r = reports(spark, [
        (D(2022, 1, 1), "Cafe", "bar", Decimal("100.00"), "M", "1", 55.7, 37.6),
        (D(2022, 1, 31), "Cafe", "bar", Decimal("100.00"), "M", "1", 55.7, 37.6),
        (D(2023, 5, 1), "Cafe", "bar", Decimal("500.00"), "M", "1", 55.7, 37.6),
        (D(2024, 5, 1), "Cafe", "bar", Decimal("110.00"), "M", "1", 55.7, 37.6),
    ])
    m = menus(spark, [("Cafe", '{"Кофе": {"x": 1}}')])
    tenure = cafes.manager_tenure(r, m).collect()[0]
    assert (tenure.period_start, tenure.period_end) == (D(2022, 1, 1), D(2024, 5, 2))
    yoy = {row.year: row for row in cafes.year_over_year(r, m).collect()}
    assert set(yoy) == {2022, 2024}
    assert yoy[2024].prev_avg_check == Decimal("100.00") and yoy[2024].change_pct == Decimal("10.00")


def test_pizza_counts_keep_ties_and_last_duplicate_key_wins(spark):
    r = reports(spark, [
        (D(2022, 1, 1), "A", "pizzeria", Decimal("1.00"), "M", "1", 55.7, 37.6),
        (D(2022, 1, 1), "B", "bar", Decimal("1.00"), "M", "1", 55.8, 37.7),
        (D(2022, 1, 1), "C", "bar", Decimal("1.00"), "M", "1", 55.9, 37.8),
    ])
    m = menus(spark, [
        ("A", '{"Пицца": {"p1": 100, "p2": 450.5, "p3": 300}}'),
        ("B", '{"Пицца": {"q1": 100, "q2": 200, "q2": 999}, "Пицца": {"a": 1, "b": 2, "c": 3}}'),
        ("C", '{"Салат": {"s": 1}}'),
    ])
    assert sorted((x.name, x.pizza_count) for x in cafes.most_pizzas(r, m).collect()) == [("A", 3), ("B", 3)]
    priciest = {x.name: (x.pizza_name, x.pizza_price) for x in cafes.priciest_pizza(r, m).collect()}
    assert priciest == {"A": ("p2", 451), "B": ("c", 3)}


def test_points_on_an_edge_are_in_no_district(spark):
    square = [[{"lon": 0.0, "lat": 0.0}, {"lon": 1.0, "lat": 0.0}, {"lon": 1.0, "lat": 1.0}, {"lon": 0.0, "lat": 1.0}]]
    districts = spark.createDataFrame([("inside", square), ("empty", [[{"lon": 5.0, "lat": 5.0},
                                       {"lon": 6.0, "lat": 5.0}, {"lon": 6.0, "lat": 6.0}]])],
                                      "district_name string, rings array<array<struct<lon:double,lat:double>>>")
    r = reports(spark, [
        (D(2022, 1, 1), "In", "bar", Decimal("1.00"), "M", "1", 0.5, 0.5),
        (D(2022, 1, 1), "Edge", "bar", Decimal("1.00"), "M", "1", 0.0, 0.5),
    ])
    m = menus(spark, [("In", "{}"), ("Edge", "{}")])
    located = {x.name: x.district_name for x in cafes.restaurant_districts(r, m, districts).collect()}
    assert located == {"In": "inside", "Edge": None}
    assert [(x.district_name, x.rest_count) for x in cafes.district_extremes(r, m, districts).collect()] == [("inside", 1)]


def test_unknown_types_are_quarantined_and_reported(spark):
    r = reports(spark, [
        (D(2022, 1, 1), "A", "Pizzeria", Decimal("1.00"), "M", "1", 55.7, 37.6),
        (D(2022, 1, 1), "B", "bar", Decimal("1.00"), "M", "1", 55.7, 37.6),
    ])
    assert [x.cafe_name for x in cafes.type_violations(r).collect()] == ["A"]
    assert [x.cafe_name for x in cafes.clean_reports(r).collect()] == ["B"]


# --- workforce ------------------------------------------------------------------------------

EMP_COLS = "id string, name string, rate int"


def test_rate_changes_truncate_floor_and_compound(spark):
    employees = spark.createDataFrame([("e1", "A", 1250), ("e2", "B", 520), ("e3", "C", None)], EMP_COLS)
    batch = spark.createDataFrame(
        [(0, '[{"employee_id": "e1", "rate_change": 10}, {"employee_id": "e2", "rate_change": -5},'
             ' {"employee_id": "e1", "rate_change": "-5"}, {"employee_id": "zz", "rate_change": 50},'
             ' {"employee_id": "e3", "rate_change": 5}]')], "batch long, requests string")
    changes = workforce.rate_changes(employees, workforce.rate_requests(batch))
    steps = sorted((r.employee_id, r.seq, r.old_rate, r.new_rate) for r in changes.collect())
    assert steps == [("e1", 0, 1250, 1320), ("e1", 2, 1320, 1235), ("e2", 1, 520, 500), ("e3", 4, None, None)]
    after = {r.id: r.rate for r in workforce.apply_rate_changes(employees, changes).collect()}
    assert after == {"e1": 1235, "e2": 500, "e3": None}


def test_indexing_uses_the_prior_average(spark):
    employees = spark.createDataFrame([("a", "A", 1000), ("b", "B", 2050), ("c", "C", None)], EMP_COLS)
    got = {r.id: r.rate for r in workforce.index_salary(employees, 22).collect()}
    assert got == {"a": 1240, "b": 2440, "c": None}


LOG_COLS = ("employee_id string, project_id string, work_date date, work_hours int, "
            "required_review boolean, is_paid boolean")
PROJ_COLS = "id string, name string, is_active boolean, estimated_time int"


def test_closing_shares_rounded_bonus_and_rejects_closed(spark):
    projects = spark.createDataFrame([("p1", "P1", True, 100), ("p2", "P2", True, 15), ("p3", "P3", False, 10),
                                      ("p4", "P4", None, None), ("p5", "P5", True, 50)], PROJ_COLS)
    logs = spark.createDataFrame(
        [("a", "p1", D(2023, 1, 1), 10, False, False), ("b", "p1", D(2023, 1, 1), 10, True, False),
         ("c", "p1", D(2023, 1, 1), 10, False, True),
         ("a", "p2", D(2023, 1, 1), 5, False, False), ("b", "p2", D(2023, 1, 1), 5, False, False),
         ("a", "p5", D(2023, 1, 1), 60, False, False)], LOG_COLS)
    requests = spark.createDataFrame([("p1", 1), ("p2", 2), ("p3", 3), ("p4", 4), ("p5", 5), ("p1", 6)],
                                     "project_id string, seq long")
    out = workforce.close_projects(projects, logs, requests, D(2023, 4, 10))
    got = sorted((r.project_id, r.outcome, r.bonus_hours, r.bonus_rows) for r in out["results"].collect())
    assert got == [("p1", "closed", 16, 3), ("p1", "rejected", None, 0), ("p2", "closed", 2, 2),
                   ("p3", "rejected", None, 0), ("p4", "closed", None, 0), ("p5", "closed", None, 0)]
    active = {r.id: r.is_active for r in out["projects"].collect()}
    assert active == {"p1": False, "p2": False, "p3": False, "p4": False, "p5": False}


def test_work_log_rules_in_order(spark):
    projects = spark.createDataFrame([("open", "O", True, None), ("shut", "S", False, None)], PROJ_COLS)
    today = D(2023, 4, 10)
    reqs = spark.createDataFrame([
        ("e", "open", today, 0), ("e", "open", today, 16), ("e", "open", today, 17), ("e", "open", today, 25),
        ("e", "shut", today, 25), ("e", "open", D(2023, 4, 2), 8), ("e", "open", D(2023, 4, 3), 8),
        ("e", "open", D(2023, 4, 11), 8), ("e", "unknown", today, None),
    ], "employee_id string, project_id string, work_date date, work_hours int")
    got = [(r.work_hours, r.project_id, r.work_date, r.outcome, r.reason, r.required_review)
           for r in workforce.log_work(reqs, projects, today).collect()]
    assert sorted(got, key=str) == sorted([
        (0, "open", today, "rejected", "hours out of range", None),
        (16, "open", today, "accepted", None, False),
        (17, "open", today, "accepted", None, True),
        (25, "open", today, "rejected", "hours out of range", None),
        (25, "shut", today, "rejected", "project closed", None),
        (8, "open", D(2023, 4, 2), "accepted", None, True),
        (8, "open", D(2023, 4, 3), "accepted", None, False),
        (8, "open", D(2023, 4, 11), "accepted", None, True),
        (None, "unknown", today, "accepted", None, False),
    ], key=str)


def test_history_records_only_real_changes(spark):
    employees = spark.createDataFrame([("e", "E", 500)], EMP_COLS)
    changes = spark.createDataFrame([("e", 1, 500, 500), ("e", 2, 500, 600), ("e", 3, 600, None)],
                                    "employee_id string, seq long, old_rate int, new_rate int")
    rows = workforce.history_rows(employees, changes, D(2023, 1, 1)).collect()
    assert sorted((r.rate, r.from_date) for r in rows if r.rate is not None) == [(500, D(2020, 12, 26)),
                                                                                (600, D(2023, 1, 1))]
    assert len(rows) == 3
    on_date = workforce.rate_on_date(workforce.history_rows(employees, changes, D(2023, 1, 1)), D(2023, 1, 1))
    assert on_date.collect()[0].rate is None


def test_salary_overtime_and_namesakes(spark):
    employees = spark.createDataFrame([("a", "Same", 1000), ("b", "Same", 1000)], EMP_COLS)
    logs = spark.createDataFrame([("a", "p", D(2023, 10, 2), 160, False, False),
                                  ("b", "p", D(2023, 10, 2), 170, False, False),
                                  ("b", "p", D(2023, 10, 3), 5, None, False)], LOG_COLS)
    got = {r.id: r.salary for r in workforce.month_salary(employees, logs, "2023-10-01", "2023-10-31").collect()}
    assert got == {"a": Decimal("160000.00"), "b": Decimal("172500.00")}
    top = workforce.best_workers(employees, logs, "p").collect()
    assert [(r.employee, r.work_hours) for r in top] == [("Same", 335)]


# --- delivery -------------------------------------------------------------------------------


def test_age_bands(spark):
    ages = spark.createDataFrame([(20,), (21,), (40,), (41,), (None,)], "age int")
    got = [r.band for r in ages.select(delivery.age_band(F.col("age")).alias("band")).collect()]
    assert got == ["0-20", "20-30", "30-40", "40-100", "40-100"]


def test_logs_after_day_and_from_day_differ_by_that_day(spark):
    logs = spark.createDataFrame([(1, dt.datetime(2024, 1, 29, 12, 0))], "event_id long, ts timestamp_ntz")
    assert delivery.logs_after_day(logs, "2024-01-29").count() == 0
    assert delivery.logs_from_day(logs, "2024-01-29").count() == 1


def test_unpaid_counts_orders_and_status_rows_differently(spark):
    orders = spark.createDataFrame([(1, 1), (2, 1), (3, 1)], "order_id long, city_id int")
    statuses = spark.createDataFrame([(1, 1), (1, 3), (1, 6), (3, 1), (3, 2)], "order_id long, status_id int")
    assert delivery.unpaid_status_rows(orders, statuses, 1).collect()[0]["count"] == 3
    assert delivery.unpaid_orders(orders, statuses, 1).collect()[0]["count"] == 2
    by_city = delivery.unpaid_by_city(orders, statuses).collect()[0]
    assert (by_city.unpaid_orders, by_city.unpaid_status_rows) == (2, 3)


def test_above_average_is_strict(spark):
    items = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 3, 3)], "order_id long, item long, count int")
    dishes = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "object_id long, name string")
    assert [(r.name, r.orders_quantity) for r in delivery.above_average_dishes(items, dishes).collect()] == [("c", 3)]


def test_payment_for_an_unknown_order_posts_a_status_but_no_sale(spark, tmp_path):
    orders = spark.createDataFrame([(1, "u1"), (1, "u1")], "order_id long, user_id string")
    requests = spark.createDataFrame([(1, 1, Decimal("100.00")), (2, 99, Decimal("5.00"))],
                                     "seq long, order_id long, sum decimal(14,2)")
    statuses = str(tmp_path / "statuses")
    sales = payments.add_payments(spark, requests, orders, statuses, str(tmp_path / "pay"), str(tmp_path / "sales"),
                                  dt.datetime(2024, 1, 1))
    assert sales.count() == 2
    assert spark.read.parquet(statuses).count() == 2
    assert spark.read.parquet(str(tmp_path / "pay")).count() == 2
    more = payments.add_payments(spark, requests, orders, statuses, str(tmp_path / "pay"), str(tmp_path / "sales"),
                                 dt.datetime(2024, 1, 2))
    assert sorted(r.sale_id for r in more.collect()) == [3, 4]


def test_current_status_keeps_ties_at_the_latest_time(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11)
    statuses = spark.createDataFrame([(1, 1, t1), (1, 2, t2), (1, 3, t2), (1, 3, t2), (2, 1, t1)],
                                     "order_id long, status_id int, status_dt timestamp_ntz")
    got = sorted((r.order_id, r.status_id) for r in delivery.latest_statuses(statuses).collect())
    assert got == [(1, 2), (1, 3), (2, 1)]
