"""Delivery reports on small made-up rows whose results can be read off by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tessera.plans import delivery, payments

NOON = dt.datetime(2022, 1, 5, 12)
LATER = dt.datetime(2022, 1, 5, 13)
ORDERS = ("order_id long, order_dt timestamp_ntz, user_id string, device_type string, city_id int, "
          "total_cost decimal(14,2), discount decimal(14,2), final_cost decimal(14,2)")
STATUSES = "order_id long, status_id int, status_dt timestamp_ntz"


def orders(spark, *rows):
    """Orders from (order_id, time, user_id, city_id, final_cost)."""
    return spark.createDataFrame([(i, t, u, "phone", c, None, None, cost and Decimal(cost)) for i, t, u, c, cost in rows],
                                 ORDERS)


def values(df):
    return [tuple(r) for r in df.collect()]


def test_city_ranking_counts_repeats_and_stops_before_the_end(spark):
    placed = orders(spark, (1, dt.datetime(2022, 1, 1), "a", 1, "10.00"), (1, dt.datetime(2022, 1, 1), "a", 1, "10.00"),
                    (2, NOON, "a", 2, "20.00"), (3, NOON, "a", 3, None), (4, NOON, "a", 9, "99.00"),
                    (5, dt.datetime(2022, 2, 1), "a", 2, "50.00"))
    cities = spark.createDataFrame([(1, "Omsk"), (2, "Kazan"), (3, "Tver")], "city_id int, city_name string")
    ranked = values(delivery.city_ranking(placed, cities, "2022-01-01", "2022-02-01"))
    assert sorted(ranked) == [(1, "Kazan", Decimal("20.00")), (2, "Omsk", Decimal("20.00")), (3, "Tver", None)]


def test_surnames_match_exactly_and_sort_by_id_descending(spark):
    users = spark.createDataFrame([("a", "Ann", "KIM"), ("c", "Cid", "KIM"), ("b", "Bob", "Kim"), ("d", "Dan", "KIM "),
                                   ("a", "Ann", "KIM"), ("e", "Eve", None)],
                                  "user_id string, first_name string, last_name string")
    listed = spark.createDataFrame([("KIM",), ("KIM",), (None,)], "last_name string")
    assert values(delivery.users_by_surname(users, listed)) == [("c", "Cid"), ("a", "Ann"), ("a", "Ann")]


def test_slowest_statements_order_by_the_unrounded_mean(spark):
    rows = [("x", 0, Decimal("1.00"), 1), ("x", 0, Decimal("1.01"), None), ("y", 0, Decimal("1.01"), 2),
            ("z", 1, Decimal("9.00"), 3)]
    stats = spark.createDataFrame(rows, "query string, dbid long, exec_time decimal(18,2), rows long")
    assert values(delivery.slowest_statements(stats, 0)) == [
        ("y", Decimal("1.01"), Decimal("1.01"), Decimal("1.01"), Decimal("1.01"), 1, 2),
        ("x", Decimal("1.01"), Decimal("2.01"), Decimal("1.00"), Decimal("1.01"), 2, 1)]


def test_payment_range_of_one_city_and_of_all(spark):
    placed = orders(spark, (1, NOON, "a", 2, "5.00"), (2, NOON, "a", 2, "7.00"), (3, NOON, "a", None, "1.00"),
                    (4, NOON, "a", 5, None))
    paid = spark.createDataFrame([(1, Decimal("5.00")), (2, Decimal("7.00")), (3, Decimal("1.00")), (4, None),
                                  (8, Decimal("99.00"))], "order_id long, payment_sum decimal(14,2)")
    assert values(delivery.city_payment_range(paid, placed, 2)) == [(Decimal("7.00"), Decimal("5.00"))]
    assert values(delivery.city_payment_range(paid, placed, 77)) == [(None, None)]
    assert set(values(delivery.city_payment_range_all(paid, placed))) == {
        (2, Decimal("7.00"), Decimal("5.00")), (None, Decimal("1.00"), Decimal("1.00")), (5, None, None)}


def test_restaurant_mean_price_includes_both_ends_of_a_period(spark):
    day = dt.date(2023, 6, 30)
    dishes = spark.createDataFrame([(1, "ab1"), (2, "ab1"), (3, "AB1")], "object_id long, rest_id string")
    prices = spark.createDataFrame(
        [(1, Decimal("1.00"), day, None), (1, Decimal("1.00"), day, None), (2, Decimal("2.00"), dt.date(2023, 1, 1), day),
         (2, Decimal("50.00"), dt.date(2023, 7, 1), None), (3, Decimal("9.00"), day, None)],
        "dishes_id long, price decimal(10,2), date_begin date, date_end date")
    assert abs(values(delivery.restaurant_avg_price(dishes, prices, "b1", day))[0][0] - 4 / 3) < 1e-12
    assert values(delivery.restaurant_avg_price(dishes, prices, "none", day)) == [(None,)]


def test_order_count_and_current_status_of_one_user(spark):
    placed = orders(spark, (1, NOON, "a", 1, "5.00"), (1, NOON, "a", 1, "5.00"), (2, NOON, "b", 1, "6.00"))
    statuses = spark.createDataFrame([(1, 1, NOON), (1, 2, LATER), (1, 3, LATER), (1, 9, LATER), (2, 1, NOON)], STATUSES)
    names = spark.createDataFrame([(1, "created"), (2, "paid"), (3, "cooking")], "status_id int, status_name string")
    assert values(delivery.user_order_count(placed, "a")) == [(2,)]
    assert values(delivery.user_order_count(placed, "A")) == [(0,)]
    now = values(delivery.current_status(placed, statuses, names, "a"))
    assert sorted(r[3] for r in now) == ["cooking", "cooking", "paid", "paid"]
    assert {r[:3] for r in now} == {(1, NOON, Decimal("5.00"))}


def test_unpaid_orders_count_repeats_and_orders_without_status(spark):
    placed = orders(spark, (1, NOON, "a", 1, None), (1, NOON, "a", 1, None), (2, NOON, "a", 1, None),
                    (3, NOON, "a", 1, None), (4, NOON, "a", None, None), (5, NOON, "a", 6, None))
    statuses = spark.createDataFrame([(1, 1, NOON), (1, 3, NOON), (2, None, NOON), (5, 2, NOON)], STATUSES)
    assert set(values(delivery.unpaid_by_city(placed, statuses))) == {(1, 4, 5), (None, 1, 0), (6, 0, 0)}
    assert values(delivery.unpaid_status_rows(placed, statuses, 1)) == [(5,)]
    assert values(delivery.unpaid_status_rows(placed, statuses, 6)) == [(0,)]


def test_merged_payments_continue_stored_keys(spark, tmp_path):
    placed = orders(spark, (1, NOON, "a", 1, "5.00"), (2, NOON, "b", 1, "5.00"))
    wanted = spark.createDataFrame([(1, 1, Decimal("2.50")), (2, 8, Decimal("9.00"))],
                                   "seq long, order_id long, sum decimal(14,2)")
    paths = str(tmp_path / "statuses"), str(tmp_path / "sales")
    for _ in range(2):
        added = values(payments.add_payments_merged(spark, wanted, placed, *paths, NOON))
    assert [(r[0], r[1], r[3], r[4]) for r in added] == [(2, 1, "a", Decimal("2.50"))]
    assert sorted(r.order_id for r in spark.read.parquet(paths[0]).collect()) == [1, 1, 8, 8]
    assert spark.read.parquet(paths[1]).count() == 2


def test_omitted_columns_take_defaults_and_given_nulls_stay(spark, tmp_path):
    path = str(tmp_path / "orders")
    orders(spark, (7, NOON, "a", 1, "5.00")).write.parquet(path)
    omitted = spark.createDataFrame([(1, "b")], "seq long, user_id string")
    given = spark.createDataFrame([(1, "c", None)], "seq long, user_id string, discount decimal(14,2)")
    first = delivery.place_orders(spark, omitted, path, defaults={"discount": 0}).first()
    second = delivery.place_orders(spark, given, path, NOON, {"discount": 0}).first()
    assert (first.order_id, first.discount, first.city_id) == (8, Decimal("0.00"), None)
    assert abs(first.order_dt - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)) < dt.timedelta(hours=1)
    assert (second.order_id, second.discount) == (9, None)


def test_days_default_to_today(spark):
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    placed = orders(spark, (1, now - dt.timedelta(days=2), "a", 1, None), (2, now + dt.timedelta(days=1), "a", 1, None))
    assert values(delivery.orders_today(placed)) == [(2,)]
    assert [r[0] for r in values(delivery.logs_from_day(placed, time_col="order_dt"))] == [2]


def test_stage_times_take_the_middle_of_an_even_number_of_steps(spark):
    minutes = [0, 1, 5, 100]
    rows = [(i, 1, NOON) for i in range(4)] + [(i, 2, NOON + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [rows[0], (9, 1, NOON), (50, 1, NOON), (50, 3, LATER)]
    placed = orders(spark, *[(i, NOON, "a", 1, None) for i in (0, 0, 1, 2, 3, 9)])
    got = values(delivery.stage_times(spark.createDataFrame(rows, STATUSES), placed))
    assert sorted(got, key=str) == [(1, 1, 2, 4, 26.5, 3.0), (None, 1, 3, 1, 60.0, 60.0)]


def test_retention_counts_customers_once_a_month(spark):
    placed = orders(spark, (1, NOON, "a", 1, None), (2, LATER, "a", 1, None), (3, NOON, "b", 1, None), (4, NOON, None, 1, None),
                    (5, dt.datetime(2022, 3, 1), "b", 1, None), (6, dt.datetime(2022, 3, 1), "c", 1, None))
    january, march = dt.date(2022, 1, 1), dt.date(2022, 3, 1)
    assert sorted(values(delivery.customer_retention(placed))) == [
        (january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5), (march, 0, 1, 1, 1.0)]


def test_revenue_takes_the_price_that_began_last(spark):
    placed = orders(spark, (1, NOON, "a", 1, None), (1, NOON, "a", 1, None))
    items = spark.createDataFrame([(1, 7, 2), (1, 7, 1), (1, 8, 5), (1, 7, None), (1, 99, 1), (2, 7, 1)],
                                  "order_id long, item long, count int")
    dishes = spark.createDataFrame([(7, "r"), (8, "r")], "object_id long, rest_id string")
    day = dt.date(2022, 1, 5)
    prices = spark.createDataFrame([(7, Decimal(9), dt.date(2021, 1, 1), None), (7, Decimal(3), dt.date(2022, 1, 1), day),
                                    (7, Decimal(4), dt.date(2022, 1, 1), day), (8, Decimal(1), dt.date(2022, 1, 6), None)],
                                   "dishes_id long, price decimal(10,2), date_begin date, date_end date")
    assert values(delivery.restaurant_revenue(placed, items, dishes, prices)) == [("r", dt.date(2022, 1, 1), 8, 5, Decimal(12))]
