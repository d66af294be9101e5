"""Single-operator jobs against their SQL on DuckDB, and direct checks where SQL cannot state the result."""

from __future__ import annotations

import json
import os
import re

import pytest

from helpers import assert_same_rows, duck
from tessera.functions import geo
from tessera.plans import primitives as p

WITH_SQL = {
    p.order_amounts: p.ORDER_AMOUNTS_SQL,
    p.reload_employees: p.EMPLOYEES_SQL,
    p.daily_revenue_appended: p.DAILY_REVENUE_SQL,
    p.paid_orders_view: p.PAID_ORDERS_SQL,
    p.stored_city_revenue: p.CITY_YEAR_REVENUE_SQL,
    p.first_sale_per_id: p.FIRST_SALE_PER_ID_SQL,
    p.numbered_managers: p.NUMBERED_MANAGERS_SQL,
    p.duplicate_order_lines: p.DUPLICATE_ORDER_LINES_SQL,
    p.orders_unknown_city: p.ORDERS_UNKNOWN_CITY_SQL,
    p.car_null_counts: p.CAR_NULL_COUNTS_SQL,
    p.mark_logs_paid: p.MARK_LOGS_PAID_SQL,
    p.order_cost_breakdown: p.ORDER_COST_BREAKDOWN_SQL,
    p.order_casts: p.ORDER_CASTS_SQL,
    p.order_size_bands: p.ORDER_SIZE_BANDS_SQL,
    p.discounted_or_small_orders: p.DISCOUNTED_OR_SMALL_SQL,
    p.sales_missing_phone: p.SALES_MISSING_PHONE_SQL,
    p.orders_changed_by_discount: p.ORDERS_CHANGED_BY_DISCOUNT_SQL,
    p.first_quarter_mid_orders: p.FIRST_QUARTER_MID_ORDERS_SQL,
    p.orders_in_cities: p.ORDERS_IN_CITIES_SQL,
    p.salads_and_water: p.SALADS_AND_WATER_SQL,
    p.restaurant_dish_revenue: p.RESTAURANT_DISH_REVENUE_SQL,
    p.orders_above_mean: p.ORDERS_ABOVE_MEAN_SQL,
    p.order_status_counts: p.ORDER_STATUS_COUNTS_SQL,
    p.order_item_lines: p.ORDER_ITEM_LINES_SQL,
    p.orders_with_city: p.ORDERS_WITH_CITY_SQL,
    p.dishes_with_prices: p.DISHES_WITH_PRICES_SQL,
    p.orders_with_users: p.ORDERS_WITH_USERS_SQL,
    p.ordered_dishes: p.ORDERED_DISHES_SQL,
    p.never_ordered_dishes: p.NEVER_ORDERED_DISHES_SQL,
    p.car_field_counts: p.CAR_FIELD_COUNTS_SQL,
    p.order_cost_summary: p.ORDER_COST_SUMMARY_SQL,
    p.orders_by_city_device: p.ORDERS_BY_CITY_DEVICE_SQL,
    p.city_customers: p.CITY_CUSTOMERS_SQL,
    p.city_devices: p.CITY_DEVICES_SQL,
    p.cafe_manager_lists: p.CAFE_MANAGER_LISTS_SQL,
    p.mobile_revenue_share: p.MOBILE_REVENUE_SHARE_SQL,
    p.user_order_span: p.USER_ORDER_SPAN_SQL,
    p.largest_orders_per_city: p.LARGEST_ORDERS_PER_CITY_SQL,
    p.city_revenue_rank: p.CITY_REVENUE_RANK_SQL,
    p.dish_popularity_rank: p.DISH_POPULARITY_RANK_SQL,
    p.cafe_check_changes: p.CAFE_CHECK_CHANGES_SQL,
    p.cars_by_consumption: p.CARS_BY_CONSUMPTION_SQL,
    p.costliest_orders: p.COSTLIEST_ORDERS_SQL,
    p.contact_directory: p.CONTACT_DIRECTORY_SQL,
    p.auto_parts: p.AUTO_PARTS_SQL,
    p.auto_after_first_word: p.AUTO_AFTER_FIRST_WORD_SQL,
    p.colour_labels: p.COLOUR_LABELS_SQL,
    p.dish_labels: p.DISH_LABELS_SQL,
    p.order_date_parts: p.ORDER_DATE_PARTS_SQL,
    p.sale_days: p.SALE_DAYS_SQL,
    p.price_period_days: p.PRICE_PERIOD_DAYS_SQL,
    p.user_ages: p.USER_AGES_SQL,
    p.order_tax: p.ORDER_TAX_SQL,
    p.employee_rate_steps: p.EMPLOYEE_RATE_STEPS_SQL,
    p.event_prop_values: p.EVENT_PROP_VALUES_SQL,
}

ORDERED = {p.cars_by_consumption, p.costliest_orders, p.contact_directory}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job", sorted(WITH_SQL, key=lambda f: f.__name__), ids=lambda f: f.__name__)
def test_job_matches_its_sql(spark, job, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = duck(source).execute(WITH_SQL[job]).fetchall()
    assert_same_rows(job(spark, source), want, ordered=job in ORDERED)


UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


def test_manager_keys_are_unique_uuids_that_stay_put(spark, odd):
    keyed = p.keyed_managers(spark, odd)
    first = {(r.name, r.phone): r.manager_uuid for r in keyed.collect()}
    assert all(UUID.match(k) for k in first.values())
    assert len(set(first.values())) == len(first)
    again = {(r.name, r.phone): r.manager_uuid for r in keyed.collect()}
    assert again == first
    want = duck(odd).execute("SELECT DISTINCT manager, manager_phone FROM cafe_reports").fetchall()
    assert set(first) == set(want)


def _last_wins(text):
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except (TypeError, ValueError):
        return None
    if not isinstance(pairs, list):
        return None
    return dict(pairs)


def test_menu_sections_equal_a_plain_json_reading(spark, odd):
    got = sorted((r.cafe_name, r.category, r.dishes) for r in p.menu_sections(spark, odd).collect())
    want = []
    for name, menu in duck(odd).execute("SELECT cafe_name, menu FROM cafe_menus").fetchall():
        outer = _last_wins(menu) if menu is not None else None
        for category, inner in (outer or {}).items():
            dishes = dict(inner) if isinstance(inner, list) else None
            want.append((name, category, len(dishes) if dishes is not None else -1))
    assert got == sorted(want)


def test_restaurant_points_keep_each_position(spark, sf0001):
    rows = p.restaurant_points(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert -180 <= r.position.lon <= 180 and -90 <= r.position.lat <= 90


def test_position_moves_measure_from_the_first_position(spark, odd):
    moves = p.cafe_position_moves(spark, odd)
    rows = moves.collect()
    check = spark.createDataFrame([(r.first_longitude, r.first_latitude, r.longitude, r.latitude) for r in rows]
                                  or [(0.0, 0.0, 0.0, 0.0)], "x1 double, y1 double, x2 double, y2 double")
    want = [d.d for d in check.select(geo.geodesic_distance("x1", "y1", "x2", "y2").alias("d")).collect()]
    for r, d in zip(rows, want):
        assert r.metres == pytest.approx(d, rel=1e-9)
        assert r.metres > 0
    firsts = duck(odd).execute("""
        SELECT cafe_name, arg_min(longitude, report_date), count(DISTINCT (longitude, latitude))
        FROM (SELECT DISTINCT * FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria'))
        GROUP BY cafe_name""").fetchall()
    moved = {name: n - 1 for name, _, n in firsts if n > 1}
    counted = {}
    for r in rows:
        counted[r.cafe_name] = counted.get(r.cafe_name, 0) + 1
    assert counted == moved
