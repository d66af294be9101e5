"""Single-operator jobs on the raw tables.

Each function applies one general operator to the project's own tables: a
scan, a sink, a key or constraint rule, a projection, a filter, a subquery,
a join, an aggregate, a window, a sort, a set operation or a column function.
They follow the SQL dialect rules the domain reports rely on: NULL never
equals anything, string positions are 1-based, numbers round half away from
zero, and NULL sorts as the largest value. Each operator can so be run,
timed and checked alone; the reports in the sibling modules compose the
same operators.

Where plain SQL states the result, the statement sits beside the function
as a constant that reads the raw tables under their own names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import as_timestamp, completed_years, iso_date
from tessera.functions.geo import geodesic_distance
from tessera.functions.json_objects import nested_object_entries
from tessera.functions.numeric import int_div, round_int
from tessera.functions.text import canonical_id
from tessera.operators.constraints import check_foreign_key, duplicate_keys
from tessera.operators.dedupe import insert_ignore
from tessera.operators.keys import dense_ids
from tessera.plans.cafes import clean_reports, restaurants
from tessera.plans.workforce import store_by_month
from tessera.session import work_path
from tessera.sources.sinks import append_rows, rewrite_changed, store_and_reload, write_table
from tessera.sources.tables import SCHEMAS, load

# --- scans and sinks ---------------------------------------------------------------------------

ORDER_AMOUNTS_SQL = "SELECT order_id, order_dt, final_cost FROM food_orders"


def order_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three columns of the order table; the Parquet scan reads only those."""
    return load(spark, source_dir, "food_orders").select("order_id", "order_dt", "final_cost")


EMPLOYEES_SQL = "SELECT id, name, rate FROM employees"


def reload_employees(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full reload of the employee table into its declared types; rerunning replaces it."""
    schema = SCHEMAS["employees"]
    target = out_dir or work_path(spark, "employees_reload")
    write_table(load(spark, source_dir, "employees").to(schema), target)
    return spark.read.schema(schema).parquet(target)


DAILY_REVENUE_SQL = """
SELECT CAST(order_dt AS DATE) AS day, count(*) AS orders, sum(final_cost) AS revenue
FROM food_orders
GROUP BY CAST(order_dt AS DATE)
"""


def _daily_revenue(orders: DataFrame) -> DataFrame:
    return (orders.groupBy(F.to_date("order_dt").alias("day"))
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_cost").alias("revenue")))


def daily_revenue_appended(spark: SparkSession, source_dir: str, cutoff: str = "2023-01-01",
                           out_dir: str | None = None) -> DataFrame:
    """Daily revenue table loaded up to ``cutoff``, then extended by ``INSERT ... SELECT``.

    The second batch is a query result appended to the stored table; a day
    without a date (NULL order time) belongs to the first batch.
    """
    orders = load(spark, source_dir, "food_orders")
    target = out_dir or work_path(spark, "daily_revenue")
    before = F.coalesce(F.col("order_dt") < as_timestamp(cutoff), F.lit(True))
    write_table(_daily_revenue(orders.where(before)), target)
    append_rows(_daily_revenue(orders.where(~before)), target)
    return spark.read.parquet(target)


# One statement for both engines: table names are placeholders filled with
# DataFrames in Spark and with the table names themselves elsewhere.
PAID_ORDERS_VIEW = """
SELECT o.order_id, o.city_id, o.final_cost
FROM {food_orders} o
WHERE EXISTS (SELECT 1 FROM {order_statuses} s WHERE s.order_id = o.order_id AND s.status_id = 2)
"""
PAID_ORDERS_SQL = PAID_ORDERS_VIEW.format(food_orders="food_orders", order_statuses="order_statuses")


def paid_orders_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The logical view ``paid_orders``: stored as a plan under its name, and planned again on every read."""
    spark.sql(PAID_ORDERS_VIEW, food_orders=load(spark, source_dir, "food_orders"),
              order_statuses=load(spark, source_dir, "order_statuses")).createOrReplaceTempView("paid_orders")
    return spark.table("paid_orders")


CITY_YEAR_REVENUE_SQL = """
SELECT city_id, CAST(year(order_dt) AS INTEGER) AS year, count(*) AS orders, sum(final_cost) AS revenue
FROM food_orders
GROUP BY city_id, year(order_dt)
"""


def stored_city_revenue(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """A materialised view: revenue per city and year, stored once and read from storage."""
    report = (load(spark, source_dir, "food_orders")
              .groupBy("city_id", F.year("order_dt").alias("year"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_cost").alias("revenue")))
    return store_and_reload(spark, report, out_dir or work_path(spark, "city_revenue"))


# --- keys and constraints ----------------------------------------------------------------------

_SALE_ORDER = ["auto", "gasoline_consumption", "price", "date", "person_name", "phone", "discount", "brand_origin"]

FIRST_SALE_PER_ID_SQL = """
SELECT id, auto, gasoline_consumption, price, date, person_name, phone, discount, brand_origin
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY auto NULLS FIRST, gasoline_consumption NULLS FIRST, price NULLS FIRST, date NULLS FIRST,
             person_name NULLS FIRST, phone NULLS FIRST, discount NULLS FIRST, brand_origin NULLS FIRST) AS rn
  FROM car_sales_raw WHERE id IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT * FROM car_sales_raw WHERE id IS NULL
"""


def first_sale_per_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING`` of the raw sales: one row per sale id.

    The first row in column order wins; rows without an id never conflict.
    """
    return insert_ignore(None, load(spark, source_dir, "car_sales_raw"), ["id"], _SALE_ORDER)


NUMBERED_MANAGERS_SQL = """
SELECT manager, row_number() OVER (ORDER BY manager) AS id
FROM (SELECT DISTINCT manager FROM cafe_reports WHERE manager IS NOT NULL)
"""


def numbered_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Serial ids 1, 2, ... for the distinct manager names in name order."""
    names = load(spark, source_dir, "cafe_reports").select("manager").where(F.col("manager").isNotNull()).distinct()
    return dense_ids(names, ["manager"], "id")


def keyed_managers(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct (manager, phone) pairs with a random UUID key, stored before any reuse.

    ``uuid()`` is not deterministic, so the keys are written once and every
    later reader sees the stored values.
    """
    pairs = (load(spark, source_dir, "cafe_reports")
             .select(F.col("manager").alias("name"), F.col("manager_phone").alias("phone")).distinct()
             .withColumn("manager_uuid", F.expr("uuid()")))
    return store_and_reload(spark, pairs, out_dir or work_path(spark, "keyed_managers"))


DUPLICATE_ORDER_LINES_SQL = """
SELECT order_id, item, count(*) AS n
FROM order_items
WHERE order_id IS NOT NULL AND item IS NOT NULL
GROUP BY order_id, item
HAVING count(*) > 1
"""


def duplicate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of a unique key on (order, item): keys held by more than one line."""
    return duplicate_keys(load(spark, source_dir, "order_items"), ["order_id", "item"])


ORDERS_UNKNOWN_CITY_SQL = """
SELECT o.* FROM food_orders o
WHERE o.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM nation n WHERE n.n_nationkey = o.city_id)
"""


def orders_unknown_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key check of orders against the city table; a NULL city passes."""
    orders = load(spark, source_dir, "food_orders")
    return check_foreign_key(orders, "city_id", load(spark, source_dir, "nation"), "n_nationkey").select(*orders.columns)


CAR_NULL_COUNTS_SQL = """
UNPIVOT (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id,
         count(*) FILTER (WHERE auto IS NULL) AS auto,
         count(*) FILTER (WHERE gasoline_consumption IS NULL) AS gasoline_consumption,
         count(*) FILTER (WHERE price IS NULL) AS price,
         count(*) FILTER (WHERE date IS NULL) AS date,
         count(*) FILTER (WHERE person_name IS NULL) AS person_name,
         count(*) FILTER (WHERE phone IS NULL) AS phone,
         count(*) FILTER (WHERE discount IS NULL) AS discount,
         count(*) FILTER (WHERE brand_origin IS NULL) AS brand_origin
  FROM car_sales_raw)
ON COLUMNS(*) INTO NAME "column" VALUE nulls
"""


def car_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NOT NULL audit of the raw sales: NULL count per column, all columns in one pass."""
    raw = load(spark, source_dir, "car_sales_raw")
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    return counts.unpivot([], raw.columns, "column", "nulls")


MARK_LOGS_PAID_SQL = """
SELECT employee_id, project_id, work_date, work_hours, required_review,
       CASE WHEN work_date BETWEEN DATE '2023-10-01' AND DATE '2023-10-31' AND NOT required_review
            THEN true ELSE is_paid END AS is_paid
FROM work_logs
"""


def mark_logs_paid(spark: SparkSession, source_dir: str, date_from: str = "2023-10-01",
                   date_to: str = "2023-10-31", out_dir: str | None = None) -> DataFrame:
    """``UPDATE logs SET is_paid = true WHERE`` the day is in the pay period and needs no review.

    A NULL condition leaves the row as it was. The log table is stored by month, and only months with
    changed rows are written again.
    """
    path = out_dir or work_path(spark, "paid_logs")
    store_by_month(load(spark, source_dir, "work_logs"), path)
    logs = spark.read.parquet(path)
    due = F.col("work_date").between(F.lit(date_from).cast("date"), F.lit(date_to).cast("date")) & ~F.col("required_review")
    changed = F.coalesce(due & ~F.col("is_paid").eqNullSafe(F.lit(True)), F.lit(False))
    updated = logs.withColumn("_changed", changed).withColumn("is_paid", F.when(due, F.lit(True)).otherwise(F.col("is_paid")))
    rewrite_changed(updated, path, "month", "_changed")
    return spark.read.parquet(path).drop("month")


# --- projections and filters -------------------------------------------------------------------

ORDER_COST_BREAKDOWN_SQL = """
SELECT o.*, o.total_cost - o.final_cost AS "скидка", 'delivery' AS source FROM food_orders o
"""


def order_cost_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """All order columns, the discount amount under a Unicode name and a literal column."""
    orders = load(spark, source_dir, "food_orders")
    return orders.select("*", (F.col("total_cost") - F.col("final_cost")).alias("скидка"),
                         F.lit("delivery").alias("source"))


ORDER_CASTS_SQL = """
SELECT CAST(order_id AS VARCHAR) AS order_text, CAST(order_dt AS DATE) AS order_day,
       CAST(round(final_cost) AS BIGINT) AS cost_whole, CAST(city_id AS BIGINT) AS city_key
FROM food_orders
"""


def order_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Casts to text, date and integers; a numeric becomes an integer by rounding half away from zero."""
    orders = load(spark, source_dir, "food_orders")
    return orders.select(F.col("order_id").cast("string").alias("order_text"),
                         F.to_date("order_dt").alias("order_day"),
                         round_int("final_cost").alias("cost_whole"),
                         F.col("city_id").cast("long").alias("city_key"))


ORDER_SIZE_BANDS_SQL = """
SELECT order_id, final_cost,
       CASE WHEN final_cost >= 3000 THEN 'large' WHEN final_cost >= 1000 THEN 'medium'
            WHEN final_cost < 1000 THEN 'small' ELSE 'unknown' END AS size_band
FROM food_orders
"""


def order_size_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """A CASE ladder over the order cost; a NULL cost falls through to the ELSE label."""
    cost = F.col("final_cost")
    band = (F.when(cost >= 3000, "large").when(cost >= 1000, "medium").when(cost < 1000, "small")
            .otherwise("unknown"))
    return load(spark, source_dir, "food_orders").select("order_id", "final_cost", band.alias("size_band"))


DISCOUNTED_OR_SMALL_SQL = """
SELECT order_id, city_id, total_cost, final_cost FROM food_orders
WHERE (final_cost < total_cost AND city_id <> 0) OR NOT (final_cost >= 500)
"""


def discounted_or_small_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comparisons joined by AND, OR and NOT; a NULL comparison does not pass."""
    cond = ((F.col("final_cost") < F.col("total_cost")) & (F.col("city_id") != 0)) | ~(F.col("final_cost") >= 500)
    return load(spark, source_dir, "food_orders").where(cond).select("order_id", "city_id", "total_cost", "final_cost")


SALES_MISSING_PHONE_SQL = """
SELECT id, person_name, date FROM car_sales_raw WHERE phone IS NULL AND person_name IS NOT NULL
"""


def sales_missing_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with a named buyer but no phone (IS NULL and IS NOT NULL tests)."""
    raw = load(spark, source_dir, "car_sales_raw")
    return raw.where(F.col("phone").isNull() & F.col("person_name").isNotNull()).select("id", "person_name", "date")


ORDERS_CHANGED_BY_DISCOUNT_SQL = """
SELECT order_id, total_cost, discount, final_cost FROM food_orders WHERE total_cost IS DISTINCT FROM final_cost
"""


def orders_changed_by_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose final cost differs from the total, comparing NULLs as values."""
    orders = load(spark, source_dir, "food_orders")
    return (orders.where(~F.col("total_cost").eqNullSafe(F.col("final_cost")))
                  .select("order_id", "total_cost", "discount", "final_cost"))


FIRST_QUARTER_MID_ORDERS_SQL = """
SELECT order_id, order_dt, final_cost FROM food_orders
WHERE order_dt BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-03-31 23:59:59.999999'
  AND final_cost BETWEEN 1000 AND 2000
"""


def first_quarter_mid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of the first quarter of 2023 costing 1000 to 2000, both ends included.

    The time bounds are compared with the raw column, so the range reaches
    the Parquet scan as a pushed filter.
    """
    orders = load(spark, source_dir, "food_orders")
    cond = (F.col("order_dt").between(as_timestamp("2023-01-01 00:00:00"), as_timestamp("2023-03-31 23:59:59.999999"))
            & F.col("final_cost").between(1000, 2000))
    return orders.where(cond).select("order_id", "order_dt", "final_cost")


ORDERS_IN_CITIES_SQL = "SELECT order_id, city_id, final_cost FROM food_orders WHERE city_id IN (1, 3, 7)"


def orders_in_cities(spark: SparkSession, source_dir: str, cities: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Orders of a literal list of cities."""
    orders = load(spark, source_dir, "food_orders")
    return orders.where(F.col("city_id").isin(list(cities))).select("order_id", "city_id", "final_cost")


SALADS_AND_WATER_SQL = """
SELECT object_id, name FROM dishes WHERE name LIKE 'салат%' OR name LIKE '%voda%'
"""


def salads_and_water(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes named with a prefix or containing a word; LIKE is case-sensitive."""
    name = F.col("name")
    return load(spark, source_dir, "dishes").where(name.like("салат%") | name.like("%voda%")).select("object_id", "name")


# --- subqueries --------------------------------------------------------------------------------

RESTAURANT_DISH_REVENUE_SQL = """
WITH current_prices AS (
  SELECT dishes_id, price FROM dish_prices WHERE date_end IS NULL
), item_revenue AS (
  SELECT i.item, sum(i.count * p.price) AS revenue
  FROM order_items i JOIN current_prices p ON p.dishes_id = i.item
  GROUP BY i.item
)
SELECT d.rest_id, count(*) AS dishes, sum(r.revenue) AS revenue
FROM item_revenue r JOIN dishes d ON d.object_id = r.item
GROUP BY d.rest_id
"""


def restaurant_dish_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per restaurant at current prices, built from named intermediate results."""
    items, prices, dishes = (load(spark, source_dir, t) for t in ("order_items", "dish_prices", "dishes"))
    current_prices = prices.where(F.col("date_end").isNull()).select("dishes_id", "price")
    # Units first: the most sold item meets its prices as one row.
    units = items.groupBy("item").agg(F.sum("count").alias("units"))
    item_revenue = (units.join(current_prices, units["item"] == current_prices["dishes_id"])
                         .groupBy("item").agg(F.sum(F.col("units") * F.col("price")).alias("revenue")))
    return (item_revenue.join(dishes, dishes["object_id"] == item_revenue["item"])
                        .groupBy("rest_id").agg(F.count(F.lit(1)).alias("dishes"), F.sum("revenue").alias("revenue")))


ORDERS_ABOVE_MEAN_SQL = """
SELECT order_id, final_cost, (SELECT avg(final_cost) FROM food_orders) AS mean_cost
FROM food_orders
WHERE final_cost > (SELECT avg(final_cost) FROM food_orders)
"""


def orders_above_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders above the mean cost; the mean is one aggregated row joined by broadcast."""
    orders = load(spark, source_dir, "food_orders")
    mean = orders.agg(F.avg("final_cost").alias("mean_cost"))
    return (orders.crossJoin(F.broadcast(mean)).where(F.col("final_cost") > F.col("mean_cost"))
                  .select("order_id", "final_cost", "mean_cost"))


ORDER_STATUS_COUNTS_SQL = """
SELECT o.order_id, (SELECT count(*) FROM order_statuses s WHERE s.order_id = o.order_id) AS statuses
FROM food_orders o
"""


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """A correlated count per order, as an aggregate joined back; orders without rows count 0."""
    orders = load(spark, source_dir, "food_orders")
    counts = load(spark, source_dir, "order_statuses").groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return (orders.select("order_id").join(counts, "order_id", "left")
                  .select("order_id", F.coalesce("_n", F.lit(0)).alias("statuses")))


# --- joins -------------------------------------------------------------------------------------

ORDER_ITEM_LINES_SQL = """
SELECT i.order_id, n.n_name AS city_name, d.name AS dish, i.count
FROM order_items i
JOIN food_orders o ON o.order_id = i.order_id
JOIN dishes d ON d.object_id = i.item
JOIN nation n ON n.n_nationkey = o.city_id
"""


def order_item_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the city and dish names: an inner join over four tables."""
    items, orders, dishes, cities = (load(spark, source_dir, t) for t in ("order_items", "food_orders", "dishes", "nation"))
    return (items.join(orders.select("order_id", "city_id"), "order_id")
                 .join(dishes.select("object_id", F.col("name").alias("dish")), F.col("item") == F.col("object_id"))
                 .join(cities, F.col("city_id") == F.col("n_nationkey"))
                 .select("order_id", F.col("n_name").alias("city_name"), "dish", "count"))


ORDERS_WITH_CITY_SQL = """
SELECT o.order_id, city_id, c.city_name, o.final_cost
FROM food_orders o JOIN (SELECT n_nationkey AS city_id, n_name AS city_name FROM nation) c USING (city_id)
"""


def orders_with_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to cities with USING: the shared key column appears once."""
    cities = load(spark, source_dir, "nation").select(F.col("n_nationkey").alias("city_id"),
                                                       F.col("n_name").alias("city_name"))
    return load(spark, source_dir, "food_orders").join(cities, ["city_id"]).select(
        "order_id", "city_id", "city_name", "final_cost")


DISHES_WITH_PRICES_SQL = """
SELECT d.object_id, d.name, p.price, p.date_begin, p.date_end
FROM dishes d LEFT JOIN dish_prices p ON p.dishes_id = d.object_id
"""


def dishes_with_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dish with its price periods; a dish without prices keeps NULLs."""
    dishes, prices = load(spark, source_dir, "dishes"), load(spark, source_dir, "dish_prices")
    return (dishes.join(prices, prices["dishes_id"] == dishes["object_id"], "left")
                  .select("object_id", "name", "price", "date_begin", "date_end"))


ORDERS_WITH_USERS_SQL = """
SELECT o.order_id, o.user_id, u.first_name, u.last_name
FROM food_orders o JOIN app_users u ON lower(trim(u.user_id)) = lower(trim(o.user_id))
"""


def orders_with_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to users on a computed key (trimmed, lower-cased id); NULL never matches."""
    orders = load(spark, source_dir, "food_orders").withColumn("_k", canonical_id("user_id"))
    users = load(spark, source_dir, "app_users").select(canonical_id("user_id").alias("_k"), "first_name", "last_name")
    return orders.join(users, "_k").select("order_id", "user_id", "first_name", "last_name")


ORDERED_DISHES_SQL = "SELECT object_id, name FROM dishes WHERE object_id IN (SELECT item FROM order_items)"


def ordered_dishes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes that occur in some order line (a semi join: each dish once)."""
    items = load(spark, source_dir, "order_items")
    dishes = load(spark, source_dir, "dishes")
    return dishes.join(items, dishes["object_id"] == items["item"], "left_semi").select("object_id", "name")


NEVER_ORDERED_DISHES_SQL = """
SELECT object_id, name FROM dishes d WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.item = d.object_id)
"""


def never_ordered_dishes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes no order line names (an anti join)."""
    items = load(spark, source_dir, "order_items")
    dishes = load(spark, source_dir, "dishes")
    return dishes.join(items, dishes["object_id"] == items["item"], "left_anti").select("object_id", "name")


# --- aggregates --------------------------------------------------------------------------------

CAR_FIELD_COUNTS_SQL = """
SELECT count(*) AS sales, count(phone) AS with_phone, count(person_name) AS with_name,
       count(gasoline_consumption) AS with_consumption
FROM car_sales_raw
"""


def car_field_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``count(*)`` beside ``count(column)``, which skips NULLs."""
    return load(spark, source_dir, "car_sales_raw").agg(
        F.count(F.lit(1)).alias("sales"), F.count("phone").alias("with_phone"),
        F.count("person_name").alias("with_name"), F.count("gasoline_consumption").alias("with_consumption"))


ORDER_COST_SUMMARY_SQL = """
SELECT count(*) AS orders, sum(final_cost) AS total, avg(final_cost) AS mean,
       min(final_cost) AS least, max(final_cost) AS most
FROM food_orders
"""


def order_cost_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global aggregates without keys: always one row, NULLs on an empty table."""
    cost = F.col("final_cost")
    return load(spark, source_dir, "food_orders").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(cost).alias("total"), F.avg(cost).alias("mean"),
        F.min(cost).alias("least"), F.max(cost).alias("most"))


ORDERS_BY_CITY_DEVICE_SQL = """
SELECT city_id, device_type, count(*) AS orders, sum(final_cost) AS revenue
FROM food_orders GROUP BY city_id, device_type
"""


def orders_by_city_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grouped totals; NULL keys form their own group."""
    return (load(spark, source_dir, "food_orders").groupBy("city_id", "device_type")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_cost").alias("revenue")))


CITY_CUSTOMERS_SQL = """
SELECT city_id, count(DISTINCT user_id) AS customers, sum(final_cost) AS revenue
FROM food_orders GROUP BY city_id
"""


def city_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers per city beside the revenue sum."""
    return (load(spark, source_dir, "food_orders").groupBy("city_id")
            .agg(F.count_distinct("user_id").alias("customers"), F.sum("final_cost").alias("revenue")))


CITY_DEVICES_SQL = "SELECT DISTINCT city_id, device_type FROM food_orders"


def city_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (city, device label) rows."""
    return load(spark, source_dir, "food_orders").select("city_id", "device_type").distinct()


CAFE_MANAGER_LISTS_SQL = """
SELECT cafe_name, string_agg(manager, ', ' ORDER BY manager) AS managers
FROM (SELECT DISTINCT cafe_name, manager FROM cafe_reports)
GROUP BY cafe_name
"""


def cafe_manager_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cafe name with its managers joined by ``', '`` in name order; NULL names are skipped.

    The list is built from distinct (cafe, manager) pairs, so its length is
    the number of managers a cafe had, not its report count.
    """
    pairs = load(spark, source_dir, "cafe_reports").select("cafe_name", "manager").distinct()
    return pairs.groupBy("cafe_name").agg(
        F.expr("string_agg(manager, ', ') WITHIN GROUP (ORDER BY manager)").alias("managers"))


MOBILE_REVENUE_SHARE_SQL = """
SELECT city_id,
       CAST(sum(final_cost * CASE WHEN lower(trim(device_type)) = 'mobile' THEN 1 ELSE 0 END) * 100
            / sum(final_cost) AS DOUBLE) AS mobile_share
FROM food_orders GROUP BY city_id
"""


def mobile_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city, the percentage of revenue from mobile orders: a ratio of two weighted sums.

    The percentage is scaled before the decimal division, which keeps six
    decimals of the quotient.
    """
    mobile = F.when(F.lower(F.trim("device_type")) == "mobile", 1).otherwise(0)
    share = F.sum(F.col("final_cost") * mobile) * 100 / F.sum("final_cost")
    return load(spark, source_dir, "food_orders").groupBy("city_id").agg(share.cast("double").alias("mobile_share"))


USER_ORDER_SPAN_SQL = """
SELECT user_id, count(*) AS orders, min(CAST(order_dt AS DATE)) AS first_day,
       max(CAST(order_dt AS DATE)) + 1 AS end_day
FROM food_orders GROUP BY user_id
"""


def user_order_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's ordering days as a half-open range ``[first_day, end_day)``."""
    day = F.to_date("order_dt")
    return (load(spark, source_dir, "food_orders").groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.min(day).alias("first_day"),
                 F.date_add(F.max(day), 1).alias("end_day")))


# --- windows -----------------------------------------------------------------------------------

LARGEST_ORDERS_PER_CITY_SQL = """
SELECT city_id, order_id, final_cost, place FROM (
  SELECT city_id, order_id, final_cost,
         row_number() OVER (PARTITION BY city_id ORDER BY final_cost DESC NULLS FIRST, order_id) AS place
  FROM food_orders)
WHERE place <= 3
"""


def largest_orders_per_city(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` costliest orders per city (a NULL cost sorts as the largest).

    The filter on ``row_number`` lets Spark keep only the leading rows of
    each city before the shuffle, so a busy city sends ``top`` rows per task.
    """
    w = Window.partitionBy("city_id").orderBy(F.desc_nulls_first("final_cost"), "order_id")
    return (load(spark, source_dir, "food_orders").select("city_id", "order_id", "final_cost")
            .withColumn("place", F.row_number().over(w)).where(F.col("place") <= top))


CITY_REVENUE_RANK_SQL = """
SELECT city_id, sum(final_cost) AS revenue,
       row_number() OVER (ORDER BY sum(final_cost) DESC NULLS FIRST, city_id) AS place
FROM food_orders GROUP BY city_id
"""


def city_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities numbered by revenue; the window runs over the small grouped result."""
    totals = load(spark, source_dir, "food_orders").groupBy("city_id").agg(F.sum("final_cost").alias("revenue"))
    return totals.withColumn("place", F.row_number().over(Window.orderBy(F.desc_nulls_first("revenue"), "city_id")))


DISH_POPULARITY_RANK_SQL = """
SELECT item, count(*) AS lines, dense_rank() OVER (ORDER BY count(*) DESC) AS place
FROM order_items GROUP BY item
"""


def dish_popularity_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items ranked by order lines: ties share a place and leave no gap.

    Only the distinct counts are ranked in one task. There are few of them, as n different counts
    need n * n / 2 order lines.
    """
    counts = load(spark, source_dir, "order_items").groupBy("item").agg(F.count(F.lit(1)).alias("lines"))
    places = counts.select("lines").distinct().withColumn("place", F.dense_rank().over(Window.orderBy(F.desc("lines"))))
    return counts.join(places, "lines").select("item", "lines", "place")


CAFE_CHECK_CHANGES_SQL = """
SELECT cafe_name, report_date, avg_check,
       lag(avg_check) OVER w AS previous_check,
       avg_check - lag(avg_check) OVER w AS change
FROM (SELECT DISTINCT cafe_name, report_date, avg_check FROM cafe_reports)
WINDOW w AS (PARTITION BY cafe_name ORDER BY report_date NULLS LAST, avg_check NULLS LAST)
"""


def cafe_check_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cafe's average check beside the one of its previous report (NULL on the first).

    Rows are made distinct before the window, so a cafe's window holds at
    most one row per report day and check value: its size follows the
    calendar, not the number of repeated report rows.
    """
    rows = load(spark, source_dir, "cafe_reports").select("cafe_name", "report_date", "avg_check").distinct()
    w = Window.partitionBy("cafe_name").orderBy(F.asc_nulls_last("report_date"), F.asc_nulls_last("avg_check"))
    previous = F.lag("avg_check").over(w)
    return rows.select("cafe_name", "report_date", "avg_check", previous.alias("previous_check"),
                       (F.col("avg_check") - previous).alias("change"))


# --- sorts and sets ----------------------------------------------------------------------------

CARS_BY_CONSUMPTION_SQL = """
SELECT id, auto, gasoline_consumption, price FROM car_sales_raw
ORDER BY gasoline_consumption ASC NULLS LAST, price DESC NULLS FIRST, id NULLS LAST
"""


def cars_by_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales ordered by consumption, then price descending; NULL sorts as the largest value."""
    return (load(spark, source_dir, "car_sales_raw").select("id", "auto", "gasoline_consumption", "price")
            .orderBy(F.asc_nulls_last("gasoline_consumption"), F.desc_nulls_first("price"), F.asc_nulls_last("id")))


COSTLIEST_ORDERS_SQL = """
SELECT order_id, order_dt, final_cost FROM food_orders
ORDER BY final_cost DESC NULLS FIRST, order_id NULLS LAST LIMIT 10
"""


def costliest_orders(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` costliest orders, ties broken by order id (a top-k report)."""
    return (load(spark, source_dir, "food_orders").select("order_id", "order_dt", "final_cost")
            .orderBy(F.desc_nulls_first("final_cost"), F.asc_nulls_last("order_id")).limit(k))


CONTACT_DIRECTORY_SQL = """
SELECT manager AS name, manager_phone AS phone FROM cafe_reports
UNION
SELECT person_name, phone FROM car_sales_raw
ORDER BY name NULLS LAST, phone NULLS LAST
"""


def contact_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (name, phone) contacts of cafe managers and car buyers, matched by position."""
    managers = load(spark, source_dir, "cafe_reports").select(F.col("manager").alias("name"),
                                                              F.col("manager_phone").alias("phone"))
    buyers = load(spark, source_dir, "car_sales_raw").select("person_name", "phone")
    return managers.union(buyers).distinct().orderBy(F.asc_nulls_last("name"), F.asc_nulls_last("phone"))


# --- strings -----------------------------------------------------------------------------------

AUTO_PARTS_SQL = """
SELECT id, split_part(auto, ' ', 1) AS first_word, split_part(auto, ', ', -1) AS colour,
       split_part(auto, ' ', 9) AS ninth_word
FROM car_sales_raw
"""


def auto_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``split_part`` of the car label: 1-based, -1 is the last part, out of range gives ``''``."""
    auto = F.col("auto")
    return load(spark, source_dir, "car_sales_raw").select(
        "id", F.split_part(auto, F.lit(" "), F.lit(1)).alias("first_word"),
        F.split_part(auto, F.lit(", "), F.lit(-1)).alias("colour"),
        F.split_part(auto, F.lit(" "), F.lit(9)).alias("ninth_word"))


AUTO_AFTER_FIRST_WORD_SQL = """
SELECT id, strpos(auto, ' ') AS space_at, strpos(auto, '#') AS hash_at,
       substr(auto, strpos(auto, ' ') + 1) AS rest
FROM car_sales_raw
"""


def auto_after_first_word(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position of the first space (0 when absent) and the text after it."""
    space_at = F.instr(F.col("auto"), " ")
    return load(spark, source_dir, "car_sales_raw").select(
        "id", space_at.alias("space_at"), F.instr(F.col("auto"), "#").alias("hash_at"),
        F.expr("substr(auto, instr(auto, ' ') + 1)").alias("rest"))


COLOUR_LABELS_SQL = """
SELECT lower(trim(split_part(auto, ',', -1))) AS colour, count(*) AS sales
FROM car_sales_raw GROUP BY lower(trim(split_part(auto, ',', -1)))
"""


def colour_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per colour label once spaces are trimmed and case is folded."""
    colour = F.lower(F.trim(F.split_part(F.col("auto"), F.lit(","), F.lit(-1))))
    return load(spark, source_dir, "car_sales_raw").groupBy(colour.alias("colour")).agg(F.count(F.lit(1)).alias("sales"))


DISH_LABELS_SQL = "SELECT object_id, name || ' / ' || rest_id AS label FROM dishes"


def dish_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dish name and restaurant joined with ``||``: NULL when either part is NULL."""
    return load(spark, source_dir, "dishes").select(
        "object_id", F.concat("name", F.lit(" / "), "rest_id").alias("label"))


# --- dates and times ---------------------------------------------------------------------------

ORDER_DATE_PARTS_SQL = """
SELECT order_id, extract(year FROM order_dt) AS year, extract(month FROM order_dt) AS month,
       extract(day FROM order_dt) AS day, CAST(order_dt AS DATE) AS order_day
FROM food_orders
"""


def order_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year, month, day and the calendar date of each order time."""
    ts = F.col("order_dt")
    return load(spark, source_dir, "food_orders").select(
        "order_id", F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.to_date(ts).alias("order_day"))


SALE_DAYS_SQL = """
SELECT id, date, CASE WHEN regexp_matches(date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$')
                      THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END AS sale_day
FROM car_sales_raw
"""


def sale_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sale date text parsed as ``yyyy-MM-dd``; text that is no calendar date gives NULL."""
    return load(spark, source_dir, "car_sales_raw").select("id", "date", iso_date("date").alias("sale_day"))


PRICE_PERIOD_DAYS_SQL = """
SELECT dishes_id, date_begin, date_end, date_end - date_begin AS days,
       date_begin + 1 AS next_day, date_begin - 7 AS week_before
FROM dish_prices
"""


def price_period_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day arithmetic on price periods: length in days (NULL while open), a day on, a week back."""
    return load(spark, source_dir, "dish_prices").select(
        "dishes_id", "date_begin", "date_end", F.datediff("date_end", "date_begin").alias("days"),
        F.date_add("date_begin", 1).alias("next_day"), F.date_sub("date_begin", 7).alias("week_before"))


USER_AGES_SQL = """
SELECT user_id, birth, CAST(extract(year FROM age(DATE '2024-01-01', birth)) AS INTEGER) AS age
FROM (SELECT user_id, CASE WHEN regexp_matches(birth_date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$')
                          THEN CAST(try_strptime(trim(birth_date), '%Y-%m-%d') AS DATE) END AS birth
      FROM app_users)
"""


def user_ages(spark: SparkSession, source_dir: str, as_of: str = "2024-01-01") -> DataFrame:
    """Completed years of each user on ``as_of``; an unreadable birth date gives NULL."""
    users = load(spark, source_dir, "app_users").select("user_id", iso_date("birth_date").alias("birth"))
    return users.withColumn("age", completed_years("birth", F.lit(as_of).cast("date")).cast("int"))


# --- numbers -----------------------------------------------------------------------------------

ORDER_TAX_SQL = """
SELECT order_id, final_cost, round(final_cost * 0.2, 2) AS vat, round(final_cost / 3, 2) AS third,
       round(final_cost, 0) AS whole
FROM food_orders
"""


def order_tax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decimal arithmetic rounded half away from zero: a 20% tax, a third, whole units."""
    cost = F.col("final_cost")
    return load(spark, source_dir, "food_orders").select(
        "order_id", "final_cost", F.round(cost * F.lit(0.2).cast("decimal(2,1)"), 2).alias("vat"),
        F.round(cost / 3, 2).alias("third"), F.round(cost, 0).alias("whole"))


EMPLOYEE_RATE_STEPS_SQL = """
SELECT id, rate, CAST(trunc(rate / 100) AS BIGINT) AS hundreds, CAST(trunc(rate / 7) AS BIGINT) AS sevenths,
       CAST(round(rate * 1.25) AS BIGINT) AS overtime_rate
FROM employees
"""


def employee_rate_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer division truncating toward zero, and a rate rounded onto an integer column."""
    rate = F.col("rate")
    return load(spark, source_dir, "employees").select(
        "id", "rate", int_div(rate, 100).alias("hundreds"), int_div(rate, 7).alias("sevenths"),
        round_int(rate * F.lit(1.25).cast("decimal(3,2)")).alias("overtime_rate"))


# --- JSON --------------------------------------------------------------------------------------

EVENT_PROP_VALUES_SQL = """
SELECT event_id, props ->> 'k' AS k_text, TRY_CAST(props ->> 'k' AS DOUBLE) AS k
FROM events
"""


def event_prop_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """A field of the event's JSON properties as text, then as a number."""
    text = F.get_json_object(F.col("props"), "$.k")
    return load(spark, source_dir, "events").select("event_id", text.alias("k_text"), text.try_cast("double").alias("k"))


def menu_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """A row per category key of each menu object, with its dish count.

    A repeated key keeps its last value, as a JSON object column does.
    """
    menus = load(spark, source_dir, "cafe_menus")
    return (menus.select("cafe_name", F.explode(nested_object_entries("menu")).alias("_e"))
                 .select("cafe_name", F.col("_e.key").alias("category"), F.size("_e.value").alias("dishes")))


# --- positions ---------------------------------------------------------------------------------

def restaurant_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurants with their position as a ``(lon, lat)`` point column."""
    rests = restaurants(load(spark, source_dir, "cafe_reports"), load(spark, source_dir, "cafe_menus"))
    return rests.select("name", "type", F.struct(F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
                        .alias("position"))


def cafe_position_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metres from each cafe name's first reported position to every other position it reported.

    Pairs are formed within one name, whose positions are few, so the
    distance runs on a small table of pairs.
    """
    rows = clean_reports(load(spark, source_dir, "cafe_reports"))
    positions = rows.groupBy("cafe_name", "longitude", "latitude").agg(F.min("report_date").alias("since"))
    first = positions.groupBy("cafe_name").agg(
        F.min(F.struct("since", "longitude", "latitude")).alias("_f")).select(
        "cafe_name", F.col("_f.longitude").alias("first_longitude"), F.col("_f.latitude").alias("first_latitude"))
    pairs = positions.join(first, "cafe_name").where(
        (F.col("longitude") != F.col("first_longitude")) | (F.col("latitude") != F.col("first_latitude")))
    return pairs.select("cafe_name", "longitude", "latitude", "since", "first_longitude", "first_latitude",
                        geodesic_distance("first_longitude", "first_latitude", "longitude", "latitude").alias("metres"))
