"""Food delivery: orders, statuses, dishes and prices, users and the visitor log.

The look-ups of the source system (one user, one order, one city) are kept
as parameterised jobs whose filters reach the Parquet scan, and each has an
all-keys form that answers every key in one pass. Large joins pre-aggregate
to the join key first (per order, per item, per user and day), so a hot key
such as the heaviest account or the most sold dish never fans rows out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import as_date, as_timestamp, completed_years, iso_date
from tessera.functions.numeric import exact_mean, round_money
from tessera.functions.text import canonical_id, is_uuid_text
from tessera.operators.constraints import conflicting_keys, missing_references, null_violations
from tessera.operators.keys import continue_sequence
from tessera.operators.pairs import pair_counts, pair_total, tasks_for
from tessera.session import work_path
from tessera.sources import load
from tessera.sources.sinks import (append_rows, materialize, store_and_reload, store_bucketed,
                                   write_lookup_layout, write_table)

PAID = 2
# Age bands of the preference report: upper bound of completed years, label.
AGE_BANDS = [(20, "0-20"), (30, "20-30"), (40, "30-40")]
OTHER_AGE_BAND = "40-100"
# Labels of the category price report and the dish flag each one averages over.
CATEGORY_LABELS = [("average price with fish", "fish"), ("average price with meat", "meat"),
                   ("average price of spicy food", "spicy")]


def _day_range(day) -> tuple:
    start = as_date(day)
    return start, F.date_add(start, 1)


# --- orders ---------------------------------------------------------------------------------


def place_orders(spark: SparkSession, requests: DataFrame, orders_path: str, as_of=None,
                 defaults: dict | None = None) -> DataFrame:
    """Append requested orders with ids after the highest stored id, stamped ``as_of`` (default: now).

    ``requests`` carries ``seq`` and any order columns. A column it omits takes
    its value in ``defaults``, or NULL; a NULL it gives stays. Equal ``seq``
    values take consecutive ids in any order.
    """
    stored = spark.read.parquet(orders_path)
    cols = {f.name: f.dataType for f in stored.schema.fields}
    numbered = continue_sequence(requests, stored, "order_id", ["seq"], stored_key="order_id")
    new = numbered.select(*[
        (F.col("order_id") if name == "order_id"
         else as_timestamp(as_of).alias(name) if name == "order_dt"
         else (F.col(name) if name in requests.columns else F.lit((defaults or {}).get(name))).cast(dtype).alias(name))
        for name, dtype in cols.items()])
    new = materialize(new, "placed-orders")
    append_rows(new, orders_path)
    return new


def order_lookup(orders: DataFrame, order_id: int) -> DataFrame:
    """Order time of every row with ``order_id``."""
    return orders.where(F.col("order_id") == F.lit(order_id)).select("order_dt")


def orders_today(orders: DataFrame, as_of=None) -> DataFrame:
    """Ids of orders placed strictly after midnight of ``as_of`` (default: today), with no upper bound."""
    start = as_date(as_of).cast("timestamp_ntz")
    return orders.where(F.col("order_dt") > start).select("order_id")


def user_order_count(orders: DataFrame, user_id: str) -> DataFrame:
    """Number of order rows of one user; 0 when there are none."""
    return orders.where(F.col("user_id") == F.lit(user_id)).agg(F.count(F.lit(1)).alias("count"))


def user_order_counts(orders: DataFrame) -> DataFrame:
    """Order rows per user id, heaviest first (partial aggregation absorbs the hot account)."""
    return (orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"))
                  .orderBy(F.desc("orders"), F.asc_nulls_first("user_id")))


def city_ranking(orders: DataFrame, cities: DataFrame, start, end) -> DataFrame:
    """Cities by total final cost of orders in ``[start, end)``, ranked 1, 2, ..."""
    window = orders.where((F.col("order_dt") >= as_timestamp(start)) & (F.col("order_dt") < as_timestamp(end)))
    per_city = window.groupBy("city_id").agg(F.sum("final_cost").alias("_sum"))
    named = per_city.join(cities.select("city_id", "city_name"), "city_id")
    totals = named.groupBy("city_name").agg(F.sum("_sum").cast("decimal(24,2)").alias("sum"))
    w = Window.orderBy(F.desc_nulls_last("sum"), F.asc("city_name"))
    return totals.select(F.row_number().over(w).alias("rank"), "city_name", "sum")


def orders_load_validate(spark: SparkSession, orders: DataFrame, users: DataFrame, out_dir: str) -> DataFrame:
    """Load distinct order rows; return ``order_id, rule`` for rows breaking a rule.

    Rules: ``duplicate_key`` (another, different row has the id),
    ``null_field`` (no time or final cost), ``unknown_user`` (no user with
    that id once trimmed and compared without case). Valid rows are written
    to ``out_dir/orders``, failing ones with their rules to ``out_dir/quarantine``.
    """
    rows = orders.distinct()
    dup = conflicting_keys(rows, ["order_id"]).select("order_id", F.lit(True).alias("_dup"))
    known = users.select(canonical_id("user_id").alias("_u")).distinct().withColumn("_known", F.lit(True))
    flagged = (rows.join(dup, "order_id", "left")
               .join(known, F.lower(F.col("user_id")) == F.col("_u"), "left"))
    rules = {
        "duplicate_key": F.col("_dup").isNotNull(),
        "null_field": F.col("order_dt").isNull() | F.col("final_cost").isNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("_known").isNull(),
    }
    checked = flagged.withColumn("_rules", F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules.items()]),
                                                    lambda r: r.isNotNull()))
    checked = store_and_reload(spark, checked.drop("_u"), f"{out_dir}/checked")
    write_table(checked.where(F.size("_rules") == 0).select(*orders.columns), f"{out_dir}/orders")
    write_table(checked.where(F.size("_rules") > 0).select(*orders.columns, F.col("_rules").alias("rules")),
                f"{out_dir}/quarantine")
    return checked.select("order_id", F.explode("_rules").alias("rule"))


def device_orders(orders: DataFrame) -> DataFrame:
    """Order rows and revenue per device label, labels compared without case or surrounding spaces."""
    label = F.lower(F.trim(F.col("device_type")))
    return (orders.groupBy(label.alias("device"))
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("final_cost").cast("decimal(24,2)").alias("revenue"))
                  .orderBy(F.desc("orders"), F.asc_nulls_last("device")))


# --- statuses -------------------------------------------------------------------------------


def latest_statuses(statuses: DataFrame) -> DataFrame:
    """Per order id, each status id present at its latest status time (each once)."""
    latest = statuses.groupBy("order_id").agg(F.max("status_dt").alias("_latest"))
    return (statuses.join(latest, "order_id")
                    .where(F.col("status_dt") == F.col("_latest"))
                    .select("order_id", "status_id", "status_dt").distinct())


def current_status(orders: DataFrame, statuses: DataFrame, names: DataFrame, user_id: str) -> DataFrame:
    """A user's order rows with each status row at the order's latest status time."""
    mine = orders.where(F.col("user_id") == F.lit(user_id)).select("order_id", "order_dt", "final_cost")
    theirs = statuses.join(mine.select("order_id").distinct(), "order_id", "left_semi")
    latest = theirs.groupBy("order_id").agg(F.max("status_dt").alias("_latest"))
    at_latest = theirs.join(latest, "order_id").where(F.col("status_dt") == F.col("_latest"))
    return (mine.join(at_latest, "order_id")
                .join(names, "status_id")
                .select("order_id", "order_dt", "final_cost", "status_name"))


def _paid_orders(statuses: DataFrame) -> DataFrame:
    return statuses.where(F.col("status_id") == PAID).select("order_id").distinct()


def unpaid_orders(orders: DataFrame, statuses: DataFrame, city_id: int = 1) -> DataFrame:
    """Order rows of one city whose id has no paid status (orders without statuses count)."""
    city = orders.where(F.col("city_id") == F.lit(city_id)).select("order_id")
    return city.join(_paid_orders(statuses), "order_id", "left_anti").agg(F.count(F.lit(1)).alias("count"))


def unpaid_status_rows(orders: DataFrame, statuses: DataFrame, city_id: int = 1) -> DataFrame:
    """(status row, order row) pairs of unpaid orders of one city, counted without forming the pairs."""
    city = (orders.where(F.col("city_id") == F.lit(city_id))
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("_orders")))
    rows = (statuses.join(city, "order_id", "left_semi").groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("status_id") == PAID).alias("_paid")))
    return city.join(rows.where(F.col("_paid") == 0), "order_id").agg(
        F.coalesce(F.sum(F.col("_orders") * F.col("_rows")), F.lit(0)).cast("long").alias("count"))


def unpaid_by_city(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per city: unpaid order rows and their (status row, order row) pairs, in one pass."""
    per_order = orders.groupBy("city_id", "order_id").agg(F.count(F.lit(1)).alias("_orders"))
    rows = statuses.groupBy("order_id").agg(F.count(F.lit(1)).alias("_rows"),
                                            F.count_if(F.col("status_id") == PAID).alias("_paid"))
    unpaid = F.when(F.coalesce("_paid", F.lit(0)) == 0, F.col("_orders")).otherwise(0)
    return per_order.join(rows, "order_id", "left").groupBy("city_id").agg(
        F.sum(unpaid).cast("long").alias("unpaid_orders"),
        F.sum(unpaid * F.coalesce("_rows", F.lit(0))).cast("long").alias("unpaid_status_rows"))


def statuses_reference_check(statuses: DataFrame, orders: DataFrame) -> DataFrame:
    """Status rows whose order id matches no order."""
    return (statuses.where(F.col("order_id").isNotNull())
                    .join(orders.select("order_id").distinct(), "order_id", "left_anti"))


def status_lookup_layout(spark: SparkSession, statuses: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Store the status history clustered by order id and read it back."""
    write_lookup_layout(statuses, path, "order_id", files=files)
    return spark.read.schema(statuses.schema).parquet(path)


# --- payments -------------------------------------------------------------------------------


def city_payment_range(payments: DataFrame, orders: DataFrame, city_id: int = 2) -> DataFrame:
    """Largest and smallest payment of orders in one city."""
    city = orders.where(F.col("city_id") == F.lit(city_id)).select("order_id")
    return payments.join(city, "order_id").agg(F.max("payment_sum").alias("max_payment"),
                                               F.min("payment_sum").alias("min_payment"))


def city_payment_range_all(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Largest and smallest payment per city, every city at once."""
    return (payments.join(orders.select("order_id", "city_id"), "order_id")
                    .groupBy("city_id").agg(F.max("payment_sum").alias("max_payment"),
                                            F.min("payment_sum").alias("min_payment")))


# --- users ----------------------------------------------------------------------------------


def birthdays(users: DataFrame, city_id: int = 4, day: int = 31, month: int = 12) -> DataFrame:
    """Users of one city born on ``day`` of ``month`` in any year."""
    born = iso_date("birth_date")
    return (users.where((F.col("city_id") == F.lit(city_id)) & (F.dayofmonth(born) == day) & (F.month(born) == month))
                 .select(canonical_id("user_id").alias("user_id"), "first_name", "last_name",
                         F.col("city_id").cast("long").alias("city_id"), "gender"))


def birth_window(users: DataFrame, as_of=None, city_id: int = 1, days: int = 3) -> DataFrame:
    """Users of one city whose whole birth date is within ``days`` of ``as_of`` (default: today)."""
    born = iso_date("birth_date")
    day = as_date(as_of)
    return (users.where((F.col("city_id") == F.lit(city_id))
                        & (born >= F.date_sub(day, days)) & (born <= F.date_add(day, days)))
                 .select("user_id", F.datediff(day, born).alias("days")))


def users_by_surname(users: DataFrame, surnames: DataFrame) -> DataFrame:
    """Users whose last name is in ``surnames`` (column ``last_name``), id descending."""
    return (users.join(surnames.select("last_name").distinct(), "last_name", "left_semi")
                 .select("user_id", "first_name").orderBy(F.desc("user_id")))


def users_key_check(users: DataFrame) -> DataFrame:
    """Canonical user ids held by rows that differ once the id is canonical."""
    canon = users.withColumn("user_id", canonical_id("user_id")).where(F.col("user_id").isNotNull())
    return conflicting_keys(canon, ["user_id"])


def users_migration(spark: SparkSession, users: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Canonical UUID ids and typed birth dates; rewrite only when nothing fails.

    Returns ``(converted rows, failing rows)``. Failing rows (an id that is
    no UUID, a birth date that is no calendar date) are written to
    ``out_dir/failures``; the typed table goes to ``out_dir/app_users``
    only when there are none.
    """
    bad_id = ~is_uuid_text("user_id") | F.col("user_id").isNull()
    bad_date = F.col("birth_date").isNotNull() & iso_date("birth_date").isNull()
    failures = store_and_reload(spark, users.where(bad_id | bad_date), f"{out_dir}/failures")
    converted = users.select(canonical_id("user_id").alias("user_id"), "first_name", "last_name", "city_id",
                             "gender", iso_date("birth_date").alias("birth_date"))
    if failures.isEmpty():
        converted = store_and_reload(spark, converted, f"{out_dir}/app_users")
    return converted, failures


# --- customers, stages and revenue ------------------------------------------------------------


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first order: how many of its customers ordered again in each later month.

    Rows without a customer or a time count for nothing.
    """
    month = F.trunc("order_dt", "month")
    active = orders.where("user_id IS NOT NULL AND order_dt IS NOT NULL").select("user_id", month.alias("month")).distinct()
    since_first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    months = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = since_first.groupBy("cohort", months).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("share", F.col("customers").cast("double") / F.col("cohort_size")))


def stage_times(statuses: DataFrame, orders: DataFrame) -> DataFrame:
    """Steps from one status to the next per city, with their exact mean and median length in minutes.

    The median is found in two passes: whole minutes are counted first, and only
    steps within the middle minutes are ranked, so no group is gathered or sorted whole.
    """
    minute, group = 60_000_000, ["city_id", "from_status", "to_status"]
    in_order = Window.partitionBy("order_id").orderBy("status_dt", "status_id")
    at = F.unix_micros(F.col("status_dt").cast("timestamp"))
    moves = (statuses.select("order_id", "status_id", "status_dt").distinct()
             .select("order_id", F.lag("status_id").over(in_order).alias("from_status"), F.col("status_id").alias("to_status"),
                     F.row_number().over(in_order).alias("_n"), (at - F.lag(at).over(in_order)).alias("length"))
             .where("_n > 1").drop("_n"))
    cities = orders.groupBy("order_id").agg(F.min("city_id").alias("city_id"))
    lengths = (moves.join(cities, "order_id", "left").groupBy(*group, "length").agg(F.count("*").alias("n"))
               .withColumn("minute", F.floor(F.col("length") / minute)))
    whole, so_far = Window.partitionBy(*group), Window.partitionBy(*group).orderBy("minute")
    minutes = (lengths.groupBy(*group, "minute").agg(F.sum("n").alias("_in"), F.sum(F.col("n") * F.col("length")).alias("_sum"))
               .withColumn("steps", F.sum("_in").over(whole)).withColumn("_total", F.sum("_sum").over(whole))
               .withColumn("_before", F.sum("_in").over(so_far) - F.col("_in")))
    low, high = F.floor((F.col("steps") + 1) / 2), F.floor(F.col("steps") / 2) + 1
    middle = minutes.where((F.col("_before") < high) & (F.col("_before") + F.col("_in") >= low))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*group, "minute"]]
    ranked = (lengths.alias("l").join(middle.alias("m"), same)
              .select(*[f"m.{c}" for c in group], "m.minute", "steps", "_total", "_before", "length", "n")
              .withColumn("_last", F.col("_before") + F.sum("n").over(
                  Window.partitionBy(*group, "minute").orderBy("length"))))

    def at_rank(rank):
        return F.min(F.when(F.col("_last") >= rank, F.col("length")))

    return (ranked.groupBy(*group, "steps", "_total").agg(((at_rank(low) + at_rank(high)) / (2 * minute)).alias("median_minutes"))
            .select(*group, "steps", (F.col("_total") / F.col("steps") / minute).alias("mean_minutes"), "median_minutes"))


def restaurant_revenue(orders: DataFrame, items: DataFrame, dishes: DataFrame, prices: DataFrame) -> DataFrame:
    """Monthly units and revenue per restaurant, each dish at the price valid on the day of its order.

    Of several valid prices the one that began last counts, then the highest. Units are summed per
    dish and day before they meet prices, so a much-ordered dish stays small.
    """
    days = orders.where("order_dt IS NOT NULL").groupBy("order_id").agg(F.to_date(F.min("order_dt")).alias("day"))
    sold = (items.where("count IS NOT NULL").groupBy("order_id", "item").agg(F.sum("count").alias("units"))
            .join(days, "order_id").groupBy("item", "day").agg(F.sum("units").alias("units")))
    valid = ((F.col("item") == F.col("dishes_id")) & (F.col("date_begin") <= F.col("day"))
             & (F.col("date_end").isNull() | (F.col("date_end") >= F.col("day"))))
    priced = (sold.join(prices.where("price IS NOT NULL"), valid, "left").groupBy("item", "day", "units")
              .agg(F.max(F.struct("date_begin", "price"))["price"].alias("price")))
    rests = dishes.select(F.col("object_id").alias("item"), "rest_id").distinct()
    worth = F.col("units").cast("decimal(20,0)") * F.col("price")
    return (priced.join(rests, "item").groupBy("rest_id", F.trunc("day", "month").alias("month"))
            .agg(F.sum("units").alias("units"),
                 F.sum(F.when(F.col("price").isNull(), F.col("units")).otherwise(0)).alias("unpriced_units"),
                 F.sum(worth).cast("decimal(24,2)").alias("revenue")))


def open_order_peaks(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    """The most orders open at one moment, and the first such moment, per city and day.

    An order is open from its first created status until its first delivered, cancelled or refunded
    one. Openings and closings are summed per moment before they are put in order.
    """
    times = statuses.groupBy("order_id").agg(
        F.min(F.when(F.col("status_id") == 1, F.col("status_dt"))).alias("_from"),
        F.min(F.when(F.col("status_id").isin(5, 6, 7), F.col("status_dt"))).alias("_to")).where("_to > _from")
    cities = orders.groupBy("order_id").agg(F.max("city_id").alias("city_id"))
    # An order that ends at midnight is not open on the day that begins then.
    last_day = F.to_date(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND"))
    days = times.join(cities, "order_id", "left").withColumn("day", F.explode(F.sequence(F.to_date("_from"), last_day)))
    midnight = F.col("day").cast("timestamp_ntz")
    moves = F.inline(F.array(F.struct(F.greatest("_from", midnight).alias("at"), F.lit(1).alias("n")),
                             F.struct(F.col("_to").alias("at"), F.lit(-1).alias("n"))))
    moves = days.select("city_id", "day", moves).where(F.to_date("at") == F.col("day")).groupBy("city_id", "day", "at").agg(F.sum("n").alias("n"))
    so_far = Window.partitionBy("city_id", "day").orderBy("at")
    best = F.min(F.struct((-F.col("open")).alias("less"), "at"))
    return (moves.withColumn("open", F.sum("n").over(so_far)).groupBy("city_id", "day").agg(best.alias("b"))
            .select("city_id", "day", (-F.col("b.less")).alias("peak"), F.col("b.at").alias("peak_at")))


def order_units(orders: DataFrame, items: DataFrame, path: str, buckets: int) -> DataFrame:
    """Lines and units of every order, from tables stored by order id, so that joining them needs no shuffle."""
    orders = store_bucketed(orders.select("order_id", "city_id").distinct(), f"{path}/orders", "order_id", buckets)
    items = store_bucketed(items.select("order_id", "item", "count"), f"{path}/items", "order_id", buckets)
    lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("count").alias("units"))
    return orders.join(lines, "order_id", "left").select("order_id", "city_id", F.coalesce("lines", F.lit(0)).alias("lines"), "units")


# --- dishes and prices ----------------------------------------------------------------------


def _valid_on(prices: DataFrame, as_of) -> DataFrame:
    day = as_date(as_of)
    return prices.where((F.col("date_begin") <= day) & (F.col("date_end").isNull() | (F.col("date_end") >= day)))


def restaurant_avg_price(dishes: DataFrame, prices: DataFrame, fragment: str, as_of) -> DataFrame:
    """Mean price of one restaurant's dishes valid on ``as_of`` (rest_id contains ``fragment``)."""
    chosen = dishes.where(F.col("rest_id").contains(fragment)).select(F.col("object_id").alias("dishes_id"))
    return _valid_on(prices, as_of).join(chosen, "dishes_id").agg(
        (F.sum("price") / F.count("price")).cast("double").alias("avg"))


def restaurant_avg_price_all(dishes: DataFrame, prices: DataFrame, as_of) -> DataFrame:
    """Mean valid price per restaurant, every restaurant at once."""
    rests = dishes.select(F.col("object_id").alias("dishes_id"), "rest_id")
    per_dish = _valid_on(prices, as_of).groupBy("dishes_id").agg(
        F.sum("price").alias("_s"), F.count("price").alias("_n"))
    return (per_dish.join(rests, "dishes_id").groupBy("rest_id")
                    .agg((F.sum("_s").cast("decimal(20,2)") / F.sum("_n")).cast("double").alias("avg")))


def dish_price_on_date(prices: DataFrame, dishes: DataFrame, as_of) -> DataFrame:
    """Each dish's distinct prices valid on ``as_of`` with its name and restaurant."""
    valid = _valid_on(prices, as_of).select("dishes_id", "price").distinct()
    names = dishes.select(F.col("object_id").alias("dishes_id"), "name", "rest_id")
    return valid.join(names, "dishes_id", "left").select("dishes_id", "name", "rest_id", "price")


def expensive_share(prices: DataFrame, threshold: float = 1000.00) -> DataFrame:
    """Fraction of current prices above ``threshold``; fails when there are no current prices."""
    current = prices.where(F.col("date_end").isNull())
    n = F.count(F.lit(1))
    return current.agg(F.when(n == 0, F.raise_error(F.lit("division by zero: no current prices")))
                       .otherwise(F.count_if(F.col("price") > F.lit(threshold)) / n).cast("double").alias("share"))


def category_avg_price(dishes: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean current price of fish, meat and spicy dishes; empty categories give NULL."""
    current = prices.where(F.col("date_end").isNull()).select("dishes_id", "price")
    flags = dishes.select(F.col("object_id").alias("dishes_id"), "fish", "meat", "spicy")
    joined = current.join(flags, "dishes_id")
    priced = {flag: F.when(F.col(flag) == 1, F.col("price")) for _, flag in CATEGORY_LABELS}
    sums = joined.agg(*[(F.sum(p) / F.nullif(F.count(p), F.lit(0))).cast("double").alias(flag) for flag, p in priced.items()])
    pairs = ", ".join(f"'{label}', `{flag}`" for label, flag in CATEGORY_LABELS)
    stacked = sums.selectExpr(f"stack({len(CATEGORY_LABELS)}, {pairs}) AS (label, avg)")
    return stacked.orderBy(F.asc_nulls_last("avg"))


def dish_search(dishes: DataFrame, prefix: str = "salat") -> DataFrame:
    """Dishes whose name starts with ``prefix`` (case-sensitive)."""
    return dishes.where(F.col("name").startswith(prefix)).select("object_id", "name")


def above_average_dishes(items: DataFrame, dishes: DataFrame) -> DataFrame:
    """Dish names whose items sold more units than the mean item, most sold first.

    Units are summed once per item (map-side), the mean over items is one
    broadcast row, and only qualifying item totals meet the dishes.
    """
    totals = items.groupBy("item").agg(F.sum("count").alias("_total"))
    mean = totals.agg((F.sum("_total") / F.count(F.lit(1))).alias("_mean"))
    above = totals.crossJoin(F.broadcast(mean)).where(F.col("_total") > F.col("_mean"))
    named = above.join(dishes.select(F.col("object_id").alias("item"), "name"), "item")
    return (named.groupBy("name").agg(F.sum("_total").cast("long").alias("orders_quantity"))
                 .orderBy(F.desc("orders_quantity")))


def dish_companions(items: DataFrame, dishes: DataFrame, top: int = 3) -> DataFrame:
    """For every dish, the ``top`` dishes that share the largest part of their orders with it.

    ``share`` is the number of orders that hold both dishes, divided by those that hold at least one.
    It is ranked as an exact fraction, the smaller dish id first among equals. Order lines of unknown
    dishes are left out; repeated lines and their units do not matter.

    Lines and pairs are dealt to as many tasks as their number asks for, so no task's memory grows with the orders.
    """
    known = dishes.select(F.col("object_id").alias("item"))
    lines = items.select("order_id", "item").repartition(tasks_for(items, items.count()), "order_id", "item")
    held = materialize(lines.distinct().join(known, "item", "left_semi"), "ordered-dishes")
    orders = held.groupBy("item").agg(F.count(F.lit(1)).alias("_n"))
    tasks = tasks_for(held, pair_total(held, "order_id"))
    pairs = (pair_counts(held, "order_id", "item", tasks=tasks)
             .repartition(tasks, "a")
             .join(orders.select(F.col("item").alias("a"), F.col("_n").alias("_na")), "a")
             .repartition(tasks, "b")
             .join(orders.select(F.col("item").alias("b"), F.col("_n").alias("_nb")), "b")
             .withColumn("_either", F.col("_na") + F.col("_nb") - F.col("together")))
    both = F.explode(F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("companion")),
                             F.struct(F.col("b").alias("item"), F.col("a").alias("companion"))))
    # 23 decimals tell any two fractions of fewer than 10^11 orders apart.
    exact = F.col("together").cast("decimal(22,10)") / F.col("_either").cast("decimal(12,0)")
    best = Window.partitionBy("item").orderBy(F.desc("_exact"), "companion")
    return (pairs.select(both.alias("_p"), "together", "_either", exact.alias("_exact"))
            .select("_p.*", "together", "_either", "_exact")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("item", "rank", "companion", "together", (F.col("together") / F.col("_either")).alias("share")))


def items_reference_check(items: DataFrame, orders: DataFrame, dishes: DataFrame) -> DataFrame:
    """Order items whose order or dish does not exist."""
    return missing_references(items.select("order_id", "item", "count"),
                              {"order": ("order_id", orders, "order_id"), "dish": ("item", dishes, "object_id")})


def dish_prices_reference_check(prices: DataFrame, dishes: DataFrame) -> DataFrame:
    """Price rows whose dish does not exist."""
    return (prices.where(F.col("dishes_id").isNotNull())
                  .join(dishes.select(F.col("object_id").alias("dishes_id")).distinct(), "dishes_id", "left_anti"))


# --- age preferences --------------------------------------------------------------------------


def age_band(age) -> F.Column:
    band = F.when(age <= AGE_BANDS[0][0], AGE_BANDS[0][1])
    for upper, label in AGE_BANDS[1:]:
        band = band.when(age <= upper, label)
    return band.otherwise(OTHER_AGE_BAND)


def preference_sums(orders: DataFrame, items: DataFrame, dishes: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Units ordered per day and age band: all (``q``), spicy (``s``), fish (``f``) and meat (``m``).

    Age is completed years from the birth date to ``as_of``. Items meet
    dishes and are summed per order, orders are summed per (user, day), and
    users are counted per (user, band) before the final join, so repeated
    rows still multiply as in a plain join while no key fans out rows.
    """
    flags = dishes.select(F.col("object_id").alias("item"), "spicy", "fish", "meat")
    q = F.col("count").cast("long")
    per_order = (items.join(flags, "item")
                 .groupBy("order_id")
                 .agg(F.sum(q).alias("q"), F.sum(q * F.col("spicy")).alias("s"),
                      F.sum(q * F.col("fish")).alias("f"), F.sum(q * F.col("meat")).alias("m")))
    per_user_day = (orders.select("order_id", F.to_date("order_dt").alias("day"), F.lower("user_id").alias("ukey"))
                    .join(per_order, "order_id")
                    .groupBy("ukey", "day").agg(*[F.sum(c).alias(c) for c in "qsfm"]))
    bands = (users.select(canonical_id("user_id").alias("ukey"),
                          age_band(completed_years(iso_date("birth_date"), as_date(as_of))).alias("age"))
             .groupBy("ukey", "age").agg(F.count(F.lit(1)).alias("w")))
    joined = per_user_day.join(bands, "ukey")
    return joined.groupBy("day", "age").agg(*[F.sum(F.col(c) * F.col("w")).alias(c) for c in "qsfm"])


def _shares() -> list:
    return [F.try_divide(F.col(c) * 100.0, F.col("q")).cast("double").alias(name)
            for name, c in (("spicy", "s"), ("fish", "f"), ("meat", "m"))]


def age_preferences(orders: DataFrame, items: DataFrame, dishes: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Quantity-weighted percent of spicy, fish and meat dishes per order day and age band."""
    return preference_sums(orders, items, dishes, users, as_of).select("day", "age", *_shares())


def add_preferences(spark: SparkSession, orders: DataFrame, items: DataFrame, dishes: DataFrame, users: DataFrame,
                    store_path: str, batch: str, as_of) -> DataFrame:
    """Fold a batch of new orders into the stored preference report; returns the groups that it touches.

    The store keeps the unit sums of every batch in a folder of its own, and the report of a group is
    the sum over its batches. Earlier orders are never read again. A batch is known by its name, and
    running it again replaces its own sums, so late orders count once. ``new_units`` are those of this
    batch, ``units`` those of all.
    """
    write_table(preference_sums(orders, items, dishes, users, as_of), f"{store_path}/batch={batch}")
    stored = spark.read.parquet(store_path)
    touched = stored.where(F.col("batch").cast("string") == batch).select("day", "age", F.col("q").alias("new_units"))
    sums = stored.join(touched.select("day", "age"), ["day", "age"], "left_semi").groupBy("day", "age").agg(
        *[F.sum(c).alias(c) for c in "qsfm"])
    return sums.join(touched, ["day", "age"]).select("day", "age", "new_units", F.col("q").alias("units"), *_shares())


def refresh_age_preferences(spark: SparkSession, orders: DataFrame, items: DataFrame, dishes: DataFrame,
                            users: DataFrame, store_path: str, day, as_of) -> DataFrame:
    """Rebuild one finished day of the stored report; today and later days are never built.

    Only the partition of ``day`` is overwritten; returns the stored rows of that day.
    """
    d = as_date(day)
    is_finished = (dt.date.fromisoformat(day) if isinstance(day, str) else day) < (
        dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    if is_finished:
        lo, hi = _day_range(day)
        one_day = orders.where((F.col("order_dt") >= lo.cast("timestamp_ntz")) & (F.col("order_dt") < hi.cast("timestamp_ntz")))
        items = items.join(one_day.select("order_id"), "order_id", "left_semi")
        # Written to the day's own folder, so a day that has become empty loses its old rows too.
        write_table(age_preferences(one_day, items, dishes, users, as_of).drop("day").coalesce(1), f"{store_path}/day={day}")
    stored = spark.read.parquet(store_path)
    return stored.where(F.col("day") == d).select("day", "age", "spicy", "fish", "meat")


# --- visitor log ------------------------------------------------------------------------------


def log_quarter(ts) -> F.Column:
    """``yyyy-Qn`` of a timestamp column."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def visitor_events(logs: DataFrame, visitor, visitor_col: str = "user_id", event_col: str = "event_type",
                   time_col: str = "ts") -> DataFrame:
    """One visitor's actions in time order."""
    return (logs.where(F.col(visitor_col) == F.lit(visitor))
                .select(F.col(event_col).alias("event"), F.col(time_col).alias("datetime"))
                .orderBy("datetime"))


def visitor_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits: a visitor's actions with at most ``gap_minutes`` between one and the next.

    Actions are put in order within (visitor, day), and days are linked through their first and last
    action, so a visitor with a large part of the log is spread over many tasks. Repeated rows count
    once; rows without a visitor or time are left out.
    """
    rows = logs.distinct().where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        F.col("user_id").alias("visitor"), "ts", F.to_date("ts").alias("day"), F.col("event_type").alias("event"))
    within = Window.partitionBy("visitor", "day").orderBy("ts")
    rows = materialize(rows.withColumn("_before", F.lag("ts").over(within)), "visitor-actions")
    days = rows.groupBy("visitor", "day").agg(F.max("ts").alias("_last"))
    by_day = Window.partitionBy("visitor").orderBy("day")
    rows = rows.join(days.withColumn("_last", F.lag("_last").over(by_day)), ["visitor", "day"])
    before = F.coalesce("_before", "_last")
    opens = before.isNull() | (F.col("ts") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    rows = materialize(rows.select("visitor", "day", "ts", "event", opens.cast("long").alias("_opens")), "visitor-opens")
    opened = rows.groupBy("visitor", "day").agg(F.sum("_opens").alias("_n")).select(
        "visitor", "day", F.coalesce(F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier"))
    so_far = F.sum("_opens").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    visits = rows.withColumn("_visit", so_far).join(opened, ["visitor", "day"]).withColumn("_visit", F.col("_visit") + F.col("_earlier"))
    return visits.groupBy("visitor", "_visit").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("event") == "error").alias("errors"), F.count_if(F.col("event") == "purchase").alias("purchases")).drop("_visit")


def logs_after_day(logs: DataFrame, as_of=None, time_col: str = "ts") -> DataFrame:
    """Log rows whose calendar date is after ``as_of`` (the day itself excluded; default: today)."""
    return logs.where(F.to_date(F.col(time_col)) > as_date(as_of))


def logs_from_day(logs: DataFrame, as_of=None, time_col: str = "ts") -> DataFrame:
    """Log rows from midnight of ``as_of`` (default: today) on."""
    return logs.where(F.col(time_col) >= as_date(as_of).cast("timestamp_ntz"))


def store_quarters(spark: SparkSession, logs: DataFrame, path: str, quarter: str, time_col: str = "ts") -> DataFrame:
    """Write the log partitioned by quarter and read back one quarter (only its folder is read)."""
    write_table(logs.withColumn("log_quarter", log_quarter(time_col)), path, partition_by=["log_quarter"])
    return spark.read.parquet(path).where(F.col("log_quarter") == F.lit(quarter))


def slowest_statements(stats: DataFrame, dbid: int = 0, top: int = 5) -> DataFrame:
    """Statements of one database with the highest mean time, with total, min, max, calls, rows."""
    one = stats.where(F.col("dbid") == F.lit(dbid))
    per_query = one.groupBy("query").agg(
        exact_mean("exec_time").alias("_mean"), F.sum("exec_time").alias("_total"),
        F.min("exec_time").alias("_min"), F.max("exec_time").alias("_max"),
        F.count(F.lit(1)).alias("calls"), F.sum("rows").cast("long").alias("rows"))
    top_rows = per_query.orderBy(F.desc_nulls_last("_mean"), F.asc("query")).limit(top)
    return top_rows.select("query", round_money("_mean").alias("mean_time"), round_money("_total").alias("total_time"),
                           round_money("_min").alias("min_time"), round_money("_max").alias("max_time"),
                           "calls", "rows")


# --- readers: (spark, source_dir) -> DataFrame ----------------------------------------------


def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, source_dir, n) for n in names]


def order_lookup_report(spark: SparkSession, source_dir: str, order_id: int = 1) -> DataFrame:
    return order_lookup(load(spark, source_dir, "food_orders"), order_id)


def device_orders_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return device_orders(load(spark, source_dir, "food_orders"))


def customer_retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_retention(load(spark, source_dir, "food_orders"))


def stage_times_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_times(*_t(spark, source_dir, "order_statuses", "food_orders"))


def restaurant_revenue_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return restaurant_revenue(*_t(spark, source_dir, "food_orders", "order_items", "dishes", "dish_prices"))


def orders_today_report(spark: SparkSession, source_dir: str, as_of="2023-12-31") -> DataFrame:
    return orders_today(load(spark, source_dir, "food_orders"), as_of)


def user_order_counts_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_order_counts(load(spark, source_dir, "food_orders"))


def orders_load_validate_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    orders, users = _t(spark, source_dir, "food_orders", "app_users")
    return orders_load_validate(spark, orders, users, out_dir or work_path(spark, "orders_load"))


def current_status_all_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_statuses(load(spark, source_dir, "order_statuses"))


def unpaid_orders_report(spark: SparkSession, source_dir: str, city_id: int = 1) -> DataFrame:
    return unpaid_orders(*_t(spark, source_dir, "food_orders", "order_statuses"), city_id)


def unpaid_status_rows_report(spark: SparkSession, source_dir: str, city_id: int = 1) -> DataFrame:
    return unpaid_status_rows(*_t(spark, source_dir, "food_orders", "order_statuses"), city_id)


def unpaid_by_city_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return unpaid_by_city(*_t(spark, source_dir, "food_orders", "order_statuses"))


def statuses_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return statuses_reference_check(*_t(spark, source_dir, "order_statuses", "food_orders"))


def status_lookup_layout_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    return status_lookup_layout(spark, load(spark, source_dir, "order_statuses"),
                                path or work_path(spark, "status_layout"))


def birthdays_report(spark: SparkSession, source_dir: str, city_id: int = 4, day: int = 31,
                     month: int = 12) -> DataFrame:
    return birthdays(load(spark, source_dir, "app_users"), city_id, day, month)


def birth_window_report(spark: SparkSession, source_dir: str, as_of="2024-01-01", city_id: int = 1) -> DataFrame:
    return birth_window(load(spark, source_dir, "app_users"), as_of, city_id)


def users_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return users_key_check(load(spark, source_dir, "app_users"))


def users_migration_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typed users; stops when a value cannot convert, once the failing rows are stored."""
    out_dir = out_dir or work_path(spark, "users_migration")
    converted, failures = users_migration(spark, load(spark, source_dir, "app_users"), out_dir)
    if not failures.isEmpty():
        raise ValueError(f"some ids or birth dates cannot convert; see {out_dir}/failures")
    return converted


def restaurant_avg_price_all_report(spark: SparkSession, source_dir: str, as_of="2023-06-30") -> DataFrame:
    return restaurant_avg_price_all(*_t(spark, source_dir, "dishes", "dish_prices"), as_of)


def dish_price_on_date_report(spark: SparkSession, source_dir: str, as_of="2023-06-30") -> DataFrame:
    return dish_price_on_date(*_t(spark, source_dir, "dish_prices", "dishes"), as_of)


def expensive_share_report(spark: SparkSession, source_dir: str, threshold: float = 1000.00) -> DataFrame:
    return expensive_share(load(spark, source_dir, "dish_prices"), threshold)


def category_avg_price_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_avg_price(*_t(spark, source_dir, "dishes", "dish_prices"))


def dish_search_report(spark: SparkSession, source_dir: str, prefix: str = "salat") -> DataFrame:
    return dish_search(load(spark, source_dir, "dishes"), prefix)


def above_average_dishes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return above_average_dishes(*_t(spark, source_dir, "order_items", "dishes"))


def dish_companions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return dish_companions(*_t(spark, source_dir, "order_items", "dishes"))


def visitor_sessions_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitor_sessions(load(spark, source_dir, "events"))


def open_order_peaks_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_order_peaks(*_t(spark, source_dir, "food_orders", "order_statuses"))


def order_units_report(spark: SparkSession, source_dir: str) -> DataFrame:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return order_units(*_t(spark, source_dir, "food_orders", "order_items"), work_path(spark, "by_order"), buckets)


def items_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return items_reference_check(*_t(spark, source_dir, "order_items", "food_orders", "dishes"))


def dish_prices_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return dish_prices_reference_check(*_t(spark, source_dir, "dish_prices", "dishes"))


def age_preferences_job(spark: SparkSession, source_dir: str, as_of="2024-01-01",
                        out_dir: str | None = None) -> DataFrame:
    """The age preference report, stored as a table rebuilt by every run, and read back."""
    report = age_preferences(*_t(spark, source_dir, "food_orders", "order_items", "dishes", "app_users"), as_of)
    return store_and_reload(spark, report, out_dir or work_path(spark, "age_preferences"))


def age_preferences_refresh_job(spark: SparkSession, source_dir: str, day="2023-06-15", as_of="2024-01-01",
                                store_path: str | None = None) -> DataFrame:
    """Refresh one day of a stored report, building the store first when it does not exist yet."""
    tables = _t(spark, source_dir, "food_orders", "order_items", "dishes", "app_users")
    if store_path is None:
        store_path = work_path(spark, "age_preferences_store")
        finished = tables[0].where(F.col("order_dt") < as_timestamp(as_of))
        write_table(age_preferences(finished, *tables[1:], as_of), store_path, partition_by=["day"],
                    one_file_per_partition=True)
    return refresh_age_preferences(spark, *tables, store_path, day, as_of)


def visitor_events_report(spark: SparkSession, source_dir: str, visitor: int = 8) -> DataFrame:
    return visitor_events(load(spark, source_dir, "events"), visitor)


def logs_after_day_report(spark: SparkSession, source_dir: str, as_of="2024-01-29") -> DataFrame:
    return logs_after_day(load(spark, source_dir, "events"), as_of)


def logs_from_day_report(spark: SparkSession, source_dir: str, as_of="2024-01-29") -> DataFrame:
    return logs_from_day(load(spark, source_dir, "events"), as_of)


def quarter_partitions_job(spark: SparkSession, source_dir: str, quarter: str = "2024-Q1",
                           path: str | None = None) -> DataFrame:
    return store_quarters(spark, load(spark, source_dir, "events"), path or work_path(spark, "log_quarters"), quarter)
