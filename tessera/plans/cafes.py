"""Cafe chain: normalise daily reports and menus, then rank, compare and locate cafes.

Raw daily report rows carry the cafe, its type, position and manager; menus
are JSON objects ``{category: {dish: price}}`` per cafe name. Normalising
keeps exact repeats once, quarantines unknown types, and builds:

* restaurants -- one per distinct (name, position, type, menu); a cafe
  without a menu row is dropped and a cafe with two menus is two restaurants;
* managers    -- one per distinct (name, phone);
* manager work periods -- first to last report, half-open;
* the daily sales fact -- every report row for every restaurant of its name,
  minus (date, restaurant) keys that two different rows claim.

For analysis a restaurant is identified by a hash of its natural key, so
the reports need no stored state; the load job stores random UUIDs instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.json_objects import nested_object_entries
from tessera.functions.numeric import exact_mean, round_money
from tessera.operators.constraints import check_foreign_key, enum_violations, null_violations
from tessera.operators.spatial import closest_positions, nearest_positions, points_in_polygons
from tessera.session import work_path
from tessera.sources import load
from tessera.sources.sinks import materialize, store_and_reload, write_table

# Allowed restaurant types, in declaration (and sort) order.
CAFE_TYPES = ["coffee_shop", "restaurant", "bar", "pizzeria"]
# Top-level menu category that lists pizzas.
PIZZA_CATEGORY = "Пицца"
# Name of the session view of the restaurants with the highest mean check per type.
TOP_VIEW = "v_top_avg_by_type"

_NATURAL = ["name", "longitude", "latitude", "type", "menu"]


def clean_reports(reports: DataFrame) -> DataFrame:
    """Distinct report rows whose type is one of the allowed labels."""
    return reports.distinct().where(F.col("type").isin(CAFE_TYPES))


def quarantined_reports(reports: DataFrame) -> DataFrame:
    """Distinct report rows with an unknown or NULL type."""
    return enum_violations(reports.distinct(), "type", CAFE_TYPES)


def stored_reports(reports: DataFrame) -> DataFrame:
    """``clean_reports`` written once, for jobs that build several tables from them."""
    return materialize(clean_reports(reports), "clean-reports")


def restaurants(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Distinct restaurants with a deterministic ``rkey`` from their natural key."""
    return _restaurants(clean_reports(reports), menus)


def _restaurants(clean: DataFrame, menus: DataFrame) -> DataFrame:
    rows = (clean.select(F.col("cafe_name").alias("name"), "longitude", "latitude", "type")
            .distinct()
            .join(menus.select(F.col("cafe_name").alias("name"), "menu"), "name", "inner")
            .distinct())
    return rows.withColumn("rkey", F.sha2(F.to_json(F.struct(*_NATURAL)), 256))


def _managers(clean: DataFrame) -> DataFrame:
    """Distinct (manager, phone) pairs with a deterministic ``mkey``."""
    rows = clean.select(F.col("manager").alias("name"), F.col("manager_phone").alias("phone")).distinct()
    return rows.withColumn("mkey", F.sha2(F.to_json(F.struct("name", "phone")), 256))


def _daily_reports(clean: DataFrame) -> DataFrame:
    """The checks reported per (date, cafe name).

    Every restaurant of a name gets all of the name's reports, so a date that
    has two rows for the name has them for each of its restaurants.
    """
    return (clean.groupBy("report_date", F.col("cafe_name").alias("name"))
            .agg(F.collect_list(F.struct("avg_check")).alias("_checks")))


def _per_restaurant(daily: DataFrame, clean: DataFrame, menus: DataFrame) -> DataFrame:
    places = _restaurants(clean, menus).select("rkey", "name", "type", "longitude", "latitude")
    return daily.select("name", "report_date", F.inline("_checks")).join(places, "name")


def _sales_fact(clean: DataFrame, menus: DataFrame) -> DataFrame:
    """Daily sales per restaurant, without keys claimed by two different report rows."""
    return _per_restaurant(_daily_reports(clean).where(F.size("_checks") == 1), clean, menus)


def _key_conflicts(clean: DataFrame, menus: DataFrame) -> DataFrame:
    """Fact rows dropped because two different report rows share their (date, restaurant)."""
    return _per_restaurant(_daily_reports(clean).where(F.size("_checks") > 1), clean, menus)


def position_drift(reports: DataFrame) -> DataFrame:
    """Cafe names whose valid report rows give more than one distinct position.

    Each distinct position becomes its own restaurant when normalising, so
    these names are split; the first and last report dates bound the drift.
    """
    rows = clean_reports(reports)
    per_name = rows.groupBy("cafe_name").agg(
        F.count_distinct(F.struct("longitude", "latitude")).alias("positions"),
        F.min("report_date").alias("first_report"), F.max("report_date").alias("last_report"))
    return per_name.where(F.col("positions") > 1)


def manager_tenure(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """First to last report date of every (restaurant, manager) pair, as ``[start, end)``."""
    return _manager_tenure(stored_reports(reports), menus)


def _manager_tenure(clean: DataFrame, menus: DataFrame) -> DataFrame:
    rests = _restaurants(clean, menus).select(F.col("name").alias("cafe_name"), "rkey", F.col("name").alias("restaurant_name"))
    mans = _managers(clean).select(F.col("name").alias("manager"), "mkey",
                                    F.col("name").alias("manager_name"), F.col("phone").alias("manager_phone"))
    periods = clean.groupBy("cafe_name", "manager").agg(
        F.min("report_date").alias("period_start"), F.date_add(F.max("report_date"), 1).alias("period_end"))
    return (periods.join(rests, "cafe_name").join(mans, "manager")
            .select("rkey", "mkey", "restaurant_name", "manager_name", "manager_phone", "period_start", "period_end"))


def manager_turnover(reports: DataFrame, menus: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` restaurant names with the most distinct managers, ties by name."""
    pairs = manager_tenure(reports, menus)
    counts = pairs.groupBy(F.col("restaurant_name").alias("name")).agg(
        F.count_distinct(F.struct("manager_name", "manager_phone")).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("name")).limit(top)


def top_by_type(reports: DataFrame, menus: DataFrame, top: int = 3) -> DataFrame:
    """Per type, the ``top`` (name, type) groups by mean check; NULL means rank first."""
    fact = _sales_fact(stored_reports(reports), menus)
    groups = fact.groupBy("name", "type").agg(exact_mean("avg_check").alias("_avg"))
    w = Window.partitionBy("type").orderBy(F.desc_nulls_first("_avg"), F.asc("name"))
    return (groups.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= top)
                  .select("name", "type", round_money("_avg").alias("avg")))


def manager_bonus(spark: SparkSession, reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Managers of the best restaurants per type, with the days they reported.

    The best restaurants are offered to the session as the view TOP_VIEW, which is planned anew on every read.
    """
    top_by_type(reports, menus).createOrReplaceTempView(TOP_VIEW)
    days = (clean_reports(reports).groupBy(F.col("cafe_name").alias("name"), "manager", "manager_phone")
            .agg(F.countDistinct("report_date").alias("report_days")))
    return spark.table(TOP_VIEW).join(days, "name").select("name", "type", "avg", "manager", "manager_phone", "report_days")


def year_over_year(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Yearly mean check per restaurant and its change from the previous remaining year.

    2023 is removed before the comparison, so 2024 is compared with 2022.
    """
    fact = _sales_fact(stored_reports(reports), menus).withColumn("year", F.year("report_date")).where(F.col("year") != 2023)
    yearly = fact.groupBy("rkey", "name", "type", "year").agg(round_money(exact_mean("avg_check")).alias("avg_check"))
    w = Window.partitionBy("rkey").orderBy("year")
    prev = F.lag("avg_check").over(w)
    with_prev = yearly.withColumn("prev_avg_check", prev)
    change = F.round((F.col("avg_check") / F.col("prev_avg_check") - 1) * 100, 2).cast("decimal(18,2)")
    return with_prev.select("year", "name", "type", "avg_check", "prev_avg_check", change.alias("change_pct"))


def menu_items(menus: DataFrame) -> DataFrame:
    """One row per menu row, category and dish; a repeated JSON key keeps its last value."""
    cats = menus.select("cafe_name", F.explode(nested_object_entries("menu")).alias("c"))
    dishes = cats.select("cafe_name", F.col("c.key").alias("category"), F.explode("c.value").alias("d"))
    return dishes.select("cafe_name", "category", F.col("d.key").alias("dish_name"),
                         F.col("d.value").cast("decimal(12,2)").alias("price"))


def _pizza_lists(reports: DataFrame, menus: DataFrame) -> DataFrame:
    rests = restaurants(reports, menus)
    cats = rests.select("rkey", "name", F.explode(nested_object_entries("menu")).alias("c"))
    return cats.where(F.col("c.key") == PIZZA_CATEGORY).select("rkey", "name", F.col("c.value").alias("pizzas"))


def most_pizzas(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Restaurant names listing the most pizzas, summed over namesakes; ties kept."""
    counts = _pizza_lists(reports, menus).groupBy("name").agg(F.sum(F.size("pizzas")).cast("long").alias("pizza_count"))
    top = counts.agg(F.max("pizza_count").alias("_top"))
    return counts.join(F.broadcast(top), F.col("pizza_count") == F.col("_top")).select("name", "pizza_count")


def priciest_pizza(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Per restaurant name, the pizza with the highest whole-number price, ties by pizza name."""
    pizzas = _pizza_lists(reports, menus).select("name", F.explode("pizzas").alias("p")).select(
        "name", F.col("p.key").alias("pizza_name"),
        F.round(F.col("p.value").cast("decimal(12,2)"), 0).cast("int").alias("pizza_price"))
    top = pizzas.groupBy("name").agg(F.max("pizza_price").alias("pizza_price"))
    return (pizzas.join(top, ["name", "pizza_price"], "inner")
                  .groupBy("name", "pizza_price").agg(F.min("pizza_name").alias("pizza_name"))
                  .select("name", "pizza_name", "pizza_price"))


def _position_groups(rests: DataFrame) -> DataFrame:
    """Restaurants per (type, position): count and the two smallest names (with repeats)."""
    first = rests.groupBy("type", "longitude", "latitude").agg(
        F.count(F.lit(1)).alias("n"), F.min("name").alias("name_a"))
    second = (rests.join(first, ["type", "longitude", "latitude"])
              .groupBy("type", "longitude", "latitude", "n", "name_a")
              .agg(F.count_if(F.col("name") == F.col("name_a")).alias("_same"),
                   F.min(F.when(F.col("name") != F.col("name_a"), F.col("name"))).alias("_next")))
    return second.select("type", "longitude", "latitude", "n", "name_a",
                         F.when(F.col("_same") >= 2, F.col("name_a")).otherwise(F.col("_next")).alias("name_b"))


def nearest_same_type(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """Per restaurant, metres to the nearest other restaurant of its type (0 when co-located).

    The restaurants are written once, since the position counts, the
    neighbour search and the final join all read them.
    """
    rests = materialize(restaurants(reports, menus).select("name", "type", "longitude", "latitude"), "restaurants")
    position = ["type", "longitude", "latitude"]
    counts = rests.groupBy(*position).agg(F.count(F.lit(1)).alias("n"))
    near = nearest_positions(counts, "type", "longitude", "latitude")
    located = rests.join(counts, position).join(near, position, "left")
    dist = F.when(F.col("n") >= 2, F.lit(0.0)).otherwise(F.col("dist"))
    return located.select("name", "type", "longitude", "latitude", dist.alias("dist")).where(F.col("dist").isNotNull())


def closest_pair(reports: DataFrame, menus: DataFrame) -> DataFrame:
    """The single closest pair of distinct same-type restaurants, ``name_1 <= name_2``.

    Co-located restaurants are pairs at distance 0; all others meet in one
    join on a grid as fine as the least distance allows. Ties take the smallest ``(name_1, name_2, type)``.
    """
    rests = materialize(restaurants(reports, menus).select("name", "type", "longitude", "latitude"), "restaurants")
    groups = _position_groups(rests)
    ends = closest_positions(groups, "type", "longitude", "latitude")
    co_located = groups.where(F.col("n") >= 2).select(
        F.col("name_a").alias("name_1"), F.col("name_b").alias("name_2"), "type", F.lit(0.0).alias("dist"))
    here = groups.select("type", "longitude", "latitude", F.col("name_a").alias("a"))
    there = groups.select("type", F.col("longitude").alias("near_lon"), F.col("latitude").alias("near_lat"),
                          F.col("name_a").alias("b"))
    spread = (ends.join(here, ["type", "longitude", "latitude"]).join(there, ["type", "near_lon", "near_lat"])
              .select(F.least("a", "b").alias("name_1"), F.greatest("a", "b").alias("name_2"), "type", "dist"))
    pairs = co_located.unionByName(spread)
    return pairs.orderBy("dist", "name_1", "name_2", "type").limit(1)


def restaurant_districts(reports: DataFrame, menus: DataFrame, districts: DataFrame) -> DataFrame:
    """Each restaurant with the district strictly containing it, NULL when none does."""
    rests = restaurants(reports, menus).select("name", "type", "longitude", "latitude")
    return points_in_polygons(rests, "longitude", "latitude", districts, "rings", ["district_name"])


def area_summary(reports: DataFrame, menus: DataFrame, areas: DataFrame) -> DataFrame:
    """Restaurants and mean check per area (area_name, rings); areas may differ in size and overlap.

    Checks are summed per restaurant before the restaurants meet the areas that hold them.
    """
    clean = stored_reports(reports)
    rests = _restaurants(clean, menus).select("rkey", "longitude", "latitude")
    checks = _sales_fact(clean, menus).groupBy("rkey").agg(F.sum("avg_check").alias("_sum"), F.count("avg_check").alias("_n"))
    located = points_in_polygons(rests.join(checks, "rkey", "left"), "longitude", "latitude", areas, "rings", ["area_name"])
    mean = F.try_divide(F.sum("_sum"), F.sum("_n").cast("decimal(20,0)"))
    return located.where("area_name IS NOT NULL").groupBy("area_name").agg(
        F.count(F.lit(1)).alias("restaurants"), round_money(mean).alias("avg_check"))


def district_extremes(reports: DataFrame, menus: DataFrame, districts: DataFrame) -> DataFrame:
    """Districts holding the most and the fewest restaurants (among occupied ones)."""
    located = restaurant_districts(reports, menus, districts).where(F.col("district_name").isNotNull())
    counts = located.groupBy("district_name").agg(F.count(F.lit(1)).alias("rest_count"))
    bounds = counts.agg(F.max("rest_count").alias("_hi"), F.min("rest_count").alias("_lo"))
    return (counts.crossJoin(F.broadcast(bounds))
                  .where((F.col("rest_count") == F.col("_hi")) | (F.col("rest_count") == F.col("_lo")))
                  .select("district_name", "rest_count").orderBy(F.desc("rest_count"), "district_name"))


def type_violations(reports: DataFrame) -> DataFrame:
    """Report rows (repeats kept) whose type is not one of the allowed labels."""
    return enum_violations(reports, "type", CAFE_TYPES).select("report_date", "cafe_name", "type")


def required_field_violations(reports: DataFrame) -> DataFrame:
    """One row per report row and required column (name, position, type) that is NULL."""
    cols = {"cafe_name": "cafe_name", "longitude": "longitude", "latitude": "latitude", "type": "type"}
    rules = {name: F.col(c).isNull() for name, c in cols.items()}
    return null_violations(reports, rules, ["report_date", "cafe_name"], rule_col="column")


def load_normalized(spark: SparkSession, reports: DataFrame, menus: DataFrame, out_dir: str) -> DataFrame:
    """Write restaurants, managers, work periods and sales under ``out_dir``; return the fact.

    Random UUIDs are stored with their natural keys before any table uses
    them. Quarantined reports, dropped key conflicts and reference
    violations are written beside the tables.
    """
    write_table(quarantined_reports(reports), f"{out_dir}/quarantine_reports")
    clean = stored_reports(reports)
    rests = store_and_reload(spark, _restaurants(clean, menus).withColumn("restaurant_uuid", F.expr("uuid()")),
                             f"{out_dir}/restaurants_keyed")
    mans = store_and_reload(spark, _managers(clean).withColumn("manager_uuid", F.expr("uuid()")),
                            f"{out_dir}/managers_keyed")
    write_table(rests.select("restaurant_uuid", "name", F.struct(F.col("longitude").alias("lon"),
                             F.col("latitude").alias("lat")).alias("position"), "type", "menu"),
                f"{out_dir}/restaurants")
    write_table(mans.select("manager_uuid", "name", "phone"), f"{out_dir}/managers")
    tenure = _manager_tenure(clean, menus)
    periods = (tenure.join(rests.select("rkey", "restaurant_uuid"), "rkey")
                     .join(mans.select("mkey", "manager_uuid"), "mkey")
                     .select("restaurant_uuid", "manager_uuid",
                             F.struct(F.col("period_start").alias("lower"), F.col("period_end").alias("upper")).alias("period")))
    write_table(periods, f"{out_dir}/restaurant_manager_work_dates")
    fact = _sales_fact(clean, menus).join(rests.select("rkey", "restaurant_uuid"), "rkey")
    write_table(_key_conflicts(clean, menus), f"{out_dir}/sales_key_conflicts")
    sales = store_and_reload(spark, fact.select(F.col("report_date").alias("date"), "restaurant_uuid", "avg_check"),
                             f"{out_dir}/sales")
    stored_rests = spark.read.parquet(f"{out_dir}/restaurants")
    stored_mans = spark.read.parquet(f"{out_dir}/managers")
    stored_periods = spark.read.parquet(f"{out_dir}/restaurant_manager_work_dates")
    orphans = (check_foreign_key(sales, "restaurant_uuid", stored_rests, "restaurant_uuid").select(
                   F.lit("sales").alias("table"), F.lit("restaurant_uuid").alias("column"), "restaurant_uuid")
               .unionByName(check_foreign_key(stored_periods, "restaurant_uuid", stored_rests, "restaurant_uuid")
                            .select(F.lit("restaurant_manager_work_dates").alias("table"),
                                    F.lit("restaurant_uuid").alias("column"), "restaurant_uuid"))
               .unionByName(check_foreign_key(stored_periods, "manager_uuid", stored_mans, "manager_uuid")
                            .select(F.lit("restaurant_manager_work_dates").alias("table"),
                                    F.lit("manager_uuid").alias("column"),
                                    F.col("manager_uuid").alias("restaurant_uuid"))))
    write_table(orphans, f"{out_dir}/reference_violations")
    named = sales.join(stored_rests.select("restaurant_uuid", "name", "type", F.col("position.lon").alias("longitude"),
                                           F.col("position.lat").alias("latitude")), "restaurant_uuid")
    return named.select(F.col("date").alias("report_date"), "name", "type", "longitude", "latitude", "avg_check")


# --- readers: (spark, source_dir) -> DataFrame ----------------------------------------------


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, source_dir, "cafe_reports"), load(spark, source_dir, "cafe_menus")


def load_normalize_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    reports, menus = _inputs(spark, source_dir)
    return load_normalized(spark, reports, menus, out_dir or work_path(spark, "cafe_tables"))


def position_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return position_drift(load(spark, source_dir, "cafe_reports"))


def manager_tenure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return manager_tenure(*_inputs(spark, source_dir)).drop("rkey", "mkey")


def top_by_type_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_by_type(*_inputs(spark, source_dir))


def manager_bonus_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return manager_bonus(spark, *_inputs(spark, source_dir))


def year_over_year_report(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The year-over-year table, stored as a snapshot rebuilt on every run and read back."""
    result = year_over_year(*_inputs(spark, source_dir))
    return store_and_reload(spark, result, out_dir or work_path(spark, "cafe_year_over_year"))


def manager_turnover_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return manager_turnover(*_inputs(spark, source_dir))


def most_pizzas_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return most_pizzas(*_inputs(spark, source_dir))


def priciest_pizza_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return priciest_pizza(*_inputs(spark, source_dir))


def closest_pair_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return closest_pair(*_inputs(spark, source_dir))


def nearest_same_type_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest_same_type(*_inputs(spark, source_dir))


def menu_items_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return menu_items(load(spark, source_dir, "cafe_menus"))


def type_enum_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_violations(load(spark, source_dir, "cafe_reports"))


def required_fields_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return required_field_violations(load(spark, source_dir, "cafe_reports"))
