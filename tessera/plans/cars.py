"""Car sales: load the raw export, normalise it, and report on it.

The raw export has one row per sale with the car written as
``'Brand Model words, colour'``. Normalising builds countries, colours,
brands, models and clients (first row per key by raw id wins, NULL keys
never conflict) and a sales fact that looks models up by name alone, so a
model name shared by several brands gives several fact rows for one sale.

Each report is a function of the raw table; ``*_report(spark, source_dir)``
variants read it from a folder of Parquet tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import iso_date, is_bad_iso_date, year_bounds
from tessera.functions.numeric import exact_mean, fail_if, round_money
from tessera.functions.text import auto_brand, auto_colour, auto_model
from tessera.operators.constraints import duplicate_keys, null_violations
from tessera.operators.dedupe import first_per_key, not_stored
from tessera.operators.keys import continue_sequence
from tessera.session import work_path
from tessera.sources import load
from tessera.sources.csv_files import read_csv
from tessera.sources.sinks import append_rows, materialize, store_and_reload, write_table
from tessera.sources.tables import SCHEMAS

RAW = "car_sales_raw"
TABLES = ["countries", "colors", "car_brands", "car_models", "clients", "sales"]
DEFAULT_DISCOUNT = 0


def parse_sales(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``brand``, ``model`` and ``colour`` split out of ``auto``."""
    return (raw.distinct()
               .withColumn("brand", auto_brand("auto"))
               .withColumn("model", auto_model("auto"))
               .withColumn("colour", auto_colour("auto")))


def model_rows(parsed: DataFrame) -> DataFrame:
    """One row per (model, brand), consumption from its lowest raw id row."""
    return first_per_key(parsed.select("model", "brand", "gasoline_consumption", "id"),
                         ["model", "brand"], ["id"], null_keys_conflict=True).drop("id")


def brand_rows(parsed: DataFrame) -> DataFrame:
    """One row per brand, country from its lowest raw id row."""
    return first_per_key(parsed.select("brand", "brand_origin", "id"), ["brand"], ["id"],
                         null_keys_conflict=True).drop("id")


def _discount(c: str = "discount"):
    return F.coalesce(F.col(c), fail_if(F.col(c).isNull(), "discount is required")).cast("smallint")


def sales_fact(raw: DataFrame) -> DataFrame:
    """The named sales fact: one row per distinct raw row and per model row of its model name.

    Colours are stored lower-cased but looked up as written, so a colour
    with capitals finds nothing; a client matches only when both name and
    phone are present.
    """
    parsed = parse_sales(raw)
    models = model_rows(parsed).select(F.col("model").alias("_m"), F.col("brand").alias("_mb"))
    fact = parsed.join(models, parsed["model"] == models["_m"], "left")
    both = F.col("person_name").isNotNull() & F.col("phone").isNotNull()
    return fact.select(
        F.col("id").alias("sale_id"),
        F.col("_mb").alias("brand"),
        F.col("_m").alias("model"),
        F.when(F.col("colour") == F.lower(F.col("colour")), F.col("colour")).alias("color"),
        F.when(both, F.col("person_name")).alias("client_name"),
        F.when(both, F.col("phone")).alias("phone"),
        iso_date("date").alias("sale_date"),
        F.round(F.col("price"), 4).cast("decimal(18,4)").alias("price"),
        _discount().alias("discount"),
    )


def build_tables(raw: DataFrame, stored: dict[str, DataFrame] | None = None,
                 store: Callable[[str, DataFrame], DataFrame] = lambda name, rows: rows) -> dict[str, DataFrame]:
    """New rows of countries, colours, brands, models, clients and sales with dense surrogate ids.

    ``store`` may write each table once it is built and return it as written; later tables then read that.

    Without ``stored`` tables this is a full load. With them, sales whose id is stored are left out,
    so are countries, colours, brands, models and clients whose key is stored, and new ids continue
    from the highest stored one. The parsed rows are written once, as every table reads them.
    """
    stored = stored or {}
    if stored:
        raw = raw.join(stored["sales"].select("id").distinct(), "id", "left_anti")
    parsed = materialize(parse_sales(raw), "parsed-sales")

    def build(name: str, rows: DataFrame, order_by: list[str], columns: list, keys: tuple = ("name",),
              null_keys_conflict: bool = True) -> None:
        fresh = not_stored(rows, stored.get(name), keys, null_keys_conflict)
        tables[name] = store(name, continue_sequence(fresh, stored.get(name), "id", order_by).select("id", *columns))

    def whole(name: str) -> DataFrame:
        return stored[name].unionByName(tables[name]) if stored else tables[name]

    tables: dict[str, DataFrame] = {}
    origins = parsed.where(F.col("brand_origin").isNotNull()).select(F.col("brand_origin").alias("name")).distinct()
    build("countries", origins, ["name"], ["name"])
    build("colors", parsed.select(F.lower("colour").alias("name")).distinct(), ["name"], ["name"])
    countries = whole("countries").select(F.col("id").alias("country_id"), F.col("name").alias("brand_origin"))
    brands = brand_rows(parsed).withColumnRenamed("brand", "name").join(countries, "brand_origin", "left")
    build("car_brands", brands, ["name"], ["name", "country_id"])
    brand_ids = whole("car_brands").select(F.col("id").alias("brand_id"), F.col("name").alias("brand"))
    models = model_rows(parsed).withColumnRenamed("model", "name").join(brand_ids, "brand", "left")
    consumption = F.col("gasoline_consumption").cast("decimal(18,4)").alias("gasoline_consumption")
    build("car_models", models, ["brand", "name"], ["name", consumption, "brand_id"], ("name", "brand_id"))
    clients = first_per_key(parsed.select(F.col("person_name").alias("name"), "phone", F.col("id").alias("_sale")),
                            ["name", "phone"], ["_sale"])
    build("clients", clients, ["name", "phone", "_sale"], ["name", "phone"], ("name", "phone"), null_keys_conflict=False)
    tables["sales"] = store("sales", (
        parsed.join(whole("car_models").select(F.col("id").alias("car_model_id"), F.col("name").alias("_m")),
                    F.col("model") == F.col("_m"), "left")
        .join(whole("clients").select(F.col("id").alias("client_id"), F.col("name").alias("_cn"), F.col("phone").alias("_cp")),
              (F.col("person_name") == F.col("_cn")) & (F.col("phone") == F.col("_cp")), "left")
        .join(whole("colors").select(F.col("id").alias("color_id"), F.col("name").alias("_col")),
              F.col("colour") == F.col("_col"), "left")
        .select("id", "car_model_id", "color_id", iso_date("date").alias("date"), "client_id",
                _discount().alias("discount"),
                F.round(F.col("price"), 4).cast("decimal(18,4)").alias("price"))))
    return tables


def fact_from_tables(t: dict[str, DataFrame]) -> DataFrame:
    """The named sales fact read back from the normalised tables."""
    s, m, b = t["sales"].alias("s"), t["car_models"].alias("m"), t["car_brands"].alias("b")
    c, col = t["clients"].alias("c"), t["colors"].alias("col")
    return (s.join(m, F.col("s.car_model_id") == F.col("m.id"), "left")
             .join(b, F.col("m.brand_id") == F.col("b.id"), "left")
             .join(c, F.col("s.client_id") == F.col("c.id"), "left")
             .join(col, F.col("s.color_id") == F.col("col.id"), "left")
             .select(F.col("s.id").alias("sale_id"), F.col("b.name").alias("brand"),
                     F.col("m.name").alias("model"), F.col("col.name").alias("color"),
                     F.col("c.name").alias("client_name"), F.col("c.phone").alias("phone"),
                     F.col("s.date").alias("sale_date"), F.col("s.price").alias("price"),
                     F.col("s.discount").alias("discount")))


def load_normalized(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Full reload of the six car tables under ``out_dir``; returns the named fact.

    Every table is replaced, so loading twice gives the same tables. Sale
    ids that break the sales primary key are written to
    ``sales_key_violations``.
    """
    stored = build_tables(raw, store=lambda name, rows: store_and_reload(spark, rows, f"{out_dir}/{name}"))
    write_table(duplicate_keys(stored["sales"], ["id"]).withColumnRenamed("id", "sale_id"),
                f"{out_dir}/sales_key_violations")
    return fact_from_tables(stored)


def append_sales(spark: SparkSession, batch: DataFrame, tables_dir: str) -> DataFrame:
    """Add a later batch of raw sales to the tables of ``load_normalized``; returns the named fact of the added sales.

    Stored rows keep their ids and values. A batch without a ``discount`` column gets its default, 0.
    Sales are stored last, so an append that broke off can be repeated, and repeating a finished one
    adds nothing. (Only clients without a name or phone, which no sale refers to, may then be stored
    twice.)
    """
    if "discount" not in batch.columns:
        batch = batch.withColumn("discount", F.lit(DEFAULT_DISCOUNT))
    stored = {name: spark.read.parquet(f"{tables_dir}/{name}") for name in TABLES}
    added = build_tables(batch, stored, lambda name, rows: materialize(rows, f"new-{name}"))
    for name in TABLES:
        append_rows(added[name], f"{tables_dir}/{name}")
    whole = {name: stored[name].unionByName(added[name]) for name in TABLES}
    return fact_from_tables(whole | {"sales": added["sales"]})


# --- reports over the fact ------------------------------------------------------------------


def null_share(raw: DataFrame) -> DataFrame:
    """Percent of (model, brand) rows with no fuel consumption figure."""
    models = model_rows(parse_sales(raw))
    return models.agg((F.lit(100.0) * (F.count(F.lit(1)) - F.count("gasoline_consumption"))
                       / F.count(F.lit(1))).alias("nulls_percentage_gasoline_consumption"))


def brand_year_price(raw: DataFrame) -> DataFrame:
    """Mean price per brand and sale year, 2 decimals, sorted by brand then year."""
    fact = sales_fact(raw)
    return (fact.groupBy("brand", F.year("sale_date").alias("year"))
                .agg(round_money(exact_mean("price")).alias("price_avg"))
                .select(F.col("brand").alias("brand_name"), "year", "price_avg")
                .orderBy(F.asc_nulls_last("brand_name"), F.asc_nulls_last("year")))


def monthly_price(raw: DataFrame, year: int = 2022) -> DataFrame:
    """Mean price per month of ``year``; the year test is a date range the scan can use."""
    lo, hi = year_bounds(year)
    fact = sales_fact(raw).where((F.col("sale_date") >= lo) & (F.col("sale_date") < hi))
    return (fact.groupBy(F.month("sale_date").alias("month"))
                .agg(round_money(exact_mean("price")).alias("avg_price"))
                .select("month", F.lit(year).alias("year"), "avg_price")
                .orderBy("month"))


def client_purchases(raw: DataFrame) -> DataFrame:
    """Per client name, the ``brand model`` of every purchase joined by ``', '`` in binary order.

    Purchases are first counted per (client, car), which combines map-side;
    each client then gathers only its distinct cars with their counts, and
    the repeats are written back out in the joined text.
    """
    fact = sales_fact(raw).where(F.col("client_name").isNotNull())
    per_car = (fact.groupBy(F.col("client_name").alias("person"), F.concat("brand", F.lit(" "), "model").alias("car"))
                   .agg(F.count(F.lit(1)).cast("int").alias("n")))
    cars = F.array_sort(F.collect_list(F.struct("car", "n")))
    spelled = F.flatten(F.transform(cars, lambda c: F.array_repeat(c["car"], c["n"])))
    return (per_car.groupBy("person").agg(F.array_join(spelled, ", ").alias("cars"))
                   .orderBy("person"))


def country_list_price(raw: DataFrame) -> DataFrame:
    """Highest and lowest pre-discount price per brand country; a 100% discount fails."""
    parsed = parse_sales(raw)
    brands = brand_rows(parsed).select(F.col("brand").alias("_b"), F.col("brand_origin").alias("_origin"))
    fact = sales_fact(raw).join(brands, F.col("brand") == F.col("_b"), "left")
    list_price = F.when(F.col("discount") == 100, F.raise_error(F.lit("division by zero: discount of 100"))) \
        .otherwise(F.col("price").cast("double") * 100 / (100 - F.col("discount")))
    return (fact.groupBy(F.col("_origin").alias("brand_origin"))
                .agg(F.max(list_price).alias("price_max"), F.min(list_price).alias("price_min")))


def us_clients(raw: DataFrame) -> DataFrame:
    """Number of clients whose phone starts with ``+1``."""
    distinct_rows = raw.distinct()
    keyed = distinct_rows.where(F.col("person_name").isNotNull() & F.col("phone").isNotNull()) \
        .select("person_name", "phone").distinct()
    unkeyed = distinct_rows.where(F.col("person_name").isNull() | F.col("phone").isNull()).select("person_name", "phone")
    clients = keyed.unionByName(unkeyed)
    return clients.agg(F.count_if(F.col("phone").startswith("+1")).cast("long").alias("count"))


def sales_key_violations(raw: DataFrame) -> DataFrame:
    """Sale ids that occur more than once in the fact, with their row count."""
    return duplicate_keys(sales_fact(raw).select("sale_id"), ["sale_id"])


def price_noise(raw: DataFrame) -> DataFrame:
    """Distinct sales whose price has digits beyond cents, and what the fact's rounding changes."""
    exact = F.col("price").try_cast("decimal(38,20)")  # from the shortest text of the double; NaN gives NULL
    kept = F.round(exact, 4)
    return (raw.distinct().where(exact != F.round(exact, 2))
            .select("id", "price", kept.cast("decimal(18,4)").alias("fact_price"),
                    F.round(kept - exact, 10).cast("decimal(18,10)").alias("rounding")))


def required_field_violations(raw: DataFrame) -> DataFrame:
    """Raw rows that break a NOT NULL rule: ``model``, ``brand`` or ``discount``."""
    model = auto_model("auto")
    brand = auto_brand("auto")
    rules = {
        "model": F.col("auto").isNull() | model.isNull() | (model == ""),
        "brand": F.col("auto").isNull() | brand.isNull() | (brand == ""),
        "discount": F.col("discount").isNull(),
    }
    return null_violations(raw, rules, ["id"])


def date_migration(spark: SparkSession, staging_path: str) -> DataFrame:
    """List raw rows whose text date cannot convert; with none, retype the staging table.

    The staging table at ``staging_path`` is rewritten with typed dates only
    when every value converts; the typed rows stay in ``staging_path`` + ``_typed`` too.
    Returns the bad rows, which is empty after a successful migration.
    """
    staged = spark.read.parquet(staging_path)
    bad = staged.where(is_bad_iso_date("date")).select("id", "date")
    if bad.isEmpty():
        converted = staged.withColumn("date", iso_date("date"))
        # A table cannot replace the one it is read from, so the typed rows are stored beside it first.
        write_table(store_and_reload(spark, converted, staging_path + "_typed"), staging_path)
        return spark.createDataFrame([], bad.schema)
    return bad


def ingest_csv(spark: SparkSession, csv_path: str, staging_path: str) -> DataFrame:
    """Read raw CSV files with the declared schema and replace the typed staging table."""
    typed = read_csv(spark, csv_path, SCHEMAS[RAW])
    return store_and_reload(spark, typed, staging_path)


# --- readers: (spark, source_dir) -> DataFrame ----------------------------------------------


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return load(spark, source_dir, RAW)


def load_normalize_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_normalized(spark, _raw(spark, source_dir), out_dir or work_path(spark, "car_tables"))


def null_share_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_share(_raw(spark, source_dir))


def brand_year_price_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return brand_year_price(_raw(spark, source_dir))


def monthly_price_report(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    return monthly_price(_raw(spark, source_dir), year)


def client_purchases_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return client_purchases(_raw(spark, source_dir))


def country_list_price_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return country_list_price(_raw(spark, source_dir))


def us_clients_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return us_clients(_raw(spark, source_dir))


def sales_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_key_violations(_raw(spark, source_dir))


def price_noise_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_noise(_raw(spark, source_dir))


def required_fields_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return required_field_violations(_raw(spark, source_dir))


def date_migration_job(spark: SparkSession, source_dir: str, staging_path: str | None = None) -> DataFrame:
    """Stage the raw table, then migrate its date column."""
    staging_path = staging_path or work_path(spark, "car_staging")
    write_table(_raw(spark, source_dir), staging_path)
    return date_migration(spark, staging_path)
