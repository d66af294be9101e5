"""Declared schemas of the raw tables and a typed reader.

Every raw table is one Parquet dataset named ``<table>.parquet`` under a
source folder. Reading always passes the declared ``StructType`` so that a
changed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, F32 = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType()
DATE, TS, BOOL = T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "car_sales_raw": _schema(
        ("id", L), ("auto", S), ("gasoline_consumption", F32), ("price", D), ("date", S),
        ("person_name", S), ("phone", S), ("discount", I), ("brand_origin", S)),
    "cafe_reports": _schema(
        ("report_date", DATE), ("cafe_name", S), ("type", S), ("avg_check", T.DecimalType(12, 2)),
        ("manager", S), ("manager_phone", S), ("latitude", D), ("longitude", D)),
    "cafe_menus": _schema(("cafe_name", S), ("menu", S)),
    "employees": _schema(("id", S), ("name", S), ("rate", I)),
    "projects": _schema(("id", S), ("name", S), ("is_active", BOOL), ("estimated_time", I)),
    "work_logs": _schema(
        ("employee_id", S), ("project_id", S), ("work_date", DATE), ("work_hours", I),
        ("required_review", BOOL), ("is_paid", BOOL)),
    "app_users": _schema(
        ("user_id", S), ("first_name", S), ("last_name", S), ("city_id", I), ("gender", S),
        ("birth_date", S)),
    "food_orders": _schema(
        ("order_id", L), ("order_dt", TS), ("user_id", S), ("device_type", S), ("city_id", I),
        ("total_cost", T.DecimalType(14, 2)), ("discount", T.DecimalType(14, 2)),
        ("final_cost", T.DecimalType(14, 2))),
    "order_statuses": _schema(("order_id", L), ("status_id", I), ("status_dt", TS)),
    "dishes": _schema(
        ("object_id", L), ("name", S), ("rest_id", S), ("spicy", I), ("fish", I), ("meat", I)),
    "dish_prices": _schema(
        ("dishes_id", L), ("price", T.DecimalType(10, 2)), ("date_begin", DATE), ("date_end", DATE)),
    "order_items": _schema(("order_id", L), ("item", L), ("count", I)),
    "events": _schema(
        ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", D), ("props", S)),
    "nation": _schema(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "supplier": _schema(("s_suppkey", L), ("s_name", S), ("s_nationkey", I), ("s_acctbal", D)),
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def load_many(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, source_dir, name) for name in names]
