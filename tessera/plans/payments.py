"""Payment posting for food orders, in the original and the revised form.

Both take a batch of payment requests ``(seq, order_id, sum)``:

* ``add_payments`` appends a paid status and a payment per request, and a
  sale for every stored order row with that id (an unknown order gets a
  status and a payment but no sale);
* ``add_payments_merged`` appends the paid status and one ``sales_new`` row
  per order row, with the amount rounded to cents, and no payment.

``backfill_sales`` moves payments of the original form into ``sales_new``.

New ids continue after the highest stored id of each target table. No
duplicate check is made, as in the source routine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.dates import as_timestamp
from tessera.functions.numeric import round_money
from tessera.operators.dedupe import not_stored
from tessera.operators.keys import continue_sequence
from tessera.sources.sinks import append_rows, materialize, table_exists

PAID = 2
PAYMENTS_SCHEMA = T.StructType([T.StructField("payment_id", T.LongType()), T.StructField("order_id", T.LongType()),
                                T.StructField("payment_sum", T.DecimalType(14, 2))])
SALES_SCHEMA = T.StructType([T.StructField("sale_id", T.LongType()), T.StructField("sale_dt", T.TimestampNTZType()),
                             T.StructField("user_id", T.StringType()), T.StructField("sale_sum", T.DecimalType(14, 2))])
SALES_NEW_SCHEMA = T.StructType([T.StructField("sale_id", T.LongType()), T.StructField("order_id", T.LongType()),
                                 T.StructField("sale_dt", T.TimestampType()), T.StructField("user_id", T.StringType()),
                                 T.StructField("amount", T.DecimalType(14, 2))])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table at ``path``, or None before its first batch."""
    return spark.read.schema(schema).parquet(path) if table_exists(spark, path) else None


def utc_instant(local) -> Column:
    """A time without zone read as UTC, whatever the session's time zone is."""
    return F.to_timestamp_ltz(F.concat(local.cast("string"), F.lit("Z")))


def status_rows(requests: DataFrame, as_of) -> DataFrame:
    """A paid status row per request."""
    return requests.select(F.col("order_id").cast("long").alias("order_id"), F.lit(PAID).alias("status_id"),
                           as_timestamp(as_of).alias("status_dt"))


def add_payments(spark: SparkSession, requests: DataFrame, orders: DataFrame, statuses_path: str,
                 payments_path: str, sales_path: str, as_of) -> DataFrame:
    """Post the batch; returns the appended sales."""
    reqs = materialize(requests.select("seq", "order_id", F.col("sum").cast("decimal(14,2)").alias("sum")),
                       "payment-requests")
    payments = continue_sequence(reqs, _stored(spark, payments_path, PAYMENTS_SCHEMA), "payment_id", ["seq"]) \
        .select("payment_id", "order_id", F.col("sum").alias("payment_sum"))
    per_row = reqs.join(orders.select("order_id", "user_id"), "order_id")
    sales = continue_sequence(per_row, _stored(spark, sales_path, SALES_SCHEMA), "sale_id", ["seq", "user_id"]) \
        .select("sale_id", as_timestamp(as_of).alias("sale_dt"), "user_id", F.col("sum").alias("sale_sum"))
    sales = materialize(sales, "new-sales")
    append_rows(status_rows(reqs, as_of), statuses_path)
    append_rows(payments, payments_path)
    append_rows(sales, sales_path)
    return sales


def add_payments_merged(spark: SparkSession, requests: DataFrame, orders: DataFrame, statuses_path: str,
                        sales_new_path: str, as_of) -> DataFrame:
    """Post the batch the revised way; returns the appended ``sales_new`` rows."""
    reqs = materialize(requests.select("seq", "order_id", F.col("sum").cast("decimal(14,2)").alias("sum")),
                       "payment-requests")
    per_row = reqs.join(orders.select("order_id", "user_id"), "order_id")
    sales = continue_sequence(per_row, _stored(spark, sales_new_path, SALES_NEW_SCHEMA), "sale_id",
                              ["seq", "user_id"])
    sales = materialize(sales.select("sale_id", F.col("order_id").cast("long").alias("order_id"),
                                     utc_instant(as_timestamp(as_of)).alias("sale_dt"), "user_id",
                                     round_money("sum", 2, 14).alias("amount")), "new-sales")
    append_rows(status_rows(reqs, as_of), statuses_path)
    append_rows(sales, sales_new_path)
    return sales


def backfill_sales(spark: SparkSession, payments: DataFrame, orders: DataFrame, statuses: DataFrame,
                   sales_new_path: str) -> DataFrame:
    """Move old payments (order_id, payment_sum) into ``sales_new`` and return the rows moved.

    A sale is dated by the order's first paid status and belongs to the order's user; both are NULL
    where none is stored. A payment counts as moved when ``sales_new`` holds a sale with its order,
    time and amount, so a second run moves nothing. The job stops before it stores anything if the
    number or sum of the moved rows differs from that of the payments.
    """
    stored = _stored(spark, sales_new_path, SALES_NEW_SCHEMA)
    paid = (statuses.where(F.col("status_id") == PAID).groupBy("order_id")
            .agg(utc_instant(F.min("status_dt")).alias("sale_dt")))
    users = orders.groupBy("order_id").agg(F.min("user_id").alias("user_id"))
    old = payments.select(F.col("order_id").cast("long").alias("order_id"), F.col("payment_sum").cast("decimal(14,2)").alias("amount"))
    dated = materialize(old.join(paid, "order_id", "left"), "old-payments")
    key = ["order_id", "sale_dt", "amount"]
    sales = continue_sequence(not_stored(dated, stored, key).join(users, "order_id", "left"), stored, "sale_id", key)
    sales = materialize(sales.select(*SALES_NEW_SCHEMA.names), "moved-sales")

    def totals(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum("amount")).first())

    if (owed := totals(not_stored(dated, stored, key))) != (moved := totals(sales)):
        raise ValueError(f"payments and moved sales differ in number or sum: {owed} and {moved}")
    append_rows(sales, sales_new_path)
    return sales
