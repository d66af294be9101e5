"""How often items occur together, counted without a task that holds a whole big group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ITEMS = 500
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame, rows: int) -> int:
    """A number of tasks that grows with ``rows``, so that the memory of each task does not."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def pair_total(rows: DataFrame, group: str) -> int:
    """How many pairs of items all groups hold, counted once per group. ``rows`` has one row per group and item."""
    n = F.col("count")
    sizes = rows.select(group).repartition(tasks_for(rows, rows.count()), group).groupBy(group).count()
    return int(sizes.agg(F.sum(n * (n - 1) / 2)).first()[0] or 0)


def pair_counts(rows: DataFrame, group: str, item: str, block_items: int = BLOCK_ITEMS,
                tasks: int | None = None) -> DataFrame:
    """(a, b, together): the number of groups that hold both items, for a < b and at least one group.

    ``rows`` has one row per group and item. Items meet in a join on their group. A group of more
    than ``block_items`` items is cut into blocks by item hash, and each two blocks meet under a key
    of their own, so the pairs of one huge group are made by many tasks. Pairs are summed per task
    before they are shuffled. ``tasks`` make the pairs, by default as many as ``pair_total`` asks for.
    """
    tasks = tasks or tasks_for(rows, pair_total(rows, group))
    rows = rows.repartition(tasks, group)
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block_items).cast("int").alias("_blocks"))
    big = sizes.where(F.col("_blocks") > 1)
    placed = (rows.select(F.col(group).alias("_group"), F.col(item).alias("_item"))
              .join(big.withColumnRenamed(group, "_group"), "_group", "left")
              .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
              .withColumn("_own", F.pmod(F.xxhash64("_item"), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    left = placed.select("_group", F.col("_own").alias("_i"), F.col("_other").alias("_j"), F.col("_item").alias("a"))
    right = placed.select("_group", F.col("_other").alias("_i"), F.col("_own").alias("_j"), F.col("_item").alias("b"))
    keys = ["_group", "_i", "_j"]
    met = left.repartition(tasks, *keys).join(right.repartition(tasks, *keys), keys).where(F.col("a") < F.col("b"))
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
