"""Key assignment: dense serial numbers and sequences continuing stored keys.

An unpartitioned ``row_number()`` would pull every row into one task. Here
rows are range-partitioned and sorted by the ordering key, each row gets its
position inside its partition, and a per-partition offset (one row per
partition, so its size is bounded by the partition count) is broadcast back.
The tagged rows are written once first so that the counting pass and the
numbering pass see the same partitions even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize


def dense_ids(df: DataFrame, order_by: list, id_col: str = "id", start: int | Column = 1,
              partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ``order_by`` order.

    Rows tying on ``order_by`` get consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = materialize(tagged, "dense-ids")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col + F.col("_offset") + F.col("_pos") - F.col("_first")).cast("long"))
    return numbered.drop("_part", "_pos", "_first", "_offset")


def max_key(df: DataFrame, key: str) -> DataFrame:
    """One row ``_max`` = highest stored ``key``, 0 when the table is empty."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_max"))


def continue_sequence(new_rows: DataFrame, stored: DataFrame | None, key: str,
                      order_by: list, stored_key: str | None = None) -> DataFrame:
    """Number ``new_rows`` after the highest ``key`` already in ``stored``.

    The highest key is one aggregated row, joined by broadcast; ``MAX + 1``
    on an empty table starts at 1.
    """
    stored_key = stored_key or key
    numbered = dense_ids(new_rows, order_by, "_k", start=1)
    if stored is None:
        return numbered.withColumnRenamed("_k", key)
    top = max_key(stored, stored_key)
    return (numbered.crossJoin(F.broadcast(top))
            .withColumn(key, (F.col("_max") + F.col("_k")).cast("long"))
            .drop("_k", "_max"))
