"""Connected components of a link table, computed by Spark joins and aggregates.

Each round moves links towards the smallest node they can see: a node's larger
neighbours are linked to its smallest neighbour ("large star"), then its
smaller ones ("small star"). The links end as stars whose centre is the
smallest node of the component. The number of rounds grows with the logarithm
of the component size, and a node's links are only ever aggregated, never
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize


def _linked_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of its closed neighbourhood."""
    if larger_only:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = links.groupBy("a").agg(F.min("b").alias("_low")).select("a", F.least("a", "_low").alias("low"))
    moved = links.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select("b", "low")
    else:
        moved = moved.select("b", "low").unionAll(smallest.select(F.col("a").alias("b"), "low"))
    return moved.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its smallest node.

    Self links and repeated links change nothing; a node without a link to another gets no row.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = None
    while True:
        # A round that leaves the set of links as it was has nothing left to move.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
        links = materialize(_linked_to_smallest(_linked_to_smallest(links, True), False), "links")
