"""Interleaving sources so that every prefix of the output holds its target shares.

Documents are dealt into blocks of equal size per source. Block ``k`` of a
source with weight ``w`` is released at slot ``(k - 1) / w`` and due at slot
``k / w``; each slot takes the released block that is due first. This
proportionate-fair schedule keeps every source within one block of its share.

Releases and deadlines are computed from the weights themselves in whole
numbers, so no error builds up however long the output gets. When a source runs
out, the others share its weight in proportion, counted anew from that slot.
"""

from __future__ import annotations

import heapq
from array import array
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.columns import any_column_names

MAX_SOURCES = 2_000
#: Slots of a source that one row of the plan holds.
PLAN_ROW = 1_000


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """The weights as whole numbers in exactly the same proportions; all equal if none is above zero."""
    exact = {s: Fraction(w) for s, w in weights.items() if w > 0} or dict.fromkeys(weights, Fraction(1))
    unit = 1
    for w in exact.values():
        unit *= (w * unit).denominator
    return {s: int(w * unit) for s, w in exact.items()}


def mix_plan(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, array]:
    """The slots of each source's blocks: earliest deadline first among released blocks.

    Sources of weight zero follow after all others.
    """
    plan = {s: array("q") for s in blocks}
    base = 0
    while active := [s for s, n in blocks.items() if len(plan[s]) < n]:
        whole = whole_weights({s: weights[s] for s in active})
        total = sum(whole.values())
        done = dict.fromkeys(whole, 0)
        ready = [(-(-total // w), s) for s, w in whole.items()]
        heapq.heapify(ready)
        later: list[tuple[int, str]] = []
        slot = 0
        while True:
            while later and later[0][0] <= slot:
                source = heapq.heappop(later)[1]
                heapq.heappush(ready, (-(-(done[source] + 1) * total // whole[source]), source))
            source = heapq.heappop(ready)[1]
            plan[source].append(base + slot)
            slot += 1
            if len(plan[source]) == blocks[source]:
                break
            done[source] += 1
            heapq.heappush(later, (done[source] * total // whole[source], source))
        base += slot
    return plan


@any_column_names("source")
def mixed_sources(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source",
                  block_rows: int = 10, evenness: float = 0.5, slot: str = "mix_slot") -> DataFrame:
    """``docs`` with the output slot of each row's block; ordering by it gives the mixture.

    Every row stays. ``weights`` maps sources to target shares in any unit, and sources it leaves out
    get the smallest weight given. Without it a source weighs its row count to the power
    ``evenness``: 1 keeps the corpus' own shares, 0 makes them equal. A source's last block may be
    short. A NULL source counts as the source named by the empty text. Which rows share a block
    depends on their content alone; equal rows are interchangeable. An empty table gives no rows.
    """
    named = docs.withColumn("_source", F.coalesce(F.col(source).cast("string"), F.lit("")))
    sizes = {r[0]: r[1] for r in named.groupBy("_source").count().limit(MAX_SOURCES + 1).collect()}
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"over {MAX_SOURCES} sources; group them before mixing")
    if weights:
        least = min(weights.values())
        targets = {s: weights.get(s, least) for s in sizes}
    else:
        targets = {s: n ** evenness for s, n in sizes.items()}
    plan = mix_plan({s: -(-n // block_rows) for s, n in sizes.items()}, targets)
    rows = [(s, at // PLAN_ROW, slots[at:at + PLAN_ROW]) for s, slots in plan.items() for at in range(0, len(slots), PLAN_ROW)]
    spark = docs.sparkSession
    # Eight bytes per block of rows.
    planned = F.broadcast(spark.createDataFrame(pa.table({
        "_source": pa.array([r[0] for r in rows], pa.string()), "_part": pa.array([r[1] for r in rows], pa.int64()),
        "_slots": pa.array([r[2] for r in rows], pa.list_(pa.int64()))})))
    # One row per source, so its size is bound by MAX_SOURCES.
    counted = F.broadcast(spark.createDataFrame(pa.table({
        "_source": pa.array(list(sizes), pa.string()), "n": pa.array(list(sizes.values()), pa.int64())})))

    # Number a source's rows without sorting them all in one task: by hash buckets of about 10,000 rows.
    content = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if "map<" not in docs.schema[c].dataType.simpleString()])
    dealt = (named.withColumn("_hash", content).join(counted, "_source")
             .withColumn("_bucket", F.pmod("_hash", F.ceil(F.col("n") / 10_000))))
    filled = dealt.groupBy("_source", "_bucket").count()
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = filled.select("_source", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_hash")) - 1
    block = F.floor((F.col("_before") + F.col("_number")) / block_rows)
    place = F.element_at("_slots", (F.col("_block") % PLAN_ROW + 1).cast("int"))
    return (dealt.withColumn("_number", number).join(filled, ["_source", "_bucket"]).withColumn("_block", block)
            .withColumn("_part", F.floor(F.col("_block") / PLAN_ROW)).join(planned, ["_source", "_part"])
            .withColumn(slot, place).select(*docs.columns, slot))
