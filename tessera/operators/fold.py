"""Ordered per-key folds for sequential business rules.

Some rules are applied one request at a time and each result feeds the
next (``rate := f(rate, change)`` with truncation and a floor), so they do
not combine associatively and one key's requests must be visited in order.
The requests are shuffled by key and sorted by sequence number inside each
partition; each task then streams its sorted rows as Arrow batches and
carries only the current key and state from row to row. Memory stays
constant however many requests one key has: a key with a third of all
requests takes a third of the time in one task, but is never gathered into
one array or one batch.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MISSING = object()


def _fold_batches(batches: Iterator[pa.RecordBatch], step: Callable, key: str,
                  schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    current_chain, state = _MISSING, None
    for batch in batches:
        keys = batch.column(key).to_pylist()
        chains = batch.column("_chain").to_pylist()
        seqs = batch.column("_seq").to_pylist()
        values = batch.column("_v").to_pylist()
        starts = batch.column("_start").to_pylist()
        olds, news = [], []
        for c, v, s in zip(chains, values, starts):
            if c != current_chain:
                current_chain, state = c, s
            new = None if state is None else step(state, v)
            olds.append(state)
            news.append(new)
            state = new
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, schema.field(key).type), pa.array(seqs, pa.int64()),
             pa.array(olds, pa.int64()), pa.array(news, pa.int64())], schema=schema)


def ordered_fold(requests: DataFrame, key: str, seq: str, value: str, initial: DataFrame,
                 initial_value: str, step: Callable[[int, int | None], int | None]) -> DataFrame:
    """Fold ``step(state, value)`` over each key's requests in ``seq`` order.

    ``initial`` holds a row per key with its starting state; requests of
    other keys are dropped, and a key listed twice is folded once per
    listing. ``step`` is a plain function on one request's integers; a NULL
    state stays NULL. Returns one row per request: ``key, seq, old, new``.
    """
    start = initial.select(F.col(key), F.col(initial_value).cast("long").alias("_start"),
                           F.monotonically_increasing_id().alias("_chain"))
    rows = (requests.select(F.col(key), F.col(seq).cast("long").alias("_seq"), F.col(value).cast("long").alias("_v"))
            .join(start, key, "inner"))
    ordered = rows.repartition(key).sortWithinPartitions(key, "_chain", "_seq")
    key_type = rows.schema[key].dataType.simpleString()
    out_ddl = f"{key} {key_type}, {seq} long, old long, new long"
    arrow_schema = pa.schema([pa.field(key, pa.string() if key_type == "string" else pa.int64()),
                              pa.field(seq, pa.int64()), pa.field("old", pa.int64()), pa.field("new", pa.int64())])
    if key_type not in ("string", "bigint"):
        raise TypeError(f"fold keys must be string or bigint, not {key_type}")

    def run(batches):
        for out in _fold_batches(batches, step, key, arrow_schema):
            yield out

    return ordered.mapInArrow(run, out_ddl)
