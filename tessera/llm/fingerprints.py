"""SimHash fingerprints of word shingles and exact groups of near-equal fingerprints.

A fingerprint bit is 1 where more than half of the text's shingle hashes have
it, so texts that share most shingles differ in few bits. Fingerprints within
the radius are linked, and links joined into groups.

The search is exact. Of ``radius + 1`` disjoint bit bands two fingerprints
within the radius agree on at least one, so only fingerprints that share a band
meet. They are compared there in tiles with exclusive-or and bit counts. Tiles
are cut from fingerprints ordered by their number of ones, and two tiles are
skipped when those numbers differ by more than the radius. Each comparison
hands on only the links that join separate groups, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import any_column_names
from tessera.llm.components import component_labels
from tessera.llm.words import LOWER, WHITE_SPACE, Texts, signed, split_words, text_pieces
from tessera.sources.sinks import materialize

HASH_SEED = 42
BITS = 64


def shingle_hashes(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each text's shingles in order, and where each text's hashes start.

    Words are lower-cased (A-Z) and joined by one space. A text of fewer words is one shingle; one
    without words has none.
    """
    words = split_words(texts)
    separator = WHITE_SPACE[texts.data]
    kept = ~separator
    kept[words.starts[words.starts > 0] - 1] = True
    joined = np.where(separator, np.uint8(32), LOWER[texts.data])
    # Texts that touch have no space between them, and no shingle spans two texts.
    place = np.cumsum(kept) - 1
    starts, ends = place[words.starts], place[words.ends - 1] + 1
    counts = words.counts()
    n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(words.first[:-1] - offsets[:-1], n) + np.arange(offsets[-1])
    last = first + np.repeat(np.minimum(counts, length), n) - 1
    buffer, digest = joined[kept].tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(buffer[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())),
                         np.uint64, int(offsets[-1]))
    return hashes, offsets


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One fingerprint per text; a text without hashes has fingerprint zero."""
    out = np.zeros(len(offsets) - 1, np.uint64)
    counts = np.diff(offsets)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    begins = offsets[filled]
    for bit in range(BITS):
        ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), begins)
        out[filled] |= (2 * ones > counts[filled]).astype(np.uint64) << np.uint64(bit)
    return out


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4, column: str = "fingerprint") -> DataFrame:
    """The rows of ``docs`` with the 64-bit fingerprint of ``text`` as a BIGINT column."""
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(*shingle_hashes(texts, shingle)) for texts in text_pieces(batch.column("_text"))]
            rest = batch.drop_columns(["_text"])
            values = pa.array(signed(np.concatenate(found)) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([*rest.columns, values], [*rest.schema.names, column])

    kept = docs.drop(column)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.withColumn("_text", F.col(text)).mapInArrow(fingerprints, f"{fields}, `{column}` bigint")


def _bands(radius: int) -> list[tuple[int, int]]:
    """Lowest bit and width of ``radius + 1`` bands that cover all bits."""
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def _band(fingerprint: str | Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << width) - 1))


class _Groups:
    """Joins positions into groups and records each link that joined two."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        nodes = self.parent[nodes]
        while not np.array_equal(up := self.parent[nodes], nodes):
            nodes = up
        return nodes

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join many pairs at once, the larger root below the smaller, until none is left apart."""
        while len(a):
            a, b = self.roots(a), self.roots(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


def links_within(values: np.ndarray, side: np.ndarray, radius: int, tile: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two distinct values within ``radius`` bits, at most one per value.

    ``side`` 0 marks values to compare among themselves and with all others; values of side 1 are
    compared with side 0 only.
    """
    ones = np.bitwise_count(values).astype(np.int64)
    order = np.lexsort((values, ones))
    values, side, ones = values[order], side[order], ones[order]
    groups = _Groups(len(values))
    for i in range(0, len(values), tile):
        rows, top = values[i:i + tile, None], ones[min(i + tile, len(values)) - 1]
        for j in range(i, len(values), tile):
            if ones[j] - top > radius:
                break
            near = np.bitwise_count(rows ^ values[None, j:j + tile]) <= radius
            a, b = np.nonzero(near)
            a, b = a + i, b + j
            use = (a < b) & ((side[a] == 0) | (side[b] == 0))
            groups.join(a[use], b[use])
    root = groups.roots(np.arange(len(values)))
    joined = root != np.arange(len(values))
    return values[joined], values[root[joined]]


def near_links(prints: DataFrame, radius: int, group_limit: int = 20_000) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of ``prints`` that connect all within ``radius`` bits.

    Fingerprints that share a band are compared in one task. A band value shared by more than
    ``group_limit`` of them is cut into blocks, and every two blocks are a task of their own.
    """
    bands = F.explode(F.array(*[F.struct(F.lit(k).alias("band"), _band("fingerprint", low, width).alias("value"))
                                for k, (low, width) in enumerate(_bands(radius))]))
    banded = prints.select("fingerprint", bands.alias("_b")).select("fingerprint", "_b.*")
    # One row per band and value: at most (radius + 1) * 2 ** width rows, 40,960 for a radius of 4.
    crowded = (banded.groupBy("band", "value").count().where(F.col("count") > group_limit)
               .select("band", "value", F.ceil(F.col("count") / group_limit).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    placed = (banded.join(crowded, ["band", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("fingerprint", F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
                      (F.col("own") > F.col("other")).cast("int").alias("side")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def found(part: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            units, values, side = (np.concatenate(x) for x in zip(*part))
            cuts = [0, *(np.flatnonzero(np.diff(units)) + 1), len(units)]
            links = [links_within(values[i:j], side[i:j], radius) for i, j in zip(cuts, cuts[1:]) if j - i > 1]
            return pa.RecordBatch.from_arrays(
                [pa.array(signed(np.concatenate([x[k] for x in links] or [np.zeros(0, np.uint64)]))) for k in (0, 1)],
                ["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            unit, value, side = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("unit", "fingerprint", "side"))
            value = value.view(np.uint64)
            cut = int(np.searchsorted(unit, unit[-1]))  # the last unit may go on in the next batch
            if held and (cut or held[-1][0][-1] != unit[0]):
                yield found([*held, (unit[:cut], value[:cut], side[:cut])])
                held = []
            elif cut:
                yield found([(unit[:cut], value[:cut], side[:cut])])
            held.append((unit[cut:], value[cut:], side[cut:]))
        if held:
            yield found(held)

    return placed.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "a bigint, b bigint")


def near_groups(docs: DataFrame, radius: int = 4, fingerprint: str = "fingerprint") -> DataFrame:
    """(fingerprint, group) for every distinct fingerprint of ``docs``.

    ``group`` is equal for fingerprints connected by steps of at most ``radius`` bits. NULL
    fingerprints are left out; an empty table gives no rows.
    """
    prints = materialize(docs.select(F.col(fingerprint).alias("fingerprint")).where("fingerprint IS NOT NULL").distinct(),
                         "fingerprints")
    labels = component_labels(near_links(prints, radius))
    return (prints.join(labels, F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4,
                    radius: int = 4) -> DataFrame:
    """(key, fingerprint, component_id) per row: the smallest key of the row's near-duplicate group.

    NULL and empty texts have fingerprint zero and are linked like any other. Repeated keys keep one
    row each. A NULL key never names a group unless all of the group's keys are NULL.
    """
    prints = materialize(with_fingerprints(docs.select(key, text), text, shingle).drop(text), "fingerprint-rows")
    lowest = prints.groupBy("fingerprint").agg(F.min(key).alias("low"))
    groups = lowest.join(near_groups(lowest, radius), "fingerprint")
    named = groups.join(groups.groupBy("group").agg(F.min("low").alias("component_id")), "group")
    return (prints.join(named.select("fingerprint", "component_id"), "fingerprint")
            .select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


@any_column_names("text", "key")
def one_per_group(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 4,
                  radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key.

    Rows of the group with that same key (repeated or NULL keys) are reduced to one of them.
    """
    stored = materialize(with_fingerprints(docs, text, shingle, "_print"), "fingerprint-rows")
    lowest = stored.groupBy(F.col("_print").alias("fingerprint")).agg(F.min(key).alias("low"))
    groups = lowest.join(near_groups(lowest, radius), "fingerprint")
    # The fingerprint that holds the smallest key speaks for the group.
    chosen = groups.groupBy("group").agg(F.min(F.struct(F.col("low").isNull(), "low", "fingerprint")).alias("best"))
    chosen = chosen.select(F.col("best.fingerprint").alias("_print"), F.col("best.low").alias("_low"))
    first = stored.join(chosen, "_print").where(F.col(key).eqNullSafe(F.col("_low")))
    return first.dropDuplicates(["_print"]).select(*docs.columns)
