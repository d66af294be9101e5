"""Quality scores of whole texts by an additive model over how they are written."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.additive_model import fit_additive_model
from tessera.llm.line_frequency import repeat_words
from tessera.llm.words import LOWER, Texts, byte_set, mixed, split_words, text_pieces
from tessera.sources.sinks import materialize

_CHARACTERS = {
    "upper": byte_set((0x41, 0x5A)), "digits": byte_set((0x30, 0x39)), "breaks": byte_set((0x0A, 0x0A)),
    "sentence_marks": np.isin(np.arange(256), list(b".,;:?")), "exclamations": byte_set((0x21, 0x21)),
    "symbols": np.isin(np.arange(256), list(b"#*$%&|<>=_~^@\\/{}[]+")), "quotes": np.isin(np.arange(256), list(b"\"'()")),
    "beyond_ascii": byte_set((0xC0, 0xFF)),
}
FEATURES = ["log_words", "word_bytes", "distinct_words", "top_word", "repeated_words", *_CHARACTERS]


def _features(texts: Texts) -> np.ndarray:
    """One row of FEATURES per text; shares of nothing are 0."""
    words = split_words(texts)
    counts = words.counts()
    n, size = np.maximum(counts, 1), np.maximum(np.diff(texts.offsets), 1)
    hashes, owner = words.hashes(texts, LOWER), words.owners()
    _, first, uses = np.unique(mixed(hashes + mixed(owner.astype(np.uint64))), return_index=True, return_counts=True)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, owner[first], uses)
    columns = [np.log1p(counts), np.bincount(owner, words.ends - words.starts, len(texts)) / n,
               np.bincount(owner[first], minlength=len(texts)) / n, top / n, repeat_words(hashes, words.first) / n]
    return np.stack([*columns, *(texts.per_text(table[texts.data]) / size for table in _CHARACTERS.values())], 1)


def text_features(docs: DataFrame, text: str, *keep: Column) -> DataFrame:
    """``keep`` and an array of FEATURES for every row."""
    chosen = docs.select(*keep, F.col(text).alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column("_text")):
                rest = batch.slice(texts.first_row, len(texts)).drop_columns(["_text"])
                found = _features(texts)
                offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays([*rest.columns, pa.ListArray.from_arrays(offsets, pa.array(found.ravel()))],
                                                 [*rest.schema.names, "features"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(measure, f"{fields}, features array<double>")


def lowest_hashes(rows: DataFrame, order: str, wanted: int) -> DataFrame:
    """The rows among which the ``wanted`` lowest hashes are, and hardly more.

    Hashes are even, so a limit follows from the number of rows. Sorting then starts from few rows in
    each partition, however many there are in all.
    """
    share = 1.2 * (wanted + 1000) / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.col(order) < int((share - 0.5) * 2 ** 64))


def quality_scores(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                   label: str = "quality", held_out: Column | None = None, threshold: float = 0.7,
                   max_rows: int = 20_000) -> DataFrame:
    """One row per document: whether it is held out, its score, and 1 where the score reaches ``threshold``.

    The model learns from at most ``max_rows`` labelled documents outside ``held_out``, chosen by the
    hash of their key; only the text enters a score. NULL texts count as empty and are scored too.
    NULL labels are ignored, and of several labels for a key the highest counts. Without any label
    every score is 0.5. By default a quarter of the keys is held out, by their checksum.
    """
    if held_out is None:
        held_out = F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))
    measured = materialize(text_features(docs, text, F.col(key), held_out.alias("held_out")), "text-features")
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg(F.max(label).cast("double").alias("label"))
    labelled = materialize(measured.where(~F.col("held_out")).join(known, key)
                           .select("features", "label", F.xxhash64(key).alias("_order")), "labelled-features")
    sample = lowest_hashes(labelled, "_order", max_rows).orderBy("_order", "features").limit(max_rows).collect()
    features = np.array([row[0] for row in sample], float).reshape(-1, len(FEATURES))
    model = fit_additive_model(features, np.array([row[1] for row in sample], float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["features"]).columns, pa.array(model.scores(found))],
                                             [key, "held_out", "score"])

    kind = measured.schema[key].dataType.simpleString()
    return (measured.mapInArrow(score, f"`{key}` {kind}, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
