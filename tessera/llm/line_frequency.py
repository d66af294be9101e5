"""Quality rules from the text itself and from how often its lines recur across documents of a host.

Site furniture (menus, notices, footers) repeats on a host's pages while body
text does not. Lines are normalised (words lower-cased, digits equal, white
space ignored), hashed, and counted once per document and host. A line above
the limit is furniture; a document that mostly consists of it is rejected.

Copies of one document also repeat their lines. A line is therefore furniture
only if it recurs among otherwise unlike texts, be it single or part of a menu,
so exact copies are left to deduplication. Of documents that hold hardly anything but the same
recurring lines, one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import any_column_names
from tessera.llm.line_contexts import among_unlike_texts, lines_to_cut, recurring_lines, texts_that_keep
from tessera.llm.words import (LOWER_NO_DIGITS, WHITE_SPACE, Texts, byte_set, byte_values, counts_between,
                               hash_runs, mixed, signed,
                               split_words, text_pieces)
from tessera.sources.sinks import materialize

WINDOW = 5
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_NO_CHARACTER = WHITE_SPACE | byte_set((0x80, 0xBF))
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeat_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words per text inside a window of five words that the text holds at least twice."""
    n, texts = len(hashes), len(first) - 1
    if n < WINDOW:
        return np.zeros(texts, np.int64)
    owner = np.repeat(np.arange(texts, dtype=np.uint64), np.diff(first))
    starts = np.arange(n - WINDOW + 1)
    whole = owner[:n - WINDOW + 1] == owner[WINDOW - 1:]
    keys = hash_runs_of_fixed_length(hashes, WINDOW) + owner[:n - WINDOW + 1] * np.uint64(0xD1342543DE82EF95)
    keys, starts = mixed(keys[whole]), starts[whole]
    ordered = np.sort(keys)
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(texts, np.int64)
    place = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
    starts = starts[repeated[place] == keys]
    change = np.zeros(n + 1, np.int64)
    change[starts] += 1
    change[starts + WINDOW] -= 1
    return counts_between(np.cumsum(change[:-1]) > 0, first)


def hash_runs_of_fixed_length(hashes: np.ndarray, length: int) -> np.ndarray:
    """Order-dependent hash of every window of ``length`` values."""
    out = np.zeros(len(hashes) - length + 1, np.uint64)
    for k in range(length):
        out = mixed(out * np.uint64(3) + hashes[k:len(hashes) - length + 1 + k])
    return out


def _measure_piece(texts: Texts) -> dict[str, np.ndarray | pa.Array]:
    words = split_words(texts)
    first, owner = words.first, words.owners()
    raw = words.hashes(texts)
    breaks = np.flatnonzero(texts.data == 10)

    # Lines that hold a word: their words run from line_first[i] to line_first[i + 1].
    line_of_word = np.searchsorted(breaks, words.starts) + owner
    line_first = np.flatnonzero(np.diff(line_of_word, prepend=-1)) if len(raw) else np.zeros(0, np.int64)
    line_last = np.append(line_first[1:], len(raw))[:len(line_first)]
    line_owner = owner[line_first] if len(raw) else np.zeros(0, np.int64)
    opens, closes = words.starts[line_first], words.ends[line_last - 1] if len(raw) else line_first
    before, after = np.searchsorted(breaks, opens), np.searchsorted(breaks, closes)
    bounded = np.concatenate([[-1], breaks, [len(texts.data)]])
    opens = np.maximum(bounded[before] + 1, texts.offsets[line_owner])
    closes = np.minimum(bounded[after + 1], texts.offsets[line_owner + 1])
    line_keys = mixed(hash_runs(byte_values(texts), opens, closes)
                      + line_owner.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(line_keys)
    again = order[1:][line_keys[order[1:]] == line_keys[order[:-1]]]

    lines = hash_runs(words.hashes(texts, LOWER_NO_DIGITS), line_first, line_last)
    # One entry per text and distinct line, in order of first occurrence, with the words of all its occurrences.
    _, entry, places = np.unique(mixed(lines + mixed(line_owner.astype(np.uint64))),
                                 return_index=True, return_inverse=True)
    n_words = np.bincount(places, line_last - line_first, len(entry)).astype(np.int64)
    order = np.argsort(entry)
    entry, n_words = entry[order], n_words[order]
    entries = pa.StructArray.from_arrays([pa.array(signed(lines[entry])), pa.array(n_words)], ["line", "words"])
    line_offsets = np.searchsorted(line_owner[entry], np.arange(len(texts) + 1)).astype(np.int32)
    return {
        "n_words": np.diff(first),
        "word_chars": texts.per_text(~_NO_CHARACTER[texts.data]),
        "n_symbols": texts.per_text(_SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_owner[again], minlength=len(texts)),
        "n_repeat_words": repeat_words(raw, first),
        "lines": pa.ListArray.from_arrays(pa.array(line_offsets), entries),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_pieces(batch.column("_text")):
            rest = batch.slice(texts.first_row, len(texts)).drop_columns(["_text"])
            found = _measure_piece(texts)
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, found.values())],
                                             [*rest.schema.names, *found])


def text_measures(docs: DataFrame, text: str | Column, *keep: str | Column) -> DataFrame:
    """Per text: word, symbol, repeated-line and repeated-window counts, and its hashed lines.

    ``keep`` columns pass through. Empty and NULL texts have no words and no lines.
    """
    chosen = docs.select(*keep, (F.col(text) if isinstance(text, str) else text).alias("_text"))
    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1]]
                       + [f"{name} bigint" for name in _MEASURES]
                       + ["lines array<struct<line: bigint, words: bigint>>"])
    return chosen.mapInArrow(_measure, fields)


def furniture_lines(lines: DataFrame, max_documents: int = 20) -> DataFrame:
    """The rows of ``lines`` found in more than ``max_documents`` documents of the host, among unlike texts.

    ``lines`` has one row per document and distinct line (row, text_key, host, at, line, size). Counts
    are exact; the variety of the texts, which only separates copies from furniture, is estimated.
    """
    frequent = (lines.groupBy("row", "host", "line").agg(F.lit(1)).groupBy("host", "line")
                .agg(F.count("*").alias("documents")).where(F.col("documents") > max_documents)
                .select("host", "line", F.lit(max_documents).alias("least")))
    recurring = materialize(recurring_lines(lines, materialize(frequent, "frequent-lines"), "host", "line"),
                            "recurring-lines")
    furniture = materialize(among_unlike_texts(recurring, "host", "line"), "furniture-lines")
    keepers = materialize(texts_that_keep(recurring, furniture, "host", "line"), "texts-that-keep")
    return lines_to_cut(lines, furniture, keepers, "host", "line")


def _row_hash(text: str, host: str, key: tuple[str, ...]) -> Column:
    return F.xxhash64(*[F.col(c) for c in key], F.col(host), F.col(text))


def quality_verdicts(docs: DataFrame, text: str = "text", host: str = "source", key: tuple[str, ...] = ("doc_id",),
                     min_words: int = 10, max_repeat_percent: int = 20, max_documents: int = 20,
                     min_left_percent: int = 10) -> DataFrame:
    """One row per document: its ``key`` columns, measures, and whether it is kept.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated five-word windows. ``left_words`` counts the
    words outside furniture lines; a document is also rejected when under ``min_left_percent`` of its
    words are left. NULL texts count as empty and fail; a NULL host counts as an empty one; repeated
    rows are judged alike, each keeping its row; an empty table gives no rows.
    """
    row = _row_hash(text, host, key).alias("_row")
    measured = materialize(text_measures(docs, text, *[F.col(c) for c in key], F.col(host).alias("_host"), row,
                                         F.xxhash64(text).alias("_text_key")),
                           "line-frequency")
    lines = (measured.select("_row", "_text_key", F.coalesce("_host", F.lit("")).alias("host"), F.posexplode("lines").alias("at", "l"))
             .select(F.col("_row").alias("row"), F.xxhash64("host", "_text_key").alias("text_key"), "host", "at", "l.line",
                     F.col("l.words").alias("size")))
    removed = (furniture_lines(lines, max_documents)
               .groupBy("row", "line").agg(F.max("size").alias("size"))
               .groupBy(F.col("row").alias("_row")).agg(F.sum("size").alias("_removed")))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("_removed", F.lit(0))
    return (measured.drop("lines", "_host", "_text_key").join(removed, "_row", "left")
            .select(*key, *_MEASURES, failed.alias("base_failed"),
                    (~failed & (100 * left >= min_left_percent * F.col("n_words"))).alias("kept"),
                    left.alias("left_words"), "_row"))


@any_column_names("text", "host", "key")
def accepted_documents(docs: DataFrame, text: str = "text", host: str = "source", key: tuple[str, ...] = ("doc_id",),
                       **limits: int) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, unchanged."""
    kept = quality_verdicts(docs, text, host, key, **limits).where("kept").select("_row")
    return docs.withColumn("_row", _row_hash(text, host, key)).join(kept, "_row", "left_semi").drop("_row")
