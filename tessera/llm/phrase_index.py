"""Positional inverted index over a corpus, and a search for test passages in it.

The index is partitioned by document, as search engines do: each segment holds
the postings (term, positions) of a run of whole documents, so neither building
nor searching shuffles the corpus. A test passage is searched as windows of
consecutive words. In each segment a window starts from its rarest term's
postings, moved back by the term's offset in the window, and intersects them
with the lists of the other terms, rarest first. Most windows end after one or
two short lists. The same intersection with a tolerance finds near matches, in
which every term stands within a few words of its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.columns import any_column_names
from tessera.llm.words import LOWER, NO_LETTER_OR_DIGIT, split_words, text_pieces
from tessera.sources.sinks import materialize

WINDOW_WORDS = 13
#: The test windows go to every task, at 8 bytes a word: two million windows take about 210 MB.
MAX_WINDOWS = 2_000_000


@dataclass
class Passages:
    """Distinct terms of the test items and their windows; ``terms`` has -1 behind a short window's end."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    names: list[str]


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Segments of postings over all words of ``docs``.

    A segment has its documents' ``keys`` and word offsets (``first``), its distinct term hashes in
    order (``terms``), and for each the word positions in the segment (``positions``, split by
    ``lists``). NULL texts are documents without words.
    """
    kind = docs.schema[key].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column("_text")):
                words = split_words(texts, NO_LETTER_OR_DIGIT)
                hashes = words.hashes(texts, LOWER)
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                lists = np.flatnonzero(np.diff(ranked, prepend=~ranked[:1]))
                keys = batch.column("_key").slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                     *(pa.array([x.tobytes()]) for x in (words.first.astype(np.int32), ranked[lists],
                                                         lists.astype(np.int32), order.astype(np.int32)))],
                    ["keys", "first", "terms", "lists", "positions"])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        segments, f"keys array<{kind}>, first binary, terms binary, lists binary, positions binary")


def test_passages(items: DataFrame, text: str = "text", key: str = "item_id", window: int = WINDOW_WORDS) -> Passages:
    """The windows of all test items, read one partition at a time.

    An item of fewer words than ``window`` is one window; an item without words has none.
    """
    hashes, lengths, owner, names, total = [], [], [], [], 0
    for row in items.select(F.col(key).cast("string"), text).toLocalIterator():
        for texts in text_pieces(pa.array([row[1]], pa.string())):
            words = split_words(texts, NO_LETTER_OR_DIGIT).hashes(texts, LOWER)
            if len(words):
                size = min(len(words), window)
                rows = np.zeros((len(words) - size + 1, window), np.uint64)
                rows[:, :size] = np.lib.stride_tricks.sliding_window_view(words, size)
                hashes.append(rows)
                lengths.append(np.full(len(rows), size))
                owner.append(np.full(len(rows), len(names)))
                total += len(rows)
        names.append(row[0] or "")
        if total > MAX_WINDOWS:
            raise ValueError(f"over {MAX_WINDOWS} test windows; search the test set in parts")
    if not hashes:
        return Passages(np.zeros(0, np.uint64), np.zeros((0, window), np.int64), np.zeros(0, int), np.zeros(0, int), names)
    hashes, lengths = np.concatenate(hashes), np.concatenate(lengths)
    used = np.arange(window) < lengths[:, None]
    vocabulary = np.unique(hashes[used])
    return Passages(vocabulary, np.where(used, np.searchsorted(vocabulary, hashes), -1), lengths,
                    np.concatenate(owner), names)


def find_windows(passages: Passages, terms: np.ndarray, lists: np.ndarray, positions: np.ndarray, first: np.ndarray,
                 slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, start, exact) of every match in a segment; each term is within ``slop`` words of its place."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(passages.terms):
        return none, none, none.astype(bool)
    ends = np.append(lists[1:], len(positions))
    place = np.minimum(np.searchsorted(terms, passages.vocabulary), len(terms) - 1)
    size = np.where(terms[place] == passages.vocabulary, (ends - lists)[place], 0)
    width = passages.terms.shape[1]
    used = passages.terms >= 0
    sizes = np.where(used, size[passages.terms], np.iinfo(np.int64).max)
    window = np.flatnonzero(sizes.min(1) > 0)
    by_rarity = np.argsort(sizes[window], axis=1, kind="stable")
    anchor = by_rarity[:, 0]
    term = place[passages.terms[window, anchor]]
    n = ends[term] - lists[term]
    row = np.repeat(np.arange(len(window)), n)
    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    start = positions[lists[term][row] + within].astype(np.int64) - anchor[row]
    exact = np.ones(len(row), bool)
    # Lists of all terms as one ordered array: list number first, then position.
    stride = np.int64(len(positions) + 4 * width + 4 * slop)
    postings = np.repeat(np.arange(len(terms)), ends - lists) * stride + positions
    for step in range(1, width):
        offset = by_rarity[row, step]
        wanted = passages.terms[window[row], offset]
        open_ = wanted >= 0
        if not open_.any():
            break
        target = place[wanted] * stride + start + offset
        at = np.searchsorted(postings, target)
        gap = np.minimum(np.abs(postings[np.minimum(at, len(postings) - 1)] - target),
                         np.abs(postings[np.maximum(at - 1, 0)] - target))
        exact &= ~open_ | (gap == 0)
        kept = ~open_ | (gap <= slop)
        row, start, exact = row[kept], start[kept], exact[kept]
    length = passages.lengths[window[row]]
    doc = np.searchsorted(first, np.clip(start, 0, None), "right")
    whole = (start >= 0) & (start + length <= first[np.minimum(doc, len(first) - 1)])
    # A near match may reach over the start or end of its text by the tolerance.
    kept = whole | ~exact if slop else whole
    return window[row[kept]], start[kept], (exact & whole)[kept]


def search(index: DataFrame, passages: Passages, slop: int = 2) -> DataFrame:
    """One row per indexed document: words, words inside exact matches, and the items matched.

    ``items`` lists the items with an exactly matching window, ``near_items`` those with only near
    matches; both are ordered as text.
    """
    spark: SparkSession = index.sparkSession
    shared = spark.sparkContext.broadcast(passages)
    kind = index.schema["keys"].dataType.elementType.simpleString()

    def names_of(found: np.ndarray, docs: int, names: list[str]) -> pa.Array:
        lists: list[list[str]] = [[] for _ in range(docs)]
        for pair in np.unique(found, axis=0):
            lists[pair[0]].append(names[pair[1]])
        return pa.array([sorted(set(x)) for x in lists], pa.list_(pa.string()))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = shared.value
        for batch in batches:
            for row in range(len(batch)):
                first, lists, positions = (np.frombuffer(batch.column(c)[row].as_buffer(), np.int32).astype(np.int64)
                                           for c in ("first", "lists", "positions"))
                terms = np.frombuffer(batch.column("terms")[row].as_buffer(), np.uint64)
                window, start, exact = find_windows(test, terms, lists, positions, first, slop)
                docs = len(first) - 1
                pairs = np.stack([np.clip(np.searchsorted(first, np.clip(start, 0, None), "right") - 1, 0, docs - 1),
                                  test.item[window]], 1)
                change = np.zeros(len(positions) + 1, np.int64)
                np.add.at(change, start[exact], 1)
                np.subtract.at(change, start[exact] + test.lengths[window[exact]], 1)
                hit = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
                full, part = names_of(pairs[exact], docs, test.names), names_of(pairs[~exact], docs, test.names)
                if len(pairs):
                    part = pa.array([[x for x in b if x not in a] for a, b in zip(full.to_pylist(), part.to_pylist())],
                                    pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    [pc.list_flatten(batch.column("keys").slice(row, 1)), pa.array(np.diff(first)),
                     pa.array(hit[first[1:]] - hit[first[:-1]]), full, part],
                    ["key", "n_words", "n_hit", "items", "near_items"])

    return index.mapInArrow(matches, f"key {kind}, n_words bigint, n_hit bigint, items array<string>, "
                                     "near_items array<string>")


def benchmark_overlap(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                      item_text: str = "text", item_key: str = "item_id", min_percent: int = 5) -> DataFrame:
    """One row per document: how much of it repeats test passages, and whether it is contaminated.

    A document is contaminated when at least ``min_percent`` of its words (and one word) lie inside
    exact matches. NULL and empty texts have no words and are clean, NULL items match nothing, and
    repeated rows or keys keep one row each. The index is written once to the shared folder.
    """
    found = search(materialize(build_index(docs, text, key), "phrase-index"), test_passages(items, item_text, item_key))
    return found.select(
        F.col("key").alias(key), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


@any_column_names("text")
def clean_documents(docs: DataFrame, items: DataFrame, text: str = "text", min_percent: int = 5) -> DataFrame:
    """The rows of ``docs`` that are not contaminated with test passages, unchanged."""
    marked = docs.withColumn("_row", F.xxhash64(text))
    found = benchmark_overlap(marked.select("_row", text), items, text, "_row", min_percent=min_percent)
    return marked.join(found.where("contaminated").select("_row"), "_row", "left_anti").drop("_row")
