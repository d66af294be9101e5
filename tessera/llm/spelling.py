"""Spelling variants: words one edit apart, grouped under the most common form.

A word becomes a vector of letter counts. One inserted, deleted or replaced
letter changes at most one count upwards and one downwards, so a word's near
words lie within an L1 distance of two, in the k-d tree of its own length or of
a length one off. A subtree is skipped when its box of counts is further away.
The few words that remain are compared letter by letter.

The words of each length are cut into cells of similar size by a first tree over
a sample. Each cell is searched in its own task by its own words and by those
that lie within reach of its borders, so no task holds all words of a length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import materialize

#: Latin letters, those with accents in the first 256 code points included.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: One dimension for each of a-z; all other letters share the rest.
DIMENSIONS, LATIN = 32, 26
HELD_WORDS = 400_000
CELL_WORDS = 4_000
SAMPLED_WORDS = 200_000
LEAF = 32


def letter_codes(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row of letter counts for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) - ord("a")
    latin = (codes >= 0) & (codes < LATIN)
    codes = np.where(latin, codes, LATIN + codes % (DIMENSIONS - LATIN))
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(owner * DIMENSIONS + codes, minlength=len(words) * DIMENSIONS)
    return counts.reshape(len(words), DIMENSIONS).astype(np.int32)


@dataclass
class Node:
    """A box of letter counts, cut in two or holding its points."""

    low: np.ndarray
    high: np.ndarray
    points: np.ndarray
    below: Node | None = None
    above: Node | None = None
    cell: int = 0


def grow(counts: np.ndarray, leaf: int, low: np.ndarray | None = None, high: np.ndarray | None = None,
         points: np.ndarray | None = None) -> Node:
    """A k-d tree over rows of letter counts, cut at the median of the count that varies most.

    With a ``low`` and ``high`` corner, the boxes fill all the space between them; without, each box
    just holds its points.
    """
    points = np.arange(len(counts)) if points is None else points
    own = counts[points]
    fitted = low is None
    node = Node(own.min(0) if fitted else low, own.max(0) if fitted else high, points)
    if len(points) <= leaf:
        return node
    axis = int(np.argmax(own.var(axis=0)))
    values = own[:, axis]
    if values.min() == values.max():
        return node
    cut = min(int(np.median(values)), int(values.max()) - 1)
    first = values <= cut
    if fitted:
        node.below, node.above = (grow(counts, leaf, points=points[side]) for side in (first, ~first))
    else:
        limit = np.arange(DIMENSIONS) == axis
        node.below = grow(counts, leaf, low, np.where(limit, cut, high), points[first])
        node.above = grow(counts, leaf, np.where(limit, cut + 1, low), high, points[~first])
    return node


def leaves_in_reach(node: Node, queries: np.ndarray, fewer: int, chosen: np.ndarray | None = None) -> Iterator[tuple[Node, np.ndarray]]:
    """Leaves whose box may hold a near word, and the queries (row numbers) that reach them.

    A near word has at most one letter that the query lacks, and lacks at most ``fewer`` of its letters.
    """
    chosen = np.arange(len(queries)) if chosen is None else chosen
    own = queries[chosen]
    lacking, spare = np.maximum(node.low - own, 0).sum(1), np.maximum(own - node.high, 0).sum(1)
    chosen = chosen[(lacking <= 1) & (spare <= fewer)]
    if not len(chosen):
        return
    if node.below is None:
        yield node, chosen
    else:
        yield from leaves_in_reach(node.below, queries, fewer, chosen)
        yield from leaves_in_reach(node.above, queries, fewer, chosen)


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which rows of letter codes differ by one edit; rows of ``longer`` have as many letters or one more."""
    size = shorter.shape[1]
    if longer.shape[1] == size:
        return (shorter != longer).sum(1) == 1
    start = np.where((ahead := shorter == longer[:, :size]).all(1), size, np.argmin(ahead, 1))
    end = np.where((behind := (shorter == longer[:, 1:])[:, ::-1]).all(1), size, np.argmin(behind, 1))
    return start + end >= size


def near_pairs(tree: Node, words: list[str], counts: np.ndarray, others: list[str], block: int = 2048) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) where ``others[i]`` and ``words[j]`` are one edit apart.

    ``words`` have one length and ``counts`` in ``tree``; ``others`` all have that length or all one less.
    """
    if not others or not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    fewer = 1 - len(words[0]) + len(others[0])
    queries, codes, other_codes = letter_counts(others), letter_codes(words, len(words[0])), letter_codes(others, len(others[0]))
    found = []
    for leaf, reached in leaves_in_reach(tree, queries, fewer):
        for at in range(0, len(reached), block):
            some = reached[at:at + block]
            change = counts[leaf.points][None] - queries[some][:, None]
            i, j = np.nonzero((np.maximum(change, 0).sum(2) <= 1) & (np.maximum(-change, 0).sum(2) <= fewer))
            i, j = some[i], leaf.points[j]
            near = one_edit(other_codes[i], codes[j])
            found.append((i[near], j[near]))
    return tuple(np.concatenate([x[k] for x in found] or [np.zeros(0, np.int64)]) for k in (0, 1))


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): words of ``text`` and how often they occur; only A-Z are lower-cased.

    Words with fewer letters or occurrences are left out, and so are NULL texts.
    """
    pattern = re.compile(LETTERS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([held[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                # Bytes lower-case their ASCII letters only.
                held.update(pattern.findall((value.as_py() or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield counted()
                    held.clear()
        yield counted()

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _cells(words: DataFrame) -> dict[int, Node]:
    """For each word length, a tree that cuts all possible words into cells of about CELL_WORDS.

    It is grown from a sample of at most about SAMPLED_WORDS words. The sample only sets where cells
    end, and so how even they are.
    """
    share = min(1.0, SAMPLED_WORDS / max(1, words.count()))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("word").toArrow()
    by_length: dict[int, list[str]] = {}
    for word in sample.column("word").to_pylist():
        by_length.setdefault(len(word), []).append(word)
    low, high = np.zeros(DIMENSIONS, np.int32), np.full(DIMENSIONS, 1 << 30, np.int32)
    trees = {size: grow(letter_counts(some), max(1, int(CELL_WORDS * share)), low, high) for size, some in by_length.items()}
    for tree in trees.values():
        _number_cells(tree, 0)
    return trees


def _number_cells(node: Node, first: int) -> int:
    """Number the leaves from ``first`` on, forget the sampled points, and return the next free number."""
    node.points, node.cell = node.points[:0].copy(), first
    return first + 1 if node.below is None else _number_cells(node.above, _number_cells(node.below, first))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): how many of ``words`` (word, n) are one edit away, and the most common of them.

    ``best`` is a struct (n, word); of equally common words it has the first in code-point order.
    Words without near words are left out.
    """
    trees = _cells(words)
    whole = Node(np.zeros(DIMENSIONS, np.int32), np.full(DIMENSIONS, 1 << 30, np.int32), np.zeros(0, np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each word to its own cell and to the cells of its length and the next that it reaches."""
        for batch in batches:
            lengths = np.array([len(w) for w in batch.column("word").to_pylist()], np.int64)
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                own = batch.take(pa.array(rows))
                counts = letter_counts(own.column("word").to_pylist())
                for longer in (0, 1):
                    for leaf, reached in leaves_in_reach(trees.get(size + longer, whole), counts, 1 - longer):
                        inside = ((counts[reached] >= leaf.low) & (counts[reached] <= leaf.high)).all(1)
                        role = np.full(len(reached), 2) if longer else np.where(inside, 0, 1)
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array(np.full(len(reached), x, np.int32)) for x in (size + longer, leaf.cell)),
                             pa.array(role.astype(np.int32)), *own.take(pa.array(reached)).columns],
                            ["length", "cell", "role", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        """Near words of a cell: role 0 are its words, 1 others of the same length, 2 shorter ones."""
        role, names, n = cell["role"].to_numpy(), np.array(cell["word"].to_pylist(), object), cell["n"].to_numpy()
        inside = np.flatnonzero(role == 0)
        sources, targets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(inside):
            own = names[inside].tolist()
            counts = letter_counts(own)
            tree = grow(counts, LEAF)
            for asking in (np.flatnonzero(role < 2), np.flatnonzero(role == 2)):
                i, j = near_pairs(tree, own, counts, names[asking].tolist())
                i, j = asking[i], inside[j]
                sources.append(i)
                targets.append(j)
                if len(asking) and role[asking[0]] == 2:  # words of the same length ask for themselves
                    sources.append(j)
                    targets.append(i)
        source, target = np.concatenate(sources), np.concatenate(targets)
        # UTF-8 bytes sort like code points, and so do Python's strings.
        place_in_order = np.argsort(np.argsort(names, kind="stable"), kind="stable")
        order = np.lexsort((place_in_order[target], -n[target], source))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.diff(source, prepend=-1))
        near = np.diff(np.append(first, len(source)))
        return pa.table({"word": pa.array(names[source[first]], pa.string()), "near": pa.array(near.astype(np.int64)),
                         "best_n": pa.array(n[target[first]]), "best_word": pa.array(names[target[first]], pa.string())})

    placed = words.select("word", "n").mapInArrow(place, "length int, cell int, role int, word string, n bigint")
    found = placed.groupBy("length", "cell").applyInArrow(search, "word string, near bigint, best_n bigint, best_word string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best_word").alias("word")))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("best")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last word that a chain of ``forms`` (word, form) leads to.

    Each step doubles the distance that every word has covered. A form is at least twice as common as
    its word, so chains are short.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            "spelling-roots")
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3,
                      times_as_common: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``text``.

    Words are runs of Latin letters with A-Z in lower case, at least ``least_letters`` long and found
    ``least_count`` times. ``n_near`` counts the other words one inserted, deleted or replaced letter
    away. The most common of them (the first in code-point order among equals) is the word's ``form``,
    if it is ``times_as_common`` times as common; ``form_n`` is its count. ``root`` is where the
    chain of forms ends, the word itself if it has none. NULL and empty texts have no words, repeated
    rows count again, and an empty table gives no rows.
    """
    if times_as_common < 2:
        raise ValueError("times_as_common must be at least 2, or chains of forms could run in circles")
    words = materialize(word_counts(docs, text, least_letters, least_count), "spelling-words")
    common = F.col("best.n") >= times_as_common * F.col("n")
    found = materialize(words.join(near_words(words), "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.n")).alias("form_n")), "spelling-forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
