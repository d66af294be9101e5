"""Periodic runs of words in texts, and texts without the repeats.

A run is a stretch of consecutive words that repeats its first ``period`` words
at least four times and that no neighbouring word extends. Broken generators,
crawlers and templates leave such stretches behind.

For every period, words on a grid as wide as the period are compared: a run
covers at least four grid points in a row, which then hold one word. The grids
of all periods have n log n points together. Around each such place the run is
measured with two longest-common-extension queries, one in each direction.

These queries sort only the suffixes that start at the places of a difference
cover. Two positions are compared word by word for a few steps until both reach
the cover; from there, the smallest common prefix between their ranks answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Texts, Words, split_words, text_pieces

CYCLE = 21
#: Every number below CYCLE is the difference of two of these, counted round the cycle.
COVER = np.array([0, 1, 4, 14, 16])
REPEATS = 4
LEAST_WORDS = 6

_covered = np.isin(np.arange(CYCLE), COVER)
_steps = np.arange(CYCLE)
#: Steps after which two positions, by their places in the cycle, both stand on the cover.
_STEPS_TO_COVER = np.array([[np.argmax(_covered[(a + _steps) % CYCLE] & _covered[(b + _steps) % CYCLE])
                             for b in range(CYCLE)] for a in range(CYCLE)])


class CommonExtensions:
    """How many symbols two positions of ``symbols`` have in common from there on.

    The last symbol must be found nowhere else, so that no suffix is the start of another.
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        n = len(symbols)
        places = np.flatnonzero(_covered[np.arange(n) % CYCLE])
        self.sample = np.full(n + CYCLE, -1)
        self.sample[places] = np.arange(len(places))
        padded = np.concatenate([symbols, np.full(CYCLE, -1, symbols.dtype)])
        ranks = [_ranked([padded[places + k] for k in range(CYCLE)])]
        reach = CYCLE
        while ranks[-1].max() + 1 < len(places):
            ranks.append(_ranked([ranks[-1], self._at(ranks[-1], places + reach)]))
            reach *= 2
        self.rank = ranks[-1]
        order = places[np.argsort(self.rank)]
        self.smallest = [self._neighbours(order, ranks)]
        while 2 ** len(self.smallest) <= len(order) - 1:
            last, half = self.smallest[-1], 2 ** (len(self.smallest) - 1)
            self.smallest.append(np.minimum(last[:-half], last[half:]))

    def _at(self, ranks: np.ndarray, places: np.ndarray) -> np.ndarray:
        found = self.sample[np.minimum(places, len(self.sample) - 1)]
        return np.where(found < 0, -1, ranks[found])

    def _neighbours(self, order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Common symbols of each two suffixes next to each other in ``order``."""
        a, b = order[:-1].copy(), order[1:].copy()
        for level in range(len(ranks) - 1, -1, -1):
            step = (self._at(ranks[level], a) == self._at(ranks[level], b)) * (CYCLE << level)
            a += step
            b += step
        return a - order[:-1] + self._direct(a, b, np.full(len(a), CYCLE))

    def _direct(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common symbols, compared one by one up to ``most``."""
        out = np.zeros(len(a), np.int64)
        live = np.flatnonzero(most > 0)
        while len(live):
            at = out[live]
            live = live[self.symbols[a[live] + at] == self.symbols[b[live] + at]]
            out[live] += 1
            live = live[out[live] < most[live]]
        return out

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For pairs of different positions."""
        steps = _STEPS_TO_COVER[a % CYCLE, b % CYCLE]
        out = self._direct(a, b, steps)
        on = np.flatnonzero(out == steps)
        first, last = (self.rank[self.sample[x[on] + steps[on]]] for x in (a, b))
        first, last = np.minimum(first, last), np.maximum(first, last)
        level = np.frexp(last - first)[1] - 1
        for k in np.unique(level):
            use = level == k
            row = self.smallest[k]
            out[on[use]] += np.minimum(row[first[use]], row[last[use] - (1 << int(k))])
        return out


def _ranked(columns: list[np.ndarray]) -> np.ndarray:
    """The place of each row among the distinct rows in order."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def _grid_matches(symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods where grid points in a row hold one word. ``lengths`` of the texts fall."""
    ends = np.cumsum(lengths + 1)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(1, int(lengths[0]) // REPEATS + 1 if len(lengths) else 0):
        texts = np.searchsorted(-lengths, -REPEATS * period, "right")
        grid = symbols[:ends[texts - 1]:period]
        same = grid[:-1] == grid[1:]
        found = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of every run, in that order; each text is given as the hashes of its words."""
    none = np.zeros(0, np.int64)
    order = np.array(sorted(range(len(words)), key=lambda i: -len(words[i])), np.int64)
    order = order[:sum(len(w) >= LEAST_WORDS for w in words)]

    def joined(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts one after the other, each closed by a symbol of its own."""
        lengths = np.array([len(words[i]) for i in chosen], np.int64)
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        if len(ends):
            symbols[inside] = np.unique(np.concatenate([words[i] for i in chosen]), return_inverse=True)[1]
        symbols[ends] = len(symbols) + np.arange(len(ends))
        return symbols, lengths, ends

    symbols, lengths, ends = joined(order)
    places, _ = _grid_matches(symbols, lengths)
    if not len(places):
        return none, none, none, none
    order = order[np.unique(np.searchsorted(ends, places))]
    symbols, lengths, ends = joined(order)
    places, periods = _grid_matches(symbols, lengths)
    n = len(symbols)
    ahead = CommonExtensions(symbols)(places, places + periods)
    # Reversed, the symbol that closes a text opens it, and a last symbol of its own closes the whole.
    back = np.append(symbols[::-1], 2 * n + 1)
    behind = CommonExtensions(back)(n - places, n - places - periods)
    starts, sizes = places - behind, behind + ahead + periods
    long = sizes >= np.maximum(LEAST_WORDS, REPEATS * periods)
    found = np.stack([starts[long], sizes[long], periods[long]])
    found = found[:, np.lexsort((found[2], found[1], found[0]))]
    # A run also shows at the multiples of its period.
    first = np.ones(found.shape[1], bool)
    first[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    starts, sizes, periods = found[:, first]
    text = np.searchsorted(ends, starts)
    starts = starts - (ends - lengths)[text]
    text = order[text]
    by_text = np.lexsort((periods, starts, text))
    return text[by_text], starts[by_text], sizes[by_text], periods[by_text]


def _collapsed(texts: Texts, words: Words, runs: tuple[np.ndarray, ...]) -> pa.Array:
    """Texts of the words that no run repeats, with one space between them."""
    text, starts, sizes, periods = runs
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, words.first[text] + starts + periods, 1)
    np.add.at(change, words.first[text] + starts + sizes, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[words.starts[kept]] += 1
    edges[words.ends[kept]] -= 1
    use = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    owner = np.searchsorted(words.first, kept, "right") - 1
    gaps = words.starts[kept[1:][owner[1:] == owner[:-1]]] - 1  # white space, as the word before is in the same text
    use[gaps] = True
    data = texts.data.copy()
    data[gaps] = 32
    offsets = np.concatenate([[0], np.cumsum(use)])[texts.offsets]
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[use]))


RUNS_TYPE = "array<struct<start:bigint,length:bigint,period:bigint>>"


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, runs, collapsed) per row: the runs by start, then period, and the text without the repeats.

    ``start`` is the number of a run's first word, from 0; words are parted by ASCII white space. A
    run has at least six words. ``collapsed`` leaves out each word that some run contains after its
    first ``period`` words, and joins the rest by one space. NULL and empty texts have no runs and
    collapse to ''. Repeated rows each give a row; an empty table gives none.
    """
    kind = docs.schema[key].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column("_text")):
                words = split_words(texts)
                runs = find_runs(np.split(words.hashes(texts), words.first[1:-1]))
                offsets = np.searchsorted(runs[0], np.arange(len(texts) + 1)).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in runs[1:]], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").slice(texts.first_row, len(texts)), pa.ListArray.from_arrays(pa.array(offsets), fields),
                     _collapsed(texts, words, runs).cast(pa.string())], [key, "runs", "collapsed"])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        search, f"`{key}` {kind}, runs {RUNS_TYPE}, collapsed string")


def run_report(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: its number of runs, the run that repeats most, and digests of all runs and the rest.

    The run that repeats most has the greatest ``length / period``, the first among equals;
    ``exponent_milli`` is a thousand times that, rounded down. Without runs its four columns are NULL.
    ``runs_sha256`` covers a line ``start,length,period`` per run, ``collapsed_sha256`` the collapsed text.
    """
    def more_repeated(best, run):
        longer = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | longer, run).otherwise(best)

    found = periodic_runs(docs, text, key)
    no_run = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.reduce("runs", no_run, more_repeated)
    return (found.select(key, "runs", "collapsed", best.alias("best")).select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.expr("1000 * best.length div best.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
