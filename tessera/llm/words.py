"""Vectorised word splitting and hashing over Arrow string columns.

Texts are handled as one UTF-8 byte buffer with row offsets, so splitting and
hashing are a few numpy passes per megabyte instead of Python work per word.
All separators are ASCII, which makes byte positions and characters agree on
where words start and end. NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Boolean table of the byte values in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def folded(*changes: tuple[str, str]) -> np.ndarray:
    """Byte table that maps characters of the first text to those of the second."""
    table = np.arange(256, dtype=np.uint8)
    for old, new in changes:
        table[np.frombuffer(old.encode(), np.uint8)] = np.frombuffer(new.encode(), np.uint8)
    return table


UPPER, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NO_LETTER_OR_DIGIT = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
AS_IS = folded()
LOWER = folded((UPPER, LOWER_CASE))
LOWER_NO_DIGITS = folded((UPPER, LOWER_CASE), ("123456789", "000000000"))


def _power_table(base: int):
    cache = np.ones(1, np.uint64)

    def powers(n: int) -> np.ndarray:
        nonlocal cache
        if len(cache) < n:
            table = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            table[0] = 1
            cache = np.cumprod(table, dtype=np.uint64)
        return cache[:n]
    return powers


_powers, _inverse_powers = _power_table(_MULTIPLIER), _power_table(_INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[start:end]`` for ordered runs; equal runs hash equal wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * _powers(high - low), dtype=np.uint64, out=sums[1:])
        first = starts[i:j] - low
        out[i:j] = (sums[ends[i:j] - low] - sums[first]) * _inverse_powers(high - low + 1)[first]
        i = j
    return mixed(out + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Rows ``first_row`` onwards of a batch: their bytes, and where each text starts and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        return counts_between(flags, self.offsets)


@dataclass
class Words:
    """Byte spans of words in order; text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, texts: Texts, fold: np.ndarray = AS_IS) -> np.ndarray:
        return hash_runs(byte_values(texts, fold), self.starts, self.ends)


def byte_values(texts: Texts, fold: np.ndarray = AS_IS) -> np.ndarray:
    """A random 64-bit value for each byte, equal for bytes that ``fold`` maps to one."""
    return _BYTE_VALUES[fold][texts.data]


def counts_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def text_pieces(column: pa.Array, max_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """The column in runs of whole texts of about ``max_bytes``; a longer text is a piece of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield Texts(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def split_words(texts: Texts, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Longest runs of bytes outside ``separators``; no word spans two texts."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = ~separators[texts.data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = texts.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(texts.data))]
    starts[cuts] |= inside[1:-1][cuts]
    ends[cuts - 1] |= inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit hashes as the signed integers of a BIGINT column."""
    return values.view(np.int64)
