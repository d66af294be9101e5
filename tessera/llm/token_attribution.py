"""Token counts of sections, from encoding each document once.

Encoding sections one by one gives other tokens than encoding the document,
because tokens may cross section borders. Here the whole text is encoded, every
token's byte span follows from the token lengths, and the ordered spans are
joined to the ordered sections. A token over a border counts for one section,
chosen by an explicit rule, so section counts add up to the document's count.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabularies cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RULES = ("first", "last", "most")


@lru_cache(maxsize=2)
def _encoding(ranks_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file, and the length in bytes of each of its tokens."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def attribute(ends: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section; tokens end at ``ends``, and the sections from ``starts`` cover the whole text.

    A token counts for the section of its ``first`` or ``last`` byte, or for the one that holds ``most``
    of its bytes (the earlier one of equals).
    """
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    first = np.searchsorted(starts, begins, "right") - 1
    last = np.searchsorted(starts, ends - 1, "right") - 1
    owner = last if rule == "last" else first
    if rule == "most":
        for i in np.flatnonzero(first != last):
            edges = np.concatenate([[begins[i]], starts[first[i] + 1:last[i] + 1], [ends[i]]])
            owner[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(starts))


def section_tokens(docs: DataFrame, text: str = "text", key: str = "doc_id", rule: str = "first",
                   ranks_file: str | None = None) -> DataFrame:
    """One row per document and line: its number, its characters, and the tokens that count for it.

    A line includes its line break, so lines cover the text. ``ranks_file`` is a byte-level rank file
    that every worker can read, by default ``byte_bpe_50k.tiktoken`` in the folder of the variable
    TOKENIZER_DIR. NULL and empty texts are one line without tokens. Repeated rows and keys each give
    their rows; an empty table gives none.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        for batch in batches:
            sections, chars, tokens = [], [], []
            for value in batch.column("_text"):
                value = value.as_py() or ""
                data = np.frombuffer(value.encode(), np.uint8)
                starts = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
                starts = starts[:1 + np.count_nonzero(starts[1:] < len(data))]
                found = np.asarray(encoding.encode_to_numpy(value, disallowed_special=()), np.int64)
                tokens.append(attribute(np.cumsum(lengths[found]), starts, rule))
                chars.append(np.add.reduceat(((data & 0xC0) != 0x80).astype(np.int64), starts) if len(data) else [0])
                sections.append(len(starts))
            if sections:
                sizes = np.array(sections)
                first = np.repeat(np.cumsum(sizes) - sizes, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_key").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                     *(pa.array(x.astype(np.int64)) for x in (np.arange(len(first)) - first, np.concatenate(chars),
                                                              np.concatenate(tokens)))],
                    [key, "line", "n_chars", "n_tokens"])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        count, f"`{key}` {kind}, line bigint, n_chars bigint, n_tokens bigint")
