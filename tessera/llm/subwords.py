"""SentencePiece encoding and decoding with merge-type vocabularies.

Encoding starts from single characters. An agenda holds every adjacent pair of
symbols that the vocabulary knows as one piece, ordered by the piece's score,
the leftmost first among equals. The best pair merges, its new neighbours enter
the agenda, and so on until none is left. Characters outside the vocabulary
become byte pieces.

No piece crosses the start of a word, so words are encoded apart and remembered
while a worker runs. The new words of many texts are merged side by side: each
step merges the best pair of every word. Every word that a batch brings for the
first time is also encoded and decoded by the sentencepiece library, and a
difference stops the job.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.words import Texts, text_pieces

SPACE = "▁"
ROWS_OUT = 1000
LONG = 40
NEVER = float("inf")
LAST = 1 << 62


class Vocabulary(dict):
    """The pieces of a model file, and the (ids, text) of each word met so far.

    A word is what follows one space sign up to the next; further space signs before it belong to
    it. The model must use byte fallback and put a space before the text.
    """

    def __init__(self, model_file: str):
        super().__init__()
        self.library = library = SentencePieceProcessor(model_file=model_file)
        everything = range(library.get_piece_size())
        plain = [i for i in everything if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.ranks = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        self.byte_ids = [i for i in everything if library.is_byte(i)]
        self.bytes_of = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.bytes_of.update((i, bytes([value])) for value, i in enumerate(self.byte_ids))
        if len(self.byte_ids) != 256 or library.normalize("a") != f"{SPACE}a":
            raise ValueError(f"{model_file} must have byte pieces and put a space before the text")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError(f"{model_file} has pieces that span words")
        self.parts = _unjoined(self.ids)
        self.known_parts: dict[str, tuple[bytes, str]] = {}
        self.unchecked: list[str] = []
        self.met_again: list[str] = []
        self.pairs = PairTable(self.ids, self.ranks)
        self.bytes_by_id = pa.array([self.bytes_of.get(i, b"") for i in everything], pa.large_binary())

    def merge_short(self, part: str) -> list[str]:
        """The pieces of ``part``. The agenda of a short part is a plain list, searched for its best pair."""
        rank, symbols = self.ranks.get, list(part)
        agenda = [rank(pair, NEVER) for pair in map(str.__add__, symbols, part[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            symbols[i] = piece = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = rank(piece + symbols[i + 1], NEVER)
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + piece, NEVER)
        return symbols

    def merge_long(self, part: str) -> list[str]:
        """The same pieces, with the agenda in a heap, so that time stays in proportion to the length."""
        symbols, size, ranks = list(part), len(part), self.ranks
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        agenda = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(agenda)
        while agenda:
            _, i, piece = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j == size or symbols[i] + symbols[j] != piece:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[i], symbols[j] = piece, ""
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (pair := piece + symbols[k]) in ranks:
                    heapq.heappush(agenda, (ranks[pair], i, pair))
            if (h := before[i]) >= 0 and (pair := symbols[h] + piece) in ranks:
                heapq.heappush(agenda, (ranks[pair], h, pair))
        return [s for s in symbols if s]

    def encode_part(self, part: str) -> tuple[bytes, str]:
        """(ids, text) of a part of a word, remembered because words share parts with and without punctuation."""
        ids: list[int] = []
        for piece in self.merge_short(part) if len(part) < LONG else self.merge_long(part):
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        self.known_parts[part] = found = array("i", ids).tobytes(), self.decode(ids)
        return found

    def __missing__(self, word: str) -> tuple[bytes, str]:
        known = self.known_parts
        found = [known.get(part) or self.encode_part(part) for part in self.parts.findall(SPACE + word)]
        if word:  # a lone space sign is the one word that the library never meets by itself
            self.unchecked.append(word)
        self[word] = whole = found[0] if len(found) == 1 else (b"".join([x[0] for x in found]), "".join([x[1] for x in found]))
        return whole

    def decode(self, ids: list[int]) -> str:
        """The text of ids that make up whole characters."""
        return b"".join([self.bytes_of[i] for i in ids]).decode()

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of one ``text`` as 32-bit integers, and the text that they decode to."""
        text = self.library.normalize(text)
        if SPACE * 2 in text:
            words = re.findall(f"{SPACE}({SPACE}*[^{SPACE}]*)", text)
        else:
            words = text.split(SPACE)[1:]
        found = [self[word] for word in words]
        return b"".join(x[0] for x in found), "".join(x[1] for x in found)[1:]

    def learn(self, words: list[str]) -> None:
        """Encode many new words at once; each must have fewer than ``LONG`` characters."""
        if not words:
            return
        symbols, ends = self.pairs.merge([SPACE + word for word in words])
        unknown = symbols < 0
        chars = -1 - symbols[unknown]
        sizes = np.ones(len(symbols), np.int64)
        sizes[unknown] += (chars >= 0x80).astype(np.int64) + (chars >= 0x800) + (chars >= 0x10000)
        ids = np.repeat(symbols, sizes).astype(np.int32)
        values = np.frombuffer(chars.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[np.repeat(unknown, sizes)] = np.array(self.byte_ids)[values]
        ends = np.append(0, np.cumsum(sizes)[ends - 1])
        _, places, decoded = self.bytes_by_id.take(pa.array(ids)).buffers()
        cuts, places = ends.tolist(), np.frombuffer(places, np.int64)[ends].tolist()
        encoded, decoded = ids.tobytes(), decoded.to_pybytes()
        for word, a, b, c, d in zip(words, cuts, cuts[1:], places, places[1:]):
            self[word] = encoded[4 * a:4 * b], decoded[c:d].decode()
        self.unchecked += filter(None, words)

    def encode_all(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """(ids of all texts, where each text's ids end, decoded texts) of normalised texts."""
        starts = _word_starts(texts)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(texts.data))), pa.py_buffer(texts.data)).dictionary_encode()
        distinct = pc.utf8_slice_codeunits(words.dictionary, 1).to_numpy(zero_copy_only=False).tolist()
        self.met_again = [word for word in distinct if word in self]
        self.learn([word for word in distinct if len(word) < LONG - 1 and word not in self])
        found = [self[word] for word in distinct]
        ends = np.cumsum([0, *(len(x[0]) // 4 for x in found)])
        ids = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join([x[0] for x in found]), np.int32)).take(words.indices)
        _, places, decoded = pa.array([x[1] for x in found], pa.large_string()).take(words.indices).buffers()
        first = np.searchsorted(starts, texts.offsets)
        places = np.frombuffer(places, np.int64)[first] if len(starts) else first
        decoded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(places), decoded)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first[1:]], pc.utf8_slice_codeunits(decoded, 1)

    def forget(self) -> None:
        """Drop all words but those that the last texts shared with earlier ones."""
        kept = {word: self[word] for word in self.met_again}
        self.clear()
        self.known_parts.clear()
        self.update(kept)

    def check(self) -> None:
        """Compare the words met since the last call with the library's own results."""
        words = [word.replace(SPACE, " ") for word in self.unchecked]
        theirs = self.library.encode(words, num_threads=1)
        texts = self.library.decode(theirs, num_threads=1) if theirs else []
        for word, ids, text in zip(self.unchecked, theirs, texts):
            if self[word] != (array("i", ids).tobytes(), f" {text}"):
                raise ValueError(f"the library encodes {word!r} as {ids}")
        self.unchecked = []


class PairTable:
    """The pairs of symbols that make up a piece, as sorted numbers.

    A symbol is the id of a piece, or -1 - code point for a character that is none.
    """

    def __init__(self, ids: dict[str, int], ranks: dict[str, float]):
        self.symbol_of = -1 - np.arange(0x110000)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        known = {char: int(self.symbol_of[ord(char)]) for char in set("".join(ids))} | ids
        rows = [(known[a] * (1 << 32) + known[b], i, ranks[piece]) for piece, i in ids.items()
                for at in range(1, len(piece)) if (a := piece[:at]) in known and (b := piece[at:]) in known]
        keys, joined, rank = map(np.array, zip(*rows, (np.iinfo(np.int64).max, 0, NEVER)))
        order = np.argsort(keys)
        self.keys, self.joined = keys[order], joined[order]
        self.places = np.unique(rank, return_inverse=True)[1][order] << 32

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols left of all words, and where each word's symbols end. No word may be empty.

        Every step merges one pair in each word, so there are as many steps as the longest word needs.
        """
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        size, ends = len(symbols), np.cumsum([len(word) for word in words])
        starts = np.append(0, ends[:-1])
        symbols = np.append(symbols, 1 << 30)  # stands before and after every word, and pairs with nothing
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[ends - 1] = after[size] = before[starts] = size
        agenda, joined, left = np.empty(size + 1, np.int64), np.empty(size + 1, np.int64), np.ones(size, bool)

        def look_up(at: np.ndarray) -> None:
            keys = symbols[at] * (1 << 32) + symbols[after[at]]
            found = np.searchsorted(self.keys, keys)
            joined[at] = self.joined[found]
            agenda[at] = np.where(self.keys[found] == keys, self.places[found] + at, LAST)

        look_up(np.arange(size + 1))
        while len(at := (best := np.minimum.reduceat(agenda, starts))[best < LAST] & 0xFFFFFFFF):
            gone = after[at]
            symbols[at], left[gone], agenda[gone] = joined[at], False, LAST
            after[at] = following = after[gone]
            before[following] = at
            look_up(at)
            look_up(before[at])
        return symbols[:-1][left], np.cumsum(left)[ends - 1]


def _word_starts(texts: Texts) -> np.ndarray:
    """Where words start in normalised texts: at the first of each run of space signs."""
    a, b, c = SPACE.encode()
    data = texts.data
    signs = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
    starts = np.zeros(len(data) + 1, bool)
    starts[signs] = np.diff(signs, prepend=-9) != 3
    starts[texts.offsets[:-1]] = True
    return np.flatnonzero(starts[:-1])


def _unjoined(pieces: dict[str, int]) -> re.Pattern:
    """Cuts a word where no merge can take place: between characters that no piece holds together."""
    group: dict[str, str] = {}

    def root(char: str) -> str:
        while group.setdefault(char, char) != char:
            char = group[char]
        return char

    for piece in pieces:
        chars = piece.lstrip(SPACE)
        for a, b in zip(chars, chars[1:]):
            group[root(a)] = root(b)
    members = defaultdict(list)
    for char in list(group):
        members[root(char)].append(char)
    sets = sorted((x for x in members.values() if len(x) > 1), key=len, reverse=True)
    return re.compile("|".join([*(f"{SPACE}*[{re.escape(''.join(s))}]+" for s in sets), f"{SPACE}*[^{SPACE}]", f"{SPACE}+"]))


@lru_cache(maxsize=2)
def _vocabulary(model_file: str) -> Vocabulary:
    return Vocabulary(model_file)


def subword_ids(docs: DataFrame, text: str = "text", key: str = "doc_id", model_file: str | None = None,
                end: bool = True, remembered: int = 300_000) -> DataFrame:
    """(key, ids, decoded) per row: the ids of the whole text, and the text that they decode to.

    ``end`` adds the end id. ``model_file`` is a merge-type vocabulary that every worker can read, by
    default ``piece_bpe_32k.model`` in the folder of the variable TOKENIZER_DIR. A worker remembers
    about ``remembered`` words; this bounds its memory and changes no result. NULL texts count as
    empty: only the end id, decoded as ''. Repeated rows each give a row; an empty table gives none.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        normalize, end_id = vocabulary.library.normalize, vocabulary.library.eos_id()
        for batch in batches:
            for at in range(0, len(batch), ROWS_OUT):
                part = batch.slice(at, ROWS_OUT)
                normal = [normalize(text or "") for text in part.column("_text").to_pylist()]
                for texts in text_pieces(pa.array(normal, pa.large_string())):
                    ids, ends, decoded = vocabulary.encode_all(texts)
                    vocabulary.check()
                    if len(vocabulary) > remembered:
                        vocabulary.forget()
                    if end:
                        ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("_key").slice(texts.first_row, len(texts)),
                         pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids), decoded.cast(pa.string())],
                        [key, "ids", "decoded"])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        encode, f"`{key}` {kind}, ids array<int>, decoded string")


def subword_digests(docs: DataFrame, text: str = "text", key: str = "doc_id", model_file: str | None = None) -> DataFrame:
    """(key, n_tokens, ids_sha256, decoded_sha256) per row, to compare tokenisations without storing them.

    Digests are lowercase hex: of the decimal ids with one space between them, and of the decoded text.
    """
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return subword_ids(docs, text, key, model_file).select(
        key, F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
