"""Hierarchical Pitman-Yor language model, and log probabilities of whole texts under it.

Words follow their context, the word before. Each context is a restaurant in
the Chinese-restaurant picture: a word's occurrences are customers, who share
tables; a new table draws its word from the parent restaurant that all contexts
share. The parent keeps one table per word and draws from a uniform base. A Gibbs sampler reseats the
customers of one (context, word) pair at a time, given all other tables. The
probability of a word is averaged over samples of the seating.

How it is spread out:

* Contexts are hashed into CONTEXTS restaurants. That bounds the two totals per
  restaurant (customers and tables) that every task needs; rare contexts that
  meet in one restaurant learn little on their own anyway.
* The corpus is dealt by word into blocks, so a block holds all that the model
  knows about its words. The few words above a thousandth of the corpus (fewer
  than a thousand) are dealt by context instead, and their totals are shared.
* Blocks are stored once. A first pass seats the customers to learn the table
  totals, a second pass samples seatings with them and scores every text.
* Blocks know texts by their place in a piece of the corpus, a few megabytes that one
  task read together. Only one block per piece carries the keys of its texts, and
  a task adds up its blocks before it sends partial scores, one array per piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import LOWER, Texts, mixed, signed, split_words, text_pieces
from tessera.sources.sinks import materialize

CONTEXTS = 1 << 16
END = np.uint64(0x5851F42D4C957F2D)
START = 1
FREQUENT_SHARE = 1000
PIECE_BYTES = 1 << 22
#: Words that one block should hold; the number of blocks follows from the corpus.
BLOCK_WORDS = 1_000_000
#: Blocks that one task scores where there are more than two tasks per core.
TASK_BLOCKS = 16
#: Texts whose partial scores a task holds before it sends them on.
HELD_TEXTS = 2_000_000
PARTS = ["words", "sizes", "contexts", "texts", "piece", "rows", "lengths"]


@dataclass
class Totals:
    """What every task knows: customers and tables per restaurant, and the frequent words' counts."""

    tokens: int
    vocabulary: int
    customers: np.ndarray
    tables: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_tables: np.ndarray
    parent_customers: float


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with each text's end, the restaurant of each, and the text each is in."""
    words = split_words(texts)
    first = words.first + np.arange(len(words.first))
    hashes = np.full(first[-1], END, np.uint64)
    is_word = np.ones(len(hashes), bool)
    is_word[first[1:] - 1] = False
    hashes[is_word] = words.hashes(texts, LOWER)
    context = np.empty(len(hashes), np.uint64)
    context[1:] = hashes[:-1] % np.uint64(CONTEXTS)
    context[first[:-1]] = START
    return hashes, context.astype(np.uint16), np.repeat(np.arange(len(texts)), np.diff(first))


def _runs(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, int)


def _squeezed(values: np.ndarray) -> bytes:
    """Compressed integers, their low bytes first and then their high ones, which are mostly equal."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _restored(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed(columns: dict[str, list[bytes]], keys: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), *(pa.array(x, pa.binary()) for x in columns.values())],
                                      ["block", *columns])


def _word_counts(docs: DataFrame, text: str, learn: Column, blocks: int) -> DataFrame:
    """Per restaurant: the words hashed to it, how often they occur, and the frequent ones among them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column("_text"), PIECE_BYTES):
                ordered = np.sort(_tokens(texts)[0])
                at = _runs(ordered)
                words, n = ordered[at], np.diff(np.append(at, len(ordered)))
                block = (words % np.uint64(CONTEXTS)).astype(np.int64) % blocks
                order = np.argsort(block, kind="stable")
                cuts = np.append(_runs(block[order]), len(order))
                parts = [order[a:b] for a, b in zip(cuts, cuts[1:])]
                yield _packed({"words": [words[p].tobytes() for p in parts], "n": [n[p].astype(np.int64).tobytes() for p in parts]},
                              block[[p[0] for p in parts]])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = [], []
        for batch in batches:
            words += [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column("words")]
            n += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column("n")]
            if len(words) > 500:
                words, n = ([x] for x in merged(np.concatenate(words), np.concatenate(n)))
        if words:
            word, n = merged(np.concatenate(words), np.concatenate(n))
            context = (word % np.uint64(CONTEXTS)).astype(np.int64)
            often = n * FREQUENT_SHARE >= n.sum()
            found, place = np.unique(context, return_inverse=True)
            sums, size = np.bincount(place, n), np.bincount(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([found, context[often]])), pa.array(np.concatenate([sums, n[often]]).astype(np.int64)),
                 pa.array(np.concatenate([size, np.zeros(often.sum(), np.int64)])),
                 pa.array([None] * len(found) + signed(word[often]).tolist(), pa.int64())], ["context", "n", "words", "word"])

    def merged(words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(words)
        at = _runs(words[order])
        return words[order][at], np.add.reduceat(n[order], at)

    counts = docs.where(learn).select(F.col(text).alias("_text")).mapInArrow(count, "block int, words binary, n binary")
    return counts.repartition(blocks, "block").mapInArrow(total, "context bigint, n bigint, words bigint, word bigint")


def _frequent_place(frequent: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word among the ordered frequent words, and whether it is one."""
    if not len(frequent):
        return np.zeros(len(words), int), np.zeros(len(words), bool)
    place = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return place, frequent[place] == words


def _dealt(docs: DataFrame, text: str, learn: Column, row: Column, frequent: np.ndarray, blocks: int) -> DataFrame:
    """One row per block: its words, and for each occurrence the context and text."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_pieces(batch.column("_text"), PIECE_BYTES):
                word, context, text_ = _tokens(texts)
                rows = batch.column("_row").slice(texts.first_row, len(texts)).to_numpy()
                learned = batch.column("_learn").slice(texts.first_row, len(texts)).to_numpy(zero_copy_only=False)
                # Texts to learn from come first in their piece, so one number tells them apart.
                listed = np.argsort(~learned, kind="stable")
                place = np.empty(len(texts), np.uint32)
                place[listed] = np.arange(len(texts))
                lengths = np.bincount(text_, minlength=len(texts))[listed].astype(np.int32)
                text_ = place[text_]
                order = np.argsort(text_, kind="stable")
                order = order[np.argsort(word[order], kind="stable")]
                word, context, text_ = word[order], context[order], text_[order]
                at = _runs(word)
                size = np.diff(np.append(at, len(word)))
                block = np.repeat((mixed(word[at]) % np.uint64(blocks)).astype(np.int64), size)
                by_context = np.repeat(_frequent_place(frequent, word[at])[1], size)
                block[by_context] = (mixed(word[by_context] + context[by_context]) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                cuts = np.append(_runs(block[order]), len(order))
                name = mixed(rows[listed].view(np.uint64) + np.arange(len(texts), dtype=np.uint64)).sum(dtype=np.uint64)
                piece = np.array([name.view(np.int64), len(texts), learned.sum()], np.int64).tobytes()
                columns: dict[str, list[bytes]] = {k: [] for k in PARTS}
                for a, b in zip(cuts, cuts[1:]):
                    part = order[a:b]
                    at = _runs(word[part])
                    columns["words"].append(word[part][at].tobytes())
                    columns["sizes"].append(np.diff(np.append(at, len(part))).astype(np.int32).tobytes())
                    columns["contexts"].append(_squeezed(context[part]))
                    columns["texts"].append(_squeezed(np.diff(text_[part], prepend=np.uint32(0))))
                    columns["piece"].append(piece)
                    columns["rows"].append(b"")
                    columns["lengths"].append(b"")
                home = int(name % np.uint64(len(cuts) - 1))
                columns["rows"][home], columns["lengths"][home] = rows[listed].tobytes(), lengths.tobytes()
                yield _packed(columns, block[order[cuts[:-1]]])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[list[bytes]]] = {}
        for batch in batches:
            for i, block in enumerate(batch.column("block").to_pylist()):
                held.setdefault(block, []).append([batch.column(c)[i].as_py() for c in PARTS])
        for block in list(held):
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.list_(pa.binary())) for x in zip(*held.pop(block))], PARTS)

    chosen = docs.select(F.col(text).alias("_text"), row.alias("_row"), learn.alias("_learn"))
    return (chosen.mapInArrow(deal, "block int, " + ", ".join(f"{x} binary" for x in PARTS)).repartition(blocks, "block")
            .mapInArrow(gather, ", ".join(f"{x} array<binary>" for x in PARTS)))


class _Block:
    """All occurrences of a block's words, and the seating of those the model learns from."""

    def __init__(self, batch: pa.RecordBatch, i: int):
        parts = {c: batch.column(c)[i].as_py() for c in batch.schema.names}

        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(parts[name]), kind)

        words = np.repeat(joined("words", np.uint64), joined("sizes", np.int32))
        context = np.concatenate([_restored(x, np.uint16) for x in parts["contexts"]])
        pieces = [np.frombuffer(x, np.int64).tolist() for x in parts["piece"]]
        texts = [np.cumsum(_restored(x, np.uint32), dtype=np.uint32) for x in parts["texts"]]
        learned = np.concatenate([x < n_learned for x, (_, _, n_learned) in zip(texts, pieces)])
        self.pieces = [(name, n, x) for x, (name, n, _) in zip(texts, pieces)]
        self.keys = [(name, rows, lengths) for (name, _, _), rows, lengths in zip(pieces, parts["rows"], parts["lengths"]) if rows]
        self.words, self.word = np.unique(words, return_inverse=True)
        self.pairs, self.pair = np.unique(self.word * CONTEXTS + context, return_inverse=True)
        self.count = np.bincount(self.pair[learned], minlength=len(self.pairs))
        self.pair_word, self.pair_context = self.pairs // CONTEXTS, self.pairs % CONTEXTS


class _Seating:
    """Gibbs sampler over the tables of a block's (context, word) pairs.

    A step empties a pair's tables and seats its customers one after another: after ``i`` customers at
    ``t`` tables the next one opens a table with weight ``a`` (the restaurant's strength times the
    parent's probability) against ``i - discount * t``. The normalisers of these steps differ from
    those of the seating's true conditional, which a Metropolis test on their product corrects (taken
    with the weights of its own sweep, which change little from one to the next). From
    the 64th customer on, customers are seated in groups that grow with the number seated, so a
    pair's cost grows with the logarithm of its count.
    """

    def __init__(self, block: _Block, totals: Totals, seed: int, discount: float, strength: float,
                 parent_discount: float, parent_strength: float):
        self.block, self.totals, self.random = block, totals, np.random.default_rng(seed)
        self.discount, self.strength = discount, strength
        self.parent_discount, self.parent_strength = parent_discount, parent_strength
        self.tables = np.minimum(block.count, 1).astype(np.int64)
        self.weight = np.full(len(block.count), -np.inf)
        self.place, self.is_frequent = _frequent_place(totals.frequent, block.words)

    def parent(self) -> np.ndarray:
        """The parent restaurant's probability of each of the block's words."""
        customers = np.bincount(self.block.pair_word, self.tables, len(self.block.words))
        if len(self.totals.frequent):
            customers = np.where(self.is_frequent, self.totals.frequent_tables[self.place], customers)
        spare = self.parent_strength + self.parent_discount * self.totals.vocabulary
        known = np.maximum(customers - self.parent_discount, 0)
        return (known + spare / (self.totals.vocabulary + 1)) / (self.totals.parent_customers + self.parent_strength)

    def sweep(self) -> None:
        count, parent = self.block.count, self.parent()
        open_ = np.flatnonzero(count > 1)
        context = self.block.pair_context[open_]
        a = ((self.strength + self.discount * self.totals.tables[context]) * parent[self.block.pair_word[open_]])
        order = np.argsort(-count[open_], kind="stable")
        open_, a = open_[order], a[order]
        size, tables, weight = count[open_], np.ones(len(open_), np.int64), np.zeros(len(open_))
        seated, left = 1, len(open_)
        while left:
            group = max(1, seated // 32)
            now = np.minimum(group, size[:left] - seated)
            norm = a[:left] + seated + (now - 1) / 2 - self.discount * tables[:left]
            share = np.minimum(a[:left] / norm, 1)
            weight[:left] += now * np.log(norm)
            tables[:left] += (self.random.random(left) < share if group == 1 else self.random.binomial(now, share))
            seated += group
            left = int(np.searchsorted(-size, -seated, "left"))
        take = np.log(self.random.random(len(open_))) < weight - self.weight[open_]
        self.tables[open_[take]], self.weight[open_[take]] = tables[take], weight[take]

    def probabilities(self) -> np.ndarray:
        """The model's probability of each pair's word in its context."""
        context = self.block.pair_context
        tables = self.totals.tables[context]
        own = np.maximum(self.block.count - self.discount * self.tables, 0)
        return ((own + (self.strength + self.discount * tables) * self.parent()[self.block.pair_word])
                / (self.totals.customers[context] + self.strength))


def text_scores(docs: DataFrame, text: str = "text", key: str = "doc_id", held_out: Column | None = None,
                discount: float = 0.8, strength: float = 1.0, parent_discount: float = 0.5, parent_strength: float = 10.0,
                burn_in: int = 3, samples: int = 4, seed: int = 7) -> DataFrame:
    """One row per document: token counts and log10 probabilities under the model and a word-count baseline.

    The model learns from the documents outside ``held_out`` (by default a fifth, by the key's
    checksum) and scores all of them. Words are lower-cased (A-Z); each text ends with one further
    token. A document's perplexity is ``10 ** (-score / n_tokens)``. NULL texts count as empty.
    Repeated rows are learned from and scored alike; an empty table gives no rows.
    """
    if held_out is None:
        held_out = F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 1
    held_out = F.coalesce(held_out, F.lit(False))
    spark, row = docs.sparkSession, F.xxhash64(key, text)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // (6 * BLOCK_WORDS))
    counts = materialize(_word_counts(docs, text, ~held_out, blocks), "word-counts")
    # At most CONTEXTS rows, and fewer than FREQUENT_SHARE words above their share of all tokens.
    by_context = counts.where("word IS NULL").groupBy("context").agg(F.sum("n"), F.sum("words")).collect()
    tokens, vocabulary = sum(r[1] for r in by_context), sum(r[2] for r in by_context)
    often = counts.where(F.col("word").isNotNull() & (F.col("n") * FREQUENT_SHARE >= tokens)).select("word", "n").collect()
    frequent = np.array([r[0] for r in often], np.int64).view(np.uint64)
    order = np.argsort(frequent)
    customers = np.zeros(CONTEXTS)
    end = int(END % np.uint64(CONTEXTS))
    for context, n, _ in by_context:
        customers[context] += n
    learned = docs.where(~held_out).count()
    customers[end] -= learned  # nothing follows an end
    customers[START] += learned
    totals = Totals(tokens, vocabulary, customers, customers ** discount, frequent[order],
                    np.array([r[1] for r in often], float)[order], np.array([r[1] for r in often], float)[order] ** discount,
                    float(tokens) ** discount)
    stored = materialize(_dealt(docs, text, ~held_out, row, totals.frequent, blocks), "word-blocks")
    settings = (discount, strength, parent_discount, parent_strength)

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = first.value
        for batch in batches:
            for i in range(len(batch)):
                block = _Block(batch, i)
                seating = _Seating(block, known, seed + int(block.words[0] % np.uint64(1 << 32)), *settings)
                for _ in range(burn_in):
                    seating.sweep()
                tables = np.bincount(block.pair_context, seating.tables, CONTEXTS).astype(np.int64)
                used = np.flatnonzero(tables)
                by_word = np.bincount(block.pair_word, seating.tables, len(block.words)).astype(np.int64)
                often = np.flatnonzero(seating.is_frequent)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.zeros(len(used), np.int32), np.ones(len(often), np.int32)])),
                     pa.array(np.concatenate([used, seating.place[often]])),
                     pa.array(np.concatenate([tables[used], by_word[often]]))], ["kind", "place", "tables"])

    first = spark.sparkContext.broadcast(totals)
    seated = stored.mapInArrow(seat, "kind int, place bigint, tables bigint").groupBy("kind", "place").agg(F.sum("tables"))
    tables, frequent_tables = np.zeros(CONTEXTS), np.zeros(len(totals.frequent))
    for kind, place, n in seated.collect():  # at most CONTEXTS + FREQUENT_SHARE rows
        (frequent_tables if kind else tables)[place] = n
    second = spark.sparkContext.broadcast(Totals(tokens, vocabulary, customers, tables, totals.frequent,
                                                 totals.frequent_counts, frequent_tables, float(tables.sum())))

    def sent(held: dict[int, np.ndarray], keys: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
        """Partial sums per piece, and the keys and lengths of the texts in some pieces."""
        names = np.array([*held, *(k[0] for k in keys)], np.int64)
        return pa.RecordBatch.from_arrays([pa.array(names), *(pa.array(x, pa.binary()) for x in (
            [*(_squeezed(x[0].astype(np.uint32)) for x in held.values()), *(None for _ in keys)],
            [*(x[1:].astype(np.float32).tobytes() for x in held.values()), *(None for _ in keys)],
            [*(None for _ in held), *(k[1] for k in keys)], [*(None for _ in held), *(k[2] for k in keys)]))],
            ["piece", "unknown", "scores", "rows", "lengths"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, n_held = second.value, {}, 0
        for batch in batches:
            for i in range(len(batch)):
                block = _Block(batch, i)
                seating = _Seating(block, known, seed + int(block.words[0] % np.uint64(1 << 32)), *settings)
                for _ in range(burn_in):
                    seating.sweep()
                mean = np.zeros(len(block.pairs))
                for _ in range(samples):
                    seating.sweep()
                    mean += seating.probabilities() / samples
                uses = np.bincount(block.pair_word, block.count, len(block.words))
                if len(known.frequent):
                    uses = np.where(seating.is_frequent, known.frequent_counts[seating.place], uses)
                base = np.log10((uses + 0.5) / (known.tokens + 0.5 * (known.vocabulary + 1)))
                values, at = ((uses == 0)[block.word], base[block.word], np.log10(mean)[block.pair]), 0
                for name, n, texts in block.pieces:
                    if name not in held:
                        held[name], n_held = np.zeros((3, n)), n_held + n
                    for sums, x in zip(held[name], values):
                        sums += np.bincount(texts, x[at:at + len(texts)], n)
                    at += len(texts)
                if block.keys:
                    yield sent({}, block.keys)
                if n_held > HELD_TEXTS:
                    yield sent(held, [])
                    held, n_held = {}, 0
        if held:
            yield sent(held, [])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        keys: dict[int, tuple[bytes, bytes, int]] = {}
        for batch in batches:
            for name, unknown, scores, rows, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                if rows is not None:
                    keys[name] = rows, lengths, keys.get(name, (b"", b"", 0))[2] + 1
                    continue
                part = np.concatenate([_restored(unknown, np.uint32)[None], np.frombuffer(scores, np.float32).reshape(2, -1)])
                sums[name] = sums[name] + part if name in sums else part.astype(float)
        for name, (rows, lengths, copies) in keys.items():
            length, (unknown, base, model) = np.frombuffer(lengths, np.int32).astype(np.int64) * copies, sums[name]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(rows, np.int64)), pa.array(length), pa.array(length - unknown.astype(np.int64)),
                 pa.array(base), pa.array(model)], ["_row", "n_tokens", "n_known", "base_score", "score"])

    tasks = max(2 * spark.sparkContext.defaultParallelism, blocks // TASK_BLOCKS)
    sums = (stored.coalesce(tasks).mapInArrow(score, "piece bigint, unknown binary, scores binary, rows binary, lengths binary")
            .repartition(blocks, "piece")
            .mapInArrow(total, "_row bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]))
    rows = docs.select(key, held_out.alias("held_out"), row.alias("_row"))
    copies = rows.groupBy("_row").agg(F.count("*").alias("_copies"))
    return (rows.join(sums.join(copies, "_row"), "_row")
            .select(key, "held_out", *[(F.col(c) / F.col("_copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    *[(F.col(c) / F.col("_copies")).alias(c) for c in ("base_score", "score")]))
