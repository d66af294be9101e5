"""Subword ids, spelling variants and periodic runs against other versions of the same, on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm import spelling
from tessera.llm.periodic_runs import CommonExtensions, find_runs, periodic_runs, run_report
from tessera.llm.spelling import spelling_variants
from tessera.llm.subwords import LONG, Vocabulary, subword_digests, subword_ids
from tessera.llm.words import text_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, ids string, word string, n long, runs string, _text string, _key string"
# Made-up odd texts: empty, spaces, control characters, unknown characters, special strings, very long words.
ODD = ["", None, " ", "  a   b ", "▁▁ x▁", "\n\t\x00", "</s> <0x0A> <unk>", "😀😀 你好", "é 　 ﻿", "A" * 3000, "ab" * 2000,
       "the the the the the the", "one two " * 50, "naïve Ünder naïve"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, *[None] * 6) for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "a null key", *[None] * 6)], SCHEMA).cache()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_ids_and_decoded_text_equal_the_library(docs):
    library = SentencePieceProcessor(model_file=MODEL)
    rows = subword_ids(docs).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == sorted([*range(len(ODD)), 3, 3])
    for row in rows:
        text = "a null key" if row.doc_id is None else ODD[row.doc_id] or ""
        theirs = library.encode(text, add_eos=True)
        assert (row.ids, row.decoded) == (theirs, library.decode(theirs))
    digests = {r.doc_id: r for r in subword_digests(docs).collect()}
    ids = library.encode(ODD[7], add_eos=True)
    assert tuple(digests[7]) == (7, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert subword_ids(docs.where("doc_id < 0")).count() == 0


def test_both_agendas_merge_alike_and_as_the_library():
    vocabulary, choose = Vocabulary(MODEL), random.Random(3)
    parts = ["the", "in", "  ", " ", "ß", "▁", "\n", "12", "é", "world", ".", "ing", "你", "x"]
    for _ in range(3000):
        text = "".join(choose.choices(parts, k=choose.randrange(12)))
        ids = vocabulary.library.encode(text)
        assert vocabulary.encode(text) == (np.array(ids, np.int32).tobytes(), vocabulary.library.decode(ids))
        assert vocabulary.merge_short(text) == vocabulary.merge_long(text)
    assert len(ODD[9]) > LONG
    vocabulary.check()


def test_words_of_known_parts_are_joined_without_encoding_or_decoding_again(monkeypatch):
    vocabulary = Vocabulary(MODEL)
    vocabulary.encode("qwerty a你")
    monkeypatch.setattr(vocabulary, "merge_short", None)
    monkeypatch.setattr(vocabulary, "decode", None)
    ids = vocabulary.library.encode("qwerty你")
    assert vocabulary.encode("qwerty你") == (np.array(ids, np.int32).tobytes(), "qwerty你")
    vocabulary.check()


def encode_together(vocabulary: Vocabulary, texts: list[str]) -> list[tuple[list[int], str]]:
    piece, = text_pieces(pa.array([vocabulary.library.normalize(text) for text in texts]))
    ids, ends, decoded = vocabulary.encode_all(piece)
    vocabulary.check()
    return list(zip([x.tolist() for x in np.split(ids, ends)[:-1]], decoded.to_pylist(), strict=True))


def test_new_words_of_many_texts_are_merged_together(monkeypatch):
    vocabulary, choose = Vocabulary(MODEL), random.Random(4)
    monkeypatch.setattr(vocabulary, "encode_part", None)  # encodes one part of one word
    parts = ["the", "in", "  ", " ", " ", "ß", "▁", "\n", "12", "é", "world", ".", "ing", "你", "😀", "x"]
    texts = ["".join(choose.choices(parts, k=choose.randrange(12))) for _ in range(3000)]
    for some in (texts, ["", ""], ["plain"], ["", " ", "a"]):
        ids = vocabulary.library.encode(some)
        assert encode_together(vocabulary, some) == list(zip(ids, vocabulary.library.decode(ids)))


def test_common_words_stay_when_others_are_forgotten():
    vocabulary = Vocabulary(MODEL)
    for text in ("common first", "common second"):
        encode_together(vocabulary, [text])
    vocabulary.forget()
    assert set(vocabulary) == {"common"}


def test_texts_without_words_and_without_end_have_no_ids(spark):
    docs = spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, subword_ids(docs, end=False).collect())) == [(1, [], ""), (2, [], "")]


def test_forgetting_words_changes_no_result(docs):
    assert sorted(map(str, subword_ids(docs, remembered=1).collect())) == sorted(map(str, subword_ids(docs).collect()))


def test_a_difference_from_the_library_stops_the_job():
    vocabulary = Vocabulary(MODEL)
    vocabulary.ranks["qz"] = float("-inf")  # a piece that the library does not know
    vocabulary.ids["qz"] = 300
    vocabulary.bytes_of[300] = b"qz"
    vocabulary.encode("qz")
    with pytest.raises(ValueError, match="qz"):
        vocabulary.check()


def brute_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((*place, period) for place, period in found.items())


def test_runs_equal_brute_force():
    choose, n = random.Random(5), 0
    for _ in range(150):
        texts = []
        for _ in range(choose.randrange(6)):
            words: list[int] = []
            while len(words) < choose.randrange(150):
                unit = choose.choices(range(3), k=choose.randrange(1, 12))
                words += (unit * 9)[:choose.randrange(1, 9 * len(unit))]
            texts.append(words)
        found = list(zip(*(x.tolist() for x in find_runs([np.array(w, np.uint64) for w in texts]))))
        assert found == [(i, *run) for i, words in enumerate(texts) for run in brute_runs(words)]
        n += len(found)
    assert n > 100


def test_common_extensions_equal_brute_force():
    choose = random.Random(8)
    symbols = [*choose.choices(range(2), k=60), *[0, 1, 1] * 50, *choose.choices(range(2), k=60), *[0, 1, 1] * 40, 9]
    a, b = np.array([(i, j) for i in range(0, len(symbols), 3) for j in range(len(symbols)) if i != j]).T
    found = CommonExtensions(np.array(symbols))(a, b)
    for i, j, common in zip(a[::17].tolist(), b[::17].tolist(), found[::17].tolist()):
        assert symbols[i:i + common] == symbols[j:j + common] and symbols[i + common:i + common + 1] != symbols[j + common:j + common + 1]


def test_collapsed_texts_and_report(docs, spark):
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert rows[11].collapsed == "the" and rows[12].collapsed == "one two" and rows[3].collapsed == "a b"
    assert (rows[0].runs, rows[0].collapsed, rows[1].runs, rows[1].collapsed) == ([], "", [], "")
    text = "x  " + "a b " * 5 + "c\n" + "d " * 20 + "e"
    report = run_report(spark.createDataFrame([(1, text), (2, "d " * 8 + "c " + "e " * 8)], "doc_id long, text string")).collect()
    lines = "1,10,2\n12,20,1\n"
    assert tuple(report[0]) == (1, 2, 12, 20, 1, 20_000, sha(lines), sha("x a b c d e"))
    assert tuple(report[1])[:6] == (2, 2, 0, 8, 1, 8000)  # the first of two equals
    assert run_report(docs).count() == len(ODD) + 3
    assert periodic_runs(docs.where("doc_id < 0")).count() == 0


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 12)  # many cells, so that near words lie in different ones
    choose, bases = random.Random(2), ["kettle", "ketttle", "settler", "bottles", "Bottle", "naïveté", "ttekle", "aaaaaaaa"]
    words = []
    for _ in range(500):
        word = choose.choice(bases)
        for _ in range(choose.randrange(4)):
            place = choose.randrange(len(word))
            word = word[:place] + choose.choice(["", "t", "s", "é", word[place] * 2]) + word[place + 1:]
        words += [word] * choose.randrange(1, 9)
    docs = spark.createDataFrame([(i, " 7-".join(words[i::20]), 0) for i in range(20)] + [(None, None, 0), (5, "", 0)], "doc_id long, text string, n int")
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words)
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, links = {}, {}
    for word, n in counts.items():
        links[word] = [x for x in counts if near(word, x)]
        best = min(links[word], key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * n:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(links[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
    assert {tuple(r) for r in spelling_variants(docs).collect()} == expected
    assert len(form) > 50 and any(form.get(x) in form for x in form)
    assert spelling_variants(docs.where("doc_id < 0")).count() == 0


def test_cells_cover_all_words_once():
    counts = spelling.letter_counts(["".join(random.Random(i).choices("abcdé", k=6)) for i in range(300)])
    low, high = np.zeros(spelling.DIMENSIONS, np.int32), np.full(spelling.DIMENSIONS, 99, np.int32)
    tree = spelling.grow(counts[:100], 10, low, high)
    homes = Counter()
    for leaf, reached in spelling.leaves_in_reach(tree, counts, 1):
        homes.update(reached[((counts[reached] >= leaf.low) & (counts[reached] <= leaf.high)).all(1)].tolist())
    assert set(homes.values()) == {1} and len(homes) == 300
