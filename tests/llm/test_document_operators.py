"""Operators over documents against plain Python versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.components import component_labels
from tessera.llm.fingerprints import near_duplicates, near_links, one_per_group
from tessera.llm.language_model import text_scores
from tessera.llm.line_frequency import accepted_documents, quality_verdicts
from tessera.llm.personal_data import _pattern_places, format_matches, personal_data
from tessera.llm.phrase_index import benchmark_overlap, clean_documents
from tessera.llm.site_spread import without_boilerplate
from tessera.llm.source_mix import mix_plan, mixed_sources
from tessera.llm.text_quality import lowest_hashes, quality_scores

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, _extra string"
_random = random.Random(5)
WORDS = ["".join(_random.choice("abcdefghiéß") for _ in range(_random.randint(2, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    chosen = random.Random(seed)
    return "".join(chosen.choice(WORDS) + chosen.choice(["  ", " ", " ", " ", ".\n"]) for _ in range(n))


# Made-up documents: prose, copies, near copies, repetition, empty texts, a long one.
TEXTS = [*(prose(60, i) for i in range(30)), prose(60, 1), prose(60, 1) + " more", "same words here " * 20, "", None, " \n\t ",
         "one", "One", "two words", prose(5000, 99), "a\na\n\nb\na", "A" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 7 == 3 else f"s{i % 4}", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_measures(docs, nothing):
    for row in quality_verdicts(docs).collect():
        text = TEXTS[row.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        hit = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(hit))
        assert row.base_failed == (len(words) < 10 or 5 * len(hit) > len(words))
    assert quality_verdicts(nothing).count() == 0


def test_furniture_depletes_a_document_and_copies_do_not(spark):
    notice = "This notice stands on every page of the site and says nothing at all"
    rows = [(i, f"{notice}\n{prose(40, i)}", "s", "") for i in range(30)] + [(100, notice, "s", "")]
    rows += [(200 + i, prose(40, 7), "s", "") for i in range(60)]
    kept = {r.doc_id for r in accepted_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {r[0] for r in rows} - {100}


def test_a_menu_of_several_lines_is_furniture(spark):
    menu = "Home and latest news\nAll our opening hours\nWrite to the editors\nTerms of use and privacy"
    rows = [(i, f"{menu}\n{prose(40, i)}", "s", "") for i in range(30)] + [(100, menu, "s", "")]
    rows += [(200 + i, f"{menu}\n{prose(40, 99)}", "s", "") for i in range(90)]
    kept = {r.doc_id for r in accepted_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {r[0] for r in rows} - {100}


def test_of_depleted_pages_one_is_kept(spark):
    menu = "\n".join(" ".join(WORDS[i:i + 9]) for i in range(0, 342, 9))
    rows = [(i, f"{menu}\n{prose(15, i)}", "s", "") for i in range(60)] + [(99, prose(40, 99), "s", "")]
    verdicts = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sum(verdicts[i].kept for i in range(60)) == 1 and verdicts[99].kept
    assert all(r.kept or r.left_words == 15 for r in verdicts.values())


@pytest.mark.parametrize("own_words", [4, 11, 14, 60])
def test_a_menu_is_cut_however_little_else_a_page_holds(spark, own_words):
    menu = "\n".join(" ".join(WORDS[i:i + 6]) for i in range(0, 36, 6))
    rows = [(i, f"{menu}\n{' '.join(prose(own_words, i).split())}", f"s{i % 20}", "") for i in range(100)]
    got = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = [i for i, text, *_ in rows if got[i] == text]
    assert len(whole) <= 1
    assert all(got[i] == text.removeprefix(f"{menu}\n") for i, text, *_ in rows if i not in whole)


def test_boilerplate_is_cut_and_other_text_unchanged(spark, docs):
    notice = "All rights are reserved"
    rows = [(i, f"{prose(30, i)}\n{notice}\n{prose(9, i + 50)}", f"s{i % 8}", "") for i in range(16)]
    rows += [(50 + i, f"{prose(30, 3)}\n\nend", f"s{i}", "") for i in range(8)] + [(90, None, None, None)]
    got = {r.doc_id: r for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert got[doc_id].text == (text.replace(f"{notice}\n", "") if text else None)
        assert got[doc_id].n_removed_lines == (doc_id < 16)
    assert {r.doc_id: r.text for r in without_boilerplate(docs).collect()} == dict(enumerate(TEXTS))


def test_boilerplate_blocks_are_cut_and_a_copied_article_survives(spark):
    block = "All rights are reserved\nPlease read our terms\nWrite to the editors"
    article = "\n".join(" ".join(WORDS[i:i + 12]) for i in range(0, 120, 12))
    texts = [f"{prose(30, i)}\n{block}" for i in range(16)] + [f"{prose(30, 3)} copied\n{block}"] * 60
    footers = [f"printed by paper {i}" for i in range(20)]
    rows = [(i, text, f"s{i % 8}", "") for i, text in enumerate(texts + [f"{article}\n{x}" for x in footers])]
    got = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(76)] == [text.removesuffix(f"\n{block}") for text in texts]
    whole = [i for i in range(20) if got[76 + i] == f"{article}\n{footers[i]}"]
    assert len(whole) == 1 and all(got[76 + i] == footers[i] for i in range(20) if i not in whole)


def test_exact_and_edited_copies_of_an_article_stay_whole(spark):
    article = [" ".join(WORDS[i:i + 12]) for i in range(0, 240, 12)]
    edited = ["\n".join([*article[:i], f"edited {i}", *article[i + 1:]]) for i in range(0, 20, 2)]
    rows = [(i, text, f"s{i % 8}", "") for i, text in enumerate(["\n".join(article)] * 20 + edited)]
    got = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text for i, text, *_ in rows}


def test_short_boilerplate_lines_are_cut(spark):
    rows = [(i, f"Log in\n{prose(30, i)}\n\n版权所有", f"s{i % 8}", "") for i in range(16)]
    got = {r.doc_id: r.text for r in without_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: f"{prose(30, i)}\n" for i in range(16)}


def fingerprint(text: str | None) -> int:
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(docs, nothing):
    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    rows = near_duplicates(docs).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {
        (i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert sorted(r.doc_id for r in one_per_group(docs.unionAll(docs)).collect()) == sorted(set(group))
    assert near_duplicates(nothing).count() == 0


def test_crowded_bands_lose_no_link(spark):
    values = [(v,) for v in {random.Random(i).getrandbits(8) << 20 for i in range(120)}]
    prints = spark.createDataFrame(values, "fingerprint long")
    whole, cut = ({tuple(r) for r in component_labels(near_links(prints, 2, limit)).collect()} for limit in (10_000, 10))
    assert whole == cut and whole


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (100, 90)], "a long, b long")
    assert {tuple(r) for r in component_labels(links).collect()} == {(i, 0) for i in range(41)} | {(100, 90), (90, 90)}


def test_benchmark_overlap(spark, docs, nothing):
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passage = " ".join(token.findall(TEXTS[5])[3:30]).replace("a", "A")
    items = spark.createDataFrame([(1, passage), (12, "Two, words!"), (3, None), (4, "")], "item_id long, text string")
    windows = {}
    for row in items.collect():
        words = token.findall(lowered(row.text))
        for i in range(len(words) - min(13, len(words)) + 1) if words else ():
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(row.item_id))
    for row in benchmark_overlap(docs, items).collect():
        words, hit, found = token.findall(lowered(TEXTS[row.doc_id])), set(), set()
        for window, names in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= names
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(found))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    assert 5 not in {r.doc_id for r in clean_documents(docs, items).collect()}
    assert benchmark_overlap(nothing, items).count() == 0


def test_near_match_with_an_added_word(spark):
    words = WORDS[:13]
    docs = spark.createDataFrame([(1, " ".join([*words[:6], "extra", *words[6:]]))], "doc_id long, text string")
    row = benchmark_overlap(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).first()
    assert (row.n_hit, row.n_items, row.n_near_items) == (0, 0, 1)


@pytest.mark.parametrize("weights", [
    {"a": 5.0, "b": 3.1, "c": 1.0, "d": 0.01}, {"big": 9.5, **{f"s{i}": 1 for i in range(19)}},
    {"big": 249.5, **{f"s{i}": 1 for i in range(499)}}, {f"s{i}": (i + 1) ** 0.5 for i in range(30)}])
def test_every_prefix_of_a_mixture_is_within_one_block(weights):
    total = sum(weights.values())
    plan = mix_plan({s: int(20_000 * w / total) + 2 for s, w in weights.items()}, weights)
    order = sorted((slot, s) for s, slots in plan.items() for slot in slots)
    assert [slot for slot, _ in order] == list(range(len(order)))
    done = dict.fromkeys(weights, 0)
    for slot, source in order[:20_000]:
        # Shares only move down between a source's blocks, so these two places are the extremes.
        assert done[source] - (slot * weights[source] / total) > -1
        done[source] += 1
        assert done[source] - ((slot + 1) * weights[source] / total) < 1
    assert all(abs(n - 20_000 * weights[s] / total) < 1 for s, n in done.items())


def test_sources_without_weight_come_last():
    assert {s: list(x) for s, x in mix_plan({"a": 2, "b": 2, "c": 0}, {"a": 0, "b": 1, "c": 1}).items()} == {
        "a": [2, 3], "b": [0, 1], "c": []}


def test_mixture_keeps_every_row(docs, nothing):
    rows = mixed_sources(docs.unionAll(docs), {"s0": 3, "s1": 1}, block_rows=2).collect()
    assert Counter(r.doc_id for r in rows) == {i: 2 for i in range(len(TEXTS))}
    slots = {}
    for row in rows:
        slots.setdefault(row.mix_slot, []).append(row.source)
    assert sorted(slots) == list(range(len(slots)))
    assert all(len(x) <= 2 and len(set(x)) == 1 for x in slots.values())
    assert mixed_sources(nothing).count() == 0


def test_identifiers_by_format_and_context(spark):
    # Made-up identifiers, among them broken ones.
    rows = [(i, f"please call me +1 (017) 555-77{i:02d} today") for i in range(10)]
    rows += [(100, "you can call me 555-771-2234 now"), (101, "the 555-771-2234 cat"), (102, None),
             (103, "é a@b.c_d@e.f 1.2.3.4.5 256.1.1.1; 4111 1111-1111 1111, 4111111111111112")]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].spans == "phone:15:32" and got[100].spans == "phone:16:28"
    assert got[101].spans == got[102].spans == ""
    assert got[103].spans == "email:2:7,email:7:13,ip:14:21,card:35:54"
    assert got[103].base_sha256 == hashlib.sha256(got[103].spans.encode()).hexdigest()


def test_found_identifiers_reveal_further_contexts(spark):
    # Made-up numbers.
    numbers = [f"555-771-22{i:02d}" for i in range(5)]
    texts = [f"please call me +1 (017) 555-77{i:02d} today" for i in range(10)]
    texts += [f"you can call me {n} now" for n in numbers] + [f"or ring us {n} now" for n in numbers]
    texts += ["or ring us 555-883-1234 now", "then text them 555-883-1234"]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [got[i] for i in (10, 15, 20, 21)] == ["phone:16:28", "phone:11:23", "phone:11:23", ""]


def test_words_common_in_other_texts_reveal_nothing(spark):
    # Made-up numbers.
    texts = [f"x{i} and +1 (017) 555-77{i:02d}" for i in range(10)] + ["parts y and 555-771-2234"] + ["bread and butter"] * 20
    got = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id = 10").first()
    assert got.spans == ""


def test_pattern_places_are_counted_over_all_texts(spark):
    texts = [f"{prose(80, i)} Call me\nor call me" for i in range(20)] + [None, ""]
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    patterns = {"me", "call me", "or", *WORDS[:50], "not there"}
    got = _pattern_places(docs, "text", spark.createDataFrame([(p,) for p in sorted(patterns)], "pattern string"))
    counts = Counter()
    for words in (x.lower().split() for x in texts if x):
        counts.update(words + [" ".join(pair) for pair in zip(words, words[1:])])
    assert {r.pattern: r.places for r in got.collect()} == {p: counts[p] for p in patterns if counts[p]}


def test_a_word_cut_by_the_reach_is_no_pattern(spark):
    text = f"{'x' * 80} me 192.168.0.1 and then {'y' * 80} 10.0.0.1"
    found = format_matches(spark.createDataFrame([(text,)], "text string"), "text", F.lit(1)).where("kind = 'ip'")
    assert [r.before.split() for r in found.orderBy("start").collect()] == [["me"], []]


def test_quality_model_on_held_out_texts(spark):
    rows = [(i, prose(40, i) if i % 3 else prose(40, i).replace(" ", " | "), "s", "") for i in range(600)] + [(999, None, "s", "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, None)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, SCHEMA)
    scored = quality_scores(docs, labels).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held) > 0.95 * len(held) > 50
    assert {r.score for r in quality_scores(docs, labels.where("doc_id < 0")).collect()} == {0.5}


def test_language_scores(docs, nothing):
    held = F.col("doc_id") % 5 == 1
    rows = text_scores(docs, held_out=held).collect()
    tokens = [WORD.findall(lowered(t)) + ["\n"] for t in TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(counts.values())
    assert len(rows) == len(TEXTS)
    for row in rows:
        words = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row.base_score == pytest.approx(base, rel=1e-5)
        assert row.score < 0
    assert text_scores(nothing).count() == 0


def test_extra_columns_may_have_any_name(spark):
    taken = ["n", "_slots", "_source", "text_key", "_text", "_row", "_key", "_cut", "_print", "line", "host", "fingerprint", "count", "_hash"]
    rows = [(i, f"{prose(40, i % 20)}\nAll rights are reserved", f"s{i % 6}", *[f"{c}{i}" for c in taken]) for i in range(30)]
    columns = ["doc_id", "text", "source", *taken]
    docs = spark.createDataFrame(rows, columns)
    items = spark.createDataFrame([("q", prose(40, 3))], "item_id string, text string")
    found = {"mixture": mixed_sources(docs), "lines": without_boilerplate(docs), "groups": one_per_group(docs),
             "tests": clean_documents(docs, items), "rules": accepted_documents(docs)}
    added = {"mixture": ["mix_slot"], "lines": ["n_removed_lines"]}
    kept = {"mixture": 30, "lines": 30, "groups": 20, "tests": 28, "rules": 30}
    for name, df in found.items():
        assert df.columns == columns + added.get(name, []), name
        got = df.collect()
        assert len(got) == kept[name], name
        assert all(row[c] == f"{c}{row.doc_id}" for row in got for c in taken)
    again = mixed_sources(found["mixture"], slot="mix_slot")
    assert again.columns == found["mixture"].columns and again.count() == 30


def test_the_lowest_hashes_are_all_among_few_rows(spark):
    rows = spark.range(100_000).select(F.xxhash64("id").alias("h")).cache()
    few = lowest_hashes(rows, "h", 500)
    assert few.count() < 2500
    assert few.orderBy("h").limit(500).collect() == rows.orderBy("h").limit(500).collect()
    assert lowest_hashes(rows, "h", 100_000).count() == 100_000 and lowest_hashes(rows.limit(0), "h", 5).count() == 0
