"""Phrase mining against plain counting, on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyflow.llm import collocations
from keyflow.llm.words import mix, unmix
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mined(rows, least, longest=5, share=100, most=2000):
    times, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for k in range(1, longest + 1):
                times[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in times.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inner[p[i:j]] = max(inner[p[i:j]], a)
        scored = []
        for p, a in frequent.items():
            if p not in inner or 100 * inner[p] < share * a:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw, out = random.Random(8), [(None, None), ("en", ""), ("und", "A a. a\x0ba \x00 \x1c"), ("fr", "?!.. ,"), (None, "É é " * 50)]
    common = ["of the", "New York City", "at the end of the day", "\x00 .x", "sine qua non"]
    for _ in range(400):
        words = [draw.choice([*common, *"abcdefghij", "Zoé\t"]) for _ in range(draw.choice([2, 10, 60]))]
        out.append((draw.choice(["en", "fr", None]), draw.choice([" ", "  ", ", ", "\n"]).join(words)))
    return [*out, out[9], out[9], ("en", "b a " * 9000)]


@pytest.mark.parametrize(("least", "share", "most"), [(100, 100, 2000), (12, 70, 25), (3, 100, 2000)])
def test_phrases_equal_plain_counting(spark, rows, monkeypatch, least, share, most):
    table = spark.createDataFrame([(a, b, "x", 1) for a, b in rows], "lang string, text string, phrase string, n int").repartition(4)
    found = collocations.collocations(table, least=least, share=share, most=most).collect()
    assert sorted(map(tuple, found)) == mined(rows, least, share=share, most=most)


def test_many_ranges_and_blocks_change_nothing(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    monkeypatch.setattr(collocations, "RANGE_WORDS", 900)
    found = collocations.collocations(table, least=20).collect()
    assert sorted(map(tuple, found)) == mined(rows, 20)


def test_an_empty_table_gives_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_whole_documents_of_the_test_tables(spark):
    for folder in ("odd", "sf0.001"):
        table = spark.read.parquet(f"{data_dir(folder)}/documents.parquet")
        assert sorted(map(tuple, collocations.collocations(table).collect())) == mined([(r["lang"], r["text"]) for r in table.collect()], 100)


def test_filters_lose_nothing():
    draw = np.random.default_rng(7)
    pairs = np.unique(draw.integers(0, 1 << 64, 5000, np.uint64))
    times = np.where(draw.random(len(pairs)) < 0.1, draw.integers(200, 1 << 40, len(pairs)), 1)
    for part in (slice(None), slice(0, 1), slice(4000, 4003)):
        again = collocations.from_filter(*collocations.to_filter(pairs[part], times[part]))
        assert (again[0] == pairs[part]).all() and (again[1] == times[part]).all()
    assert (unmix(mix(pairs)) == pairs).all()


@pytest.mark.parametrize("bits", [24, 34, 40, 64])
def test_pairs_of_small_numbers_take_few_bytes(bits):
    pairs = np.unique(np.random.default_rng(bits).integers(0, 1 << bits, 3000, np.uint64))
    permuted = np.sort(mix(pairs, bits))
    assert (np.sort(unmix(permuted, bits)) == pairs).all() and int(permuted.max()) < 1 << bits
    stored = collocations.to_filter(permuted, np.ones(len(pairs), np.int64), bits)
    assert len(stored[1]) == len(pairs) * {24: 1, 34: 3, 40: 3, 64: 6}[bits]
    assert (collocations.from_filter(*stored, bits)[0] == permuted).all()


def test_frequent_words_are_listed_once_for_each_block_and_range(spark):
    words = [(block, lang, f"w{i}", i + 1, 1 + i % 3) for block in range(5) for lang in ("en", "fr") for i in range(block, 40)]
    entries = spark.createDataFrame(words, "block long, lang string, word string, code long, n long")
    times = Counter()
    for _, lang, word, _, n in words:
        times[lang, word] += n
    rows = collocations.number_words(entries, 9, 3).collect()
    found = {(r["lang"], r["word"]): r for r in rows if r["block"] is None}
    assert {key: r["n"] for key, r in found.items()} == {key: n for key, n in times.items() if n >= 9}
    lists = [r for r in rows if r["block"] is not None]
    assert len({r["id"] for r in found.values()}) == len(found) and len(lists) <= 5 * 3
    listed = [(r["block"], int(code), int(i)) for r in lists for code, i in zip(np.frombuffer(r["codes"], np.uint32), np.frombuffer(r["ids"], np.uint32), strict=True)]
    assert sorted(listed) == sorted((block, code, found[lang, word]["id"]) for block, lang, word, code, _ in words if (lang, word) in found)


def test_lists_of_blocks_are_never_broadcast(spark):
    state = spark.createDataFrame([(1, b"")], "block long, codes binary")
    lists = spark.createDataFrame([(1, b"", b"")], "block long, codes binary, ids binary")
    plan = collocations.renumbered(state, lists, collocations.word_numbers)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
