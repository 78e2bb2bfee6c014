"""Pattern packing on small rows made up here: every id once, few sequences."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyflow.llm import jobs, pattern_packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " \n\t ", "One", "ONE", "it's 3 o'clock\x1c x y", "é ́a ΑΣ ΣΑ Σ", "a<|endoftext|>b <|startoftext|>",
       "x" * 5000, "中文 没有空格的文字" * 300, "İstanbul Straße ﬁ", "don't\r\n\x0b\x0cstop\x00here \x85 now", " " * 20_000]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeéß'9.", k=draw.randint(1, 9))) for _ in range(300)]
    many = [" ".join(draw.choices(words, k=draw.choice([1, 10, 90, 300, 700]))) for _ in range(120)]
    return dict(enumerate([*ODD, *many, many[0], many[0], " ".join(draw.choices(words, k=9000))]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "a", "b") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, length int, ids string, _block string").repartition(3).checkpoint()


def first_fit(lengths, size=2048):
    """Sequences needed when each document, longest first, goes where it first fits."""
    free = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(free) if room >= n), None)
        if at is None:
            free.append(size - n)
        else:
            free[at] -= n
    return len(free)


def test_every_id_is_packed_once_and_only_long_documents_are_cut(docs, texts):
    tool = Tokenizer.from_file(TOKENIZER)
    whole = {i: tool.encode(t or "", add_special_tokens=False).ids + [0] for i, t in texts.items()}
    found, sequences = defaultdict(list), defaultdict(list)
    for r in pattern_packing.pack(docs, TOKENIZER).collect():
        found[r["doc_id"]].append((r["piece"], r["start"], r["length"], list(array("I", bytes(r["ids"])))))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {i: sorted(p) for i, p in found.items()} == {
        i: [(k, at, len(ids[at:at + 2048]), ids[at:at + 2048]) for k, at in enumerate(range(0, len(ids), 2048))] for i, ids in whole.items()}
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(sequences) <= first_fit(n for parts in found.values() for _, _, n, _ in parts)


def test_an_empty_table_gives_no_rows(docs):
    assert pattern_packing.pack(docs.where("doc_id < 0"), TOKENIZER).count() == 0


def test_plans_place_each_document_once():
    draw = np.random.default_rng(2)
    for shape in (draw.poisson(3, 65), np.bincount([64] * 5 + [1] * 1000, minlength=65), np.bincount([33] * 7, minlength=65), draw.poisson(60, 65)):
        seen, sequences = defaultdict(int), defaultdict(int)
        rows = pattern_packing.plan(shape).tolist()
        for length, first, last, _, copies, _ in rows:
            assert first == seen[length] and (last - first) % copies == 0
            seen[length] = last
        for length, first, last, sequence, copies, offset in sorted(rows, key=lambda r: r[5]):
            for k in range((last - first) // copies):
                assert sequences[sequence + k] == offset
                sequences[sequence + k] += copies * length
        assert dict(seen) == {n: c for n, c in enumerate(shape.tolist()) if n and c}
        assert max(sequences.values()) <= 64
        assert len(sequences) <= 1.04 * first_fit(np.repeat(np.arange(1, 65), shape[1:]).tolist(), 64) + 1


def test_patterns_take_most_documents_and_no_better_fit_is_near():
    histogram = np.random.default_rng(3).poisson(900, 129)
    histogram[0] = 0
    patterns = pattern_packing.exact_patterns(128)
    assert (patterns.sum(axis=1) == 128).all() and len({tuple(p) for p in patterns.tolist()}) == len(patterns)
    times = pattern_packing.fit_repeats(histogram, patterns)
    used = np.zeros(129)
    np.add.at(used, patterns, times[:, None])
    used[0] = 0
    assert (times >= 0).all() and np.square(used - histogram).sum() < 0.4 * np.square(histogram).sum()


def test_the_query_gives_digests_of_the_ids(spark, docs, texts, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    tool = Tokenizer.from_file(TOKENIZER)
    rows = jobs.pattern_packed_documents(spark, scratch).where("piece = 0").collect()
    first = {i: array("I", (tool.encode(t or "", add_special_tokens=False).ids + [0])[:2048]).tobytes() for i, t in texts.items()}
    assert {r["doc_id"]: (r["start"], r["length"], r["ids_crc32"]) for r in rows} == {i: (0, len(b) // 4, zlib.crc32(b)) for i, b in first.items()}
