"""Runs of repeated words against all periods tried one by one, on rows made up here."""

import hashlib
import random

import pytest

from keyflow.llm import jobs, periodic_runs


def runs_by_trial(words, shortest=6, periods=4):
    found, seen = [], set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            span = (i, j + q - i)
            if j > i and span[1] >= max(shortest, periods * q) and span not in seen:
                found.append((*span, q))  # a longer period of the same stretch is no smallest one
            seen.add(span)
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


@pytest.fixture(scope="module")
def texts():
    draw, out = random.Random(6), [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "no no no no no no no\x0bno", "x\x00 x\x00 " * 4, "é" * 9000]
    for _ in range(250):
        words = [draw.choice("abcdé") for _ in range(draw.randint(0, 40))]
        period = [draw.choice("abc") for _ in range(draw.randint(1, 6))]
        at = draw.randint(0, len(words))
        out.append(draw.choice([" ", "\n", "  "]).join(words[:at] + (period * 9)[:draw.randint(1, 9 * len(period))] + words[at:]))
    out += [out[-1], " ".join(f"w{i % 700}" for i in range(3000)) + " end " + " ".join(map(str, range(20_000)))]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "a") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words int, runs string").repartition(3).checkpoint()


@pytest.mark.parametrize(("shortest", "periods"), [(6, 4), (3, 2)])
def test_all_runs_are_found(docs, texts, shortest, periods):
    words = {i: (t or "").split() for i, t in texts.items() if t is None or len(t) < 5000}
    rows = {r["doc_id"]: r for r in periodic_runs.find_runs(docs, shortest=shortest, periods=periods).collect()}
    assert len(rows) == len(texts)
    for i, w in words.items():
        runs = runs_by_trial(w, shortest, periods)
        assert (rows[i]["n_words"], [tuple(r) for r in rows[i]["runs"]], rows[i]["collapsed"]) == (len(w), runs, collapse(w, runs))
    assert [tuple(r) for r in rows[len(texts) - 1]["runs"]] == ([(0, 3000, 700)] if periods <= 4 else [])


def test_an_empty_table_gives_no_rows(docs):
    assert periodic_runs.find_runs(docs.where("doc_id < 0")).count() == 0


def test_long_stretches_are_searched_in_several_trees(spark, docs, texts, monkeypatch):
    import numpy as np

    codes, text_of = np.tile(np.arange(50), 40), np.repeat(np.arange(10), 200)
    monkeypatch.setattr(periodic_runs, "TREE_SYMBOLS", 300)
    assert periodic_runs.runs_of_words(codes, text_of, 6, 4).tolist() == [[200 * i, 200, 50] for i in range(10)]


def test_the_report_names_the_longest_run_and_digests(docs, texts):
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in jobs.run_report(docs).collect():
        text = texts[r["doc_id"]] or ""
        if len(text) > 5000:
            continue
        words = text.split()
        runs = runs_by_trial(words)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        exponent = 1000 * best[1] // best[2] if runs else None
        assert tuple(r)[1:] == (len(runs), *best, exponent, digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(collapse(words, runs)))
