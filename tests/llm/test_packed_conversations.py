"""Packing of whole conversations: each answer once, within all three limits."""

import os
from collections import Counter
from zlib import crc32

import numpy as np

from keyflow.llm import jobs, packing
from keyflow.llm.tables import read
from tests.conftest import data_dir


def test_answers_take_the_turn_before_them_as_question(spark):
    # The turns are made up for the test.
    turns = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "x"), (1, 2, "assistant", "y"), (2, 0, "assistant", None), (2, 1, "user", None),
             (2, 2, "assistant", ""), (3, 0, "user", "alone"), (None, 1, "assistant", "z"), (4, 1, None, "n"), (1, 1, "assistant", "x")]
    found = jobs.answered_questions(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([(1, 1, "x", "a"), (1, 1, "x", "a"), (1, 2, "y", None), (2, 0, None, None), (2, 2, "", None), (None, 1, "z", None)])


def test_packed_conversations_keep_every_answer_within_all_limits(spark):
    base = data_dir("sf0.01")
    tool = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    examples, asked = Counter(), {}
    for r in jobs.answered_questions(read(spark, base, "conversations")).collect():
        question, answer = (tool.encode_text(r[c] or "") for c in ("question", "text"))
        examples[r["conv_id"], r["turn"]] += len(question) + len(answer) + 1
        asked[r["conv_id"], r["turn"]] = question, answer
    rows = jobs.packed_conversations(spark, base).collect()
    total, parts, loss, packed = Counter(), Counter(), Counter(), Counter()
    for r in rows:
        example, sequence = (r["conv_id"], r["turn"]), r["sequence_id"]
        question, answer = asked[example]
        total[sequence] += r["length"]
        parts[sequence] += 1
        loss[sequence] += max(r["start"] + r["length"] - max(len(question), r["start"]), 0)
        packed[example] += r["length"]
        if examples[example] == len(question) + len(answer) + 1:
            ids = [*question, *answer, 1][r["start"]:r["start"] + r["length"]]
            assert r["ids_crc32"] == crc32(np.array(ids, "<u4").tobytes())
    assert packed == examples
    # Sequences come up to each limit somewhere, so each one shapes the result.
    assert (max(parts.values()), max(loss.values())) == (12, 1536)
    assert 0.99 * 2048 < max(total.values()) <= 2048
