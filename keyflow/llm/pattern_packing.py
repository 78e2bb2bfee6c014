"""Packing documents into few sequences by repeated length patterns.

How many documents there are of each length decides the packing.  Patterns of
up to three lengths that fill a sequence exactly are enumerated; non-negative
least squares says how often to repeat each so that together they use up the
histogram; the numbers are rounded, and what is left over is packed longest
first.  All this depends on the sequence size only, not on the corpus: the
driver sees one number per length.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import blocks, stored

#: Words whose ids a Python worker remembers, and the longest such word.
MOST_WORDS, LONGEST_WORD = 1 << 20, 64

_encoders: dict[str, WordIds] = {}


class WordIds(dict[str, bytes]):
    """Ids (little-endian unsigned 32-bit) of words under a tokenizer file that
    never joins text across a space, as those with word ends do.  Each word is
    encoded once and remembered, so a text costs a lookup per word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tool = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tool.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_WORD:
            if len(self) == MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def word_ids(path: str) -> WordIds:
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]


def exact_patterns(size: int) -> np.ndarray:
    """All ways to fill a sequence with one, two or three documents, as rows of
    three lengths, longest first; 0 stands for no document."""
    rows = []
    for c in range(size // 3 + 1):
        b = np.arange(c, (size - c) // 2 + 1)
        rows.append(np.stack([size - c - b, b, np.full(len(b), c)], axis=1))
    return np.concatenate(rows)


def disjoint(patterns: np.ndarray, size: int) -> np.ndarray:
    """Which patterns to take, in the order given, so that no two share a length."""
    used, taken = bytearray(size + 1), []
    for i, (a, b, c) in enumerate(patterns.tolist()):
        if not (used[a] or b and used[b] or c and used[c]):
            used[a] = used[b] = used[c] = 1
            taken.append(i)
    return np.array(taken, np.int64)


def fit_repeats(histogram: np.ndarray, patterns: np.ndarray, sweeps: int = 200, candidates: int = 4096) -> np.ndarray:
    """How often to repeat each pattern: x >= 0 with the least squared
    difference between the lengths used and ``histogram``.  A length's
    difference counts by the square of the length, since short documents are
    easier to place afterwards.

    Coordinate descent: each sweep takes the patterns that lessen the
    difference most and share no length, so that their best changes don't
    depend on each other.  Starting from none, few patterns get large numbers,
    which lose little when rounded."""
    size = len(histogram) - 1
    a, b, c = patterns.T
    worth = (np.arange(size + 1) / size) ** 2
    weight = worth[a] * (1 + 2 * (a == b) + 2 * (a == c)) + worth[b] * (1 + 2 * (b == c)) + worth[c]
    times, left = np.zeros(len(patterns)), histogram.astype(float)
    for _ in range(sweeps):
        pull = left * worth
        change = np.maximum((pull[a] + pull[b] + pull[c]) / weight, -times)
        gain = change * change * weight
        top = np.argpartition(gain, -min(candidates, len(gain)))[-candidates:]
        top = top[np.argsort(-gain[top], kind="stable")]
        chosen = top[disjoint(patterns[top], size)]
        chosen = chosen[np.abs(change[chosen]) >= 0.25]
        if not len(chosen):
            break
        times[chosen] += change[chosen]
        for lengths in patterns[chosen].T:
            np.subtract.at(left, lengths, change[chosen])
    return times


def longest_first(left: np.ndarray) -> Iterator[tuple[int, dict[int, int]]]:
    """Patterns for the lengths that are left: the longest document, then again
    and again the longest that still fits, repeated while all last.  Yields
    repeats and copies per length, and uses up ``left``."""
    size = len(left) - 1
    while left.any():
        free, copies = size, {}
        while len(fits := np.flatnonzero(left[:free + 1])):
            there = int(fits[-1])
            if there in copies:
                fits = fits[~np.isin(fits, list(copies))]
                if not len(fits):
                    break
                there = int(fits[-1])
            copies[there] = min(int(left[there]), free // there)
            free -= copies[there] * there
        repeats = min(int(left[length]) // n for length, n in copies.items())
        for length, n in copies.items():
            left[length] -= repeats * n
        yield repeats, copies


#: One row of a plan: documents ``first`` to ``last`` - 1 of a length go to
#: sequences from ``sequence`` on, ``copies`` in each, from ``offset`` on.
PLAN = ("length", "first", "last", "sequence", "copies", "offset")


def plan(histogram: np.ndarray) -> np.ndarray:
    """Where the documents of every length go, as rows of ``PLAN`` in order of
    length and first.  ``histogram[n]`` documents have n tokens."""
    left = histogram.astype(np.int64)
    left[0] = 0
    patterns = exact_patterns(len(left) - 1)
    patterns = patterns[(left[patterns] > 0).all(axis=1, where=patterns > 0)]
    times = fit_repeats(left, patterns) if len(patterns) else np.zeros(0)
    done, rows, sequence = np.zeros_like(left), [], 0

    def add(repeats: int, copies: dict[int, int]) -> None:
        nonlocal sequence
        offset = 0
        for length, n in copies.items():
            rows.append((length, done[length], done[length] + repeats * n, sequence, n, offset))
            done[length] += repeats * n
            offset += length * n
        sequence += repeats

    for i in np.argsort(-times, kind="stable")[:int((times >= 0.5).sum())]:
        lengths, n = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        repeats = int(min(np.rint(times[i]), (left[lengths] // n).min()))
        if repeats:
            left[lengths] -= repeats * n
            add(repeats, dict(zip(lengths.tolist(), n.tolist(), strict=True)))
    for repeats, copies in longest_first(left):
        add(repeats, copies)
    return np.array(sorted(rows), np.int64).reshape(-1, len(PLAN))


def pieces(df: DataFrame, tokenizer: str, text: str, keep: tuple[str, ...], end_id: int, tokens: int) -> DataFrame:
    """Tokenized documents, longer ones cut, with each piece's number among
    those of its length in the same block of rows."""
    source = df.select(*dict.fromkeys([*keep, text]))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.select(*keep).schema)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, end, block = word_ids(tokenizer), end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        seen = [0] * (tokens + 1)
        for batch in blocks(batches, text):
            rows, out = [], []
            for i, words in enumerate(batch.column(text).fill_null("").to_pylist()):
                ids = tool.encode(words) + end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    part = ids[at:at + 4 * tokens]
                    length = len(part) // 4
                    rows.append(i)
                    out.append((piece, at // 4, length, part, block, seen[length]))
                    seen[length] += 1
            columns = zip([pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()], zip(*out, strict=True), strict=True)
            own = batch.select(keep).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(values, kind) for kind, values in columns)],
                                             [*keep, "piece", "start", "length", "ids", "_block", "_nth"])

    return source.mapInArrow(cut, f"{kept}piece int, start long, length long, ids binary, _block long, _nth long")


def pack(df: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), end_id: int = 0, tokens: int = 2048) -> DataFrame:
    """One row per piece of a document: the columns ``keep``, ``piece`` (from
    0), its ``start`` and ``length`` in the document's ids, the ``ids`` as
    little-endian unsigned 32-bit numbers, and its place: ``sequence_id`` and
    ``offset``, gapless from 0.

    A text's ids are followed by ``end_id``; a null text is empty.  Only
    documents of more than ``tokens`` ids are cut, every ``tokens`` ids.
    Repeated rows are packed as often as they occur; an empty table gives no
    rows.  Other columns are ignored, whatever their names; names in ``keep``
    must differ from those of the added columns."""
    cut = stored(pieces(df, tokenizer, text, keep, end_id, tokens), "pieces")
    per_block = stored(cut.groupBy("_block", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    histogram = np.zeros(tokens + 1, np.int64)
    for length, n in per_block.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    rows = plan(histogram)
    first = rows[:, 0] << 48 | rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        _, start, _, sequence, copies, offset = rows[np.searchsorted(first, length.to_numpy() << 48 | number.to_numpy(), "right") - 1].T
        nth = number.to_numpy() - start
        return pd.DataFrame({"sequence_id": sequence + nth // copies, "offset": offset + nth % copies * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select("_block", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    placed = cut.join(before, ["_block", "length"]).withColumn("_place", place("length", F.col("_nth") + F.col("_before")))
    return placed.select(*keep, "piece", "start", "length", "ids", "_place.sequence_id", "_place.offset")
