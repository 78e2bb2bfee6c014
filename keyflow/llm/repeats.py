"""Removing long passages that occur more than once in a corpus.

Every string of ``length`` bytes is anchored at the places where the hash of a
short gram is smallest in it, so equal strings have equal anchors.  Only
anchors whose gram repeats can lie in a repeated passage.  The suffixes at
those are sorted deep-shallow, forwards and backwards, and their neighbours
tell how far each passage repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import BLOCK_BYTES, blocks, stored, utf8
from keyflow.llm.words import mix

#: Bytes whose hash makes an anchor.
GRAM = 64
#: Suffixes with so many equal first bytes are ordered by a blind trie.
SHALLOW = 16
#: So many places are compared at once. Grams with more different surroundings
#: than that are compared in ``PARTS`` parts, by where the repeated string begins.
PACK, PARTS = 20_000, 8
#: Stands for what lies outside a text; no byte of UTF-8.
OUTSIDE = 0xFF

_ODD = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all anchors in a text, hashes of their grams and of their
    surroundings: the ``length - GRAM`` bytes before and ``length`` from there."""
    before = length - GRAM
    found = [[np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]]
    for begin in range(0, max(len(text) - length + 1, 0), BLOCK_BYTES):
        # The slice has all strings that begin in this block, and what surrounds them.
        low, high = begin - before, min(begin + BLOCK_BYTES, len(text) - length + 1) + 2 * length
        part = np.full(high - low + GRAM, OUTSIDE, np.uint8)
        inside = text[max(low, 0):high]
        part[max(-low, 0):max(-low, 0) + len(inside)] = np.frombuffer(inside, np.uint8)
        grams = mix(np.ndarray(len(part) - 7, "<u8", part, strides=(1,)) + _ODD)
        for size in (8, 16, 32):
            grams = mix(grams[:-size] * _ODD + grams[size:])
        strings = min(BLOCK_BYTES, len(text) - length + 1 - begin)
        own = grams[before:before + strings + before]
        lowest = sliding(own, before + 1, np.minimum)
        edge = np.zeros(before, np.uint64)
        places = np.flatnonzero(sliding(np.concatenate([edge, lowest, edge]), before + 1, np.maximum) == own)
        around = np.zeros(len(places), np.uint64)
        for step in [*range(0, before + length - GRAM, GRAM), before + length - GRAM]:
            around = mix(around * _ODD + grams[places + step])
        found.append([places + begin, own[places], around])
    places, grams, around = (np.concatenate(x) for x in zip(*found, strict=True))
    places, first = np.unique(places, return_index=True)
    return places, grams[first], around[first]


def sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The smallest or largest of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def common(a: bytes, b: bytes) -> int:
    """The length of the longest common prefix of two strings of equal length."""
    return len(a) - ((int.from_bytes(a) ^ int.from_bytes(b)).bit_length() + 7) // 8


def deep_shallow(strings: list[bytes]) -> list[int]:
    """The order of strings of equal length: multikey quicksort up to depth
    ``SHALLOW``, then a blind trie for each group that is still equal."""
    done: list[int] = []
    todo = [(list(range(len(strings))), 0)]
    while todo:
        rows, depth = todo.pop()
        if len(rows) < 2:
            done += rows
        elif depth >= min(SHALLOW, len(strings[rows[0]])):
            done += blind_trie(strings, rows)
        else:
            pivot = strings[rows[len(rows) // 2]][depth]
            todo.append(([r for r in rows if strings[r][depth] > pivot], depth))
            todo.append(([r for r in rows if strings[r][depth] == pivot], depth + 1))
            todo.append(([r for r in rows if strings[r][depth] < pivot], depth))
    return done


def blind_trie(strings: list[bytes], rows: list[int]) -> list[int]:
    """Order strings through a trie that keeps only the depths where they
    branch.  A new string goes down by those bytes alone; one comparison with
    the leaf it reaches tells where it really leaves the path."""
    root: list = [rows[0]]  # a leaf holds equal strings, a node (depth, branches)
    for row in rows[1:]:
        string, node = strings[row], root
        while isinstance(node[0], tuple):
            depth, branches = node[0]
            node = branches.get(string[depth]) or next(iter(branches.values()))
        depth = common(string, strings[node[0]])
        if depth == len(string):
            node.append(row)
            continue
        leaf, node = strings[node[0]], root
        while isinstance(node[0], tuple) and node[0][0] < depth:
            node = node[0][1][string[node[0][0]]]
        if isinstance(node[0], tuple) and node[0][0] == depth:
            node[0][1][string[depth]] = [row]
        else:
            node[:] = [(depth, {leaf[depth]: list(node), string[depth]: [row]})]
    done, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node[0], tuple):
            todo += [node[0][1][byte] for byte in sorted(node[0][1], reverse=True)]
        else:
            done += node
    return done


def sorted_side(groups: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of several groups, each sorted by itself: their numbers in
    this order, how many first bytes each shares with the one before it (-1 at
    the start of a group), and by number the most it shares with any other.
    Bytes outside the text don't count."""
    order: list[int] = []
    steps: list[int] = []
    for strings in groups:
        rows, first = deep_shallow(strings), len(order)
        order += [first + row for row in rows]
        steps.append(-1)
        steps += [min(common(strings[a], strings[b]), len(strings[a].rstrip(bytes([OUTSIDE])))) for a, b in zip(rows, rows[1:], strict=False)]
    numbers, shared = np.array(order, np.int64), np.array(steps, np.int64)
    most = np.empty_like(shared)
    most[numbers] = np.maximum(shared, np.append(shared[1:], -1))
    return numbers, shared, most


def reach(groups: list[tuple[list[bytes], list[bytes]]]) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated strings reach around places with equal bytes.

    A group holds such places: the bytes after and (reversed) before what they
    have in common, ``n`` each. A string takes the common bytes and ``n`` more,
    some before and the rest after them. For each place in turn, the most bytes
    before and after it that lie in a string found at another place of its
    group; -1 where there is none.

    Sorting puts strings with equal first bytes side by side, so places that
    share a string have the same section of both orders: one pass over all
    places for each division of the ``n`` bytes, however alike they are."""
    after, shared_after, most_after = sorted_side([forwards for forwards, _ in groups])
    before, shared_before, most_before = sorted_side([backwards for _, backwards in groups])
    size = np.repeat([len(forwards[0]) for forwards, _ in groups], [len(forwards) for forwards, _ in groups])
    left, right = np.full(len(size), -1), np.full(len(size), -1)
    section = np.empty((2, len(size)), np.int64)
    for taken in range(int(size.max()) + 1):
        may = np.flatnonzero((most_before >= taken) & (most_after >= size - taken) & (size >= taken))
        if not len(may):
            continue
        section[0, before] = np.cumsum(shared_before < taken)
        section[1, after] = np.cumsum(shared_after < size[after] - taken)
        _, which, count = np.unique(section[0, may] * (len(size) + 1) + section[1, may], return_inverse=True, return_counts=True)
        found = may[count[which] > 1]
        left[found] = taken
        right[found] = np.maximum(right[found], size[found] - taken)
    return left, right


def up_to(groups: Iterator[list], rows: int) -> Iterator[list]:
    """The next groups, until they have ``rows`` rows."""
    while rows > 0 and (group := next(groups, None)):
        rows -= len(group)
        yield group


def remove_repeats(df: DataFrame, text: str = "text", id: str = "doc_id", length: int = 200) -> DataFrame:
    """One row per row of ``df``: ``id``, ``n_bytes``, ``removed`` (an array of
    ``start`` and ``end`` in UTF-8 bytes) and ``kept_bytes``, what remains.

    A byte is removed if it lies in a string of ``length`` bytes that also
    begins anywhere else in the input, overlaps included; strings never cross
    texts.  Null texts are empty, repeated rows are copies of each other.
    ``length`` is at least 128.
    """
    before = length - GRAM
    docs = df.select(F.col(id).alias("id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text")).withColumn("doc", F.xxhash64("id", "text"))

    def anchored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = [anchors(t, length) for t in utf8(batch, "text")]
            counts = [len(places) for places, _, _ in found]
            place, gram, around = (np.concatenate(x) for x in zip(*found, strict=True))
            doc = np.repeat(batch.column("doc").to_numpy(), counts)
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place.astype(np.int32)), pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))], ["doc", "place", "gram", "around"])

    found = stored(docs.select("doc", "text").mapInArrow(anchored, "doc long, place int, gram long, around long"), "anchors")
    kinds = found.groupBy("around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place", "gram")).alias("one")).select("around", "n", "one.*")
    grams = kinds.groupBy("gram").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).where("n > 1")
    kinds = stored(kinds.join(grams.select("gram", "kinds"), "gram"), "repeated")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outside = bytes([OUTSIDE])
        for batch in batches:
            for i, body in enumerate(batch.column("text").to_pylist()):
                rows = []
                for r in batch.column("wanted")[i].as_py():
                    place, edges = r["place"], np.linspace(0, before + 1, r["parts"] + 1).astype(int).tolist()
                    for low, high in zip(edges, edges[1:], strict=False):
                        # Strings that begin low to high - 1 bytes before the place have these in common.
                        begin, end = place - low, place + length - high + 1
                        if begin < 0 or end > len(body):
                            continue
                        more = high - 1 - low
                        alike = blake2b(body[begin:end], digest_size=16, salt=low.to_bytes(8) + high.to_bytes(8)).digest()
                        rows.append((alike, r["around"], low, length - high + 1, body[max(begin - more, 0):begin][::-1].ljust(more, outside), body[end:end + more].ljust(more, outside)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                                     ["alike", "around", "back", "ahead", "left", "right"])

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("alike", "around", "back", "ahead", "left", "right")), strict=True))
        groups = (group for _, rest in groupby(rows, key=lambda r: r[0]) if len(group := list(rest)) > 1)
        while some := list(up_to(groups, PACK)):
            left, right = reach([([r[5] for r in group], [r[4] for r in group]) for group in some])
            around, back, ahead = (np.array([r[c] for group in some for r in group], np.int64) for c in (1, 2, 3))
            found = left >= 0
            yield pa.RecordBatch.from_arrays([pa.array(c[found]) for c in (around, back + left, ahead + right)], ["around", "left", "right"])

    # Surroundings that occur once, of grams that have others: compare them.
    # Where very many share a gram, they are compared in parts that have more bytes in common.
    parts = F.when(F.col("kinds") > PACK, PARTS).otherwise(1)
    wanted = kinds.where("kinds > 1").groupBy("doc").agg(F.collect_list(F.struct("place", "around", parts.alias("parts"))).alias("wanted"))
    # Both joins with the texts take the same columns, so that these are exchanged once.
    texts = docs.join(wanted, "doc").select("id", "text", "wanted").mapInArrow(cut, "alike binary, around long, back int, ahead int, left binary, right binary")
    partly = texts.repartition("alike").sortWithinPartitions("alike").mapInArrow(measured, "around long, left long, right long")
    wholly = kinds.where("n > 1").select("around", F.lit(before).cast("long").alias("left"), F.lit(length).cast("long").alias("right"))
    # Stored, so that the join deals both sides anew and can split surroundings with many copies.
    reached = stored(wholly.union(partly).groupBy("around").agg(F.max("left").alias("left"), F.max("right").alias("right")), "reached")
    spans = found.join(reached, "around").groupBy("doc").agg(F.collect_set(F.struct((F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end"))).alias("spans"))

    id_type = df.schema[id].dataType.simpleString()

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            removed, left = [], []
            for body, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                merged: list[dict[str, int]] = []
                for start, end in sorted((max(s["start"], 0), min(s["end"], len(body))) for s in spans or []):
                    if merged and start <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], end)
                    else:
                        merged.append({"start": start, "end": end})
                removed.append(merged)
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(body)]
                left.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(map(len, batch.column("text").to_pylist()), pa.int64()), pa.array(removed, pa.list_(span)), pa.array(left, pa.binary())], ["id", "n_bytes", "removed", "kept_bytes"])

    rows = docs.join(spans, "doc", "left").select("id", "text", "spans")
    return rows.mapInArrow(kept, f"id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary").withColumnRenamed("id", id)
