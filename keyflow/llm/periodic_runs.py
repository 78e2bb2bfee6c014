"""Stretches of a text in which the same words come again and again.

A run has a smallest period and can't be extended without breaking it.  All
runs are found through suffix trees: a tree of the word sequence and one of
its reversal, each built by Ukkonen's method, tell in constant time how far
two places agree to the right and to the left (the lowest common ancestor of
two leaves, over an Euler tour).  Every run repeats a Lyndon word that is the
longest one from its first word on, for the usual or the opposite order of
words; so extending that one word per place and order finds every run.

Trees are slow to build, so words that can't lie in a run are cut out first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyflow.llm.tables import blocks, utf8
from keyflow.llm.words import mix

#: Symbols that share a tree, unless one stretch of text alone has more.
TREE_SYMBOLS = 1 << 17


def suffix_tree(symbols: list[int]) -> tuple[list[int], list[int], dict[int, int], list[int]]:
    """Ukkonen's suffix tree: where each node's edge starts and ends in
    ``symbols``, its child by node * width + symbol (width: greatest symbol +
    1), and the leaves in order of their suffixes.  The last symbol must be
    unique, which gives each suffix a leaf.  Node 0 is the root."""
    n, width = len(symbols), max(symbols) + 1
    start, end, link, leaves = [0], [0], [0], []
    child: dict[int, int] = {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                inner = node
            else:
                span = end[below] - start[below]
                if length >= span:
                    node, edge, length = below, edge + span, length - span
                    continue
                if symbols[start[below] + length] == symbol:
                    if unlinked:
                        link[unlinked] = node
                    length += 1
                    break
                inner = child[key] = len(start)
                start.append(start[below])
                start[below] += length
                end.append(start[below])
                link.append(0)
                child[inner * width + symbols[start[below]]] = below
                child[inner * width + symbol] = len(start)
            leaves.append(len(start))
            start.append(i)
            end.append(n)
            link.append(0)
            if unlinked:
                link[unlinked] = inner
            unlinked = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    return start, end, child, leaves


class Agreement:
    """How many symbols two suffixes share, answered for many pairs at once."""

    def __init__(self, symbols: list[int]):
        start, end, child, leaves = suffix_tree(symbols)
        width = max(symbols) + 1
        keys, nodes = np.fromiter(child, np.int64, len(child)), np.fromiter(child.values(), np.int64, len(child))
        order = np.argsort(keys)
        first = np.searchsorted(keys[order], np.arange(len(start) + 1) * width).tolist()
        children, span = nodes[order].tolist(), (np.array(end) - np.array(start)).tolist()
        # The tour visits children by their first symbol.  Between two leaves, it turns at their lowest common ancestor.
        depth, found, turns, turn, stack = [0] * len(start), [], [], 0, [0]
        while stack:
            node = stack.pop()
            if node < 0:
                turn = depth[~node]
                continue
            some, last = first[node], first[node + 1]
            if some == last:
                found.append(node)
                turns.append(turn)
                continue
            below = depth[node]
            for k in range(last - 1, some - 1, -1):
                depth[children[k]] = below + span[children[k]]
                stack.append(children[k])
                if k > some:
                    stack.append(~node)
        place = np.zeros(len(start), np.int64)
        place[found] = np.arange(len(found))
        #: Place of each suffix among all suffixes in order.
        self.rank = place[leaves]
        self.least = [np.array(turns, np.int32)]
        for k in range(max(len(turns) - 1, 1).bit_length() - 1):
            row = self.least[-1]
            self.least.append(np.minimum(row[:-(1 << k)], row[1 << k:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols shared from ``a`` and ``b`` on; the two must differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def next_smaller(values: list[int]) -> list[int]:
    """For each place, the next one with a smaller value; the end if there is none."""
    out, open_places = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def all_runs(symbols: np.ndarray, shortest: int, periods: int) -> np.ndarray:
    """Rows of start, length and period, in that order, of all runs with at
    least ``shortest`` symbols and ``periods`` repeats of their period.  The
    first and last symbols must be unique."""
    to_right, to_left = Agreement(symbols.tolist()), Agreement(symbols[::-1].tolist())
    n = len(symbols)
    here = np.tile(np.arange(n), 2)
    period = np.array(next_smaller(to_right.rank.tolist()) + next_smaller((-to_right.rank).tolist())) - here
    inside = (here > 0) & (here + period < n)
    here, period = here[inside], period[inside]
    right = to_right(here, here + period)
    long = right > 0 if periods > 2 else slice(None)  # the first root of a longer run is followed by another
    here, period, right = here[long], period[long], right[long]
    left = to_left(n - here, n - here - period)
    found = np.stack([here - left, left + period + right, period], axis=1)
    return np.unique(found[found[:, 1] >= np.maximum(shortest, periods * period)], axis=0)


def stretches(codes: np.ndarray, text_of: np.ndarray, shortest: int, periods: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) places of stretches outside which no run lies.

    Any three neighbouring words of a run stand in it ``periods`` - 1 times or
    more (a run of one word: ``shortest`` - 2 times).  Words in no such triple
    cut their text; then each stretch is judged alone, until that cuts little.
    Triples are told apart by hashes: equal ones only keep more words."""
    least = min(periods - 1, shortest - 2)
    place, group = np.arange(len(codes)), text_of.astype(np.uint64)
    while len(place) > 2:
        whole = (group[2:] == group[:-2]) & (place[2:] - place[:-2] == 2)
        words = codes[place].astype(np.uint64)
        triples = mix(mix(mix(group[2:] + np.uint64(1)) ^ words[2:]) + words[1:-1]) * np.uint64(3) + words[:-2]
        _, kind, times = np.unique(triples[whole], return_inverse=True, return_counts=True)
        often = np.zeros(len(place) + 2, bool)
        often[2:-2][whole] = times[kind] >= least
        keep = often[2:] | often[1:-1] | often[:-2]
        before, place, texts = len(place), place[keep], group[keep]
        fresh = np.ones(len(place), bool)
        fresh[1:] = (np.diff(place) > 1) | (text_of[place[1:]] != text_of[place[:-1]])
        group = np.cumsum(fresh).astype(np.uint64)
        if len(place) > 0.9 * before:
            break
    if len(place) <= 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = np.flatnonzero(fresh)
    first, last = place[begins], place[np.append(begins[1:], len(place)) - 1] + 1
    enough = last - first >= shortest
    return first[enough], last[enough]


def runs_of_words(codes: np.ndarray, text_of: np.ndarray, shortest: int, periods: int) -> np.ndarray:
    """All runs inside texts that stand one after another, as ``all_runs`` gives them."""
    found = [np.zeros((0, 3), np.int64)]
    first, last = stretches(codes, text_of, shortest, periods)
    sizes = last - first + 1
    tree = (np.cumsum(sizes) - sizes) // TREE_SYMBOLS
    for k in np.unique(tree):
        mine = np.flatnonzero(tree == k)
        places = np.concatenate([[-1], *(np.append(np.arange(first[i], last[i]), -1) for i in mine)])
        border = places < 0
        symbols = np.empty(len(places), np.int64)
        kinds, symbols[~border] = np.unique(codes[places[~border]], return_inverse=True)
        symbols[border] = len(kinds) + np.arange(border.sum())
        runs = all_runs(symbols, shortest, periods)
        runs[:, 0] = places[runs[:, 0]]
        found.append(runs)
    return np.concatenate(found)


RUNS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def find_runs(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shortest: int = 6, periods: int = 4) -> DataFrame:
    """One row per text: the columns ``keep``, ``n_words`` (words are separated
    by white space), ``runs`` by start and period, and ``collapsed``, the text
    with only the first period of each run, its words joined by one space.

    A run is a longest stretch of words with a smallest period q: words q apart
    are equal.  Runs have at least ``shortest`` (3 or more) words and
    ``periods`` (2 or more) times their period; they may overlap.  A text
    without words, or null, has no runs and an empty ``collapsed``.  A text is
    read whole by one task, however long.  Other columns are ignored, whatever
    their names; names in ``keep`` must differ from those of the added columns."""
    source = df.select(*dict.fromkeys([*keep, text]))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.select(*keep).schema)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text):
            texts = [t.split() for t in utf8(batch, text)]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            begins = np.cumsum(sizes) - sizes
            code: dict[bytes, int] = defaultdict(count().__next__)
            codes = np.fromiter(map(code.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
            text_of = np.repeat(np.arange(len(texts)), sizes)
            runs = runs_of_words(codes, text_of, shortest, periods)
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            stays = np.cumsum(change) == 0
            owner = text_of[runs[:, 0]]
            for i in np.unique(owner).tolist():
                texts[i] = list(compress(texts[i], stays[begins[i]:begins[i] + sizes[i]].tolist()))
            runs[:, 0] -= begins[owner]
            offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            listed = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                [pa.array(np.ascontiguousarray(c)) for c in runs.T], ["start", "length", "period"]))
            collapsed = pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, pa.array(sizes), listed, collapsed], [*keep, "n_words", "runs", "collapsed"])

    return source.mapInArrow(find, kept + RUNS)
