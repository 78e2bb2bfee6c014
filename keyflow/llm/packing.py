"""Packing tokenized examples into sequences of bounded size.

Vector bin packing with the dot-product heuristic: an example goes where its
needs point the same way as what a sequence still has free, under limits on
tokens, segments and loss-bearing tokens at once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from keyflow.llm.tables import blocks

#: How byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: On white space far longer than this, the fast splitter runs out of stack.
LONG_SPACE = re.compile(r"\s{5000}")

_encoders: dict[str, Encoder] = {}


class Encoder:
    """Token ids of texts under a byte-level BPE tokenizer file (JSON).

    Ids equal those of the file's own library when it adds no special tokens.
    Texts that hold an added token or very long white space go to that library
    itself; the others take a faster way to the same ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model = file["model"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids don't follow the order of merges")
        self.path, self.added = path, [t["content"] for t in file.get("added_tokens") or []]
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @cached_property
    def own(self) -> Callable[[str], list[int]]:
        from tokenizers import Tokenizer

        tool = Tokenizer.from_file(self.path)
        return lambda text: tool.encode(text, add_special_tokens=False).ids

    def encode_text(self, text: str) -> list[int]:
        plain = not any(token in text for token in self.added) and not LONG_SPACE.search(text)
        return self.fast(text) if plain else self.own(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit numbers."""
        return [array("I", self.encode_text(text)).tobytes() for text in texts]


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level BPE files:
    printable bytes for themselves, the others for letters from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoder(path: str) -> Encoder:
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def place(needs: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Sequences as lists of row numbers of ``needs`` (examples x limits).

    Each sequence is filled in turn: of the examples that fit, it takes the one
    whose needs, as shares of the limits, have the largest dot product with
    the shares still free.  Equal needs are counted, not compared one by one.
    """
    kinds, kind_of = np.unique(needs, axis=0, return_inverse=True)
    members = np.split(np.argsort(kind_of, kind="stable"), np.cumsum(np.bincount(kind_of.ravel(), minlength=len(kinds)))[:-1])
    waiting = [list(m[::-1]) for m in members]
    left = np.fromiter(map(len, waiting), np.int64, len(waiting))
    shares = kinds / limits
    bins = []
    while left.any():
        free, chosen = limits.copy(), []
        while (fits := (left > 0) & (kinds <= free).all(axis=1)).any():
            best = int(np.argmax(np.where(fits, shares @ (free / limits), -1.0)))
            chosen.append(int(waiting[best].pop()))
            left[best] -= 1
            free = free - kinds[best]
        if not chosen:
            raise ValueError("an example exceeds the limits of an empty sequence")
        bins.append(chosen)
        if (left == 0).sum() * 2 > len(left):
            alive = left > 0
            kinds, shares, left = kinds[alive], shares[alive], left[alive]
            waiting = [w for w in waiting if w]
    return bins


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(df: DataFrame, tokenizer: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), end_id: int = 1,
         tokens: int = 2048, segments: int = 256, loss_tokens: int | None = None, prompt: str | None = None, window: int = 4096) -> DataFrame:
    """One row per piece of a document: the columns ``keep``, its place in the
    document and in a sequence, and its ids as little-endian unsigned 32-bit
    numbers.

    A text's ids are followed by ``end_id``; a null text is empty.  Ids of the
    column ``prompt``, where given, come first and bear no loss.  Documents
    are cut into pieces of at most ``tokens`` ids (and ``loss_tokens`` of
    them that bear loss), which are packed ``window`` at a time within each
    partition.  ``sequence_id`` is unique; ``offset`` is gapless from 0 within
    its sequence.  Repeated rows are packed as often as they occur.  Names in
    ``keep`` must differ from those of the added columns.
    """
    columns = [*dict.fromkeys([*keep, text, *([prompt] if prompt else [])])]
    source = df.select(*columns)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.select(*keep).schema)
    limits = np.array([tokens, segments, loss_tokens or tokens])

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        rows: list[pa.RecordBatch] = []  # the kept columns of each waiting piece
        pieces: list[tuple[int, bytes, int]] = []  # start, ids, length of its document
        needs: list[tuple[int, int, int]] = []

        def filled() -> pa.RecordBatch:
            nonlocal sequence
            sequences = place(np.array(needs), limits)
            order = list(chain.from_iterable(sequences))
            places = []
            for chosen in sequences:
                offset = 0
                for i in chosen:
                    places.append((sequence, offset))
                    offset += needs[i][0]
                sequence += 1
            start, ids, whole = zip(*(pieces[i] for i in order), strict=True)
            number, offset = zip(*places, strict=True)
            columns = [pa.concat_arrays([rows[i].column(k) for i in order]) for k in keep]
            columns += [pa.array(start, pa.int64()), pa.array([needs[i][0] for i in order], pa.int64()), pa.array(ids, pa.binary()),
                        pa.array(whole, pa.int64()), pa.array(number, pa.int64()), pa.array(offset, pa.int64())]
            for waiting in (rows, pieces, needs):
                waiting.clear()
            return pa.RecordBatch.from_arrays(columns, [*keep, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in blocks(batches, text):
            texts = tool.encode(batch.column(text).fill_null("").to_pylist())
            prompts = tool.encode(batch.column(prompt).fill_null("").to_pylist()) if prompt else [b""] * len(texts)
            own = batch.select(keep)
            for i, (asked, answer) in enumerate(zip(prompts, texts, strict=True)):
                whole, row, at = asked + answer + end, own.slice(i, 1), 0
                length = len(whole) // 4
                while at < length:
                    bare = max(len(asked) // 4 - at, 0)
                    to = min(at + tokens, at + bare + int(limits[2]), length)
                    rows.append(row)
                    pieces.append((at, whole[4 * at:4 * to], length))
                    needs.append((to - at, 1, max(to - at - bare, 0)))
                    at = to
                    if len(needs) == window:
                        yield filled()
        if needs:
            yield filled()

    return source.mapInArrow(packed, f"{kept}, {PIECES}")
