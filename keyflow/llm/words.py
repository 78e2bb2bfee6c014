"""Words of many texts at once: boundaries and 64-bit hashes as numpy arrays.

A table of 256 entries says what each UTF-8 byte is: 0 separates words, any
other value is the byte that enters the word's hash (so a table can also fold
case).  Equal words have equal hashes in every process.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))


def byte_classes(separators: str) -> np.ndarray:
    """A table that folds A-Z to a-z and separates at the given ASCII characters."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[ord(c) for c in separators]] = 0
    return table


#: Words are runs without white space.
SPACED = byte_classes(" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and any non-ASCII characters.
ALNUM = byte_classes("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def _permuted(x: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
    half = np.uint64(bits // 2)
    for _ in range(2):
        x = (x ^ (x >> half)) * factor
        if bits < 64:
            x &= np.uint64((1 << bits) - 1)
    return x ^ (x >> half)


def mix(x: np.ndarray, bits: int = 64) -> np.ndarray:
    """Spread every bit of values of ``bits`` bits (an even number) over all of
    them (a bijection)."""
    return _permuted(x, _MIX, bits)


def unmix(x: np.ndarray, bits: int = 64) -> np.ndarray:
    """Undo ``mix``."""
    return _permuted(x, _UNMIX, bits)


def hash_words(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in order, and where each text's begin:
    text i has hashes[at[i]:at[i + 1]]."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.zeros(int(sizes.sum()) + len(texts) + 9, np.uint8)
    codes[1:-8] = np.frombuffer(b"\n".join([*texts, b""]).translate(classes.tobytes()), np.uint8)
    inside = codes != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[0::2], edges[1::2] - edges[0::2]
    eights = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
    hashes = lengths.astype(np.uint64) * _ODD
    rows, step = np.arange(len(starts)), 0
    while len(rows):
        left = np.minimum(lengths[rows] - step, 8).astype(np.uint64)
        part = eights[starts[rows] + step] & (~np.uint64(0) >> (np.uint64(64) - left * np.uint64(8)))
        hashes[rows] = mix(hashes[rows] * _ODD + part)
        step += 8
        rows = rows[lengths[rows] > step]
    begins = np.concatenate([[0], np.cumsum(sizes + 1)]) + 1
    return hashes, np.searchsorted(starts, begins)


def shingles(hashes: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and where each text's begin.
    A text with fewer words, but not none, has its whole sequence as one."""
    counts = np.diff(at)
    ends = np.repeat(at[1:], counts)
    i = np.arange(len(hashes))
    i = i[(i + width <= ends) | (i == np.repeat(at[:-1], counts))]
    ends = ends[i]
    out = mix(hashes[i])
    for k in range(1, width):
        there = i + k < ends
        out = mix(out * _ODD + np.where(there, hashes[np.where(there, i + k, 0)], np.uint64(k)))
    return out, np.searchsorted(i, at)
