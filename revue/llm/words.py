"""Word and shingle hashes of whole Arrow string columns, computed with numpy.

A word is a run of bytes outside a set of ASCII separators, with A-Z read
as a-z.  Every byte of a non-ASCII character counts as part of a word, so
working on UTF-8 bytes gives the same words as working on characters.
Hashes are 64 bits wide.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Documents hashed at a time, and their bytes if there is more than one: keeps scratch arrays small.
SLICE_ROWS = 200
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Words end at ASCII white space only.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words hold ASCII letters and digits and all other characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x80:] = True
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0x2545F4914F6CDD1D)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    return _powers(base, max(20, int(n).bit_length()))[:n]


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, document offsets) of some rows at a time; null reads as empty."""
    for at in range(0, len(texts), SLICE_ROWS):
        part = texts.slice(at, SLICE_ROWS)
        if isinstance(part, pa.ChunkedArray):
            part = part.combine_chunks()
        part = part.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        body = part.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
        first = 0
        while first < len(part):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
            yield at + first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(hash per word, index of each document's first word, with the total last); ``fold`` reads A-Z as a-z."""
    data = _LOWER[data] if fold else data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = table[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = inside[:-1], inside[1:]
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    # a word's hash is its slice of the running sum of byte * base^position, shifted back to position 0
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=running[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((running[ends] - running[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words, across document borders too."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _STEP + words[k : n + k]
    return mix(out)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int, table: np.ndarray = SPACED) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its windows of ``size`` words.

    A text with fewer words has its whole word sequence as the only window;
    one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, first = word_hashes(data, offsets, table)
        windows = window_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                found = np.sort(windows[a : b - size + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                yield window_hashes(words[a:b], b - a) + np.uint64(b - a)
            else:
                yield np.empty(0, np.uint64)
