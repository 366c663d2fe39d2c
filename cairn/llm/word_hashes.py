"""Vectorised word hashes over Arrow string columns.

The UTF-8 bytes of many texts are hashed at once: a word's hash is the
difference of two prefix sums of a polynomial in an odd base modulo 2^64,
shifted back to the word's start and mixed. Words are split at ASCII white
space, and for ``plain`` words also at ASCII punctuation, with ASCII letters
in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[:128] |= [not chr(c).isalnum() for c in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_FORWARD = _powers(BASE, BLOCK_BYTES + 1)
_BACK = _powers(pow(BASE, -1, 1 << 64), BLOCK_BYTES + 1)


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(data)
    forward, back = (_FORWARD, _BACK) if n <= BLOCK_BYTES else (
        _powers(BASE, n + 1), _powers(pow(BASE, -1, 1 << 64), n + 1))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:n], out=sums[1:])
    return sums, back


def gram_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` bytes from each place on."""
    sums, back = _prefix_sums(data)
    return mix((sums[n:] - sums[:-n]) * back[:max(len(data) + 1 - n, 0)])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each ``data[start:end]``."""
    sums, back = _prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * back[starts])


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column (null: empty) and the offsets of its texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = (pc.fill_null(texts, b"").cast(pa.large_binary()) if pa.types.is_binary(texts.type)
             else pc.fill_null(texts, "").cast(pa.large_string()))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return (data[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def word_hashes(data: np.ndarray, offsets: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, firsts)``: the word hashes of all texts; text ``i`` has ``hashes[firsts[i]:firsts[i + 1]]``."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~(_PUNCTUATION if plain else _SPACE)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(data)]
    begins[text_starts] = inside[text_starts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return span_hashes(_LOWER[data] if plain else data, starts, ends), np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash per start position from the words at ``places`` after it."""
    n = len(hashes) - max(places)
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for place in places:
        out = out * np.uint64(BASE) + hashes[place:place + n]
    return mix(out)
