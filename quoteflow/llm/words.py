"""Vectorised word and shingle hashing over Arrow batches of texts.

Words are the runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z. Both are ASCII rules, so they hold byte by byte in UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _slice_powers(base: int) -> np.ndarray:
    return _make_powers(base, SLICE_BYTES + 1)


def _make_powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    """Powers 0 to ``count`` - 1; only a text longer than a slice needs more than are kept."""
    return _slice_powers(base)[:count] if count <= SLICE_BYTES + 1 else _make_powers(base, count)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, last
        first = last


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the batch: number of the first text, hash of every word, words per text."""
    raw, offsets = text_bytes(texts)
    for first, last in _slices(offsets):
        data = raw[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        ink = ~_SPACE[data]
        begins = ink.copy()
        begins[1:] &= ~ink[:-1]
        inner = bounds[(bounds > 0) & (bounds < len(data))]
        begins[inner] = ink[inner]
        closes = ink.copy()
        closes[:-1] &= ~ink[1:]
        closes[inner - 1] = ink[inner - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data] * _powers(_BASE, len(data)), out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])
        yield first, hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of the batch: number of the first text, sorted distinct shingle hashes, set sizes.

    A text of fewer than ``size`` words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    for first, words, counts in word_hashes(texts):
        ends = np.cumsum(counts)
        padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
        total = np.zeros(len(words), dtype=np.uint64)
        for k in range(size):
            total += padded[k:k + len(words)] * _POSITION[k]
        owner = np.repeat(np.arange(len(counts)), counts)
        keep = np.arange(len(words)) + size <= ends[owner]
        for text in np.flatnonzero((counts > 0) & (counts < size)):
            own = words[ends[text] - counts[text]:ends[text]]
            start = ends[text] - counts[text]
            total[start] = (own * _POSITION[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
            keep[start] = True
        hashes = mix(total[keep])
        owner = owner[keep]
        cuts = np.searchsorted(owner, np.arange(len(counts) + 1))
        for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            hashes[start:end].sort()
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield first, hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))
