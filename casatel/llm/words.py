"""Vectorised word and shingle hashes of Arrow text columns, for use inside tasks.

Words are runs of characters other than the ASCII white space characters, with
A-Z folded to lower case. Hashes are 64-bit and equal on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 22
_HASHED_AT_ONCE = 1 << 16
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE = mix(_FOLD.astype(np.uint64) + np.uint64(0xA0761D6478BD642F))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1024), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= 2 * _BLOCK:
            _POWERS[base] = known
    return known[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (one more entry than texts)."""
    raw, bounds = text_bytes(texts)
    inside = (raw != 32) & (raw - np.uint8(9) > 4)  # bytes below 9 wrap around
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + _HASHED_AT_ONCE, side="right")))
        size = ends[to - 1] - base
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(np.take(_BYTE, raw[base : base + size]) * _powers(_STEP, size), out=sums[1:])
        left, right = starts[at:to] - base, ends[at:to] - base
        hashes[at:to] = (sums[right] - sums[left]) * _powers(_STEP_INVERSE, size)[left]
        at = to
    return mix(hashes), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text in order, and where each text starts (one more entry than texts).

    A text of fewer words than `size` has one shingle, all its words; one without words has none."""
    words, bounds = word_hashes(texts)
    counts = np.diff(bounds)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    start = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], made)
    hashes = np.zeros(len(start), dtype=np.uint64)
    short = np.repeat(counts, made) < size
    width = np.repeat(counts, made)[short]
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        more = padded[start + k]
        more[short] *= k < width
        hashes = (hashes ^ more) * np.uint64(_STEP)
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes), ends


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle hashes of each text, each once and sorted, and the number of the text that has it."""
    hashes, bounds = shingle_hashes(texts, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], owner[keep]


def slices(texts: pa.Array, most: int = _BLOCK):
    """Ranges (from, to) of texts of about `most` bytes together; a longer text comes alone."""
    _, bounds = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield at, to
        at = to
