"""Words of UTF-8 texts as 64-bit hashes, computed over whole texts in numpy.

Two different words get the same hash with a chance of about 1 in 2**64.
"""

from __future__ import annotations

import numpy as np

BLANKS = b" \t\n\v\f\r"
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
_IS_WORD = np.ones(256, np.int8)
_IS_WORD[list(BLANKS)] = 0
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, 4096, 2 * (len(known) if known is not None else 0)), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> _SHIFT)) * _MIX
    values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def word_edges(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word (a run of bytes that are not ASCII blanks)."""
    edges = np.flatnonzero(np.diff(_IS_WORD[codes], prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, edges: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """One hash per word, in text order.

    A word's hash is a polynomial in its bytes, taken from running sums over a block of
    the text, so memory stays at a few MB for texts of any length (but for a single word
    longer than a block).
    """
    codes = np.frombuffer(text, np.uint8)
    starts, ends = edges or word_edges(codes)
    hashes = np.empty(len(starts), np.uint64)
    cuts = [0, *np.searchsorted(starts, np.arange(BLOCK, len(codes), BLOCK)), len(starts)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        if first == last:
            continue
        origin, stop = starts[first], ends[last - 1]
        sums = np.zeros(stop - origin + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[codes[origin:stop]] * _powers_of(_BASE, stop - origin), out=sums[1:])
        begin = starts[first:last] - origin
        inverse = _powers_of(pow(_BASE, -1, 2**64), stop - origin)
        hashes[first:last] = (sums[ends[first:last] - origin] - sums[begin]) * inverse[begin]
    return mix(hashes)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A rolling hash of every ``size`` consecutive words (none if there are fewer)."""
    count = len(words) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + count]
    return mix(total)
