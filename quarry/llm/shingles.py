"""Hashed word n-grams of whole texts, and min-hash signatures over them."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd 64-bit factors: the fractional bits of the golden ratio, and those of the usual 64-bit finaliser.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xFF51AFD7ED558CCD)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(33))) * MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the lower-case words between white space; null and blank texts have none."""
    words = (text or "").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words; a shorter text is one run, and no words give none."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = mixed(total * GOLDEN + words[k : k + len(total)])
    return total


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct n-gram hashes of a text."""
    return np.unique(ngram_hashes(word_hashes(text), n))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` min-hashes for each of the non-empty ``sets``, one row each."""
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), size), np.uint64)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat(mixed(values ^ factor) if k % 2 else (values ^ factor) * factor, starts)
    return out
