"""Words and word shingles of whole texts as 64-bit hashes.

Words are runs of characters other than ASCII white space, with A-Z folded to
lower case; every other character counts as it stands. Hashes depend only on
the bytes, so every task and every run gets the same values.
"""

from __future__ import annotations

import numpy as np
import xxhash

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of ``text`` in order; a null text has no words."""
    # bytes.lower and bytes.split know ASCII letters and ASCII white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """The sorted distinct ``k``-word shingles; a shorter text is one shingle, no words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(k, len(words))
    rolled = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        rolled = mix(rolled * _STEP + words[i:len(words) - width + 1 + i])
    return np.unique(rolled)
