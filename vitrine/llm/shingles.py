"""Word shingles of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from vitrine.llm.features import number_words

FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The hash of every word of each text, A-Z in lower case. ASCII white space separates words."""
    flat, sizes, words = number_words([t.lower() for t in texts])
    values = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))[flat]
    return np.split(values, np.cumsum(sizes)[:-1]) if texts else []


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """The hashes of all runs of ``size`` words (at most five) of one text, given its word hashes."""
    count = max(0, len(words) - size + 1)
    joined = np.full(count, size, dtype=np.uint64)
    for k in range(size):
        joined += words[k : k + count] * FACTORS[k]
    return _mix(joined)


def running_shingles(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Each text's shingle hashes in reading order.

    A shingle is ``size`` consecutive words. A text with fewer words is one
    shingle; a text without words has none.
    """
    return [word_runs(words, max(1, min(size, len(words)))) for words in word_hashes(texts)]
