"""Words of a text as 64-bit names, and names of longer stretches made from them."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words each task remembers; at about 150 bytes a word this bounds the cache to some 60 MB.
CACHED_WORDS = 400_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordNames(dict):
    """Maps UTF-8 words to 64-bit hashes and forgets all when too many are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word)
        return name

    def of(self, text: str) -> np.ndarray:
        """Names of the words between ASCII white space."""
        words = text.encode().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each input number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretch_names(names: np.ndarray, length: int) -> np.ndarray:
    """Name of every stretch of ``length`` consecutive words; empty if there are fewer."""
    n = len(names) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = names[:n].copy()
    for i in range(1, length):
        total *= FACTOR
        total += names[i : i + n]
    return mixed(total)
