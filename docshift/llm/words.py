"""Words, shingles and hashes that several operators share."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: the space and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Words whose hash a worker remembers.
REMEMBERED_WORDS = 100_000


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class WordHashes(dict):
    """64-bit hash of each word (as bytes), the same in every process."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


HASHES = WordHashes()


def scrambled(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words in a text with A-Z lower-cased.

    A text with fewer words has its whole sequence as one shingle, and one without words has none.
    """
    words = HASHES.of(text.encode("utf-8").lower().split())
    if not len(words):
        return words
    size = min(size, len(words))
    total = words[: len(words) - size + 1]
    for i in range(1, size):
        total = scrambled(total) + words[i : len(words) - size + 1 + i]
    return np.unique(scrambled(total))
