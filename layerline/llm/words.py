"""The words of a text, as the operators on word runs compare them."""

from __future__ import annotations

import numpy as np
import xxhash

# Words to an n-gram, wherever texts are compared by n-grams.
GRAM_WORDS = 5

# ASCII digits, letters and the bytes of all non-ASCII characters make words; A-Z count as a-z.
NORMAL_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 32
                     for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text in order."""
    return text.translate(NORMAL_BYTES).split()


class WordGrams(dict):
    """Hashes of a text's n-grams of words; the hashes of words are kept for reuse."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, text: str | None, words: int = GRAM_WORDS) -> np.ndarray:
        """The distinct n-gram hashes of a text in order; a shorter text is one n-gram."""
        found = words_of((text or "").encode())
        if not found:
            return np.zeros(0, dtype=np.uint64)
        hashes = np.fromiter(map(self.__getitem__, found), dtype=np.uint64, count=len(found))
        length = min(words, len(found))
        grams = np.full(len(found) - length + 1, length, dtype=np.uint64)
        for place in range(length):
            grams = (grams ^ hashes[place:len(found) - length + 1 + place]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(29)
        return np.unique(grams)
