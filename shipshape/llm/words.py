"""Stable numeric codes of words, for hashing word sequences in bulk."""

from __future__ import annotations

import numpy as np
import xxhash


class WordCodes(dict):
    """Maps words (bytes) to 64-bit codes that are the same in every process.

    Remembers at most ``memory`` words and then starts afresh.
    """

    def __init__(self, memory: int = 250_000):
        super().__init__()
        self.memory = memory

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.memory:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(word)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        """The codes of ``words`` as unsigned 64-bit integers."""
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text in UTF-8: runs of anything but ASCII white space.

    ``lower`` turns A-Z, and no other letters, to lower case.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def scramble(codes: np.ndarray) -> np.ndarray:
    """Mix 64-bit codes so that each output bit depends on all input bits."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return codes ^ (codes >> np.uint64(32))


def run_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """A code for every run of ``length`` consecutive word codes, in order."""
    if len(codes) < length:
        return codes[:0]
    out = np.zeros(len(codes) - length + 1, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(0xD6E8FEB86659FD93) + codes[k:len(codes) - length + 1 + k]
    return scramble(out)
