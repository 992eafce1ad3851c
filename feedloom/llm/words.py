"""Words of a text and their hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

MEMO_WORDS = 700_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordMemo(dict):
    """A function of a word, remembered for at most ``MEMO_WORDS`` words at a time."""

    def __init__(self, of: Callable[[bytes], float]) -> None:
        super().__init__()
        self.of = of

    def __missing__(self, word: bytes) -> float:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self.of(word)
        if len(word) <= 48:
            self[word] = value
        return value


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z only) runs of characters other than ASCII white space, in UTF-8."""
    return text.encode().lower().split() if text else []


def shingles(text: str | None, width: int, hashes: WordMemo) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; of the whole text if it has fewer words."""
    found = words(text)
    if not found:
        return np.empty(0, "u8")
    h = np.fromiter(map(hashes.__getitem__, found), "u8", len(found))
    width = min(width, len(h))
    n = len(h) - width + 1
    mixed = np.full(n, width, "u8")
    for k in range(width):
        mixed = (mixed ^ h[k : k + n]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def word_hashes() -> WordMemo:
    return WordMemo(xxhash.xxh3_64_intdigest)
