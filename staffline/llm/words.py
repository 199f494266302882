"""Words as rows of numbers: hashed character n-grams and a bounded cache.

Text repeats its words, so whatever depends on a word alone is computed once
per distinct word for all of them together, and texts become arrays of rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np

LETTERS = re.compile(r"[^\W\d_]+")


def word_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, starts, lengths)`` of all words, each between two zero marks."""
    codes = np.frombuffer(("\0" + "\0\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return codes, np.cumsum(lengths) - lengths, lengths


def ngram_buckets(words: list[str], sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of the marked words as ``(word number, bucket)`` pairs, in word order per size."""
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes, starts, lengths = word_codes(words)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
    owners, hashed = [], []
    rolling = np.zeros(len(codes), np.uint64)
    for n in range(1, max(sizes) + 1):
        # Codes past the end of a word enter only n-grams that are dropped here.
        ahead = np.zeros(len(codes), np.uint64)
        ahead[: len(codes) - n + 1] = codes[n - 1 :]
        rolling = (rolling + ahead + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        rolling ^= rolling >> np.uint64(29)
        if n in sizes:
            whole = left >= n
            owners.append(owner[whole])
            hashed.append((rolling[whole] >> np.uint64(20)) % np.uint64(buckets))
    return np.concatenate(owners), np.concatenate(hashed).astype(np.int64)


class WordTable:
    """Rows of a function of single words, kept for the words seen lately.

    ``rows_of(list of distinct words)`` returns one row each. The table starts
    anew when it holds ``limit`` words, which bounds its memory and changes no
    result.
    """

    def __init__(self, rows_of: Callable[[list[str]], np.ndarray], limit: int = 150_000) -> None:
        self.rows_of, self.limit = rows_of, limit
        self.index: dict[str, int] = {}
        self.table: np.ndarray | None = None

    def lookup(self, words: list[str]) -> np.ndarray:
        """Each word's row number in ``table``, valid until the next call."""
        new = list(set(words).difference(self.index))
        if self.index and len(self.index) + len(new) > self.limit:
            self.index.clear()
            new = list(set(words))
        if new or self.table is None:
            rows = self.rows_of(new)
            used = len(self.index)
            if self.table is None or used + len(new) > len(self.table):
                grown = np.zeros((max(2 * (used + len(new)), 1024), *rows.shape[1:]), rows.dtype)
                if used:
                    grown[:used] = self.table[:used]
                self.table = grown
            self.table[used : used + len(new)] = rows
            self.index.update(zip(new, range(used, used + len(new)), strict=True))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))

    def rows(self, words: list[str]) -> np.ndarray:
        """Each word's row of ``table``."""
        found = self.lookup(words)
        return self.table[found]
