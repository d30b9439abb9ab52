"""A wavelet matrix over the kinds of characters in a text.

Every byte of UTF-8 text gets a kind that says whether a character, a word or a
line begins there. The matrix keeps one row of bits per bit of the kind, packed,
with a running count for every 64 of them: about half a byte per byte of text.
It answers how many bytes of a kind stand before any place (rank); summed over
the kinds that begin a unit, that is the number of units before the place, and
bisection on these sums finds where a given unit begins.
"""

from __future__ import annotations

import numpy as np

from marketfold.llm import words

#: Bits of a byte's kind: what begins there.
BEGINS = {"characters": 1, "words": 2, "lines": 4}
_LEVELS = 3
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def byte_kinds(block: words.TextBlock) -> np.ndarray:
    """What begins at each byte of a block of texts. A word is a run of
    characters other than white space; a line ends with its line feed."""
    data = block.data
    begins = np.zeros(len(data), dtype=bool)
    begins[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
    after_feed, after_space = begins.copy(), begins
    after_feed[1:] |= data[:-1] == 0x0A
    blank = words.WHITE_SPACE[data] == 0
    after_space[1:] |= blank[:-1]
    character = (data & 0xC0) != 0x80
    kinds = character.astype(np.uint8)
    kinds |= (character & after_space & ~blank).astype(np.uint8) << 1
    kinds |= (character & after_feed).astype(np.uint8) << 2
    return kinds


class _Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, dtype="<u8")
        self.words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    def ones(self, places: np.ndarray) -> np.ndarray:
        at, rest = places >> 6, (places & 63).astype(np.uint64)
        return self.before[at] + np.bitwise_count(self.words[at] & ~(_ALL << rest))


class WaveletMatrix:
    """Rank and bisection over a sequence of kinds below ``2 ** _LEVELS``."""

    def __init__(self, kinds: np.ndarray):
        self.present = np.flatnonzero(np.bincount(kinds, minlength=1 << _LEVELS))
        self.levels: list[tuple[_Bits, int]] = []
        for level in reversed(range(_LEVELS)):
            ones = (kinds >> level & 1).astype(bool)
            self.levels.append((_Bits(ones), len(kinds) - int(ones.sum())))
            kinds = np.concatenate((kinds[~ones], kinds[ones]))

    def rank(self, kind: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``kind`` stands from ``begin`` up to, not including, ``end``."""
        for level, (bits, n_zeros) in zip(reversed(range(_LEVELS)), self.levels, strict=True):
            if kind >> level & 1:
                begin, end = n_zeros + bits.ones(begin), n_zeros + bits.ones(end)
            else:
                begin, end = begin - bits.ones(begin), end - bits.ones(end)
        return end - begin

    def units(self, unit: str, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How many units begin in each range."""
        counts = np.zeros(len(begin), dtype=np.int64)
        for kind in self.present:
            if kind & BEGINS[unit]:
                counts += self.rank(int(kind), begin, end)
        return counts

    def cut(self, unit: str, begin: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Where each range is cut so that its first ``n`` units stand before the
        cut: at its begin for none of them, at its end for all."""
        low, high = begin.copy(), end.copy()  # the cut is the last place with at most n units before it
        while (open_ := low < high).any():
            middle = (low + high + 1) >> 1
            fits = self.units(unit, begin, middle) <= n
            low = np.where(open_ & fits, middle, low)
            high = np.where(open_ & ~fits, middle - 1, high)
        return np.where(n == 0, begin, low)
