"""Token ids of whole words, remembered between texts.

For a tokenizer that never joins text across a space, a text's ids are its
words' ids in order. Words repeat, so each worker asks the tokenizer once per
word and looks the rest up in a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from marketfold.llm.words import TextBlock, Words

_SLOTS = 1 << 22
_POOL = 1 << 23


class WordIds:
    """A direct-mapped table from word hashes to runs of ids in one pool."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(_SLOTS, dtype=np.uint64)
        self._starts = np.zeros(_SLOTS, dtype=np.int32)
        self._lengths = np.zeros(_SLOTS, dtype=np.int32)
        self.pool = np.empty(1 << 16, dtype=np.int32)
        self._used = 0

    def lookup(self, block: TextBlock, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where each word's ids start in ``pool``, and how many there are.
        Valid until the next call."""
        if self._used > _POOL:
            self._clear()
        slots = (words.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        starts, lengths = self._starts[slots].astype(np.int64), self._lengths[slots].astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != words.hashes)
        if len(missing):
            _, first, inverse = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            spelled = [
                block.data[a:b].tobytes().decode("utf-8", "replace")
                for a, b in zip(words.starts[new], words.ends[new], strict=True)
            ]
            new_starts, new_lengths = self._add(self._encode(spelled))
            starts[missing], lengths[missing] = new_starts[inverse], new_lengths[inverse]
            at = slots[new]
            self._keys[at], self._starts[at], self._lengths[at] = words.hashes[new], new_starts, new_lengths
        return starts, lengths

    def _add(self, encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        total = int(lengths.sum())
        if self._used + total > len(self.pool):
            grown = np.empty(2 * (self._used + total), dtype=np.int32)
            grown[: self._used] = self.pool[: self._used]
            self.pool = grown
        flat = np.fromiter((i for ids in encoded for i in ids), dtype=np.int32, count=total)
        self.pool[self._used : self._used + total] = flat
        starts = self._used + np.cumsum(lengths) - lengths
        self._used += total
        return starts, lengths


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` one after another."""
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return pool[shift + np.arange(len(shift))]
