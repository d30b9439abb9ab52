"""Word splitting and hashing with numpy, straight on Arrow string buffers.

Every operator that compares wording works on 64-bit word hashes. They are
computed for whole record batches at once, without making a Python string per
word. ``text_blocks`` cuts a record batch into blocks of bounded size first, so
memory follows the block and the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BLOCK_ROWS = 1000
_STRIDE = 1 << 16


def byte_kinds(*separators: tuple[int, int]) -> np.ndarray:
    """A 256-entry table of byte kinds: 0 for separators, given as inclusive
    ranges, and 1 for everything else. Words are runs of one kind above 0."""
    kinds = np.ones(256, dtype=np.uint8)
    for low, high in separators:
        kinds[low : high + 1] = 0
    return kinds


#: Words end at a space, tab, line feed, vertical tab, form feed or carriage return.
WHITE_SPACE = byte_kinds((0x20, 0x20), (0x09, 0x0D))
#: Words end at every ASCII character that is neither a digit nor a letter.
SYMBOLS = byte_kinds((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Runs of symbols are words too, apart from the letters they touch.
WORDS_AND_SYMBOLS = np.where(WHITE_SPACE == 0, 0, 2 - SYMBOLS).astype(np.uint8)
#: Words end at spaces only.
SPACES = byte_kinds((0x20, 0x20))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(20_240_607)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_STRIDE, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(_STRIDE, pow(_BASE, -1, 2**64), dtype=np.uint64))
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


@dataclass
class TextBlock:
    """Some consecutive texts: their bytes and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBlock:
        """The same texts with A-Z in lower case."""
        capital = (self.data - np.uint8(ord("A")) < 26).view(np.uint8)
        return TextBlock(self.first_row, self.data | (capital << np.uint8(5)), self.offsets)


@dataclass
class Words:
    """The words of a block: byte ranges, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts. A null is an empty text;
    a text longer than ``block_bytes`` forms a block of its own."""
    row = 0
    while row < len(column):
        block = whole_block(column.slice(row, _BLOCK_ROWS), row)
        end = max(1, int(np.searchsorted(block.offsets, block_bytes, side="right")) - 1)
        yield TextBlock(row, block.data[: block.offsets[end]], block.offsets[: end + 1])
        row += end


def whole_block(column: pa.Array, first_row: int = 0) -> TextBlock:
    """A string column as one block, whatever its size."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    return TextBlock(first_row, data[offsets[0] : offsets[-1]], offsets - offsets[0])


def split_words(block: TextBlock, kinds: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of one kind of byte within each text, with their hashes."""
    return split_kinds(block, kinds[block.data])


def split_kinds(block: TextBlock, kind: np.ndarray) -> Words:
    """As ``split_words``, with the kind of every byte of the block given."""
    edges = np.ones(len(kind) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=edges[1:-1])
    edges[block.offsets] = True
    filled = kind != 0
    starts = np.flatnonzero(edges[:-1] & filled)
    ends = np.flatnonzero(edges[1:] & filled) + 1
    return Words(starts, ends, hash_ranges(block.data, starts, ends), np.searchsorted(starts, block.offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each byte range. Ranges must not overlap and must be
    in order. Running sums are taken over strides that begin at a range, so the
    power tables stay small; a range longer than a stride is hashed in parts."""
    hashes = np.zeros(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        base = starts[word]
        last = int(np.searchsorted(ends, base + _STRIDE, side="right"))
        if last == word:
            hashes[word] = _hash_long(data[base : ends[word]])
            word += 1
            continue
        part = data[base : ends[last - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _POWERS[: len(part)], out=sums[1:])
        first, after = starts[word:last] - base, ends[word:last] - base
        hashes[word:last] = (sums[after] - sums[first]) * _INVERSES[first]
        word = last
    return mix(hashes + (ends - starts).astype(np.uint64))


def _hash_long(data: np.ndarray) -> np.uint64:
    total = 0
    for at in range(0, len(data), _STRIDE):
        part = data[at : at + _STRIDE]
        total = total * 0x100000001B3 + int(np.sum(_BYTE_VALUES[part] * _POWERS[: len(part)]))
    return np.uint64(total % 2**64)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive values (runs may cross texts; the
    caller keeps those that do not)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = hashes[:n] * _PLACES[0]
    for place in range(1, size):
        total += hashes[place : place + n] * _PLACES[place]
    return mix(total)


def window_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """First positions of the runs of ``size`` words that stay in one text."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    skipped = np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)
    return np.arange(int(counts.sum())) + skipped
