"""Fuzzy duplicate lines across documents: one line of each group stays.

Lines are compared by their character shingles (runs of ``SHINGLE_BYTES`` bytes of
UTF-8). MinHash bands propose pairs, the full shingle sets confirm them, and
distributed union-find forms the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import setsketch, words
from marketfold.llm.saved import saved
from marketfold.llm.similar_sets import Banding, similar_groups
from marketfold.llm.tasks import map_batches, map_groups
from marketfold.sources.files import read_source

SHINGLE_BYTES = 8
#: About 3 in 100,000 pairs of lines that are 80 % alike share no bucket.
BANDING = Banding(bands=20, rows=4, percent=80)
#: Text bytes whose bucket keys meet in one task, on average.
PART_BYTES = 8 << 20
#: Size of the bitmap that picks the lines to compare (8 MB), and of Spark's bitmap pages.
FILTER_BITS, PAGE_BITS = 1 << 26, 1 << 15


class Lines:
    """The lines of a block of texts; blank ones have no key."""

    def __init__(self, block: words.TextBlock):
        self.block = block.lowered()
        data, offsets = self.block.data, self.block.offsets
        breaks = np.flatnonzero(data == 0x0A)
        self.starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
        self.ends = np.sort(np.concatenate([breaks, offsets[1:]]))
        counts = np.diff(np.searchsorted(breaks, offsets)) + 1
        self.owner = np.repeat(np.arange(block.n_texts), counts)
        self.number = np.arange(len(self.starts)) - np.repeat(np.cumsum(counts) - counts, counts)
        ink = np.append((data != 0x20) & (data - np.uint8(0x09) > 4), False)
        # Each range goes on to the next line's start, past a line feed at most.
        self.filled = np.flatnonzero(np.logical_or.reduceat(ink, self.starts) & (self.ends > self.starts))
        self.keys = words.hash_ranges(data, self.starts[self.filled], self.ends[self.filled])

    def shingles(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of the chosen filled lines, as ``shingles`` gives them."""
        return shingles(self.block.data, self.starts[self.filled[chosen]], self.ends[self.filled[chosen]])


def shingles(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of some byte ranges, repeats included, and their bounds. A range
    shorter than a shingle is one, padded with zeros."""
    data = np.concatenate([data, np.zeros(SHINGLE_BYTES, dtype=np.uint8)])
    # Every run of eight bytes, read in place as one number.
    runs = np.ndarray(len(data) - SHINGLE_BYTES + 1, dtype="<u8", buffer=data, strides=(1,))
    counts = np.maximum(ends - starts - SHINGLE_BYTES + 1, 1)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    values = runs[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)]
    short = np.flatnonzero(ends - starts < SHINGLE_BYTES)
    spare = (8 * (SHINGLE_BYTES - (ends - starts)[short])).astype(np.uint64)
    values[bounds[short]] &= np.uint64(2**64 - 1) >> spare
    return values, bounds


def line_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingles of each line of a column of lower-case lines."""
    block = words.whole_block(column)
    values, bounds = shingles(block.data, block.offsets[:-1], block.offsets[1:])
    return [_distinct(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _distinct(values: np.ndarray) -> np.ndarray:
    """As ``np.unique``, which is several times slower on such short arrays."""
    values = np.sort(values)
    new = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _binary(keys: np.ndarray) -> pa.Array:
    """64-bit keys as an Arrow column of 8 bytes each."""
    offsets = np.arange(len(keys) + 1, dtype=np.int32) * 8
    data = np.ascontiguousarray(keys.astype(">u8"))
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _send_bands(banding: Banding, parts: int):
    """Packed bucket keys and line keys of each block's distinct lines."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = words.mix(np.arange(1, banding.rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for block in words.text_blocks(batch["text"], 2 * words.BLOCK_BYTES):
                lines = Lines(block)
                keys, first = np.unique(lines.keys, return_index=True)
                if not len(keys):
                    continue
                values, bounds = lines.shingles(first)
                lowest = setsketch.lowest_values(words.mix(values), bounds, banding.n_registers)
                grouped = lowest.reshape(len(keys), banding.bands, banding.rows).astype(np.uint64)
                buckets = words.mix((grouped * scale).sum(axis=2) + np.arange(banding.bands, dtype=np.uint64)).ravel()
                owners = np.repeat(keys, banding.bands)
                part = buckets % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                filled, begins = np.unique(part[order], return_index=True)
                packed = [
                    pa.array([x.tobytes() for x in np.split(column[order], begins[1:])], pa.binary())
                    for column in (buckets, owners)
                ]
                yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int64)), *packed], ["part", "buckets", "keys"])

    return send


def _shared(group: pa.Table) -> pa.Table:
    """Members of the buckets that hold several distinct lines."""
    buckets, keys = (
        np.frombuffer(b"".join(group[name].to_pylist()), dtype=np.uint64) for name in ("buckets", "keys")
    )
    order = np.argsort(buckets)
    buckets, keys = buckets[order], keys[order]
    # Most buckets hold one line once; only the others are sorted by key too.
    repeated = np.zeros(len(keys), dtype=bool)
    repeated[1:] = buckets[1:] == buckets[:-1]
    repeated[:-1] |= repeated[1:]
    buckets, keys = buckets[repeated], keys[repeated]
    order = np.lexsort((keys, buckets))
    buckets, keys = buckets[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (buckets[1:] != buckets[:-1]) | (keys[1:] != keys[:-1])
    buckets, keys = buckets[new], keys[new]
    _, which, counts = np.unique(buckets, return_inverse=True, return_counts=True)
    shared = counts[which] > 1
    return pa.table(
        {"bucket": buckets[shared].view(np.int64), "set_key": _binary(keys[shared]), "n": counts[which][shared]}
    )


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits, one set per ``set_key`` by its last
    bits. It is of one size for any number of keys; more keys let more lines pass."""
    last = F.conv(F.hex(F.substring("set_key", 5, 4)), 16, 10).cast("long") % FILTER_BITS + 1
    pages = (
        keys.select(last.alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit").alias("page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    )
    bitmap = np.zeros((FILTER_BITS // PAGE_BITS, PAGE_BITS // 8), dtype=np.uint8)
    for row in pages.toLocalIterator():
        bitmap[row.page - 1] = np.frombuffer(row.bits, dtype=np.uint8)
    return bitmap.ravel()


def _numbered_lines(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """``(doc_id, line, set_key, items)`` for every line; blank ones have no key.
    ``items`` is the lower-case text of every line in ``keys``, at least once, and
    of some lines besides, else null. So only these lines are shuffled, not whole texts."""
    bitmap = texts.sparkSession.sparkContext.broadcast(_key_filter(keys))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.text_blocks(batch["text"]):
                lines = Lines(block)
                found, first = np.unique(lines.keys, return_index=True)
                bit = (found % np.uint64(FILTER_BITS)).astype(np.int64)
                chosen = (bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                at = lines.filled[first[chosen]]
                ranges = zip(lines.starts[at], lines.ends[at], strict=True)
                spelled = pa.array([lines.block.data[a:b].tobytes().decode("utf-8") for a, b in ranges], pa.string())
                n = len(lines.starts)
                columns = [
                    batch["doc_id"].take(pa.array(block.first_row + lines.owner)),
                    pa.array(lines.number),
                    _spread(_binary(lines.keys), lines.filled, n),
                    _spread(spelled, at, n),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line", "set_key", "items"])

    return map_batches(texts, number, "doc_id long, line long, set_key binary, items string")


def _spread(values: pa.Array, places: np.ndarray, length: int) -> pa.Array:
    """A column of ``length`` rows with the values at these places, else null."""
    source = np.full(length, -1)
    source[places] = np.arange(len(places))
    return values.take(pa.array(source, mask=source < 0))


def duplicate_lines(docs: DataFrame, banding: Banding = BANDING) -> DataFrame:
    """Find lines that repeat, exactly or nearly, anywhere in the documents.

    Of each group the line with the smallest ``(doc_id, line number)`` stays.
    Returns one row per ``doc_id``: ``n_lines``, ``n_removed`` and ``removed_lines``,
    the sorted numbers of its lines to drop, counted from 0. Lines end at line
    feeds; case of A-Z does not count; blank lines always stay. A null text is
    one blank line. Rows without a ``doc_id`` are left out, and rows that repeat
    an id are numbered alike.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, round(total / PART_BYTES))
    sent = map_batches(texts, _send_bands(banding, parts), "part long, buckets binary, keys binary")
    members = saved(map_groups(sent, ["part"], _shared, "bucket long, set_key binary, n long"), "shared")
    lines = saved(_numbered_lines(texts, members.select("set_key")), "lines")
    spelled = lines.where("items is not null").select("set_key", "items").dropDuplicates(["set_key"])
    groups = similar_groups(members, lambda _: spelled, banding, unpack=line_sets).withColumnRenamed("id", "set_key")
    placed = lines.join(groups, "set_key", "left").select(
        "doc_id", "line", F.coalesce("component", "set_key").alias("component")
    )
    firsts = (
        placed.where("component is not null")
        .groupBy("component")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    removed = F.col("first").isNotNull() & (F.struct("doc_id", "line") != F.col("first"))
    return (
        placed.join(firsts, "component", "left")
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_set(F.when(removed, F.col("line")))).alias("removed_lines"))
        .select("doc_id", "n_lines", F.size("removed_lines").cast("long").alias("n_removed"), "removed_lines")
    )


def without_lines(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` with the lines that ``duplicate_lines`` names cut from ``text``."""
    drops = decisions.where("n_removed > 0").select("doc_id", F.col("removed_lines").alias("_removed_lines"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed_lines", i.cast("long")))
    text = F.when(F.col("_removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return docs.join(drops, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate lines of every document."""
    return duplicate_lines(read_source(spark, source_dir, "documents"))
