"""Near-duplicate documents by their sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import setsketch, words
from marketfold.llm.saved import saved
from marketfold.llm.similar_sets import Banding, shared_buckets, similar_groups
from marketfold.llm.tasks import map_batches
from marketfold.sources.files import read_source

SHINGLE_WORDS = 5
#: For texts under 80 % to 85 % alike, a missed candidate is rarer than 1 in 2,000.
BANDING_85 = Banding(bands=21, rows=6, percent=85)
BANDING_80 = Banding(bands=28, rows=5, percent=80)


def shingle_sets(block: words.TextBlock, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. A text with fewer words than
    a shingle has one item, all of its words; a text without words has none."""
    split = words.split_words(block.lowered())
    hashes = words.window_hashes(split.hashes, size)
    sets = []
    for first, last in zip(split.bounds[:-1], split.bounds[1:], strict=True):
        if last - first >= size:
            sets.append(np.unique(hashes[first : last - size + 1]))
        elif last > first:
            sets.append(words.window_hashes(split.hashes[first:last], int(last - first)) + np.uint64(last - first))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets


def set_keys(sets: list[np.ndarray]) -> list[bytes | None]:
    """128 bits that name a set's contents; None for an empty set."""
    salt = np.uint64(0xA0761D6478BD642F)
    return [
        int(words.mix(s).sum()).to_bytes(8, "big") + int(words.mix(s ^ salt).sum()).to_bytes(8, "big") if len(s) else None
        for s in sets
    ]


def sketch_sets(sets: list[np.ndarray], n_registers: int) -> list[bytes | None]:
    """The registers of each set as bytes; None for an empty set."""
    filled = [s for s in sets if len(s)]
    if not filled:
        return [None] * len(sets)
    bounds = np.cumsum([0] + [len(s) for s in filled])
    rows = iter(setsketch.registers(np.concatenate(filled), bounds, n_registers))
    return [next(rows).tobytes() if len(s) else None for s in sets]


def _row_key() -> Column:
    """Tells rows apart by id and text, where an id repeats or is missing."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def near_duplicates(docs: DataFrame, banding: Banding = BANDING_85) -> DataFrame:
    """Link documents whose shingle sets are similar, and name each group.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept``, true for the
    document with that id. Case of A-Z does not count. Texts that are null or
    hold no words are linked with nothing. A row without a ``doc_id`` takes part
    in links and always stays; where an id repeats, each row is judged by its own text.
    """
    return _placed_rows(docs, banding).drop("row_key")


def _placed_rows(docs: DataFrame, banding: Banding) -> DataFrame:
    """``near_duplicates`` with the ``row_key`` of each row."""
    n_registers = banding.n_registers

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.text_blocks(batch["text"]):
                sets = shingle_sets(block)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(block.first_row, block.n_texts),
                        "row_key": batch["row_key"].slice(block.first_row, block.n_texts),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "set_key": pa.array(set_keys(sets), pa.binary()),
                        "registers": pa.array(sketch_sets(sets, n_registers), pa.binary()),
                    }
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text", _row_key().alias("row_key"))
    sketched = saved(
        map_batches(texts, sketch, "doc_id long, row_key long, n_shingles long, set_key binary, registers binary"),
        "sketches",
    )
    distinct = saved(
        sketched.where("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("row_key").alias("row_key"),
            F.first("n_shingles").alias("size"),
            F.first("registers").alias("registers"),
        ),
        "distinct-sets",
    )

    def items_of(keys: DataFrame) -> DataFrame:
        wanted = keys.join(distinct, "set_key").select("row_key")
        # Rows without an id share their key with each copy of their text; one is enough.
        nameless = texts.where("doc_id is null").groupBy("row_key").agg(F.first("text").alias("text"))
        sources = texts.where("doc_id is not null").select("row_key", "text").union(nameless)
        return map_batches(sources.join(wanted, "row_key").select("text"), _items, "set_key binary, items array<long>")

    sketches = distinct.select("set_key", "size", "registers")
    groups = similar_groups(saved(shared_buckets(sketches, banding), "buckets"), items_of, banding, sketches)
    placed = distinct.join(groups.withColumnRenamed("id", "set_key"), "set_key", "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("set_key", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (
        sketched.select("doc_id", "row_key", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
            "row_key",
        )
    )


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in words.text_blocks(batch["text"]):
            sets = shingle_sets(block)
            yield pa.RecordBatch.from_pydict(
                {
                    "set_key": pa.array(set_keys(sets), pa.binary()),
                    "items": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                }
            )


def drop_near_duplicates(docs: DataFrame, banding: Banding = BANDING_80) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all columns. Where an id
    repeats with another text, only the row whose text has a similar one goes."""
    dropped = _placed_rows(docs, banding).where("not kept").select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_row"))
    return docs.join(dropped, (F.col("doc_id") == F.col("_id")) & (_row_key() == F.col("_row")), "left_anti")


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near duplicates among all documents: at least 85 % of shingles shared."""
    return near_duplicates(read_source(spark, source_dir, "documents"))
