"""Test items that occur in training documents.

The items form a BM25 inverted index; every passage of every document queries it.
Impacts are scaled so that a passage holding a whole item scores 1 for it. Items
are kept in blocks with the largest impact of each word, as in block-max WAND: a
passage opens only blocks whose bound reaches the threshold, and scores are
exact there. What is retrieved counts as a leak if both the item's question and
its answer overlap with the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import words
from marketfold.llm.saved import saved
from marketfold.llm.tasks import map_batches
from marketfold.sources.files import read_source

THRESHOLD = 0.6
OVERLAP = 0.6
OVERLAP_WORDS = 3
BLOCK_ITEMS = 4
#: Items that one index holds; more items make more indexes, queried in turn.
INDEX_ITEMS = 2_000
MIN_PASSAGE_WORDS = 128
#: Words in so many of the items are taken as present in every passage at first.
COMMON_SHARE = 0.05
K1, B = 1.2, 0.75


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer: parted after the last question mark that
    has text behind it, else before the last third of the words."""
    asked = re.match(r"(.*\?)(\s*\S.*)", text, re.S)
    if asked:
        return asked[1], asked[2]
    tokens = text.split()
    cut = max(1, len(tokens) * 2 // 3)
    return " ".join(tokens[:cut]), " ".join(tokens[cut:])


def _grams(text: str) -> np.ndarray:
    block = words.whole_block(pa.array([text])).lowered()
    hashes = words.split_words(block, words.SYMBOLS).hashes
    return np.unique(words.window_hashes(hashes, max(1, min(OVERLAP_WORDS, len(hashes)))))


@dataclass
class ItemWords:
    """Counts over all items, for the words of one index: ``found_in`` says how many
    items hold each of the ``terms``, which are sorted."""

    n_items: int
    mean_words: float
    terms: np.ndarray
    found_in: np.ndarray

    def rarity(self, terms: np.ndarray) -> np.ndarray:
        found_in = self.found_in[np.searchsorted(self.terms, terms)]
        return np.log1p((self.n_items - found_in + 0.5) / (found_in + 0.5))


@dataclass
class ItemIndex:
    """Postings by word (``bounds`` into ``items`` and ``impacts``), the largest
    impact per word and block, and the items' own n-grams."""

    ids: list[int]
    terms: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    impacts: np.ndarray
    block_max: np.ndarray
    parts: list[tuple[np.ndarray, np.ndarray]]
    passage_words: int
    highest: np.ndarray
    common_weight: float

    @classmethod
    def build(cls, rows: list[tuple[int, str]], known: ItemWords) -> ItemIndex:
        block = words.whole_block(pa.array([text for _, text in rows])).lowered()
        split = words.split_words(block, words.SYMBOLS)
        sizes = np.diff(split.bounds)
        terms, which = np.unique(split.hashes, return_inverse=True)
        keys, counts = np.unique(which * len(rows) + split.owners(), return_counts=True)
        term, item = np.divmod(keys, len(rows))
        found_in = np.bincount(term)
        length = 1 - B + B * sizes[item] / known.mean_words
        impact = known.rarity(terms)[term] * counts * (K1 + 1) / (counts + K1 * length)
        whole = np.bincount(item, impact, len(rows))
        # Items alike in weight share a block, which keeps the bounds close.
        order = np.argsort(whole, kind="stable")
        place = np.argsort(order, kind="stable")
        impact = (impact / whole[item]).astype(np.float32)
        item = place[item]
        by_term = np.lexsort((item, term))
        block_max = np.zeros((len(terms), -(-len(rows) // BLOCK_ITEMS)), dtype=np.float32)
        np.maximum.at(block_max, (term, item // BLOCK_ITEMS), impact)
        common = found_in >= max(2, COMMON_SHARE * len(rows))
        questions = [split_item(rows[i][1]) for i in order]
        return cls(
            ids=[rows[i][0] for i in order],
            terms=terms,
            bounds=np.searchsorted(term, np.arange(len(terms) + 1)),
            items=item[by_term],
            impacts=impact[by_term],
            block_max=block_max,
            parts=[(_grams(question), _grams(answer)) for question, answer in questions],
            passage_words=max(MIN_PASSAGE_WORDS, 2 * int(sizes.max())),
            highest=np.where(common, 0, block_max.max(axis=1)),
            common_weight=float(np.bincount(item, impact * common[term], len(rows)).max()),
        )

    def retrieve(self, terms: np.ndarray, opened: np.ndarray) -> list[tuple[int, float]]:
        """Items of the opened blocks that reach the threshold for a passage."""
        counts = self.bounds[terms + 1] - self.bounds[terms]
        places = np.repeat(self.bounds[terms] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        places = places[opened[self.items[places] // BLOCK_ITEMS]]
        scores = np.bincount(self.items[places], self.impacts[places], len(self.ids))
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= THRESHOLD)]

    def leaks(self, block: words.TextBlock) -> Iterator[tuple[int, int, float, float, float]]:
        """``(text, item id, score, question overlap, answer overlap)``, one per
        text and item, from two rows of passages half a passage apart."""
        split = words.split_words(block.lowered(), words.SYMBOLS)
        place = np.searchsorted(self.terms, split.hashes)
        place[place == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[place] == split.hashes)
        place = place[known]
        owner = np.searchsorted(split.bounds, known, side="right") - 1
        within = known - split.bounds[owner]
        size, found = self.passage_words, {}
        rows = np.diff(split.bounds) // size + 2
        base = np.cumsum(rows) - rows
        for shift in (0, size // 2):
            passage = base[owner] + (within + shift) // size
            # A quick bound first: most passages lack the items' rarer words.
            rough = np.bincount(passage, self.highest[place]) + self.common_weight
            likely = rough[passage] >= THRESHOLD - 1e-4
            keys = np.unique(passage[likely] * len(self.terms) + place[likely])
            passages, terms = np.divmod(keys, len(self.terms))
            first = np.flatnonzero(np.diff(passages, prepend=-1))
            if not len(first):
                continue
            last = np.append(first[1:], len(keys))
            bounds = np.empty((len(first), self.block_max.shape[1]), dtype=np.float32)
            for at in range(0, len(first), 512):
                part = first[at : at + 512]
                rows_of = self.block_max[terms[part[0] : last[at + len(part) - 1]]]
                bounds[at : at + 512] = np.add.reduceat(rows_of, part - part[0])
            for i in np.flatnonzero((bounds >= THRESHOLD - 1e-4).any(axis=1)):
                text = int(np.searchsorted(base, passages[first[i]], side="right") - 1)
                hits = self.retrieve(terms[first[i] : last[i]], bounds[i] >= THRESHOLD - 1e-4)
                if hits:
                    number = int(passages[first[i]] - base[text])
                    begin = split.bounds[text] + max(0, number * size - shift)
                    end = min(split.bounds[text + 1], split.bounds[text] + (number + 1) * size - shift)
                    self._verify(split.hashes[begin:end], text, hits, found)
        for (text, item), values in sorted(found.items()):
            yield text, self.ids[item], *values

    def _verify(self, hashes: np.ndarray, text: int, hits: list[tuple[int, float]], found: dict) -> None:
        grams = {n: words.window_hashes(hashes, n) for n in range(1, OVERLAP_WORDS + 1)}
        here = np.concatenate(list(grams.values()))
        for item, score in hits:
            question, answer = (float(np.isin(part, here).mean()) if len(part) else 1.0 for part in self.parts[item])
            if min(question, answer) >= OVERLAP and score > found.get((text, item), (0.0,))[0]:
                found[text, item] = (min(score, 1.0), question, answer)


SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per item and distinct word, with how often it occurs there."""
    for batch in batches:
        for block in words.text_blocks(batch["text"]):
            split = words.split_words(block.lowered(), words.SYMBOLS)
            part = batch["part"].slice(block.first_row, block.n_texts)
            for i, (first, last) in enumerate(zip(split.bounds[:-1], split.bounds[1:], strict=True)):
                terms, counts = np.unique(split.hashes[first:last], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"part": pa.array([part[i].as_py()] * len(terms), pa.int64()), "word": terms.view(np.int64), "n": counts}
                )


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of about ``INDEX_ITEMS`` items each, built one after the other.

    Words are weighted by their counts over all items, so an item's scores do not
    depend on which others share its index.
    """
    # Items and documents are put in lower case by the same function, so that a copy has equal words.
    usable = items.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where(
        F.col("text").rlike("[0-9a-z\\x{80}-\\x{10FFFF}]")
    )
    n_items = usable.count()
    if not n_items:
        return
    parts = -(-n_items // INDEX_ITEMS)
    dealt = usable.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    counts = saved(
        map_batches(dealt.select("part", "text"), _item_words, "part long, word long, n long")
        .groupBy("word")
        .agg(F.count("*").alias("found_in"), F.sum("n").alias("n"), F.collect_set("part").alias("parts")),
        "item-words",
    )
    mean_words = (counts.agg(F.sum("n")).first()[0] or 0) / n_items
    for part in range(parts):
        # Both lists are as long as one index needs, whatever the number of items.
        rows = sorted(
            ((r.item_id, r.text) for r in dealt.where(F.col("part") == part).toLocalIterator()),
            key=lambda r: (r[0] is None, r),
        )
        if rows:
            own = counts.where(F.array_contains("parts", F.lit(part).cast("long"))).select("word", "found_in").toArrow()
            terms = own["word"].to_numpy().view(np.uint64)
            order = np.argsort(terms)
            yield ItemIndex.build(rows, ItemWords(n_items, mean_words, terms[order], own["found_in"].to_numpy()[order]))


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Items of ``items(item_id, text)`` that stand in documents.

    Returns one row per document and item: ``doc_id``, ``item_id``, ``score`` (the
    share of the item's BM25 weight found in one passage) and the shares of the
    question's and the answer's word triples found there. Case and punctuation
    do not count. Null texts and items without words match nothing; without
    items the result is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    found = docs.sparkSession.createDataFrame([], SCHEMA)
    for index in item_indexes(items):
        found = found.union(_leaks_of(texts, index))
    return found


def _leaks_of(texts: DataFrame, index: ItemIndex) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for block in words.text_blocks(batch["text"]):
                leaks = list(index.leaks(block))
                at, item, score, question, answer = zip(*leaks, strict=True) if leaks else ((),) * 5
                ids = batch["doc_id"].take(pa.array([block.first_row + i for i in at], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(item, pa.int64()), *(pa.array(x, pa.float64()) for x in (score, question, answer))],
                    ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

    return map_batches(texts, search, SCHEMA)


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no item stands, with all columns. Every row is judged
    by its own text, also where a ``doc_id`` repeats or is null; null texts stay."""
    rows = docs.select(F.struct("*").alias("row"), F.lower("text").alias("text"))
    for index in item_indexes(items):
        rows = _without_leaks(rows, index)
    return rows.select("row.*")


def _without_leaks(rows: DataFrame, index: ItemIndex) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), dtype=bool)
            for block in words.text_blocks(batch["text"]):
                clean[[block.first_row + text for text, *_ in shared.value.leaks(block)]] = False
            yield batch.filter(pa.array(clean))

    return map_batches(rows, keep, rows.schema)


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return benchmark_leaks(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
