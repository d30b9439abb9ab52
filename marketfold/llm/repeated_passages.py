"""Passages that repeat across documents, removed from all but the first.

A window is a run of ``WINDOW_WORDS`` words. Documents are split into blocks by
ranges of ``doc_id``, so "in a smaller document" means in an earlier block or
earlier in the same one. Three steps, each spread over the cluster:

1. Every block sends the hashes of its distinct windows, dealt by hash.
2. For each hash, the blocks after the first one that has it are told so, with
   one bit per window they sent.
3. Every block compiles phrases of the passages confirmed to recur into Aho-Corasick
   automata of bounded size and streams its documents through them, to locate
   every occurrence and drop the words it covers.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import words
from marketfold.llm.tasks import map_groups
from marketfold.session import ship_package
from marketfold.sources.files import read_source

WINDOW_WORDS = 13
BLOCK_BYTES = 6 << 20
PART_BYTES = 16 << 20
#: Words of the phrases that the automata look for.
SEED_WORDS = (WINDOW_WORDS + 1) // 2
#: Phrases per automaton. Their words must fit the code points of a string.
AUTOMATON_PHRASES = 100_000
#: Stands for every word that no phrase of the automaton holds.
_OTHER = 1
_NOT_RECURRING = -2


class BlockWindows:
    """The words and windows of a block of documents, in order of ``doc_id``."""

    def __init__(self, texts: pa.Table):
        # Rows without an id come last; equal ids count as one document.
        texts = texts.sort_by([("order", "ascending")]).combine_chunks()
        column = texts["text"].combine_chunks()
        self.texts = texts
        self.block = words.whole_block(column)
        split = words.split_words(self.block)
        self.bounds, self.hashes = split.bounds, split.hashes
        self.starts = words.window_starts(split.bounds, WINDOW_WORDS)
        windows = words.window_hashes(split.hashes, WINDOW_WORDS)
        self.windows = windows[self.starts]
        order = np.unique(texts["order"].to_numpy(), return_inverse=True)[1]
        self.document = np.repeat(order, np.maximum(np.diff(split.bounds) - WINDOW_WORDS + 1, 0))
        # Windows are sorted by document, so the first of each kind is in the smallest one.
        self.distinct, self.first, self.kind = np.unique(self.windows, return_index=True, return_inverse=True)


def _send_windows(parts: int):
    def send(group: pa.Table) -> pa.Table:
        distinct = BlockWindows(group).distinct
        part = distinct % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        filled, first = np.unique(part[order], return_index=True)
        chunks = np.split(distinct[order], first[1:]) if len(filled) else []
        return pa.table(
            {
                "part": pa.array(filled.astype(np.int64)),
                "block": pa.array([group["block"][0].as_py()] * len(filled), pa.int64()),
                "windows": pa.array([c.tobytes() for c in chunks], pa.binary()),
            }
        )

    return send


def _mark_seen(group: pa.Table) -> pa.Table:
    """Which of the windows that each block sent also stand in an earlier one."""
    group = group.sort_by("block")
    sent = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in group["windows"]]
    together = np.concatenate(sent)
    # A stable sort keeps the blocks in order within equal windows.
    order = np.argsort(together, kind="stable")
    ranked = together[order]
    seen = np.zeros(len(together), dtype=bool)
    seen[order[1:]] = ranked[1:] == ranked[:-1]
    bits = np.split(seen, np.cumsum([len(x) for x in sent])[:-1])
    return pa.table(
        {"block": group["block"], "part": group["part"], "seen": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())}
    )


def _repeated(found: BlockWindows, flags: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows that recur, and the document of this block in which each
    may stay (-1 if an earlier block has it)."""
    seen = np.zeros(len(found.distinct), dtype=bool)
    part = found.distinct % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
    for number, bits in zip(flags["part"].to_pylist(), flags["seen"].to_pylist(), strict=True):
        places = order[bounds[number] : bounds[number + 1]]
        seen[places] = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), count=len(places)).astype(bool)
    home = found.document[found.first]
    elsewhere = np.zeros(len(found.distinct), dtype=bool)
    elsewhere[found.kind[found.document != home[found.kind]]] = True
    recurring = np.flatnonzero(seen | elsewhere)
    return recurring, np.where(seen, -1, home)[recurring]


def _covered(found: BlockWindows, recurring: np.ndarray, home: np.ndarray) -> np.ndarray:
    """Words covered by a recurring window outside the document it stays in.

    Of every ``SEED_WORDS`` places one begins a seed, so each window holds a whole
    seed. The automata look for seeds; around each one that occurs, the windows
    it can belong to are compared with those of the passage it comes from.
    """
    n_words = len(found.hashes)
    window_at = np.full(n_words + SEED_WORDS, -1)
    window_at[found.starts] = np.arange(len(found.starts))
    stays = np.full(len(found.distinct), _NOT_RECURRING)
    stays[recurring] = home
    begins = found.starts[found.first[recurring]]
    sources = np.unique(-(-begins // SEED_WORDS) * SEED_WORDS)
    seeds = words.window_hashes(found.hashes, SEED_WORDS)[sources]
    sources = sources[np.argsort(seeds, kind="stable")]
    _, first, counts = np.unique(np.sort(seeds), return_index=True, return_counts=True)
    marked = np.zeros(n_words + WINDOW_WORDS, dtype=np.int64)
    for at in range(0, len(first), AUTOMATON_PHRASES):
        ends, phrases = _occurrences(found.hashes, sources[first[at : at + AUTOMATON_PHRASES]])
        # A seed may come from several passages; all of them are compared.
        n = counts[at + phrases]
        here = np.repeat(ends - SEED_WORDS + 1, n)
        there = sources[np.repeat(first[at + phrases] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        for back in range(SEED_WORDS):
            inside = (here >= back) & (there >= back)
            place, source = window_at[here[inside] - back], window_at[there[inside] - back]
            both = (place >= 0) & (source >= 0)
            place, source = place[both], source[both]
            kind = found.kind[place]
            same = (kind == found.kind[source]) & (stays[kind] != _NOT_RECURRING)
            place = place[same & (stays[kind] != found.document[place])]
            marked[found.starts[place]] = 1
    reach = np.cumsum(marked)
    return reach[:n_words] - np.concatenate((np.zeros(WINDOW_WORDS, dtype=np.int64), reach))[:n_words] > 0


def _occurrences(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place where one of the phrases that begin at ``begins`` ends, and
    which phrase it is. Words are coded as characters of one string."""
    used = np.unique(hashes[(begins[:, None] + np.arange(SEED_WORDS)).ravel()])
    place = np.minimum(np.searchsorted(used, hashes), len(used) - 1)
    codes = np.where(used[place] == hashes, place + _OTHER + 1, _OTHER)
    codes = np.where(codes >= 0xD800, codes + 0x800, codes)  # no surrogates
    stream = codes.astype("<u4").tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton()
    for phrase, begin in enumerate(begins.tolist()):
        automaton.add_word(stream[begin : begin + SEED_WORDS], phrase)
    automaton.make_automaton()
    hits = np.array(list(automaton.iter(stream)), dtype=np.int64).reshape(-1, 2)
    return hits[:, 0], hits[:, 1]


def _remove(parts: int):
    def remove(texts: pa.Table, flags: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({n: pa.array([], t) for n, t in _FIELDS})
        found = BlockWindows(texts)
        covered = _covered(found, *_repeated(found, flags, parts))
        kept = []
        data, offsets = found.block.data, found.block.offsets
        for i in range(found.block.n_texts):
            spelled = data[offsets[i] : offsets[i + 1]].tobytes().split()
            gone = covered[found.bounds[i] : found.bounds[i + 1]]
            if gone.any():
                spelled = [word for word, drop in zip(spelled, gone.tolist(), strict=True) if not drop]
            kept.append(b" ".join(spelled))
        removed = np.concatenate(([0], np.cumsum(covered)))[found.bounds]
        columns = (found.texts["doc_id"], np.diff(found.bounds), np.diff(removed), [k.decode("utf-8", "replace") for k in kept])
        return pa.table({name: column for (name, _), column in zip(_FIELDS, columns, strict=True)}, pa.schema(_FIELDS))

    return remove


_FIELDS = [("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Drop every word covered by a window that also stands in a document with a
    smaller ``doc_id``; windows are judged on the texts as given.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the kept
    words joined by single spaces. Words are parted by ASCII white space. A null
    text has no words. Rows without a ``doc_id`` count as one document after all
    others, rows that repeat an id as one document.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    texts = docs.select(F.col("doc_id").cast("long"), "text", order.alias("order"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, parts = max(1, round(total / BLOCK_BYTES)), max(1, round(total / PART_BYTES))
    placed = texts.withColumn("position", F.col("order").cast("double"))
    if blocks > 1:
        cuts = placed.approxQuantile("position", [i / blocks for i in range(1, blocks)], 0.1 / blocks)
        splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
        placed = Bucketizer(splits=splits, inputCol="position", outputCol="block").transform(placed)
    else:
        placed = placed.withColumn("block", F.lit(0))
    placed = placed.select("doc_id", "text", "order", F.col("block").cast("long").alias("block"))
    sent = map_groups(placed, ["block"], _send_windows(parts), "part long, block long, windows binary")
    flags = map_groups(sent, ["part"], _mark_seen, "block long, part long, seen binary")
    ship_package(docs.sparkSession)
    return (
        placed.groupBy("block")
        .cogroup(flags.groupBy("block"))
        .applyInArrow(_remove(parts), "doc_id long, n_words long, n_removed long, kept_text string")
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without repeated passages, its kept text as a digest."""
    kept = remove_repeated_passages(read_source(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
