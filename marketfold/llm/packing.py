"""Packing documents into training sequences next to lexically related ones.

Documents are put in the order of their most telling tokens, the commonest of
them first, and that order is cut into shards of bounded size. Documents that
share such tokens thus meet in one shard, however many shards there are. Each
shard builds a BM25 inverted index over its documents' tokens, weighted by how
rare they are in all documents. Every sequence starts from a seed; the seed's
tokens query the index, and the best neighbours not used yet fill the window in
order. The last one is cut where the window ends, and its rest seeds the next
sequence, so only a shard's end is short; that is split into sequences of a power
of two, which need no padding.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import words
from marketfold.llm.saved import saved
from marketfold.llm.tasks import map_batches
from marketfold.llm.word_ids import WordIds, gather
from marketfold.sources.files import read_source

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096
#: Tokens of one shard, on average; none has more than twice as many and a part.
SHARD_TOKENS = 4 << 20
#: A longer document is dealt to shards in parts of so many tokens.
PART_TOKENS = 16 * SEQUENCE_TOKENS
#: Tokens that decide a document's place in the order.
TELLING_TOKENS = 8
#: A token in more than one of so many documents of a shard is common there.
COMMON = 4
#: Ids that fit the two bytes in which tokens are stored.
ID_RANGE = 1 << 16
K1, B = 1.2, 0.75
_MARK = "<|endoftext|>"


#: Bytes whose neighbours may change how a word is taken apart: apostrophes,
#: the start of special tokens, and everything outside ASCII.
_DELICATE = np.zeros(256, dtype=np.int8)
_DELICATE[[ord("'"), ord("<"), *range(0x80, 0x100)]] = 1


class WordTokenizer:
    """Ids of whole texts under a tokenizer that lower-cases and parts words at
    white space, and letters and digits from symbols. Each distinct word is
    encoded once; new ones together, parted by a special token."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._mark = self._tokenizer.token_to_id(_MARK)
        self._words = WordIds(self._encode)

    def _encode(self, spelled: list[str]) -> list[list[int]]:
        plain = [i for i, word in enumerate(spelled) if _MARK not in word]
        found: list[list[int]] = [[] for _ in spelled]
        for at in range(0, len(plain), 512):
            part = plain[at : at + 512]
            ids = self._tokenizer.encode(_MARK.join(spelled[i] for i in part), add_special_tokens=False).ids
            begin = 0
            for i in part[:-1]:
                end = ids.index(self._mark, begin)
                found[i] = ids[begin:end]
                begin = end + 1
            found[part[-1]] = ids[begin:]
        for i in set(range(len(spelled))).difference(plain):
            found[i] = self._tokenizer.encode(spelled[i], add_special_tokens=False).ids
        return found

    def encode_block(self, block: words.TextBlock) -> list[np.ndarray]:
        """Each text's ids."""
        whole = words.split_words(block)
        delicate = np.concatenate(([0], np.cumsum(_DELICATE[block.data], dtype=np.int64)))
        kept = delicate[whole.ends] > delicate[whole.starts]
        inside = np.zeros(len(block.data) + 1, dtype=np.int8)
        inside[whole.starts[kept]] += 1
        inside[whole.ends[kept]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        data = np.where(inside, block.data, words.LOWER[block.data])
        kinds = np.where(inside, 1, words.WORDS_AND_SYMBOLS[block.data])
        block = words.TextBlock(block.first_row, data, block.offsets)
        split = words.split_kinds(block, kinds)
        starts, lengths = self._words.lookup(block, split)
        ids = gather(self._words.pool, starts, lengths)
        ends = np.concatenate(([0], np.cumsum(lengths)))[split.bounds]
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


@functools.lru_cache(maxsize=1)
def _word_tokenizer(tokenizer: str) -> WordTokenizer:
    """One tokenizer per worker, so that later tasks find its words known."""
    return WordTokenizer(tokenizer)


@dataclass
class TokenStatistics:
    """In how many documents each token id stands, and their number and mean length."""

    found_in: np.ndarray
    n_docs: int
    mean_length: float

    def __post_init__(self):
        self.rarity = np.log1p((self.n_docs - self.found_in + 0.5) / (self.found_in + 0.5))
        #: Place of each token id when the commonest comes first.
        self.rank = np.argsort(np.argsort(-self.found_in, kind="stable")).astype(">u2")

    @classmethod
    def of(cls, documents: list[np.ndarray]) -> TokenStatistics:
        found_in = np.zeros(ID_RANGE, dtype=np.int64)
        for ids in documents:
            found_in[np.unique(ids)] += 1
        return cls(found_in, len(documents), sum(map(len, documents)) / max(1, len(documents)))

    def impacts(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weight of tokens that stand ``counts`` times in documents of ``lengths``."""
        size = K1 * (1 - B + B * lengths / self.mean_length)
        return self.rarity[terms] * counts * (K1 + 1) / (counts + size)

    def telling(self, ids: np.ndarray) -> bytes:
        """A sort key: ranks of the weightiest tokens that other documents hold too."""
        terms, counts = np.unique(ids, return_counts=True)
        shared = self.found_in[terms] > 1
        terms, counts = terms[shared], counts[shared]
        best = np.argsort(-self.impacts(terms, counts, len(ids)), kind="stable")[:TELLING_TOKENS]
        return np.sort(self.rank[terms[best]]).tobytes()


class ShardIndex:
    """BM25 postings over the tokens of a shard's documents. Common
    tokens have a full row of impacts instead, which is faster to add up."""

    def __init__(self, ids: list[np.ndarray], statistics: TokenStatistics):
        n = len(ids)
        lengths = np.array([len(x) for x in ids])
        keys = np.concatenate(ids).astype(np.int64) * n + np.repeat(np.arange(n), lengths)
        keys.sort()
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(first, append=len(keys))
        terms, docs = np.divmod(keys[first], n)
        impacts = statistics.impacts(terms, counts, lengths[docs]).astype(np.float32)
        common = np.bincount(terms, minlength=ID_RANGE) * COMMON > n
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        full = common[terms]
        self.rows = np.zeros((int(common.sum()), n), dtype=np.float32)
        self.rows[self.row[terms[full]], docs[full]] = impacts[full]
        self.docs, self.impacts = docs[~full], impacts[~full]
        self.bounds = np.searchsorted(terms[~full], np.arange(ID_RANGE + 1))

    def neighbours(self, ids: np.ndarray) -> np.ndarray:
        """BM25 score of every document for the tokens of ``ids``."""
        terms = np.unique(ids)
        rows = self.row[terms]
        asked = np.zeros(len(self.rows), dtype=np.float32)
        asked[rows[rows >= 0]] = 1
        scores = asked @ self.rows
        places = [slice(self.bounds[t], self.bounds[t + 1]) for t in terms[rows < 0]]
        if places:
            docs = np.concatenate([self.docs[p] for p in places])
            scores += np.bincount(docs, np.concatenate([self.impacts[p] for p in places]), len(scores))
        return scores


def pack_shard(
    ids: list[np.ndarray], statistics: TokenStatistics, window: int = SEQUENCE_TOKENS
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every
    token of the shard once."""
    index = ShardIndex(ids, statistics)
    free = np.ones(len(ids), dtype=bool)
    sequence = offset = seed = 0
    queue: list[int] = []
    pieces: list[tuple[int, int, int]] = []  # of the sequence being filled
    last = -1
    for _ in range(len(ids)):
        if not queue:
            scores = index.neighbours(ids[last]) * free if last >= 0 else np.zeros(0)
            best = np.argsort(-scores, kind="stable")[:8] if len(scores) else []
            queue = [int(i) for i in best if scores[i] > 0][::-1]
        if queue:
            doc = queue.pop()
        else:
            while not free[seed]:
                seed += 1
            doc = seed
        free[doc] = False
        start = 0
        while start < len(ids[doc]):
            length = min(window - offset, len(ids[doc]) - start)
            pieces.append((doc, start, length))
            start, offset = start + length, offset + length
            if offset == window:
                at = 0
                for piece in pieces:
                    yield (*piece, sequence, at)
                    at += piece[2]
                pieces, offset, sequence, last = [], 0, sequence + 1, doc
                queue = []
        if last < 0 or not pieces[:-1]:
            last = doc
    yield from _split_rest(pieces, offset, sequence)


def _split_rest(pieces: list[tuple[int, int, int]], total: int, sequence: int) -> Iterator[tuple[int, int, int, int, int]]:
    """The short end as sequences whose lengths are powers of two."""
    room, at = 0, 0
    for doc, start, length in pieces:
        while length:
            if room == 0:
                room, at = 1 << (total.bit_length() - 1), 0
                total -= room
                sequence += 1
            part = min(room, length)
            yield doc, start, part, sequence - 1, at
            start, length, room, at = start + part, length - part, room - part, at + part


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pack all documents into sequences of at most ``SEQUENCE_TOKENS`` tokens.

    ``tokenizer`` is the JSON text of a word-level BPE tokenizer; ``END_ID``
    follows each document. Returns one row per piece: ``doc_id``, ``start`` (ids
    of its document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``
    in the sequence. A null text is an empty document of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokenizer(shared.value)
        for batch in batches:
            doc_ids = batch["doc_id"].to_pylist()
            for block in words.text_blocks(batch["text"]):
                rows = []
                for i, ids in enumerate(encoder.encode_block(block), block.first_row):
                    ids = np.append(ids, END_ID).astype("<u2")
                    rows += [
                        (doc_ids[i], at, len(ids), ids[at : at + PART_TOKENS].tobytes())
                        for at in range(0, len(ids), PART_TOKENS)
                    ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(column, kind)
                        for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)
                    ],
                    ["doc_id", "part_start", "doc_tokens", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    parts = saved(map_batches(texts, encode, "doc_id long, part_start long, doc_tokens long, ids binary"), "tokens")
    return _pack_parts(parts)


def _pack_parts(parts: DataFrame) -> DataFrame:
    """Pack ``(doc_id, part_start, doc_tokens, ids)``, the ids as unsigned 16-bit
    little-endian numbers."""
    n_parts, n_bytes = parts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("ids")), F.lit(0))).first()
    found_in = np.zeros(ID_RANGE, dtype=np.int64)
    counted = map_batches(parts.select("ids"), _count_documents, "token int, n long")
    for row in counted.groupBy("token").agg(F.sum("n").alias("n")).collect():
        found_in[row.token] = row.n
    statistics = TokenStatistics(found_in, n_parts, n_bytes / 2 / max(1, n_parts))
    shared = parts.sparkSession.sparkContext.broadcast(statistics)
    most_tokens = 2 * SHARD_TOKENS

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [shared.value.telling(ids) for ids in _token_ids(batch["ids"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "telling"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for shard in _shards(batches, most_tokens):
            packed, n_sequences = _pack_shard_rows(shard, shared.value, sequence)
            sequence += n_sequences
            yield from packed.to_batches()

    order = ["telling", "doc_id", "part_start"]
    # Written once, as both finding the shards' borders and dealing to them read it.
    placed = saved(
        map_batches(parts, place, "doc_id long, part_start long, doc_tokens long, ids binary, telling binary"), "placed"
    )
    dealt = placed.repartitionByRange(max(1, round(n_bytes / 2 / SHARD_TOKENS)), *order).sortWithinPartitions(*order)
    return map_batches(
        dealt.drop("telling"),
        pack,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def _token_ids(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype="<u2") for x in column]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a task each token stands."""
    found_in = np.zeros(ID_RANGE, dtype=np.int64)
    for batch in batches:
        found_in += TokenStatistics.of(_token_ids(batch["ids"])).found_in
    tokens = np.flatnonzero(found_in)
    yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int32()), pa.array(found_in[tokens])], ["token", "n"])


def _shards(batches: Iterator[pa.RecordBatch], most_tokens: int) -> Iterator[pa.Table]:
    """Consecutive rows as tables that end once they hold ``most_tokens``."""
    rows: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        ends = total + np.cumsum([len(x.as_buffer()) // 2 for x in batch["ids"]])
        begin = 0
        while begin < len(batch):
            end = min(len(batch), int(np.searchsorted(ends, most_tokens)) + 1)
            rows.append(batch.slice(begin, end - begin))
            total = int(ends[end - 1])
            if total >= most_tokens:
                yield pa.Table.from_batches(rows)
                rows, ends, total = [], ends - total, 0
            begin = end
    if rows:
        yield pa.Table.from_batches(rows)


def _pack_shard_rows(shard: pa.Table, statistics: TokenStatistics, first_sequence: int) -> tuple[pa.Table, int]:
    """The pieces of a shard, and the number of its sequences."""
    ids = _token_ids(shard["ids"])
    pieces = list(pack_shard(ids, statistics))
    doc, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
    sums = [zlib.crc32(ids[d][s : s + n].astype("<u4").tobytes()) for d, s, n, _, _ in pieces]
    packed = pa.table(
        {
            "doc_id": shard["doc_id"].take(pa.array(doc)).combine_chunks(),
            "start": shard["part_start"].to_numpy()[doc] + start,
            "length": length,
            "ids_crc32": pa.array(sums, pa.int64()),
            "doc_tokens": shard["doc_tokens"].to_numpy()[doc],
            "sequence_id": first_sequence + sequence,
            "offset": offset,
        }
    )
    return packed, int(sequence.max()) + 1


def pack_with_files(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``pack_documents`` with the tokenizer file of a folder, by default the
    one that ``TOKENIZER_DIR`` names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        return pack_documents(docs, file.read())


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_with_files(read_source(spark, source_dir, "documents"))
