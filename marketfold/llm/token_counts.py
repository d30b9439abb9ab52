"""Exact token counts under a SentencePiece BPE model.

A huge text is encoded in overlapping chunks. Two neighbouring encodings are
joined at a token that both have at the same place: every pair of neighbouring
tokens of the joined sequence then stands in one of the two encodings, so no
merge can cross a border between them, and the sequence is the encoding of the
whole. If the overlap holds no such token, it is widened.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import words
from marketfold.llm.tasks import map_batches
from marketfold.llm.word_ids import WordIds
from marketfold.sources.files import read_source

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
TOKEN_LIMIT = 4096
_SPACE_MARK = "▁"


class PieceCounter:
    """Counts the tokens of texts as the SentencePiece library gives them."""

    def __init__(self, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        # Words are independent only if no piece goes on after a space.
        self.by_word = not any(re.search(f"[^{_SPACE_MARK}]{_SPACE_MARK}", piece) for piece in pieces)
        self._words = WordIds(lambda texts: self.processor.encode(texts, num_threads=1))

    def count_block(self, block: words.TextBlock) -> np.ndarray:
        """Tokens of each text of a block."""
        split = words.split_words(block, words.SPACES)
        counts = np.full(block.n_texts, -1, dtype=np.int64)
        if self.by_word:
            _, lengths = self._words.lookup(block, split)
            sums = np.concatenate(([0], np.cumsum(lengths)))
            counts = sums[split.bounds[1:]] - sums[split.bounds[:-1]]
            counts[~self._evenly_spaced(block, split)] = -1
        sizes = np.diff(block.offsets)
        for i in np.flatnonzero((counts < 0) | (sizes > self.chunk)):
            text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode("utf-8", "replace")
            counts[i] = self.count(text)
        return counts

    @staticmethod
    def _evenly_spaced(block: words.TextBlock, split: words.Words) -> np.ndarray:
        """Texts whose words are parted by single spaces, without space marks."""
        n_words = np.diff(split.bounds)
        spaces = np.concatenate(([0], np.cumsum(block.data == 0x20)))
        n_spaces = spaces[block.offsets[1:]] - spaces[block.offsets[:-1]]
        mark = _SPACE_MARK.encode()
        marked = np.zeros(block.n_texts, dtype=bool)
        data = block.data.tobytes()
        at = data.find(mark)
        while at >= 0:
            marked[np.searchsorted(block.offsets, at, side="right") - 1] = True
            at = data.find(mark, at + 1)
        single = (n_spaces == np.maximum(n_words - 1, 0)) & ~marked
        filled = n_words > 0
        first, last = split.bounds[:-1][filled], split.bounds[1:][filled] - 1
        single[filled] &= (split.starts[first] == block.offsets[:-1][filled]) & (
            split.ends[last] == block.offsets[1:][filled]
        )
        return single

    def count(self, text: str) -> int:
        """Tokens of one text; a long one is encoded in overlapping chunks."""
        if len(text) <= self.chunk:
            return len(self.processor.encode(text))
        total, at = 0, 0
        tokens = self._tokens(text, 0, self.chunk)
        end = self.chunk
        while end < len(text):
            joined = None
            overlap = self.overlap
            while joined is None:
                begin = max(0, end - overlap)
                after = min(len(text), end + self.chunk)
                following = self._tokens(text, begin, after)
                joined = self._common(tokens, following, begin)
                if begin == 0:
                    joined = joined or (0, 0)
                overlap *= 2
            left, right = joined
            total += left - at
            tokens, at, end = following, right, after
        return total + len(tokens) - at

    def _tokens(self, text: str, begin: int, end: int) -> list[tuple[int, int, int]]:
        encoded = self.processor.encode(text[begin:end], return_type="offset_mapping")
        return [(i, begin + a, begin + b) for i, (a, b) in zip(encoded["ids"], encoded["offsets"], strict=True)]

    @staticmethod
    def _common(left: list[tuple], right: list[tuple], begin: int) -> tuple[int, int] | None:
        """Positions in both lists of a token they share, if there is one. The
        first token of a chunk may hold an added space, so it does not count."""
        places = {token: i for i, token in enumerate(right) if token[1] > begin and token[2] > token[1]}
        for i in range(len(left) - 1, -1, -1):
            if left[i][1] <= begin:
                return None
            if left[i] in places:
                return i, places[left[i]]
        return None


@functools.lru_cache(maxsize=1)
def _piece_counter(model: bytes) -> PieceCounter:
    """One counter per worker, so that later tasks find its words known."""
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` of every whole text, under the
    SentencePiece model whose file contents are given. No begin or end tokens
    are added. A null text counts as empty and has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _piece_counter(shared.value)
        for batch in batches:
            for block in words.text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first_row, block.n_texts),
                        pa.array(np.diff(block.offsets)),
                        pa.array(counter.count_block(block)),
                    ],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(texts, count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        counted = count_tokens(read_source(spark, source_dir, "documents"), file.read())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
