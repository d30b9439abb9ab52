"""Text quality: hashed word n-grams and a logistic regression trained with
follow-the-regularised-leader (FTRL-proximal) updates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm import words
from marketfold.llm.saved import saved
from marketfold.llm.tasks import map_batches, map_groups
from marketfold.sources.files import read_source

N_WEIGHTS = 1 << 18
#: About so many labelled texts train a model, however many there are.
TRAINING_ROWS = 20_000
#: Places that the sample is drawn from, by a hash.
_POSITIONS = 1 << 53
#: Each learner sees about so many of them; the learners' weights are averaged.
ROWS_PER_LEARNER = 5_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 8.0, 1.0, 0.02, 0.0
ACCEPTED_FROM = 0.3


def features(block: words.TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows ``(indexes, values, bounds)``: damped counts of the hashed
    words and word pairs of each text, scaled to length one. Runs of symbols
    count as words, and the case of A-Z does not matter."""
    split = words.split_words(block.lowered(), words.WORDS_AND_SYMBOLS)
    singles = (split.hashes % np.uint64(N_WEIGHTS)).astype(np.int64)
    at = words.window_starts(split.bounds, 2)
    pairs = (words.window_hashes(split.hashes, 2)[at] % np.uint64(N_WEIGHTS)).astype(np.int64)
    owner = split.owners()
    keys = np.concatenate([owner * N_WEIGHTS + singles, owner[at] * N_WEIGHTS + pairs])
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    values = np.log1p(np.diff(first, append=len(keys)))
    owner, indexes = np.divmod(keys[first], N_WEIGHTS)
    norms = np.sqrt(np.bincount(owner, values**2, block.n_texts))
    return indexes, values / norms[owner], np.searchsorted(owner, np.arange(block.n_texts + 1))


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS) -> np.ndarray:
    """Weights after FTRL-proximal updates row by row; the last one is the bias."""
    z, n = np.zeros(N_WEIGHTS + 1), np.zeros(N_WEIGHTS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        pull, root = z[at], np.sqrt(n[at])
        return np.where(np.abs(pull) <= L1, 0.0, (np.sign(pull) * L1 - pull) / ((BETA + root) / ALPHA + L2))

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            indexes, values = rows[i]
            at, x = np.append(indexes, N_WEIGHTS), np.append(values, 1.0)
            w = weights(at)
            gradient = (_sigmoid(w @ x) - labels[i]) * x
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(np.arange(N_WEIGHTS + 1))


def _learn(group: pa.Table) -> pa.Table:
    group = group.sort_by("order").combine_chunks()
    rows = []
    for chunk in group["text"].chunks:
        for block in words.text_blocks(chunk):
            indexes, values, bounds = features(block)
            rows += [(indexes[a:b], values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    learned = train_ftrl(rows, group["label"].to_numpy().astype(float))
    used = np.flatnonzero(learned)
    return pa.table({"position": used, "weight": learned[used], "rows": np.full(len(used), len(rows))})


def train_quality_model(examples: DataFrame) -> np.ndarray:
    """Learn from ``examples(text, label)``, labels 0 or 1.

    The rows are dealt by hash to learners of about ``ROWS_PER_LEARNER`` each,
    which train side by side; their weights are averaged. Null labels are
    ignored. Without any example, every weight is 0 and every score 0.5.
    """
    shuffled = examples.where("label is not null").select("text", "label", F.xxhash64("text", "label").alias("order"))
    learners = max(1, round(shuffled.count() / ROWS_PER_LEARNER))
    shares = shuffled.withColumn("learner", F.pmod("order", F.lit(learners)))
    learned = map_groups(shares, ["learner"], _learn, "position long, weight double, rows long")
    # At most N_WEIGHTS + 1 rows, whatever the input.
    mean = learned.groupBy("position").agg(F.sum("weight").alias("weight")).toPandas()
    weights = np.zeros(N_WEIGHTS + 1)
    weights[mean["position"].to_numpy(dtype=int)] = mean["weight"].to_numpy() / learners
    return weights


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """A score for each text."""
    scores = []
    for block in words.text_blocks(texts):
        indexes, values, bounds = features(block)
        owner = np.repeat(np.arange(block.n_texts), np.diff(bounds))
        scores.append(_sigmoid(np.bincount(owner, weights[indexes] * values, block.n_texts) + weights[-1]))
    return np.concatenate(scores) if scores else np.empty(0)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` per row; a null text is scored as an empty one."""
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch["text"], model.value), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id long, score double")


def is_held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of labelled texts outside the held-out fifth."""
    usable = labels.where(F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id")))
    share = min(1.0, TRAINING_ROWS / max(1, usable.count()))
    position = F.pmod(F.xxhash64("doc_id"), F.lit(_POSITIONS))
    sample = usable.where(position < int(share * _POSITIONS)).select("doc_id", F.col("quality").alias("label"))
    # The sample is bounded above, so every task can hold it.
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is accepted."""
    docs = read_source(spark, source_dir, "documents")
    examples = saved(labelled_examples(docs, read_source(spark, source_dir, "labels")), "examples")
    weights = train_quality_model(examples)
    return score_quality(docs, weights).select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_FROM).cast("int").alias("predicted"),
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model learnt from ``labels`` accepts, with all
    columns. Every row is judged by its own text, also where a ``doc_id`` repeats or is
    null; a null text is judged as an empty one."""
    weights = train_quality_model(saved(labelled_examples(docs, labels), "examples"))
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], model.value) >= ACCEPTED_FROM))

    return map_batches(docs, accept, docs.schema)
