"""Nearest neighbours by inner product, from vantage-point trees over shards.

Vectors get one more component that brings all of them to the same length. The
largest inner product then is the smallest distance, and the triangle inequality
holds. A tree over a bounded sample deals vectors to shards by place; a shard with
too many is split further, by number. Each query goes to the shards that its
sphere reaches, where a second tree narrows the search down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.saved import saved
from marketfold.llm.tasks import map_batches
from marketfold.llm.vantage_tree import VantageTree
from marketfold.sources.files import read_source

#: Vectors of a shard, on average, and the most in one tree.
SHARD_VECTORS, MOST_VECTORS = 8192, 16_384
#: Vectors that the dealing tree is grown from.
SAMPLE_VECTORS = 16_384
#: How much sooner than exactly a side of a tree is left out; 1 finds all neighbours.
PRUNING = 3.0
QUERY_EVERY, NEIGHBOURS = 20, 20
_QUERY_ROWS = 2048
_NEAR = 1e-9
_WEIGHTS = np.random.default_rng(5).integers(1, 2**63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOUND = "query_id long, vec_id long, score double"
_SENT = ["vec_id", "vector", "shard", "least", "found"]


class Finds:
    """The best finds of a block of queries: the largest inner products, ties to
    the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, n: int, least: np.ndarray):
        self.ids, self.queries, self.n = ids, queries, n
        self.least = least.copy()  # no find below this can be among the best
        self.rows = np.empty(0, dtype=np.int64)
        self.found, self.scores = np.empty(0, dtype=np.int64), np.empty(0)

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries in ``rows`` with ``vectors``."""
        rough = self.queries[rows] @ vectors.T
        rough[self.ids[rows][:, None] == ids[None, :]] = -np.inf
        margin = _NEAR * np.abs(self.queries[rows]).sum(axis=1) * np.abs(vectors).max(initial=0)
        least = self.least[rows]
        if len(ids) > self.n:
            least = np.maximum(least, np.partition(rough, -self.n, axis=1)[:, -self.n])
        row, column = np.nonzero((rough >= (least - margin)[:, None]) & (rough > -np.inf))
        # Summed in one order everywhere, so that equal vectors score the same.
        scores = np.multiply(self.queries[rows[row]], vectors[column]).sum(axis=1)
        self._merge(rows[row], ids[column], scores)

    def _merge(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.concatenate((self.rows, rows))
        ids, scores = np.concatenate((self.found, ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = rank == self.n - 1
        self.least[rows[last]] = np.maximum(self.least[rows[last]], scores[last])
        best = rank < self.n
        self.rows, self.found, self.scores = rows[best], ids[best], scores[best]


class ShardIndex:
    """The vectors of a shard under a vantage-point tree. Of equal vectors only the
    ``n`` + 1 smallest ids are kept: no query has use for more."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, n: int):
        hashes = (vectors.view(np.uint64) * _WEIGHTS[: vectors.shape[1]]).sum(axis=1)
        order = np.lexsort((ids, hashes))
        ids, vectors = ids[order], vectors[order]
        first = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        once = first | np.append(True, ids[1:] != ids[:-1])
        ids, vectors, first = ids[once], vectors[once], first[once]
        starts = np.flatnonzero(first)
        kept = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids))) <= n
        self.ids, self.vectors, self.length, self.n = ids[kept], vectors[kept], length, n
        self.tree = VantageTree(levelled(self.vectors, length))

    def search(self, ids: np.ndarray, queries: np.ndarray, least: np.ndarray, pruning: float) -> Finds:
        """The best finds for each query, of those that score ``least`` or more."""
        finds = Finds(ids, queries, self.n, least)
        placed = np.column_stack((queries, np.zeros(len(queries))))
        home = self.tree.home(placed)
        for leaf in np.unique(home):
            self._offer(finds, np.flatnonzero(home == leaf), leaf)
        reach = spheres(queries, finds.least, self.length)
        for leaf, rows in self.tree.reached(placed, reach, pruning):
            rows = rows[home[rows] != leaf]
            if len(rows):
                self._offer(finds, rows, leaf)
                reach[rows] = spheres(queries[rows], finds.least[rows], self.length)
        return finds

    def _offer(self, finds: Finds, rows: np.ndarray, leaf: int) -> None:
        members = self.tree.leaves[leaf]
        finds.offer(rows, self.ids[members], self.vectors[members])


def levelled(vectors: np.ndarray, length: float) -> np.ndarray:
    """The vectors with a component that brings each to ``length``."""
    rest = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))
    return np.column_stack((vectors, rest))


def spheres(queries: np.ndarray, least: np.ndarray, length: float) -> np.ndarray:
    """How far from each query the levelled vectors are that score ``least``."""
    return np.sqrt(np.maximum(0, (queries**2).sum(axis=1) + length**2 - 2 * least))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f8").reshape(len(column), -1)


def nearest_vectors(
    vectors: DataFrame, is_query: Column, n: int = NEIGHBOURS, pruning: float = PRUNING
) -> DataFrame:
    """The ``n`` vectors with the largest inner product for each query.

    ``vectors`` holds ``vec_id`` and ``embedding``, an array of numbers;
    ``is_query`` says which rows are queries. Every row is a candidate except those
    with the query's own id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the inner product in double precision; equal scores rank by id.
    ``pruning`` of 1 is exact; higher values leave out more of what the triangle
    inequality cannot quite exclude.

    Vectors that are null, all zero, or hold a null or non-finite component take no
    part, nor do rows without an id, nor vectors of another size than most. Rows
    that repeat an id and a vector are found once, and asked once. Other columns play
    no part.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")
    ).where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("square"))
    most = sizes.orderBy(F.desc("n"), "size").limit(1).collect()
    if not most:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n_vectors, length = most[0]["size"], most[0]["n"], float(np.sqrt(most[0]["square"]))
    usable = usable.where(F.size("embedding") == size)

    sample = usable.select("vec_id", "embedding").sample(min(1.0, SAMPLE_VECTORS / n_vectors), seed=1).toArrow()
    sampled = sample["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    n_shards = max(1, n_vectors // SHARD_VECTORS)
    dealer = VantageTree(levelled(sampled, length), max(1, -(-len(sampled) // n_shards)))
    landmarks = ShardIndex(sample["vec_id"].to_numpy(), sampled, length, n)
    shared = spark.sparkContext.broadcast((dealer, landmarks))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch["embedding"].flatten().to_numpy().reshape(len(batch), size)
            home = shared.value[0].home(levelled(flat, length))
            packed = pa.array([row.tobytes() for row in flat.astype("<f8")], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["is_query"], packed, pa.array(home)], ["vec_id", "is_query", "vector", "shard"]
            )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every shard that its sphere reaches, and its best finds
        in the sample once, with no shard."""
        tree, known = shared.value
        for batch in batches:
            for at in range(0, len(batch), _QUERY_ROWS):
                part = batch.slice(at, _QUERY_ROWS)
                ids, queries = part["vec_id"].to_numpy(), _matrix(part["vector"])
                finds = known.search(ids, queries, np.full(len(ids), -np.inf), pruning)
                least = finds.least
                columns = [part["vec_id"].take(pa.array(finds.rows)), pa.nulls(len(finds.rows), pa.binary())]
                columns += [pa.nulls(len(finds.rows), pa.int64()), pa.array(finds.scores), pa.array(finds.found)]
                yield pa.RecordBatch.from_arrays(columns, _SENT)
                placed = np.column_stack((queries, np.zeros(len(queries))))
                for shard, rows in tree.reached(placed, spheres(queries, least, length), pruning):
                    columns = [part["vec_id"].take(pa.array(rows)), part["vector"].take(pa.array(rows))]
                    columns += [pa.array(np.full(len(rows), shard)), pa.array(least[rows]), pa.nulls(len(rows), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, _SENT)

    dealt = saved(map_batches(usable, deal, "vec_id long, is_query boolean, vector binary, shard long"), "vectors")
    # A shard that holds too many vectors is searched in parts.
    parts = dealt.groupBy("shard").agg(F.ceil(F.count("*") / MOST_VECTORS).alias("n_parts"))
    part = F.pmod(F.xxhash64("vec_id", "vector"), F.col("n_parts"))
    members = dealt.join(F.broadcast(parts), "shard").select(
        "shard", part.alias("part"), F.lit(False).alias("asks"), "vec_id", "vector", F.lit(0.0).alias("least")
    )
    queries = dealt.where("is_query").select("vec_id", "vector")
    sent = saved(map_batches(queries, send, "vec_id long, vector binary, shard long, least double, found long"), "queries")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))
    asked = sent.join(F.broadcast(parts), "shard").select(
        "shard", every_part.alias("part"), F.lit(True).alias("asks"), "vec_id", "vector", "least"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, ids, queries, least in _asked_shards(batches, length, n):
            finds = index.search(ids, queries, least, pruning)
            columns = [ids[finds.rows], finds.found, finds.scores]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    # Vectors come before the queries that ask for them, and repeated rows together.
    order = ["shard", "part", "asks", "vec_id", "vector"]
    met = members.unionByName(asked).repartition("shard", "part").sortWithinPartitions(*order)
    found = map_batches(met, search, _FOUND).union(sent.where("found is not null").select("vec_id", "found", "least"))
    # The same find may come from the sample and from its shard.
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, n)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.vec_id").alias("vec_id"), (-F.col("col.below")).alias("score")
    )


def _asked_shards(
    batches: Iterator[pa.RecordBatch], length: float, n: int
) -> Iterator[tuple[ShardIndex, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of queries ``(ids, vectors, least scores)``, each with the index of the
    part of a shard that it asks. One part at a time is held."""
    here, index = None, None
    ids: list[np.ndarray] = []
    vectors: list[np.ndarray] = []
    for batch in batches:
        places = np.column_stack([batch[name].to_numpy(zero_copy_only=False) for name in ("shard", "part", "asks")])
        starts = np.flatnonzero(np.append(True, (places[1:] != places[:-1]).any(axis=1)))
        for start, end in zip(starts, np.append(starts[1:], len(batch)), strict=True):
            rows = batch.slice(start, end - start)
            run_ids, run = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
            new = np.append(True, (run_ids[1:] != run_ids[:-1]) | (run[1:] != run[:-1]).any(axis=1))
            shard, part, asks = places[start]
            if here != (shard, part):
                here, index, ids, vectors = (shard, part), None, [], []
            if not asks:
                ids.append(run_ids[new])
                vectors.append(run[new])
                continue
            if index is None and ids:
                index = ShardIndex(np.concatenate(ids), np.concatenate(vectors), length, n)
            least, run_ids, run = rows["least"].to_numpy()[new], run_ids[new], run[new]
            for at in range(0, len(run) if index else 0, _QUERY_ROWS):
                block = slice(at, at + _QUERY_ROWS)
                yield index, run_ids[block], run[block], least[block]


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    embeddings = read_source(spark, source_dir, "embeddings")
    return nearest_vectors(embeddings, F.col("vec_id") % QUERY_EVERY == 0)
