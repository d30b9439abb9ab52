"""Groups of similar sets: candidates from banded sketches, links confirmed on
the full sets, components over the links.

The caller supplies the members of shared buckets, ``(bucket, set_key, n)`` with
the bucket's size, and the sets' items on request: as arrays of longs, or in a
smaller form with a function that unpacks it. No step lists all pairs of a bucket:

1. Each bucket is compared with its hub, the member that shares most buckets.
   A family of copies of one text is linked here, whatever its size.
2. Buckets whose members are not yet in one component are compared in blocks of
   bounded size, and only across components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm import setsketch
from marketfold.llm.components import connected_components
from marketfold.llm.saved import saved
from marketfold.llm.tasks import map_batches, map_groups

BLOCK_MEMBERS = 1000
#: Small blocks are compared together, about so many sets at a time.
TASK_MEMBERS = 4000
#: Turns a column of packed sets into each row's sorted distinct items.
Unpack = Callable[[pa.Array], list[np.ndarray]]
#: Standard deviations by which an estimate may miss before a pair is dropped.
MARGIN = 4.5


@dataclass(frozen=True)
class Banding:
    """``bands`` bucket keys of ``rows`` registers each; links need
    ``100 * intersection >= percent * union``."""

    bands: int
    rows: int
    percent: int

    @property
    def n_registers(self) -> int:
        return self.bands * self.rows


def similar_groups(
    members: DataFrame,
    items_of: Callable[[DataFrame], DataFrame],
    banding: Banding,
    sketches: DataFrame | None = None,
    unpack: Unpack | None = None,
) -> DataFrame:
    """``(id, component)`` for every set that is linked to another one.

    ``members`` is read several times, so it should be a saved table.
    ``items_of`` maps a frame of distinct ``set_key`` to ``(set_key, items)``, where
    ``items`` is an array of distinct longs or whatever ``unpack`` reads. With
    ``sketches(set_key, size, registers)``, pairs that these rule out are dropped
    before the sets are fetched.
    """
    likely = _stars(members)
    if sketches is not None:
        likely = _likely(saved(likely, "stars"), sketches, banding)
    likely = saved(likely, "likely")
    items = saved(items_of(members.select("set_key").distinct()), "items")
    links = saved(_confirmed(likely, items, banding, unpack), "confirmed")
    linked = connected_components(links)
    rest = saved(_unresolved(members, linked), "unresolved")
    if rest.isEmpty():
        return linked
    more = _compare_blocks(rest, items, banding, unpack or _sorted_lists)
    joined = linked.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return connected_components(joined.union(more))


def shared_buckets(sketches: DataFrame, banding: Banding) -> DataFrame:
    """``(bucket, set_key, n)`` for each bucket of registers with several sets."""
    width = 2 * banding.rows
    keys = [
        F.xxhash64(F.lit(band), F.substring("registers", 1 + band * width, width)) for band in range(banding.bands)
    ]
    rows = sketches.select("set_key", F.explode(F.array(*keys)).alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(sizes, "bucket")


def _stars(members: DataFrame) -> DataFrame:
    reach = members.groupBy("set_key").agg(F.sum("n").alias("reach"))
    hubs = (
        members.join(reach, "set_key")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "set_key"))["set_key"].alias("hub"))
    )
    return (
        members.join(hubs, "bucket")
        .where("set_key != hub")
        .select(F.least("hub", "set_key").alias("a"), F.greatest("hub", "set_key").alias("b"))
        .distinct()
    )


def _likely(pairs: DataFrame, sketches: DataFrame, banding: Banding) -> DataFrame:
    """Drop pairs whose registers rule out the wanted similarity."""
    wanted = banding.percent / 100
    least = wanted - MARGIN * (wanted * (1 - wanted) / banding.n_registers) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                left, right = (
                    np.frombuffer(b"".join(part[name].to_pylist()), dtype="<u2").reshape(len(part), -1)
                    for name in ("a_registers", "b_registers")
                )
                sizes = (part[name].to_numpy().astype(float) for name in ("a_size", "b_size"))
                good = setsketch.likeliest_similarity(left, right, *sizes) >= least
                yield part.select(["a", "b"]).filter(pa.array(good))

    def side(name: str) -> DataFrame:
        return sketches.select(
            F.col("set_key").alias(name), F.col("size").alias(f"{name}_size"), F.col("registers").alias(f"{name}_registers")
        )

    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b"), keep, "a binary, b binary")


def _sorted_lists(column: pa.Array) -> list[np.ndarray]:
    bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [np.sort(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _confirmed(pairs: DataFrame, items: DataFrame, banding: Banding, unpack: Unpack | None) -> DataFrame:
    left = items.select(F.col("set_key").alias("a"), F.col("items").alias("a_items"))
    right = items.select(F.col("set_key").alias("b"), F.col("items").alias("b_items"))
    both, percent = pairs.join(left, "a").join(right, "b"), banding.percent
    if unpack is None:
        common = F.size(F.array_intersect("a_items", "b_items"))
        return (
            both.select("a", "b", common.alias("common"), (F.size("a_items") + F.size("b_items")).alias("total"))
            .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
            .select("a", "b")
        )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_MEMBERS):
                part = batch.slice(at, BLOCK_MEMBERS)
                sides = zip(unpack(part["a_items"]), unpack(part["b_items"]), strict=True)
                yield part.select(["a", "b"]).filter(pa.array([_alike(x, y, percent) for x, y in sides], pa.bool_()))

    return map_batches(both, keep, "a binary, b binary")


def _alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are ``percent`` alike; sizes may rule it out."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    common = np.count_nonzero(merged[1:] == merged[:-1])
    return common * 100 >= (len(merged) - common) * percent


def _unresolved(members: DataFrame, linked: DataFrame) -> DataFrame:
    """Members of buckets that hold three or more sets of several components."""
    placed = (
        members.where("n > 2")
        .join(linked.withColumnRenamed("id", "set_key"), "set_key", "left")
        .withColumn("component", F.coalesce("component", "set_key"))
    )
    # The component with most members meets the others; its own pairs are settled.
    counts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("m"))
    largest = (
        counts.groupBy("bucket")
        .agg(F.max(F.struct("m", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
    )
    return placed.join(largest, "bucket").select(
        "bucket", "n", "set_key", "component", (F.col("component") != F.col("largest")).alias("asks")
    )


def _compare_blocks(rest: DataFrame, items: DataFrame, banding: Banding, unpack: Unpack) -> DataFrame:
    """Links across components within buckets, each found in a bounded block."""
    blocks = F.ceil(F.col("n") / BLOCK_MEMBERS).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    rows = (
        rest.join(items, "set_key")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    )
    columns = ["bucket", "set_key", "component", "items"]
    asked = rows.select(*columns, F.lit(False).alias("asks"), F.col("own").alias("x"), F.explode(every).alias("y"))
    asking = rows.where("asks").select(
        *columns, F.lit(True).alias("asks"), F.explode(every).alias("x"), F.col("own").alias("y")
    )
    percent = banding.percent
    copies = rest.agg(F.sum(blocks * (1 + F.col("asks").cast("int")))).first()[0]
    parts = max(1, round(copies / TASK_MEMBERS))
    placed = asked.union(asking).select(F.xxhash64("bucket", "x", "y").alias("block"), *columns[1:], "asks")

    def links(group: pa.Table) -> pa.Table:
        return _links_in_blocks(group, percent, unpack)

    dealt = placed.withColumn("part", F.pmod("block", F.lit(parts)))
    return map_groups(dealt, ["part"], links, "a binary, b binary").distinct()


def _links_in_blocks(group: pa.Table, percent: int, unpack: Unpack) -> pa.Table:
    """For each asking set, one confirmed link to every other component of its block."""
    # A set stands in several blocks of a task, but is unpacked once.
    encoded = group["set_key"].combine_chunks().dictionary_encode()
    which, keys = encoded.indices.to_numpy(), encoded.dictionary.to_pylist()
    new = np.zeros(len(which), dtype=bool)
    new[np.unique(which, return_index=True)[1]] = True
    once = group.select(["component", "items"]).filter(pa.array(new))
    components = once["component"].to_pylist()
    sets = [items for chunk in once["items"].chunks for items in unpack(chunk)]
    blocks, asks = group["block"].to_numpy(), group["asks"].to_numpy()
    order = np.argsort(blocks, kind="stable")
    found: set[tuple[int, int]] = set()
    for rows in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
        asked, asking = which[rows[~asks[rows]]], which[rows[asks[rows]]]
        if len(asked) and len(asking):
            found.update(_links_in_block(asked, asking, sets, components, percent))
    return pa.table({name: pa.array([keys[link[i]] for link in found], pa.binary()) for i, name in enumerate("ab")})


def _links_in_block(
    asked: np.ndarray, asking: np.ndarray, sets: list[np.ndarray], components: list[bytes], percent: int
) -> Iterator[tuple[int, int]]:
    """The links of one block, whose members are given as places in ``sets``."""
    sizes = np.array([len(sets[i]) for i in asked])
    values, owners = np.concatenate([sets[i] for i in asked]), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values)
    values, owners = values[order], owners[order]
    for one in asking:
        own, reached = sets[one], {components[one]}
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        hits = np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low)
        common = np.bincount(owners[hits + np.arange(len(hits))], minlength=len(sizes))
        for i in np.flatnonzero(common * 100 >= (sizes + len(own) - common) * percent):
            other = asked[i]
            if components[other] not in reached:
                reached.add(components[other])
                yield int(one), int(other)
