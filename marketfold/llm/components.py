"""Connected components of a link table, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfold.llm.saved import saved


def _rank(node: str) -> Column:
    return F.struct(F.xxhash64(node), F.col(node))


def connected_components(links: DataFrame) -> DataFrame:
    """Distributed union-find over links ``(a, b)``.

    In each round every node joins its lowest-ranked neighbour, and links are
    rewritten between what their ends joined. Ranks are hashes, so the number
    of links falls by a constant factor per round even along a chain. A node
    with any number of links only takes part in grouped minima and joins.

    Returns ``(id, component)`` for every node that has a link to another one;
    ``component`` is the smallest id of the component. Links of a node to
    itself and links with a null end are ignored.
    """
    edges = saved(links.where("a != b").select("a", "b").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        ends = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = ends.groupBy(F.col("a").alias("node")).agg(F.min(_rank("b")).alias("low"))
        lower = F.when(F.col("low") < _rank("node"), F.col("low")["b"]).otherwise(F.col("node"))
        joined = saved(lowest.select("node", lower.alias("parent")), "parents")
        if labels is None:
            labels = joined.select(F.col("node").alias("id"), F.col("parent").alias("root"))
        else:
            moved = joined.select(F.col("node").alias("root"), "parent")
            labels = labels.join(moved, "root", "left").select("id", F.coalesce("parent", "root").alias("root"))
        labels = saved(labels, "labels")
        edges = saved(
            edges.join(joined.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
            .join(joined.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
            .where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct(),
            "links",
        )
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("root").agg(F.min("id").alias("component"))
    return labels.join(smallest, "root").select("id", "component")
