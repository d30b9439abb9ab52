"""Join helpers that choose a broadcast only for a side of checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.operators.sketches import heavy_hitters

# Largest dimension broadcast to every executor. The dimensions joined here
# are projected to two or three narrow columns first, so this bound keeps a
# broadcast near 100 MB. Wider than this, the join shuffles both sides.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is an action over the (usually small, column-pruned)
    dimension; beyond the bound the frame is returned unmarked so the join
    falls back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A five-digit ZIP prefix has at most 100,000 values, so a table with one row
# per prefix is small enough to broadcast whatever the data volume.
ZIP_PREFIX_VALUES = 100_000


def skew_safe_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    spread_by: list[str],
    how: str = "left",
    hot_share: float = 0.01,
    salts: int = 64,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join a fact table to a dimension keyed on ``key``, safe when a few
    keys carry a large share of the fact rows.

    A dimension within the size bound is broadcast. A larger one is joined
    with salting of the hot keys only: keys holding more than ``hot_share``
    of the fact rows are found with bounded-memory Misra-Gries summaries
    (at most 1 / hot_share of them), their fact rows are spread over
    ``salts`` buckets by a hash of ``spread_by`` (deterministic, so a
    retried task sends every row to the same bucket), and only their
    dimension rows are copied once per bucket. Every fact row still meets
    exactly one copy of its dimension row, so the result is the plain join.
    """
    if dim.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), key, how)
    total = fact.count()
    capacity = int(10 / hot_share)
    hot = [
        r.value
        for r in heavy_hitters(fact.select(key), key, capacity)
        .where(F.col("n_approx") >= F.lit(hot_share * total))
        .collect()
    ]
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).cast("string").isin(hot)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*spread_by), F.lit(salts))).otherwise(F.lit(0))
    )
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0).cast("long")))
    salted_dim = dim.withColumn("_salt", F.explode(copies.cast("array<long>")))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
