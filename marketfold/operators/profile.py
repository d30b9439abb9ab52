"""Profiles of the source files: column statistics, key uniqueness, value
frequencies and cross-table coverage.

Each profile is one aggregation per table. Exact distinct counts shuffle
only the distinct values (after map-side de-duplication); the approximate
variant keeps a fixed-size HyperLogLog sketch per column instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches.
APPROX_DISTINCT_RSD = 0.02


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _column_profile(df: DataFrame, table_name: str, distinct_of, distinct_name: str) -> DataFrame:
    cols = df.columns
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
        aggs.append(distinct_of(F.col(c)).alias(f"_nd{i}"))
    one_row = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("nn"),
            F.col(f"_nd{i}").alias("nd"),
        )
        for i, c in enumerate(cols)
    ]
    rows = one_row.select("_rows", F.explode(F.array(*entries)).alias("e"))
    return rows.select(
        F.lit(table_name).alias("table_name"),
        F.col("e.column_name").alias("column_name"),
        F.col("e.data_type").alias("data_type"),
        F.col("_rows").alias("n_rows"),
        F.when(F.col("_rows") > 0, F.lit(100.0) * (F.col("_rows") - F.col("e.nn")) / F.col("_rows")).alias(
            "null_pct"
        ),
        F.col("e.nd").cast("long").alias(distinct_name),
    )


def profile_columns(files: dict[str, DataFrame]) -> DataFrame:
    """Per column of each file: type, rows, NULL percentage and the exact
    number of distinct non-NULL values."""
    return _union([_column_profile(df, name, F.count_distinct, "n_distinct") for name, df in files.items()])


def approx_profile_columns(files: dict[str, DataFrame], rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """As ``profile_columns`` but with HyperLogLog++ distinct estimates.

    Each row is unpivoted into (column, 64-bit hash of the value) pairs and
    one grouped aggregation per file gives every column's row count,
    non-NULL count and sketch: one fixed-size sketch per column, merged
    map-side before the shuffle, whatever the number of rows. One pair per
    column that counts as no row makes the columns of an empty file appear."""
    frames = []
    for name, df in files.items():

        def pairs(rows: DataFrame, hash_of, n: int, df=df) -> DataFrame:
            entries = [
                F.struct(
                    F.lit(i).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    hash_of(c).alias("h"),
                    F.lit(n).alias("n"),
                )
                for i, c in enumerate(df.columns)
            ]
            return rows.select(F.explode(F.array(*entries)).alias("p")).select("p.*")

        seen = pairs(df, lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c)), 1)
        listed = pairs(df.sparkSession.range(1), lambda c: F.lit(None).cast("long"), 0)
        stats = seen.union(listed).groupBy("position", "column_name", "data_type").agg(
            F.sum("n").alias("n_rows"),
            F.count("h").alias("_nn"),
            F.approx_count_distinct("h", rsd).alias("n_distinct_approx"),
        )
        frames.append(
            stats.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "data_type",
                "n_rows",
                F.when(F.col("n_rows") > 0, F.lit(100.0) * (F.col("n_rows") - F.col("_nn")) / F.col("n_rows")).alias(
                    "null_pct"
                ),
                F.col("n_distinct_approx").cast("long").alias("n_distinct_approx"),
            )
        )
    return _union(frames)


def key_profile(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """Distinct combinations of ``cols`` against the row count; a NULL
    counts as a value."""
    per_key = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("_n") > 1).alias("n_repeated"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(cols)).alias("columns"),
        "n_rows",
        "n_distinct",
        "n_repeated",
        (F.col("n_distinct") == F.col("n_rows")).alias("is_unique"),
    )


def profile_keys(candidates: list[tuple[str, DataFrame, list[str]]]) -> DataFrame:
    return _union([key_profile(df, name, cols) for name, df, cols in candidates])


def value_counts(columns: list[tuple[str, DataFrame, str]], k: int | None = None) -> DataFrame:
    """Frequencies of each listed column's values, NULL included, with
    their share of rows and a gap-free rank (most frequent first, ties by
    value ascending, NULL last).

    The rank window is partitioned by column and runs over the grouped
    counts, one row per distinct value, so it suits the low-cardinality
    columns it is meant for.
    """
    frames = []
    for label, df, col in columns:
        counts = df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        frames.append(counts.select(F.lit(label).alias("column_name"), "value", "n"))
    counts = _union(frames)
    by_column = Window.partitionBy("column_name")
    ranked = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    out = counts.select(
        "column_name",
        "value",
        "n",
        (F.col("n") / F.sum("n").over(by_column)).alias("share"),
        F.row_number().over(ranked).alias("rank"),
    )
    return out.where(F.col("rank") <= k) if k else out


def key_coverage(left: DataFrame, left_col: str, right: DataFrame, right_col: str, key_name: str) -> DataFrame:
    """Which values of a column appear in one table, the other, or both,
    with the row counts on each side."""
    lc = left.groupBy(F.col(left_col).alias(key_name)).agg(F.count(F.lit(1)).alias("n_left"))
    rc = right.groupBy(F.col(right_col).alias(key_name)).agg(F.count(F.lit(1)).alias("n_right"))
    both = lc.join(rc, key_name, "full_outer").where(F.col(key_name).isNotNull())
    return both.select(
        key_name,
        F.coalesce("n_left", F.lit(0)).cast("long").alias("n_left"),
        F.coalesce("n_right", F.lit(0)).cast("long").alias("n_right"),
    )


def untranslated_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category names used by products that the translation table lacks."""
    used = (
        products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("n_products"))
    )
    return used.join(categories.select("product_category_name"), "product_category_name", "left_anti")


def order_child_coverage(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """How many orders lack lines, payments or reviews, have several
    reviews, or have payments without a first one; and how many review ids
    serve more than one order. One row."""
    n_lines = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
    pays = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_pays"), F.count_if(F.col("payment_sequential") == 1).alias("_firsts")
    )
    revs = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("_reviews"))
    per_order = (
        orders.select("order_id")
        .join(n_lines, "order_id", "left")
        .join(pays, "order_id", "left")
        .join(revs, "order_id", "left")
    )
    order_counts = per_order.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("_lines").isNull()).alias("n_without_items"),
        F.count_if(F.col("_pays").isNull()).alias("n_without_payments"),
        F.count_if(F.col("_reviews").isNull()).alias("n_without_reviews"),
        F.count_if(F.col("_reviews") > 1).alias("n_several_reviews"),
        F.count_if((F.col("_pays") > 0) & (F.col("_firsts") == 0)).alias("n_no_first_payment"),
    )
    shared = (
        reviews.select("review_id", "order_id")
        .distinct()
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
        .agg(F.count_if(F.col("_orders") > 1).alias("n_shared_review_ids"))
    )
    # Two one-row results side by side: stack them and take each column's
    # only non-NULL value.
    stacked = order_counts.unionByName(shared, allowMissingColumns=True)
    names = order_counts.columns + ["n_shared_review_ids"]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


# -- reference SQL (DuckDB, over the source files as views) --------------------
KEY_COVERAGE_SQL = """
WITH c AS (SELECT customer_state AS state, count(*) AS n FROM shop_customers GROUP BY 1),
s AS (SELECT seller_state AS state, count(*) AS n FROM shop_sellers GROUP BY 1)
SELECT coalesce(c.state, s.state) AS state,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_customers, CAST(coalesce(s.n, 0) AS BIGINT) AS n_sellers,
       coalesce(c.n, 0) > 0 AS in_customers, coalesce(s.n, 0) > 0 AS in_sellers
FROM c FULL OUTER JOIN s ON c.state = s.state
"""

UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(*) AS n_products
FROM shop_products
WHERE product_category_name IS NOT NULL
  AND product_category_name NOT IN (SELECT product_category_name FROM shop_categories)
GROUP BY 1
"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT 'shop_orders.order_status' AS column_name, CAST(order_status AS VARCHAR) AS value, count(*) AS n
  FROM shop_orders GROUP BY 2
  UNION ALL
  SELECT 'order_reviews.review_score', CAST(review_score AS VARCHAR), count(*) FROM order_reviews GROUP BY 2
  UNION ALL
  SELECT 'order_payments.payment_type', CAST(payment_type AS VARCHAR), count(*) FROM order_payments GROUP BY 2)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM v
"""


def _key_sql(table: str, cols: list[str]) -> str:
    keys = ", ".join(cols)
    return (
        f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS columns, CAST(sum(c) AS BIGINT) AS n_rows, "
        f"count(*) AS n_distinct, count(*) FILTER (WHERE c > 1) AS n_repeated, count(*) = sum(c) AS is_unique "
        f"FROM (SELECT count(*) AS c FROM {table} GROUP BY {keys})"
    )


PROFILE_KEYS_SQL = "\nUNION ALL\n".join(
    _key_sql(t, c)
    for t, c in [
        ("shop_customers", ["customer_id"]),
        ("shop_customers", ["customer_unique_id"]),
        (
            "geo_points",
            [
                "geolocation_zip_code_prefix",
                "geolocation_lat",
                "geolocation_lng",
                "geolocation_city",
                "geolocation_state",
            ],
        ),
        ("order_reviews", ["review_id"]),
        ("order_reviews", ["order_id"]),
        ("order_reviews", ["order_id", "review_id"]),
        ("order_lines", ["order_id", "order_item_id"]),
        ("order_payments", ["order_id", "payment_sequential"]),
    ]
)

ORDER_CHILD_COVERAGE_SQL = """
WITH o AS (SELECT order_id FROM shop_orders)
SELECT
  (SELECT count(*) FROM o) AS n_orders,
  (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM order_lines)) AS n_without_items,
  (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM order_payments)) AS n_without_payments,
  (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM order_reviews)) AS n_without_reviews,
  (SELECT count(*) FROM (SELECT order_id FROM order_reviews WHERE order_id IN (SELECT order_id FROM o)
                         GROUP BY 1 HAVING count(*) > 1)) AS n_several_reviews,
  (SELECT count(*) FROM (SELECT order_id FROM order_payments WHERE order_id IN (SELECT order_id FROM o)
                         GROUP BY 1 HAVING count(*) FILTER (WHERE payment_sequential = 1) = 0)) AS n_no_first_payment,
  (SELECT count(*) FROM (SELECT review_id FROM order_reviews GROUP BY 1
                         HAVING count(DISTINCT order_id) > 1)) AS n_shared_review_ids
"""
