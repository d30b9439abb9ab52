"""Products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of one order that are paired in one go; a larger order is paired in parts.
PART_PRODUCTS = 256


def _pairs(baskets: DataFrame, part_products: int) -> DataFrame:
    """The products of a basket's ``part``, each with all that come after it."""
    begin = F.col("part") * part_products
    firsts = F.posexplode(F.slice("products", begin + 1, part_products)).alias("place", "product_a")
    after = F.slice("products", F.col("begin") + F.col("place") + 2, F.size("products"))
    return baskets.select("products", begin.alias("begin"), firsts).select("product_a", F.explode(after).alias("product_b"))


def products_bought_together(lines: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Pairs of products that share an order, with their lift.

    ``lines`` has one row per order line (``order_id``, ``product_id``). Returns one
    row per pair, ``product_a`` before ``product_b``: ``n_orders`` with both,
    ``orders_a`` and ``orders_b`` with either, and ``lift``, how many times more
    orders hold both than if products were bought independently. A product counts
    once per order. Lines without an order or product form no pairs.

    An order is an array of its distinct products, and pairs are counted where they
    are made, before they are shuffled. The pairs of a very large order are made in
    parts, by many tasks.
    """
    known = lines.where("order_id is not null and product_id is not null")
    baskets = known.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    is_large = F.size("products") > part_products
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.size("products") - 1) / part_products).cast("int")))
    large = baskets.where(is_large).select("order_id", "products", parts.alias("part")).repartition("order_id", "part")
    small = baskets.where(~is_large).select("order_id", "products", F.lit(0).alias("part"))
    pairs = _pairs(small.union(large), part_products)
    bought = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders"))

    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    n_baskets = lines.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (
        bought.join(sold.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "n_orders",
            "orders_a",
            "orders_b",
            (F.col("n_orders") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT product_id, count(*) AS n FROM l GROUP BY ALL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_lines)::DOUBLE
         / (any_value(na.n)::DOUBLE * any_value(nb.n)) AS lift
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""
