"""What customers paid, split over the lines they paid for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfold.operators.staging import STG_ITEMS_SQL


def allocate_payments(stg_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Share each order's payments out over its lines, to the cent.

    A line gets its part of the paid total in proportion to ``item_total``, or an equal
    part if the order's totals add up to 0. Parts are worked out exactly in cents and
    rounded down; the cents left over go one each to the first lines of the order. So
    the parts always add up to what was paid.

    Returns ``order_id``, ``order_item_id``, ``product_id``, ``seller_id``, ``item_total``
    and ``paid_value``: one row per line, NULL if nothing was paid for its order, and one
    row without a line for each paid order that has none.

    Payments are added up first and then stand beside the lines as one more row of the
    order, so the lines are shuffled once. An order's lines are numbered by a 16-bit
    integer, so no order can fill a task.
    """
    paid = stg_payments.groupBy("order_id").agg((F.sum("payment_value") * 100).cast("decimal(20,0)").alias("paid"))
    lines = stg_items.select("order_id", "order_item_id", "product_id", "seller_id", "item_total", F.lit(1).alias("one"))
    order = Window.partitionBy("order_id")
    total = F.sum("item_total").over(order)
    weight = F.when(total == 0, F.col("one")).otherwise(F.col("item_total") * 100 * F.signum(total).cast("int"))
    shared = (
        lines.unionByName(paid, allowMissingColumns=True)
        .withColumn("weight", weight.cast("decimal(16,0)"))
        .withColumn("whole", F.sum("weight").over(order).cast("decimal(18,0)"))
        .withColumn("paid", F.sum("paid").over(order).cast("decimal(20,0)"))
        .withColumn("n_lines", F.count("one").over(order))
        .where("one is not null or n_lines = 0")
        .withColumn("product", F.col("paid") * F.col("weight"))
        # Taking off the remainder first makes the division exact, and rounds down below 0 too.
        .withColumn("part", F.expr("(product - pmod(product, whole)) div whole"))
    )
    place = F.row_number().over(order.orderBy("order_item_id", "product_id", "seller_id"))
    left_over = F.col("paid") - F.sum("part").over(order)
    cents = F.when(F.col("one").isNull(), F.col("paid")).otherwise(F.col("part") + (place <= left_over).cast("int"))
    return shared.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "item_total",
        (cents.cast("decimal(20,0)") / 100).cast("decimal(20,2)").alias("paid_value"),
    )


ALLOCATE_PAYMENTS_SQL = f"""
WITH p AS (SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS paid FROM order_payments GROUP BY ALL),
t AS (SELECT order_id, sum(item_total) AS total, count(*) AS n FROM ({STG_ITEMS_SQL}) GROUP BY ALL),
w AS (
  SELECT i.*, paid, CASE WHEN total = 0 THEN 1 ELSE CAST(item_total * sign(total) * 100 AS HUGEINT) END AS weight,
         CASE WHEN total = 0 THEN n ELSE CAST(abs(total) * 100 AS HUGEINT) END AS whole
  FROM ({STG_ITEMS_SQL}) i JOIN t USING (order_id) LEFT JOIN p USING (order_id)),
s AS (SELECT *, (paid * weight - (paid * weight % whole + whole) % whole) // whole AS part FROM w)
SELECT order_id, order_item_id, product_id, seller_id, item_total,
       CAST((part + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY order_item_id)
                              <= paid - sum(part) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END) / 100.0
            AS DECIMAL(20,2)) AS paid_value
FROM s
UNION ALL
SELECT order_id, NULL, NULL, NULL, NULL, CAST(paid / 100.0 AS DECIMAL(20,2))
FROM p WHERE order_id NOT IN (SELECT order_id FROM order_lines)
"""
