"""What was known about a seller when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("orders", "delivered", "late", "scores", "score_sum")


def seller_history_at_purchase(lines: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each order's sellers with their record at the moment of its purchase.

    The record covers the seller's orders purchased before that moment: their number
    (``orders_before``), those delivered by then (``delivered_before``), the share of
    these that came after the estimated day (``late_share_before``) and the mean score of
    reviews answered by then (``score_before``). Nothing that happens at that moment or
    later counts. Returns one row per ``order_id`` and ``seller_id``; lines without an
    order are left out. Without anything to count, counts are 0, the share and mean NULL.

    Purchases, deliveries and answers become counts per seller and moment. These are
    added up in two steps, over a seller's days and within each day, so that a seller
    with a large share of all orders is spread over as many tasks as there are days.
    """
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    late = F.datediff(arrived.cast("date"), F.col("order_estimated_delivery_date").cast("date")) > 0
    trips = orders.select("order_id", bought.alias("bought"), arrived.alias("arrived"), late.cast("int").alias("late"))
    sales = lines.select("order_id", "seller_id").distinct().join(trips, "order_id")
    answers = reviews.groupBy("order_id", F.col("review_answer_timestamp").alias("answered")).agg(
        F.count("review_score").alias("scores"), F.sum("review_score").alias("score_sum")
    )
    # What is dated before the purchase itself counts from the purchase on.
    events = [
        sales.select("seller_id", F.col("bought").alias("at"), F.lit(1).alias("orders")),
        sales.where("arrived is not null").select(
            "seller_id", F.greatest("bought", "arrived").alias("at"), F.lit(1).alias("delivered"), "late"
        ),
        sales.join(answers.where("answered is not null"), "order_id").select(
            "seller_id", F.greatest("bought", "answered").alias("at"), "scores", "score_sum"
        ),
    ]
    every = events[0]
    for more in events[1:]:
        every = every.unionByName(more, allowMissingColumns=True)
    moments = every.groupBy("seller_id", "at", F.col("at").cast("date").alias("day")).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    )
    days = moments.groupBy("seller_id", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])

    def before(window, prefix: str) -> list:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{prefix}_{c}") for c in COUNTS]

    by_day = days.select("seller_id", "day", *before(Window.partitionBy("seller_id").orderBy("day"), "past"))
    by_moment = moments.where("at is not null").select(
        "seller_id", "day", "at", *before(Window.partitionBy("seller_id", "day").orderBy("at"), "today")
    )
    record = by_moment.join(by_day, ["seller_id", "day"]).select(
        "seller_id", F.col("at").alias("bought"), *[(F.col(f"past_{c}") + F.col(f"today_{c}")).alias(c) for c in COUNTS]
    )
    return (
        sales.select("order_id", "seller_id", "bought")
        .join(record, ["seller_id", "bought"])
        .select(
            "order_id",
            "seller_id",
            F.col("orders").alias("orders_before"),
            F.col("delivered").alias("delivered_before"),
            F.when(F.col("delivered") > 0, F.col("late") / F.col("delivered")).alias("late_share_before"),
            F.when(F.col("scores") > 0, F.col("score_sum") / F.col("scores")).alias("score_before"),
        )
    )


SELLER_HISTORY_AT_PURCHASE_SQL = """
WITH s AS (
  SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS t, order_delivered_customer_date AS arrived,
         date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) > 0 AS late
  FROM order_lines JOIN shop_orders USING (order_id)),
h AS (
  SELECT a.order_id, a.seller_id, count(b.order_id) AS orders_before,
         count(*) FILTER (b.arrived < a.t) AS delivered_before,
         avg(b.late::INT) FILTER (b.arrived < a.t) AS late_share_before
  FROM s a LEFT JOIN s b ON a.seller_id = b.seller_id AND b.t < a.t GROUP BY ALL),
r AS (
  SELECT a.order_id, a.seller_id, avg(review_score) AS score_before
  FROM s a JOIN s b ON a.seller_id = b.seller_id AND b.t < a.t
  JOIN order_reviews v ON v.order_id = b.order_id AND v.review_answer_timestamp < a.t GROUP BY ALL)
SELECT h.*, score_before FROM h LEFT JOIN r USING (order_id, seller_id)
"""
