"""Shipping between the states of sellers and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.places import great_circle_km
from marketfold.operators.features import GEO_BY_ZIP_SQL


def _parties(parties: DataFrame, side: str, coordinates: DataFrame) -> DataFrame:
    """Customers or sellers with their state and the point of their ZIP prefix."""
    points = coordinates.select(
        F.col("zip_prefix").alias("zip"), F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng")
    )
    states = parties.select(
        f"{side}_id", F.upper(f"{side}_state").alias(f"{side}_state"), F.col(f"{side}_zip_code_prefix").alias("zip")
    )
    return states.join(points, "zip", "left").drop("zip")


def shipping_routes(
    lines: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Order lines from each seller state to each customer state.

    ``coordinates`` has one row per ZIP prefix. Returns ``seller_state``,
    ``customer_state``, ``n_lines``, and the lines' ``mean_freight``,
    ``mean_distance_km`` (where both places are known), ``mean_delivery_days`` and
    ``late_share`` (where the order was delivered). Lines whose order, customer or
    seller is missing are left out.

    Lines are added up per order and seller first, so a seller with very many lines
    takes part in the joins once per order.
    """
    delivered = F.col("order_delivered_customer_date").cast("date")
    trips = orders.select(
        "order_id",
        "customer_id",
        F.datediff(delivered, F.col("order_purchase_timestamp").cast("date")).alias("days"),
        F.datediff(delivered, F.col("order_estimated_delivery_date").cast("date")).alias("days_late"),
    )
    km = great_circle_km(F.col("seller_lat"), F.col("seller_lng"), F.col("customer_lat"), F.col("customer_lng"))
    parcels = (
        lines.groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("n"), F.sum("freight_value").alias("freight"))
        .join(trips, "order_id")
        .join(_parties(customers, "customer", coordinates), "customer_id")
        .join(_parties(sellers, "seller", coordinates), "seller_id")
        .withColumn("km", km)
    )

    def per_line(value: str):
        return F.sum(F.col(value) * F.col("n")) / F.sum(F.when(F.col(value).isNotNull(), F.col("n")))

    return (
        parcels.withColumn("late", (F.col("days_late") > 0).cast("int"))
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("n").alias("n_lines"),
            (F.sum("freight").cast("double") / F.sum("n")).alias("mean_freight"),
            per_line("km").alias("mean_distance_km"),
            per_line("days").alias("mean_delivery_days"),
            per_line("late").alias("late_share"),
        )
    )


SHIPPING_ROUTES_SQL = f"""
WITH g AS ({GEO_BY_ZIP_SQL}),
l AS (
  SELECT upper(seller_state) AS seller_state, upper(customer_state) AS customer_state, freight_value,
         CASE WHEN a.lat IS NOT NULL AND b.lat IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
             sin(radians(b.lat - a.lat) / 2) ** 2
             + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2))) END AS km,
         date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS days,
         date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) > 0 AS late
  FROM order_lines JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
  JOIN shop_sellers USING (seller_id)
  LEFT JOIN g a ON a.zip_prefix = seller_zip_code_prefix LEFT JOIN g b ON b.zip_prefix = customer_zip_code_prefix)
SELECT seller_state, customer_state, count(*) AS n_lines, avg(freight_value) AS mean_freight,
       avg(km) AS mean_distance_km, avg(days) AS mean_delivery_days, avg(late::INT) AS late_share
FROM l GROUP BY ALL
"""
