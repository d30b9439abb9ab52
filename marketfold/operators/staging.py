"""Staging layer: one cleaning function per raw table.

Each function takes the raw table as loaded (typed by its spec) and
returns the staging table. All are narrow projections except
``stg_geolocation``, which collapses points into one row per ZIP prefix,
state and normalized city; its aggregation combines map-side first, so a
ZIP prefix that holds a large share of the points does not load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.functions.text import missing_as_null_sql, normalize_city, normalize_city_sql


def _flag(predicate) -> F.Column:
    """A boolean that is never NULL: a NULL comparison counts as false."""
    return F.coalesce(predicate, F.lit(False))


def stg_customers(customers: DataFrame) -> DataFrame:
    """Keep ids, ZIP and state; replace the free-text city by its normal form."""
    return customers.select(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        normalize_city("customer_city").alias("customer_city_norm"),
        "customer_state",
    )


def stg_sellers(sellers: DataFrame) -> DataFrame:
    """Keep id, ZIP and state; replace the free-text city by its normal form."""
    return sellers.select(
        "seller_id",
        "seller_zip_code_prefix",
        normalize_city("seller_city").alias("seller_city_norm"),
        "seller_state",
    )


def stg_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per (ZIP prefix, state, normalized city) with mean coordinates.

    Exact repeats are kept and count in the means and in ``n_points``.
    """
    return (
        geolocation.select(
            F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
            "geolocation_state",
            normalize_city("geolocation_city").alias("geolocation_city_norm"),
            "geolocation_lat",
            "geolocation_lng",
        )
        .groupBy("zip_prefix", "geolocation_state", "geolocation_city_norm")
        .agg(
            F.avg("geolocation_lat").alias("lat_mean"),
            F.avg("geolocation_lng").alias("lng_mean"),
            F.count(F.lit(1)).alias("n_points"),
        )
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Add the purchase date and the delivered and canceled flags.

    The flags depend only on the status: an order is canceled when its
    status is ``canceled`` or ``unavailable``.
    """
    status = F.col("order_status")
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.col("order_purchase_timestamp").cast("date").alias("order_date"),
        _flag(status == "delivered").alias("is_delivered"),
        _flag(status.isin("canceled", "unavailable")).alias("is_canceled"),
    )


def stg_items(items: DataFrame) -> DataFrame:
    """Add the line total, price plus freight, exact in cents."""
    return items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("item_total"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    """Products as loaded; missing values are not imputed here."""
    return products.select(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def stg_payments(payments: DataFrame) -> DataFrame:
    """Flag the payment numbered 1."""
    return payments.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
        _flag(F.col("payment_sequential") == 1).alias("is_first_payment"),
    )


def stg_reviews(reviews: DataFrame) -> DataFrame:
    """Flag reviews with a comment message; every row and repeat is kept.

    A blank or one-character message counts as a comment; a title alone
    does not.
    """
    return reviews.select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
        F.col("review_comment_message").isNotNull().alias("has_comment"),
    )


def stg_categories(categories: DataFrame) -> DataFrame:
    """Category translations as loaded."""
    return categories.select("product_category_name", "product_category_name_english")


# Staging table name, the raw table it reads, and its build function.
STAGING_BUILDS = (
    ("stg_customers", "customers", stg_customers),
    ("stg_geolocation", "geolocation", stg_geolocation),
    ("stg_sellers", "sellers", stg_sellers),
    ("stg_orders", "orders", stg_orders),
    ("stg_items", "items", stg_items),
    ("stg_products", "products", stg_products),
    ("stg_payments", "payments", stg_payments),
    ("stg_reviews", "reviews", stg_reviews),
    ("stg_categories", "categories", stg_categories),
)


# -- reference SQL (DuckDB, over the source files as views) --------------------
STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date,
       CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
       CAST(order_purchase_timestamp AS DATE) AS order_date,
       coalesce(order_status = 'delivered', false) AS is_delivered,
       coalesce(order_status IN ('canceled', 'unavailable'), false) AS is_canceled
FROM shop_orders
"""

STG_ITEMS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(price + freight_value AS DECIMAL(11,2)) AS item_total
FROM order_lines
"""

STG_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value,
       coalesce(payment_sequential = 1, false) AS is_first_payment
FROM order_payments
"""

STG_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score,
       {missing_as_null_sql('review_comment_title')} AS review_comment_title,
       {missing_as_null_sql('review_comment_message')} AS review_comment_message,
       CAST(review_creation_date AS DATE) AS review_creation_date,
       review_answer_timestamp,
       ({missing_as_null_sql('review_comment_message')}) IS NOT NULL AS has_comment
FROM order_reviews
"""

STG_CATEGORIES_SQL = """
SELECT product_category_name, product_category_name_english FROM shop_categories
"""

STG_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       {normalize_city_sql('customer_city')} AS customer_city_norm, customer_state
FROM shop_customers
"""

STG_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix, {normalize_city_sql('seller_city')} AS seller_city_norm, seller_state
FROM shop_sellers
"""

STG_GEOLOCATION_SQL = f"""
SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_state,
       {normalize_city_sql('geolocation_city')} AS geolocation_city_norm,
       avg(geolocation_lat) AS lat_mean, avg(geolocation_lng) AS lng_mean, count(*) AS n_points
FROM geo_points
GROUP BY ALL
"""

NORMALIZE_CITY_SQL = f"""
SELECT city_raw, {normalize_city_sql('city_raw')} AS city_norm
FROM (SELECT customer_city AS city_raw FROM shop_customers
      UNION SELECT seller_city FROM shop_sellers
      UNION SELECT geolocation_city FROM geo_points)
WHERE city_raw IS NOT NULL
"""
