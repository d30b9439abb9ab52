"""Mart layer: the order fact, the daily series and the calendar.

The order fact rolls items, payments and reviews up to one row per order
*before* joining them to the orders, so that the three children never
multiply each other. All three roll-ups and the orders are hash-partitioned
on ``order_id``, so the three left joins reuse one partitioning and need no
further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.operators.staging import STG_ORDERS_SQL, STG_REVIEWS_SQL

FACT_ORDERS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "order_status",
    "is_delivered",
    "is_canceled",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "delivery_time_days",
    "delay_vs_estimated_days",
    "n_items",
    "items_price_sum",
    "freight_sum",
    "order_gross_value",
    "payment_value_total",
    "payment_installments_max",
    "first_payment_type",
    "review_score_avg",
    "has_comment",
)


def rounded_mean_2dp(total: Column, count: Column) -> Column:
    """Mean of integers ``total / count`` rounded half away from zero to
    two places, as decimal(5,2). Computed exactly in integer arithmetic:
    hundredths = floor((200 * |total| + count) / (2 * count))."""
    num = F.lit(200) * F.abs(total).cast("long") + count
    den = F.lit(2) * count
    hundredths = ((num - num % den) / den).cast("long") * F.signum(total).cast("long")
    return (hundredths.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(T.DecimalType(5, 2))


def item_rollup(stg_items: DataFrame) -> DataFrame:
    return stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").alias("items_price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.sum("item_total").alias("order_gross_value"),
    )


def payment_rollup(stg_payments: DataFrame) -> DataFrame:
    return stg_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value_total"),
        F.max("payment_installments").alias("payment_installments_max"),
        F.max(F.when(F.col("is_first_payment"), F.col("payment_type"))).alias("first_payment_type"),
    )


def review_rollup(stg_reviews: DataFrame) -> DataFrame:
    return (
        stg_reviews.groupBy("order_id")
        .agg(
            F.sum(F.col("review_score").cast("long")).alias("_score_sum"),
            F.count("review_score").alias("_score_n"),
            F.bool_or("has_comment").alias("has_comment"),
        )
        .select(
            "order_id",
            F.when(F.col("_score_n") > 0, rounded_mean_2dp(F.col("_score_sum"), F.col("_score_n"))).alias(
                "review_score_avg"
            ),
            "has_comment",
        )
    )


def fact_orders(
    stg_orders: DataFrame, stg_items: DataFrame, stg_payments: DataFrame, stg_reviews: DataFrame
) -> DataFrame:
    """One row per order with delivery times and item, payment and review
    roll-ups. Orders without lines get zero item measures; orders without
    payments or reviews get NULL payment and review measures."""
    delivered_day = F.col("order_delivered_customer_date").cast("date")
    zero = F.lit(0).cast(T.DecimalType(10, 2))
    joined = (
        stg_orders.join(item_rollup(stg_items), "order_id", "left")
        .join(payment_rollup(stg_payments), "order_id", "left")
        .join(review_rollup(stg_reviews), "order_id", "left")
    )
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "is_delivered",
        "is_canceled",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.datediff(delivered_day, F.col("order_date")).alias("delivery_time_days"),
        F.datediff(delivered_day, F.col("order_estimated_delivery_date")).alias("delay_vs_estimated_days"),
        F.coalesce(F.col("n_items"), F.lit(0).cast("long")).alias("n_items"),
        F.coalesce(F.col("items_price_sum"), zero).cast(T.DecimalType(20, 2)).alias("items_price_sum"),
        F.coalesce(F.col("freight_sum"), zero).cast(T.DecimalType(20, 2)).alias("freight_sum"),
        F.coalesce(F.col("order_gross_value"), zero).cast(T.DecimalType(21, 2)).alias("order_gross_value"),
        "payment_value_total",
        "payment_installments_max",
        "first_payment_type",
        "review_score_avg",
        "has_comment",
    )


def daily_aggregates(fact_orders: DataFrame) -> list[Column]:
    live = ~F.col("is_canceled")
    gross_live = F.sum(F.when(live, F.col("order_gross_value")))
    n_live = F.count_if(live)
    return [
        n_live.alias("n_orders"),
        gross_live.alias("gross_revenue"),
        F.sum(F.when(live, F.col("items_price_sum"))).alias("items_revenue"),
        F.sum(F.when(live, F.col("freight_sum"))).alias("freight_revenue"),
        F.when(n_live > 0, gross_live.cast("double") / n_live).alias("avg_order_value"),
        F.sum(F.when(live, F.col("n_items"))).alias("n_items"),
        (F.sum("review_score_avg").cast("double") / F.count("review_score_avg")).alias("avg_review_score"),
        F.count("review_score_avg").alias("n_reviewed_orders"),
        F.count_if(F.col("has_comment")).alias("n_commented_reviews"),
    ]


def fact_daily_orders(fact_orders: DataFrame) -> DataFrame:
    """One row per purchase date. Sales measures cover live (not canceled)
    orders and are NULL on a day without one; review measures cover all
    orders. Payments do not enter."""
    return fact_orders.groupBy("order_date").agg(*daily_aggregates(fact_orders))


def calendar_columns(day: Column) -> list[Column]:
    weekday = F.weekday(day)
    return [
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        (weekday + 1).alias("day_of_week_iso"),
        F.date_format(day, "EEE").alias("day_name_short"),
        F.rpad(F.date_format(day, "MMMM"), 9, " ").alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        (weekday >= 5).alias("is_weekend"),
    ]


def calendar_between(first: Column, last: Column, frame: DataFrame) -> DataFrame:
    """Every day from ``first`` to ``last`` inclusive, evaluated over the
    one-row ``frame``; NULL bounds give no rows."""
    days = frame.select(F.explode(F.sequence(first, last)).alias("date"))
    return days.select(*calendar_columns(F.col("date")))


def dim_date(fact_daily_orders: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last order date."""
    bounds = fact_daily_orders.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    return calendar_between(F.col("lo"), F.col("hi"), bounds)


# -- reference SQL (DuckDB, over the source files as views) --------------------
FACT_ORDERS_SQL = f"""
WITH o AS ({STG_ORDERS_SQL}),
i AS (SELECT order_id, count(*) AS n, sum(price) AS p, sum(freight_value) AS f,
             sum(price + freight_value) AS g
      FROM order_lines GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS total, max(payment_installments) AS inst,
             max(CASE WHEN payment_sequential = 1 THEN payment_type END) AS first_type
      FROM order_payments GROUP BY order_id),
r AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS n, bool_or(has_comment) AS has_comment
      FROM ({STG_REVIEWS_SQL}) GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.is_delivered, o.is_canceled,
       o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - o.order_date AS INTEGER) AS delivery_time_days,
       CAST(CAST(o.order_delivered_customer_date AS DATE) - o.order_estimated_delivery_date AS INTEGER)
           AS delay_vs_estimated_days,
       CAST(coalesce(i.n, 0) AS BIGINT) AS n_items,
       CAST(coalesce(i.p, 0) AS DECIMAL(20,2)) AS items_price_sum,
       CAST(coalesce(i.f, 0) AS DECIMAL(20,2)) AS freight_sum,
       CAST(coalesce(i.g, 0) AS DECIMAL(21,2)) AS order_gross_value,
       CAST(p.total AS DECIMAL(20,2)) AS payment_value_total,
       p.inst AS payment_installments_max,
       p.first_type AS first_payment_type,
       CAST(CAST((200 * r.s + r.n) // (2 * r.n) AS DECIMAL(18,0)) / 100 AS DECIMAL(5,2)) AS review_score_avg,
       r.has_comment
FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN r USING (order_id)
"""

FACT_DAILY_ORDERS_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL})
SELECT order_date,
       count(*) FILTER (WHERE NOT is_canceled) AS n_orders,
       CAST(sum(order_gross_value) FILTER (WHERE NOT is_canceled) AS DECIMAL(31,2)) AS gross_revenue,
       CAST(sum(items_price_sum) FILTER (WHERE NOT is_canceled) AS DECIMAL(30,2)) AS items_revenue,
       CAST(sum(freight_sum) FILTER (WHERE NOT is_canceled) AS DECIMAL(30,2)) AS freight_revenue,
       CAST(sum(order_gross_value) FILTER (WHERE NOT is_canceled) AS DOUBLE)
           / nullif(count(*) FILTER (WHERE NOT is_canceled), 0) AS avg_order_value,
       CAST(sum(n_items) FILTER (WHERE NOT is_canceled) AS BIGINT) AS n_items,
       CAST(sum(review_score_avg) AS DOUBLE) / nullif(count(review_score_avg), 0) AS avg_review_score,
       count(review_score_avg) AS n_reviewed_orders,
       count(*) FILTER (WHERE has_comment) AS n_commented_reviews
FROM fact GROUP BY order_date
"""

DIM_DATE_SQL = """
WITH b AS (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo,
                  max(CAST(order_purchase_timestamp AS DATE)) AS hi FROM shop_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) AS INTEGER) AS day_of_week_iso,
       strftime(date, '%a') AS day_name_short, rpad(strftime(date, '%B'), 9, ' ') AS month_name,
       CAST(weekofyear(date) AS INTEGER) AS week_of_year, isodow(date) >= 6 AS is_weekend
FROM d
"""
