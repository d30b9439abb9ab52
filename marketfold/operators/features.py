"""Features and analysis inputs built on the staging tables and marts:
locations, category handling, review de-duplication and labels, customer
roll-ups, enriched order lines and the daily forecasting targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketfold.functions.places import great_circle_km
from marketfold.operators.joins import ZIP_PREFIX_VALUES, bounded, skew_safe_join
from marketfold.operators.marts import FACT_ORDERS_SQL, calendar_columns
from marketfold.operators.staging import STG_REVIEWS_SQL

REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
    "has_comment",
)


# -- locations -----------------------------------------------------------------
def geo_by_zip(stg_geolocation: DataFrame) -> DataFrame:
    """One coordinate per ZIP prefix: means weighted by point counts, which
    equal the plain means of all the prefix's raw points."""
    n = F.col("n_points")
    return stg_geolocation.groupBy("zip_prefix").agg(
        (F.sum(F.col("lat_mean") * n) / F.sum(n)).alias("lat"),
        (F.sum(F.col("lng_mean") * n) / F.sum(n)).alias("lng"),
        F.sum(n).cast("long").alias("n_points"),
    )


def attach_coordinates(df: DataFrame, zip_col: str, geo: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lng`` of the row's ZIP prefix (NULL when unknown).

    ``geo`` has one row per ZIP prefix, so the join never multiplies rows;
    with at most 100,000 prefixes it is broadcast, which also keeps a hot
    ZIP prefix on the probe side from loading one task.
    """
    coords = bounded(geo.select(F.col("zip_prefix").alias(zip_col), "lat", "lng"), ZIP_PREFIX_VALUES)
    return df.join(coords, zip_col, "left").select(*df.columns, "lat", "lng")


# -- categories ------------------------------------------------------------------
def translate_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """English category per product: the translation when there is one,
    else the original name, else ``unknown``."""
    names = bounded(
        categories.select(
            F.col("product_category_name").alias("_name"), F.col("product_category_name_english").alias("_en")
        )
    )
    joined = products.join(names, F.col("product_category_name") == F.col("_name"), "left")
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("_en"), F.col("product_category_name"), F.lit("unknown")).alias("category_en"),
    )


def group_rare_categories(products: DataFrame, min_percent: int = 1, label: str = "other") -> DataFrame:
    """Replace categories used by fewer than ``min_percent`` percent of all
    products (NULL categories count in the total) by ``label``. The test
    100 * c >= min_percent * N is exact integer arithmetic."""
    total = products.count()
    counts = (
        products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("_c"))
        .select(
            "product_category_name",
            F.when(F.col("_c") * 100 >= F.lit(min_percent * total), F.col("product_category_name"))
            .otherwise(F.lit(label))
            .alias("category_grouped"),
        )
    )
    return products.join(bounded(counts), "product_category_name", "left").select(
        "product_id", "product_category_name", "category_grouped"
    )


def target_encode(lines: DataFrame, fact_orders: DataFrame, column: str = "product_category_name") -> DataFrame:
    """Mean review score of the order lines in each category; lines of
    orders without a review are left out, NULL category is its own group."""
    scores = fact_orders.where(F.col("review_score_avg").isNotNull()).select(
        "order_id", F.col("review_score_avg").cast("double").alias("_target")
    )
    return (
        lines.join(scores, "order_id", "inner")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_lines"), F.avg("_target").alias("target_mean"))
    )


COUNT_COLUMNS = ("product_name_lenght", "product_description_lenght", "product_photos_qty")


def median_counts(products: DataFrame, columns=COUNT_COLUMNS) -> dict[str, int | None]:
    """Lower median of each column (smallest value with at least half of the
    non-NULL values at or below it), from one aggregation."""
    row = products.agg(
        *[F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c) for c in columns]
    ).first()
    return {c: (None if row[c] is None else int(row[c])) for c in columns}


def impute_product_counts(products: DataFrame, columns=COUNT_COLUMNS) -> DataFrame:
    """Fill missing counts with the column median and flag filled rows."""
    medians = median_counts(products, columns)
    filled = [F.coalesce(F.col(c), F.lit(medians[c]).cast("int")).alias(c) for c in columns]
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    return products.select("product_id", *filled, any_null.alias("imputed"))


def approx_median_counts(products: DataFrame, columns=COUNT_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """Approximate medians with rank error at most 1/accuracy of the values,
    from fixed-size quantile sketches; exact non-NULL counts."""
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"n_{c}"))
        aggs.append(F.percentile_approx(c, 0.5, accuracy).alias(f"m_{c}"))
    one = products.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_values"), F.col(f"m_{c}").cast("int").alias("m")
        )
        for c in columns
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.n_values", F.col("e.m").alias("median_approx")
    )


# -- reviews -----------------------------------------------------------------------
def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, exactly and
    independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def latest_per_key(reviews: DataFrame, key: str, tie_breaker: str, columns=REVIEW_COLUMNS) -> DataFrame:
    """One row per ``key``: the greatest answer time wins, then the smallest
    ``tie_breaker``. Computed as a grouped minimum of an ordered struct, so
    each map task keeps one candidate per key before the shuffle and a key
    with very many rows never gathers them in one place."""
    order_key = F.struct(
        (-_micros(F.col("review_answer_timestamp"))).alias("_k1"),
        F.col(tie_breaker).alias("_k2"),
        F.struct(*[F.col(c) for c in columns]).alias("_row"),
    )
    best = reviews.groupBy(key).agg(F.min(order_key).alias("_best"))
    return best.select(*[F.col(f"_best._row.{c}").alias(c) for c in columns])


def dedup_reviews(stg_reviews: DataFrame) -> DataFrame:
    """One review record per review_id."""
    return latest_per_key(stg_reviews, "review_id", "order_id")


def dedup_reviews_by_order(stg_reviews: DataFrame) -> DataFrame:
    """One review record per order."""
    cols = ("order_id",) + tuple(c for c in REVIEW_COLUMNS if c != "order_id")
    return latest_per_key(stg_reviews, "order_id", "review_id", cols)


def sentiment_of(score: Column) -> Column:
    return (
        F.when(score.isin(1, 2), "negative").when(score == 3, "neutral").when(score.isin(4, 5), "positive")
    )


def review_sentiment_labels(deduped: DataFrame) -> DataFrame:
    """Reviews with a message, labeled negative (1-2), neutral (3) or
    positive (4-5) from the score; the text is kept as it is."""
    return deduped.where(F.col("review_comment_message").isNotNull()).select(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_message",
        sentiment_of(F.col("review_score")).alias("sentiment"),
    )


# -- customers and lines ----------------------------------------------------------------
def customer_features(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders per person (customer_unique_id) with first and last purchase."""
    people = customers.select("customer_id", "customer_unique_id")
    return (
        fact_orders.select("customer_id", "order_purchase_timestamp")
        .join(people, "customer_id", "inner")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def order_lines_enriched(
    items: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Each order line with its order, product, category translation and
    seller. Every join is a left join to a table keyed on the join column,
    so no line is dropped or multiplied. Small dimensions are broadcast
    after a size check; larger ones are joined with the hot products or
    sellers salted (``skew_safe_join``)."""
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    o = orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_status")
    p = products.select("product_id", "product_category_name")
    c = bounded(categories.select("product_category_name", "product_category_name_english"))
    s = sellers.select("seller_id", "seller_state", "seller_zip_code_prefix")
    line_key = ["order_id", "order_item_id"]
    out = lines.join(o, "order_id", "left")
    out = skew_safe_join(out, p, "product_id", line_key).join(c, "product_category_name", "left")
    out = skew_safe_join(out, s, "seller_id", line_key)
    return out.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "customer_id",
        "order_purchase_timestamp",
        "order_status",
        "product_category_name",
        "product_category_name_english",
        "seller_state",
        "seller_zip_code_prefix",
    )


# -- delivery performance -------------------------------------------------------------
def delivery_performance_by_state(fact_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and purchase month: orders with a delivery time,
    how many arrived after the estimated date, and the mean delay and
    delivery time in days. Orders without a delivery time are left out."""
    states = customers.select("customer_id", F.upper("customer_state").alias("customer_state"))
    delivered = fact_orders.where(F.col("delay_vs_estimated_days").isNotNull()).select(
        "customer_id",
        F.date_format("order_date", "yyyy-MM").alias("purchase_month"),
        "delay_vs_estimated_days",
        "delivery_time_days",
    )
    return (
        delivered.join(states, "customer_id", "inner")
        .groupBy("customer_state", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.count_if(F.col("delay_vs_estimated_days") > 0).alias("n_late"),
            F.avg("delay_vs_estimated_days").alias("mean_delay_days"),
            F.avg("delivery_time_days").alias("mean_delivery_days"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_delivered"))
    )


def seller_performance(stg_items: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per seller: order lines, their gross value, distinct orders, the
    share of the seller's delivered orders that arrived late, the mean
    review score of its reviewed orders (each order once), and the seller's
    share of all order lines. Lines are first reduced to one row per
    (seller, order), so a seller with a large share of lines costs one row
    per order in the join."""
    total = stg_items.count()
    per_order = stg_items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("item_total").alias("_value")
    )
    orders = fact_orders.select("order_id", "delay_vs_estimated_days", "review_score_avg")
    return (
        per_order.join(orders, "order_id", "left")
        .groupBy("seller_id")
        .agg(
            F.sum("_lines").cast("long").alias("n_lines"),
            F.sum("_value").alias("gross_value"),
            F.count(F.lit(1)).alias("n_orders"),
            F.count("delay_vs_estimated_days").alias("n_delivered"),
            F.count_if(F.col("delay_vs_estimated_days") > 0).alias("n_late"),
            F.avg(F.col("review_score_avg").cast("double")).alias("mean_review_score"),
        )
        .select(
            "seller_id",
            "n_lines",
            "gross_value",
            "n_orders",
            F.when(F.col("n_delivered") > 0, F.col("n_late") / F.col("n_delivered")).alias("late_share"),
            "mean_review_score",
            (F.col("n_lines") / F.lit(total)).alias("share_of_lines"),
        )
    )


def repeat_customers(fact_orders: DataFrame, customers: DataFrame, within_days: int = 90) -> DataFrame:
    """Per month of a person's first purchase: persons, and how many placed
    another order within ``within_days`` days of the first one.

    The first order is each person's smallest (purchase time, order id);
    the second is the smallest of the rest. Both are grouped minima,
    combined map-side, so a person with very many orders is never gathered
    in one place."""
    orders = fact_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner"
    )
    rank_key = F.struct("order_purchase_timestamp", "order_id")
    first = orders.groupBy("customer_unique_id").agg(F.min(rank_key).alias("_first"))
    rest = orders.join(first, "customer_unique_id", "inner").where(rank_key > F.col("_first"))
    second = rest.groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("_second"))
    people = first.join(second, "customer_unique_id", "left").select(
        F.date_format(F.col("_first.order_purchase_timestamp"), "yyyy-MM").alias("first_month"),
        (
            F.col("_second").isNotNull()
            & (F.col("_second") <= F.col("_first.order_purchase_timestamp") + F.expr(f"INTERVAL {within_days} DAYS"))
        ).alias("_repeat"),
    )
    return (
        people.groupBy("first_month")
        .agg(F.count(F.lit(1)).alias("n_persons"), F.count_if("_repeat").alias("n_repeat"))
        .withColumn("repeat_share", F.col("n_repeat") / F.col("n_persons"))
    )


def review_response_times(stg_reviews: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per review score and month of review creation: review rows, the
    mean time from creation to answer in days, and how many answers came
    more than ``late_after_days`` days after creation."""
    seconds = F.timestamp_diff(
        "SECOND", F.col("review_creation_date").cast("timestamp_ntz"), F.col("review_answer_timestamp")
    )
    days = seconds / F.lit(86400.0)
    return (
        stg_reviews.select(
            "review_score", F.date_format("review_creation_date", "yyyy-MM").alias("creation_month"), days.alias("_days")
        )
        .groupBy("review_score", "creation_month")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.avg("_days").alias("mean_days_to_answer"),
            F.count_if(F.col("_days") > late_after_days).alias("n_late_answers"),
        )
    )


def category_monthly_sales(lines: DataFrame) -> DataFrame:
    """Per English category name and purchase month, over lines of orders
    that are not canceled or unavailable: lines, distinct orders and gross
    value (price plus freight). Lines without a translated category form
    the NULL-category row. The distinct-order count first groups by
    (category, month, order) on all three columns, so a popular category is
    spread over many tasks before its orders are counted."""
    live = lines.where(~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False)))
    return (
        live.select(
            F.col("product_category_name_english").alias("category"),
            F.date_format("order_purchase_timestamp", "yyyy-MM").alias("purchase_month"),
            "order_id",
            (F.col("price") + F.col("freight_value")).alias("_value"),
        )
        .groupBy("category", "purchase_month")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
            F.sum("_value").alias("gross_value"),
        )
    )


# Bounding box of the country the marketplace serves, in degrees: latitude
# from 33.75 S to 5.27 N, longitude from 73.99 W to 34.79 W.
COUNTRY_LAT = (-33.75, 5.27)
COUNTRY_LNG = (-73.99, -34.79)


def geo_points_outside_country(geolocation: DataFrame) -> DataFrame:
    """Per ZIP prefix that has any point outside the country's bounding
    box: all its points, the points outside, and their share. Exact repeats
    count as separate points; the hot ZIP prefix is combined map-side."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    outside = ~(lat.between(*COUNTRY_LAT) & lng.between(*COUNTRY_LNG))
    return (
        geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
        .agg(F.count(F.lit(1)).alias("n_points"), F.count_if(outside).alias("n_outside"))
        .where(F.col("n_outside") > 0)
        .withColumn("outside_share", F.col("n_outside") / F.col("n_points"))
    )


OUTLIER_KM = 100
#: Parts of a degree within which the median's own values are compared.
MEDIAN_BINS_PER_DEGREE = 1000


def _medians(points: DataFrame) -> DataFrame:
    """Exact medians of ``lat`` and ``lng`` per ``zip_prefix``.

    Equal values are counted before anything is sorted. A running count over
    bins, whose number is bounded, finds the one or two bins that hold the middle
    ranks, and only their values are ranked, so a hot ZIP prefix is no hot task.
    """
    axes = F.explode(F.create_map(F.lit("lat"), F.col("lat"), F.lit("lng"), F.col("lng"))).alias("axis", "value")
    counts = (
        points.select("zip_prefix", axes)
        .groupBy("zip_prefix", "axis", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bin", F.floor(F.col("value") * MEDIAN_BINS_PER_DEGREE))
    )
    group = Window.partitionBy("zip_prefix", "axis")
    total = F.sum("n").over(group)
    middle = (
        counts.groupBy("zip_prefix", "axis", "bin")
        .agg(F.sum("n").alias("n"))
        .select(
            "zip_prefix",
            "axis",
            "bin",
            (F.sum("n").over(group.orderBy("bin")) - F.col("n")).alias("before"),
            F.col("n").alias("in_bin"),
            F.floor((total + 1) / 2).alias("low"),
            (F.floor(total / 2) + 1).alias("high"),
        )
        .where("before < high and before + in_bin >= low")
    )
    c, m = counts.alias("c"), middle.alias("m")
    same = F.col("c.zip_prefix").eqNullSafe(F.col("m.zip_prefix"))
    same = same & (F.col("c.axis") == F.col("m.axis")) & (F.col("c.bin") == F.col("m.bin"))
    within = Window.partitionBy("zip_prefix", "axis", "bin").orderBy("value")
    ranked = c.join(m, same).select("c.*", "before", "low", "high").withColumn("rank", F.col("before") + F.sum("n").over(within))

    def median(axis: str):
        low, high = (
            F.min(F.when((F.col("axis") == axis) & (F.col("rank") >= F.col(end)), F.col("value"))) for end in ("low", "high")
        )
        return ((low + high) / 2).alias(f"{axis}_median")

    return ranked.groupBy("zip_prefix").agg(median("lat"), median("lng"))


def geo_outliers(geolocation: DataFrame) -> DataFrame:
    """Per ZIP prefix: its points, their median coordinate, the points more than
    ``OUTLIER_KM`` away from it and the greatest distance. Points without a
    usable coordinate are only counted."""
    usable = F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull()
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
        F.when(usable, F.col("geolocation_lat")).alias("lat"),
        F.when(usable, F.col("geolocation_lng")).alias("lng"),
    )
    p, m = points.alias("p"), _medians(points.where("lat is not null")).alias("m")
    distance = great_circle_km(F.col("lat"), F.col("lng"), F.col("lat_median"), F.col("lng_median"))
    return (
        p.join(m, F.col("p.zip_prefix").eqNullSafe(F.col("m.zip_prefix")), "left")
        .select("p.zip_prefix", "lat_median", "lng_median", F.when(F.col("lat").isNotNull(), distance).alias("km"))
        .groupBy("zip_prefix")
        .agg(
            F.count(F.lit(1)).alias("n_points"),
            F.max("lat_median").alias("lat_median"),
            F.max("lng_median").alias("lng_median"),
            F.count_if(F.col("km") > OUTLIER_KM).alias("n_outliers"),
            F.max("km").alias("max_distance_km"),
        )
    )


# -- daily series ---------------------------------------------------------------------
def daily_targets(fact_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per day: delivered orders and the total paid for them (all payment
    rows of those orders; 0.00 when they have none)."""
    paid = stg_payments.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    delivered = fact_orders.where(F.col("is_delivered")).select("order_id", "order_date")
    return (
        delivered.join(paid, "order_id", "left")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("daily_order_count"),
            F.coalesce(F.sum("_paid"), F.lit(0)).cast(T.DecimalType(30, 2)).alias("daily_total_revenue"),
        )
    )


def daily_sales_calendar(dim_date: DataFrame, fact_daily_orders: DataFrame) -> DataFrame:
    """Every calendar day with its live order count and gross revenue,
    zero when the day has no live order."""
    sales = fact_daily_orders.select(F.col("order_date").alias("date"), "n_orders", "gross_revenue")
    return dim_date.join(sales, "date", "left").select(
        "date",
        F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
        F.coalesce("gross_revenue", F.lit(0)).cast(T.DecimalType(31, 2)).alias("gross_revenue"),
        "day_of_week_iso",
        "is_weekend",
    )


def calendar_of(series: DataFrame, date_col: str) -> DataFrame:
    """Calendar rows from the first to the last date of ``series``."""
    bounds = series.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(*calendar_columns(F.col("date")))


# -- reference SQL (DuckDB, over the source files as views) --------------------
DAILY_TARGETS_SQL = """
WITH o AS (SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS order_date
           FROM shop_orders WHERE order_status = 'delivered'),
p AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY 1)
SELECT order_date, count(*) AS daily_order_count,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(30,2)) AS daily_total_revenue
FROM o LEFT JOIN p USING (order_id)
GROUP BY order_date
"""

CUSTOMER_FEATURES_SQL = """
SELECT c.customer_unique_id, count(*) AS n_orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM shop_orders o JOIN shop_customers c USING (customer_id)
GROUP BY 1
"""

TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, p.product_category_name,
       coalesce(c.product_category_name_english, p.product_category_name, 'unknown') AS category_en
FROM shop_products p LEFT JOIN shop_categories c ON p.product_category_name = c.product_category_name
"""

GROUP_RARE_CATEGORIES_SQL = """
WITH p AS (SELECT product_id,
                  CASE WHEN product_category_name IN (SELECT product_category_name FROM shop_categories)
                       THEN product_category_name END AS cat
           FROM shop_products),
n AS (SELECT count(*) AS total FROM p),
c AS (SELECT cat, count(*) AS k FROM p WHERE cat IS NOT NULL GROUP BY cat)
SELECT p.product_id, p.cat AS product_category_name,
       CASE WHEN p.cat IS NULL THEN NULL WHEN 100 * c.k >= n.total THEN p.cat ELSE 'other' END AS category_grouped
FROM p LEFT JOIN c ON p.cat = c.cat CROSS JOIN n
"""

IMPUTE_PRODUCT_COUNTS_SQL = """
WITH p AS (SELECT product_id, CAST(product_name_lenght AS INTEGER) AS a,
                  CAST(product_description_lenght AS INTEGER) AS b, CAST(product_photos_qty AS INTEGER) AS c
           FROM shop_products),
m AS (SELECT quantile_disc(a, 0.5) AS ma, quantile_disc(b, 0.5) AS mb, quantile_disc(c, 0.5) AS mc FROM p)
SELECT product_id, coalesce(a, ma) AS product_name_lenght, coalesce(b, mb) AS product_description_lenght,
       coalesce(c, mc) AS product_photos_qty, (a IS NULL OR b IS NULL OR c IS NULL) AS imputed
FROM p CROSS JOIN m
"""

GEO_BY_ZIP_SQL = """
SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
       count(*) AS n_points
FROM geo_points GROUP BY 1
"""

ATTACH_COORDINATES_SQL = f"""
WITH g AS ({GEO_BY_ZIP_SQL})
SELECT c.customer_id, c.customer_zip_code_prefix, c.customer_state, g.lat, g.lng
FROM shop_customers c LEFT JOIN g ON c.customer_zip_code_prefix = g.zip_prefix
"""

SELLER_LOCATIONS_SQL = f"""
WITH g AS ({GEO_BY_ZIP_SQL})
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_state, g.lat, g.lng
FROM shop_sellers s LEFT JOIN g ON s.seller_zip_code_prefix = g.zip_prefix
"""


def _latest_review_sql(key: str, tie: str, first: str, second: str) -> str:
    return f"""
SELECT {first}, {second}, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp, has_comment
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY review_answer_timestamp DESC, {tie} ASC) AS rn
      FROM ({STG_REVIEWS_SQL}))
WHERE rn = 1
"""


DEDUP_REVIEWS_SQL = _latest_review_sql("review_id", "order_id", "review_id", "order_id")
DEDUP_REVIEWS_BY_ORDER_SQL = _latest_review_sql("order_id", "review_id", "order_id", "review_id")

REVIEW_SENTIMENT_LABELS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_message,
       CASE WHEN review_score IN (1, 2) THEN 'negative' WHEN review_score = 3 THEN 'neutral'
            WHEN review_score IN (4, 5) THEN 'positive' END AS sentiment
FROM ({DEDUP_REVIEWS_SQL})
WHERE review_comment_message IS NOT NULL
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = """
SELECT upper(c.customer_state) AS customer_state, strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y-%m') AS purchase_month,
       count(*) AS n_delivered,
       count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                              - CAST(o.order_estimated_delivery_date AS DATE) > 0) AS n_late,
       avg(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_estimated_delivery_date AS DATE))
           AS mean_delay_days,
       avg(CAST(o.order_delivered_customer_date AS DATE) - CAST(o.order_purchase_timestamp AS DATE))
           AS mean_delivery_days,
       count(*) FILTER (WHERE CAST(o.order_delivered_customer_date AS DATE)
                              - CAST(o.order_estimated_delivery_date AS DATE) > 0) / count(*) AS late_share
FROM shop_orders o JOIN shop_customers c USING (customer_id)
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""

ORDER_LINES_ENRICHED_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       o.customer_id, o.order_purchase_timestamp, o.order_status,
       p.cat AS product_category_name, c.product_category_name_english,
       s.seller_state, s.seller_zip_code_prefix
FROM order_lines l
LEFT JOIN shop_orders o USING (order_id)
LEFT JOIN (SELECT product_id,
                  CASE WHEN product_category_name IN (SELECT product_category_name FROM shop_categories)
                       THEN product_category_name END AS cat
           FROM shop_products) p USING (product_id)
LEFT JOIN shop_categories c ON c.product_category_name = p.cat
LEFT JOIN shop_sellers s USING (seller_id)
"""

TARGET_ENCODE_SQL = f"""
WITH lines AS ({ORDER_LINES_ENRICHED_SQL}),
fact AS ({FACT_ORDERS_SQL})
SELECT lines.product_category_name, count(*) AS n_lines, avg(CAST(fact.review_score_avg AS DOUBLE)) AS target_mean
FROM lines JOIN fact USING (order_id)
WHERE fact.review_score_avg IS NOT NULL
GROUP BY 1
"""

SELLER_PERFORMANCE_SQL = f"""
WITH fact AS ({FACT_ORDERS_SQL}),
per_order AS (SELECT seller_id, order_id, count(*) AS lines, sum(price + freight_value) AS value
              FROM order_lines GROUP BY 1, 2),
total AS (SELECT count(*) AS n FROM order_lines)
SELECT seller_id, CAST(sum(lines) AS BIGINT) AS n_lines, sum(value) AS gross_value, count(*) AS n_orders,
       count(*) FILTER (WHERE delay_vs_estimated_days > 0) / nullif(count(delay_vs_estimated_days), 0) AS late_share,
       avg(CAST(review_score_avg AS DOUBLE)) AS mean_review_score,
       sum(lines) / max(total.n) AS share_of_lines
FROM per_order LEFT JOIN fact USING (order_id) CROSS JOIN total
GROUP BY seller_id
"""

REPEAT_CUSTOMERS_SQL = """
WITH o AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp AS ts
           FROM shop_orders o JOIN shop_customers c USING (customer_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id) AS rn FROM o),
p AS (SELECT customer_unique_id, max(ts) FILTER (WHERE rn = 1) AS first_ts, max(ts) FILTER (WHERE rn = 2) AS second_ts
      FROM r GROUP BY 1)
SELECT strftime(first_ts, '%Y-%m') AS first_month, count(*) AS n_persons,
       count(*) FILTER (WHERE second_ts <= first_ts + INTERVAL 90 DAY) AS n_repeat,
       count(*) FILTER (WHERE second_ts <= first_ts + INTERVAL 90 DAY) / count(*) AS repeat_share
FROM p GROUP BY 1
"""

REVIEW_RESPONSE_TIMES_SQL = """
WITH r AS (SELECT review_score, strftime(CAST(review_creation_date AS DATE), '%Y-%m') AS creation_month,
                  date_diff('second', CAST(CAST(review_creation_date AS DATE) AS TIMESTAMP), review_answer_timestamp)
                      / 86400.0 AS days
           FROM order_reviews)
SELECT review_score, creation_month, count(*) AS n_reviews, avg(days) AS mean_days_to_answer,
       count(*) FILTER (WHERE days > 30) AS n_late_answers
FROM r GROUP BY 1, 2
"""

CATEGORY_MONTHLY_SALES_SQL = f"""
WITH l AS ({ORDER_LINES_ENRICHED_SQL})
SELECT product_category_name_english AS category, strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, sum(price + freight_value) AS gross_value
FROM l
WHERE NOT coalesce(order_status IN ('canceled', 'unavailable'), false)
GROUP BY 1, 2
"""

GEO_POINTS_OUTSIDE_COUNTRY_SQL = """
SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS n_points,
       count(*) FILTER (WHERE NOT (geolocation_lat BETWEEN -33.75 AND 5.27
                                   AND geolocation_lng BETWEEN -73.99 AND -34.79)) AS n_outside,
       n_outside / n_points AS outside_share
FROM geo_points
GROUP BY 1
HAVING n_outside > 0
"""
