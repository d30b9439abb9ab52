"""Runnable jobs: each takes a SparkSession and the folder of source files
and returns the job's result as a DataFrame.

Jobs that write (loads, layer builds, marts) do so into a fresh store under
the session's shared checkpoint folder and return what was stored, read
back from there. The derived-table jobs type the source files exactly as the
loaders do and compose the layers lazily, so Catalyst sees one plan from the
scans to the result and prunes every column the result does not need.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold import schemas as K
from marketfold.functions.text import normalize_city as normalize_city_expr
from marketfold.functions.typing import typed
from marketfold.operators import baskets as B
from marketfold.operators import complaints as C
from marketfold.operators import demand as D
from marketfold.operators import features as X
from marketfold.operators import forecast as FC
from marketfold.operators import late_delivery as LD
from marketfold.operators import marts as M
from marketfold.operators import profile as P
from marketfold.operators import quality as Q
from marketfold.operators import received as RC
from marketfold.operators import seller_history as SY
from marketfold.operators import sentiment as SE
from marketfold.operators import shipping as SH
from marketfold.operators import sketches as SK
from marketfold.operators import staging as S
from marketfold.plans import layers as L
from marketfold.plans import places as PL
from marketfold.plans import raw_load as R
from marketfold.plans import refresh as RF
from marketfold.plans.store import CheckFailed, Store
from marketfold.sources.files import read_raw_files, read_source


# -- typed inputs --------------------------------------------------------------
def typed_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source file typed as its raw table declares; products also get
    unknown categories set to NULL, as the products load does."""
    c = K.spec(name)
    df = typed(read_source(spark, source_dir, c.source), c)
    if c is K.PRODUCTS:
        cats = typed(read_source(spark, source_dir, K.CATEGORIES.source), K.CATEGORIES)
        df = Q.repair_foreign_key(df, cats).drop("original_category", "repaired")
    return df


def staged(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A staging table composed lazily from its typed source file."""
    for stg_name, raw_name, build in S.STAGING_BUILDS:
        if stg_name == name:
            return build(typed_table(spark, source_dir, raw_name))
    raise KeyError(name)


def fact_orders_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.fact_orders(
        staged(spark, source_dir, "stg_orders"),
        staged(spark, source_dir, "stg_items"),
        staged(spark, source_dir, "stg_payments"),
        staged(spark, source_dir, "stg_reviews"),
    )


def fact_daily_orders_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.fact_daily_orders(fact_orders_frame(spark, source_dir))


# -- staging -------------------------------------------------------------------
def _replace_staging(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    store = Store.fresh(spark, name)
    return store.replace("staging", name, staged(spark, source_dir, name))


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with the free-text city replaced by its normal form."""
    return _replace_staging(spark, source_dir, "stg_customers")


def stg_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation points collapsed per ZIP prefix, state and city."""
    return _replace_staging(spark, source_dir, "stg_geolocation")


def stg_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers with the free-text city replaced by its normal form."""
    return _replace_staging(spark, source_dir, "stg_sellers")


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with purchase date and delivered / canceled flags."""
    return _replace_staging(spark, source_dir, "stg_orders")


def stg_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their price-plus-freight total."""
    return _replace_staging(spark, source_dir, "stg_items")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products as loaded, unknown categories already NULL."""
    return _replace_staging(spark, source_dir, "stg_products")


def stg_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with the first-payment flag."""
    return _replace_staging(spark, source_dir, "stg_payments")


def stg_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with the has-comment flag, repeats kept."""
    return _replace_staging(spark, source_dir, "stg_reviews")


def stg_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category translations as loaded."""
    return _replace_staging(spark, source_dir, "stg_categories")


# -- marts -----------------------------------------------------------------------
def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact, grain-checked and stored whole."""
    store = Store.fresh(spark, "fact_orders")
    return store.replace(
        "mart", "fact_orders", fact_orders_frame(spark, source_dir), check=L.grain_check("fact_orders", ("order_id",))
    )


def fact_daily_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily sales and review series, grain-checked and stored whole."""
    store = Store.fresh(spark, "fact_daily_orders")
    return store.replace(
        "mart",
        "fact_daily_orders",
        fact_daily_orders_frame(spark, source_dir),
        check=L.grain_check("fact_daily_orders", ("order_date",)),
    )


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar over the purchase-date range, grain-checked and stored."""
    store = Store.fresh(spark, "dim_date")
    frame = M.dim_date(fact_daily_orders_frame(spark, source_dir))
    return store.replace("mart", "dim_date", frame, check=L.grain_check("dim_date", ("date",)))


def check_mart_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key checks of the three marts as built from the source files."""
    fo = fact_orders_frame(spark, source_dir)
    fdo = M.fact_daily_orders(fo)
    dd = M.dim_date(fdo)
    frames = [
        Q.grain_summary(fo, ("order_id",), "fact_orders"),
        Q.grain_summary(fdo, ("order_date",), "fact_daily_orders"),
        Q.grain_summary(dd, ("date",), "dim_date"),
    ]
    return reduce(DataFrame.unionByName, frames)


# -- cleaning helpers ------------------------------------------------------------
def normalize_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw city spelling with its normalized form."""
    raw = [
        read_source(spark, source_dir, "shop_customers").select(F.col("customer_city").alias("city_raw")),
        read_source(spark, source_dir, "shop_sellers").select(F.col("seller_city").alias("city_raw")),
        read_source(spark, source_dir, "geo_points").select(F.col("geolocation_city").alias("city_raw")),
    ]
    cities = reduce(DataFrame.unionByName, raw).where(F.col("city_raw").isNotNull()).distinct()
    return cities.select("city_raw", normalize_city_expr("city_raw").alias("city_norm"))


# -- checks ------------------------------------------------------------------------
def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values of the nine source files that do not fit their declared types."""
    return Q.check_types(read_raw_files(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in the required columns of the nine source files."""
    return Q.check_not_null(read_raw_files(spark, source_dir))


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key checks of the keyed source files against an empty store."""
    store = Store.fresh(spark, "pk_check")
    R.declare_tables(store)
    stored = {t.name: R.read_table(store, t.name) for t in K.RAW_TABLES if t.key}
    return Q.check_primary_key(read_raw_files(spark, source_dir), stored)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts for the seven declared foreign keys of the files."""
    return Q.check_foreign_keys(read_raw_files(spark, source_dir))


def repair_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product categories the category file lacks, set to NULL and flagged."""
    products = typed(read_source(spark, source_dir, "shop_products"), K.PRODUCTS)
    cats = typed(read_source(spark, source_dir, "shop_categories"), K.CATEGORIES)
    return Q.repair_foreign_key(products, cats).select(
        "product_id", "original_category", "product_category_name", "repaired"
    )


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation points with unique ids above those already stored."""
    store = Store.fresh(spark, "surrogate_key")
    R.declare_tables(store)
    stored_max = R.stored_max_id(store, K.GEOLOCATION)
    points = read_source(spark, source_dir, "geo_points").select(*K.GEOLOCATION.column_names)
    return Q.surrogate_key(points, stored_max)


# -- raw loads -------------------------------------------------------------------
_PARENTS = {
    "products": ("categories",),
    "orders": ("customers",),
    "items": ("customers", "orders", "categories", "products", "sellers"),
    "payments": ("customers", "orders"),
    "reviews": ("customers", "orders"),
}


def _load_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Load the parents a file refers to, then the file, into a fresh
    store; return the stored raw table (empty when the file is rejected)."""
    store = Store.fresh(spark, f"load_{name}")
    wanted = set(_PARENTS.get(name, ())) | {name}
    tables = [t.name for t in K.RAW_TABLES if t.name in wanted]
    R.load_sources(spark, source_dir, store, tables)
    return R.read_table(store, name)


def load_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, checked customers; the whole file is rejected on any violation."""
    return _load_one(spark, source_dir, "customers")


def load_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation points with a generated id; repeats kept."""
    return _load_one(spark, source_dir, "geolocation")


def load_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category translation table keyed by Portuguese name."""
    return _load_one(spark, source_dir, "categories")


def load_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed, checked sellers."""
    return _load_one(spark, source_dir, "sellers")


def load_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with integer counts and unknown categories set to NULL."""
    return _load_one(spark, source_dir, "products")


def load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with parsed timestamps, checked against stored customers."""
    return _load_one(spark, source_dir, "orders")


def load_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines checked against stored orders, products and sellers."""
    return _load_one(spark, source_dir, "items")


def load_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments checked against stored orders."""
    return _load_one(spark, source_dir, "payments")


def load_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with missing-value tokens turned to NULL, checked against
    stored orders."""
    return _load_one(spark, source_dir, "reviews")


def load_all_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all nine files into an empty store, parents first; one report
    row per raw table."""
    store = Store.fresh(spark, "raw")
    return R.reports_frame(spark, R.load_sources(spark, source_dir, store))


# -- layer entry points ------------------------------------------------------------
def _loaded_store(spark: SparkSession, source_dir: str, label: str) -> Store:
    """A store with all nine files loaded; raises if any file was rejected."""
    store = Store.fresh(spark, label)
    rejected = {r.table_name: r.problems for r in R.load_sources(spark, source_dir, store) if not r.loaded}
    if rejected:
        raise CheckFailed(f"rejected files: {rejected}", rejected)
    return store


def build_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the files, then rebuild the nine staging tables; rows per table."""
    store = _loaded_store(spark, source_dir, "staging")
    return L.counts_frame(spark, L.build_staging(store))


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and stage the files, then rebuild the three marts; rows per mart."""
    store = _loaded_store(spark, source_dir, "marts")
    L.build_staging(store)
    return L.counts_frame(spark, L.build_marts(store))


# -- profiles --------------------------------------------------------------------------
def _source_files(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The nine source files as stored, keyed by file name."""
    return {t.source: read_source(spark, source_dir, t.source) for t in K.RAW_TABLES}


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, rows, NULL share and exact distinct count of every column."""
    return P.profile_columns(_source_files(spark, source_dir))


def approx_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """As profile_columns, with sketch-based distinct counts."""
    return P.approx_profile_columns(_source_files(spark, source_dir))


def profile_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uniqueness of the candidate keys the data notes examine."""
    customers = read_source(spark, source_dir, "shop_customers")
    geo = read_source(spark, source_dir, "geo_points")
    reviews = read_source(spark, source_dir, "order_reviews")
    lines = read_source(spark, source_dir, "order_lines")
    payments = read_source(spark, source_dir, "order_payments")
    return P.profile_keys(
        [
            ("shop_customers", customers, ["customer_id"]),
            ("shop_customers", customers, ["customer_unique_id"]),
            ("geo_points", geo, K.GEOLOCATION.column_names),
            ("order_reviews", reviews, ["review_id"]),
            ("order_reviews", reviews, ["order_id"]),
            ("order_reviews", reviews, ["order_id", "review_id"]),
            ("order_lines", lines, ["order_id", "order_item_id"]),
            ("order_payments", payments, ["order_id", "payment_sequential"]),
        ]
    )


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked frequencies of order status, review score and payment type."""
    return P.value_counts(
        [
            ("shop_orders.order_status", read_source(spark, source_dir, "shop_orders"), "order_status"),
            ("order_reviews.review_score", read_source(spark, source_dir, "order_reviews"), "review_score"),
            ("order_payments.payment_type", read_source(spark, source_dir, "order_payments"), "payment_type"),
        ]
    )


def key_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """States with customers, sellers or both."""
    cov = P.key_coverage(
        read_source(spark, source_dir, "shop_customers"),
        "customer_state",
        read_source(spark, source_dir, "shop_sellers"),
        "seller_state",
        "state",
    )
    return cov.select(
        "state",
        F.col("n_left").alias("n_customers"),
        F.col("n_right").alias("n_sellers"),
        (F.col("n_left") > 0).alias("in_customers"),
        (F.col("n_right") > 0).alias("in_sellers"),
    )


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product categories missing from the translation table."""
    return P.untranslated_categories(
        read_source(spark, source_dir, "shop_products"), read_source(spark, source_dir, "shop_categories")
    )


def order_child_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders lacking lines, payments or reviews, and related counts."""
    return P.order_child_coverage(
        typed_table(spark, source_dir, "orders"),
        typed_table(spark, source_dir, "items"),
        typed_table(spark, source_dir, "payments"),
        typed_table(spark, source_dir, "reviews"),
    )


# -- features ----------------------------------------------------------------------------
def _geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.geo_by_zip(staged(spark, source_dir, "stg_geolocation"))


def geo_by_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mean coordinate per ZIP prefix."""
    return _geo(spark, source_dir)


def attach_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer record with the coordinates of its ZIP prefix."""
    customers = staged(spark, source_dir, "stg_customers").select(
        "customer_id", "customer_zip_code_prefix", "customer_state"
    )
    return X.attach_coordinates(customers, "customer_zip_code_prefix", _geo(spark, source_dir))


def seller_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller with the coordinates of its ZIP prefix."""
    sellers = staged(spark, source_dir, "stg_sellers").select("seller_id", "seller_zip_code_prefix", "seller_state")
    return X.attach_coordinates(sellers, "seller_zip_code_prefix", _geo(spark, source_dir))


def translate_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """English category per product, falling back to the original name."""
    products = typed(read_source(spark, source_dir, "shop_products"), K.PRODUCTS)
    return X.translate_categories(products, typed_table(spark, source_dir, "categories"))


def group_rare_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories used by under 1% of products merged into 'other'."""
    return X.group_rare_categories(staged(spark, source_dir, "stg_products"))


def order_lines_enriched_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.order_lines_enriched(
        staged(spark, source_dir, "stg_items"),
        staged(spark, source_dir, "stg_orders"),
        staged(spark, source_dir, "stg_products"),
        staged(spark, source_dir, "stg_categories"),
        staged(spark, source_dir, "stg_sellers"),
    )


def order_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with their order, product, category and seller."""
    return order_lines_enriched_frame(spark, source_dir)


def target_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score per product category over order lines."""
    return X.target_encode(order_lines_enriched_frame(spark, source_dir), fact_orders_frame(spark, source_dir))


def impute_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing product counts filled with the column median."""
    return X.impute_product_counts(staged(spark, source_dir, "stg_products"))


def approx_median_product_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based medians of the three product counts."""
    return X.approx_median_counts(staged(spark, source_dir, "stg_products"))


def dedup_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """One review record per review id."""
    return X.dedup_reviews(staged(spark, source_dir, "stg_reviews"))


def dedup_reviews_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """One review record per order."""
    return X.dedup_reviews_by_order(staged(spark, source_dir, "stg_reviews"))


def review_sentiment_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated reviews with a message, labeled by score."""
    return X.review_sentiment_labels(X.dedup_reviews(staged(spark, source_dir, "stg_reviews")))


def customer_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per person with first and last purchase."""
    return X.customer_features(fact_orders_frame(spark, source_dir), typed_table(spark, source_dir, "customers"))


def delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late-delivery share and mean delay per customer state and month."""
    return X.delivery_performance_by_state(
        fact_orders_frame(spark, source_dir), typed_table(spark, source_dir, "customers")
    )


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, value, lateness and review score per seller."""
    return X.seller_performance(staged(spark, source_dir, "stg_items"), fact_orders_frame(spark, source_dir))


def repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of persons ordering again within 90 days, by first month."""
    return X.repeat_customers(fact_orders_frame(spark, source_dir), typed_table(spark, source_dir, "customers"))


def review_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from review creation to answer per score and month."""
    return X.review_response_times(staged(spark, source_dir, "stg_reviews"))


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders and gross value per category and month."""
    return X.category_monthly_sales(order_lines_enriched_frame(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return B.products_bought_together(typed_table(spark, source_dir, "items"))


def complaint_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and word pairs of negative reviews per product category."""
    return C.complaint_terms(
        review_sentiment_labels(spark, source_dir),
        typed_table(spark, source_dir, "items"),
        translate_categories(spark, source_dir),
    )


def shipping_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance, freight, delivery time and lateness from state to state."""
    return SH.shipping_routes(
        *[typed_table(spark, source_dir, name) for name in ("items", "orders", "customers", "sellers")],
        _geo(spark, source_dir),
    )


def allocate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was paid for each order, split over its lines."""
    return RC.allocate_payments(staged(spark, source_dir, "stg_items"), staged(spark, source_dir, "stg_payments"))


def seller_history_at_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record that each order's sellers had when it was placed."""
    return SY.seller_history_at_purchase(*[typed_table(spark, source_dir, name) for name in ("items", "orders", "reviews")])


def correct_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers and sellers with the place of their ZIP prefix, as stored."""
    tables = [typed_table(spark, source_dir, name) for name in ("customers", "sellers", "geolocation")]
    return PL.store_places(Store.fresh(spark, "places"), *tables)


def geo_points_outside_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIP prefixes with geolocation points outside the country's bounds."""
    return X.geo_points_outside_country(typed_table(spark, source_dir, "geolocation"))


def geo_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geolocation points far from the median coordinate of their ZIP prefix."""
    return X.geo_outliers(typed_table(spark, source_dir, "geolocation"))


def daily_targets_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.daily_targets(fact_orders_frame(spark, source_dir), staged(spark, source_dir, "stg_payments"))


def daily_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and their payments per day."""
    return daily_targets_frame(spark, source_dir)


def daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free daily live-order count and gross revenue."""
    daily = fact_daily_orders_frame(spark, source_dir)
    return X.daily_sales_calendar(M.dim_date(daily), daily)


def approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the most order lines, from mergeable
    bounded-memory summaries."""
    lines = typed_table(spark, source_dir, "items").select("seller_id")
    top = SK.top_k_approx(lines, "seller_id", top=10)
    return top.select(F.col("value").alias("seller_id"), F.col("n_approx").alias("n_lines_approx"))


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw load, staging build and mart build into an empty store."""
    store = Store.fresh(spark, "refresh")
    return RF.layers_frame(spark, RF.refresh_all_layers(store, read_raw_files(spark, source_dir)))


def reconcile_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload the nine files into emptied raw tables and compare counts."""
    store = Store.fresh(spark, "reconcile")
    return RF.reconcile_row_counts(store, read_raw_files(spark, source_dir))


# -- forecasting and classification -----------------------------------------------------------
def target_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily targets over every calendar day, 0 on days without them."""
    calendar = M.dim_date(fact_daily_orders_frame(spark, source_dir)).select("date", "day_of_week_iso")
    targets = daily_targets_frame(spark, source_dir).withColumnRenamed("order_date", "date")
    return calendar.join(targets, "date", "left").select(
        "date",
        "day_of_week_iso",
        F.coalesce("daily_order_count", F.lit(0)).cast("long").alias("daily_order_count"),
        F.coalesce("daily_total_revenue", F.lit(0)).cast("decimal(30,2)").alias("daily_total_revenue"),
    )


def forecast_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the last 28 days' payments of delivered orders."""
    fc = FC.profile_level_forecast(target_series(spark, source_dir), "daily_total_revenue")
    return fc.select(
        "date",
        F.col("prediction").alias("predicted_revenue"),
        F.col("daily_total_revenue").alias("actual_revenue"),
    )


def forecast_daily_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the last 28 days' delivered-order counts."""
    fc = FC.profile_level_forecast(target_series(spark, source_dir), "daily_order_count")
    return fc.select(
        "date",
        F.col("prediction").alias("predicted_orders"),
        F.col("daily_order_count").alias("actual_orders"),
    )


def forecast_category_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast of the last four weeks' units per product category."""
    orders = typed_table(spark, source_dir, "orders")
    units = D.category_units(typed_table(spark, source_dir, "items"), orders, translate_categories(spark, source_dir))
    last_day = orders.agg(F.max(F.col("order_purchase_timestamp").cast("date"))).first()[0]
    return D.forecast_category_demand(units, F.lit(last_day).cast("date"))


def predict_late_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a late delivery for the orders of the last 180 days."""
    return LD.predict_late_delivery(
        *[typed_table(spark, source_dir, name) for name in ("orders", "customers", "items", "sellers")]
    )


def review_sentiment_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment predicted from message text for held-out reviews."""
    labeled = X.review_sentiment_labels(X.dedup_reviews(staged(spark, source_dir, "stg_reviews")))
    return SE.train_and_predict(labeled, SE.holdout_by_review_id())
