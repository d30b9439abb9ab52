"""Loads into a store: typed appends, whole-file rejection, repairs and
safe replacement."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketfold import schemas as K
from marketfold.plans.layers import grain_check
from marketfold.plans.raw_load import declare_tables, load_file, read_table
from marketfold.plans.store import CheckFailed, Store

CUSTOMER_COLS = "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string"


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_COLS)


@pytest.fixture
def store(spark):
    s = Store.fresh(spark, "test")
    declare_tables(s)
    return s


def test_customers_typed_and_stored(spark, store):
    report = load_file(store, K.CUSTOMERS, customers(spark, [("c1", "u1", "01037", "São Paulo", "SP"), ("c2", "u1", "2000", "rio", "R")]))
    assert report.loaded and report.n_rows == 2
    rows = sorted(read_table(store, "customers").collect())
    assert rows[0].customer_zip_code_prefix == 1037 and rows[1].customer_state == "R "


@pytest.mark.parametrize(
    "bad",
    [
        ("c9", "u9", "1000", "x", "SPX"),  # state longer than two characters
        ("c9", "u9", "1000", None, "SP"),  # missing city
        ("c9", "u9", "1000", "NA", "SP"),  # missing-value token as city
        ("c9", "u9", "12.5", "x", "SP"),  # ZIP not a whole number
        ("c1", "u9", "1000", "x", "SP"),  # key repeated within the file
    ],
)
def test_bad_customer_file_rejected_whole(spark, store, bad):
    batch = customers(spark, [("c1", "u1", "1000", "a", "SP"), bad])
    report = load_file(store, K.CUSTOMERS, batch)
    assert not report.loaded and report.problems
    assert read_table(store, "customers").count() == 0


def test_same_file_twice_rejected_the_second_time(spark, store):
    batch = customers(spark, [("c1", "u1", "1000", "a", "SP")])
    assert load_file(store, K.CUSTOMERS, batch).loaded
    second = load_file(store, K.CUSTOMERS, batch)
    assert not second.loaded and second.problems == {"key:n_stored_keys": 1}
    assert read_table(store, "customers").count() == 1


def _orders(spark, ids):
    when = dt.datetime(2021, 1, 1, 10, 0)
    rows = [(i, "c1", "delivered", when, None, None, None, when) for i in ids]
    schema = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    return spark.createDataFrame(rows, schema)


def test_references_are_checked(spark, store):
    load_file(store, K.CUSTOMERS, customers(spark, [("c1", "u1", "1000", "a", "SP")]))
    assert load_file(store, K.ORDERS, _orders(spark, ["o1", "o2"])).loaded
    payments = spark.createDataFrame(
        [("o1", 1, "boleto", 1, 10.0), ("o9", 1, "boleto", 1, 10.0)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    report = load_file(store, K.PAYMENTS, payments)
    assert not report.loaded and report.problems == {"orphans:order_id:n_orphans": 1}
    too_big = spark.createDataFrame(
        [("o1", 1, "boleto", 1, 123456789.00)],
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double",
    )
    assert not load_file(store, K.PAYMENTS, too_big).loaded


def test_reviews_tokens_and_shared_ids(spark, store):
    load_file(store, K.CUSTOMERS, customers(spark, [("c1", "u1", "1000", "a", "SP")]))
    load_file(store, K.ORDERS, _orders(spark, ["o1", "o2"]))
    when = "2021-01-05 00:00:00"
    # Made-up review texts for the test.
    rows = [
        ("r1", "o1", "5", None, "", when, when),
        ("r2", "o1", "4", "NA", "NA", when, when),
        ("r3", "o1", "3", None, " ", when, when),
        ("r4", "o1", "2", None, "linha um\nlinha dois", when, when),
        ("r1", "o2", "5", None, "-", when, when),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in K.REVIEWS.column_names))
    assert load_file(store, K.REVIEWS, df).loaded
    got = {(r.review_id, r.order_id): r for r in read_table(store, "reviews").collect()}
    assert got[("r1", "o1")].review_comment_message is None
    assert got[("r2", "o1")].review_comment_message is None and got[("r2", "o1")].review_comment_title is None
    assert got[("r3", "o1")].review_comment_message == " "
    assert got[("r4", "o1")].review_comment_message == "linha um\nlinha dois"
    assert got[("r1", "o2")].review_creation_date == dt.date(2021, 1, 5)
    bad_score = spark.createDataFrame([("r5", "o1", "abc", None, None, when, when)], df.schema)
    assert not load_file(store, K.REVIEWS, bad_score).loaded


def test_products_repair_unknown_categories(spark, store):
    cats = spark.createDataFrame([("artes", "arts")], "product_category_name string, product_category_name_english string")
    assert load_file(store, K.CATEGORIES, cats).loaded
    cols = ", ".join(f"{c} string" if c in ("product_id", "product_category_name") else f"{c} double" for c in K.PRODUCTS.column_names)
    products = spark.createDataFrame(
        [("p1", "artes", 2.0, 10.0, 1.0, 0.0, 1.0, 1.0, 1.0), ("p2", "Artes", None, None, None, None, None, None, None), ("p3", None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
        cols,
    )
    report = load_file(store, K.PRODUCTS, products)
    assert report.loaded and report.n_repaired == 1
    got = {r.product_id: r for r in read_table(store, "products").collect()}
    assert [got[p].product_category_name for p in ("p1", "p2", "p3")] == ["artes", None, None]
    assert got["p1"].product_name_lenght == 2 and got["p1"].product_weight_g == 0.0


def test_geolocation_repeats_kept_with_unique_ids(spark, store):
    row = (1037, -23.0, -46.0, "sao paulo", "SP")
    df = spark.createDataFrame([row, row, row], "z int, lat double, lng double, city string, state string").toDF(*K.GEOLOCATION.column_names)
    assert load_file(store, K.GEOLOCATION, df).loaded
    assert load_file(store, K.GEOLOCATION, df).loaded
    stored = read_table(store, "geolocation")
    assert stored.count() == 6 and stored.select("geolocation_id").distinct().count() == 6
    assert stored.agg(F.min("geolocation_id")).first()[0] >= 1


def test_replace_keeps_old_rows_on_failed_check(spark, store):
    good = spark.createDataFrame([(1,), (2,)], "k int")
    store.replace("mart", "t", good, check=grain_check("t", ("k",)))
    bad = spark.createDataFrame([(3,), (3,)], "k int")
    with pytest.raises(CheckFailed):
        store.replace("mart", "t", bad, check=grain_check("t", ("k",)))
    assert sorted(r.k for r in store.read("mart", "t").collect()) == [1, 2]
    store.replace("mart", "t", spark.createDataFrame([(5,)], "k int"))
    assert [r.k for r in store.read("mart", "t").collect()] == [5]


def test_truncate_restarts_generated_ids(spark, store):
    row = (1037, -23.0, -46.0, "sao paulo", "SP")
    df = spark.createDataFrame([row], "z int, lat double, lng double, city string, state string").toDF(*K.GEOLOCATION.column_names)
    load_file(store, K.GEOLOCATION, df)
    first_id = read_table(store, "geolocation").first().geolocation_id
    load_file(store, K.GEOLOCATION, df)
    assert read_table(store, "geolocation").agg(F.max("geolocation_id")).first()[0] > first_id
    store.truncate("geolocation")
    assert read_table(store, "geolocation").count() == 0
    load_file(store, K.GEOLOCATION, df)
    assert read_table(store, "geolocation").first().geolocation_id == first_id


def test_load_all_raw_stops_at_first_rejected_file(spark, sf0001):
    from marketfold.plans.raw_load import load_all_raw
    from marketfold.sources.files import read_raw_files

    files = read_raw_files(spark, sf0001)
    # One order loses its customer, so the orders file breaks a required value.
    files["orders"] = files["orders"].withColumn(
        "customer_id", F.when(F.col("order_id") == files["orders"].first().order_id, None).otherwise(F.col("customer_id"))
    )
    store = Store.fresh(spark, "stop")
    reports = load_all_raw(store, files)
    assert [r.table_name for r in reports] == [t.name for t in K.RAW_TABLES]
    assert [r.loaded for r in reports] == [True] * 5 + [False] * 4
    assert all(r.n_rows == 0 for r in reports[5:])
    for t in ("orders", "items", "payments", "reviews"):
        assert read_table(store, t).count() == 0
    assert read_table(store, "products").count() == files["products"].count()
    again = load_all_raw(store, read_raw_files(spark, sf0001))
    assert not any(r.loaded for r in again)
    assert read_table(store, "geolocation").count() == files["geolocation"].count()
