"""Baskets, complaints and shipping on small tables made up for the tests."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marketfold.functions.places import great_circle_km
from marketfold.operators.baskets import products_bought_together
from marketfold.operators.complaints import complaint_terms
from marketfold.operators.shipping import shipping_routes


@pytest.mark.parametrize("part_products", [3, 64, 1000])
def test_pairs_equal_all_combinations(spark, part_products):
    rng = random.Random(part_products)
    products = [f"p{i}" for i in range(400)]
    orders = {f"o{i}": {rng.choice(products[: rng.choice([3, 400])]) for _ in range(rng.randrange(1, 9))} for i in range(90)}
    orders["huge"] = set(products)
    rows = [(o, p) for o, held in orders.items() for p in held for _ in range(rng.choice([1, 1, 3]))]
    rng.shuffle(rows)
    lines = spark.createDataFrame([*rows, (None, "p1"), ("o1", None)], "order_id string, product_id string")
    both = Counter(pair for held in orders.values() for pair in itertools.combinations(sorted(held), 2))
    one = Counter(p for held in orders.values() for p in held)
    wanted = {(a, b): (n, one[a], one[b], n * len(orders) / (one[a] * one[b])) for (a, b), n in both.items()}
    found = {(r[0], r[1]): r[2:] for r in products_bought_together(lines, part_products).collect()}
    assert found.keys() == wanted.keys()
    assert all(found[pair] == pytest.approx(wanted[pair]) for pair in wanted)
    assert products_bought_together(lines.limit(0)).count() == 0


def test_terms_ignore_spelling_and_count_once(spark):
    reviews = [
        ("o1", "negative", "Não veio!! NAO\r\nveio"),
        ("o2", "positive", "veio certo"),
        ("o3", "negative", "..."),
        ("o9", "negative", "sem linhas"),
    ]
    lines = [("o1", "a"), ("o1", "a"), ("o1", "gone"), ("o2", "a"), ("o3", "a")]
    found = complaint_terms(
        spark.createDataFrame(reviews, "order_id string, sentiment string, review_comment_message string"),
        spark.createDataFrame(lines, "order_id string, product_id string"),
        spark.createDataFrame([("a", "toys")], "product_id string, category_en string"),
    )
    counts = {(r.category_en, r.term): (r.n_reviews, r.n_negative, round(r.lift, 6)) for r in found.collect()}
    alone = {(c, t): (1, 1, lift) for c, lift in (("toys", 1.5), ("unknown", 1.0)) for t in ("nao", "nao veio", "veio nao")}
    assert counts == {**alone, ("toys", "veio"): (2, 1, 0.75), ("unknown", "veio"): (1, 1, 1.0)}


def test_distances_on_the_globe(spark):
    points = [(0.0, 0.0, 0.0, 90.0, 10007.543), (-23.55, -46.633, -22.908, -43.196, 358.0), (5.0, 5.0, 5.0, 5.0, 0.0)]
    table = spark.createDataFrame(points, "a double, b double, c double, d double, km double")
    for row in table.withColumn("found", great_circle_km(*[F.col(c) for c in "abcd"])).collect():
        assert row.found == pytest.approx(row.km, abs=5 if row.km == 358 else 0.001)


def test_routes_count_every_line_once(spark):
    lines = [("o1", "s1", "10.00")] * 3 + [("o1", "s2", "4.00"), ("o2", "s1", "1.00"), ("o3", "s1", "9.00"), ("o2", "?", "9.00")]
    orders = [("o1", "c1", "2024-01-01", "2024-01-11", "2024-01-09"), ("o2", "c2", "2024-01-01", None, "2024-01-09")]
    found = shipping_routes(
        spark.createDataFrame(lines, "order_id string, seller_id string, freight_value string").withColumn(
            "freight_value", F.col("freight_value").cast("decimal(10,2)")
        ),
        spark.createDataFrame(
            orders,
            "order_id string, customer_id string, order_purchase_timestamp string, "
            "order_delivered_customer_date string, order_estimated_delivery_date string",
        ),
        spark.createDataFrame(
            [("c1", "sp", 1), ("c2", "SP", 7)], "customer_id string, customer_state string, customer_zip_code_prefix int"
        ),
        spark.createDataFrame(
            [("s1", "RJ", 2), ("s2", "RJ", 1)], "seller_id string, seller_state string, seller_zip_code_prefix int"
        ),
        spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 90.0)], "zip_prefix int, lat double, lng double"),
    ).collect()
    assert len(found) == 1
    row = found[0]
    assert (row.seller_state, row.customer_state, row.n_lines) == ("RJ", "SP", 5)
    assert row.mean_freight == pytest.approx(35 / 5)
    assert row.mean_distance_km == pytest.approx(10007.543 * 3 / 4, abs=0.001)
    assert (row.mean_delivery_days, row.late_share) == (10.0, 1.0)
