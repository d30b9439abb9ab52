"""Payments split over lines, sellers' records and places, on tables made up for the tests."""

import datetime as dt
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from marketfold.operators.received import allocate_payments
from marketfold.operators.seller_history import seller_history_at_purchase

LINES = "order_id string, order_item_id short, product_id string, seller_id string, item_total decimal(11,2)"
PAYMENTS = "order_id string, payment_value decimal(10,2)"


def shares(spark, lines, payments):
    rows = [(o, i, "p", "s", Decimal(t)) for o, i, t in lines]
    found = allocate_payments(
        spark.createDataFrame(rows, LINES), spark.createDataFrame([(o, Decimal(v)) for o, v in payments], PAYMENTS)
    )
    assert dict(found.dtypes)["paid_value"] == "decimal(20,2)"
    return {(r.order_id, r.order_item_id): r.paid_value for r in found.collect()}


def test_payments_are_shared_to_the_cent(spark):
    lines = [("thirds", i, "5.00") for i in (3, 1, 2)]
    lines += [("free", 1, "0.00"), ("free", 2, "0.00"), ("unpaid", 1, "9.00"), ("back", 1, "1.00"), ("back", 2, "2.00")]
    payments = [("thirds", "6.00"), ("thirds", "4.00"), ("free", "0.03"), ("back", "-1.00"), ("no lines", "7.50")]
    assert shares(spark, lines, payments) == {
        ("thirds", 1): Decimal("3.34"),
        ("thirds", 2): Decimal("3.33"),
        ("thirds", 3): Decimal("3.33"),
        ("free", 1): Decimal("0.02"),
        ("free", 2): Decimal("0.01"),
        ("unpaid", 1): None,
        ("back", 1): Decimal("-0.33"),
        ("back", 2): Decimal("-0.67"),
        ("no lines", None): Decimal("7.50"),
    }
    assert shares(spark, [], []) == {}


def test_shares_equal_exact_fractions(spark):
    rng = random.Random(4)
    lines = [(f"o{o}", i, f"{rng.choice([0, rng.randrange(10**9)]) / 100:.2f}") for o in range(40) for i in range(rng.randrange(1, 60))]
    payments = [(f"o{o}", f"{rng.randrange(10**10) / 100:.2f}") for o in range(40) for _ in range(rng.randrange(1, 4))]
    found = shares(spark, lines, payments)
    for o in {o for o, *_ in lines}:
        paid = sum(int(Decimal(v) * 100) for order, v in payments if order == o)
        totals = [int(Decimal(t) * 100) for order, _, t in lines if order == o]
        whole = sum(totals)
        parts = [int(Fraction(paid * (t if whole else 1), whole or len(totals))) for t in totals]
        for i in range(paid - sum(parts)):
            parts[i] += 1
        assert [int(found[o, i] * 100) for i in range(len(totals))] == parts


def test_sellers_record_holds_nothing_later(spark):
    rng = random.Random(9)
    start = dt.datetime(2024, 1, 1)

    def moment():
        # Few distinct moments, so that many things happen at the same one.
        return start + dt.timedelta(hours=6 * rng.randrange(40))

    orders = [(f"o{i}", moment(), rng.choice([None, moment()]), moment()) for i in range(60)]
    lines = [(f"o{rng.randrange(64)}", rng.choice(["hot", "hot", "s1", "s2"])) for _ in range(150)]
    reviews = [(f"o{rng.randrange(64)}", rng.randrange(1, 6), moment()) for _ in range(90)]
    found = seller_history_at_purchase(
        spark.createDataFrame(lines, "order_id string, seller_id string"),
        spark.createDataFrame(
            orders,
            "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
            "order_estimated_delivery_date timestamp_ntz",
        ),
        spark.createDataFrame(reviews, "order_id string, review_score int, review_answer_timestamp timestamp_ntz"),
    )
    placed = {o[0]: o[1:] for o in orders}
    wanted = {}
    for order, seller in {pair for pair in lines if pair[0] in placed}:
        now = placed[order][0]
        past = {o for o, s in lines if s == seller and o in placed and placed[o][0] < now}
        there = [placed[o] for o in past if placed[o][1] and placed[o][1] < now]
        late = [arrived.date() > promised.date() for _, arrived, promised in there]
        scores = [score for o, score, at in reviews if o in past and at < now]
        means = [pytest.approx(sum(x) / len(x)) if x else None for x in (late, scores)]
        wanted[order, seller] = (len(past), len(there), *means)
    rows = found.collect()
    assert len(rows) == len(wanted)
    assert {(r.order_id, r.seller_id): tuple(r[2:]) for r in rows} == wanted


POINTS = [(1, "sp", "São Paulo")] * 2 + [(1, "SP", "sao  paulo"), (1, "RJ", "Rio"), (1, "RJ", "Rio")]
POINTS += [(2, "RJ", "Rio"), (2, "MG", "Ouro Preto"), (2, "MG", "Betim"), (3, "SP", "...")]
