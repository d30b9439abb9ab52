"""The order fact, daily series and calendar on hand-worked orders."""

import datetime as dt
from decimal import Decimal

import pytest

from marketfold import schemas as K
from marketfold.operators import marts as M
from marketfold.operators import staging as S

D = Decimal


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


@pytest.fixture(scope="module")
def facts(spark):
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", ts("2016-12-30 23:59:00"), None, None, ts("2017-01-02 00:01:00"), dt.date(2017, 1, 5)),
            ("o2", "c2", "canceled", ts("2016-12-30 10:00:00"), None, None, None, dt.date(2017, 1, 10)),
            ("o3", "c3", "shipped", ts("2016-12-30 12:00:00"), None, None, None, dt.date(2017, 1, 12)),
            ("o4", "c4", "unavailable", ts("2017-01-02 08:00:00"), None, None, None, dt.date(2017, 1, 20)),
        ],
        K.ORDERS.spark_schema(),
    )
    when = ts("2017-01-01 00:00:00")
    items = spark.createDataFrame(
        [
            ("o1", 1, "p1", "s1", when, D("10.00"), D("2.50")),
            ("o1", 2, "p2", "s1", when, D("20.00"), D("2.51")),
            ("o2", 1, "p1", "s1", when, D("100.00"), D("10.00")),
        ],
        K.ITEMS.spark_schema(),
    )
    payments = spark.createDataFrame(
        [
            ("o1", 1, "credit_card", 3, D("30.00")),
            ("o1", 2, "voucher", 1, D("5.01")),
            ("o2", 2, "debit_card", 1, D("110.00")),
            ("o4", 1, "boleto", 1, D("50.00")),
        ],
        K.PAYMENTS.spark_schema(),
    )
    day = dt.date(2017, 1, 3)
    reviews = spark.createDataFrame(
        [
            ("r1", "o1", 5, None, "bom", day, when),
            ("r2", "o1", 4, None, None, day, when),
            ("r3", "o1", 4, None, None, day, when),
            ("r4", "o2", 1, "title only", None, day, when),
            ("r1", "o4", 5, None, "bom", day, when),
        ],
        K.REVIEWS.spark_schema(),
    )
    fo = M.fact_orders(S.stg_orders(orders), S.stg_items(items), S.stg_payments(payments), S.stg_reviews(reviews))
    fdo = M.fact_daily_orders(fo)
    return fo, fdo, M.dim_date(fdo)


EXPECTED_FACTS = {
    "is_delivered": [True, False, False, False],
    "is_canceled": [False, True, False, True],
    "delivery_time_days": [3, None, None, None],
    "delay_vs_estimated_days": [-3, None, None, None],
    "n_items": [2, 1, 0, 0],
    "items_price_sum": [D("30.00"), D("100.00"), D("0.00"), D("0.00")],
    "freight_sum": [D("5.01"), D("10.00"), D("0.00"), D("0.00")],
    "order_gross_value": [D("35.01"), D("110.00"), D("0.00"), D("0.00")],
    "payment_value_total": [D("35.01"), D("110.00"), None, D("50.00")],
    "payment_installments_max": [3, 1, None, 1],
    "first_payment_type": ["credit_card", None, None, "boleto"],
    "review_score_avg": [D("4.33"), D("1.00"), None, D("5.00")],
    "has_comment": [True, False, None, True],
}


def test_fact_orders(facts):
    fo = facts[0]
    rows = {r.order_id: r for r in fo.collect()}
    assert list(fo.columns) == list(M.FACT_ORDERS_COLUMNS)
    for col, values in EXPECTED_FACTS.items():
        assert [rows[o][col] for o in ("o1", "o2", "o3", "o4")] == values, col


def test_fact_orders_types(facts):
    types = dict(facts[0].dtypes)
    assert types["items_price_sum"] == "decimal(20,2)"
    assert types["order_gross_value"] == "decimal(21,2)"
    assert types["review_score_avg"] == "decimal(5,2)"
    assert types["delivery_time_days"] == "int"
    assert types["payment_installments_max"] == "smallint"


def test_fact_daily_orders(facts):
    rows = {r.order_date: r.asDict() for r in facts[1].collect()}
    first, second = rows[dt.date(2016, 12, 30)], rows[dt.date(2017, 1, 2)]
    assert (first["n_orders"], first["gross_revenue"], first["items_revenue"], first["freight_revenue"]) == (
        2,
        D("35.01"),
        D("30.00"),
        D("5.01"),
    )
    assert first["avg_order_value"] == pytest.approx(17.505)
    assert first["n_items"] == 2 and first["avg_review_score"] == pytest.approx(2.665)
    assert (first["n_reviewed_orders"], first["n_commented_reviews"]) == (2, 1)
    assert second["n_orders"] == 0 and second["gross_revenue"] is None and second["avg_order_value"] is None
    assert second["n_items"] is None and second["avg_review_score"] == 5.0
    assert (second["n_reviewed_orders"], second["n_commented_reviews"]) == (1, 1)
    types = dict(facts[1].dtypes)
    assert types["gross_revenue"] == "decimal(31,2)" and types["items_revenue"] == "decimal(30,2)"


def test_dim_date(facts):
    rows = [r.asDict() for r in facts[2].orderBy("date").collect()]
    assert [r["date"] for r in rows] == [dt.date(2016, 12, 30) + dt.timedelta(days=i) for i in range(4)]
    assert [r["day_of_week_iso"] for r in rows] == [5, 6, 7, 1]
    assert [r["day_name_short"] for r in rows] == ["Fri", "Sat", "Sun", "Mon"]
    assert [r["month_name"] for r in rows] == ["December ", "December ", "January  ", "January  "]
    assert [r["week_of_year"] for r in rows] == [52, 52, 52, 1]
    assert [r["is_weekend"] for r in rows] == [False, True, True, False]
    assert [(r["year"], r["month"], r["day"]) for r in rows][2] == (2017, 1, 1)


def test_empty_inputs_give_empty_marts(spark):
    empty = {t: spark.createDataFrame([], K.spec(t).spark_schema()) for t in ("orders", "items", "payments", "reviews")}
    fo = M.fact_orders(
        S.stg_orders(empty["orders"]), S.stg_items(empty["items"]), S.stg_payments(empty["payments"]), S.stg_reviews(empty["reviews"])
    )
    fdo = M.fact_daily_orders(fo)
    assert fo.count() == 0 and fdo.count() == 0 and M.dim_date(fdo).count() == 0


def test_rounding_is_exact_half_up(spark):
    # 41 / 40 = 1.025 exactly, which a double holds as 1.02499...
    df = spark.createDataFrame([(41, 40), (13, 3), (1, 8), (-41, 40)], "t long, n long")
    out = [r[0] for r in df.select(M.rounded_mean_2dp(df.t, df.n)).collect()]
    assert out == [D("1.03"), D("4.33"), D("0.13"), D("-1.03")]
