"""Merging order batches equals a full rebuild, whatever the arrival order."""

import pytest
from pyspark.sql import functions as F

from marketfold.operators import marts as M
from marketfold.plans import jobs
from marketfold.plans.store import CheckFailed, Store
from marketfold.plans.upsert import OrderMartUpdater
from marketfold.sources.files import read_source

SOURCES = {"orders": "shop_orders", "items": "order_lines", "payments": "order_payments", "reviews": "order_reviews"}


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merges_equal_full_rebuild(spark, sf0001):
    files = {t: read_source(spark, sf0001, s) for t, s in SOURCES.items()}
    # Orders of even hash arrive first; their children arrive with the
    # other half, and half of the other orders' children arrive early.
    even = F.abs(F.hash("order_id")) % 2 == 0
    first = {"orders": files["orders"].where(even)}
    second = {"orders": files["orders"].where(~even)}
    for t in ("items", "payments", "reviews"):
        first[t] = files[t].where(~even)
        second[t] = files[t].where(even)
    updater = OrderMartUpdater(Store.fresh(spark, "upsert-test"))
    updater.merge(first)
    updater.merge(second)
    updater.merge(second)
    full_fact = jobs.fact_orders_frame(spark, sf0001)
    full_daily = M.fact_daily_orders(full_fact)
    _same(updater.read_fact_orders(), full_fact)
    _same(updater.read_fact_daily_orders(), full_daily)
    _same(updater.read_dim_date(), M.dim_date(full_daily))


def test_children_wait_for_their_order(spark, sf0001):
    files = {t: read_source(spark, sf0001, s) for t, s in SOURCES.items()}
    updater = OrderMartUpdater(Store.fresh(spark, "upsert-wait"))
    updater.merge({"items": files["items"], "payments": files["payments"]})
    assert updater.read_fact_orders().count() == 0
    updater.merge({"orders": files["orders"], "reviews": files["reviews"]})
    _same(updater.read_fact_orders(), jobs.fact_orders_frame(spark, sf0001))


def test_the_row_received_last_counts(spark, sf0001):
    # Made up for the test: two orders, then one again with another status and month.
    orders = read_source(spark, sf0001, "shop_orders").limit(1)
    when = "order_purchase_timestamp"

    def order(name, status, day):
        return orders.withColumns(
            {"order_id": F.lit(name), "order_status": F.lit(status), when: F.lit(f"{day} 10:00:00").cast("timestamp_ntz")}
        )

    updater = OrderMartUpdater(Store.fresh(spark, "upsert-again"))
    updater.merge({"orders": order("a", "shipped", "2021-01-05").union(order("b", "shipped", "2021-03-05"))})
    again = {"orders": order("a", "delivered", "2021-02-05")}
    assert updater.merge(again).n_new_rows == {"orders": 1}
    assert updater.merge(again).n_new_rows == {"orders": 0}
    got = {(r.order_id, r.order_status, str(r.order_date)) for r in updater.read_fact_orders().collect()}
    assert got == {("a", "delivered", "2021-02-05"), ("b", "shipped", "2021-03-05")}
    assert {str(r.order_date) for r in updater.read_fact_daily_orders().collect()} == {"2021-02-05", "2021-03-05"}


def _statuses(updater):
    return {(r.order_id, r.order_status, str(r.order_date)) for r in updater.read_fact_orders().collect()}


def _orders(spark, *rows):
    # Made up for the tests.
    columns = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    columns += "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    columns += "order_estimated_delivery_date string"
    made = [(i, "c", status, f"{day} 10:00:00", None, None, None, "2021-04-01") for i, status, day in rows]
    return spark.createDataFrame(made, columns).coalesce(1)


def test_the_last_row_of_a_batch_counts(spark):
    updater = OrderMartUpdater(Store.fresh(spark, "upsert-within"))
    statuses = ["created", "approved", "invoiced", "shipped", "delivered"]
    updater.merge({"orders": _orders(spark, *[("a", status, "2021-01-05") for status in statuses])})
    assert _statuses(updater) == {("a", "delivered", "2021-01-05")}


def test_a_merge_that_stops_half_way_changes_no_table(spark, monkeypatch):
    updater = OrderMartUpdater(Store.fresh(spark, "upsert-stopped"))
    updater.merge({"orders": _orders(spark, ("a", "shipped", "2021-01-05"), ("b", "shipped", "2021-01-07"))})
    tables = updater.read_fact_orders, updater.read_fact_daily_orders, updater.read_dim_date
    before = [table().collect() for table in tables]
    later = {"orders": _orders(spark, ("a", "delivered", "2021-02-05"))}

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(updater, "_write_days", stop)
        with pytest.raises(RuntimeError):
            updater.merge(later)
    assert [sorted(table().collect()) for table in tables] == [sorted(rows) for rows in before]
    assert [str(d) for d in updater.merge(later).dates] == ["2021-01-05", "2021-02-05"]
    assert _statuses(updater) == {("a", "delivered", "2021-02-05"), ("b", "shipped", "2021-01-07")}
    assert updater.read_dim_date().count() == 30


def test_values_that_do_not_fit_stop_the_merge(spark):
    updater = OrderMartUpdater(Store.fresh(spark, "upsert-types"))
    line = [("a", "1", "p", "s", "2021-01-09 00:00:00", "garbage", "1.00")]
    columns = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
    batch = {"orders": _orders(spark, ("a", "shipped", "2021-01-05")), "items": spark.createDataFrame(line, columns)}
    with pytest.raises(CheckFailed):
        updater.merge(batch)
    assert updater.read_fact_orders().count() == 0
    assert updater.merge({"orders": batch["orders"]}).n_new_rows == {"orders": 1}
