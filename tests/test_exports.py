"""Merging exports of the orders file. The orders are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from marketfold import schemas as K
from marketfold.plans.exports import merge_export, read_current
from marketfold.plans.store import CheckFailed, Store

COLUMNS = ", ".join(f"{c} string" for c in K.ORDERS.column_names)


def _export(spark, *orders):
    times = "2024-01-02 10:00:00", None, None
    rows = [(i, f"customer-{i}", status, "2024-01-01 10:00:00", *times, "2024-01-20") for i, status in orders]
    return spark.createDataFrame(rows, COLUMNS)


def _changes(result):
    return {r.order_id: (r.change, r.previous and r.previous.order_status, r.order_status) for r in result.collect()}


def test_rows_are_new_changed_or_unchanged(spark):
    store = Store.fresh(spark, "exports")
    first = merge_export(store, K.ORDERS, _export(spark, ("a", "shipped"), ("b", "shipped"), ("gone", "created")))
    assert {change for change, _, _ in _changes(first).values()} == {"new"}
    later = _export(spark, ("c", "created"), ("b", "delivered"), ("a", "shipped"))
    assert _changes(merge_export(store, K.ORDERS, later)) == {
        "a": ("unchanged", "shipped", "shipped"),
        "b": ("changed", "shipped", "delivered"),
        "c": ("new", None, "created"),
        "gone": ("unchanged", "created", "created"),
    }
    stored = read_current(store, K.ORDERS)
    assert {change for change, _, _ in _changes(merge_export(store, K.ORDERS, later)).values()} == {"unchanged"}
    assert read_current(store, K.ORDERS).exceptAll(stored).count() == 0


def test_a_failed_merge_changes_nothing(spark):
    store = Store.fresh(spark, "exports-failed")
    merge_export(store, K.ORDERS, _export(spark, ("a", "shipped")))
    good = _export(spark, ("a", "delivered"), ("b", "created"))
    broken = {
        "twice": good.union(_export(spark, ("b", "shipped"))),
        "type": good.withColumn("order_purchase_timestamp", F.lit("soon")),
        "missing": good.withColumn("order_status", F.lit(None).cast("string")),
    }
    for export in broken.values():
        with pytest.raises(CheckFailed):
            merge_export(store, K.ORDERS, export)
        assert [(r.order_id, r.order_status) for r in read_current(store, K.ORDERS).collect()] == [("a", "shipped")]
