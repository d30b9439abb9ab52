"""Batches are recognised by their exact tag, and builds stop at a bad file."""

import os

import pytest
from pyspark.sql import functions as F

from marketfold.plans import jobs
from marketfold.plans.store import CheckFailed, Store


def test_similar_tags_are_different_batches(spark, monkeypatch):
    store = Store.fresh(spark, "tags")
    stored = ["/x/b-00000000000000000001-0a1b2c3d-new-orders-e1"]
    monkeypatch.setattr(store, "live_batches", lambda table: stored)
    assert store.has_batch("orders", "new-orders-e1")
    assert not store.has_batch("orders", "orders-e1")


def test_build_stops_at_a_rejected_file(spark, sf0001, tmp_path):
    # Made up for the test: one customer row appears twice.
    source = tmp_path / "source"
    source.mkdir()
    for name in os.listdir(sf0001):
        if name != "shop_customers.parquet":
            os.symlink(os.path.join(sf0001, name), source / name)
    customers = spark.read.parquet(f"{sf0001}/shop_customers.parquet")
    customers.union(customers.orderBy(F.col("customer_id")).limit(1)).write.parquet(f"{source}/shop_customers.parquet")
    with pytest.raises(CheckFailed, match="customers"):
        jobs.build_marts(spark, str(source))
