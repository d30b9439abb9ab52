"""Approximate statistics, ordering helpers and models, each against an
exact or brute-force version or its acceptance rule."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketfold.operators import features as X
from marketfold.operators.sketches import heavy_hitters, top_k_approx
from marketfold.plans import jobs
from marketfold.sources.files import read_raw_files, read_source


def test_top_sellers_within_error_bound(spark, sf001):
    lines = read_source(spark, sf001, "order_lines")
    n = lines.count()
    exact = {r.seller_id: r.c for r in lines.groupBy("seller_id").agg(F.count("*").alias("c")).collect()}
    got = {r.seller_id: r.n_lines_approx for r in jobs.approx_top_sellers(spark, sf001).collect()}
    assert len(got) == min(10, len(exact))
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.001 * n
    ranked = sorted(exact.values(), reverse=True)
    tenth = ranked[min(9, len(ranked) - 1)]
    for s, c in exact.items():
        if c > tenth + 0.002 * n:
            assert s in got
    assert max(exact, key=exact.get) in got


def test_heavy_hitters_on_skewed_input(spark):
    # One value holds a third of the rows, the rest are spread thin.
    rng = random.Random(7)
    values = ["hot"] * 3000 + [f"v{rng.randrange(4000)}" for _ in range(6000)]
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(6)
    exact = pd.Series(values).value_counts()
    got = {r.value: r.n_approx for r in heavy_hitters(df, "k", 100).collect()}
    assert got["hot"] <= exact["hot"] and exact["hot"] - got["hot"] <= len(values) / 101
    assert top_k_approx(df, "k", top=1, error_share=0.01).first().value == "hot"


def test_approx_profile_within_bounds(spark, sf001):
    exact = {(r.table_name, r.column_name): r.n_distinct for r in jobs.profile_columns(spark, sf001).collect()}
    approx = jobs.approx_profile_columns(spark, sf001).collect()
    errors = []
    for r in approx:
        d = exact[(r.table_name, r.column_name)]
        if d == 0:
            assert r.n_distinct_approx == 0
            continue
        errors.append(abs(r.n_distinct_approx - d) / d)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_medians_rank_bounds(spark, sf001):
    products = jobs.staged(spark, sf001, "stg_products")
    for r in jobs.approx_median_product_counts(spark, sf001).collect():
        values = [x[0] for x in products.select(r.column_name).dropna().collect()]
        assert r.n_values == len(values)
        below = sum(v < r.median_approx for v in values)
        at_or_below = sum(v <= r.median_approx for v in values)
        assert r.median_approx in values
        assert below <= 0.51 * len(values) and at_or_below >= 0.49 * len(values)


def test_exact_median_definition(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "product_name_lenght int")
    df = df.withColumn("product_description_lenght", F.lit(7)).withColumn("product_photos_qty", F.lit(None).cast("int"))
    medians = X.median_counts(df)
    assert medians == {"product_name_lenght": 2, "product_description_lenght": 7, "product_photos_qty": None}


def test_dedup_is_idempotent(spark, odd_dir):
    once = X.dedup_reviews(jobs.staged(spark, odd_dir, "stg_reviews"))
    twice = X.dedup_reviews(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_forecasts_beat_seasonal_naive(spark, sf001):
    for job, pred, actual in [
        (jobs.forecast_daily_revenue, "predicted_revenue", "actual_revenue"),
        (jobs.forecast_daily_order_count, "predicted_orders", "actual_orders"),
    ]:
        fc = job(spark, sf001).toPandas().sort_values("date")
        series = jobs.target_series(spark, sf001).toPandas().sort_values("date")
        col = "daily_total_revenue" if "revenue" in pred else "daily_order_count"
        train = series.iloc[:-28]
        assert len(fc) == 28 and list(fc["date"]) == list(series["date"].iloc[-28:])
        last_week = dict(zip(train["day_of_week_iso"].iloc[-7:], train[col].iloc[-7:].astype(float)))
        naive = series.iloc[-28:]["day_of_week_iso"].map(last_week).to_numpy()
        truth = fc[actual].astype(float).to_numpy()
        assert (fc[pred] >= 0).all() and fc[pred].notna().all()
        assert abs(fc[pred].to_numpy() - truth).mean() <= abs(naive - truth).mean()


def test_sentiment_classifier_accuracy(spark, sf001):
    out = jobs.review_sentiment_classifier(spark, sf001).toPandas()
    labels = jobs.review_sentiment_labels(spark, sf001)
    holdout = labels.where(F.lower(F.substring("review_id", -1, 1)).isin("0", "1", "2"))
    assert len(out) == holdout.count()
    share = out["actual"].value_counts(normalize=True).max()
    assert (out["predicted"] == out["actual"]).mean() >= min(share + 0.10, 0.95)


def test_profile_counts_every_column(spark, odd_dir):
    files = read_raw_files(spark, odd_dir)
    rows = jobs.profile_columns(spark, odd_dir).collect()
    assert {r.table_name for r in rows} == {f"{t}" for t in (
        "shop_customers", "geo_points", "shop_categories", "shop_sellers", "shop_products",
        "shop_orders", "order_lines", "order_payments", "order_reviews")}
    assert len(rows) == sum(len(df.columns) for df in files.values())
    msg = [r for r in rows if r.column_name == "review_comment_message"][0]
    reviews = pd.read_parquet(f"{odd_dir}/order_reviews.parquet")
    assert msg.n_distinct == reviews["review_comment_message"].nunique()
    assert msg.null_pct == pytest.approx(100 * reviews["review_comment_message"].isna().mean())


def test_skew_safe_join_equals_plain_join(spark):
    from marketfold.operators.joins import skew_safe_join

    # A third of the fact rows share one key.
    fact = spark.createDataFrame(
        [(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(3000)] + [(9999, None), (10000, "missing")],
        "line long, key string",
    )
    dim = spark.createDataFrame([("hot", "H")] + [(f"k{j}", f"v{j}") for j in range(50)], "key string, v string")
    plain = fact.join(dim, "key", "left")
    salted = skew_safe_join(fact, dim, "key", ["line"], max_broadcast_rows=10, salts=8)
    assert salted.count() == plain.count() == 3002
    assert salted.select(plain.columns).exceptAll(plain).count() == 0
    broadcast = skew_safe_join(fact, dim, "key", ["line"])
    assert broadcast.select(plain.columns).exceptAll(plain).count() == 0


def test_dedup_with_one_hot_review_id(spark):
    import datetime as dt

    # Made-up review rows: one review id sits on a third of them.
    base = dt.datetime(2022, 1, 1)
    rows = []
    for i in range(900):
        rid = "hot" if i % 3 == 0 else f"r{i}"
        rows.append((rid, f"o{i:04d}", 1 + i % 5, None, None, base.date(), base + dt.timedelta(minutes=i % 7), False))
    schema = (
        "review_id string, order_id string, review_score smallint, review_comment_title string, "
        "review_comment_message string, review_creation_date date, review_answer_timestamp timestamp_ntz, "
        "has_comment boolean"
    )
    df = spark.createDataFrame(rows, schema).repartition(5)
    out = {r.review_id: r for r in X.dedup_reviews(df).collect()}
    assert len(out) == 601
    hot = [r for r in rows if r[0] == "hot"]
    latest = max(r[6] for r in hot)
    expected = min(r[1] for r in hot if r[6] == latest)
    assert out["hot"].order_id == expected and out["hot"].review_answer_timestamp == latest
