"""Late deliveries and category demand: quality on held-out data, and no view of
what came later."""

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketfold.operators.demand import forecast_category_demand
from marketfold.operators.late_delivery import predict_late_delivery
from marketfold.plans import jobs


def _pairs_ranked_right(rows):
    late = [r.late_probability for r in rows if r.is_late]
    punctual = [r.late_probability for r in rows if not r.is_late]
    right = sum((a > b) + (a == b) / 2 for a in late for b in punctual)
    return right / (len(late) * len(punctual))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_late_orders_rank_above_punctual_ones(spark, data_dir, folder):
    rows = jobs.predict_late_delivery(spark, f"{data_dir}/{folder}").collect()
    assert all(0 <= r.late_probability <= 1 for r in rows)
    assert _pairs_ranked_right(rows) >= 0.75


def test_late_orders_are_predicted_after_metrics_were_observed(spark, sf0001):
    rows = Observation("rows")
    spark.range(5).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get == {"n": 5}
    assert len(jobs.predict_late_delivery(spark, sf0001).collect()) > 20


def test_what_happens_later_changes_no_prediction(spark, sf0001):
    orders, *others = [jobs.typed_table(spark, sf0001, name) for name in ("orders", "customers", "items", "sellers")]
    last = orders.agg(F.max(F.col("order_purchase_timestamp").cast("date"))).first()[0]
    begin = F.lit(last - dt.timedelta(179)).cast("timestamp_ntz")
    arrived = F.col("order_delivered_customer_date")
    # Made up for the test: everything that arrives from then on arrives 90 days later.
    later = F.when(arrived >= begin, arrived + F.expr("INTERVAL 90 DAYS")).otherwise(arrived)
    changed = orders.withColumn("order_delivered_customer_date", later).withColumn("order_status", F.lit("shipped"))
    before = {r.order_id: r for r in predict_late_delivery(orders, *others).collect()}
    after = {r.order_id: r for r in predict_late_delivery(changed, *others).collect()}
    assert before.keys() == after.keys() and len(before) > 20
    assert sum(r.is_late for r in after.values()) > sum(r.is_late for r in before.values())
    assert all(after[i].late_probability == pytest.approx(r.late_probability) for i, r in before.items())


def test_without_earlier_deliveries_nothing_is_expected_late(spark, sf0001):
    orders, *others = [jobs.typed_table(spark, sf0001, name) for name in ("orders", "customers", "items", "sellers")]
    rows = predict_late_delivery(orders, *others, holdout_days=5000).collect()
    assert rows and {r.late_probability for r in rows} == {0.0}
    assert predict_late_delivery(orders.limit(0), *others).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_demand_beats_last_weeks_units(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    rows = jobs.forecast_category_demand(spark, source).collect()
    weeks = sorted({r.week_start for r in rows})
    assert len(weeks) == 4 and len(rows) == 4 * len({r.category_en for r in rows})
    lines = jobs.order_lines_enriched_frame(spark, source).drop("product_category_name")
    named = lines.join(jobs.translate_categories(spark, source), "product_id", "left").where(
        "order_status not in ('canceled', 'unavailable')"
    )
    day = F.datediff(F.col("order_purchase_timestamp").cast("date"), F.lit(weeks[0]))
    counted = named.groupBy(F.coalesce("category_en", F.lit("unknown")).alias("c"), F.floor(day / 7).alias("w")).count()
    units = {(r.c, r.w): r["count"] for r in counted.collect()}
    error = naive = 0.0
    for row in rows:
        actual = units.get((row.category_en, weeks.index(row.week_start)), 0)
        assert row.actual_units == actual and row.predicted_units >= 0
        error += (row.predicted_units - actual) ** 2
        naive += (units.get((row.category_en, -1), 0) - actual) ** 2
    assert error <= naive


def test_demand_of_steady_and_new_categories(spark):
    last = dt.date(2024, 3, 31)
    days = [last - dt.timedelta(i) for i in range(70)]
    units = [("steady", day, 2) for day in days] + [("new", days[0], 5)]
    table = spark.createDataFrame(units, "category_en string, date date, units long")
    rows = {(r.week_start, r.category_en): r for r in forecast_category_demand(table, F.lit(last)).collect()}
    assert len(rows) == 8
    for i in range(4):
        start = last - dt.timedelta(7 * i + 6)
        assert rows[start, "steady"].predicted_units == pytest.approx(14)
        assert rows[start, "new"].predicted_units == 0
        assert (rows[start, "steady"].actual_units, rows[start, "new"].actual_units) == (14, 0 if i else 5)
    assert forecast_category_demand(table.limit(0), F.lit(last)).count() == 0
