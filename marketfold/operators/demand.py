"""Weekly demand per product category.

One week of one category is mostly chance, so the forecast joins two steadier
parts: how much the whole shop sells now, from the last few weeks, and which share
of it a category holds, from the last months. Older weeks count less, by half for
every ``LEVEL_WEEKS`` or ``SHARE_WEEKS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_WEEKS = 4
LEVEL_WEEKS, SHARE_WEEKS = 2, 13


def category_units(lines: DataFrame, orders: DataFrame, categories: DataFrame) -> DataFrame:
    """Units ordered per category and day: lines of orders that are neither canceled
    nor unavailable. A product without a row in ``categories`` is ``unknown``."""
    live = orders.where(~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False)))
    days = live.select("order_id", F.col("order_purchase_timestamp").cast("date").alias("date"))
    named = categories.select("product_id", "category_en")
    return (
        lines.select("order_id", "product_id")
        .join(days, "order_id")
        .groupBy("product_id", "date")
        .agg(F.count("*").alias("units"))
        .join(named, "product_id", "left")
        .groupBy(F.coalesce("category_en", F.lit("unknown")).alias("category_en"), "date")
        .agg(F.sum("units").alias("units"))
    )


def forecast_category_demand(units: DataFrame, last_day: Column, n_weeks: int = HOLDOUT_WEEKS) -> DataFrame:
    """Forecast the ``n_weeks`` weeks up to ``last_day`` from the weeks before them.

    ``units`` holds ``category_en``, ``date`` and ``units``. Weeks are counted back
    from ``last_day``. Returns one row per forecast week and category: ``week_start``,
    ``category_en``, ``predicted_units`` and ``actual_units``. A category without
    earlier sales is forecast at 0.
    """
    age = F.floor(F.datediff(last_day, F.col("date")) / 7)
    before = age - n_weeks  # 0 for the last week that the forecast sees

    def faded(half_life: int) -> Column:
        return F.coalesce(F.sum(F.when(before >= 0, F.col("units") * F.pow(F.lit(0.5), before / half_life))), F.lit(0.0))

    fade = 0.5 ** (1 / LEVEL_WEEKS)
    n_seen = F.max(before) + 1
    weight_of_weeks = (1 - F.pow(F.lit(fade), n_seen)) / (1 - fade)
    total = faded(SHARE_WEEKS)
    # Units per week now, for every unit in the faded total.
    scale = units.agg(F.when(total > 0, faded(LEVEL_WEEKS) / weight_of_weeks / total).otherwise(0.0)).scalar()
    weeks = F.array(
        *[
            F.struct(
                F.date_sub(last_day, 7 * i + 6).alias("week_start"),
                F.coalesce(F.sum(F.when(age == i, F.col("units"))), F.lit(0)).cast("long").alias("actual_units"),
            )
            for i in range(n_weeks)
        ]
    )
    by_category = units.groupBy("category_en").agg(faded(SHARE_WEEKS).alias("faded"), weeks.alias("weeks"))
    return by_category.select("category_en", "faded", F.explode("weeks").alias("week")).select(
        "week.week_start", "category_en", (F.col("faded") * scale).alias("predicted_units"), "week.actual_units"
    )
