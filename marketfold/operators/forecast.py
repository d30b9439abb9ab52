"""Daily forecasts with a weekday profile and a robust recent level.

prediction(day) = level * factor(weekday of day), where

* factor(w) is the mean value on weekday w over the last ``profile_days``
  training days, divided by the mean over all of them (1 when that mean is 0);
* level is the median of value / factor(weekday) over the last
  ``level_days`` training days, so one spike day does not move it.

The series is one row per calendar day, so every step runs on a frame whose
size is bounded by the calendar, and the fitted parameters are a handful of
numbers. Only days before the holdout are used to fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.session import shared_dir


def profile_level_forecast(
    series: DataFrame,
    value_col: str,
    horizon: int = 28,
    profile_days: int = 364,
    level_days: int = 28,
) -> DataFrame:
    """Forecast the last ``horizon`` days of ``series`` (columns ``date``,
    ``day_of_week_iso`` and ``value_col``) from the days before them.

    Returns ``date``, ``prediction`` (double, >= 0) and the actual value."""
    value = F.col(value_col).cast("double")
    # The series has one row per calendar day; it is fitted with a few
    # scalar aggregates, so its lineage is cut once instead of recomputed.
    shared_dir(series.sparkSession)
    series = series.checkpoint(eager=True)
    last = series.agg(F.max("date")).first()[0]
    if last is None:
        return series.select("date", F.lit(0.0).alias("prediction"), value_col).limit(0)
    cutoff = F.date_sub(F.lit(last), horizon)
    train = series.where(F.col("date") <= cutoff)
    holdout = series.where(F.col("date") > cutoff)

    window = train.where(F.col("date") > F.date_sub(cutoff, profile_days))
    overall = window.agg(F.avg(value)).first()[0] or 0.0
    if overall > 0:
        factors = window.groupBy("day_of_week_iso").agg((F.avg(value) / F.lit(overall)).alias("factor"))
    else:
        factors = window.select("day_of_week_iso").distinct().withColumn("factor", F.lit(1.0))
    factors = F.broadcast(factors)  # seven rows, one per weekday

    recent = train.where(F.col("date") > F.date_sub(cutoff, level_days)).join(factors, "day_of_week_iso", "left")
    adjusted = F.when(F.col("factor") > 0, value / F.col("factor"))
    level = recent.agg(F.median(adjusted)).first()[0] or 0.0

    return holdout.join(factors, "day_of_week_iso", "left").select(
        "date",
        F.greatest(F.coalesce(F.col("factor"), F.lit(1.0)) * F.lit(float(level)), F.lit(0.0)).alias("prediction"),
        value_col,
    )
