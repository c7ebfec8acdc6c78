"""Hourly request forecasts based on the site's daily and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import HOUR
from hitwatch.operators.hourly import HOURS_PER_DAY, count_hits_by_day_and_hour
from hitwatch.sources.tables import materialize

# A day gets full weight at this fraction of the busiest day's requests. Below that, its weight falls quadratically.
FULL_DAY_SHARE = 0.04
# Scale factor for weights, since Spark's percentile requires integer frequencies.
WEIGHT_UNITS = 10**12


def forecast_hourly_hits(log: DataFrame, decay_days: float = 7.0) -> DataFrame:
    """Forecast the log's last day and the following day, returning `hour_start, hits, forecast`.

    `hits` holds the actuals for the last day, for validation, and is null for the following day. The forecast is
    the baseline traffic for the hour of day multiplied by a weekday or weekend factor. Both are weighted
    medians over all earlier days, so past spikes and outages are not projected into the future.
    Weights decay to a quarter after `decay_days` days of traffic, so the model tracks growth. A nearly empty
    day, such as one caused by an outlier timestamp, has negligible weight and barely adds to the age of other days.
    """
    hourly_hits = materialize(count_hits_by_day_and_hour(log))
    last_day = hourly_hits.agg(F.max("day")).scalar()
    history = hourly_hits.filter(F.col("day") < last_day)
    weighted_history = materialize(_with_day_weights(history, decay_days))

    baseline = weighted_history.groupBy("hour").agg(
        F.percentile("hits", 0.5, F.col("weight")).alias("usual")
    )
    max_fullness = F.max("fullness").alias("fullest")
    day_type_factors = (
        weighted_history.join(baseline, "hour")
        .groupBy(_is_weekend())
        .agg(
            F.percentile(F.try_divide("hits", "usual"), 0.5, F.col("weight")).alias(
                "level"
            ),
            max_fullness,
        )
        # Fall back to the baseline for a day type that has only been observed with very little traffic.
        .filter("fullest >= 0.5")
    )
    horizon = hourly_hits.filter(F.col("day") == last_day).selectExpr(
        "hour", "stack(2, day, hits, day + 1, NULL) AS (day, hits)"
    )
    return (
        horizon.select("*", _is_weekend())
        .join(baseline, "hour", "left")
        .join(day_type_factors, "weekend", "left")
        .selectExpr(
            f"timestamp_seconds((day * {HOURS_PER_DAY} + hour) * {HOUR}) AS hour_start",
            "hits",
            "coalesce(usual, 0) * coalesce(level, 1) AS forecast",
        )
    )


def _with_day_weights(hourly_hits: DataFrame, decay_days: float) -> DataFrame:
    """Add each day's `fullness` (a traffic volume factor from 0 to 1) and time-decayed `weight` to its hourly rows."""
    with_day_totals = hourly_hits.withColumn(
        "day_hits", F.sum("hits").over(Window.partitionBy("day"))
    )
    # Every day has all 24 hours, so each hour partition contains exactly one row per day.
    hour_window = Window.partitionBy("hour")
    volume_ratio = F.col("day_hits") / (
        FULL_DAY_SHARE * F.max("day_hits").over(hour_window)
    )
    age = F.sum("fullness").over(hour_window.orderBy(F.desc("day"))) - F.col("fullness")
    weight = F.ceil(WEIGHT_UNITS * F.col("fullness") / (1 + age / decay_days) ** 2)
    return with_day_totals.withColumn(
        "fullness", F.least(volume_ratio, F.lit(1)) ** 2
    ).withColumn("weight", weight)


def _is_weekend() -> Column:
    return F.expr("weekday(date_from_unix_date(int(day))) >= 5 AS weekend")
