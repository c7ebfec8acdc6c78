"""Traffic aggregated by UTC hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import HOUR, to_utc_hour, to_epoch_second, time_bucket
from hitwatch.functions.requests import total
from hitwatch.operators.ordering import top_k
from hitwatch.sources.tables import materialize

HOURS_PER_DAY = 24


def compute_hourly_bandwidth(log: DataFrame) -> DataFrame:
    """Sum the bytes sent in every hour from the first request to the last: `hour_start, total_bytes`."""
    hourly_bytes = _sum_bytes_by_hour(log)
    hour_range = hourly_bytes.selectExpr("min(hour) AS first", "max(hour) AS last")
    # Generate hours one day at a time, so that an outlier timestamp does not create one enormous array.
    days = hour_range.selectExpr(
        f"explode(sequence(first, last, {HOURS_PER_DAY})) AS first", "last"
    )
    return _fill_missing_hours(
        hourly_bytes,
        days.selectExpr(
            f"explode(sequence(first, least(first + {HOURS_PER_DAY - 1}, last))) AS hour"
        ),
    )


def get_top_bandwidth_hours(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rows of `compute_hourly_bandwidth` by bytes, with `rank` first. Earlier hours win ties."""
    hourly_bytes = _sum_bytes_by_hour(log)
    # Only the first k hours of a gap can reach the top k, so the years up to an outlier timestamp are never generated.
    last_candidate_hour = F.least(
        F.col("hour") + k, hourly_bytes.agg(F.max("hour")).scalar()
    )
    candidate_hours = hourly_bytes.withColumn("reach", last_candidate_hour).selectExpr(
        "explode(sequence(hour, reach)) AS hour"
    )
    return top_k(
        _fill_missing_hours(hourly_bytes, candidate_hours),
        "total_bytes",
        "hour_start",
        k,
    )


def _sum_bytes_by_hour(log: DataFrame) -> DataFrame:
    return materialize(
        log.groupBy(time_bucket(to_epoch_second(), HOUR).alias("hour")).agg(
            F.sum("bytes").alias("bytes")
        )
    )


def _fill_missing_hours(hourly_bytes: DataFrame, hours: DataFrame) -> DataFrame:
    return (
        hourly_bytes.unionByName(hours, allowMissingColumns=True)
        .groupBy(F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"))
        .agg(total("bytes").alias("total_bytes"))
    )


def hourly_totals(log: DataFrame) -> DataFrame:
    """Aggregate requests and bytes for each hour that has requests: `hour_start, hits, total_bytes`."""
    return log.groupBy(to_utc_hour().alias("hour_start")).agg(
        F.count("*").alias("hits"), total("bytes").alias("total_bytes")
    )


def compute_hourly_status_mix(log: DataFrame) -> DataFrame:
    """Count responses by hour and status class: `hour_start, hits, hits_2xx ... hits_5xx, hits_other, error_rate`.

    `error_rate` is the fraction of responses that are server errors (5xx).
    """
    status = F.col("status")
    status_class_counts = [
        F.count_if(status.between(n * 100, n * 100 + 99)).alias(f"hits_{n}xx")
        for n in (2, 3, 4, 5)
    ]
    return (
        log.groupBy(to_utc_hour().alias("hour_start"))
        .agg(
            F.count("*").alias("hits"),
            *status_class_counts,
            F.count_if(~status.between(200, 599)).alias("hits_other"),
        )
        .withColumn("error_rate", F.col("hits_5xx") / F.col("hits"))
    )


def count_hits_by_day_and_hour(log: DataFrame) -> DataFrame:
    """Count hits for all 24 hours of each day that has requests: `day, hour, hits`, with `day` in epoch days."""
    hourly_counts = log.groupBy(
        time_bucket(to_epoch_second(), HOUR).alias("slot")
    ).count()
    map_entry = F.struct(F.pmod("slot", F.lit(HOURS_PER_DAY)).cast("int"), "count")
    days = hourly_counts.groupBy(time_bucket("slot", HOURS_PER_DAY).alias("day")).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("counts")
    )
    hours = days.selectExpr("*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour")
    return hours.selectExpr(
        "day", "hour", "coalesce(try_element_at(counts, hour), 0) AS hits"
    )


def detect_hourly_anomalies(log: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Compare each hour with the same hour across all days: `hour_start, hits, usual_hits, spread, unusual`.

    `usual_hits` is the median and `spread` the median absolute deviation, both of which are robust to
    traffic spikes and outages. An hour is `unusual` if it deviates from the median by more than
    `tolerance * max(spread, 1)`. Each median is computed over one row per day.
    """
    hour_of_day_window = Window.partitionBy("hour")
    deviation = F.abs(F.col("hits") - F.col("usual_hits"))
    return (
        count_hits_by_day_and_hour(log)
        .withColumn("usual_hits", F.median("hits").over(hour_of_day_window))
        .withColumn("spread", F.median(deviation).over(hour_of_day_window))
        .select(
            F.timestamp_seconds(
                (F.col("day") * HOURS_PER_DAY + F.col("hour")) * HOUR
            ).alias("hour_start"),
            "hits",
            "usual_hits",
            "spread",
            (deviation > F.greatest("spread", F.lit(1.0)) * tolerance).alias("unusual"),
        )
    )
