"""Data quality checks on log delivery: gaps and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.clock import to_utc_date, to_epoch_second, time_bucket
from hitwatch.operators.ingest import select_valid_requests, parse_lines
from hitwatch.operators.slices import SlicedWindow
from hitwatch.sources.tables import materialize


def find_traffic_gaps(log: DataFrame, threshold_seconds: int = 300) -> DataFrame:
    """Find site-wide traffic gaps longer than `threshold_seconds`: `gap_start, gap_end, gap_seconds`."""
    # No such gap fits inside a time bucket, so only each bucket's first and last request matter.
    sec = to_epoch_second()
    buckets = log.groupBy(time_bucket(sec, threshold_seconds + 1).alias("slot"))
    bucket_bounds = materialize(
        buckets.agg(F.min(sec).alias("first"), F.max(sec).alias("last"))
    )
    with_previous_end = SlicedWindow.fit(bucket_bounds, [], ["slot"]).previous(
        bucket_bounds, F.col("last"), ["before"]
    )
    return with_previous_end.selectExpr(
        "timestamp_seconds(before) AS gap_start",
        "timestamp_seconds(first) AS gap_end",
        "first - before AS gap_seconds",
    ).filter(F.col("gap_seconds") > threshold_seconds)


def find_late_arrivals(log: DataFrame, threshold_seconds: int = 60) -> DataFrame:
    """Find requests more than `threshold_seconds` behind the high-water mark: `seq, host, ts, late_seconds`.

    The high-water mark is the maximum event time of all requests that have arrived so far.
    """
    with_high_water_mark = SlicedWindow.fit(log, [], ["seq"]).running_max(
        log, to_epoch_second(), "reached"
    )
    with_lateness = with_high_water_mark.select(
        "seq",
        "host",
        "ts",
        (F.col("reached") - to_epoch_second()).alias("late_seconds"),
    )
    return with_lateness.filter(F.col("late_seconds") > threshold_seconds)


def compute_delivery_lag(
    collected_lines: DataFrame, threshold_seconds: int = 60
) -> DataFrame:
    """Summarize the lag between event time and arrival at the collector, by server and arrival date.

    Returns `server, day, requests, late, min_lag_seconds, max_lag_seconds`. `late` counts lags above
    `threshold_seconds`, and a negative lag indicates that the server's clock runs ahead.
    """
    lag = to_epoch_second("received_at") - to_epoch_second()
    requests = select_valid_requests(parse_lines(collected_lines))
    return (
        requests.select(
            "line_id",
            "server",
            to_utc_date("received_at").alias("day"),
            lag.alias("lag"),
        )
        .distinct()
        .groupBy("server", "day")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("lag") > threshold_seconds).alias("late"),
            F.min("lag").alias("min_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )
