"""Sliding-window aggregations at one-second resolution.

A site-wide window has no partition key, and Spark recomputes a sliding frame for every row.
These operators therefore pre-aggregate the log to one row per second, partition it into time buckets
that are processed independently, and use running sums instead of sliding frames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import HOUR, to_epoch_second, time_bucket
from hitwatch.operators.slices import SlicedWindow

# Divides a day evenly, so no bucket crosses midnight.
TIME_BUCKET_SECONDS = 6 * HOUR


def count_hits_per_second(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count requests per second, omitting seconds with none: `*keys, sec, hits`."""
    return log.groupBy(*keys, to_epoch_second().alias("sec")).agg(
        F.count("*").alias("hits")
    )


def add_trailing_sums(
    per_second: DataFrame,
    value_col: str,
    window_lengths: Mapping[str, int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """For each `name: length`, add a column summing `value_col` over the seconds `(sec - length, sec]`.

    `per_second` must have one row per key and `sec`. The tail of each time bucket is replicated into the
    next, so a window partition has at most `bucket_size + length` rows, regardless of key skew.
    """
    sec = F.col("sec")
    max_length = max(window_lengths.values())
    bucket_size = max(TIME_BUCKET_SECONDS, max_length)
    buckets = F.sequence(
        time_bucket(sec, bucket_size), time_bucket(sec + (max_length - 1), bucket_size)
    )
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy("sec")

    def running_sum(offset: int) -> Column:
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value_col).over(frame), F.lit(0))

    return (
        per_second.withColumn("_stretch", F.explode(buckets))
        .withColumns(
            {
                name: running_sum(0) - running_sum(-length)
                for name, length in window_lengths.items()
            }
        )
        .filter(F.col("_stretch") == time_bucket(sec, bucket_size))
        .drop("_stretch")
    )


def get_first_request_time(per_second: DataFrame) -> Column:
    """Return the earliest timestamp in `count_hits_per_second` output, as a scalar subquery for scan filters."""
    # The filter drops no rows. Referencing `hits` lets Spark reuse the counts instead of rescanning the log.
    return per_second.filter("hits > 0").agg(F.timestamp_seconds(F.min("sec"))).scalar()


def compute_forward_window_steps(
    per_second: DataFrame, seconds: int, first_ts: Column | None = None
) -> DataFrame:
    """Compute the request count in `[t, t + seconds)` as a step function of `t`: `start, stop, hits`.

    `hits` applies to every `t` in `[start, stop)`. Steps begin at the first request, are at most
    `seconds` long and never cross midnight. Steps with no hits are omitted, so idle periods and
    outlier dates add no cost. If `per_second` covers only part of a log, pass the full log's
    `get_first_request_time` as `first_ts`.
    """
    if first_ts is None:
        first_ts = get_first_request_time(per_second)
    sec, bucket = F.col("sec"), F.col("stretch")
    earliest_start = F.greatest(sec - (seconds - 1), to_epoch_second(first_ts))
    intervals = per_second.select(
        "sec", "hits", earliest_start.alias("earliest")
    ).withColumn(
        "stretch",
        F.explode(
            F.sequence(
                time_bucket("earliest", TIME_BUCKET_SECONDS),
                time_bucket(sec, TIME_BUCKET_SECONDS),
            )
        ),
    )
    start_sec = F.greatest("earliest", bucket * TIME_BUCKET_SECONDS)
    stop_sec = F.least(sec + 1, (bucket + 1) * TIME_BUCKET_SECONDS)
    deltas = intervals.select(
        "stretch",
        F.stack(F.lit(2), start_sec, "hits", stop_sec, F.negative("hits")).alias(
            "start", "change"
        ),
    )
    bucket_window = Window.partitionBy("stretch").orderBy("start")
    steps = deltas.select(
        "start",
        F.lead("start").over(bucket_window).alias("stop"),
        F.sum("change")
        .over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("hits"),
    )
    return steps.filter("stop > start AND hits > 0")


def count_forward_window_hits(log: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Count requests in the window starting at each second of the log: `window_start, hits`.

    Empty windows are omitted.
    """
    steps = compute_forward_window_steps(count_hits_per_second(log), seconds)
    window_starts = steps.selectExpr(
        "explode(sequence(start, stop - 1)) AS sec", "hits"
    )
    return window_starts.select(
        F.timestamp_seconds("sec").alias("window_start"), "hits"
    )


def add_rolling_sum(
    log: DataFrame,
    value: Column,
    seconds: int,
    output_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the rolling sum of `value` over the last `seconds`, up to and including the current request.

    Requests in the same second are counted in arrival order. Each second's total is offset by a negative
    row `seconds` later, which turns the sliding sum into a running sum and avoids a join.
    """
    requests = log.withColumns(
        {"sec": to_epoch_second(), "_amount": value.cast("bigint")}
    )
    # These rows have a null seq, so they sort before the requests in the same second.
    expirations = requests.groupBy(*keys, (F.col("sec") + seconds).alias("sec")).agg(
        F.negative(F.sum("_amount")).alias("_amount")
    )
    deltas = requests.unionByName(expirations, allowMissingColumns=True)
    summed = SlicedWindow.fit(requests, keys, ["sec", "seq"]).running_sum(
        deltas, F.col("_amount"), output_col
    )
    return summed.filter(F.isnotnull("seq")).select(*log.columns, output_col)


def rolling_hits(log: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Add `hits`, the site-wide request count over the last `seconds`, to each request."""
    return add_rolling_sum(log, F.lit(1), seconds, "hits")


def add_rolling_bytes(log: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Add `total_bytes`, the site-wide bytes sent over the last `seconds`, to each request."""
    return add_rolling_sum(log, F.col("bytes"), seconds, "total_bytes")


def find_rate_limited_requests(
    log: DataFrame, limit: int = 10, seconds: int = 20
) -> DataFrame:
    """Find requests that exceed a per-host rate of `limit` requests in `seconds`: `seq, host, ts, hits`.

    As in most sliding-window rate limiters, rejected requests still count, so a host must slow down to be allowed.
    """
    with_hits = add_rolling_sum(
        log.select("seq", "host", "ts"), F.lit(1), seconds, "hits", ["host"]
    )
    return with_hits.filter(F.col("hits") > limit)


def get_earliest_peak_time(metric_col: str) -> Column:
    """Return an aggregate expression for the timestamp of the earliest `sec` at which `metric_col` peaks."""
    return F.timestamp_seconds(F.min(F.struct(F.negative(metric_col), "sec"))["sec"])


def compute_host_peak_rates(
    log: DataFrame, burst_seconds: int = 20, hour_seconds: int = HOUR
) -> DataFrame:
    """Find each host's busiest short and long window: `host, burst_hits, burst_end, hour_hits, hour_end`."""
    window_lengths = {"burst": burst_seconds, "hour": hour_seconds}
    return (
        add_trailing_sums(
            count_hits_per_second(log, ["host"]), "hits", window_lengths, ["host"]
        )
        .groupBy("host")
        .agg(
            F.max("burst").alias("burst_hits"),
            get_earliest_peak_time("burst").alias("burst_end"),
            F.max("hour").alias("hour_hits"),
            get_earliest_peak_time("hour").alias("hour_end"),
        )
    )
