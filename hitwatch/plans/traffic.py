"""Plans for time-series traffic analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.operators import delivery, hourly, peaks, windows
from hitwatch.sources.tables import load_log


def busiest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest one-hour windows, sliding by one second."""
    return peaks.busiest_windows(load_log(spark, data_dir))


def busiest_trailing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest trailing one-hour windows, each ending at a request timestamp."""
    return peaks.busiest_trailing_windows(load_log(spark, data_dir))


def busiest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten requests with the highest hit count over the trailing hour."""
    return peaks.busiest_requests(load_log(spark, data_dir))


def busiest_disjoint_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest non-overlapping one-hour windows."""
    return peaks.find_busiest_disjoint_windows(load_log(spark, data_dir))


def peak_window_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top hosts and resources in each of the ten non-overlapping peak windows."""
    return peaks.rank_peak_window_hosts_and_resources(load_log(spark, data_dir))


def top_bandwidth_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten trailing one-hour windows by bytes sent, each ending at a request timestamp."""
    return peaks.top_bandwidth_windows(load_log(spark, data_dir))


def top_bandwidth_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clock hours by bytes sent."""
    return hourly.get_top_bandwidth_hours(load_log(spark, data_dir))


def hourly_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes per clock hour, zero-filling hours with no requests."""
    return hourly.compute_hourly_bandwidth(load_log(spark, data_dir))


def hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts by HTTP status class and the server error rate for each clock hour."""
    return hourly.compute_hourly_status_mix(load_log(spark, data_dir))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag traffic spikes and outages by comparing each clock hour with the same hour on other days."""
    return hourly.detect_hourly_anomalies(load_log(spark, data_dir))


def rolling_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-wide hit count over the trailing hour for each request."""
    return windows.rolling_hits(load_log(spark, data_dir)).select("seq", "ts", "hits")


def rolling_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site-wide bytes sent over the trailing hour for each request."""
    return windows.add_rolling_bytes(load_log(spark, data_dir)).select(
        "seq", "ts", "total_bytes"
    )


def forward_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests in the one-hour window starting at each second."""
    return windows.count_forward_window_hits(load_log(spark, data_dir))


def host_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's peak request rates over 20-second and one-hour windows, for setting rate limits."""
    return windows.compute_host_peak_rates(load_log(spark, data_dir))


def rate_limited_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that a per-host rate limit of ten requests in 20 seconds would have rejected."""
    return windows.find_rate_limited_requests(load_log(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic gaps longer than five minutes, which suggest an outage or a missing file."""
    return delivery.find_traffic_gaps(load_log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests logged more than a minute late, which a real-time rule would miss."""
    return delivery.find_late_arrivals(load_log(spark, data_dir))
