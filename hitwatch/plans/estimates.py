"""Approximate queries that are much cheaper than their exact counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import host_sketches
from hitwatch.operators import sketches
from hitwatch.sources.folders import new_scratch_path
from hitwatch.sources.tables import load_log


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly host sketches and use them to estimate distinct hosts per hour, per day and overall."""
    path = new_scratch_path(spark, "host-sketches")
    host_sketches.store_host_sketches(load_log(spark, data_dir), path)
    return host_sketches.estimate_distinct_hosts(spark, path)


def approx_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts with more than 0.1% of all requests without counting every host."""
    return sketches.approx_heavy_hosts(load_log(spark, data_dir))


def approx_heavy_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources with more than 1% of a day's bytes without aggregating every resource."""
    return sketches.approx_heavy_resources(load_log(spark, data_dir))


def approx_reply_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile response size per day and status."""
    return sketches.approx_reply_size_quantiles(load_log(spark, data_dir))
