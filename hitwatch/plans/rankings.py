"""Rankings and totals by host, network and resource."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.operators import rankings
from hitwatch.sources.tables import load_log


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by request count."""
    return rankings.top_hosts(load_log(spark, data_dir))


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten resources by total bytes sent."""
    return rankings.top_resources(load_log(spark, data_dir))


def top_resources_by_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten resources by number of requests with a non-null response size."""
    return rankings.top_resources_by_hits(load_log(spark, data_dir))


def resource_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all resources by total bytes sent."""
    return rankings.rank_resources_by_bandwidth(load_log(spark, data_dir))


def host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, total bytes and distinct resource count for each host."""
    return rankings.aggregate_host_traffic(load_log(spark, data_dir))


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by domain or IP prefix to reveal activity too distributed to detect per host."""
    return rankings.aggregate_network_traffic(load_log(spark, data_dir))
