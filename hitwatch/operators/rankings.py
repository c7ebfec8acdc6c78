"""Rank hosts and resources by request count and bandwidth.

Every aggregate here is partially aggregated before the shuffle, so a host or resource with a third of all
requests shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.requests import is_failed_login, extract_network, total
from hitwatch.operators.ordering import top_k, top_k_per_group
from hitwatch.operators.slices import SlicedWindow
from hitwatch.sources.tables import materialize


def count_hits_by(log: DataFrame, key: str) -> DataFrame:
    """Count the requests for each value of `key`: `key, hits`."""
    return log.groupBy(key).agg(F.count("*").alias("hits"))


def sum_bytes_by(log: DataFrame, key: str) -> DataFrame:
    """Sum the bytes sent for each value of `key`: `key, total_bytes`."""
    return log.groupBy(key).agg(total("bytes").alias("total_bytes"))


def top_hosts(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` hosts by request count: `rank, host, hits`."""
    return top_k(count_hits_by(log, "host"), "hits", "host", k)


def top_resources(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` resources by bytes sent: `rank, resource, total_bytes`."""
    return top_k(sum_bytes_by(log, "resource"), "total_bytes", "resource", k)


def top_resources_by_hits(log: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` resources by count of requests with non-null `bytes`: `rank, resource, hits`."""
    return top_k(
        log.groupBy("resource").agg(F.count("bytes").alias("hits")),
        "hits",
        "resource",
        k,
    )


def rank_resources_by_bandwidth(log: DataFrame) -> DataFrame:
    """Rank all resources by bytes sent, breaking ties by name: `rank, resource, total_bytes`."""
    totals_df = materialize(sum_bytes_by(log, "resource")).withColumn(
        "descending", F.negative("total_bytes")
    )
    ranked_df = SlicedWindow.fit(totals_df, [], ["descending", "resource"]).row_number(
        totals_df, "rank"
    )
    return ranked_df.select("rank", "resource", "total_bytes")


def aggregate_host_traffic(log: DataFrame) -> DataFrame:
    """Aggregate traffic per host: `host, hits, sized_hits, total_bytes, resources`.

    `sized_hits` counts requests with non-null `bytes`, and `resources` counts distinct resources.
    """
    return log.groupBy("host").agg(
        F.count("*").alias("hits"),
        F.count("bytes").alias("sized_hits"),
        total("bytes").alias("total_bytes"),
        F.count_distinct("resource").alias("resources"),
    )


def aggregate_network_traffic(log: DataFrame) -> DataFrame:
    """Aggregate traffic per domain or IP address block: `network, hosts, hits, failures, total_bytes`."""
    host_totals_df = log.groupBy("host").agg(
        F.count("*").alias("hits"),
        F.count_if(is_failed_login()).alias("failures"),
        total("bytes").alias("total_bytes"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("hits", "failures", "total_bytes")
    ]
    return host_totals_df.groupBy(extract_network("host").alias("network")).agg(
        F.count("*").alias("hosts"), *sum_exprs
    )


def rank_hosts_and_resources(
    log: DataFrame, group_cols: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the top `k` hosts and resources of each group: `*group_cols, report, rank, item, amount`.

    The 'hosts' report ranks hosts by request count, and the 'resources' report ranks resources by bytes sent.
    """
    unpivoted_df = log.selectExpr(
        *group_cols,
        "stack(2, 'hosts', host, 1L, 'resources', resource, bytes) AS (report, item, amount)",
    )
    totals_df = unpivoted_df.groupBy(*group_cols, "report", "item").agg(
        total("amount").alias("amount")
    )
    ranked_df = top_k_per_group(totals_df, [*group_cols, "report"], "amount", "item", k)
    return ranked_df.select(*group_cols, "report", "rank", "item", "amount")
