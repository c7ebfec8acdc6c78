"""Approximate aggregations using sketches whose size does not grow with the log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.clock import (
    DAY,
    to_utc_date,
    to_utc_hour,
    to_epoch_second,
    time_bucket,
)

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14
# A KLL sketch of this size rarely exceeds 0.1% rank error and takes about 70 KB.
KLL_SIZE = 3000
# Sketches are pre-merged into this many groups so that no single task reads every task's sketch.
MERGE_GROUPS = 256
# Hash buckets per day for each possible heavy hitter in the first pass of `approx_heavy_resources`.
BUCKETS_PER_HEAVY_ITEM = 100


def build_hourly_host_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each hour's hosts: `hour_start, hits, sketch`."""
    # Hash the host first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("host"), HLL_PRECISION)
    return log.groupBy(to_utc_hour().alias("hour_start")).agg(
        F.count("*").alias("hits"), sketch.alias("sketch")
    )


def distinct_hosts_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts at the 'hour', 'day' and 'all' grains: `grain, period_start, hits, hosts`."""
    hourly = sketches.withColumnRenamed("hour_start", "period_start")
    merge_aggs = F.sum("hits").alias("hits"), F.hll_union_agg("sketch").alias("sketch")
    day_start = F.timestamp_seconds(
        time_bucket(to_epoch_second("period_start"), DAY) * DAY
    )
    daily = hourly.groupBy(day_start.alias("period_start")).agg(*merge_aggs)
    overall = daily.agg(
        F.min("period_start").alias("period_start"), *merge_aggs
    ).filter("hits > 0")

    def estimate_hosts(grain: str, period_sketches: DataFrame) -> DataFrame:
        hosts = F.hll_sketch_estimate("sketch").alias("hosts")
        return period_sketches.select(
            F.lit(grain).alias("grain"), "period_start", "hits", hosts
        )

    return (
        estimate_hosts("hour", hourly)
        .union(estimate_hosts("day", daily))
        .union(estimate_hosts("all", overall))
    )


def approx_heavy_hosts(log: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find hosts with more than `min_share` of all requests in a single pass: `host, hits, all_hits`.

    A frequent-items sketch tracking `16 / min_share` hosts has an error below `min_share / 4` of all
    requests. A threshold of `0.75 * min_share` therefore includes every host above `min_share` and
    excludes every host below `min_share / 2`.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        log.withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(host, {max_tracked}) AS sketch"),
            F.count("*").alias("hits"),
        )
    )
    # Group by a constant so an empty log yields no rows; a global merge of zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        F.sum("hits").alias("all_hits"),
    )
    top_hosts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (host, hits)", "all_hits"
    )
    return top_hosts.filter(F.col("hits") >= F.col("all_hits") * (0.75 * min_share))


def approx_heavy_resources(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find resources with more than `min_share` of a day's bytes: `day, resource, total_bytes, day_bytes`.

    The first pass sums bytes into a fixed number of hash buckets per day. A heavy hitter's bucket must also
    exceed the threshold, so the second pass aggregates only those buckets: at most about 1% of resources.
    """
    bucket = F.pmod(
        F.xxhash64("resource"), F.lit(math.ceil(BUCKETS_PER_HEAVY_ITEM / min_share))
    )
    responses = log.filter("bytes > 0").select(
        to_utc_date().alias("day"), bucket.alias("bucket"), "resource", "bytes"
    )
    is_heavy = F.col("total_bytes") > F.col("day_bytes") * min_share
    bucket_totals = (
        responses.groupBy("day", "bucket")
        .agg(F.sum("bytes").alias("total_bytes"))
        .selectExpr("*", "sum(total_bytes) OVER (PARTITION BY day) AS day_bytes")
    )
    # Safe to broadcast: fewer than 1 / min_share buckets per day can exceed the threshold.
    candidates = responses.join(
        F.broadcast(bucket_totals.filter(is_heavy).drop("total_bytes")),
        ["day", "bucket"],
    )
    return (
        candidates.groupBy("day", "resource")
        .agg(F.sum("bytes").alias("total_bytes"), F.max("day_bytes").alias("day_bytes"))
        .filter(is_heavy)
    )


def approx_reply_size_quantiles(log: DataFrame) -> DataFrame:
    """Estimate quantiles of the non-null response sizes: `day, status, replies, p50, p95, p99`.

    Each quantile is an observed size, which `percentile_approx` cannot guarantee because it uses doubles.
    """
    size_sketches = (
        log.filter(F.isnotnull("bytes"))
        .withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(to_utc_date().alias("day"), "status", "part")
        .agg(F.kll_sketch_agg_bigint("bytes", KLL_SIZE).alias("sketch"))
        .groupBy("day", "status")
        .agg(F.kll_merge_agg_bigint("sketch", KLL_SIZE).alias("sketch"))
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in (50, 95, 99)
    )
    return size_sketches.select(
        "day",
        "status",
        F.kll_sketch_get_n_bigint("sketch").alias("replies"),
        *quantiles,
    )
