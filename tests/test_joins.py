"""Tests for time range filters, lookup joins and skewed joins."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hitwatch.operators import filters
from hitwatch.operators.joins import (
    LookupTable,
    join_aggregates,
    salted_join,
    spread_join,
)
from hitwatch.operators.rankings import top_hosts
from tests.support import (
    timestamp_at,
    make_log,
    physical_plan,
    collect_sorted_rows,
    settings,
    parse_timeline,
)


def test_time_range_filter_is_inclusive_and_accepts_naive_datetimes(spark):
    log_df = make_log(spark, parse_timeline("aG0 aG1 bG2 aG3 aG4"))
    assert collect_sorted_rows(
        filters.filter_requests_between(log_df, timestamp_at(1), timestamp_at(3)), "ts"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        filters.filter_host_requests_between(
            log_df, "a", timestamp_at(1).replace(tzinfo=None), timestamp_at(3)
        ),
        "ts",
    ) == [(1,), (3,)]


def test_filters_and_projections_are_pushed_down(spark, sample_log):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = physical_plan(
            filters.filter_failed_logins(
                filters.filter_host_requests_between(
                    sample_log, "a", timestamp_at(0), timestamp_at(9)
                )
            )
        )
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)
    assert all(
        fragment in pushed_filters
        for fragment in (
            "EqualTo(host,a)",
            "GreaterThanOrEqual(ts,",
            "EqualTo(status,401)",
        )
    )
    plan = physical_plan(top_hosts(sample_log))
    assert all(
        fragment in plan
        for fragment in (
            "ReadSchema: struct<host:string>",
            "partial_count",
            "TakeOrderedAndProject",
        )
    )


def test_large_lookup_prefilters_probe_side_without_dropping_matches(spark, as_if_huge):
    lookup = LookupTable.store(
        spark.range(0, 100_000, 100).selectExpr("id", "repeat('x', 30) AS text"), ["id"]
    )
    probe_df = spark.range(100_000).selectExpr("int(id) AS id")
    assert lookup.narrow(probe_df).count() < 5000
    assert lookup.join(probe_df).count() == 1000
    assert lookup.join(probe_df, "left").count() == 100_000


def test_large_but_compressible_lookup_is_not_broadcast(spark):
    lookup = LookupTable.store(
        spark.range(20_000).selectExpr("id % 2 AS key", "repeat('x', 1000) AS text"),
        ["key"],
    )
    assert "SortMergeJoin" in physical_plan(lookup.join(spark.range(10**9).toDF("key")))


def test_join_aggregates_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 200_000, numPartitions=20).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "xxhash64(id) AS n"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_aggregates(skewed_df, skewed_df.groupBy("key").count(), "key")
        partition_stats = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).agg(
                F.count("*"), F.max("n"), F.max("count")
            )
        )
    assert sum(row_count for _, row_count, *_ in partition_stats) == 200_000
    assert max(row_count for _, row_count, *_ in partition_stats) < 50_000


def test_spread_join_distributes_many_to_many_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(3000).selectExpr("if(id < 2000, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs_df = spread_join(left_df, right_df, ["key"], "a", "b")
    partition_stats = collect_sorted_rows(
        pairs_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.sum(F.col("a") * F.col("b"))
        )
    )
    assert sum(row_count for _, row_count, _ in partition_stats) == 2000**2 + 1000
    assert sum(checksum for *_, checksum in partition_stats) == sum(
        range(2000)
    ) ** 2 + sum(n * n for n in range(2000, 3000))
    assert max(row_count for _, row_count, _ in partition_stats) < 0.45 * 2000**2


def test_salting_spreads_a_hot_key_without_adaptive_execution(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("int(id) AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, shuffle_join_conf | {"spark.sql.shuffle.partitions": 12}):
        joined_rows = collect_sorted_rows(
            salted_join(skewed_df, lookup_df, ["key"], "left"),
            "id",
            "value",
            F.spark_partition_id(),
        )
    assert [row[:2] for row in joined_rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    partition_ids = [row[2] for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < 30_000 / 5
