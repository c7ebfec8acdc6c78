"""Site content analyses: traffic by directory and broken resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.clock import time_sort_key
from hitwatch.functions.requests import total
from hitwatch.operators.joins import broadcast_or_salted_join


def rollup_by_directory(log: DataFrame) -> DataFrame:
    """Aggregate traffic for every directory, including its subdirectories: `folder, hits, total_bytes, hosts`.

    Query strings are stripped, but paths are not otherwise normalized. Paths that do not start with a
    slash are excluded.
    """
    parent_directory = F.regexp_extract("resource", r"\A[^?]*/", 0)
    direct_totals = (
        log.filter(F.col("resource").startswith("/"))
        .groupBy(parent_directory.alias("path"), "host")
        .agg(F.count("*").alias("hits"), F.sum("bytes").alias("bytes"))
    )
    return (
        direct_totals.selectExpr(
            "*",
            "explode(sequence(1, length(path) - length(replace(path, '/')))) AS depth",
        )
        .groupBy(F.expr("substring_index(path, '/', depth) || '/' AS folder"))
        .agg(
            F.sum("hits").alias("hits"),
            total("bytes").alias("total_bytes"),
            F.count_distinct("host").alias("hosts"),
        )
    )


def find_broken_resources(log: DataFrame) -> DataFrame:
    """Find resources that returned 404 after their last successful response.

    Returns `resource, last_served_ts, broken_ts, misses, hosts`. `misses` counts those 404 responses, and
    `hosts` counts the distinct hosts that received them.
    """
    status = F.col("status")
    sort_key = time_sort_key()
    served = log.filter(status.between(200, 299) | (status == 304))
    last_served = served.groupBy("resource").agg(
        F.max(sort_key).alias("served"), F.max("ts").alias("served_ts")
    )
    not_found = log.filter(status == 404).select("resource", "host", "ts", "seq")
    misses = broadcast_or_salted_join(not_found, last_served, ["resource"]).filter(
        sort_key > F.col("served")
    )
    return misses.groupBy("resource").agg(
        F.max("served_ts").alias("last_served_ts"),
        F.min("ts").alias("broken_ts"),
        F.count("*").alias("misses"),
        F.count_distinct("host").alias("hosts"),
    )
