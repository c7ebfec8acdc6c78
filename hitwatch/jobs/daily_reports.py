"""Daily host and resource rankings, refreshed incrementally to account for late-arriving lines.

A store contains the `requests` ingested so far and the `rankings`, both partitioned by day, plus the `rejects`.
Lines are deduplicated by id against the store, and each ranking records the request count it was computed
from, so a run can detect stale days. To resume an interrupted run, resubmit its lines, optionally together
with newer ones. Concurrent runs on the same store are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch import schemas
from hitwatch.functions.clock import to_utc_date
from hitwatch.operators.ingest import (
    select_valid_requests,
    parse_collected_lines,
    select_rejected_lines,
)
from hitwatch.operators.rankings import rank_hosts_and_resources
from hitwatch.session import run_concurrently
from hitwatch.sources.tables import (
    append_rows,
    materialize,
    overwrite_partitions,
    read_day_partitions,
    read_table_or_empty,
)

RANKINGS_SCHEMA = "day date, report string, rank int, item string, amount bigint"
_REQUESTS_SCHEMA = "day date, seq bigint, host string, resource string, bytes bigint"


def refresh_daily_reports(collected: DataFrame, store: str, k: int = 10) -> list[date]:
    """Ingest a batch of collected `line_id, raw` lines and return the days whose rankings were recomputed."""
    spark = collected.sparkSession
    parsed = parse_collected_lines(collected, "host", "ts", "resource", "bytes")
    parsed = materialize(parsed.withColumn("day", to_utc_date()).drop("ts"))
    days = parsed.agg(F.collect_set("day")).first()[0]

    # A redelivered line has the same timestamp, so only these day partitions can contain duplicates.
    existing_requests = read_day_partitions(
        spark, f"{store}/requests", _REQUESTS_SCHEMA, days
    )
    existing_rejects = read_table_or_empty(spark, f"{store}/rejects", schemas.REJECTS)
    new_requests = (
        select_valid_requests(parsed)
        .drop("raw")
        .join(existing_requests, "seq", "left_anti")
    )
    new_rejects = (
        select_rejected_lines(parsed)
        .drop("day")
        .join(existing_rejects, "seq", "left_anti")
    )
    run_concurrently(
        spark,
        partial(append_rows, new_requests, f"{store}/requests", "day"),
        partial(append_rows, new_rejects, f"{store}/rejects"),
    )
    return _refresh_stale_rankings(spark, store, days, k)


def read_daily_reports(spark: SparkSession, store: str) -> DataFrame:
    """Read the current rankings: `day, report, rank, item, amount`."""
    return read_table_or_empty(spark, f"{store}/rankings", RANKINGS_SCHEMA)


def _refresh_stale_rankings(
    spark: SparkSession, store: str, days: Sequence[date], k: int
) -> list[date]:
    requests = read_day_partitions(spark, f"{store}/requests", _REQUESTS_SCHEMA, days)
    counts = requests.groupBy("day").agg(F.count("*").alias("requests"))
    previous_counts = read_day_partitions(
        spark, f"{store}/rankings", "day date, requests bigint", days
    )
    stale_days = sorted(
        row.day
        for row in counts.join(
            previous_counts, ["day", "requests"], "left_anti"
        ).collect()
    )
    if stale_days:
        rankings = rank_hosts_and_resources(
            requests.filter(F.col("day").isin(stale_days)), ["day"], k
        ).join(counts, "day")
        overwrite_partitions(rankings, f"{store}/rankings", "day")
    return stale_days
