"""Persisted hourly sketches for estimating distinct hosts over any period without rescanning the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.operators.sketches import (
    distinct_hosts_from_sketches,
    build_hourly_host_sketches,
)
from hitwatch.sources.tables import overwrite_table, read_table_or_empty

HOST_SKETCHES_SCHEMA = "hour_start timestamp, hits bigint, sketch binary"


def store_host_sketches(log: DataFrame, path: str) -> None:
    """Overwrite the table at `path` with one sketch per hour of the log, each at most 16 KB."""
    overwrite_table(build_hourly_host_sketches(log), path)


def estimate_distinct_hosts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct hosts per hour, per day and overall, using only the sketches at `path`."""
    return distinct_hosts_from_sketches(
        read_table_or_empty(spark, path, HOST_SKETCHES_SCHEMA)
    )
