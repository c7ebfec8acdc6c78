"""Plans that filter, deduplicate and export access log requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import export
from hitwatch.operators import bans, filters, periods
from hitwatch.sources.folders import new_scratch_path
from hitwatch.sources.tables import load_log, load_table

_LINE_COLUMNS = ("seq", "host", "ts", "raw")


def failed_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed logins (HTTP 401)."""
    return filters.filter_failed_logins(load_log(spark, data_dir)).select(
        "seq", "host", "ts", "resource", "raw"
    )


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated log lines."""
    return filters.deduplicate_lines(load_log(spark, data_dir))


def requests_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests from all hosts within each analyst-defined time range."""
    log_df = load_log(spark, data_dir).select(*_LINE_COLUMNS)
    return periods.requests_by_range(
        log_df, load_table(spark, data_dir, "review_ranges")
    )


def host_requests_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ban to the requests its host made during the ban interval."""
    log_df = load_log(spark, data_dir).select(*_LINE_COLUMNS)
    return bans.requests_by_ban(log_df, load_table(spark, data_dir, "host_bans"))


def requests_in_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that hosts made while banned, deduplicated across overlapping bans."""
    log_df = load_log(spark, data_dir).select(*_LINE_COLUMNS)
    return bans.requests_in_intervals(log_df, load_table(spark, data_dir, "host_bans"))


def export_ordered_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as sorted text partitioned by day, and return each request's position within its day."""
    return export.export_ordered_log(
        load_log(spark, data_dir), new_scratch_path(spark, "export")
    )
