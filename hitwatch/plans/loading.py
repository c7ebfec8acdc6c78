"""Ingestion plans that load raw log lines and delivered files into tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import daily_reports, file_load, host_totals, request_store
from hitwatch.jobs.ingest import (
    store_access_log,
    store_rejects,
    read_stored_rejects,
    read_stored_requests,
)
from hitwatch.operators import delivery, ingest
from hitwatch.sources.deliveries import unpack_latest_files
from hitwatch.sources.feeds import split_by_arrival
from hitwatch.sources.folders import new_scratch_path
from hitwatch.sources.tables import load_log, load_table
from hitwatch.sources.text import read_log_lines

# Number of runs that an incremental job splits its input table into.
NUM_LOAD_RUNS = 2
# Requests before this timestamp are retained only as daily aggregates.
RETENTION_CUTOFF = datetime(2025, 6, 2, tzinfo=timezone.utc)


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the latest version of each log file and read it as decoded, numbered lines."""
    return read_log_lines(
        spark, unpack_latest_files(load_table(spark, data_dir, "log_files"))
    )


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the collected lines, write the requests partitioned by day, and return them."""
    path = new_scratch_path(spark, "access-log")
    store_access_log(load_table(spark, data_dir, "log_lines"), path)
    return read_stored_requests(spark, path)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the collected lines that cannot be parsed, and return them with the rejection reason."""
    path = new_scratch_path(spark, "access-log")
    store_rejects(load_table(spark, data_dir, "log_lines"), path)
    return read_stored_rejects(spark, path)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by ingestion outcome for each server and day."""
    return ingest.compute_ingest_audit(load_table(spark, data_dir, "log_lines"))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from event time to collector arrival per server and day. Lag can be negative."""
    return delivery.compute_delivery_lag(load_table(spark, data_dir, "log_lines"))


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files incrementally, and return a per-file summary of the final state."""
    store_path = new_scratch_path(spark, "file-load")
    for batch_df in split_by_arrival(
        load_table(spark, data_dir, "log_files"), "file_id", NUM_LOAD_RUNS
    ):
        file_load.load_deliveries(batch_df, store_path)
    return file_load.summarize_loaded_files(spark, store_path)


def merge_host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize per-host totals from the request table, then upsert totals from the collected lines."""
    store_path = new_scratch_path(spark, "host-totals")
    host_totals.init_host_totals(load_log(spark, data_dir), store_path)
    host_totals.merge_host_totals(load_table(spark, data_dir, "log_lines"), store_path)
    return host_totals.read_host_totals(spark, store_path)


def refresh_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rankings incrementally, recomputing days that receive late-arriving lines."""
    store_path = new_scratch_path(spark, "daily-reports")
    for batch_df in split_by_arrival(
        load_table(spark, data_dir, "log_lines"), "received_at", NUM_LOAD_RUNS
    ):
        daily_reports.refresh_daily_reports(batch_df, store_path)
    return daily_reports.read_daily_reports(spark, store_path)


def maintain_request_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append requests in batches, roll up expired ones into daily totals after each, and return the stored rows."""
    store_path = new_scratch_path(spark, "request-store")
    for batch_df in split_by_arrival(load_log(spark, data_dir), "seq", NUM_LOAD_RUNS):
        request_store.append_requests(batch_df, store_path)
        request_store.maintain_store(spark, store_path, RETENTION_CUTOFF)
    return request_store.read_store_contents(spark, store_path)
