"""Plans that generate text reports from raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import reports, text_logs
from hitwatch.sources.deliveries import unpack_latest_files
from hitwatch.sources.folders import new_scratch_path
from hitwatch.sources.tables import load_table


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard reports for the log files: top hosts, top resources, busiest hours, blocked lines."""
    paths = reports.get_report_paths(new_scratch_path(spark, "reports"))
    return reports.run_reports(spark, _unpack_log_files(spark, data_dir), **paths)


def run_trailing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reports using trailing one-hour windows and the site-wide burst rule for blocking."""
    return reports.run_trailing_reports(
        spark, _unpack_log_files(spark, data_dir), new_scratch_path(spark, "reports")
    )


def run_variant_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four reports with requests ranked by rolling hit count and burst-blocked lines unsorted."""
    return reports.run_variant_reports(
        spark, _unpack_log_files(spark, data_dir), new_scratch_path(spark, "reports")
    )


def run_bandwidth_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four reports on bandwidth usage by time and resource from the collected lines."""
    return reports.run_bandwidth_reports(
        load_table(spark, data_dir, "log_lines"), new_scratch_path(spark, "reports")
    )


def publish_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request table's standard reports, with rankings as plain files, and return an output summary."""
    paths = reports.get_report_paths(new_scratch_path(spark, "reports"))
    return reports.publish_report_files(
        spark, f"{data_dir}/access_log.parquet", **paths
    )


def analyse_text_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log files into a table, write its bandwidth reports, and return requests with rolling hit counts."""
    return text_logs.analyse_text_logs(
        spark, _unpack_log_files(spark, data_dir), new_scratch_path(spark, "analysis")
    )


def _unpack_log_files(spark: SparkSession, data_dir: str) -> str:
    return unpack_latest_files(load_table(spark, data_dir, "log_files"))
