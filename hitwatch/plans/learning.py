"""Queries that train machine learning models on the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.models import abuse, forecast, outliers, segments, templates
from hitwatch.sources.folders import new_scratch_path
from hitwatch.sources.tables import load_log, load_table


def classify_abusive_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the labeled hosts, then score all hosts."""
    labels = load_table(spark, data_dir, "host_labels")
    return abuse.classify_abusive_hosts(
        load_log(spark, data_dir), labels, new_scratch_path(spark, "abuse-model")
    )


def cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five behavioral segments."""
    return segments.cluster_hosts(load_log(spark, data_dir))


def forecast_hourly_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly requests for the log's last day, alongside the actuals, and for the following day."""
    return forecast.forecast_hourly_hits(load_log(spark, data_dir))


def score_unusual_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily anomaly score for each host and identify the feature that drives it."""
    return outliers.score_unusual_hosts(load_log(spark, data_dir))


def learn_resource_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by learned URL template, with `*` for variable segments."""
    return templates.learn_resource_templates(load_log(spark, data_dir))
