"""Visitor and content analytics queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.operators import caching, content, related, visits
from hitwatch.sources.tables import load_log


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's sessions with their entry and exit resources."""
    return visits.build_host_sessions(load_log(spark, data_dir))


def daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct hosts per day: total, new, returning, and over the trailing seven days."""
    return visits.count_daily_visitors(load_log(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities."""
    return visits.compute_transition_probabilities(load_log(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank, using page transitions as edges."""
    return visits.compute_page_importance(load_log(spark, data_dir))


def directory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and distinct hosts by directory, including subdirectories."""
    return content.rollup_by_directory(load_log(spark, data_dir))


def broken_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously served resources that now return 404, with request and host counts."""
    return content.find_broken_resources(load_log(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten most similar pages for each page, based on session co-occurrence."""
    return related.related_pages(load_log(spark, data_dir))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bandwidth saved per resource by a cache with a TTL of one minute, one hour or one day."""
    return caching.estimate_cache_savings(load_log(spark, data_dir))
