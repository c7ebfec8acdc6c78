"""Security plans for failed logins, blocking rules and abuse detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitwatch.jobs import ban_list, export, watch_list
from hitwatch.operators import bans, bursts, campaigns, context, lockout_review, threats
from hitwatch.operators import lockouts as lockout_rule
from hitwatch.sources.folders import new_scratch_path
from hitwatch.sources.tables import load_log, load_table


def lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute lockouts triggered by three consecutive failed logins in under 20 seconds."""
    return lockout_rule.lockouts(load_log(spark, data_dir))


def blocked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that the lockout rule would have blocked."""
    return lockout_rule.blocked_requests(load_log(spark, data_dir)).drop(
        "tz", "time_label"
    )


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed logins that meet the burst threshold, counted both site-wide and per host."""
    return bursts.failure_bursts(load_log(spark, data_dir))


def block_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block interval for the host that triggered each site-wide burst."""
    return bursts.block_intervals(load_log(spark, data_dir))


def burst_blocked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines that the site-wide burst rule would have blocked."""
    return bursts.burst_blocked_requests(load_log(spark, data_dir))


def host_burst_blocked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines that the per-host burst rule would have blocked."""
    return bursts.burst_blocked_requests(load_log(spark, data_dir), scope="host")


def blocked_by_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site-wide burst to the requests it blocks, and append those requests to a text log."""
    log_df = load_log(spark, data_dir)
    lines_df = log_df.select("seq", "host", "ts", "raw")
    return export.append_blocked_by_trigger(
        lines_df, bursts.block_intervals(log_df), new_scratch_path(spark, "blocked")
    )


def burst_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hosts' requests, numbered, in the 20 seconds before and five minutes after each site-wide burst."""
    log_df = load_log(spark, data_dir)
    requests_df = log_df.select("seq", "host", "ts", "resource", "status")
    return context.burst_context(requests_df, bursts.block_intervals(log_df))


def burst_context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, failures and hosts around each site-wide burst, for when row-level output is too large."""
    log_df = load_log(spark, data_dir)
    return context.burst_context_counts(log_df, bursts.block_intervals(log_df))


def site_attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize site-wide bursts into attack episodes, and count the distinct hosts in each."""
    return bursts.site_attack_episodes(load_log(spark, data_dir))


def lockout_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed logins, lockouts and blocked traffic by day."""
    return lockout_review.compute_daily_lockout_impact(load_log(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lockout history of each host with two or more lockouts."""
    return lockout_review.find_repeat_offenders(load_log(spark, data_dir))


def lockout_policy_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lockout rule under eight parameter combinations."""
    return lockout_review.sweep_lockout_policies(load_log(spark, data_dir))


def lockout_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in requests blocked by the lockout rule and the two burst rules."""
    return lockout_review.compare_lockout_rules(load_log(spark, data_dir))


def merge_ban_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lockouts and manual bans as one list, merging each host's overlapping or adjacent intervals."""
    bans_df = load_table(spark, data_dir, "host_bans")
    return ban_list.store_ban_list(
        load_log(spark, data_dir), bans_df, new_scratch_path(spark, "bans")
    )


def ban_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manual ban with its matching request count and, if it is invalid, the reason."""
    return bans.audit_bans(
        load_log(spark, data_dir), load_table(spark, data_dir, "host_bans")
    )


def suspected_break_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins shortly after repeated failures, and flag those the lockout rule would block."""
    return threats.suspected_break_ins(load_log(spark, data_dir))


def slow_guessing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that brute-force passwords slowly enough to evade the lockout rule."""
    return threats.slow_guessing_hosts(load_log(spark, data_dir))


def scanning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a host mostly requested forbidden (403) or missing (404) resources."""
    return threats.scanning_hosts(load_log(spark, data_dir))


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts whose failed logins repeatedly co-occur in the same minutes."""
    return campaigns.attack_campaigns(load_log(spark, data_dir))


def build_watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a watch list of the hosts flagged by any security analysis, with their log lines as evidence."""
    bans_df = load_table(spark, data_dir, "host_bans")
    return watch_list.build_watch_list(
        load_log(spark, data_dir), bans_df, new_scratch_path(spark, "review")
    )
