"""Metrics for evaluating a lockout: the traffic it would block, and comparisons of rules and policies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import to_utc_date, to_epoch_second
from hitwatch.functions.requests import is_failed_login, is_successful_login, total
from hitwatch.operators.blocks import (
    build_block_slots,
    flag_blocked,
    is_blocked,
    filter_blocked,
    with_block_slot,
)
from hitwatch.operators.bursts import burst_slots
from hitwatch.operators.lockouts import (
    DEFAULT_POLICY,
    Policy,
    build_lockout_lookup,
    lockouts,
    find_lockouts_by_policy,
    select_login_attempts,
    get_policy_setting,
)
from hitwatch.session import run_concurrently
from hitwatch.sources.tables import materialize

DEFAULT_SWEEP_POLICIES = tuple(
    Policy(*settings) for settings in product((3, 5), (20, 60), (300, 900))
)


def compute_daily_lockout_impact(
    log: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute daily failed-login counts and the traffic that the lockout would block.

    Returns `day, hits, failures, lockouts, blocked_hits, blocked_hosts, blocked_bytes, blocked_logins`.
    `blocked_logins` counts blocked requests that were successful logins.
    """
    lockouts_df = materialize(lockouts(log, policy))
    day = to_utc_date().alias("day")
    traffic_df = log.groupBy(day).agg(
        F.count("*").alias("hits"), F.count_if(is_failed_login()).alias("failures")
    )
    lockout_counts_df = lockouts_df.groupBy(to_utc_date("trigger_ts").alias("day")).agg(
        F.count("*").alias("lockouts")
    )
    blocked_stats_df = (
        filter_blocked(log, build_lockout_lookup(lockouts_df, policy), policy.block)
        .groupBy(day)
        .agg(
            F.count("*").alias("blocked_hits"),
            F.count_distinct("host").alias("blocked_hosts"),
            total("bytes").alias("blocked_bytes"),
            F.count_if(is_successful_login()).alias("blocked_logins"),
        )
    )
    return (
        traffic_df.join(lockout_counts_df, "day", "left")
        .join(blocked_stats_df, "day", "left")
        .fillna(0)
    )


def find_repeat_offenders(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Summarize the lockout history of each host that was locked out more than once.

    Returns `host, lockouts, lockout_days, first_trigger_ts, last_trigger_ts, shortest_gap_seconds,
    blocked_hits`.
    """
    lockouts_df = materialize(lockouts(log, policy))
    trigger_sec = to_epoch_second("trigger_ts")
    # Lockouts do not overlap, so even a very active host has at most one row per block duration in this window.
    gap = trigger_sec - F.lag(trigger_sec).over(
        Window.partitionBy("host").orderBy("trigger_ts")
    )
    offenders_df = (
        lockouts_df.withColumn("gap", gap)
        .groupBy("host")
        .agg(
            F.count("*").alias("lockouts"),
            F.count_distinct(to_utc_date("trigger_ts")).alias("lockout_days"),
            F.min("trigger_ts").alias("first_trigger_ts"),
            F.max("trigger_ts").alias("last_trigger_ts"),
            F.min("gap").alias("shortest_gap_seconds"),
        )
        .filter("lockouts > 1")
    )
    blocked_df = filter_blocked(
        log, build_lockout_lookup(lockouts_df, policy), policy.block
    )
    blocked_counts_df = blocked_df.groupBy("host").agg(
        F.count("*").alias("blocked_hits")
    )
    return offenders_df.join(blocked_counts_df, "host", "left").fillna(
        0, "blocked_hits"
    )


def sweep_lockout_policies(
    log: DataFrame, policies: Sequence[Policy] = DEFAULT_SWEEP_POLICIES
) -> DataFrame:
    """Simulate each policy against the log, using no more scans than a single policy would need.

    Returns `attempts, within_seconds, block_seconds, lockouts, hosts, blocked_hits, blocked_logins`.
    """
    lockouts_df = find_lockouts_by_policy(
        materialize(select_login_attempts(log)), policies
    )
    lockouts_df = materialize(
        lockouts_df.withColumn("block", get_policy_setting(policies, "block"))
    )
    lockout_stats_df = lockouts_df.groupBy("policy").agg(
        F.count("*").alias("lockouts"), F.count_distinct("host").alias("hosts")
    )

    block_seconds = F.col("block")
    slot_lookup = build_block_slots(
        lockouts_df, block_seconds, at_once=True, keys=["policy"]
    )
    requests_df = log.select("host", "ts", "seq", is_successful_login().alias("login"))
    requests_df = requests_df.withColumn(
        "block", F.explode(F.lit(sorted({policy.block for policy in policies})))
    )
    blocked_stats_df = (
        slot_lookup.join(with_block_slot(requests_df, block_seconds))
        .filter(is_blocked())
        .groupBy("policy")
        .agg(
            F.count("*").alias("blocked_hits"),
            F.count_if("login").alias("blocked_logins"),
        )
    )

    policy_ids_df = log.sparkSession.range(len(policies), numPartitions=1).selectExpr(
        "int(id) AS policy"
    )
    column_to_setting = {
        "attempts": "attempts",
        "within_seconds": "within",
        "block_seconds": "block",
    }
    policies_df = policy_ids_df.withColumns(
        {name: get_policy_setting(policies, s) for name, s in column_to_setting.items()}
    )
    return (
        policies_df.join(lockout_stats_df, "policy", "left")
        .join(blocked_stats_df, "policy", "left")
        .drop("policy")
        .fillna(0)
    )


def compare_lockout_rules(log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Count requests and hosts by which rules block them: `by_lockout, by_host_burst, by_site_burst, hits, hosts`."""
    rules = {
        "by_lockout": lambda: build_lockout_lookup(lockouts(log, policy), policy),
        "by_host_burst": partial(burst_slots, log, policy, "host"),
        "by_site_burst": partial(burst_slots, log, policy, "site"),
    }
    slots_by_rule = dict(
        zip(rules, run_concurrently(log.sparkSession, *rules.values()))
    )
    flagged_df = flag_blocked(log, slots_by_rule, policy.block)
    return flagged_df.groupBy(*rules).agg(
        F.count("*").alias("hits"), F.count_distinct("host").alias("hosts")
    )
