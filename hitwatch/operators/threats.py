"""Detect abuse that the lockout policy misses or catches too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.clock import HOUR, to_utc_hour, time_bucket
from hitwatch.operators.blocks import flag_blocked
from hitwatch.operators.lockouts import (
    DEFAULT_POLICY,
    Policy,
    find_lockout_candidates,
    build_lockout_lookup,
    find_lockouts_by_policy,
    select_login_attempts,
)
from hitwatch.operators.slices import SlicedWindow
from hitwatch.operators.windows import get_earliest_peak_time, add_trailing_sums
from hitwatch.sources.tables import materialize


def suspected_break_ins(
    log: DataFrame,
    min_failures: int = 3,
    look_back: int = 300,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find successful logins that may result from password guessing: `seq, host, ts, failures, blocked`.

    `failures` counts the host's failed logins since its previous success that are at most `look_back`
    seconds old. `blocked` indicates whether the lockout policy would have blocked the login.
    """
    attempts = materialize(select_login_attempts(log))
    window = SlicedWindow.fit(attempts, ["host"], ["sec", "seq"])
    numbered = window.running_sum(attempts, (~F.col("failed")).cast("int"), "successes")

    # Use the count of prior successes as a join key: a failure streak shares it with the success that ends it.
    failures = (
        numbered.filter("failed")
        .groupBy("host", "successes", F.col("sec").alias("failure_sec"))
        .count()
    )
    successful_logins = numbered.filter("NOT failed").withColumn(
        "successes", F.col("successes") - 1
    )
    # Join each success to just two time buckets, so a long failure streak is neither a hot key nor scanned in full.
    bucket = time_bucket("sec", look_back + 1)
    suspicious_logins = (
        successful_logins.withColumn("slot", F.explode(F.array(bucket - 1, bucket)))
        .join(
            failures.withColumn("slot", time_bucket("failure_sec", look_back + 1)),
            ["host", "successes", "slot"],
        )
        .filter(F.col("sec") - F.col("failure_sec") <= look_back)
        .groupBy("seq", "host", F.timestamp_seconds("sec").alias("ts"))
        .agg(F.sum("count").alias("failures"))
        .filter(F.col("failures") >= min_failures)
    )
    lockout_lookup = build_lockout_lookup(
        find_lockouts_by_policy(attempts, [policy]), policy
    )
    return flag_blocked(suspicious_logins, {"blocked": lockout_lookup}, policy.block)


def slow_guessing_hosts(
    log: DataFrame,
    min_failures: int = 10,
    seconds: int = HOUR,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find hosts with many failed logins but no lockout: `host, failures, peak_failures, peak_ts`.

    `peak_failures` is the host's maximum failure count in any window of `seconds`, first reached at `peak_ts`.
    """
    attempts = materialize(select_login_attempts(log))
    failures_per_second = (
        attempts.filter("failed").groupBy("host", "sec").agg(F.count("*").alias("hits"))
    )
    suspicious_hosts = (
        add_trailing_sums(failures_per_second, "hits", {"recent": seconds}, ["host"])
        .groupBy("host")
        .agg(
            F.sum("hits").alias("failures"),
            F.max("recent").alias("peak_failures"),
            get_earliest_peak_time("recent").alias("peak_ts"),
        )
        .filter(F.col("peak_failures") >= min_failures)
    )
    locked_out_hosts = (
        find_lockout_candidates(attempts, [policy]).select("host").distinct()
    )
    return suspicious_hosts.join(locked_out_hosts, "host", "left_anti")


def scanning_hosts(
    log: DataFrame, min_resources: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Find hosts scanning for missing or forbidden resources: `host, hour_start, hits, misses, missed_resources`.

    A host is reported for each clock hour in which it received a 403 or 404 for at least `min_resources`
    distinct resources, and those responses made up at least `min_share` of its requests.
    """
    missed_resource = F.when(F.col("status").isin(403, 404), F.col("resource"))
    return (
        log.select(
            "host", to_utc_hour().alias("hour_start"), missed_resource.alias("missed")
        )
        .groupBy("host", "hour_start")
        .agg(
            F.count("*").alias("hits"),
            F.count("missed").alias("misses"),
            F.count_distinct("missed").alias("missed_resources"),
        )
        .filter(
            (F.col("missed_resources") >= min_resources)
            & (F.col("misses") >= F.col("hits") * min_share)
        )
    )
