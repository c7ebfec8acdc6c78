"""Security review job: write a watch list of suspicious hosts, with their raw log lines as evidence."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.operators.bans import requests_in_intervals
from hitwatch.operators.campaigns import attack_campaigns
from hitwatch.operators.joins import broadcast_or_salted_join
from hitwatch.operators.lockouts import DEFAULT_POLICY, Policy, lockouts
from hitwatch.operators.threats import (
    scanning_hosts,
    slow_guessing_hosts,
    suspected_break_ins,
)
from hitwatch.session import run_concurrently
from hitwatch.sources import folders
from hitwatch.sources.tables import materialize, overwrite_table, read_table_or_empty

WATCH_LIST_SCHEMA = (
    "host string, signals int, lockouts bigint, break_ins bigint, scan_hours bigint, slow_guessing boolean, "
    "campaign string, hits bigint, last_ts timestamp, banned_hits bigint, still_banned boolean"
)
EVIDENCE_SCHEMA = "host string, seq bigint, ts timestamp, raw string"


def build_watch_list(
    log: DataFrame, bans: DataFrame, out_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Overwrite the `watch_list` and `evidence` tables in `out_dir`, and return the stored watch list.

    A host is listed for a lockout, a suspected break-in, scanning, slow password guessing or joining an attack
    campaign; `signals` counts how many of the five apply. `banned_hits` counts its `hits` that fall within a ban,
    and `still_banned` is true if a ban is active at the log's latest timestamp. `evidence` contains every request
    from a listed host.
    """
    spark = log.sparkSession
    watch_list_path = f"{out_dir}/watch_list"
    evidence_path = f"{out_dir}/evidence"
    for path in (watch_list_path, evidence_path):
        folders.check_replaceable(spark, path)
    suspects_df = materialize(_find_suspicious_hosts(log, policy))
    lines_df = log.select("host", "seq", "ts", "raw")
    overwrite_table(
        broadcast_or_salted_join(lines_df, suspects_df.select("host"), ["host"]),
        evidence_path,
    )

    evidence_df = read_table_or_empty(spark, evidence_path, EVIDENCE_SCHEMA)
    traffic_df = evidence_df.groupBy("host").agg(
        F.count("*").alias("hits"), F.max("ts").alias("last_ts")
    )
    banned_hits_df = (
        requests_in_intervals(evidence_df, bans)
        .groupBy("host")
        .agg(F.count("*").alias("banned_hits"))
    )
    latest_ts = log.agg(F.max("ts")).scalar()
    active_bans_df = bans.filter(
        (F.col("block_start") <= latest_ts)
        & (F.isnull("block_end") | (F.col("block_end") >= latest_ts))
    )
    banned_hosts_df = active_bans_df.select(
        "host", F.lit(True).alias("still_banned")
    ).distinct()
    watch_list_df = (
        suspects_df.join(traffic_df, "host")
        .join(banned_hits_df, "host", "left")
        .join(banned_hosts_df, "host", "left")
    )
    overwrite_table(
        watch_list_df.fillna({"banned_hits": 0, "still_banned": False}), watch_list_path
    )
    return read_table_or_empty(spark, watch_list_path, WATCH_LIST_SCHEMA)


def _find_suspicious_hosts(log: DataFrame, policy: Policy) -> DataFrame:
    detectors = {
        "lockouts": partial(lockouts, log, policy),
        "break_ins": partial(suspected_break_ins, log, policy=policy),
        "scan_hours": partial(scanning_hosts, log),
        "slow_guessing": partial(slow_guessing_hosts, log, policy=policy),
        "campaign": partial(attack_campaigns, log),
    }
    signal_dfs = [
        detected_df.selectExpr(
            "host",
            f"'{name}' AS signal",
            "campaign" if name == "campaign" else "NULL AS campaign",
        )
        for name, detected_df in zip(
            detectors, run_concurrently(log.sparkSession, *detectors.values())
        )
    ]
    signal = F.col("signal")
    return (
        reduce(DataFrame.union, signal_dfs)
        .groupBy("host")
        .agg(
            F.count_distinct(signal).cast("int").alias("signals"),
            *(
                F.count_if(signal == name).alias(name)
                for name in ("lockouts", "break_ins", "scan_hours")
            ),
            F.bool_or(signal == "slow_guessing").alias("slow_guessing"),
            F.max("campaign").alias("campaign"),
        )
    )
