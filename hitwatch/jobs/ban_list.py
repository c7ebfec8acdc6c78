"""Merge detected lockouts and manual bans into a single table of blocked periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.operators.bans import ban_invalid_reason, merge_blocked_periods
from hitwatch.operators.lockouts import DEFAULT_POLICY, Policy, lockouts
from hitwatch.sources.tables import overwrite_table, read_table_or_empty

BAN_LIST_SCHEMA = "host string, block_start timestamp, block_end timestamp, bans bigint, lockouts bigint"


def store_ban_list(
    log: DataFrame, bans: DataFrame, out_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Overwrite the `ban_list` and `invalid_bans` tables in `out_dir`, and return the persisted ban list."""
    invalid_bans = bans.withColumn("problem", ban_invalid_reason()).filter(
        F.isnotnull("problem")
    )
    overwrite_table(invalid_bans, f"{out_dir}/invalid_bans")
    overwrite_table(
        merge_blocked_periods(bans, lockouts(log, policy)), f"{out_dir}/ban_list"
    )
    return read_table_or_empty(log.sparkSession, f"{out_dir}/ban_list", BAN_LIST_SCHEMA)
