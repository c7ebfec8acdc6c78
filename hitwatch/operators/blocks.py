"""Match requests against fixed-duration blocks.

Time is bucketed into slots as long as a block, so a block that starts in one slot covers the rest of it
and ends in the next. Any number of blocks therefore reduce to two values per host and slot: the latest end
of a block carried over from the previous slot, and the earliest start of a new one. Each request joins to
that single row, which avoids a many-to-many join between an attacker's millions of requests and triggers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.clock import to_epoch_second, time_bucket
from hitwatch.operators.joins import LookupTable, join_aggregates

_SLOT_JOIN_KEYS = ["host", "_block", "_slot"]


def build_block_slots(
    triggers: DataFrame, block_seconds: Column, at_once: bool, keys: Sequence[str] = ()
) -> LookupTable:
    """Aggregate `host, trigger_ts, trigger_seq` to one row per key, host and slot of `block_seconds`.

    If `at_once` is set, a block also covers later requests within its trigger's second; otherwise it
    starts at the next second.
    """
    trigger_sec = to_epoch_second("trigger_ts")
    trigger_sort_key = F.struct(
        trigger_sec.alias("sec"),
        F.when(F.lit(at_once), F.col("trigger_seq")).alias("seq"),
    )
    slot_offset = F.col("ahead")
    carryover_end = F.max(F.when(slot_offset == 1, trigger_sec + block_seconds))
    first_trigger = F.min(F.when(slot_offset == 0, trigger_sort_key))
    slots = (
        triggers.withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            *keys,
            "host",
            block_seconds.alias("_block"),
            (time_bucket(trigger_sec, block_seconds) + slot_offset).alias("_slot"),
        )
        .agg(
            F.struct(
                carryover_end.alias("lingers"), first_trigger.alias("opens")
            ).alias("_cover")
        )
    )
    return LookupTable.store(slots, _SLOT_JOIN_KEYS)


def with_block_slot(log: DataFrame, block_seconds: Column) -> DataFrame:
    """Add the join keys that match a request to its row from `build_block_slots`."""
    return log.withColumns(
        {
            "_block": block_seconds,
            "_slot": time_bucket(to_epoch_second(), block_seconds),
        }
    )


def is_blocked(coverage_column: str = "_cover") -> Column:
    """Return whether a request is covered by its row from `build_block_slots`. Never null."""
    sec = to_epoch_second()
    carryover_end = F.col(f"{coverage_column}.lingers")
    first_trigger = F.col(f"{coverage_column}.opens")
    after_trigger = (sec > first_trigger["sec"]) | (
        (sec == first_trigger["sec"]) & (F.col("seq") > first_trigger["seq"])
    )
    return F.coalesce((sec <= carryover_end) | after_trigger, F.lit(False))


def flag_blocked(
    log: DataFrame, rules: Mapping[str, LookupTable], block_seconds: int
) -> DataFrame:
    """Add a boolean column per rule that flags blocked requests, using a single join.

    `rules` maps each output column name to a table from `build_block_slots`.
    """
    rule_tables = (
        slots.table.withColumn("_rule", F.lit(name)) for name, slots in rules.items()
    )
    coverage_aggregates = (
        F.max(F.when(F.col("_rule") == name, F.col("_cover"))).alias(name)
        for name in rules
    )
    pivoted_slots = (
        reduce(DataFrame.union, rule_tables)
        .groupBy(*_SLOT_JOIN_KEYS)
        .agg(*coverage_aggregates)
    )
    joined = join_aggregates(
        with_block_slot(log, F.lit(block_seconds)),
        pivoted_slots,
        _SLOT_JOIN_KEYS,
        "left",
    )
    return joined.select(
        *log.columns, *(is_blocked(name).alias(name) for name in rules)
    )


def filter_blocked(log: DataFrame, slots: LookupTable, block_seconds: int) -> DataFrame:
    """Return each blocked request exactly once."""
    return (
        slots.join(with_block_slot(log, F.lit(block_seconds)))
        .filter(is_blocked())
        .select(*log.columns)
    )
