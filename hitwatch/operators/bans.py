"""Operators for bans: intervals `block_start, block_end` during which one `host` is blocked.

Both bounds are inclusive, and a null end means that the ban is permanent. Bans are entered manually, so they
may overlap, be duplicated, or be invalid (see `ban_invalid_reason`). An invalid ban matches no requests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import with_optimizer_barrier
from hitwatch.functions.clock import MICROS_PER_SECOND, to_epoch_second
from hitwatch.operators.joins import LookupTable
from hitwatch.operators.periods import (
    cut_periods,
    first_whole_second,
    in_piece,
    with_slot,
)
from hitwatch.operators.slices import SlicedWindow, chain_intervals
from hitwatch.sources.tables import materialize

# Sentinel end time for permanent bans.
_MAX_LONG = 2**63 - 1


def requests_by_ban(log: DataFrame, bans: DataFrame) -> DataFrame:
    """Join each request to every ban (`ban_id, host, block_start, block_end`) that covers it."""
    pieces = LookupTable.store(
        _split_host_intervals(log, bans, "ban_id"), ["host", "slot"]
    )
    return pieces.join(with_slot(log)).filter(in_piece()).select("ban_id", *log.columns)


def requests_in_intervals(log: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return each request covered by any `host, block_start, block_end` interval exactly once."""
    # Among sub-intervals with the same start only the longest matters, which leaves at most one per second.
    by_start = _split_host_intervals(
        log, intervals, merge=lambda df: df.distinct()
    ).groupBy("host", "slot", "first_sec")
    pieces = LookupTable.store(
        by_start.agg(F.max("last_sec").alias("last_sec")), ["host", "slot"]
    )
    requests = pieces.narrow(with_slot(log)).alias("request")
    join_condition = (
        F.expr("request.host = piece.host AND request.slot = piece.slot") & in_piece()
    )
    return requests.join(pieces.table.alias("piece"), join_condition, "left_semi").drop(
        "slot"
    )


def banned_requests(log: DataFrame, bans: DataFrame) -> DataFrame:
    """Return each banned request once, with the smallest matching `ban_id`.

    Overlapping bans are first flattened into disjoint sub-intervals, so no request matches more than
    one. The array collected per host and slot has one entry per distinct pair of start and end seconds,
    regardless of the number of bans.
    """
    deduplicated = _keep_min_ban_id(
        _split_host_intervals(log, bans, "ban_id", merge=_keep_min_ban_id)
    )
    piece = F.struct("ban_id", "first_sec", "last_sec")
    pieces_by_slot = deduplicated.groupBy("host", "slot").agg(
        F.collect_list(piece).alias("pieces")
    )
    boundaries_sql = "sort_array(array_union(pieces.first_sec, transform(pieces.last_sec, last -> last + 1)))"
    covering_pieces_sql = "filter(pieces, piece -> piece.first_sec <= first_sec AND first_sec <= piece.last_sec)"
    disjoint_pieces = (
        pieces_by_slot.selectExpr("*", f"{boundaries_sql} AS edges")
        .selectExpr("*", "posexplode(edges) AS (index, first_sec)")
        .selectExpr(
            "host",
            "slot",
            "first_sec",
            "get(edges, index + 1) - 1 AS last_sec",
            f"{covering_pieces_sql}.ban_id AS ids",
        )
        .select(
            "host",
            "slot",
            "first_sec",
            "last_sec",
            with_optimizer_barrier(F.array_min("ids")).alias("ban_id"),
        )
    )
    pieces = LookupTable.store(
        disjoint_pieces.filter(F.isnotnull("ban_id")), ["host", "slot"]
    )
    return pieces.join(with_slot(log)).filter(in_piece()).select(*log.columns, "ban_id")


def _split_host_intervals(
    log: DataFrame,
    intervals: DataFrame,
    *extra_columns: str,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    projected = intervals.select(*extra_columns, "host", "block_start", "block_end")
    return cut_periods(projected, "block_start", "block_end", log, ["host"], merge)


def _keep_min_ban_id(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy(*pieces.drop("ban_id").columns).agg(
        F.min("ban_id").alias("ban_id")
    )


def ban_invalid_reason() -> Column:
    """Return the reason a ban is invalid, or null if it is valid."""
    return (
        F.when(F.isnull("host"), "no host")
        .when(F.isnull("block_start"), "no start")
        .when(F.col("block_end") < F.col("block_start"), "ends before it starts")
    )


def audit_bans(log: DataFrame, bans: DataFrame) -> DataFrame:
    """Count the requests each ban covers, to find bans with no effect: `ban_id, host, problem, hits`.

    Avoids a range join by taking the difference of the host's cumulative request count at the ban's two bounds.
    """
    before_start_sec = first_whole_second("block_start") - 1
    end_sec = F.coalesce(to_epoch_second("block_end"), F.lit(_MAX_LONG))
    signed_bounds = F.stack(F.lit(2), before_start_sec, F.lit(-1), end_sec, F.lit(1))
    boundaries = bans.filter(F.isnull(ban_invalid_reason())).select(
        "ban_id", "host", signed_bounds.alias("sec", "sign")
    )
    banned_hosts = LookupTable.store(boundaries.select("host").distinct(), ["host"])
    requests = banned_hosts.sieve(log).select(
        "host", to_epoch_second().alias("sec"), F.lit(1).alias("hits")
    )
    per_second = requests.unionByName(boundaries, allowMissingColumns=True).groupBy(
        "host", "sec"
    )
    per_second = materialize(per_second.agg(F.count("hits").alias("hits")))
    cumulative_hits = SlicedWindow.fit(per_second, ["host"], ["sec"]).running_sum(
        per_second, F.col("hits"), "so_far"
    )
    hits_per_ban = (
        boundaries.join(cumulative_hits, ["host", "sec"])
        .groupBy("ban_id")
        .agg(F.expr("sum(sign * so_far) AS hits"))
    )
    return (
        bans.select("ban_id", "host", ban_invalid_reason().alias("problem"))
        .join(hits_per_ban, "ban_id", "left")
        .fillna(0, "hits")
    )


def merge_blocked_periods(bans: DataFrame, lockouts: DataFrame) -> DataFrame:
    """Merge each host's valid bans and lockouts that overlap or are at most a second apart.

    Returns `host, block_start, block_end, bans, lockouts`; the last two count the merged intervals.
    """
    open_end = F.lit(_MAX_LONG)

    def to_micros_intervals(periods: DataFrame, is_ban: bool) -> DataFrame:
        start = F.unix_micros("block_start")
        end = F.coalesce(F.unix_micros("block_end"), open_end)
        return periods.select(
            "host",
            start.alias("start"),
            end.alias("end"),
            F.lit(is_ban).alias("is_ban"),
        )

    intervals = to_micros_intervals(
        bans.filter(F.isnull(ban_invalid_reason())), True
    ).unionByName(to_micros_intervals(lockouts, False))
    by_start = intervals.groupBy("host", "start").agg(
        F.max("end").alias("end"),
        F.count_if("is_ban").alias("bans"),
        F.count_if(~F.col("is_ban")).alias("lockouts"),
    )
    return (
        chain_intervals(
            materialize(by_start), ["host"], "start", "end", max_gap=MICROS_PER_SECOND
        )
        .groupBy("host", F.timestamp_micros("chain_start").alias("block_start"))
        .agg(
            F.timestamp_micros(F.nullif(F.max("end"), open_end)).alias("block_end"),
            F.sum("bans").alias("bans"),
            F.sum("lockouts").alias("lockouts"),
        )
    )
