"""Tests for joining requests to bans and merging ban intervals. All bans are synthetic."""

import random

from hitwatch import schemas
from hitwatch.operators import bans
from tests.support import (
    timestamp_at,
    make_log,
    make_dataframe,
    make_request,
    collect_sorted_rows,
    parse_timeline,
)


def make_bans(spark, intervals):
    rows = [
        (ban_id, host, timestamp_at(start), timestamp_at(end), None)
        for ban_id, (host, start, end) in enumerate(intervals)
    ]
    return make_dataframe(spark, rows, schemas.TABLES["host_bans"])


def test_handles_overlapping_open_ended_and_invalid_bans(spark, any_size):
    log_df = make_log(
        spark, parse_timeline("aG9 aG10 aG20 aG21 bG10 bG200000000000 cG10")
    )
    valid_bans = [("a", 15, 20), ("a", 10, 20), ("a", 9.5, 20.5), ("b", 10, None)]
    bans_df = make_bans(
        spark, [*valid_bans, ("c", 11, 9), ("c", None, 99), (None, 0, 99)]
    )
    expected_matches = [(1, 1), (1, 2), (2, 0), (2, 1), (2, 2), (4, 3), (5, 3)]
    assert (
        collect_sorted_rows(bans.requests_by_ban(log_df, bans_df), "seq", "ban_id")
        == expected_matches
    )
    assert collect_sorted_rows(
        bans.banned_requests(log_df, bans_df), "seq", "ban_id"
    ) == [(1, 1), (2, 0), (4, 3), (5, 3)]
    assert collect_sorted_rows(bans.requests_in_intervals(log_df, bans_df), "seq") == [
        (1,),
        (2,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        bans.audit_bans(log_df, bans_df), "ban_id", "hits"
    ) == list(enumerate([1, 2, 2, 2, 0, 0, 0]))
    assert collect_sorted_rows(bans.requests_by_ban(make_log(spark, []), bans_df)) == []


def test_merges_intervals_at_most_one_second_apart(spark):
    bans_df = make_bans(
        spark,
        [
            ("a", *interval)
            for interval in [(0, 10), (0, 10), (22, 30), (25, None), (900, 901), (9, 1)]
        ],
    )
    merged_df = bans.merge_blocked_periods(
        bans_df, make_bans(spark, [("a", 11, 20), ("b", 0, 5)])
    )
    assert collect_sorted_rows(merged_df) == [
        ("a", 0, 20, 2, 1),
        ("a", 22, None, 3, 0),
        ("b", 0, 5, 0, 1),
    ]


def test_range_join_matches_brute_force_for_any_interval_length(spark):
    rng = random.Random(2)
    offsets = [
        600 * rng.randrange(-70, 70) + rng.choice([-1, 0, 1, 300]) for _ in range(400)
    ]
    intervals = [("a", *sorted(rng.sample(offsets, 2))) for _ in range(60)] + [
        ("a", start, start) for start in offsets[:9]
    ]
    result_df = bans.requests_by_ban(
        make_log(spark, [make_request("a", offset) for offset in offsets]),
        make_bans(spark, intervals),
    )
    assert collect_sorted_rows(result_df, "ban_id", "seq") == [
        (ban_id, seq)
        for ban_id, (_, start, end) in enumerate(intervals)
        for seq, offset in enumerate(offsets)
        if start <= offset <= end
    ]
