"""Tests for rankings, time windows and log data quality checks."""

import random

import pytest

from hitwatch.operators import delivery, hourly, peaks, rankings, visits, windows
from tests import brute_force
from tests.support import (
    label,
    make_log,
    make_request,
    collect_sorted_rows,
    parse_timeline,
)


def make_log_at(spark, seconds):
    return make_log(spark, [make_request("a", second) for second in seconds])


def test_top_hosts_returns_ten_rows_and_breaks_ties_by_name(spark):
    log_df = make_log(
        spark, [make_request(f"h{n:02}", 0) for n in (12, *range(12, 0, -1))]
    )
    assert collect_sorted_rows(rankings.top_hosts(log_df)) == [
        (1, "h12", 2),
        *((n + 1, f"h{n:02}", 1) for n in range(1, 10)),
    ]


def test_bandwidth_sums_bytes_and_treats_null_as_zero(spark):
    responses = [("/big", 100), *[("/often", 40)] * 3, *[("/dash", None)] * 4]
    log_df = make_log(
        spark,
        [make_request("a", 0, resource, size=size) for resource, size in responses],
    )
    expected = [(1, "/often", 120), (2, "/big", 100), (3, "/dash", 0)]
    assert (
        collect_sorted_rows(rankings.top_resources(log_df))
        == collect_sorted_rows(rankings.rank_resources_by_bandwidth(log_df))
        == expected
    )
    assert collect_sorted_rows(rankings.top_resources_by_hits(log_df)) == [
        (1, "/often", 3),
        (2, "/big", 1),
        (3, "/dash", 0),
    ]


def test_window_spans_3600_seconds(spark):
    log_df = make_log_at(spark, [0, 3599, 3600])
    assert collect_sorted_rows(windows.count_forward_window_hits(log_df)) == [
        *((start, 2) for start in range(3600)),
        (3600, 1),
    ]
    assert collect_sorted_rows(windows.rolling_hits(log_df), "ts", "hits") == [
        (0, 1),
        (3599, 2),
        (3600, 2),
    ]
    assert collect_sorted_rows(peaks.busiest_trailing_windows(log_df)) == [
        (1, label(3599), 2),
        (2, label(3600), 2),
        (3, label(0), 1),
    ]


def test_rolling_bytes_window_ends_at_current_row(spark):
    responses = [(5, 1), (5, None), (5, 20), (0, 300), (10, 0)]
    log_df = make_log(
        spark, [make_request("a", second, size=size) for second, size in responses]
    )
    assert collect_sorted_rows(
        windows.add_rolling_bytes(log_df, 10), "seq", "total_bytes"
    ) == list(enumerate([301, 301, 321, 300, 21]))


def test_rate_limit_is_per_host_and_counts_rejected_requests(spark):
    log_df = make_log(spark, parse_timeline("aG0 aG0 bG0 aG0 aG9 aG10 aG11 aG30"))
    assert collect_sorted_rows(
        windows.find_rate_limited_requests(log_df, limit=2, seconds=10), "seq", "hits"
    ) == [(3, 3), (4, 4), (6, 3)]


def test_labels_use_first_request_utc_offset_and_sort_lexicographically(spark):
    log_df = make_log(
        spark,
        [
            make_request("a", 0, tz="+0100"),
            make_request("a", -1, tz="-400"),
            make_request("a", -1, tz="+0200"),
        ],
    )
    assert collect_sorted_rows(peaks.busiest_windows(log_df)) == [
        (1, label(-1, "-400"), 3),
        (2, label(0, "-400"), 1),
    ]
    month_boundary_df = peaks.busiest_windows(make_log_at(spark, [-1, 0]), seconds=1)
    assert collect_sorted_rows(month_boundary_df) == [
        (1, "01/Jun/2025:00:00:00 -0400", 1),
        (2, "31/May/2025:23:59:59 -0400", 1),
    ]


@pytest.mark.parametrize(("length", "k"), [(1, 4), (7, 3), (50, 10), (30_000, 2)])
def test_windows_match_brute_force_counts(spark, length, k):
    rng = random.Random(length)
    seconds = [rng.randint(-400, 400) for _ in range(120)]
    log_df = make_log_at(spark, seconds)
    hits = brute_force.forward_hits(seconds, length)
    assert collect_sorted_rows(windows.count_forward_window_hits(log_df, length)) == [
        window for window in hits.items() if window[1]
    ]

    busiest_starts = sorted(hits, key=lambda start: (-hits[start], label(start)))[:k]
    assert collect_sorted_rows(peaks.busiest_windows(log_df, length, k)) == [
        (rank, label(start), hits[start])
        for rank, start in enumerate(busiest_starts, 1)
    ]

    disjoint_starts = []
    for start in sorted(hits, key=lambda start: (-hits[start], start)):
        if (
            hits[start]
            and len(disjoint_starts) < k
            and all(abs(start - other) >= length for other in disjoint_starts)
        ):
            disjoint_starts.append(start)
    assert collect_sorted_rows(
        peaks.find_busiest_disjoint_windows(log_df, length, k)
    ) == [(rank, start, hits[start]) for rank, start in enumerate(disjoint_starts, 1)]


def test_outlier_timestamp_does_not_cause_row_explosion(spark):
    log_df = make_log_at(spark, [0, 1, 200_000_000_000])
    assert windows.count_forward_window_hits(log_df).count() == 2 + 3600
    assert collect_sorted_rows(peaks.busiest_windows(log_df, k=1)) == [(1, label(0), 2)]
    assert collect_sorted_rows(hourly.get_top_bandwidth_hours(log_df, k=4))[2:] == [
        (3, 3600, 0),
        (4, 7200, 0),
    ]


def test_bandwidth_ranking_includes_empty_hours(spark):
    log_df = make_log(
        spark, [make_request("a", 600, size=5), make_request("a", 7800, size=7)]
    )
    assert collect_sorted_rows(hourly.get_top_bandwidth_hours(log_df)) == [
        (1, 7200, 7),
        (2, 0, 5),
        (3, 3600, 0),
    ]


def test_traffic_spike_and_outage_are_flagged_as_anomalies(spark):
    noon_hits = [20, 21, 0, 19, 90]
    log_df = make_log_at(
        spark,
        [
            day * 86400 + sec
            for day, hits in enumerate(noon_hits)
            for sec in [0] + [43200] * hits
        ],
    )
    assert collect_sorted_rows(
        hourly.detect_hourly_anomalies(log_df).filter("unusual"), "hits", "usual_hits"
    ) == [(0, 20), (90, 20)]


def test_gap_and_late_arrival_thresholds_are_exclusive(spark):
    assert collect_sorted_rows(
        delivery.find_traffic_gaps(make_log_at(spark, [601, 0, 300]))
    ) == [(300, 601, 301)]
    assert collect_sorted_rows(
        delivery.find_late_arrivals(make_log_at(spark, [100, 40, 39, 200])),
        "seq",
        "late_seconds",
    ) == [(2, 61)]


def test_session_spans_midnight_and_30_minute_gap(spark):
    sessions_df = visits.build_host_sessions(
        make_log(spark, parse_timeline("aG-900 aS900 aG2701 bG0"))
    )
    assert collect_sorted_rows(sessions_df) == [
        ("a", 1, -900, 900, 2, 200, "/", "/login"),
        ("a", 2, 2701, 2701, 1, 100, "/", "/"),
        ("b", 1, 0, 0, 1, 100, "/", "/"),
    ]
