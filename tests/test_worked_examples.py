"""Boundary tests for each rule, with hand-computed expected results. All traffic is synthetic."""

import random
from collections import Counter
from itertools import permutations

import pytest

from hitwatch import schemas
from hitwatch.jobs.reports import run_bandwidth_reports
from hitwatch.operators import (
    caching,
    content,
    delivery,
    filters,
    hourly,
    lockout_review,
    peaks,
    rankings,
    related,
    threats,
    visits,
    windows,
)
from tests.support import (
    FAILED_LOGIN,
    timestamp_at,
    label,
    make_log,
    make_dataframe,
    recorded_writes,
    make_request,
    collect_sorted_rows,
    settings,
    parse_timeline,
)

HOUR, DAY = 3600, 86400
REQUESTS_WITH_SIZES = [
    make_request("a", 0, "/x,y", size=5),
    make_request("a", 3599, size=None),
    make_request("A", 3600, size=2),
]


def day(offset):
    return timestamp_at(offset * DAY).date()


def test_bandwidth_reports_deduplicate_lines_and_preserve_commas(spark, tmp_path):
    lines = [
        *enumerate(row["raw"] for row in REQUESTS_WITH_SIZES),
        (0, REQUESTS_WITH_SIZES[0]["raw"]),
        (9, None),
    ]
    reports_df = run_bandwidth_reports(
        make_dataframe(spark, lines, "line_id bigint, raw string"), str(tmp_path)
    )
    assert collect_sorted_rows(reports_df) == [
        *(
            ("clock_hours", 1, "2025-06-01 00:00:00", 5),
            ("clock_hours", 2, "2025-06-01 01:00:00", 2),
        ),
        *(("resource_bytes", 1, "/x,y", 5), ("resource_bytes", 2, "/", 2)),
        *(("resource_hits", 1, "/", 1), ("resource_hits", 2, "/x,y", 1)),
        *(
            ("windows", 1, label(0), 5),
            ("windows", 2, label(3599), 5),
            ("windows", 3, label(3600), 2),
        ),
    ]


def test_bandwidth_window_label_uses_last_request_timestamp(spark):
    log_df = make_log(
        spark, [*REQUESTS_WITH_SIZES, make_request("b", 3600, size=4, tz="-400")]
    )
    assert collect_sorted_rows(peaks.top_bandwidth_windows(log_df, k=2)) == [
        (1, label(3600, "-400"), 6),
        (2, label(0), 5),
    ]


def test_busiest_requests_include_sequence_numbers(spark):
    assert collect_sorted_rows(
        peaks.busiest_requests(make_log(spark, REQUESTS_WITH_SIZES), k=2), "seq", "hits"
    ) == [(1, 2), (2, 2)]


def test_hourly_bandwidth_fills_missing_hours_with_zero(spark):
    log_df = make_log(
        spark, [*REQUESTS_WITH_SIZES, make_request("a", -HOUR - 1, size=None)]
    )
    assert collect_sorted_rows(hourly.compute_hourly_bandwidth(log_df)) == [
        (-2 * HOUR, 0),
        (-HOUR, 0),
        (0, 5),
        (HOUR, 2),
    ]


def test_lines_are_deduplicated_by_exact_text(spark):
    lines = [
        make_request("a", 0),
        make_request("A", 0),
        make_request("a", 0, tz="-400"),
    ]
    assert collect_sorted_rows(
        filters.deduplicate_lines(make_log(spark, lines * 2))
    ) == sorted((0, line["raw"]) for line in lines)


def test_line_is_late_when_delivery_lag_exceeds_one_minute(spark):
    raw = REQUESTS_WITH_SIZES[0]["raw"]
    lines = [
        (1, "s", timestamp_at(60), raw),
        *[(2, "s", timestamp_at(61), raw)] * 2,
        (3, None, timestamp_at(-1), raw),
        (4, "s", timestamp_at(0), ""),
    ]
    lag_df = delivery.compute_delivery_lag(
        make_dataframe(spark, lines, schemas.TABLES["log_lines"])
    )
    assert collect_sorted_rows(lag_df) == [
        ("s", day(0), 2, 1, 60, 61),
        (None, day(-1), 1, 0, -1, -1),
    ]


def test_host_traffic_distinguishes_null_sizes_from_zero(spark):
    log_df = make_log(spark, [*REQUESTS_WITH_SIZES, make_request("b", 0, size=None)])
    assert collect_sorted_rows(rankings.aggregate_host_traffic(log_df)) == [
        ("A", 1, 1, 2, 1),
        ("a", 2, 1, 5, 2),
        ("b", 1, 0, 0, 1),
    ]


def test_network_traffic_groups_by_ip_prefix_or_domain(spark):
    hosts = [
        "10.4.7.1",
        "10.4.7.999",
        "1.2.3",
        "A:b:c:d",
        "::1",
        "x.Site.example",
        "x.site.example",
        "local",
    ]
    log_df = make_log(
        spark,
        [
            *(make_request(host, 0, size=1) for host in hosts),
            make_request("local", 0, size=None, **FAILED_LOGIN),
        ],
    )
    assert collect_sorted_rows(rankings.aggregate_network_traffic(log_df)) == [
        *(
            ("10.4.7", 2, 2, 0, 2),
            ("2.3", 1, 1, 0, 1),
            ("::1", 1, 1, 0, 1),
            ("a:b:c", 1, 1, 0, 1),
        ),
        *(("local", 1, 2, 1, 1), ("site.example", 2, 2, 0, 2)),
    ]


def test_hosts_and_resources_are_ranked_per_peak_window(spark):
    assert collect_sorted_rows(
        peaks.rank_peak_window_hosts_and_resources(make_log(spark, REQUESTS_WITH_SIZES))
    ) == [
        *(
            (0, "hosts", 1, "a", 2),
            (0, "resources", 1, "/x,y", 5),
            (0, "resources", 2, "/", 0),
        ),
        *((HOUR, "hosts", 1, "A", 1), (HOUR, "resources", 1, "/", 2)),
    ]


def test_peak_rates_exclude_window_start(spark):
    peak_rates_df = windows.compute_host_peak_rates(
        make_log(spark, parse_timeline("aG0 aG20 aG39 aG3600 aG3600 bG7"))
    )
    assert collect_sorted_rows(peak_rates_df) == [
        ("a", 2, 39, 4, 3600),
        ("b", 1, 7, 1, 7),
    ]


def test_lockout_is_counted_on_trigger_date_and_blocks_past_midnight(spark):
    impact_df = lockout_review.compute_daily_lockout_impact(
        make_log(spark, parse_timeline("aF-3 aF-2 aF-1 aF0 aS299 aS300"))
    )
    assert collect_sorted_rows(impact_df) == [
        (day(-1), 3, 3, 1, 0, 0, 0, 0),
        (day(0), 3, 1, 0, 2, 1, 200, 1),
    ]


def test_repeat_offender_requires_two_lockouts(spark):
    log_df = make_log(
        spark, parse_timeline("aF-3 aF-2 aF-1 aF299 aF300 aF300 aF300 bF0 bF1 bF2")
    )
    assert collect_sorted_rows(lockout_review.find_repeat_offenders(log_df)) == [
        ("a", 2, 2, -1, 300, 301, 1)
    ]


def test_sweep_evaluates_each_policy_independently(spark):
    sweep_df = lockout_review.sweep_lockout_policies(
        make_log(spark, parse_timeline("aF0 aF10 aF20 aF30 aF59 aS359 aG921"))
    )
    assert collect_sorted_rows(sweep_df) == [
        *(
            (3, 20, 300, 0, 0, 0, 0),
            (3, 20, 900, 0, 0, 0, 0),
            (3, 60, 300, 1, 1, 2, 0),
            (3, 60, 900, 1, 1, 3, 1),
        ),
        *(
            (5, 20, 300, 0, 0, 0, 0),
            (5, 20, 900, 0, 0, 0, 0),
            (5, 60, 300, 1, 1, 1, 1),
            (5, 60, 900, 1, 1, 2, 1),
        ),
    ]


def test_three_lockout_rules_block_different_requests(spark):
    # Only the lockout rule blocks within the trigger's second or resets on success; c only triggers a site-wide burst.
    log_df = make_log(
        spark,
        parse_timeline("aF0 aF1 aF2 aG2 aG3 bF900 bF901 bS902 bF903 bG904 cF905 cG906"),
    )
    assert collect_sorted_rows(lockout_review.compare_lockout_rules(log_df)) == [
        *(
            (False, False, False, 8, 3),
            (False, False, True, 1, 1),
            (False, True, True, 1, 1),
        ),
        *((True, False, False, 1, 1), (True, True, True, 1, 1)),
    ]


def test_scanner_requires_ten_failed_resources_and_50_percent_error_rate_in_one_clock_hour(
    spark,
):
    def make_scan_requests(host, resources, success_count=0):
        return [
            *(make_request(host, 3599, f"/{n}", 403 + n % 2) for n in resources),
            *[make_request(host, 0)] * success_count,
        ]

    cross_hour_requests = [
        *make_scan_requests("split", range(9)),
        make_request("split", 3600, "/9", 404),
    ]
    requests = [
        *make_scan_requests("half", range(10), 10),
        *make_scan_requests("less", range(10), 11),
        *make_scan_requests("few", [0, *range(9)]),
        *cross_hour_requests,
    ]
    assert collect_sorted_rows(threats.scanning_hosts(make_log(spark, requests))) == [
        ("half", 0, 20, 10, 10)
    ]


def test_directory_rollup_does_not_normalize_paths(spark):
    requests = [
        ("a", "/a/b.html?x=/y/"),
        ("b", "/a//"),
        ("a", "/A"),
        ("c", "a/b/"),
        ("c", ""),
    ]
    rollup_df = content.rollup_by_directory(
        make_log(
            spark,
            [make_request(host, 0, resource, size=1) for host, resource in requests],
        )
    )
    assert collect_sorted_rows(rollup_df) == [
        ("/", 3, 3, 2),
        ("/a/", 2, 2, 2),
        ("/a//", 1, 1, 1),
    ]


def test_broken_resource_requires_404s_after_last_successful_response(spark, any_size):
    statuses_by_resource = {
        "/gone": [404, 304, 404, 500, 404],
        "/back": [200, 404, 299],
        "/never": [301, 404],
    }
    requests = [
        make_request(f"h{n}", n // 3, resource, status)
        for resource, statuses in statuses_by_resource.items()
        for n, status in enumerate(statuses)
    ]
    assert collect_sorted_rows(
        content.find_broken_resources(make_log(spark, requests))
    ) == [("/gone", 0, 0, 2, 2)]


def test_broken_resources_handle_full_seq_range_without_sort_aggregate(spark):
    min_seq, max_seq = -(2**63), 2**63 - 1
    responses = [
        (max_seq - 2, -(10**10), 404),
        (max_seq - 1, 0, 200),
        (max_seq, 0, 404),
        (0, 0, 404),
        (min_seq, 1, 404),
    ]
    log_df = make_log(
        spark,
        [
            {"seq": seq, **make_request("a", second, status=status)}
            for seq, second, status in responses
        ],
    )
    with recorded_writes() as plans:
        assert collect_sorted_rows(content.find_broken_resources(log_df)) == [
            ("/", 0, 0, 2, 1)
        ]
    assert plans and not any("SortAggregate" in plan for plan in plans)


def test_status_class_boundaries(spark):
    log_df = make_log(
        spark,
        [
            make_request("a", 0, status=status)
            for status in (199, 200, 299, 300, 499, 500, 599, 600)
        ],
    )
    assert collect_sorted_rows(hourly.compute_hourly_status_mix(log_df)) == [
        (0, 8, 2, 1, 1, 2, 2, 0.25)
    ]


def test_rolling_visitor_count_spans_seven_days(spark):
    log_df = make_log(spark, parse_timeline(f"aG0 aG1 bG0 bG{7 * DAY - 1} cG{7 * DAY}"))
    assert collect_sorted_rows(visits.count_daily_visitors(log_df)) == [
        (day(0), 2, 2, 0, 2),
        (day(6), 1, 0, 1, 2),
        (day(7), 1, 1, 0, 2),
    ]


def test_cached_response_is_invalidated_by_ttl_or_size_change(spark, any_size):
    responses = [
        (-1, 5),
        (58, 5),
        (59, 5),
        (59, 7),
        (59, 7),
        (100, 5),
        (159, 5),
        (160, 5),
    ]
    uncacheable_requests = [
        make_request("a", 1, size=None),
        make_request("a", 1, size=0),
        make_request("a", 1, status=304),
        *parse_timeline("aS1"),
    ]
    cacheable_requests = [
        make_request("a", second, size=size) for second, size in responses
    ]
    log_df = make_log(
        spark, [*cacheable_requests, make_request("a", 0, "/b"), *uncacheable_requests]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        actual = collect_sorted_rows(caching.estimate_cache_savings(log_df, [60, HOUR]))
    assert actual[:2] == [(60, "/", 8, 5, 44, 17), (60, "/b", 1, 1, 100, 0)]
    assert actual[2:] == [(HOUR, "/", 8, 3, 44, 27), (HOUR, "/b", 1, 1, 100, 0)]


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_cache_savings_match_sequential_simulation(spark, batch_rows):
    rng, ttls = random.Random(5), (1, 7, 400)
    sizes = rng.choices([5, 9], [200, 1], k=3000)
    requests = [
        (
            rng.choice(["/a", "/a", "/b", f"/{rng.randrange(40)}"]),
            rng.randint(-900, 900),
            size,
        )
        for size in sizes
    ]
    cache = {}
    fetches = Counter()
    saved_bytes = Counter()
    for resource, second, size in sorted(requests, key=lambda row: row[1]):
        for ttl in ttls:
            expires_at, cached_size = cache.get((ttl, resource), (None, None))
            if size == cached_size and second < expires_at:
                saved_bytes[ttl, resource] += size
            else:
                cache[ttl, resource] = second + ttl, size
                fetches[ttl, resource] += 1
    log_df = make_log(
        spark,
        [
            make_request("a", second, resource, size=size)
            for resource, second, size in requests
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = collect_sorted_rows(
            caching.estimate_cache_savings(log_df, ttls),
            "lifetime_seconds",
            "resource",
            "fetches",
            "saved_bytes",
        )
    assert actual == sorted((*key, fetches[key], saved_bytes[key]) for key in fetches)


@pytest.mark.parametrize("short_visit", [6, 100])
def test_related_pages_match_brute_force_jaccard_similarity(
    spark, monkeypatch, short_visit
):
    monkeypatch.setattr(related, "SHORT_VISIT_PAGES", short_visit)
    rng = random.Random(3)
    all_pages = [f"/{n}/" for n in range(50)]
    sessions = [
        all_pages,
        all_pages[5:],
        rng.sample(all_pages, 25),
        *(rng.sample(all_pages[:25], rng.randint(1, 7)) for _ in range(40)),
    ]
    requests = [
        make_request(f"h{n % 5}", 1801 * (n // 5), page)
        for n, pages in enumerate(sessions)
        for page in pages * 2
    ]
    page_counts = Counter(page for pages in sessions for page in pages)
    pair_counts = Counter(pair for pages in sessions for pair in permutations(pages, 2))
    expected = []
    for page in all_pages:
        candidates = [
            (-n / (page_counts[a] + page_counts[b] - n), b, n)
            for (a, b), n in pair_counts.items()
            if a == page and n >= 2
        ]
        expected += [
            (page, rank, b, n, -neg_score)
            for rank, (neg_score, b, n) in enumerate(sorted(candidates)[:3], 1)
        ]
    assert collect_sorted_rows(
        related.related_pages(make_log(spark, requests), k=3)
    ) == sorted(expected)
