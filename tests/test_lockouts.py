"""Tests for the lockout and burst rules. All attacks are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from hitwatch.operators.lockouts import (
    Policy,
    blocked_requests,
    lockouts,
    find_lockouts_by_policy,
    select_login_attempts,
)
from hitwatch.operators.threats import slow_guessing_hosts, suspected_break_ins
from tests import brute_force
from tests.support import (
    FAILED_LOGIN,
    SUCCESSFUL_LOGIN,
    make_log,
    assign_seq,
    make_request,
    collect_sorted_rows,
    parse_timeline,
)

SECONDS_PER_DAY = 86400

# Each case is (timeline, requests blocked by the lockout, requests blocked by the site-wide burst rule).
CASES = {
    "third failure blocks its host": ("aF0 aF1 aF2 aG3 bG4", "aG3", "aG3"),
    "last second is blocked": (
        "aF6 aF7 aF8 aS68 aG308 aG309",
        "aS68 aG308",
        "aS68 aG308",
    ),
    "19 seconds trigger": ("aF0 aF10 aF19 aG21", "aG21", "aG21"),
    "20 seconds do not": ("aF0 aF10 aF20 aG21", "", ""),
    "window slides": ("aF0 aF15 aF25 aF30 aG31", "aG31", "aG31"),
    "success clears failures": ("aF0 aF1 aS2 aF3 aG4", "", "aG4"),
    "browsing does not": ("aF0 aF1 aG2 aF3 aG4", "aG4", "aG4"),
    "failures of several hosts": ("aF0 bF1 cF2 cG3", "", "cG3"),
    "failure during a block": ("aF0 aF1 aF2 aF10 aG305", "aF10", "aF10 aG305"),
    "failures at the end of a block": (
        "aF0 aF1 aF2 aF301 aF302 aF303 aG304",
        "aF301 aF302",
        "aF301 aF302 aG304",
    ),
    "second lockout": ("aF0 aF1 aF2 aF303 aF304 aF305 aG306", "aG306", "aG306"),
    "second of the trigger": ("aF0 aF1 aG2 aF2 aS2", "aS2", ""),
    "identical lines": ("aF0 aF0 aF0 aG5 aG5", "aG5 aG5", "aG5"),
    "late failure": ("aF1 aF2 aG3 aF0", "aG3", "aG3"),
}
POLICIES = [
    Policy(),
    Policy(1, 1, 1),
    Policy(2, 600, 45),
    Policy(5, 60, 900),
    Policy(2, 20, 2 * SECONDS_PER_DAY),
]


def make_random_attacks(seed):
    """Generate out-of-order requests from hosts attacking at varying rates around day boundaries."""
    rng = random.Random(seed)
    requests = []
    for host in range(25):
        request_types = [FAILED_LOGIN] * rng.choice([2, 30]) + [SUCCESSFUL_LOGIN, {}]
        max_offset = rng.choice([3, 60, 700])
        for day in rng.sample(range(-1, 4), 3):
            for _ in range(60):
                requests.append(
                    make_request(
                        str(host),
                        day * SECONDS_PER_DAY + rng.randint(-max_offset, max_offset),
                        **rng.choice(request_types),
                    )
                )
    rng.shuffle(requests)
    return requests


def test_every_policy_matches_sequential_reference(spark, any_size):
    requests = make_random_attacks(0)
    result_df = find_lockouts_by_policy(
        select_login_attempts(make_log(spark, requests)), POLICIES
    )
    expected = [
        (n, seq)
        for n, p in enumerate(POLICIES)
        for seq in brute_force.simulate_lockouts(assign_seq(requests), p)[0]
    ]
    assert collect_sorted_rows(result_df, "policy", "trigger_seq") == expected


@pytest.mark.parametrize("policy", POLICIES[:3], ids=str)
def test_blocked_requests_match_sequential_reference(spark, policy):
    requests = make_random_attacks(1)
    actual = collect_sorted_rows(
        blocked_requests(make_log(spark, requests), policy), "seq"
    )
    assert [seq for (seq,) in actual] == brute_force.simulate_lockouts(
        assign_seq(requests), policy
    )[1]


def test_continuous_attack_is_tracked_across_day_boundaries(spark):
    rng = random.Random(2)
    requests = [
        make_request("a", offset + rng.randint(0, 4), **FAILED_LOGIN)
        for offset in range(-1000, 3 * SECONDS_PER_DAY, 6)
    ]
    actual = collect_sorted_rows(lockouts(make_log(spark, requests)), "trigger_seq")
    assert [seq for (seq,) in actual] == brute_force.simulate_lockouts(
        assign_seq(requests)
    )[0]


def test_supports_custom_login_predicates(spark):
    statuses = [403, 403, 302, 403, 401, 403, 403, 200]
    log_df = make_log(
        spark,
        [
            make_request("a", offset, "/signin", status)
            for offset, status in enumerate(statuses)
        ],
    )
    result_df = blocked_requests(
        log_df, failure=F.col("status") == 403, success=F.col("status") == 302
    )
    assert collect_sorted_rows(result_df, "seq") == [(7,)]


def test_break_in_counts_recent_failures_since_the_last_success(spark):
    log_df = make_log(
        spark,
        parse_timeline(
            "aF0 aF99 aF199 aS300 aS301 bF0 bF99 bF199 bS301 cF0 cF1 cF2 cF3 cS4"
        ),
    )
    assert collect_sorted_rows(
        suspected_break_ins(log_df), "host", "ts", "failures", "blocked"
    ) == [
        ("a", 300, 3, False),
        ("c", 4, 4, True),
    ]


def test_slow_guessing_excludes_locked_out_hosts(spark):
    slow_timeline = " ".join(
        f"{host}F{offset}" for host in "ab" for offset in range(0, 3600, 360)
    )
    log_df = make_log(
        spark, parse_timeline(f"{slow_timeline} aF9000 bF9000 bF9001 bF9002")
    )
    assert collect_sorted_rows(slow_guessing_hosts(log_df)) == [("a", 11, 10, 3240)]
