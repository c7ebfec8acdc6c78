"""Tests for connected components, PageRank and the operators built on them. All botnets are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hitwatch.operators import campaigns, graphs
from hitwatch.operators.campaigns import attack_campaigns
from hitwatch.operators.visits import compute_page_importance
from tests import brute_force
from tests.support import (
    FAILED_LOGIN,
    make_log,
    make_dataframe,
    make_request,
    collect_sorted_rows,
)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(300, 399))]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(60)] * 2
    result_df = graphs.connected_components(
        make_dataframe(spark, edges, "a int, b int")
    )
    assert dict(
        collect_sorted_rows(result_df)
    ) == brute_force.find_connected_components(edges)


def test_campaigns_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(1)
    minutes_by_host = {}
    for botnet_id, size in enumerate([4, 5, 7, 9, 13, 16, 25, 30, 50, 100]):
        schedule = rng.sample(range(200), size)
        for member in range(14):
            sampled_minutes = rng.sample(schedule, rng.randint(size // 3, size))
            minutes_by_host[f"{member}.gang{botnet_id}"] = {
                *sampled_minutes,
                *rng.sample(range(200), rng.randint(0, size // 2)),
            }

    def are_linked(a, b):
        return len(minutes_by_host[a] & minutes_by_host[b]) >= max(
            3, len(minutes_by_host[a]) / 2, len(minutes_by_host[b]) / 2
        )

    edges = [pair for pair in combinations(minutes_by_host, 2) if are_linked(*pair)]
    campaign_by_host = brute_force.find_connected_components(edges)
    campaign_sizes = Counter(campaign_by_host.values())
    degrees = Counter(host for edge in edges for host in edge)
    failures = [
        make_request(host, 60 * m + sec, **FAILED_LOGIN)
        for host in minutes_by_host
        for m in minutes_by_host[host]
        for sec in (0, 59)
    ]
    result_df = attack_campaigns(make_log(spark, failures))
    assert collect_sorted_rows(result_df) == sorted(
        (host, campaign, campaign_sizes[campaign], degrees[host])
        for host, campaign in campaign_by_host.items()
    )


def test_identical_bots_are_counted_without_pairwise_comparison(spark):
    bots_df = spark.range(300_000).selectExpr(
        "string(id DIV 3) AS host",
        "timestamp_seconds(id % 3 * 60) AS ts",
        "401 AS status",
    )
    result_df = (
        attack_campaigns(bots_df).groupBy("campaign", "members", "links").count()
    )
    assert collect_sorted_rows(result_df) == [("0", 100_000, 99_999, 100_000)]


def test_noisy_botnet_generates_few_duplicate_candidate_pairs(spark, monkeypatch):
    pair_counts = []
    original_spread_join = campaigns.spread_join

    def join_and_count_pairs(*args):
        joined_df = original_spread_join(*args)
        pair_counts.append(joined_df.filter("a < b").count())
        return joined_df

    monkeypatch.setattr(campaigns, "spread_join", join_and_count_pairs)
    # Each of 60 hosts has failed logins in about 80% of a day's minutes, so every pair overlaps by well over 50%.
    minutes_df = spark.range(60 * 1440).filter("pmod(xxhash64(id), 5) > 0")
    bots_df = minutes_df.selectExpr(
        "string(id % 60) AS host",
        "timestamp_seconds(id DIV 60 * 60) AS ts",
        "401 AS status",
    )
    assert collect_sorted_rows(
        attack_campaigns(bots_df).groupBy("campaign", "members", "links").count()
    ) == [("0", 60, 59, 60)]
    assert sum(pair_counts) <= 3 * 1770


def test_page_importance_matches_stationary_distribution(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_PART", 2)
    # The graph includes a dangling node, a node that links only to itself, and a node with no incoming edges.
    walks = ["abcabdab", "eab", "bff", "cg", "hihihi"]
    requests = [
        make_request(walk, n, f"/{page}/")
        for walk in walks
        for n, page in enumerate(walk)
    ]
    requests += [
        make_request("cg", 1802, "/too-late/"),
        make_request("eab", 1, "/missing/", 404),
        make_request("eab", 1, "/x.png"),
    ]
    pages = sorted(set("".join(walks)))
    transition_counts = np.zeros((len(pages), len(pages)))
    for walk in walks:
        for source, target in zip(walk, walk[1:]):
            transition_counts[pages.index(source), pages.index(target)] += 1
    transition_counts[transition_counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * transition_counts / transition_counts.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(pages)
    expected = {
        f"/{page}/": score
        for page, score in zip(
            pages, np.linalg.matrix_power(transition_matrix, 1000)[0]
        )
    }
    assert dict(
        collect_sorted_rows(compute_page_importance(make_log(spark, requests)))
    ) == pytest.approx(expected, abs=1e-9)
