"""Tests for the ML models, evaluated on held-out data. Injected abusive traffic is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitwatch import schemas
from hitwatch.models import abuse, forecast, outliers, segments, templates
from hitwatch.sources.tables import load_table
from tests.support import (
    FAILED_LOGIN,
    timestamp_at,
    make_log,
    make_dataframe,
    recorded_writes,
    make_request,
    collect_sorted_rows,
    parse_timeline,
)

SECONDS_PER_DAY = 86400


def roc_auc(scores, is_positive):
    ranks = scores.rank()[is_positive]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (~is_positive).sum()


@pytest.fixture(scope="module")
def planted_log(spark):
    """Synthetic log with five host profiles, with hosts named `<profile> <number>`. Includes empty resources and null, negative or extreme sizes."""
    profiles = {
        "reader": lambda n: {"resource": f"/page{n}.html"},
        "guesser": lambda n: {**FAILED_LOGIN, "size": None},
        "scanner": lambda n: {"resource": f"/probe{n}", "status": 404, "size": -1},
        "leech": lambda n: {"resource": "/film.mp4", "size": 10**14},
        "poller": lambda n: {"resource": "", "status": 304, "size": 0},
    }
    visits = [
        (profile, host, n)
        for profile in profiles
        for host in range(30)
        for n in range(20 + host % 3)
    ]
    return make_log(
        spark,
        [
            make_request(f"{profile} {host}", n, **profiles[profile](n))
            for profile, host, n in visits
        ],
    )


def test_classifier_detects_holdout_abusers_despite_label_noise(
    spark, planted_log, tmp_path
):
    hosts = [
        host for (host,) in collect_sorted_rows(planted_log.select("host").distinct())
    ]
    ground_truth = {host: host.startswith(("guesser", "scanner")) for host in hosts}
    noisy_labels = [
        (n, host, ground_truth[host] != (n % 14 == 0), n % 2 == 1)
        for n, host in enumerate(hosts)
    ]
    labels_df = make_dataframe(spark, noisy_labels, schemas.TABLES["host_labels"])
    holdout_rows = collect_sorted_rows(
        abuse.classify_abusive_hosts(planted_log, labels_df, f"{tmp_path}/model").where(
            "holdout"
        )
    )
    assert {host: score > 0.5 for host, *_, score in holdout_rows} == {
        host: ground_truth[host] for host in hosts[1::2]
    }


def test_classifier_beats_failure_count_baseline_without_label_leakage(
    spark, sample_log, data_root, tmp_path
):
    labels_df = load_table(spark, str(data_root / "sf0.1"), "host_labels")
    scored_df = abuse.classify_abusive_hosts(sample_log, labels_df, f"{tmp_path}/model")
    failures_df = sample_log.groupBy("host").agg(
        F.count_if(F.col("status") == 401).alias("failures")
    )
    holdout_pdf = scored_df.join(failures_df, "host").where("holdout").toPandas()
    assert roc_auc(holdout_pdf.score, holdout_pdf.abusive) > roc_auc(
        holdout_pdf.failures, holdout_pdf.abusive
    )

    scores = collect_sorted_rows(scored_df, "host", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        collect_sorted_rows(
            abuse.score_hosts(
                abuse.build_host_features(sample_log), f"{tmp_path}/model"
            )
        )
        == scores
    )
    flipped_labels_df = labels_df.withColumn(
        "abusive", F.col("abusive") != F.col("holdout")
    )
    assert (
        collect_sorted_rows(
            abuse.classify_abusive_hosts(
                sample_log, flipped_labels_df, f"{tmp_path}/flipped"
            ),
            "host",
            "score",
        )
        == scores
    )


def test_classifier_uses_latest_non_null_label_and_needs_both_classes(spark, tmp_path):
    label_rows = [
        (1, "a", False, False),
        (2, "a", True, False),
        (3, "a", None, True),
        (4, "b", False, True),
    ]
    labels_df = make_dataframe(
        spark, [*label_rows, (5, "absent", False, False)], schemas.TABLES["host_labels"]
    )
    scored_df = abuse.classify_abusive_hosts(
        make_log(spark, parse_timeline("aF0 bG0 cG0")), labels_df, f"{tmp_path}/model"
    )
    assert collect_sorted_rows(scored_df) == [
        ("a", True, False, 0.5),
        ("b", False, True, 0.5),
        ("c", None, None, 0.5),
    ]


@pytest.mark.parametrize("log", ["planted_log", "sample_log"])
def test_hosts_are_assigned_to_nearest_centroid(request, log):
    hosts_pdf = segments.cluster_hosts(request.getfixturevalue(log)).toPandas()
    features = np.log1p(hosts_pdf[list(segments.METRIC_COLUMNS)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(hosts_pdf.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest = np.linalg.norm(
        features.values[:, None] - centroids.values, axis=2
    ).argmin(axis=1)
    assert (nearest == hosts_pdf.segment).mean() > 0.99


def test_clustering_handles_fewer_distinct_points_than_clusters(spark):
    segment_by_host = dict(
        collect_sorted_rows(
            segments.cluster_hosts(make_log(spark, parse_timeline("aG0 bG1 cF2"))),
            "host",
            "segment",
        )
    )
    assert segment_by_host["a"] == segment_by_host["b"] != segment_by_host["c"]
    assert collect_sorted_rows(
        segments.cluster_hosts(make_log(spark, parse_timeline("aG0 bG1"))), "segment"
    ) == [(0,), (0,)]


def test_forecast_beats_previous_week_mean_baseline(sample_log):
    hourly_rows = collect_sorted_rows(forecast.forecast_hourly_hits(sample_log))
    midnight = hourly_rows[0][0]
    assert [start for start, _, _ in hourly_rows] == [
        midnight + 3600 * n for n in range(48)
    ]
    assert [hits is None for _, hits, _ in hourly_rows] == [False] * 24 + [True] * 24
    baseline = sample_log.where(
        F.col("ts").between(
            timestamp_at(midnight - 7 * SECONDS_PER_DAY), timestamp_at(midnight - 1)
        )
    ).count() / (7 * 24)
    assert sum(abs(hits - predicted) for _, hits, predicted in hourly_rows[:24]) < sum(
        abs(hits - baseline) for _, hits, _ in hourly_rows[:24]
    )


@pytest.mark.parametrize("last_day", [1, 500])
def test_forecast_ignores_past_spike_and_holdout_day(spark, last_day):
    noon_hits = {1: 4, 2: 99, 3: 4, 4: last_day}
    log_df = make_log(
        spark,
        [
            make_request("a", day * SECONDS_PER_DAY + SECONDS_PER_DAY // 2)
            for day, hits in noon_hits.items()
            for _ in range(hits)
        ],
    )
    assert [
        predicted
        for _, _, predicted in collect_sorted_rows(
            forecast.forecast_hourly_hits(log_df)
        )
    ] == ([0] * 12 + [4] + [0] * 11) * 2


def test_forecast_ignores_outlier_timestamps_but_uses_older_history(spark):
    def forecast_noon_hits(hits_by_day):
        requests = [
            make_request("a", day * SECONDS_PER_DAY + SECONDS_PER_DAY // 2)
            for day, hits in hits_by_day.items()
            for _ in range(hits)
        ]
        return collect_sorted_rows(
            forecast.forecast_hourly_hits(make_log(spark, requests))
        )[12][2]

    assert forecast_noon_hits(dict.fromkeys(range(14), 120) | {25: 1, 30: 1}) == 120
    increasing_hits = {day: 50 + day for day in range(31)}
    assert (
        65
        < forecast_noon_hits(increasing_hits)
        < forecast_noon_hits({day: increasing_hits[day] for day in range(23, 31)})
    )


def test_classifier_raises_if_model_path_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        abuse.classify_abusive_hosts(make_log(spark, []), None, str(tmp_path))


def test_forecast_without_history_is_zero(spark):
    assert (
        collect_sorted_rows(
            forecast.forecast_hourly_hits(make_log(spark, parse_timeline("aG0"))),
            "forecast",
        )
        == [(0,)] * 48
    )


def test_host_days_with_injected_abuse_have_highest_outlier_scores(spark):
    normal_requests = [
        make_request(f"r{n}", day * SECONDS_PER_DAY + 70 * k)
        for n in range(60)
        for day in (0, 1)
        for k in range(1 + n % 5)
    ]
    injected_requests = [
        make_request("r1", SECONDS_PER_DAY + second, **FAILED_LOGIN)
        for second in range(40)
    ]
    injected_requests += [
        make_request("scanner", 90 * n, f"/probe{n}", 404, None) for n in range(4)
    ]
    injected_requests += [
        make_request("leech", 0, size=10**12),
        make_request("refund", 0, size=-5),
    ]
    scored_rows = collect_sorted_rows(
        outliers.score_unusual_hosts(
            make_log(spark, normal_requests + injected_requests)
        ),
        "score",
        "host",
        "day",
        "reason",
    )
    assert len(scored_rows) == 123 and scored_rows[0][0] >= 0
    top_outliers = {(host, day): reason for _, host, day, reason in scored_rows[-3:]}
    assert set(top_outliers) == {
        ("r1", timestamp_at(SECONDS_PER_DAY).date()),
        ("scanner", timestamp_at(0).date()),
        ("leech", timestamp_at(0).date()),
    }
    assert top_outliers["leech", timestamp_at(0).date()] == "total_bytes"
    assert top_outliers["scanner", timestamp_at(0).date()].startswith("miss")


def test_templates_recover_original_url_patterns(spark):
    patterns = ["/news/*/*.html", "/users/*/photos/*.jpg", "/search?q=*&page=*"]
    dynamic_urls = [
        pattern.replace("*", f"x{n}", 1).replace("*", str(7 * n))
        for pattern in patterns
        for n in range(150)
    ]
    static_urls = ["/", "", "/news/", "/about.html", "no slash é"]
    video_requests = [
        make_request("a", 0, f"/video/v{n}.mp4", size=10) for n in range(7)
    ]
    user_page_requests = [
        make_request("a", 0, f"/~user{n}/", size=0) for n in range(400)
    ]
    log_df = make_log(
        spark,
        [
            make_request("a", 0, resource, size=None)
            for resource in dynamic_urls + static_urls * 20
        ]
        + video_requests
        + user_page_requests,
    )
    actual = collect_sorted_rows(
        templates.learn_resource_templates(log_df),
        "template",
        "resources",
        "hits",
        "total_bytes",
    )
    expected = [(name, 150, 150, 0) for name in patterns] + [
        (name, 1, 20, 0) for name in static_urls
    ]
    assert actual == sorted(
        [*expected, ("/video/*.mp4", 7, 7, 70), ("/*/", 400, 400, 0)]
    )


def test_templates_are_learned_at_any_path_depth_with_constant_write_count(
    spark, any_size
):
    base_patterns = [
        f"/api/v1/shop/eu/de/items/list/*/{leaf}" for leaf in ("photos", "reviews")
    ]
    base_patterns.append("/shop/find.php?q=*&page=*&sort=*&lang=en")
    write_counts = []
    for patterns in (base_patterns, [*base_patterns, "/x" * 999 + "/*"]):
        log_df = make_log(
            spark,
            [
                make_request("a", 0, pattern.replace("*", str(n)))
                for pattern in patterns
                for n in range(100)
            ],
        )
        with recorded_writes() as plans:
            assert collect_sorted_rows(
                templates.learn_resource_templates(log_df), "template", "hits"
            ) == [(name, 100) for name in patterns]
        write_counts.append(len(plans))
    assert write_counts[0] == write_counts[1]
