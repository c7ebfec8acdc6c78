"""Check that sketch estimates stay within their documented error bounds of the exact values."""

import numpy as np
import pytest

from hitwatch.jobs.host_sketches import estimate_distinct_hosts, store_host_sketches
from hitwatch.operators import sketches
from tests.support import BASE_TIME, make_log, make_request, collect_sorted_rows


@pytest.fixture(scope="module")
def log(spark):
    """Two-day log with a long tail of hosts and resources, empty names, and null or negative sizes."""
    return spark.range(0, 400_000, numPartitions=7).selectExpr(
        f"timestamp_seconds({BASE_TIME.timestamp():.0f} + id % 172800) AS ts",
        "if(id % 50 = 0, '', string(bigint(exp(rand(1) * 16)))) AS host",
        "if(id % 31 = 0, '', string(bigint(exp(rand(2) * 14)))) AS resource",
        "if(id % 100000 = 7, 500, 200) AS status",
        "nullif(bigint(exp(rand(3) * 12)) - 3, 1) AS bytes",
    )


@pytest.fixture(scope="module")
def exact(log):
    log_pdf = log.toArrow().to_pandas()
    return log_pdf.assign(
        sec=(log_pdf.ts - BASE_TIME).dt.total_seconds(), day=log_pdf.ts.dt.date
    )


def assert_finds_heavy_hitters(estimates, exact_totals, min_share):
    threshold = min_share * exact_totals.sum()
    assert (
        set()
        < set(exact_totals[exact_totals > threshold].index)
        <= set(estimates)
        <= set(exact_totals[exact_totals >= threshold / 2].index)
    )
    assert all(
        abs(estimate - exact_totals[item]) <= threshold / 2
        for item, estimate in estimates.items()
    )


def test_distinct_hosts_from_stored_sketches(spark, log, exact, tmp_path):
    store_host_sketches(log, str(tmp_path))
    actual = {
        (grain, start): metrics
        for grain, start, *metrics in collect_sorted_rows(
            estimate_distinct_hosts(spark, str(tmp_path))
        )
    }
    expected = {
        (grain, start): [len(hosts), pytest.approx(hosts.nunique(), rel=0.03)]
        for grain, bucket_seconds in (("hour", 3600), ("day", 86400), ("all", 10**9))
        for start, hosts in exact.host.groupby(
            exact.sec // bucket_seconds * bucket_seconds
        )
    }
    assert actual == expected


def test_heavy_hosts_when_cardinality_exceeds_sketch_capacity(log, exact):
    assert exact.host.nunique() > 100_000
    actual = collect_sorted_rows(sketches.approx_heavy_hosts(log))
    assert {all_hits for *_, all_hits in actual} == {len(exact)}
    assert_finds_heavy_hitters(
        {host: hits for host, hits, _ in actual}, exact.host.value_counts(), 0.001
    )


def test_heavy_resources_per_day(log, exact):
    actual = collect_sorted_rows(sketches.approx_heavy_resources(log))
    for day, day_pdf in exact[exact.bytes > 0].groupby("day"):
        day_rows = [row[1:] for row in actual if row[0] == day]
        assert {day_bytes for *_, day_bytes in day_rows} == {day_pdf.bytes.sum()}
        assert_finds_heavy_hitters(
            {name: size for name, size, _ in day_rows},
            day_pdf.groupby("resource").bytes.sum(),
            0.01,
        )


def test_quantiles_are_observed_sizes_within_rank_error(log, exact):
    groups = {
        key: np.sort(sizes)
        for key, sizes in exact.dropna().groupby(["day", "status"]).bytes
    }
    actual = collect_sorted_rows(sketches.approx_reply_size_quantiles(log))
    assert [(day, status, replies) for day, status, replies, *_ in actual] == [
        (*k, len(v)) for k, v in groups.items()
    ]
    for day, status, _, *estimates in actual:
        sizes = groups[day, status]
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in sizes
            assert (
                (sizes < estimate).mean() - 0.002
                <= quantile
                <= (sizes <= estimate).mean() + 0.002
            )


def test_quantiles_preserve_bigint_precision(spark):
    log_df = make_log(spark, [make_request("a", 0, size=10**17 + n) for n in (1, 2, 3)])
    assert collect_sorted_rows(
        sketches.approx_reply_size_quantiles(log_df), "p50", "p99"
    ) == [(10**17 + 2, 10**17 + 3)]
