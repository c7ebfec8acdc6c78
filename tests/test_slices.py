"""Check that SlicedWindow matches a native Spark window while distributing a skewed key across tasks."""

import random
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hitwatch.operators.slices import (
    MAX_SLICES,
    SLICE_ROWS_SETTING,
    SlicedWindow,
    chain_intervals,
)
from tests.support import make_dataframe, collect_sorted_rows, settings


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(0)
    keys = ["hot"] * 10 + ["warm"] * 3 + list("abcdefg")
    seconds = [7] * 40 + list(range(-20, 20))
    rows = [
        (rng.choice(keys), rng.choice(seconds), n, rng.choice([None, -3, n]))
        for n in range(200)
    ]
    return make_dataframe(
        spark, rows, "key string, sec bigint, seq bigint, value bigint"
    )


def assert_matches_native_window(sliced_window, df):
    native_window = Window.partitionBy(*sliced_window.keys).orderBy(
        *sliced_window.order
    )
    value = F.col("value")
    running_count = F.count("*").over(native_window)
    preceding_window = native_window.rowsBetween(Window.unboundedPreceding, -1)
    for actual_df, expected_columns in [
        (sliced_window.row_number(df, "x"), [running_count]),
        (
            sliced_window.running_sum(df, value, "x"),
            [F.coalesce(F.sum(value).over(native_window), F.lit(0))],
        ),
        (sliced_window.running_max(df, value, "x"), [F.max(value).over(native_window)]),
        (
            sliced_window.earlier_max(df, value, "x"),
            [F.max(value).over(preceding_window)],
        ),
        (
            sliced_window.previous(df, value, list("wxyz")),
            [F.lag(value, n).over(native_window) for n in (1, 2, 3, 4)],
        ),
    ]:
        assert collect_sorted_rows(actual_df) == collect_sorted_rows(
            df, "*", *expected_columns
        )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_fitted_window_matches_native_window(table, keys, as_if_huge):
    window = SlicedWindow.fit(table, keys, ["sec", "seq"])
    assert len(window.cuts) > 30
    assert_matches_native_window(window, table)


def test_empty_slices_do_not_affect_results(table):
    boundaries = [
        {"_key": 0, "sec": sec, "seq": seq}
        for sec in (-99, 7, 99)
        for seq in range(50, 70)
    ]
    assert_matches_native_window(SlicedWindow([], ["sec", "seq"], boundaries), table)


def test_skewed_key_with_identical_timestamps_is_distributed_across_partitions(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 10 < 9, 0, id) AS key", "0 AS sec", "id AS seq"
    )
    with settings(
        spark,
        {
            SLICE_ROWS_SETTING: 500,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        numbered_df = SlicedWindow.fit(skewed_df, ["key"], ["sec", "seq"]).row_number(
            skewed_df, "n"
        )
        partition_stats = collect_sorted_rows(
            numbered_df.groupBy(F.spark_partition_id()).agg(F.count("n"), F.max("n"))
        )
    assert max(row_count for _, row_count, _ in partition_stats) < 0.4 * 60_000
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 54_000


def test_low_frequency_keys_are_not_sliced(spark):
    uniform_df = spark.range(60_000).selectExpr("id DIV 3 AS key", "id AS seq")
    assert SlicedWindow.fit(uniform_df, ["key"], ["seq"]).cuts == []


def test_window_with_max_slices_completes_within_time_limit(spark):
    boundaries = [{"_key": 0, "sec": n, "seq": 3 * n} for n in range(MAX_SLICES)]
    df = spark.range(100_000).selectExpr("id DIV 3 AS sec", "id AS seq")
    start_time = time.monotonic()
    numbered_df = SlicedWindow([], ["sec", "seq"], boundaries).row_number(df, "n")
    assert numbered_df.filter("n = seq + 1").count() == 100_000
    assert time.monotonic() - start_time < 120


def test_chain_intervals_handles_nested_intervals(spark, any_size):
    intervals = [
        ("a", 0, 50),
        ("a", 5, 6),
        ("a", 20, 21),
        ("a", 51, 52),
        ("a", 54, 60),
        ("b", 30, 31),
    ]
    chained_df = chain_intervals(
        make_dataframe(spark, intervals, "key string, start int, end int"),
        ["key"],
        "start",
        "end",
        1,
    )
    assert [chain_start for *_, chain_start in collect_sorted_rows(chained_df)] == [
        0,
        0,
        0,
        0,
        54,
        30,
    ]
