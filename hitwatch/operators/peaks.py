"""Find the peak traffic windows in a request log."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.arrays import let_binding
from hitwatch.functions.clock import HOUR, format_log_time, to_epoch_second, time_bucket
from hitwatch.functions.requests import total
from hitwatch.operators.ordering import top_k
from hitwatch.operators.rankings import rank_hosts_and_resources
from hitwatch.operators.windows import (
    get_first_request_time,
    compute_forward_window_steps,
    count_hits_per_second,
    add_trailing_sums,
)


def busiest_windows(log: DataFrame, seconds: int = HOUR, k: int = 10) -> DataFrame:
    """Return the top `k` windows `[t, t + seconds)` by request count: `rank, time_label, hits`.

    A window may start at any second from the first request onward, and results may overlap. Labels use
    the UTC offset of the first request, and ties are broken by label in lexicographic order.
    """
    per_second_df = count_hits_per_second(log)
    earliest_df = log.filter(F.col("ts") == get_first_request_time(per_second_df))
    return get_top_window_starts(
        compute_forward_window_steps(per_second_df, seconds),
        earliest_df.agg(F.min_by("tz", "seq")).scalar(),
        k,
    )


def get_top_window_starts(steps_df: DataFrame, utc_offset: Column, k: int) -> DataFrame:
    """Build the `busiest_windows` result from `compute_forward_window_steps` output, labelled with `utc_offset`."""
    # Labels increase within a step, so the top k starts are among the first k starts of the top k steps.
    top_steps_df = steps_df.orderBy(F.desc("hits"), format_log_time("start")).limit(k)
    starts_df = top_steps_df.selectExpr(
        f"explode(sequence(start, least(stop - 1, start + {k}))) AS sec", "hits"
    )
    labelled_df = starts_df.select(
        F.concat_ws(" ", format_log_time("sec"), utc_offset).alias("time_label"), "hits"
    )
    return top_k(labelled_df, "hits", "time_label", k)


def busiest_trailing_windows(
    log: DataFrame, seconds: int = HOUR, k: int = 10
) -> DataFrame:
    """Return the top `k` trailing windows `(t - seconds, t]` by request count: `rank, time_label, hits`.

    One window ends at each second that has a request, and it takes the label of that second's last request.
    """
    return _get_top_trailing_windows(log, F.count("*"), "hits", seconds, k)


def top_bandwidth_windows(
    log: DataFrame, seconds: int = HOUR, k: int = 10
) -> DataFrame:
    """Like `busiest_trailing_windows`, but ranked by bytes sent: `rank, time_label, total_bytes`."""
    return _get_top_trailing_windows(log, total("bytes"), "total_bytes", seconds, k)


def _get_top_trailing_windows(
    log: DataFrame, agg_expr: Column, metric_col: str, seconds: int, k: int
) -> DataFrame:
    # Grouping by the label allows a hash aggregate. Selecting the label with an aggregate function would sort the log.
    per_label_df = log.groupBy(to_epoch_second().alias("sec"), "time_label").agg(
        agg_expr.alias("amount"), F.max("seq").alias("seq")
    )
    last_label = F.max_by("time_label", "seq").alias("time_label")
    per_second_df = per_label_df.groupBy("sec").agg(
        F.sum("amount").alias("amount"), last_label
    )
    windows_df = add_trailing_sums(per_second_df, "amount", {metric_col: seconds})
    return top_k(
        windows_df.select("time_label", metric_col), metric_col, "time_label", k
    )


def busiest_requests(log: DataFrame, seconds: int = HOUR, k: int = 10) -> DataFrame:
    """Return the top `k` requests by rolling request count up to each one: `rank, time_label, seq, hits`.

    Unlike in `busiest_trailing_windows`, the same second can appear multiple times.
    """
    # Within a second the rolling count grows by one per request, so only the last k can be in the top k.
    rank_from_end = F.row_number().over(
        Window.partitionBy("sec").orderBy(F.desc("seq"))
    )
    requests_df = log.select(to_epoch_second().alias("sec"), "seq", "time_label")
    candidates_df = requests_df.withColumn("from_end", rank_from_end).filter(
        F.col("from_end") <= k
    )
    totals_df = add_trailing_sums(
        count_hits_per_second(log), "hits", {"total": seconds}
    )
    rolling_df = candidates_df.join(totals_df, "sec").selectExpr(
        "time_label", "seq", "total - from_end + 1 AS hits"
    )
    return top_k(rolling_df, "hits", ["time_label", "seq"], k)


def find_busiest_disjoint_windows(
    log: DataFrame, seconds: int = HOUR, k: int = 10
) -> DataFrame:
    """Greedily select the `k` busiest non-overlapping windows: `rank, window_start, hits`.

    Ties are broken by earliest start. Each selection depends on the previous ones, so the final stage is
    sequential, but it processes at most `3 * k * seconds` steps regardless of log size. The result is
    exact: with steps grouped into buckets of one window length, a selected window excludes starts in at
    most three buckets, so every result lies in one of the `3 * k` buckets with the highest peaks.
    """
    step = F.struct(F.negative("hits").alias("descending"), "start", "stop", "hits")
    steps_df = compute_forward_window_steps(count_hits_per_second(log), seconds)
    buckets_df = steps_df.groupBy(time_bucket("start", seconds)).agg(
        F.collect_list(step).alias("steps")
    )
    top_buckets_df = (
        buckets_df.withColumn("peak", F.array_min("steps")).orderBy("peak").limit(3 * k)
    )

    def select_window(selected: Column, step: Column) -> Column:
        def find_overlaps(start: Column) -> Column:
            return F.filter(
                selected["start"],
                lambda other_start: F.abs(other_start - start) < seconds,
            )

        def append_if_disjoint(start: Column) -> Column:
            is_eligible = (start < step["stop"]) & (F.size(find_overlaps(start)) == 0)
            window = F.struct(start.alias("start"), step["hits"].alias("hits"))
            return F.when(is_eligible, F.array_append(selected, window)).otherwise(
                selected
            )

        candidate_start = F.coalesce(
            F.array_max(find_overlaps(step["start"])) + seconds, step["start"]
        )
        return F.when(
            F.size(selected) < k, let_binding(candidate_start, append_if_disjoint)
        ).otherwise(selected)

    sorted_steps = F.sort_array(F.flatten(F.collect_list("steps")))
    empty_selection = F.array().cast("array<struct<start: bigint, hits: bigint>>")
    selected_df = top_buckets_df.agg(
        F.posexplode(F.aggregate(sorted_steps, empty_selection, select_window))
    )
    return selected_df.selectExpr(
        "pos + 1 AS rank", "timestamp_seconds(col.start) AS window_start", "col.hits"
    )


def rank_peak_window_hosts_and_resources(
    log: DataFrame, seconds: int = HOUR, num_windows: int = 10, k: int = 10
) -> DataFrame:
    """Rank the top hosts and resources in each disjoint peak window: `window_start, report, rank, item, amount`.

    The few window starts are collected into a predicate on `ts`, so the second scan skips the rest of the log.
    """
    peak_starts = (
        find_busiest_disjoint_windows(log, seconds, num_windows)
        .select(to_epoch_second("window_start"))
        .collect()
    )
    ts = F.col("ts")
    bounds = [
        [F.timestamp_seconds(F.lit(sec)) for sec in (start, start + seconds)]
        for (start,) in peak_starts
    ]
    in_peak_window = reduce(
        or_, ((ts >= start) & (ts < stop) for start, stop in bounds), F.lit(False)
    )
    preceding_starts = F.array(
        *(F.when(ts >= start, start) for start, _ in bounds)
    ).cast("array<timestamp>")
    return rank_hosts_and_resources(
        log.filter(in_peak_window).withColumn(
            "window_start", F.array_max(preceding_starts)
        ),
        ["window_start"],
        k,
    )
