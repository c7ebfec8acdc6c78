"""Visitor behavior: sessionization, page transitions and returning visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import to_utc_date, to_epoch_second, time_bucket
from hitwatch.functions.requests import is_page_view, total
from hitwatch.operators.graphs import page_rank
from hitwatch.operators.joins import join_aggregates
from hitwatch.operators.slices import SlicedWindow
from hitwatch.sources.tables import materialize

# A session ends when the host is inactive for more than this many seconds.
SESSION_GAP_SECONDS = 1800


def get_session_slot(gap: int) -> Column:
    """Return a request's `slot`, a time bucket too short to contain a session-ending gap."""
    return time_bucket(to_epoch_second(), gap + 1).alias("slot")


def sessionize_slots(log: DataFrame, gap: int, *extra_aggs: Column) -> DataFrame:
    """Assign a `session_no` to each `host, slot` with requests, and compute `extra_aggs` per slot.

    Slots are aggregated before the shuffle, so with the default gap the window sees at most 48 rows
    per host per day, even for a proxy.
    """
    time_bounds = F.min(to_epoch_second()).alias("first_sec"), F.max(
        to_epoch_second()
    ).alias("last_sec")
    slots = log.groupBy("host", get_session_slot(gap)).agg(*time_bounds, *extra_aggs)
    host_window = Window.partitionBy("host").orderBy("slot")
    is_new_session = F.coalesce(
        F.col("first_sec") - F.lag("last_sec").over(host_window) > gap, F.lit(True)
    )
    return slots.withColumn("opens", is_new_session).withColumn(
        "session_no", F.count_if("opens").over(host_window)
    )


def build_host_sessions(log: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Build each host's sessions, numbered from 1. More than `gap` seconds of inactivity starts a new session.

    Returns `host, session_no, start_ts, end_ts, hits, total_bytes, entry_resource, exit_resource`.
    """
    request = F.struct("ts", "seq", "resource")
    first_last_aggs = F.min(request).alias("first"), F.max(request).alias("last")
    return (
        sessionize_slots(
            log,
            gap,
            *first_last_aggs,
            F.count("*").alias("hits"),
            F.sum("bytes").alias("bytes"),
        )
        .groupBy("host", "session_no")
        .agg(
            F.min("first.ts").alias("start_ts"),
            F.max("last.ts").alias("end_ts"),
            F.sum("hits").alias("hits"),
            total("bytes").alias("total_bytes"),
            F.min_by("first.resource", "slot").alias("entry_resource"),
            F.max_by("last.resource", "slot").alias("exit_resource"),
        )
    )


def count_page_transitions(log: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Count pairs of consecutive page views by a host within `gap` seconds: `from_page, to_page, moves`."""
    requests = log.withColumn("sec", to_epoch_second())
    page_views = requests.filter(is_page_view()).select(
        "host", "sec", "seq", "resource"
    )
    # Fit on all requests to avoid reading `resource`; the slices are small enough for the page views too.
    window = SlicedWindow.fit(requests, ["host"], ["sec", "seq"])
    prev_view = F.col("before")
    return (
        window.previous(page_views, F.struct("sec", "resource"), ["before"])
        .filter(F.col("sec") - prev_view["sec"] <= gap)
        .groupBy(
            prev_view["resource"].alias("from_page"), F.col("resource").alias("to_page")
        )
        .agg(F.count("*").alias("moves"))
    )


def compute_transition_probabilities(
    log: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return `count_page_transitions` with each row's `share` of all transitions from its source page."""
    counts = materialize(count_page_transitions(log, gap))
    page_totals = counts.groupBy("from_page").agg(F.sum("moves").alias("departures"))
    return join_aggregates(counts, page_totals, "from_page").selectExpr(
        *counts.columns, "moves / departures AS share"
    )


def compute_page_importance(
    log: DataFrame, gap: int = SESSION_GAP_SECONDS, damping: float = 0.85
) -> DataFrame:
    """Compute each page's PageRank, using page transitions as weighted edges: `page, score`."""
    edges = compute_transition_probabilities(log, gap).selectExpr(
        "from_page AS source", "to_page AS target", "share"
    )
    return page_rank(edges, damping).withColumnRenamed("node", "page")


def count_daily_visitors(log: DataFrame) -> DataFrame:
    """Count exact distinct hosts for each day with requests: `day, hosts, new_hosts, returning_hosts, week_hosts`.

    `week_hosts` covers the current day and the six preceding days.
    """
    window = Window.partitionBy("host").orderBy("visit")
    host_days = log.select("host", to_utc_date().alias("visit")).distinct()
    # A visit counts for seven days, or only until the host's next visit to avoid double counting.
    last_day = F.least(
        F.date_add("visit", 6), F.date_sub(F.lead("visit").over(window), 1)
    )
    intervals = host_days.select(
        "visit",
        F.lag("visit").over(window).isNull().alias("new"),
        last_day.alias("last"),
    )
    is_visit_day = F.col("day") == F.col("visit")
    is_new = F.col("new")
    return (
        intervals.selectExpr(
            "*", "explode(sequence(0, datediff(last, visit))) AS ahead"
        )
        .withColumn("day", F.date_add("visit", "ahead"))
        .groupBy("day")
        .agg(
            F.count_if(is_visit_day).alias("hosts"),
            F.count_if(is_visit_day & is_new).alias("new_hosts"),
            F.count_if(is_visit_day & ~is_new).alias("returning_hosts"),
            F.count("*").alias("week_hosts"),
        )
        .filter("hosts > 0")
    )
