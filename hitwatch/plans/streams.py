"""Plans that replay stored tables through the streaming jobs.

Each table is replayed in several batches, with the job stopped and restarted between them. Each plan
returns its job's final stored output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitwatch.jobs.reports import get_report_paths
from hitwatch.sources.deliveries import get_latest_deliveries, write_log_files
from hitwatch.sources.feeds import split_by_arrival, replay
from hitwatch.sources.folders import new_scratch_path
from hitwatch.sources.reports import read_reports
from hitwatch.sources.tables import load_log, load_table
from hitwatch.streaming import bans, ingest, lockouts, reports, totals

NUM_REPLAY_BATCHES = 3


def stream_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream log files from a landing directory, and write their requests partitioned by day."""
    landing_dir = new_scratch_path(spark, "landing")
    out_dir = new_scratch_path(spark, "stream")
    files_df = get_latest_deliveries(load_table(spark, data_dir, "log_files"))
    for batch_df in split_by_arrival(files_df, "file_id", NUM_REPLAY_BATCHES):
        write_log_files(batch_df, landing_dir)
        ingest.stream_access_log(spark, landing_dir, out_dir).awaitTermination()
    return ingest.read_streamed_requests(spark, out_dir)


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the four standard reports as the collected lines arrive."""
    lines_df = load_table(spark, data_dir, "log_lines").select("line_id", "raw")
    return read_reports(
        spark, get_report_paths(_replay(reports.stream_reports, lines_df, "line_id"))
    )


def stream_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten hosts by request count after each micro-batch."""
    out_dir = _replay(
        totals.stream_top_hosts, load_log(spark, data_dir).select("seq", "host")
    )
    return totals.get_ranking_snapshots(
        spark, out_dir, totals.HOST_RANKING_SCHEMA
    ).read()


def stream_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top ten resources by total bytes sent after each micro-batch."""
    out_dir = _replay(
        totals.stream_top_resources,
        load_log(spark, data_dir).select("seq", "resource", "bytes"),
    )
    return totals.get_ranking_snapshots(
        spark, out_dir, totals.RESOURCE_RANKING_SCHEMA
    ).read()


def stream_busiest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ten busiest one-hour windows, sliding by one second, after each micro-batch."""
    out_dir = _replay(
        totals.stream_busiest_windows,
        load_log(spark, data_dir).select("seq", "ts", "tz"),
    )
    return totals.get_ranking_snapshots(
        spark, out_dir, totals.WINDOW_RANKING_SCHEMA
    ).read()


def stream_hourly_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of request counts and bytes per clock hour, updated for late-arriving rows."""
    out_dir = _replay(
        totals.stream_hourly_totals,
        load_log(spark, data_dir).select("seq", "ts", "bytes"),
    )
    return totals.stored_hourly_totals(spark, out_dir)


def stream_blocked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a log of the requests blocked by the lockout rule, corrected for late-arriving logins."""
    requests_df = load_log(spark, data_dir).select(
        "seq", "host", "ts", "resource", "status", "raw"
    )
    return lockouts.BlockedRequestLog(
        spark, _replay(lockouts.stream_blocked_requests, requests_df)
    ).current()


def stream_lockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as each lockout is detected. Alerts are never updated or retracted."""
    requests_df = load_log(spark, data_dir).select(
        "seq", "host", "ts", "resource", "status"
    )
    return lockouts.read_alerts(
        spark, _replay(lockouts.stream_lockout_alerts, requests_df)
    ).drop("batch")


def stream_banned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a log of the incoming requests that match a ban."""
    job = partial(
        bans.stream_banned_requests, bans=load_table(spark, data_dir, "host_bans")
    )
    out_dir = _replay(job, load_log(spark, data_dir).select("seq", "host", "ts", "raw"))
    return bans.read_banned_requests(spark, out_dir)


def _replay(
    job: Callable[..., StreamingQuery], table: DataFrame, arrival_col: str = "seq"
) -> str:
    """Replay all of `table` through `job`, and return the job's output directory."""
    feed_dir, out_dir = (
        new_scratch_path(table.sparkSession, purpose) for purpose in ("feed", "stream")
    )
    replay(
        table, arrival_col, feed_dir, partial(job, out_dir=out_dir), NUM_REPLAY_BATCHES
    )
    return out_dir
