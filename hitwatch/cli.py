"""Command-line interface. Each function in `COMMANDS` is a subcommand whose parameters define its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hitwatch import schemas
from hitwatch.functions.encoding import ENCODINGS, LOG_ENCODING
from hitwatch.jobs import (
    ban_list,
    daily_reports,
    file_load,
    host_sketches,
    host_totals,
    request_store,
    text_logs,
    watch_list,
)
from hitwatch.jobs import reports as report_jobs
from hitwatch.jobs.ingest import store_access_log
from hitwatch.models import abuse
from hitwatch.operators.lockouts import DEFAULT_POLICY, Policy
from hitwatch.plans.catalog import get_builtin_queries
from hitwatch.session import build_session
from hitwatch.sources.feeds import read_feed
from hitwatch.sources.folders import validate_no_path_overlap, scratch_scope
from hitwatch.sources.reports import write_raw_lines_by_day
from hitwatch.sources.tables import overwrite_table, read_table
from hitwatch.streaming import bans, lockouts, totals
from hitwatch.streaming import reports as live_reports
from hitwatch.streaming.ingest import stream_access_log

TRAFFIC_STREAMS = {
    "top-hosts": totals.stream_top_hosts,
    "top-resources": totals.stream_top_resources,
    "busiest-windows": totals.stream_busiest_windows,
    "hourly-totals": totals.stream_hourly_totals,
}
LOCKOUT_STREAMS = {
    "alerts": lockouts.stream_lockout_alerts,
    "blocked": lockouts.stream_blocked_requests,
}


def reports(
    spark: SparkSession,
    log: str,
    hosts: str,
    hours: str,
    resources: str,
    blocked: str,
    rejects: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    encoding: str = LOG_ENCODING,
) -> None:
    """Write the four standard reports for a log file or a directory of log files."""
    report_jobs.run_reports(
        spark, log, hosts, hours, resources, blocked, rejects, policy, encoding
    )


def trailing_reports(
    spark: SparkSession,
    log: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    encoding: str = LOG_ENCODING,
) -> None:
    """Write the four reports using trailing windows and the site-wide burst rule."""
    report_jobs.run_trailing_reports(spark, log, out_dir, policy, encoding)


def variant_reports(
    spark: SparkSession,
    log: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    encoding: str = LOG_ENCODING,
) -> None:
    """Write the four reports with individual requests ranked by load and blocked lines left unsorted."""
    report_jobs.run_variant_reports(spark, log, out_dir, policy, encoding)


def bandwidth_reports(spark: SparkSession, log_lines: str, out_dir: str) -> None:
    """Write the four bandwidth reports from collected log lines."""
    report_jobs.run_bandwidth_reports(
        read_table(spark, log_lines, "log_lines"), out_dir
    )


def publish_reports(
    spark: SparkSession,
    access_log: str,
    hosts: str,
    hours: str,
    resources: str,
    blocked: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Write the four standard reports from a request table."""
    report_jobs.publish_report_files(
        spark, access_log, hosts, hours, resources, blocked, policy
    )


def ingest_text(
    spark: SparkSession, log: str, out_dir: str, encoding: str = LOG_ENCODING
) -> None:
    """Ingest text logs into a request table in the output directory, for use by `query` and the other commands."""
    text_logs.store_text_logs(spark, log, out_dir, encoding)


def analyse_text(
    spark: SparkSession, log: str, out_dir: str, encoding: str = LOG_ENCODING
) -> None:
    """Run `ingest-text` and write the four bandwidth reports to the same directory."""
    text_logs.analyse_text_logs(spark, log, out_dir, encoding)


def append_requests(spark: SparkSession, access_log: str, store: str) -> None:
    """Append a request table to a request store."""
    request_store.append_requests(_read_access_log(spark, access_log), store)


def maintain_store(spark: SparkSession, store: str, cut_off: datetime) -> None:
    """Roll up a request store's old requests into daily totals and compact its small files."""
    request_store.maintain_store(
        spark, store, cut_off.replace(tzinfo=cut_off.tzinfo or timezone.utc)
    )


def review_hosts(
    spark: SparkSession,
    access_log: str,
    host_bans: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Write the watch list of suspicious hosts, with their log lines as evidence."""
    manual_bans = read_table(spark, host_bans, "host_bans")
    watch_list.build_watch_list(
        _read_access_log(spark, access_log), manual_bans, out_dir, policy
    )


def ingest(spark: SparkSession, log_lines: str, store: str) -> None:
    """Parse collected log lines into a request table partitioned by day, and quarantine malformed lines."""
    store_access_log(read_table(spark, log_lines, "log_lines"), store)


def load_files(spark: SparkSession, log_files: str, store: str) -> None:
    """Incrementally load delivered files that no previous run has processed."""
    file_load.load_deliveries(read_table(spark, log_files, "log_files"), store)


def merge_totals(
    spark: SparkSession, log_lines: str, store: str, start_from: str | None = None
) -> None:
    """Merge collected log lines into the per-host totals. A new store can be initialized from a request table."""
    if start_from:
        host_totals.init_host_totals(_read_access_log(spark, start_from), store)
    host_totals.merge_host_totals(read_table(spark, log_lines, "log_lines"), store)


def refresh_daily(spark: SparkSession, log_lines: str, store: str) -> None:
    """Incrementally refresh the daily rankings from collected log lines."""
    daily_reports.refresh_daily_reports(
        read_table(spark, log_lines, "log_lines"), store
    )


def export(spark: SparkSession, access_log: str, out_dir: str) -> None:
    """Export a request table as sorted text, partitioned by day."""
    write_raw_lines_by_day(_read_access_log(spark, access_log), out_dir)


def merge_bans(
    spark: SparkSession,
    access_log: str,
    host_bans: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
) -> None:
    """Merge detected lockouts and manual bans into one list."""
    ban_list.store_ban_list(
        _read_access_log(spark, access_log),
        read_table(spark, host_bans, "host_bans"),
        out_dir,
        policy,
    )


def sketch_hosts(spark: SparkSession, access_log: str, out: str) -> None:
    """Write a cardinality sketch of the distinct hosts in each hour."""
    host_sketches.store_host_sketches(_read_access_log(spark, access_log), out)


def train_abuse_model(
    spark: SparkSession, access_log: str, host_labels: str, model: str, out: str
) -> None:
    """Train and save the abusive-host classifier, and write its scores alongside the labels."""
    labels = read_table(spark, host_labels, "host_labels")
    overwrite_table(
        abuse.classify_abusive_hosts(
            _read_access_log(spark, access_log), labels, model
        ),
        out,
    )


def score_hosts(spark: SparkSession, access_log: str, model: str, out: str) -> None:
    """Score the hosts in a new log with a saved classifier."""
    overwrite_table(
        abuse.score_hosts(
            abuse.build_host_features(_read_access_log(spark, access_log)), model
        ),
        out,
    )


def query(
    spark: SparkSession, name: str, data_dir: str, out: str | None = None
) -> None:
    """Run a built-in query on a directory of tables. Write the result as Parquet, or show its first rows."""
    validate_no_path_overlap(
        spark,
        [f"{data_dir}/{table}.parquet" for table in schemas.TABLES],
        [out] if out else [],
    )
    result = get_builtin_queries()[name](spark, data_dir)
    if out:
        overwrite_table(result, out)
    else:
        result.show(truncate=100)


def watch_files(
    spark: SparkSession,
    folder: str,
    out_dir: str,
    encoding: str = LOG_ENCODING,
    every: str | None = None,
) -> None:
    """Ingest log files as they arrive in a directory."""
    stream_access_log(
        spark, folder, out_dir, every, encoding=encoding
    ).awaitTermination()


def watch_lines(
    spark: SparkSession,
    feed: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> None:
    """Update the four standard reports from a stream of collected log lines."""
    lines = read_feed(spark, feed, schemas.TABLES["log_lines"])
    live_reports.stream_reports(lines, out_dir, policy, every).awaitTermination()


def watch_traffic(
    spark: SparkSession, figure: str, feed: str, out_dir: str, every: str | None = None
) -> None:
    """Update a ranking or the hourly totals from a stream of parsed requests."""
    TRAFFIC_STREAMS[figure](
        read_feed(spark, feed, schemas.ACCESS_LOG), out_dir, every=every
    ).awaitTermination()


def watch_logins(
    spark: SparkSession,
    output: str,
    feed: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> None:
    """Apply the lockout policy to a stream of parsed requests."""
    LOCKOUT_STREAMS[output](
        read_feed(spark, feed, schemas.ACCESS_LOG), out_dir, policy, every
    ).awaitTermination()


def watch_bans(
    spark: SparkSession,
    feed: str,
    host_bans: str,
    out_dir: str,
    every: str | None = None,
) -> None:
    """Log streamed requests that fall within a ban period."""
    requests = read_feed(spark, feed, schemas.ACCESS_LOG)
    ban_periods = read_table(spark, host_bans, "host_bans")
    bans.stream_banned_requests(
        requests, ban_periods, out_dir, every
    ).awaitTermination()


COMMANDS = (
    *(reports, trailing_reports, variant_reports, bandwidth_reports, publish_reports),
    *(ingest_text, analyse_text, append_requests, maintain_store, review_hosts),
    *(
        ingest,
        load_files,
        merge_totals,
        refresh_daily,
        export,
        merge_bans,
        sketch_hosts,
    ),
    *(train_abuse_model, score_hosts, query),
    *(watch_files, watch_lines, watch_traffic, watch_logins, watch_bans),
)

# Parameters that hold a command's input paths, and those that hold output paths it may overwrite.
_INPUTS = ("log", "folder", "feed", "start_from", *schemas.TABLES)
_OUTPUTS = (
    "out",
    "out_dir",
    "store",
    "model",
    "hosts",
    "hours",
    "resources",
    "blocked",
    "rejects",
)

# Extra `add_argument` options, keyed by parameter name.
_ARGUMENTS = {
    "log": {"help": "a text file, a folder or a glob pattern"},
    "feed": {"help": "a folder into which Parquet files keep arriving"},
    "every": {
        "help": "keep running with a batch this often, such as '30 seconds'; by default, catch up and end"
    },
    "policy": {
        "type": Policy.parse,
        "help": "attempts, within seconds and block seconds; by default 3,20,300",
    },
    "cut_off": {
        "type": datetime.fromisoformat,
        "help": "a time such as 2025-06-02, by default in UTC",
    },
    "encoding": {"choices": ENCODINGS},
    "figure": {"choices": list(TRAFFIC_STREAMS)},
    "output": {"choices": list(LOCKOUT_STREAMS)},
    "name": {
        "choices": list(get_builtin_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    **{
        table: {"help": f"a Parquet table of {columns}"}
        for table, columns in schemas.TABLES.items()
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the selected `command` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="hitwatch", description="Analyse web access logs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            options = _ARGUMENTS.get(name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **options)
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}", default=parameter.default, **options
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, then clean up its intermediate tables."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("hitwatch").setLevel(logging.INFO)
    spark = build_session()
    validate_no_path_overlap(
        spark,
        *(
            [args[name] for name in names if args.get(name)]
            for names in (_INPUTS, _OUTPUTS)
        ),
    )
    with scratch_scope(spark):
        args.pop("command")(spark, **args)


def _read_access_log(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "access_log")
