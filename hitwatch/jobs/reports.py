"""Generate text reports from a raw log. Lines are parsed once, then the reports are written concurrently.

Each job overwrites its previous output and writes unparseable lines to a rejects table.
Top-10 rankings are single files; the other reports are directories of part files.
Blocked requests still count in every other report.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch.functions.clock import format_iso_time, to_epoch_second
from hitwatch.functions.encoding import LOG_ENCODING
from hitwatch.operators.bursts import burst_blocked_requests
from hitwatch.operators.hourly import get_top_bandwidth_hours
from hitwatch.operators.ingest import (
    select_valid_requests,
    assign_seq_by_file_order,
    parse_collected_lines,
    parse_lines,
    select_rejected_lines,
)
from hitwatch.operators.lockouts import DEFAULT_POLICY, Policy, blocked_requests
from hitwatch.operators.peaks import (
    busiest_requests,
    busiest_trailing_windows,
    busiest_windows,
    top_bandwidth_windows,
)
from hitwatch.operators.rankings import (
    rank_resources_by_bandwidth,
    top_hosts,
    top_resources,
    top_resources_by_hits,
)
from hitwatch.session import run_concurrently
from hitwatch.sources import folders
from hitwatch.sources.reports import (
    check_ranking_path,
    read_reports,
    write_ranking_file,
    write_raw_lines,
    write_report,
)
from hitwatch.sources.tables import materialize, overwrite_table, read_table
from hitwatch.sources.text import read_log_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A report definition: a function that writes it from a request log, and one that validates the output path first."""

    write: Callable[[DataFrame, str], None]
    check: Callable[[SparkSession, str], None] = folders.check_replaceable


def _make_ranking_report(
    rank_fn: Callable[[DataFrame], DataFrame], *columns: str
) -> Report:
    return Report(
        lambda log, path: write_ranking_file(rank_fn(log), path, columns),
        check_ranking_path,
    )


def _make_raw_lines_report(
    select_fn: Callable[[DataFrame], DataFrame], *sort_columns: str
) -> Report:
    return Report(
        lambda log, path: write_raw_lines(select_fn(log), path, order=sort_columns)
    )


def _top_clock_hours(log: DataFrame) -> DataFrame:
    return get_top_bandwidth_hours(log).withColumn(
        "hour", format_iso_time(to_epoch_second("hour_start"))
    )


def _write_full_ranking(log: DataFrame, path: str) -> None:
    write_report(rank_resources_by_bandwidth(log), path, ["resource", "total_bytes"])


def _build_report_set(
    hours: Callable[[DataFrame], DataFrame], blocked: Report
) -> dict[str, Report]:
    return {
        "hosts": _make_ranking_report(top_hosts, "host", "hits"),
        "resources": _make_ranking_report(top_resources, "resource"),
        "hours": _make_ranking_report(hours, "time_label", "hits"),
        "blocked": blocked,
    }


def _build_standard_reports(policy: Policy) -> dict[str, Report]:
    return _build_report_set(
        busiest_windows,
        _make_raw_lines_report(partial(blocked_requests, policy=policy), "ts", "seq"),
    )


BANDWIDTH_REPORTS = {
    "clock_hours": _make_ranking_report(_top_clock_hours, "hour", "total_bytes"),
    "windows": _make_ranking_report(top_bandwidth_windows, "time_label", "total_bytes"),
    "resource_hits": _make_ranking_report(top_resources_by_hits, "resource", "hits"),
    "resource_bytes": Report(_write_full_ranking),
}


def get_report_paths(
    out_dir: str, names: Iterable[str] = ("hosts", "resources", "hours", "blocked")
) -> dict[str, str]:
    """Return the output path of each report: `{name: <out_dir>/<name>.txt}`."""
    return {name: f"{out_dir}/{name}.txt" for name in names}


def run_reports(
    spark: SparkSession,
    log_path: str,
    hosts: str,
    hours: str,
    resources: str,
    blocked: str,
    rejects: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    encoding: str = LOG_ENCODING,
) -> DataFrame:
    """Write the four standard reports for the log files at `log_path`, each to its own path.

    * `hosts`: the ten most active hosts, as `host,hits`
    * `hours`: the ten busiest 60-minute windows, as `start,hits`
    * `resources`: the ten resources that use the most bandwidth
    * `blocked`: the lines that the login lockout would have blocked, in time order

    `rejects` defaults to a directory named `rejects` next to `blocked`. Returns the
    written lines: `report, position, line`.
    """
    paths = {"hosts": hosts, "resources": resources, "hours": hours, "blocked": blocked}
    rejects = rejects or posixpath.join(
        posixpath.dirname(blocked.rstrip("/")), "rejects"
    )
    return _write_reports_from_files(
        spark, log_path, encoding, _build_standard_reports(policy), paths, rejects
    )


def publish_report_files(
    spark: SparkSession,
    access_log: str,
    hosts: str,
    hours: str,
    resources: str,
    blocked: str,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the same reports as `run_reports` from the request table stored at `access_log`.

    Returns one row per output: `report, plain_file, lines, size_bytes, content`. `content` is null for a directory.
    """
    reports = _build_standard_reports(policy)
    paths = {"hosts": hosts, "resources": resources, "hours": hours, "blocked": blocked}
    folders.validate_no_path_overlap(spark, [access_log], paths.values())
    check_report_paths(spark, reports, paths)
    write_reports(read_table(spark, access_log, "access_log"), reports, paths)

    def summarize_output(name: str) -> tuple:
        if folders.is_folder(spark, paths[name]):
            lines_df = spark.read.text(folders.literal(paths[name]), lineSep="\n")
            files_df = spark.read.format("binaryFile").load(
                folders.literal(paths[name])
            )
            return (
                f"{name}.txt",
                False,
                lines_df.count(),
                files_df.agg(F.sum("length")).first()[0] or 0,
                None,
            )
        text = folders.read_small_file(spark, paths[name])
        return f"{name}.txt", True, text.count("\n"), len(text.encode()), text

    schema = "report string, plain_file boolean, lines bigint, size_bytes bigint, content string"
    return spark.createDataFrame(list(map(summarize_output, paths)), schema)


def run_trailing_reports(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    encoding: str = LOG_ENCODING,
) -> DataFrame:
    """Like `run_reports`, but uses trailing windows that end at a request, and the site-wide burst rule."""
    blocked = _make_raw_lines_report(
        partial(burst_blocked_requests, policy=policy), "ts", "raw"
    )
    reports = _build_report_set(busiest_trailing_windows, blocked)
    return _write_reports_from_files(
        spark,
        log_path,
        encoding,
        reports,
        get_report_paths(out_dir),
        f"{out_dir}/rejects",
    )


def run_variant_reports(
    spark: SparkSession,
    log_path: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    encoding: str = LOG_ENCODING,
) -> DataFrame:
    """Like `run_trailing_reports`, but ranks individual requests by the traffic in their trailing hour.

    Blocked lines are left unsorted, so their `position` is null.
    """
    reports = _build_report_set(
        busiest_requests,
        _make_raw_lines_report(partial(burst_blocked_requests, policy=policy)),
    )
    written_df = _write_reports_from_files(
        spark,
        log_path,
        encoding,
        reports,
        get_report_paths(out_dir),
        f"{out_dir}/rejects",
    )
    return written_df.selectExpr(
        "report", "if(report = 'blocked', NULL, position) AS position", "line"
    )


def run_bandwidth_reports(collected_df: DataFrame, out_dir: str) -> DataFrame:
    """Write the `BANDWIDTH_REPORTS` for collected `line_id, raw` rows, formatted as `item,amount` lines.

    Returns the written lines: `report, position, item, amount`.
    """
    paths = get_report_paths(out_dir, BANDWIDTH_REPORTS)
    check_report_paths(collected_df.sparkSession, BANDWIDTH_REPORTS, paths)
    parsed_df = materialize(
        parse_collected_lines(collected_df, "ts", "time_label", "resource", "bytes")
    )
    written_df = _write_reports_from_lines(
        parsed_df, BANDWIDTH_REPORTS, paths, f"{out_dir}/rejects"
    )
    return written_df.selectExpr(
        "report",
        "position",
        "regexp_extract(line, '(?s)(.*),') AS item",
        "bigint(substring_index(line, ',', -1)) AS amount",
    )


def check_report_paths(
    spark: SparkSession, reports: Mapping[str, Report], paths: Mapping[str, str]
) -> None:
    """Fail fast if any output path contains unrelated data."""
    for name, report in reports.items():
        report.check(spark, paths[name])


def write_reports(
    log: DataFrame, reports: Mapping[str, Report], paths: Mapping[str, str]
) -> None:
    """Write multiple reports concurrently from a materialized request log."""
    run_concurrently(
        log.sparkSession,
        *(partial(report.write, log, paths[name]) for name, report in reports.items()),
    )


def _write_reports_from_files(
    spark: SparkSession,
    log_path: str,
    encoding: str,
    reports: Mapping[str, Report],
    paths: Mapping[str, str],
    rejects: str,
) -> DataFrame:
    folders.validate_no_path_overlap(spark, [log_path], [*paths.values(), rejects])
    folders.check_replaceable(spark, rejects)
    check_report_paths(spark, reports, paths)
    parsed_df = assign_seq_by_file_order(
        read_log_lines(spark, log_path, encoding, stored_as=parse_lines)
    )
    return _write_reports_from_lines(parsed_df, reports, paths, rejects)


def _write_reports_from_lines(
    parsed_df: DataFrame,
    reports: Mapping[str, Report],
    paths: Mapping[str, str],
    rejects: str,
) -> DataFrame:
    spark = parsed_df.sparkSession
    write_rejects = partial(overwrite_table, select_rejected_lines(parsed_df), rejects)
    run_concurrently(
        spark,
        partial(write_reports, select_valid_requests(parsed_df), reports, paths),
        write_rejects,
    )
    if logger.isEnabledFor(logging.INFO):
        line_count, rejected_count = parsed_df.selectExpr(
            "count(*)", "count(reason)"
        ).first()
        logger.info(
            "Read %d lines. The %d that could not be parsed are in %s",
            line_count,
            rejected_count,
            rejects,
        )
    return read_reports(spark, paths)
