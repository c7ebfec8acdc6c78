"""The four standard reports, updated incrementally from a single stream of raw log lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwatch import schemas
from hitwatch.functions.clock import HOUR, format_iso_hour, to_epoch_second, time_bucket
from hitwatch.jobs.reports import get_report_paths
from hitwatch.operators.ingest import (
    select_valid_requests,
    deduplicate_collected_lines,
    parse_lines,
    select_rejected_lines,
)
from hitwatch.operators.lockouts import DEFAULT_POLICY, Policy
from hitwatch.operators.rankings import sum_bytes_by, count_hits_by
from hitwatch.session import run_concurrently
from hitwatch.sources.reports import overwrite_raw_line_hours, write_ranking_file
from hitwatch.sources.tables import materialize, materialize_with_metrics
from hitwatch.streaming.batches import (
    MINUTES_PER_HOUR,
    BatchLog,
    collect_distinct_minutes,
    for_each_batch,
)
from hitwatch.streaming.leaders import update_running_top_k, update_busiest_windows
from hitwatch.streaming.lockouts import BlockedRequestLog


def stream_reports(
    feed: DataFrame,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    every: str | None = None,
) -> StreamingQuery:
    """Refresh the reports of `run_reports` in `out_dir` after each batch of `line_id, raw` lines.

    Lines are deduplicated by `line_id` across all batches, and late data is never dropped. Lines that
    cannot be parsed are available through `read_quarantined_lines`. The blocked report is partitioned
    by hour, so a batch rewrites only the affected hours.
    """
    paths = get_report_paths(out_dir)
    state_dir = f"{out_dir}/state"

    def refresh_reports(lines_df: DataFrame, batch_id: int) -> None:
        blocked_log = BlockedRequestLog(lines_df.sparkSession, state_dir, policy)
        parsed_df, metrics = materialize_with_metrics(
            parse_lines(deduplicate_collected_lines(lines_df)),
            minutes=collect_distinct_minutes(to_epoch_second()),
            first=F.min("seq"),
            last=F.max("seq"),
        )
        # Filter on the batch's ID range so that stored files outside it are skipped.
        in_seq_range = F.col("seq").between(metrics["first"], metrics["last"])
        requests = _filter_unseen_lines(
            select_valid_requests(parsed_df),
            blocked_log.requests.read(batch_id, minutes=metrics["minutes"]).filter(
                in_seq_range
            ),
        )

        def publish_top_k(
            report_name: str, totals_df: DataFrame, output_cols: list[str]
        ) -> None:
            write_ranking_file(
                update_running_top_k(totals_df, f"{state_dir}/{report_name}", batch_id),
                paths[report_name],
                output_cols,
            )

        def publish_busiest_windows() -> None:
            ranking_df = update_busiest_windows(
                requests, f"{state_dir}/seconds", batch_id
            )
            write_ranking_file(ranking_df, paths["hours"], ["time_label", "hits"])

        def publish_blocked_requests() -> None:
            changes_df = blocked_log.add(requests, batch_id)
            hour_labels = dict(
                changes_df.select(
                    time_bucket(to_epoch_second(), HOUR),
                    format_iso_hour(to_epoch_second()),
                )
                .distinct()
                .collect()
            )
            minutes_to_rewrite = [
                hour * MINUTES_PER_HOUR + minute
                for hour in hour_labels
                for minute in range(MINUTES_PER_HOUR)
            ]
            overwrite_raw_line_hours(
                materialize(blocked_log.current(minutes_to_rewrite)),
                paths["blocked"],
                hour_labels.values(),
            )

        def quarantine_rejected_lines() -> None:
            rejects_log = _get_rejects_log(lines_df.sparkSession, out_dir)
            rejects_log.write(
                _filter_unseen_lines(
                    select_rejected_lines(parsed_df),
                    rejects_log.read(batch_id).filter(in_seq_range),
                ),
                F.lit(0),
                batch_id,
            )

        run_concurrently(
            lines_df.sparkSession,
            publish_blocked_requests,
            publish_busiest_windows,
            partial(
                publish_top_k,
                "hosts",
                count_hits_by(requests, "host"),
                ["host", "hits"],
            ),
            partial(
                publish_top_k,
                "resources",
                sum_bytes_by(requests, "resource"),
                ["resource"],
            ),
            quarantine_rejected_lines,
        )

    return for_each_batch(feed, refresh_reports, out_dir, every)


def read_quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the deduplicated lines that `stream_reports` could not parse: `seq, raw, reason`."""
    return _get_rejects_log(spark, out_dir).read().drop("batch")


def _get_rejects_log(spark: SparkSession, out_dir: str) -> BatchLog:
    return BatchLog(spark, f"{out_dir}/rejects", schemas.REJECTS)


def _filter_unseen_lines(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the lines whose `seq` is not in `existing_df`. If it is empty, skip the join to keep later reads cheap."""
    seen_ids_df = existing_df.select("seq")
    if seen_ids_df.isEmpty():
        return lines_df
    return lines_df.join(
        materialize(seen_ids_df.join(lines_df, "seq", "left_semi")), "seq", "left_anti"
    )
