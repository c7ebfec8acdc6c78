"""Running rankings and totals of a request stream.

Totals are pre-aggregated before the shuffle, so a hot key costs one row per task. Rankings are updated from
the previous top k and the batch's changes. There is no watermark, so late data is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitwatch.functions.clock import HOUR, to_utc_date
from hitwatch.operators.hourly import hourly_totals
from hitwatch.operators.ordering import top_k
from hitwatch.operators.rankings import sum_bytes_by, count_hits_by
from hitwatch.sources.tables import (
    SnapshotTable,
    overwrite_partitions,
    read_table_or_empty,
)
from hitwatch.streaming.batches import for_each_batch
from hitwatch.streaming.leaders import update_running_top_k, update_busiest_windows

HOST_RANKING_SCHEMA = "rank int, host string, hits bigint"
RESOURCE_RANKING_SCHEMA = "rank int, resource string, total_bytes bigint"
WINDOW_RANKING_SCHEMA = "rank int, time_label string, hits bigint"
HOURLY_TOTALS_SCHEMA = "hour_start timestamp, hits bigint, total_bytes bigint"


def get_ranking_snapshots(
    spark: SparkSession, out_dir: str, schema: str
) -> SnapshotTable:
    """Return a job's ranking table, which has one snapshot per batch. `read()` returns the latest."""
    return SnapshotTable(spark, f"{out_dir}/ranking", schema)


def stream_top_hosts(
    requests: DataFrame, out_dir: str, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Publish the most active hosts after each batch, using `HOST_RANKING_SCHEMA`."""

    def publish_ranking(updates_df: DataFrame, batch_id: int) -> None:
        # Counts only increase, so an unchanged host outside the previous top k cannot enter it.
        snapshots = get_ranking_snapshots(
            updates_df.sparkSession, out_dir, HOST_RANKING_SCHEMA
        )
        candidates_df = snapshots.read(batch_id - 1).drop("rank").union(updates_df)
        latest_counts_df = (
            candidates_df.groupBy("host").max("hits").toDF("host", "hits")
        )
        snapshots.write(top_k(latest_counts_df, "hits", "host", k), batch_id)

    return for_each_batch(
        count_hits_by(requests, "host"), publish_ranking, out_dir, every, mode="update"
    )


def stream_top_resources(
    requests: DataFrame, out_dir: str, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Publish the resources with the most bytes sent after each batch, using `RESOURCE_RANKING_SCHEMA`."""

    def publish_ranking(batch_df: DataFrame, batch_id: int) -> None:
        ranking_df = update_running_top_k(
            sum_bytes_by(batch_df, "resource"), f"{out_dir}/state", batch_id, k
        )
        get_ranking_snapshots(
            batch_df.sparkSession, out_dir, RESOURCE_RANKING_SCHEMA
        ).write(ranking_df, batch_id)

    return for_each_batch(
        requests.select("resource", "bytes"), publish_ranking, out_dir, every
    )


def stream_busiest_windows(
    requests: DataFrame,
    out_dir: str,
    seconds: int = HOUR,
    k: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the busiest windows after each batch, using `WINDOW_RANKING_SCHEMA`.

    The state is one row per second. Spark's built-in sliding window would copy each request `seconds` times.
    """

    def publish_ranking(batch_df: DataFrame, batch_id: int) -> None:
        ranking_df = update_busiest_windows(
            batch_df, f"{out_dir}/state", batch_id, seconds, k
        )
        get_ranking_snapshots(
            batch_df.sparkSession, out_dir, WINDOW_RANKING_SCHEMA
        ).write(ranking_df, batch_id)

    return for_each_batch(
        requests.select("seq", "ts", "tz"), publish_ranking, out_dir, every
    )


def stream_hourly_totals(
    requests: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of hourly request and byte totals, overwriting only the day partitions that changed."""

    def upsert_totals(totals_df: DataFrame, _: int) -> None:
        # The state has only 24 rows per day. Comparing it with the table also repairs an interrupted write.
        day_col = to_utc_date("hour_start").alias("day")
        changed_df = totals_df.join(
            stored_hourly_totals(totals_df.sparkSession, out_dir),
            totals_df.columns,
            "left_anti",
        )
        affected_days_df = totals_df.select("*", day_col).join(
            changed_df.select(day_col), "day", "left_semi"
        )
        overwrite_partitions(affected_days_df, f"{out_dir}/hours", "day")

    return for_each_batch(
        hourly_totals(requests),
        upsert_totals,
        out_dir,
        every,
        mode="complete",
        cache=True,
    )


def stored_hourly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table maintained by `stream_hourly_totals`: `hour_start, hits, total_bytes`."""
    return read_table_or_empty(spark, f"{out_dir}/hours", HOURLY_TOTALS_SCHEMA)
