"""Match streaming requests against the ban list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitwatch.functions.clock import to_epoch_second
from hitwatch.operators.bans import banned_requests
from hitwatch.streaming.batches import BatchLog, for_each_batch

_MATCHES_SCHEMA = "seq bigint, host string, ts timestamp, raw string, ban_id bigint"


def stream_banned_requests(
    requests: DataFrame, bans: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that logs each banned request once, with the lowest matching `ban_id`."""

    def log_matches(batch_df: DataFrame, batch_id: int) -> None:
        _get_matches_log(batch_df.sparkSession, out_dir).write(
            banned_requests(batch_df, bans), to_epoch_second(), batch_id
        )

    return for_each_batch(requests, log_matches, out_dir, every)


def read_banned_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the banned requests logged so far: `seq, host, ts, raw, ban_id`."""
    return _get_matches_log(spark, out_dir).read().drop("batch")


def _get_matches_log(spark: SparkSession, out_dir: str) -> BatchLog:
    return BatchLog(spark, f"{out_dir}/matches", _MATCHES_SCHEMA)
