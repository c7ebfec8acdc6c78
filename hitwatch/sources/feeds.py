"""Read feeds (landing folders for Parquet files) as streams, and replay stored tables through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hitwatch.session import limit_listing_tasks
from hitwatch.sources.tables import append_rows


def read_feed(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet files that land in `folder` as a streaming DataFrame."""
    limit_listing_tasks(spark)
    return spark.readStream.schema(schema).parquet(folder)


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into at most `num_batches` consecutive, roughly equal-sized ranges of `arrival_col`."""
    if num_batches < 2:
        return [df]
    quantiles = F.percentile_approx(
        arrival_col, [i / num_batches for i in range(1, num_batches)], 100 * num_batches
    )
    boundaries = sorted(set(df.agg(quantiles).first()[0] or []))
    batch_dfs, remaining_df = [], df
    for boundary in boundaries:
        batch_dfs.append(remaining_df.filter(F.col(arrival_col) <= boundary))
        remaining_df = remaining_df.filter(F.col(arrival_col) > boundary)
    return [*batch_dfs, remaining_df]


def replay(
    df: DataFrame,
    arrival_col: str,
    folder: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay a stored table through a streaming job, for example to backfill or test a new setting.

    Batches are appended to the new feed `folder` in `arrival_col` order. After each append, `start_query`
    is called with the feed and must start a query that terminates once it has caught up. No query runs
    during an append, so each one forms a single micro-batch regardless of its file count.
    """
    for batch_df in split_by_arrival(df, arrival_col, num_batches):
        append_rows(batch_df, folder)
        start_query(read_feed(df.sparkSession, folder, df.schema)).awaitTermination()
