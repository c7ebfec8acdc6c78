"""Streaming ingestion of log files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwatch import schemas
from hitwatch.functions.encoding import LOG_ENCODING
from hitwatch.jobs.ingest import (
    PARTITION_COLUMNS,
    read_stored_rejects,
    read_stored_requests,
    with_partition_columns,
)
from hitwatch.operators.ingest import parse_lines
from hitwatch.sources.tables import overwrite_partitions
from hitwatch.sources.text import (
    split_batch_into_lines,
    make_file_name_resolver,
    watch_files,
)
from hitwatch.streaming.batches import for_each_batch


def stream_access_log(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int = 100_000,
    encoding: str = LOG_ENCODING,
) -> StreamingQuery:
    """Parse each new file in `input_dir` once into a request table partitioned by day, quarantining malformed lines.

    Files must appear atomically: write each under a dot-prefixed name, then rename it.
    """
    resolve_file_name = make_file_name_resolver(spark, input_dir)

    def write_batch(files_df: DataFrame, batch_id: int) -> None:
        parsed_df = with_partition_columns(
            parse_lines(split_batch_into_lines(files_df, resolve_file_name, encoding))
        )
        overwrite_partitions(
            parsed_df.withColumn("batch", F.lit(batch_id)),
            f"{out_dir}/log",
            *PARTITION_COLUMNS,
            "batch",
        )

    return for_each_batch(
        watch_files(spark, input_dir, files_per_batch),
        write_batch,
        out_dir,
        every,
        cache=True,
    )


def read_streamed_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the requests written by `stream_access_log`, including `file_name` and `line_no`."""
    return read_stored_requests(spark, f"{out_dir}/log", schemas.FILE_REQUESTS)


def read_streamed_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the lines quarantined by `stream_access_log`: `file_name, line_no, raw, reason`."""
    return read_stored_rejects(spark, f"{out_dir}/log", schemas.FILE_REJECTS)
