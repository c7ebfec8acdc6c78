"""Ingest text logs into a request table that any analysis can read in place of `access_log`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch import schemas
from hitwatch.functions.encoding import LOG_ENCODING
from hitwatch.jobs.reports import (
    BANDWIDTH_REPORTS,
    check_report_paths,
    get_report_paths,
    write_reports,
)
from hitwatch.operators.ingest import (
    select_valid_requests,
    parse_lines,
    select_rejected_lines,
)
from hitwatch.operators.joins import broadcast_or_salted_join
from hitwatch.operators.slices import SlicedWindow
from hitwatch.operators.windows import rolling_hits
from hitwatch.sources import folders
from hitwatch.sources.tables import materialize, overwrite_table, read_table_or_empty
from hitwatch.sources.text import read_log_lines

NUMBERED_REQUESTS_SCHEMA = f"file_name string, line_no bigint, {schemas.ACCESS_LOG}"


def store_text_logs(
    spark: SparkSession, log_path: str, out_dir: str, encoding: str = LOG_ENCODING
) -> DataFrame:
    """Replace the tables `access_log.parquet` and `rejects` in `out_dir`, and return the requests as stored.

    `seq` numbers all lines by file name and then by line. `out_dir` can serve as the folder of the ready-made queries.
    """
    table_path = f"{out_dir}/access_log.parquet"
    rejects_path = f"{out_dir}/rejects"
    folders.validate_no_path_overlap(spark, [log_path], [table_path, rejects_path])
    for path in (table_path, rejects_path):
        folders.check_replaceable(spark, path)
    parsed_df = read_log_lines(spark, log_path, encoding, stored_as=parse_lines)

    line_counts_df = materialize(
        parsed_df.groupBy("file_name").agg(F.max("line_no").alias("lines"))
    )
    cumulative_df = SlicedWindow.fit(line_counts_df, [], ["file_name"]).running_sum(
        line_counts_df, F.col("lines"), "through"
    )
    offsets_df = cumulative_df.selectExpr("file_name", "through - lines AS before")
    with_offsets_df = broadcast_or_salted_join(
        select_valid_requests(parsed_df), offsets_df, ["file_name"]
    )
    numbered_df = with_offsets_df.withColumn("seq", F.col("before") + F.col("line_no"))
    overwrite_table(
        numbered_df.select(*schemas.column_names(NUMBERED_REQUESTS_SCHEMA)), table_path
    )
    overwrite_table(select_rejected_lines(parsed_df), rejects_path)
    return read_table_or_empty(spark, table_path, NUMBERED_REQUESTS_SCHEMA)


def analyse_text_logs(
    spark: SparkSession, log_path: str, out_dir: str, encoding: str = LOG_ENCODING
) -> DataFrame:
    """Run `store_text_logs`, then write the four bandwidth reports for the stored table to `out_dir`.

    Returns the stored requests, each with the site-wide `hits` in its trailing hour.
    """
    paths = get_report_paths(out_dir, BANDWIDTH_REPORTS)
    folders.validate_no_path_overlap(spark, [log_path], paths.values())
    check_report_paths(spark, BANDWIDTH_REPORTS, paths)
    log = store_text_logs(spark, log_path, out_dir, encoding)
    write_reports(log, BANDWIDTH_REPORTS, paths)
    return rolling_hits(log)
