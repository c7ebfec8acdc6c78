"""Parse raw log lines into typed requests. Malformed lines are rejected without failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.arrays import with_optimizer_barrier
from hitwatch.functions.clock import to_utc_date
from hitwatch.functions.parsing import (
    LINE_FIELDS,
    parse_resource,
    parse_size,
    parse_time,
    split_line,
)

# The UTC offset that the site's servers are expected to log.
DEFAULT_UTC_OFFSET = "-0400"

_TYPED_COLUMNS = ("host", "ts", "tz", "time_label", "resource", "status", "bytes")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the `raw` column into typed request columns and add a rejection `reason`.

    `reason` is null for a valid line, 'shape' for a line that does not match the log format, and 'time'
    for a line with an invalid timestamp.
    """
    passthrough_cols = [name for name in lines.columns if name != "raw"]
    split_df = lines.select(
        "*", with_optimizer_barrier(split_line("raw")).alias("_fields")
    )
    fields = {name: F.get("_fields", index) for index, name in enumerate(LINE_FIELDS)}
    timestamped_df = split_df.select(
        "*", with_optimizer_barrier(parse_time(fields["time"])).alias("ts")
    )
    matches_format = fields["host"] != ""
    return timestamped_df.select(
        *passthrough_cols,
        fields["host"].alias("host"),
        "ts",
        fields["offset"].alias("tz"),
        F.concat_ws(" ", fields["time"], fields["offset"]).alias("time_label"),
        parse_resource(fields["request"]).alias("resource"),
        F.when(matches_format, fields["status"].cast("int")).alias("status"),
        parse_size(fields["size"]).alias("bytes"),
        "raw",
        F.when(F.isnull("ts"), F.when(matches_format, "time").otherwise("shape")).alias(
            "reason"
        ),
    )


def select_valid_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the valid requests from the output of `parse_lines`."""
    return parsed_df.filter(F.isnull("reason")).drop("reason")


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of `parse_lines`, with their `raw` line and `reason`."""
    return parsed_df.filter(F.isnotnull("reason")).drop(*_TYPED_COLUMNS)


def ingest_access_log(lines: DataFrame) -> DataFrame:
    """Parse `seq, raw` lines and return the valid requests."""
    return select_valid_requests(parse_lines(lines))


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Return the `seq, raw` lines that `ingest_access_log` rejects: `seq, raw, reason`."""
    return select_rejected_lines(parse_lines(lines))


def deduplicate_collected_lines(collected_df: DataFrame) -> DataFrame:
    """Deduplicate collector rows into `seq, raw` lines, assuming a resent `line_id` is an exact duplicate row."""
    return collected_df.select(F.col("line_id").alias("seq"), "raw").distinct()


def parse_collected_lines(collected_df: DataFrame, *columns: str) -> DataFrame:
    """Parse and deduplicate collector rows, keeping only the requested typed `columns`.

    Returns `seq, *columns, raw, reason`. `raw` is null for valid lines, so only rejected text is shuffled.
    """
    parsed_df = parse_lines(collected_df.select(F.col("line_id").alias("seq"), "raw"))
    return parsed_df.selectExpr(
        "seq", *columns, "if(reason IS NULL, NULL, raw) AS raw", "reason"
    ).distinct()


def assign_seq_by_file_order(numbered_df: DataFrame) -> DataFrame:
    """Replace `file_name, line_no` with a `seq` column, treating file name order as arrival order."""
    return numbered_df.select(F.struct("file_name", "line_no").alias("seq"), "*").drop(
        "file_name", "line_no"
    )


def compute_ingest_audit(
    collected_df: DataFrame, expected_offset: str = DEFAULT_UTC_OFFSET
) -> DataFrame:
    """Reconcile ingested row counts per server and day.

    Returns `server, day, received, resent, parsed, rejected, no_bytes, odd_offsets`, where
    `received = resent + parsed + rejected`. `no_bytes` counts parsed lines with no response size, and
    `odd_offsets` counts parsed lines whose UTC offset differs from `expected_offset`.
    """
    is_valid = F.isnull("reason")
    outcomes = {
        "parsed": is_valid,
        "rejected": ~is_valid,
        "no_bytes": is_valid & F.isnull("bytes"),
        "odd_offsets": is_valid & (F.col("tz") != expected_offset),
    }
    return (
        parse_lines(collected_df)
        .withColumns(outcomes)
        .groupBy(
            "line_id", "server", to_utc_date("received_at").alias("day"), *outcomes
        )
        .count()
        .groupBy("server", "day")
        .agg(
            F.sum("count").alias("received"),
            (F.sum("count") - F.count("*")).alias("resent"),
            *(F.count_if(outcome).alias(outcome) for outcome in outcomes),
        )
    )
