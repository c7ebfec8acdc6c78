"""A table of per-host totals, incrementally upserted from newly collected log lines.

Each merge writes its line ids and rejects under the next version number, then writes that version of the
totals. Only the final write commits the version, so an interrupted merge has no visible effect. Merges are
idempotent because already merged line ids are skipped. Concurrent merges into the same store are not supported.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch.functions.requests import total
from hitwatch.operators.ingest import (
    select_valid_requests,
    parse_collected_lines,
    select_rejected_lines,
)
from hitwatch.session import run_concurrently
from hitwatch.sources.tables import (
    SnapshotTable,
    materialize,
    overwrite_table,
    read_table_or_empty,
)

HOST_TOTALS_SCHEMA = "host string, hits bigint, total_bytes bigint, first_ts timestamp, last_ts timestamp, outcome string"


def init_host_totals(log: DataFrame, store: str) -> None:
    """Write the initial totals from a request log, unless the store is already initialized."""
    snapshots = _get_totals_snapshots(log.sparkSession, store)
    if snapshots.latest() < 0:
        snapshots.write(_aggregate_by_host(log).withColumn("outcome", F.lit("kept")), 0)


def merge_host_totals(collected: DataFrame, store: str) -> None:
    """Merge collected `line_id, raw` lines into the totals, skipping lines that were already merged."""
    spark = collected.sparkSession
    snapshots = _get_totals_snapshots(spark, store)
    version = snapshots.latest()
    merged_ids = read_table_or_empty(
        spark, f"{store}/merged_lines", "seq bigint, merge int"
    )
    parsed = parse_collected_lines(collected, "host", "ts", "bytes")
    parsed = materialize(
        parsed.join(merged_ids.filter(F.col("merge") <= version), "seq", "left_anti")
    )
    if parsed.isEmpty():
        return
    run_concurrently(
        spark,
        partial(
            overwrite_table,
            parsed.select("seq"),
            f"{store}/merged_lines/merge={version + 1}",
        ),
        partial(
            overwrite_table,
            select_rejected_lines(parsed),
            f"{store}/rejects/merge={version + 1}",
        ),
    )
    snapshots.write(
        _upsert(
            snapshots.read(version), _aggregate_by_host(select_valid_requests(parsed))
        ),
        version + 1,
    )


def read_host_totals(spark: SparkSession, store: str) -> DataFrame:
    """Read the current totals: `host, hits, total_bytes, first_ts, last_ts, outcome`.

    `outcome` is the cumulative effect of all merges on a host, relative to the initial totals: 'inserted',
    'updated' or 'kept'.
    """
    return _get_totals_snapshots(spark, store).read()


def _get_totals_snapshots(spark: SparkSession, store: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{store}/totals", HOST_TOTALS_SCHEMA)


def _aggregate_by_host(log: DataFrame) -> DataFrame:
    return log.groupBy("host").agg(
        F.count("*").alias("hits"),
        total("bytes").alias("total_bytes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _upsert(stored_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    return (
        stored_totals.alias("stored")
        .join(new_totals.alias("new"), "host", "full")
        .selectExpr(
            "host",
            "coalesce(stored.hits, 0) + coalesce(new.hits, 0) AS hits",
            "coalesce(stored.total_bytes, 0) + coalesce(new.total_bytes, 0) AS total_bytes",
            "least(stored.first_ts, new.first_ts) AS first_ts",
            "greatest(stored.last_ts, new.last_ts) AS last_ts",
            "if(outcome = 'kept' AND new.hits > 0, 'updated', coalesce(outcome, 'inserted')) AS outcome",
        )
    )
