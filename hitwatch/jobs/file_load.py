"""Incremental loading of delivered log files, where a redelivered file supersedes its previous rows.

A store contains two tables, both partitioned by the run that wrote the rows:

* `lines`: the parsed lines with their `file_id`, subpartitioned into `kind=requests` and `kind=rejects`
* `ledger`: every delivery processed by a committed run, and the number of its lines stored in that run

The ledger tracks the latest delivery of each file name, so a redelivery only writes its own lines. Once more than
half of an earlier run's lines are superseded, the run is compacted: its active lines are copied into a new run and
its partition is truncated. This keeps the store within twice the size of its active data and limits write amplification.

A run is committed once its ledger partition is complete. The ledger is written after the lines, so a run that fails
before then has no visible effect. Concurrent runs on the same store are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch import schemas
from hitwatch.jobs.ingest import classify_line
from hitwatch.operators.ingest import (
    select_valid_requests,
    parse_lines,
    select_rejected_lines,
)
from hitwatch.operators.joins import broadcast_or_salted_join
from hitwatch.sources import folders
from hitwatch.sources.tables import (
    create_empty_table,
    materialize,
    overwrite_table,
    read_partitions,
    read_table_or_empty,
)
from hitwatch.sources.text import split_content_into_lines

_LINES_SCHEMA = f"file_id bigint, {schemas.FILE_REQUESTS}, reason string, run int"
_LEDGER_SCHEMA = "file_id bigint, file_name string, lines bigint, run int"


def load_deliveries(deliveries: DataFrame, store: str) -> None:
    """Load the `file_id, file_name, content` rows that no previous run has processed, as a new run."""
    spark = deliveries.sparkSession
    run = _count_committed_runs(spark, store)
    ledger = _read_committed(spark, store, "ledger", _LEDGER_SCHEMA)
    new_files = materialize(
        deliveries.select("file_id", "file_name").join(ledger, "file_id", "left_anti")
    )
    new_entries = new_files.withColumn("run", F.lit(run))
    latest_files = materialize(
        _get_latest_deliveries(
            ledger.unionByName(new_entries, allowMissingColumns=True)
        )
    )
    runs_to_compact = _find_runs_to_compact(ledger, latest_files, store)

    if not new_files.isEmpty():
        files_to_load = latest_files.filter(F.col("run") == run).select(
            "file_id", "file_name"
        )
        # Rebalance to spread a large file's lines across tasks; the shuffle costs far less than parsing.
        raw_lines = split_content_into_lines(
            deliveries.join(files_to_load, "file_id", "left_semi"),
            kept=["file_id", "file_name"],
        )
        retained_files = latest_files.filter(F.col("run").isin(runs_to_compact))
        old_lines = read_partitions(
            spark,
            f"{store}/lines",
            _LINES_SCHEMA,
            [f"run={old_run}" for old_run in runs_to_compact],
        )
        retained_lines = old_lines.join(
            retained_files, ["file_id", "run"], "left_semi"
        ).drop("run")
        _write_lines(
            parse_lines(raw_lines.hint("rebalance")).unionByName(retained_lines),
            store,
            run,
        )

        written_lines = read_partitions(
            spark, f"{store}/lines", _LINES_SCHEMA, [f"run={run}"]
        )
        counts = written_lines.groupBy("file_id").agg(F.count("*").alias("lines"))
        entries = (
            new_files.union(retained_files.select(*new_files.columns))
            .join(counts, "file_id", "left")
            .fillna(0, "lines")
        )
        overwrite_table(entries, f"{store}/ledger/run={run}")
    for old_run in runs_to_compact:
        _write_lines(
            create_empty_table(spark, _LINES_SCHEMA).drop("run"), store, old_run
        )


def read_loaded_requests(spark: SparkSession, store: str) -> DataFrame:
    """Read the requests from the latest deliveries, with their `file_id`, `run`, `file_name` and `line_no`."""
    return select_valid_requests(_read_current_lines(spark, store))


def read_loaded_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Read the quarantined lines from the latest deliveries: `file_id, run, file_name, line_no, raw, reason`."""
    return select_rejected_lines(_read_current_lines(spark, store))


def summarize_loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """Return per-file load statistics: `file_name, file_id, requests, rejected, total_bytes, first_ts, last_ts`."""
    totals = (
        _read_committed(spark, store, "lines", _LINES_SCHEMA)
        .groupBy("file_id", "run")
        .agg(
            F.count("ts").alias("requests"),
            F.count("reason").alias("rejected"),
            F.sum(F.when(F.isnull("reason"), F.col("bytes"))).alias("total_bytes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    files = _get_latest_deliveries(
        _read_committed(spark, store, "ledger", _LEDGER_SCHEMA)
    ).join(totals, ["file_id", "run"], "left")
    return files.select("file_name", *totals.drop("run").columns).fillna(0)


def _count_committed_runs(spark: SparkSession, store: str) -> int:
    return folders.get_last_complete_partition(spark, f"{store}/ledger", "run") + 1


def _read_committed(
    spark: SparkSession, store: str, table: str, schema: str
) -> DataFrame:
    return read_table_or_empty(spark, f"{store}/{table}", schema).filter(
        F.col("run") < _count_committed_runs(spark, store)
    )


def _get_latest_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each file name: the highest `file_id`, then the highest `run`."""
    latest_entry = F.max(F.struct("file_id", "run", "lines")).alias("newest")
    return ledger.groupBy("file_name").agg(latest_entry).select("file_name", "newest.*")


def _read_current_lines(spark: SparkSession, store: str) -> DataFrame:
    latest_files = _get_latest_deliveries(
        _read_committed(spark, store, "ledger", _LEDGER_SCHEMA)
    ).select("file_id", "run")
    return broadcast_or_salted_join(
        _read_committed(spark, store, "lines", _LINES_SCHEMA),
        latest_files,
        latest_files.columns,
    )


def _find_runs_to_compact(
    ledger: DataFrame, latest_files: DataFrame, store: str
) -> list[int]:
    """Return the non-empty committed runs in which more than half of the lines are superseded."""
    signed_counts = latest_files.selectExpr("run", "2 * lines AS lines").union(
        ledger.selectExpr("run", "-lines")
    )
    candidates = [
        row.run
        for row in signed_counts.groupBy("run")
        .agg(F.sum("lines").alias("lines"))
        .filter("lines < 0")
        .collect()
    ]
    return [
        run
        for run in candidates
        if folders.list_partition_values(
            ledger.sparkSession, f"{store}/lines/run={run}", "kind"
        )
    ]


def _write_lines(lines: DataFrame, store: str, run: int) -> None:
    overwrite_table(
        lines.withColumn("kind", classify_line()),
        f"{store}/lines/run={run}",
        "kind",
        gather=False,
    )
