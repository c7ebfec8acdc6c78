"""Write and read the request table and its quarantine table.

Both are written in a single pass as partitions of one directory: `kind=requests`, subpartitioned by day, and
`kind=rejects`. Each partition can be read as a standalone Parquet table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch import schemas
from hitwatch.functions.clock import to_utc_date
from hitwatch.operators.ingest import (
    deduplicate_collected_lines,
    ingest_rejects,
    parse_lines,
)
from hitwatch.sources.tables import overwrite_table, read_table_or_empty

PARTITION_COLUMNS = ("kind", "day")


def classify_line() -> Column:
    """Return the `kind` partition value for a `parse_lines` row: 'requests' or 'rejects'."""
    return F.when(F.isnull("reason"), "requests").otherwise("rejects")


def with_partition_columns(parsed: DataFrame) -> DataFrame:
    """Add the `PARTITION_COLUMNS` to the output of `parse_lines`."""
    return parsed.withColumns({"kind": classify_line(), "day": to_utc_date()})


def store_access_log(collected: DataFrame, path: str) -> None:
    """Deduplicate collected `line_id, raw` lines by `line_id`, parse them, and overwrite the table at `path`."""
    overwrite_table(
        with_partition_columns(parse_lines(deduplicate_collected_lines(collected))),
        path,
        *PARTITION_COLUMNS,
    )


def store_rejects(collected: DataFrame, path: str) -> None:
    """Overwrite only the quarantine partition at `path`. Valid lines are neither shuffled nor written."""
    rejects = ingest_rejects(collected.selectExpr("line_id AS seq", "raw")).distinct()
    overwrite_table(rejects, f"{path}/kind=rejects")


def read_stored_requests(
    spark: SparkSession, path: str, schema: str = schemas.ACCESS_LOG
) -> DataFrame:
    """Read the parsed requests at `path`. Add `day date` to the schema to filter by partition."""
    return read_table_or_empty(spark, f"{path}/kind=requests", schema)


def read_stored_rejects(
    spark: SparkSession, path: str, schema: str = schemas.REJECTS
) -> DataFrame:
    """Read the quarantined lines at `path`, each with the reason it failed to parse."""
    return read_table_or_empty(spark, f"{path}/kind=rejects", schema)
