"""Parquet I/O: input tables, materialized intermediate results and idempotent writes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hitwatch import schemas
from hitwatch.sources import folders


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder at `path` using the schema `schemas.TABLES[table_name]`."""
    schema = schemas.TABLES[table_name]
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*schemas.column_names(schema))
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table defined in `schemas.TABLES` from `<data_dir>/<table_name>.parquet`."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet", table_name)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed `access_log` table from `data_dir`."""
    return load_table(spark, data_dir, "access_log")


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def read_table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the `schema` columns of a table, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schemas.column_names(schema))


def list_day_partitions(spark: SparkSession, path: str) -> list[date]:
    """List the partition dates of a table partitioned by day."""
    return [
        date.fromisoformat(day)
        for day in folders.list_partition_values(spark, path, "day")
    ]


def read_day_partitions(
    spark: SparkSession, path: str, schema: str, days: Iterable[date]
) -> DataFrame:
    """Read the given days of a table partitioned by day, without listing files in other partitions."""
    existing_days = sorted(set(days) & set(list_day_partitions(spark, path)))
    return read_partitions(spark, path, schema, [f"day={day}" for day in existing_days])


def read_partitions(
    spark: SparkSession, path: str, schema: str, partitions: Sequence[str]
) -> DataFrame:
    """The rows in some existing folders of a table, named like `day=2025-06-01`."""
    if not partitions:
        return create_empty_table(spark, schema)
    df = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*(f"{path}/{name}" for name in partitions))
    )
    return df.select(*schemas.column_names(schema))


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `rows` once by writing it to the shared checkpoint folder and reading it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size statistics,
    so downstream joins broadcast the result if it is small and shuffle it otherwise.
    """
    path = folders.new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return small `aggregates`, observed during the write to avoid an extra scan."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def overwrite_table(
    rows: DataFrame, path: str, *partition_by: str, gather: bool = True
) -> None:
    """Overwrite an entire table. `gather=False` skips the shuffle, so each task writes a file per partition."""
    writer = (
        _build_partitioned_writer(rows, partition_by)
        if gather
        else rows.write.partitionBy(*partition_by)
    )
    with folders.own_output(rows.sparkSession, path, replace=True):
        writer.option("partitionOverwriteMode", "static").parquet(path, "overwrite")


def overwrite_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the partitions present in `rows`, leaving the others unchanged."""
    with folders.own_output(rows.sparkSession, path, replace=False):
        _build_partitioned_writer(rows, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path, "overwrite")


def append_rows(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows to a table."""
    with folders.own_output(rows.sparkSession, path, replace=False):
        _build_partitioned_writer(rows, partition_by).parquet(path, "append")


def _build_partitioned_writer(
    rows: DataFrame, partition_by: tuple[str, ...]
) -> DataFrameWriter:
    if not partition_by:
        return rows.write
    # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
    return rows.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table whose full snapshots alternate between two folders (double buffering).

    A version is committed only after its write completes, so readers never see a partial snapshot and
    the previous version survives a failed write. Older versions are not retained.
    """

    spark: SparkSession
    path: str
    schema: str

    def latest(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._held().values())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest). The result is empty if no retained snapshot qualifies."""
        folder_by_version = {
            v: folder
            for folder, v in self._held().items()
            if version is None or v <= version
        }
        if max(folder_by_version, default=-1) < 0:
            return create_empty_table(self.spark, self.schema)
        return read_table_or_empty(
            self.spark, folder_by_version[max(folder_by_version)], self.schema
        )

    def write(self, rows: DataFrame, version: int) -> None:
        """Write `rows` as `version`, overwriting a previous attempt at that version or else the older snapshot."""
        version_by_folder = self._held()
        folder = min(
            version_by_folder,
            key=lambda folder: (
                version_by_folder[folder] != version,
                version_by_folder[folder],
            ),
        )
        overwrite_table(rows.select(*schemas.column_names(self.schema)), folder)
        folders.write_small_file(self.spark, f"{folder}/_VERSION", str(version))

    def _held(self) -> dict[str, int]:
        snapshot_folders = [f"{self.path}/turn={slot}" for slot in (0, 1)]
        return {
            folder: int(folders.read_small_file(self.spark, f"{folder}/_VERSION") or -1)
            for folder in snapshot_folders
        }
