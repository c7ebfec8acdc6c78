"""Shared helpers for starting streaming queries and writing micro-batches exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwatch.functions.clock import HOUR, MINUTE, time_bucket
from hitwatch.schemas import column_names
from hitwatch.sources import folders
from hitwatch.sources.tables import (
    overwrite_partitions,
    overwrite_table,
    read_partitions,
)

# A `BatchLog` compacts this many batches at a time.
RUN_BATCHES = 30
MINUTES_PER_HOUR = HOUR // MINUTE


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    every: str | None = None,
    mode: str = "append",
    cache: bool = False,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch_id)` and checkpoints to `out_dir`.

    If `every` gives a trigger interval, such as '30 seconds', the query keeps running; otherwise it stops
    after processing the available data. On restart, Spark replays the unfinished batch with the same rows
    and ID, so `process_batch` must be idempotent. Its intermediate tables are removed when it returns.
    With `cache`, each batch is persisted so that it is computed only once.
    """

    def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with folders.scratch_scope(batch_df.sparkSession):
                process_batch(batch_df.persist() if cache else batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).foreachBatch(process_in_scope).start()


@dataclass(frozen=True)
class BatchLog:
    """An append-only table of micro-batches that supports reads by time range.

    Each batch is written to its own directory under `recent`. After a run of `RUN_BATCHES` batches, the rows are
    compacted into `closed`, partitioned by hour, and a later run reuses the directories. A reader therefore opens a
    bounded number of small files, plus the compacted files for the requested hours. Each write overwrites its
    previous attempt, and the `_RUN` marker advances only after compaction, so a batch can be retried at any point.
    """

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, epoch_second: Column, batch_id: int) -> DataFrame:
        """Write one batch, using `epoch_second` as each row's event time, and return the stored rows."""
        run, first_batch_id = self._open_run()
        if batch_id - first_batch_id >= RUN_BATCHES:
            partition_cols = {
                "hour": time_bucket("minute", MINUTES_PER_HOUR),
                "run": F.lit(run),
            }
            completed_run_df = self._recent(run, first_batch_id, batch_id).withColumns(
                partition_cols
            )
            overwrite_partitions(completed_run_df, f"{self.path}/closed", "hour", "run")
            run, first_batch_id = run + 1, batch_id
            folders.write_small_file(
                self.spark, f"{self.path}/_RUN", f"{run} {first_batch_id}"
            )

        columns = column_names(self.schema)
        slot = f"slot={batch_id - first_batch_id}"
        batch_col = F.lit(batch_id).cast("bigint").alias("batch")
        minute_col = time_bucket(epoch_second, MINUTE).alias("minute")
        overwrite_table(
            df.select(*columns, batch_col, minute_col), f"{self._turn(run)}/{slot}"
        )
        return self._read(self._turn(run), [slot]).select(*columns)

    def write_with_minutes(
        self, df: DataFrame, epoch_second: Column, batch_id: int
    ) -> tuple[DataFrame, list[int]]:
        """Like `write`, but also return the distinct minutes, observed during the write to avoid an extra scan."""
        observation = Observation()
        stored_df = self.write(
            df.observe(
                observation, collect_distinct_minutes(epoch_second).alias("minutes")
            ),
            epoch_second,
            batch_id,
        )
        return stored_df, observation.get["minutes"]

    def read(
        self,
        before_batch_id: int | None = None,
        since: int | None = None,
        minutes: Collection[int] | None = None,
    ) -> DataFrame:
        """Read rows with their `batch` column, optionally filtered by batch ID, start time or specific minutes.

        `before_batch_id` is exclusive. `since` is an epoch second and is rounded down to the minute.
        """
        run, first_batch_id = self._open_run()
        compacted_path = f"{self.path}/closed"
        if minutes is None:
            hours = list(
                map(
                    int,
                    folders.list_partition_values(self.spark, compacted_path, "hour"),
                )
            )
        else:
            hours = {minute // MINUTES_PER_HOUR for minute in minutes if run}
            hours = [
                hour
                for hour in hours
                if folders.exists(self.spark, f"{compacted_path}/hour={hour}")
            ]
        partitions = [
            f"hour={hour}" for hour in hours if since is None or hour >= since // HOUR
        ]
        df = self._read(compacted_path, partitions).filter(
            F.col("batch") < first_batch_id
        )
        df = df.union(self._recent(run, first_batch_id, before_batch_id))
        if minutes is not None:
            df = df.filter(f"minute IN ({', '.join(map(str, minutes)) or 'NULL'})")
        if since is not None:
            df = df.filter(F.col("minute") >= since // MINUTE)
        return df.drop("minute")

    def _open_run(self) -> tuple[int, int]:
        """Return the number and first batch ID of the current, uncompacted run."""
        run, first_batch_id = (
            folders.read_small_file(self.spark, f"{self.path}/_RUN") or "0 0"
        ).split()
        return int(run), int(first_batch_id)

    def _turn(self, run: int) -> str:
        return f"{self.path}/recent/turn={run % 2}"

    def _recent(
        self, run: int, first_batch_id: int, before_batch_id: int | None
    ) -> DataFrame:
        slots = map(
            int, folders.list_partition_values(self.spark, self._turn(run), "slot")
        )
        partitions = [
            f"slot={slot}"
            for slot in slots
            if before_batch_id is None or first_batch_id + slot < before_batch_id
        ]
        return self._read(self._turn(run), partitions).filter(
            F.col("batch") >= first_batch_id
        )

    def _read(self, path: str, partitions: list[str]) -> DataFrame:
        return read_partitions(
            self.spark, path, f"{self.schema}, batch bigint, minute bigint", partitions
        )


def collect_distinct_minutes(epoch_second: Column) -> Column:
    """Aggregate `epoch_second` into its distinct non-null epoch minutes, at most 1,440 per day."""
    return F.collect_set(time_bucket(epoch_second, MINUTE))


def expand_minutes(minutes: Collection[int], first: int, last: int) -> set[int]:
    """Return the minutes covered by shifting any instant in `minutes` by `first` to `last` seconds."""
    offsets = range(first // MINUTE, math.ceil(last / MINUTE) + 1)
    return {minute + offset for minute in minutes for offset in offsets}
