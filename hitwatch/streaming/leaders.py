"""Incremental top-k rankings over the full history of a stream.

Totals are partitioned by hash bucket or day, and the top k rows of each partition are stored in one small table.
A batch rewrites only the affected partitions and recomputes their top k, so rankings stay correct when a total
decreases. A job's settings must not change while it uses the same state directory.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch.functions.clock import DAY, HOUR, to_epoch_second, time_bucket
from hitwatch.operators.ordering import top_k, top_k_per_group
from hitwatch.operators.peaks import get_top_window_starts
from hitwatch.operators.windows import (
    get_first_request_time,
    compute_forward_window_steps,
)
from hitwatch.schemas import column_names
from hitwatch.sources import folders
from hitwatch.sources.tables import (
    SnapshotTable,
    materialize_with_metrics,
    overwrite_partitions,
    read_partitions,
)

# Session config key for the number of hash buckets that a new job partitions its totals into.
BUCKETS_SETTING = "spark.hitwatch.rankingBuckets"
DEFAULT_BUCKETS = 16


def update_running_top_k(
    totals_df: DataFrame, path: str, batch_id: int, k: int = 10
) -> DataFrame:
    """Merge a batch's totals (a key column and a value column) into those at `path` and return the overall top k."""
    spark, (key_col, value_col) = totals_df.sparkSession, totals_df.columns
    num_buckets = folders.read_small_file(spark, f"{path}/_BUCKETS")
    if num_buckets is None:
        num_buckets = spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
        folders.write_small_file(spark, f"{path}/_BUCKETS", num_buckets)

    schema = f"{key_col} string, {value_col} bigint, part bigint"
    table = _PartitionedTotals(spark, f"{path}/totals", schema)
    bucketed_df = totals_df.withColumn(
        "part", F.pmod(F.xxhash64(key_col), F.lit(int(num_buckets)))
    )
    affected_buckets = table.add(
        bucketed_df, batch_id, key_col, F.sum(value_col).alias(value_col)
    )
    bucket_top_k_df = top_k_per_group(
        table.read(affected_buckets), ["part"], value_col, key_col, k
    )
    candidates_df = _replace_partition_top_k(
        SnapshotTable(spark, f"{path}/leaders", schema),
        affected_buckets,
        bucket_top_k_df,
        batch_id,
    )
    return top_k(candidates_df.drop("part"), value_col, key_col, k)


def update_busiest_windows(
    requests: DataFrame, path: str, batch_id: int, seconds: int = HOUR, k: int = 10
) -> DataFrame:
    """Merge a batch's requests into the per-second counts at `path` and return the overall `busiest_windows`."""
    spark = requests.sparkSession
    table = _PartitionedTotals(
        spark,
        f"{path}/totals",
        "sec bigint, hits bigint, seq bigint, tz string, part bigint",
    )
    first_request_aggs = F.min("seq").alias("seq"), F.min_by("tz", "seq").alias("tz")
    counts_df = requests.groupBy(to_epoch_second().alias("sec"), "tz").agg(
        F.count("*").alias("hits"), F.min("seq").alias("seq")
    )
    bucketed_df = counts_df.withColumn("part", time_bucket("sec", DAY))
    affected_days = table.add(
        bucketed_df, batch_id, "sec", F.sum("hits").alias("hits"), *first_request_aggs
    )

    # No window starts before the first request. If it moves to an earlier day, the previous first day gains windows.
    days = table.parts()
    previous_first_day = (
        [day for day in days if day not in affected_days][:1]
        if affected_days and days[0] in affected_days
        else []
    )
    day_offsets = range(math.ceil(seconds / DAY) + 1)
    start_days = {
        day - offset
        for day in (*affected_days, *previous_first_day)
        for offset in day_offsets
    }
    first_day_df = table.read(days[:1])
    in_range_df = table.read(
        {day + offset for day in start_days for offset in day_offsets}
    )
    steps_df = compute_forward_window_steps(
        in_range_df, seconds, get_first_request_time(first_day_df)
    )
    steps_df = steps_df.withColumn("part", time_bucket("start", DAY)).filter(
        F.col("part").isin(list(start_days))
    )

    top_k_table = SnapshotTable(
        spark, f"{path}/leaders", "start bigint, stop bigint, hits bigint, part bigint"
    )
    candidates_df = _replace_partition_top_k(
        top_k_table,
        start_days,
        top_k_per_group(steps_df, ["part"], "hits", "start", k),
        batch_id,
    )
    return get_top_window_starts(
        candidates_df, first_day_df.agg(F.min_by("tz", "sec")).scalar(), k
    )


def _replace_partition_top_k(
    top_k_table: SnapshotTable,
    partitions: Collection[int],
    updates_df: DataFrame,
    batch_id: int,
) -> DataFrame:
    unchanged_df = top_k_table.read(batch_id - 1).filter(
        ~F.col("part").isin(list(partitions))
    )
    top_k_table.write(
        unchanged_df.unionByName(updates_df.select(*unchanged_df.columns)).hint(
            "rebalance"
        ),
        batch_id,
    )
    return top_k_table.read(batch_id)


@dataclass(frozen=True)
class _PartitionedTotals:
    """Running totals partitioned by the `part` column.

    Each partition alternates between two directories. The `_TURNS` file records the active directories and the last
    committed batch. Replacing that file commits a batch, so a replayed batch is applied only once.
    """

    spark: SparkSession
    path: str
    schema: str

    def parts(self) -> list[int]:
        """Return the non-empty partitions in ascending order."""
        return sorted(self._state()[1])

    def read(self, partitions: Iterable[int]) -> DataFrame:
        """Read the committed rows of the given partitions."""
        active_versions = self._state()[1]
        active_dirs = [
            f"part={part}/turn={active_versions[part]}"
            for part in partitions
            if part in active_versions
        ]
        return read_partitions(self.spark, self.path, self.schema, active_dirs)

    def add(
        self, batch_df: DataFrame, batch_id: int, key_col: str, *agg_exprs: Column
    ) -> list[int]:
        """Upsert a batch on `key_col`, combining rows with `agg_exprs`, and return the affected partitions."""
        batch_df, metrics = materialize_with_metrics(
            batch_df.select(*column_names(self.schema)), parts=F.collect_set("part")
        )
        affected_partitions = metrics["parts"]
        last_batch_id, active_versions = self._state()
        if affected_partitions and last_batch_id < batch_id:
            merged_df = (
                self.read(affected_partitions)
                .union(batch_df)
                .groupBy("part", key_col)
                .agg(*agg_exprs)
            )
            active_versions |= {
                part: 1 - active_versions.get(part, 1) for part in affected_partitions
            }
            version_col = (
                F.col("part")
                .isin([part for part in affected_partitions if active_versions[part]])
                .cast("int")
            )
            overwrite_partitions(
                merged_df.withColumn("turn", version_col), self.path, "part", "turn"
            )
            folders.write_small_file(
                self.spark,
                f"{self.path}/_TURNS",
                json.dumps([batch_id, list(active_versions.items())]),
            )
        return affected_partitions

    def _state(self) -> tuple[int, dict[int, int]]:
        last_batch_id, active_versions = json.loads(
            folders.read_small_file(self.spark, f"{self.path}/_TURNS") or "[-1, []]"
        )
        return last_batch_id, dict(active_versions)
