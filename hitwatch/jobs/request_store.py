"""A request store that limits its growth by rolling up old requests into daily totals per resource.

The store is partitioned by day, and the `tier` column marks each row as a 'request' or a 'total'.
Rolling up a day is therefore a single partition overwrite, and every request is always in exactly one tier.

Maintenance first writes the new contents of the affected partitions to the `_staged` directory, then overwrites
them from that copy. If it is interrupted, the next load or maintenance run completes the overwrite first.
Concurrent runs on the same store are not supported.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwatch import schemas
from hitwatch.functions.clock import to_utc_date
from hitwatch.functions.requests import total
from hitwatch.sources import folders
from hitwatch.sources.tables import (
    append_rows,
    materialize,
    overwrite_partitions,
    overwrite_table,
    read_day_partitions,
    read_table_or_empty,
)

# A partition with files from multiple writes is compacted if it would fit in half as many files of this size.
TARGET_FILE_BYTES = 16 << 20
_STORE_SCHEMA = f"tier string, {schemas.ACCESS_LOG}, hits bigint, day date"


def append_requests(log: DataFrame, store: str) -> None:
    """Append a batch of requests to the store.

    `seq` must increase from batch to batch. Requests that are already stored or rolled up are skipped, so the
    append is idempotent and can be retried after a failure.
    """
    spark = log.sparkSession
    _apply_staged_partitions(spark, store)
    incoming_df = log.select(
        F.lit("request").alias("tier"), *schemas.column_names(schemas.ACCESS_LOG)
    )
    incoming_df = incoming_df.withColumns(
        {"hits": F.lit(1).cast("bigint"), "day": to_utc_date()}
    )
    days, min_seq = incoming_df.agg(F.collect_set("day"), F.min("seq")).first()
    existing_df = read_day_partitions(spark, store, _STORE_SCHEMA, days).filter(
        F.col("seq") >= min_seq
    )
    existing_df = materialize(existing_df.select("tier", "day", "resource", "seq"))
    # A total's `seq` is a high-water mark: the maximum `seq` rolled up into it.
    high_water_marks_df = existing_df.filter("tier = 'total'").selectExpr(
        "day AS folded_day", "resource AS folded", "seq AS last_seq"
    )
    not_rolled_up_df = incoming_df.join(
        high_water_marks_df,
        F.expr("day = folded_day AND resource = folded AND seq <= last_seq"),
        "left_anti",
    )
    append_rows(
        not_rolled_up_df.join(existing_df, "seq", "left_anti").select(
            *incoming_df.columns
        ),
        store,
        "day",
    )


def maintain_store(spark: SparkSession, store: str, cut_off: datetime) -> None:
    """Roll up requests before `cut_off` into totals and compact small files. Other partitions are left untouched."""
    if cut_off.tzinfo is None:
        raise ValueError("The cut-off needs a time zone")
    folders.check_replaceable(spark, store)
    if not folders.exists(spark, store):
        return
    _apply_staged_partitions(spark, store)
    is_expired = (F.col("tier") == "request") & (F.col("ts") < F.lit(cut_off))
    grouped_by_file = (
        spark.read.schema(_STORE_SCHEMA)
        .parquet(store)
        .groupBy("day", "_metadata.file_name", "_metadata.file_size")
    )
    write_count = F.count_distinct(
        F.regexp_extract("file_name", r"part-\d+-([^.]*)", 1)
    )
    needs_compaction = (write_count > 1) & (
        F.count("*") >= 2 * F.ceil(F.sum("file_size") / TARGET_FILE_BYTES)
    )
    days_df = (
        grouped_by_file.agg(F.bool_or(is_expired).alias("due"))
        .groupBy("day")
        .agg((F.bool_or("due") | needs_compaction).alias("due"))
    )
    affected_df = read_day_partitions(
        spark,
        store,
        _STORE_SCHEMA,
        [row.day for row in days_df.filter("due").collect()],
    )

    should_roll_up = is_expired | (F.col("tier") == "total")
    totals = affected_df.filter(should_roll_up).groupBy(
        F.lit("total").alias("tier"), "day", "resource"
    )
    totals = totals.agg(
        F.max("seq").alias("seq"),
        F.sum("hits").alias("hits"),
        total("bytes").alias("bytes"),
    )
    overwrite_table(
        affected_df.filter(~should_roll_up).unionByName(
            totals, allowMissingColumns=True
        ),
        _get_staging_path(store),
    )
    _apply_staged_partitions(spark, store)
    folders.delete_scratch_folder(spark, _get_staging_path(store))


def read_uncompacted_requests(spark: SparkSession, store: str) -> DataFrame:
    """Return the requests that have not been rolled up, with the request log schema."""
    return (
        read_table_or_empty(spark, store, _STORE_SCHEMA)
        .filter("tier = 'request'")
        .select(*schemas.column_names(schemas.ACCESS_LOG))
    )


def read_store_contents(spark: SparkSession, store: str) -> DataFrame:
    """Return both tiers as `tier, day, resource, seq, raw, hits, total_bytes`. `seq` and `raw` are null for totals."""
    return read_table_or_empty(spark, store, _STORE_SCHEMA).selectExpr(
        "tier",
        "day",
        "resource",
        "if(tier = 'request', seq, NULL) AS seq",
        "raw",
        "hits",
        "coalesce(bytes, 0) AS total_bytes",
    )


def _get_staging_path(store: str) -> str:
    return f"{store}/_staged"


def _apply_staged_partitions(spark: SparkSession, store: str) -> None:
    staging_path = _get_staging_path(store)
    if folders.is_write_complete(spark, staging_path) and not folders.exists(
        spark, f"{staging_path}/_APPLIED"
    ):
        overwrite_partitions(
            spark.read.schema(_STORE_SCHEMA).parquet(
                f"{folders.literal(staging_path)}/part-*"
            ),
            store,
            "day",
        )
        folders.write_small_file(spark, f"{staging_path}/_APPLIED", "")
