"""Join strategies for data skew that Spark does not handle automatically at scale."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.session import get_shuffle_partitions
from hitwatch.sources import folders
from hitwatch.sources.tables import materialize

# Session config for the size above which a `LookupTable` uses a Bloom filter. Defaults to Spark's broadcast threshold.
FILTER_BYTES_SETTING = "spark.hitwatch.minFilteredLookupBytes"
DEFAULT_FILTER_BYTES = 10 << 20
# The Bloom filter has one 64-bit word per this many bytes of the table, capped at 32 MB of words.
BYTES_PER_FILTER_WORD = 64
MAX_FILTER_WORDS = 1 << 22

# `salted_join` splits a hot key into salt buckets of about an eighth of an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 8
# Key frequencies are estimated from a sample sized to contain this many rows per salt bucket.
SAMPLED_ROWS_PER_SALT_BUCKET = 20

# `spread_join` splits a key until each grid cell has about this many rows from each side...
CELL_ROWS = 256
# ...or until the key has about this many cells per shuffle partition.
CELLS_PER_PARTITION = 8


def join_aggregates(
    df: DataFrame, aggregated_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` with an aggregate grouped by the join key, where that key may be heavily skewed.

    Adaptive query execution (AQE) only splits a hot key if both sides of the join come directly from a shuffle.
    The aggregate is already partitioned by the key, so a rebalance hint forces the extra shuffle.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that salts the hot keys in `df` to handle skew. `df` should be cheap to scan.

    Rows with a hot key are hashed into salt buckets, and the matching `lookup_df` rows are replicated to each bucket.
    Hot keys are detected by sampling, which affects only load balancing, never the result. The sample size also
    limits the broadcast list of hot keys to about `SALT_BUCKETS_PER_PARTITION` keys per shuffle partition.
    """
    sample_size = (
        SAMPLED_ROWS_PER_SALT_BUCKET
        * SALT_BUCKETS_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    sample_df = df.select(*on).sample(
        min(1.0, sample_size / max(df.count(), 1)), seed=0
    )
    key_hash = F.xxhash64(*(F.col(name).cast(df.schema[name].dataType) for name in on))
    bucket_counts_df = sample_df.groupBy(key_hash.alias("_hot")).agg(
        F.ceil(F.count("*") / SAMPLED_ROWS_PER_SALT_BUCKET).alias("_parts")
    )
    hot_keys_df = F.broadcast(materialize(bucket_counts_df.filter("_parts > 1")))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(hot_keys_df, key_hash == F.col("_hot"), "left").select(
            *side_df.columns, salt.alias("_salt")
        )

    num_buckets = F.coalesce("_parts", F.lit(1))
    salted_df = add_salt(df, F.pmod(F.xxhash64(*df.columns), num_buckets))
    replicated_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize `lookup_df` and broadcast it if small, else use `salted_join`. Does not rely on auto-broadcast."""
    lookup = LookupTable.store(lookup_df, on)
    if lookup.is_small():
        return df.join(F.broadcast(lookup.table), on, how)
    return salted_join(df, lookup.table, on, how)


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table for selective joins, where only a few log rows have a match.

    The table is written uncompressed, so Spark sees its true size and broadcasts it only if it is
    small. Joining a larger table would shuffle the entire log, including its text columns, so the log is
    prefiltered with a size-bounded Bloom filter that keeps every matching row and a few false positives.
    """

    table: DataFrame
    on: list[str]
    stored_bytes: int

    @classmethod
    def store(cls, df: DataFrame, on: Sequence[str]) -> LookupTable:
        """Materialize `df` as a lookup table with the join keys `on`."""
        spark = df.sparkSession
        path = folders.new_scratch_path(spark, "lookup")
        df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="none"
        )
        return cls(
            spark.read.schema(df.schema).parquet(path),
            list(on),
            folders.get_size_in_bytes(spark, path),
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` with the lookup table. `how` must be 'inner' or 'left'."""
        return (df if how == "left" else self.narrow(df)).join(self.table, self.on, how)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` with the Bloom filter (`sieve`), unless the table is small enough to broadcast."""
        return df if self.is_small() else self.sieve(df)

    def is_small(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        threshold = self.table.sparkSession.conf.get(
            FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES)
        )
        return self.stored_bytes <= int(threshold)

    def sieve(self, df: DataFrame) -> DataFrame:
        """Apply a Bloom filter to `df` without shuffling it, keeping all matching rows and a few false positives."""
        num_words = min(
            self.stored_bytes // BYTES_PER_FILTER_WORD + 1, MAX_FILTER_WORDS
        )
        key_hash = F.xxhash64(
            *(F.col(name).cast(self.table.schema[name].dataType) for name in self.on)
        )
        word_index = F.expr(f"pmod(_hash >> 12, {num_words})")
        bitmask = F.expr(
            "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int((_hash >> 6) & 63))"
        )

        def add_hash_columns(side_df: DataFrame) -> DataFrame:
            return side_df.withColumn("_hash", key_hash).withColumn("_word", word_index)

        bloom_filter_df = (
            add_hash_columns(self.table)
            .groupBy("_word")
            .agg(F.bit_or(bitmask).alias("_set"))
        )
        probed_df = add_hash_columns(df).join(F.broadcast(bloom_filter_df), "_word")
        return probed_df.filter(F.col("_set").bitwiseAND(bitmask) == bitmask).select(
            *df.columns
        )


def spread_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Run a fragment-and-replicate inner join for keys that may be skewed on both sides.

    AQE detects skew from a partition's input size, so it leaves a 10,000 x 10,000 row many-to-many
    match in a single task. Here each key gets a grid of cells sized from its row counts: a left row is
    hashed by `left_id` to one grid row and replicated across it, a right row likewise to one grid
    column, so each pair is joined in exactly one cell. A non-skewed key has a single cell, and
    unmatched rows are dropped first. Both inputs are scanned twice. A side is split only if it has
    more than `cell_rows` rows for the key, so a higher value means less replication and larger cells.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    key_counts_df = left.groupBy(*on).agg(F.count("*").alias("_left"))
    key_counts_df = key_counts_df.join(
        right.groupBy(*on).agg(F.count("*").alias("_right")), list(on)
    )
    max_cells = CELLS_PER_PARTITION * num_partitions
    rows_per_bucket = F.greatest(
        F.lit(cell_rows), F.sqrt(F.col("_left") / max_cells * F.col("_right"))
    )
    bucket_counts = {
        side: F.least(F.ceil(F.col(side) / rows_per_bucket), F.lit(max_cells))
        for side in ("_left", "_right")
    }
    grid_sizes_df = materialize(key_counts_df.withColumns(bucket_counts))
    cell_keys = [*on, "_left_part", "_right_part"]

    def partition_by_cell(
        df: DataFrame, id_col: str, this_side: str, other_side: str
    ) -> DataFrame:
        return (
            df.join(grid_sizes_df, list(on))
            .withColumn(f"{this_side}_part", F.pmod(F.xxhash64(id_col), this_side))
            .withColumn(
                f"{other_side}_part",
                F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)),
            )
            .drop(this_side, other_side)
            .repartition(num_partitions, *cell_keys)
        )

    # Force a sort-merge join, since broadcasting a small side would defeat the partitioning by cell.
    right_cells_df = partition_by_cell(right, right_id, "_right", "_left").hint("merge")
    return (
        partition_by_cell(left, left_id, "_left", "_right")
        .join(right_cells_df, cell_keys)
        .drop("_left_part", "_right_part")
    )
