"""Window functions for tables with skewed keys or no partition key.

Spark processes each window partition in a single task. This module uses sampled quantiles to
range-partition a hot key's rows into evenly sized slices. The window function runs within each slice,
and the carry-over from the key's preceding slices is joined in from a small table.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from hitwatch.functions.arrays import with_optimizer_barrier
from hitwatch.session import get_shuffle_partitions

# Session config key for the row count below which slicing is not worth the overhead.
SLICE_ROWS_SETTING = "spark.hitwatch.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 16
MAX_SLICES = 1 << 15
SAMPLES_PER_SLICE = 16
# A string prefix partitions as well as the full value and keeps the boundaries small.
MAX_BOUNDARY_CHARS = 200


@dataclass(frozen=True)
class SlicedWindow:
    """A skew-tolerant `Window.partitionBy(*keys).orderBy(*order)` that spreads hot keys across tasks.

    A row's slice depends only on its values, so task retries are deterministic. The slice boundaries
    (`cuts`) only balance the load: results are exact for any boundaries, and a window fitted to one table
    can be reused on another with a similar distribution. Without hot keys there are no boundaries and
    this is a regular window. Keys must not be null, and `order` must be unique within a key.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[dict[str, Any]]

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SlicedWindow:
        """Compute slice boundaries. This counts and samples `df`, so it should be cheap to read or materialized."""
        spark = df.sparkSession
        num_rows = df.count()
        min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        slices = min(
            math.ceil(num_rows / min_rows),
            SLICES_PER_PARTITION * get_shuffle_partitions(spark),
            MAX_SLICES,
        )
        if slices < 2:
            return cls(keys, order, [])

        step = min(SAMPLES_PER_SLICE, num_rows // slices)
        sample = df.select(*keys, *order).sample(
            fraction=step * slices / num_rows, seed=0
        )
        string_cols = [
            name for name, dtype in sample.dtypes if dtype == "string" and name in order
        ]
        sample = sample.withColumns(
            {name: F.substring(name, 1, MAX_BOUNDARY_CHARS) for name in string_cols}
        )
        sort_keys = F.sort_array(F.collect_list(_build_sort_key(keys, order)))
        bounds = json.loads(
            sample.agg(
                F.to_json(F.filter(sort_keys, lambda _, i: (i + 1) % step == 0))
            ).first()[0]
        )
        # A key with only one boundary is smaller than two slices and does not need splitting.
        bounds_per_key = Counter(bound["_key"] for bound in bounds)
        return cls(
            keys,
            order,
            [bound for bound in bounds if bounds_per_key[bound["_key"]] > 1],
        )

    def row_number(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each key as a 64-bit integer."""
        return self.running_sum(df, F.lit(1), output_col)

    def running_sum(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running sum of `value` per key, including the current row and treating null as 0."""

        def add_carry(slice_sum: Column, carry: Column) -> Column:
            return slice_sum + F.coalesce(carry, F.lit(0))

        return self._running(
            df,
            F.coalesce(value, F.lit(0)),
            output_col,
            F.sum,
            add_carry,
            Window.currentRow,
        )

    def running_max(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the running maximum of `value` per key, including the current row."""
        return self._running(
            df, value, output_col, F.max, F.greatest, Window.currentRow
        )

    def earlier_max(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the maximum of `value` over the key's preceding rows, or null for its first row."""
        return self._running(df, value, output_col, F.max, F.greatest, -1)

    def previous(
        self, df: DataFrame, value: Column, lag_names: Sequence[str]
    ) -> DataFrame:
        """Add `value` lagged by one row per key as `lag_names[0]`, by two rows as `lag_names[1]`, and so on."""
        sliced = self._sliced(df)
        window = self._within_slice()
        lagged = sliced.withColumns(
            {
                name: F.lag(value, lag).over(window)
                for lag, name in enumerate(lag_names, 1)
            }
        )
        if not (self.cuts and lag_names):
            return lagged.drop("_slice")

        desc_window = Window.partitionBy(*self.keys, "_slice").orderBy(
            *map(F.desc, self.order)
        )
        slice_tails = (
            self._sliced(self._of_cut_keys(df))
            .withColumn("_back", F.row_number().over(desc_window))
            .filter(F.col("_back") <= len(lag_names))
            .groupBy(*self.keys, "_slice")
            .agg(
                F.collect_list(
                    F.struct(F.negative("_slice"), "_back", value.alias("value"))
                ).alias("_tail")
            )
        )
        preceding_tails = F.collect_list("_tail").over(
            self._across_slices().rowsBetween(-len(lag_names), -1)
        )
        carries = self._by_key(slice_tails).withColumn(
            "_carry", F.sort_array(F.flatten(preceding_tails))["value"]
        )

        row_num = F.col("_place")
        joined = self._with_carry(
            lagged.withColumn("_place", F.row_number().over(window)), carries
        )
        lag_cols = (
            F.when(row_num > lag, F.col(name))
            .otherwise(F.get("_carry", lag - row_num))
            .alias(name)
            for lag, name in enumerate(lag_names, 1)
        )
        return joined.select(*df.columns, *lag_cols)

    def _running(
        self,
        df: DataFrame,
        value: Column,
        output_col: str,
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> DataFrame:
        running_agg = agg_fn(value).over(
            self._within_slice().rowsBetween(Window.unboundedPreceding, frame_end)
        )
        slice_results = self._sliced(df).withColumn(output_col, running_agg)
        if not self.cuts:
            return slice_results.drop("_slice")

        partials = (
            self._sliced(self._of_cut_keys(df))
            .groupBy(*self.keys, "_slice")
            .agg(agg_fn(value).alias("_part"))
        )
        preceding_slices = self._across_slices().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carries = self._by_key(partials).withColumn(
            "_carry", agg_fn(F.col("_part")).over(preceding_slices)
        )
        joined = self._with_carry(slice_results, carries)
        return joined.select(
            *df.columns,
            combine_fn(F.col(output_col), F.col("_carry")).alias(output_col),
        )

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries that sort before each row.

        The binary search is unrolled into one projection per tree level. A loop over an array would
        be interpreted and take several times as long as the window itself.
        """
        sliced = df.withColumn("_slice", F.lit(0))
        if not self.cuts:
            return sliced
        sliced = self._by_key(sliced)
        bounds_type = ArrayType(
            df.select(_build_sort_key(self.keys, self.order)).schema[0].dataType
        )
        is_after_bound = _build_boundary_predicate(
            ["_key", *self.order] if self.keys else self.order
        )
        for level in reversed(range(len(self.cuts).bit_length())):
            step = 1 << level
            level_bounds = F.from_json(
                F.lit(json.dumps(self.cuts[step - 1 :: 2 * step])), bounds_type
            )
            child_index = F.expr(f"2 * _slice + if({is_after_bound}, 1, 0)")
            sliced = sliced.withColumn("_cuts", level_bounds).withColumn(
                "_slice", child_index
            )
        return sliced.withColumn(
            "_slice", with_optimizer_barrier(F.col("_slice"))
        ).drop("_key", "_cuts")

    def _of_cut_keys(self, df: DataFrame) -> DataFrame:
        """Filter to the keys that span more than one slice."""
        key_hashes = ", ".join(sorted({f"{bound['_key']}L" for bound in self.cuts}))
        return self._by_key(df).filter(f"_key IN ({key_hashes})").drop("_key")

    def _by_key(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_key", _hash_keys(self.keys))

    def _with_carry(self, sliced: DataFrame, carries: DataFrame) -> DataFrame:
        # Safe to broadcast: a key has one more slice than boundaries, so `carries` has under 2 * MAX_SLICES rows.
        join_keys = [*self.keys, "_slice"]
        return sliced.join(
            F.broadcast(carries.select(*join_keys, "_carry")), join_keys, "left"
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy("_key", *self.keys).orderBy("_slice")


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _build_sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a global sort key that keeps each key's rows contiguous."""
    return F.struct(_hash_keys(keys).alias("_key"), *order)


def _build_boundary_predicate(columns: Sequence[str]) -> str:
    """Build a SQL predicate for whether `_cuts[_slice]` sorts before the row.

    Fields are compared individually because comparing structs would copy them.
    """
    name, *remaining = columns
    bound = f"get(_cuts.{name}, _slice)"
    tie_breaker = (
        f" OR {bound} = {name} AND ({_build_boundary_predicate(remaining)})"
        if remaining
        else ""
    )
    return f"{bound} < {name}{tie_breaker}"


def chain_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Group each key's intervals into chains of any length, linking those that overlap or are within `max_gap`.

    Adds `chain_start`, the start of the first interval in each row's chain. `start_col` and `end_col`
    must be integer columns, and `start_col` must be unique within a key.
    """
    window = SlicedWindow.fit(intervals, keys, [start_col])
    with_max_end = window.earlier_max(intervals, F.col(end_col), "_reached")
    is_new_chain = F.col("_reached").isNull() | (
        F.col(start_col) - max_gap > F.col("_reached")
    )
    return window.running_max(
        with_max_end, F.when(is_new_chain, F.col(start_col)), "chain_start"
    ).drop("_reached")
