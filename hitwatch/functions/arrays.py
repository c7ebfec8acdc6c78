"""Array expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(value: Column) -> Column:
    """Wrap `value` so that Spark cannot inline it into downstream filters, joins and projections.

    Exploding a single-element array leaves the rows unchanged, but is opaque to the optimizer.
    """
    return F.explode(F.array(value))


def let_binding(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it, even inside a lambda."""
    return F.transform(F.array(value), func)[0]


def partition_point(
    sorted_array: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Count the elements of a sorted array that satisfy `predicate`, using binary search.

    `predicate` must be true for a prefix of the array and false for the rest.
    """

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            predicate(F.get(sorted_array, candidate - 1)), candidate
        ).otherwise(acc)

    highest_bit = F.length(F.bin(F.size(sorted_array))) - 1
    return F.aggregate(
        F.sequence(highest_bit, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )
