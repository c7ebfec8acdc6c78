"""Estimate the savings from a cache in front of the site.

A request is fetched from the origin if it is the first for its resource, if the cached response has reached its
TTL, or if its size differs from the cached response's. Every other request is a cache hit.

Cache hits have the size of the last fetch, so a size differs from that fetch's if and only if it differs from the
previous request's. A sliced window detects those changes, even for heavily skewed resources. Only expiry depends
on earlier outcomes, and it can only affect the first request in a second. That step therefore scans one row per
resource and second, in batches: at most 86,400 rows a day for the busiest resource.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.clock import DAY, HOUR, MINUTE, to_epoch_second
from hitwatch.functions.requests import LOGIN_RESOURCE
from hitwatch.operators.slices import SlicedWindow

CACHE_TTLS = (MINUTE, HOUR, DAY)


def estimate_cache_savings(
    log: DataFrame, ttls: Sequence[int] = CACHE_TTLS
) -> DataFrame:
    """Estimate cache savings for each TTL (in seconds) and resource.

    Returns `lifetime_seconds, resource, hits, fetches, total_bytes, saved_bytes`. Only responses with status 200
    and a size above 0 are counted, excluding the login page. The cache has no size limit.
    """
    cacheable = log.filter(
        (F.col("status") == 200)
        & (F.col("bytes") > 0)
        & (F.col("resource") != LOGIN_RESOURCE)
    )
    requests = cacheable.select(
        "resource", to_epoch_second().alias("sec"), "seq", "bytes"
    )
    with_previous_size = SlicedWindow.fit(
        requests, ["resource"], ["sec", "seq"]
    ).previous(requests, F.col("bytes"), ["before"])
    per_second = (
        with_previous_size.selectExpr("*", "if(bytes = before, bytes, 0) AS repeated")
        .groupBy("resource", "sec")
        .agg(
            F.count("*").alias("hits"),
            F.count_if(F.col("repeated") == 0).alias("changes"),
            F.sum("bytes").alias("bytes"),
            F.sum("repeated").alias("repeated"),
            F.min_by("repeated", "seq").alias("first_repeated"),
        )
    )
    with_expiry = _with_expiry_flags(per_second, ttls).select(
        "*", F.posexplode("expiries").alias("choice", "expired")
    )
    refetched_bytes = F.when(F.col("expired"), F.col("first_repeated")).otherwise(0)
    return with_expiry.groupBy(
        F.get(F.lit(list(ttls)), "choice").alias("lifetime_seconds"), "resource"
    ).agg(
        F.sum("hits").alias("hits"),
        (F.sum("changes") + F.count_if(refetched_bytes > 0)).alias("fetches"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(F.col("repeated") - refetched_bytes).alias("saved_bytes"),
    )


def _with_expiry_flags(per_second: DataFrame, ttls: Sequence[int]) -> DataFrame:
    """Add `expiries`: for each TTL, whether the cached response has expired at the start of the second."""

    def compute_last_fetch_times(
        times: np.ndarray, is_changed: np.ndarray, ttl: int
    ) -> np.ndarray:
        """Return the time of the last fetch at or before each row. The first row must be a size change."""
        # Virtual time advances by a full TTL at each size change, so a change invalidates the cache like an expiry.
        virtual_times = np.cumsum(np.where(is_changed, ttl, np.diff(times, prepend=0)))
        next_fetch = np.append(
            np.searchsorted(virtual_times, virtual_times + ttl), len(virtual_times)
        )
        is_fetch = np.append(is_changed, True)
        # Pointer jumping: each fetch points to the next, and every iteration doubles the resolved chain length.
        while not is_fetch[reached := next_fetch[is_fetch]].all():
            is_fetch[reached], next_fetch = True, next_fetch[next_fetch]
        return times[np.maximum.accumulate(np.arange(len(times)) * is_fetch[:-1])]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A resource's first request counts as a change, so state carried over from the previous resource is harmless.
        last_fetch_by_ttl = [0] * len(ttls)
        for batch in batches:
            times = batch["sec"].to_numpy()
            is_changed = np.append(True, batch["changes"].to_numpy() > 0)
            is_expired = np.empty((len(batch), len(ttls)), bool)
            for ttl_index, ttl in enumerate(ttls):
                fetch_times = compute_last_fetch_times(
                    np.append(last_fetch_by_ttl[ttl_index], times), is_changed, ttl
                )
                is_expired[:, ttl_index], last_fetch_by_ttl[ttl_index] = (
                    times >= fetch_times[:-1] + ttl,
                    fetch_times[-1],
                )
            offsets = np.arange(len(batch) + 1) * len(ttls)
            yield batch.append_column(
                "expiries", pa.ListArray.from_arrays(offsets, is_expired.ravel())
            )

    sorted_by_resource = per_second.repartition("resource").sortWithinPartitions(
        "resource", "sec"
    )
    return sorted_by_resource.mapInArrow(
        process_batches,
        f"{per_second.schema.toNullable().toDDL()}, expiries array<boolean>",
    )
