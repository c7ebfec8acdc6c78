"""Unsupervised outlier scoring per host and day, without fixed thresholds.

Each signal is modelled by its empirical distribution over all host-days. A value's surprisal is the
negative log of the fraction of host-days at or above it, and the score is the sum of the surprisals, following
Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions"
(2022). Distributions are stored as log-scale histograms, so the model size is bounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwatch.functions.clock import MINUTE, to_utc_date, to_epoch_second, time_bucket
from hitwatch.functions.requests import is_failed_login, total
from hitwatch.sources.tables import materialize

SIGNALS = (
    "hits",
    "peak_minute_hits",
    "total_bytes",
    "failures",
    "failure_percent",
    "misses",
    "miss_percent",
)
# Bins are 19% wide, and 253 of them cover every 64-bit value.
BINS_PER_DOUBLING = 4


def compute_host_day_signals(log: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` for each `host` and `day`. Misses are requests with status 403 or 404."""
    per_minute = log.groupBy(
        "host", to_utc_date().alias("day"), time_bucket(to_epoch_second(), MINUTE)
    ).agg(
        F.count("*").alias("hits"),
        F.sum("bytes").alias("bytes"),
        F.count_if(is_failed_login()).alias("failures"),
        F.count_if(F.col("status").isin(403, 404)).alias("misses"),
    )
    return per_minute.groupBy("host", "day").agg(
        F.sum("hits").alias("hits"),
        F.max("hits").alias("peak_minute_hits"),
        total("bytes").alias("total_bytes"),
        F.sum("failures").alias("failures"),
        F.expr("100 * sum(failures) / sum(hits) AS failure_percent"),
        F.sum("misses").alias("misses"),
        F.expr("100 * sum(misses) / sum(hits) AS miss_percent"),
    )


def score_unusual_hosts(log: DataFrame) -> DataFrame:
    """Return `compute_host_day_signals` with a non-negative `score` and its top contributing signal as `reason`."""
    host_days = materialize(compute_host_day_signals(log))
    bin_surprisals = materialize(_compute_bin_surprisal(host_days))
    scored = host_days
    for signal in SIGNALS:
        signal_bins = bin_surprisals.filter(F.col("signal") == signal).selectExpr(
            "bin", f"surprise AS {signal}_surprise"
        )
        scored = scored.withColumn("bin", _log_bin(signal)).join(
            F.broadcast(signal_bins), "bin"
        )
    surprisals = [F.col(f"{signal}_surprise") for signal in SIGNALS]
    contributions = (
        F.struct(surprisal.alias("surprise"), F.lit(signal).alias("signal"))
        for surprisal, signal in zip(surprisals, SIGNALS)
    )
    return scored.select(
        *host_days.columns,
        sum(surprisals).alias("score"),
        F.greatest(*contributions)["signal"].alias("reason"),
    )


def _log_bin(col_name: str) -> Column:
    return F.floor(F.log2(F.greatest(col_name, F.lit(0.0)) + 1) * BINS_PER_DOUBLING)


def _compute_bin_surprisal(host_days: DataFrame) -> DataFrame:
    """Compute the surprisal of each histogram bin, returning `signal, bin, surprise`."""
    unpivoted = host_days.unpivot([], list(SIGNALS), "signal", "value")
    histogram = unpivoted.groupBy("signal", _log_bin("value").alias("bin")).count()
    signal_window = Window.partitionBy("signal")
    total_count = F.sum("count").over(signal_window)
    tail_count = F.sum("count").over(signal_window.orderBy(F.desc("bin")))
    return histogram.select(
        "signal", "bin", F.log(total_count / tail_count).alias("surprise")
    )
