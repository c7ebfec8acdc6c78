"""Unsupervised clustering of hosts by behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwatch.functions.requests import is_failed_login, total
from hitwatch.sources.tables import materialize

METRIC_COLUMNS = ("hits", "resources", "failures", "misses", "total_bytes")
MAX_KMEANS_RUNS = 5


def compute_host_metrics(log: DataFrame) -> DataFrame:
    """Compute the `METRIC_COLUMNS` per host: requests, distinct resources, failed logins, 404 responses and bytes."""
    return log.groupBy("host").agg(
        F.count("*").alias("hits"),
        F.count_distinct("resource").alias("resources"),
        F.count_if(is_failed_login()).alias("failures"),
        F.count_if(F.col("status") == 404).alias("misses"),
        total(F.greatest("bytes", F.lit(0))).alias("total_bytes"),
    )


def cluster_hosts(log: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return `compute_host_metrics` with each host's k-means cluster as `segment`, numbered from 0.

    Metrics are log-transformed and standardised, so that neither byte counts nor a single very large proxy
    dominate the clustering.
    """
    hosts = materialize(compute_host_metrics(log))
    features = _standardise_metrics(hosts)
    # Many hosts have identical metrics, so run k-means on the distinct points, weighted by count.
    distinct_points = materialize(hosts.groupBy(features.alias("point")).count())
    k = min(num_segments, distinct_points.count())
    if k < 2:
        return hosts.withColumn("segment", F.lit(0))

    training_df = distinct_points.select(
        array_to_vector(F.col("point")).alias("features"), "count"
    )
    # With fewer initialisation steps, MLlib may find fewer than k centroids on small inputs and then fail.
    kmeans = KMeans(
        k=k,
        initSteps=k - 1,
        maxIter=100,
        tol=1e-3,
        weightCol="count",
        predictionCol="segment",
    )
    for seed in range(MAX_KMEANS_RUNS):
        model = kmeans.setSeed(seed).fit(training_df)
        # A poor initialisation can leave a cluster empty, in which case the next seed is tried.
        if all(model.summary.clusterSizes):
            return model.transform(
                hosts.withColumn("features", array_to_vector(features))
            ).drop("features")
    raise RuntimeError(
        f"None of {MAX_KMEANS_RUNS} starts found {k} segments that all have hosts"
    )


def _standardise_metrics(hosts: DataFrame) -> Column:
    """Return an array of the log-transformed metrics, scaled to mean 0 and variance 1. Constant metrics become 0."""
    log_metrics = [F.log1p(name) for name in METRIC_COLUMNS]
    stats = hosts.agg(
        *(F.array(F.avg(x), F.stddev_pop(x), F.max(x) - F.min(x)) for x in log_metrics)
    ).first()
    # Rounding error can give a constant metric a tiny standard deviation, so check the range instead.
    return F.array(
        *(
            (x - mean) / stddev if value_range else F.lit(0.0)
            for x, (mean, stddev, value_range) in zip(log_metrics, stats)
        )
    )
